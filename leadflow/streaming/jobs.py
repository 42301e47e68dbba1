"""Streaming jobs over the raw sources.

All of them read a source with the file stream source (up to `max_files` files in
each micro-batch), keep their progress in a checkpoint folder and can be stopped and
restarted; `trigger_once` drains what has arrived and stops. A batch is reduced first and
then merged into the rows of the target that have the same keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow.config import CampaignConfig, DEFAULT_CONFIG
from leadflow.operators.attribution import SALE_VALUES, attribute_sales, month_sales
from leadflow.operators.calls import CALL_COLUMNS, best_call, filter_calls, top_per_key
from leadflow.operators.leads import campaign_leads
from leadflow.operators.metrics import FUNNEL_COLUMNS, funnel_counts
from leadflow.operators.taxonomy import collapse_taxonomy
from leadflow.sources.tables import SCHEMAS, read_source
from leadflow.streaming.tables import MergedTable, PartitionedTable, stream_source_path

BEST_CALL_SCHEMA = T.StructType([SCHEMAS["dial_attempts"][c] for c in CALL_COLUMNS])
FUNNEL_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in FUNNEL_COLUMNS])
DIALER_SCHEMA = T.StructType([*[SCHEMAS["dialer_log"][c] for c in ("log_id", "campaign_id", "status", "duration_s")],
                              T.StructField("hour", T.TimestampNTZType())])
HOURLY_SCHEMA = T.StructType([T.StructField("campaign_id", T.StringType()), T.StructField("hour", T.TimestampNTZType()),
                              T.StructField("calls", T.LongType()), T.StructField("long_effective", T.LongType())])
#: Files read in one micro-batch, so that a backlog takes few batches.
MAX_FILES = 1000


def _stream(spark: SparkSession, location: str, name: str, max_files: int) -> DataFrame:
    return (spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files)
            .parquet(stream_source_path(spark, location, name)))


def _run(query_writer, checkpoint: str, trigger_once: bool):
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


def best_call_upsert(spark: SparkSession, location: str, target: str, checkpoint: str,
                     cfg: CampaignConfig = DEFAULT_CONFIG, max_files: int = MAX_FILES,
                     trigger_once: bool = True, on_update=None) -> MergedTable:
    """Keep the month's best call per phone in `target` as attempts arrive.

    The best of each batch's best calls is the best overall, whatever the batch
    split or arrival order.
    """
    table = MergedTable(spark, target, BEST_CALL_SCHEMA, ("phone",), best_call)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.merge(best_call(filter_calls(batch, cfg.period, cfg.call_campaign)), batch_id)
        if on_update is not None:
            on_update(table.current(), batch_id)

    writer = _stream(spark, location, "dial_attempts", max_files).writeStream.foreachBatch(upsert)
    _run(writer, checkpoint, trigger_once)
    return table


def funnel_counts_stream(spark: SparkSession, location: str, target: str, checkpoint: str,
                         cfg: CampaignConfig = DEFAULT_CONFIG, max_files: int = MAX_FILES,
                         trigger_once: bool = True) -> PartitionedTable:
    """Keep the month's funnel counts current as attempts arrive.

    Every batch merges its best calls into the stored ones and then adds one row of counts
    over the leads and their best calls so far, so repeated or replayed attempts never double count. The
    newest row is the current one.
    """
    leads = campaign_leads(read_source(spark, "lead_assignments", location), cfg).persist()
    result = PartitionedTable(spark, target + "/funnel", FUNNEL_SCHEMA,
                              combine=lambda rows: rows.orderBy(F.desc("batch")).limit(1))

    def refresh(best: DataFrame, batch_id: int) -> None:
        enriched = leads.join(best, "phone", "left")
        result.replace(funnel_counts(enriched.withColumn("sold", F.lit(False))), batch_id)

    best_call_upsert(spark, location, target + "/best_calls", checkpoint, cfg, max_files,
                     trigger_once, on_update=refresh)
    if trigger_once:
        leads.unpersist()
    return result


def hourly_dialer_counts(spark: SparkSession, location: str, target: str, checkpoint: str,
                         cfg: CampaignConfig = DEFAULT_CONFIG, max_files: int = MAX_FILES,
                         trigger_once: bool = True) -> MergedTable:
    """Hourly calls and long effective calls per dialer campaign, late rows included.

    Calls are stored by day and batch. Copies of a call share its time, so only the hours
    that a batch touches are counted again, over distinct calls; the stream itself keeps
    no state, and a row may arrive any time later. Calls are only ever added, so the
    greatest count of an hour is the newest.
    """
    tax = collapse_taxonomy(read_source(spark, "dispositions", location)).select("status", "contact_type")
    long_eff = F.coalesce((F.col("contact_type") == F.lit(cfg.effective_type))
                          & (F.coalesce(F.col("duration_s"), F.lit(0)) >= cfg.min_duration_s), F.lit(False))
    calls = PartitionedTable(spark, target + "/calls", DIALER_SCHEMA, by=("day", "batch"))
    counts = MergedTable(spark, target + "/counts", HOURLY_SCHEMA, ("campaign_id", "hour"), lambda rows: rows.groupBy(
        "campaign_id", "hour").agg(*[F.max(c).alias(c) for c in ("calls", "long_effective")]))

    def recount(batch: DataFrame, batch_id: int) -> None:
        hour = F.date_trunc("hour", "call_ts").cast("timestamp_ntz").alias("hour")
        day = F.coalesce(F.to_date("call_ts").cast("string"), F.lit("none")).alias("day")
        calls.replace(batch.select("log_id", "campaign_id", "status", "duration_s", hour, day).distinct(), batch_id)
        hours = calls.rows().where(F.col("batch") == batch_id).select("day", F.col("hour").alias("own_hour")).distinct()
        # One value for each calendar day in the batch, so that only these days' files are read.
        days = [r["day"] for r in hours.select("day").distinct().collect()]
        touched = (calls.rows().where(F.col("day").isin(days)).join(hours.drop("day"), F.col("hour").eqNullSafe(F.col("own_hour")), "left_semi")
                   .drop("day", "batch").distinct())
        counts.merge(touched.join(tax, "status", "left").groupBy("campaign_id", "hour").agg(
            F.count(F.lit(1)).alias("calls"), F.count_if(long_eff).alias("long_effective")), batch_id)

    writer = _stream(spark, location, "dialer_log", max_files).writeStream.foreachBatch(recount)
    _run(writer, checkpoint, trigger_once)
    return counts


def sale_attribution_stream(spark: SparkSession, location: str, target: str, checkpoint: str,
                            cfg: CampaignConfig = DEFAULT_CONFIG, max_files: int = MAX_FILES,
                            trigger_once: bool = True) -> MergedTable:
    """Keep the credited-sale table current as sale rows arrive.

    Whether a sale is credited by phone or by document depends only on the
    month's leads, so each batch is attributed on its own. The table has the greatest
    value of each column over all batches, which any arrival order leaves equal.
    """
    leads = campaign_leads(read_source(spark, "lead_assignments", location), cfg).persist()
    schema = attribute_sales(spark.createDataFrame([], SCHEMAS["home_sales"]), leads).schema
    table = MergedTable(spark, target, schema, ("phone",), lambda rows: rows.groupBy("phone").agg(
        *[F.max(c).alias(c) for c in SALE_VALUES]))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.merge(attribute_sales(month_sales(batch, cfg), leads), batch_id)

    writer = _stream(spark, location, "home_sales", max_files).writeStream.foreachBatch(upsert)
    _run(writer, checkpoint, trigger_once)
    if trigger_once:
        leads.unpersist()
    return table


def latest_lead_order() -> list:
    """Most recently loaded first; then greatest document, then greatest mobile
    (NULL lowest). Remaining ties prefer filled values, so the result does not
    depend on load order."""
    return [F.desc_nulls_last("loaded_at"), F.desc_nulls_last("doc_id"), F.desc_nulls_last("mobile")]


def latest_leads(loads: DataFrame) -> DataFrame:
    """The most recently loaded row for each (period, campaign, phone) with a phone and campaign."""
    rows = loads.where(F.col("phone").isNotNull() & F.col("campaign").isNotNull())
    return top_per_key(rows, ["period", "campaign", "phone"],
                       latest_lead_order() + [F.desc_nulls_last(c) for c in
                                              ("customer_name", "address", "zone", "segment", "arpu")])


def lead_snapshot_stream(spark: SparkSession, location: str, target: str, checkpoint: str,
                         max_files: int = MAX_FILES, trigger_once: bool = True) -> MergedTable:
    """Upsert arriving lead loads into the current lead table."""
    table = MergedTable(spark, target, SCHEMAS["lead_assignments"], ("period", "campaign", "phone"), latest_leads)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.merge(latest_leads(batch), batch_id)

    writer = _stream(spark, location, "lead_assignments", max_files).writeStream.foreachBatch(upsert)
    _run(writer, checkpoint, trigger_once)
    return table
