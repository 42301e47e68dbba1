"""Dial attempts: filtering, counting and the best attempt per phone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow.functions.expressions import flag

CALL_COLUMNS = ("phone", "status", "managed", "contacted", "effective", "priority", "call_ts")


def filter_calls(attempts: DataFrame, period: str, campaign: str) -> DataFrame:
    """Attempts of one period and call campaign (exact text) with a non-NULL phone."""
    return attempts.where(
        (F.col("period") == F.lit(period))
        & (F.col("campaign") == F.lit(campaign))
        & F.col("phone").isNotNull()
    )


def calls_for_leads(calls: DataFrame, leads: DataFrame, on: str = "phone") -> DataFrame:
    """Attempts whose phone is a lead phone, as a semi-join (no lead column kept).

    Worth it where much is done with each attempt; the monthly reports rank attempts first
    and join afterwards, which shuffles fewer rows.
    """
    return calls.join(leads.select(F.col(on).alias("phone")).distinct(), "phone", "left_semi")


def dedupe_attempts(attempts: DataFrame, *cols: str) -> DataFrame:
    """One row per attempt id; rows sharing a call_id are copies of one attempt.

    Because copies are identical, a plain `distinct` over the needed columns
    (call_id among them) gives one row per id; it plans as a hash aggregate on
    the row itself, cheaper than keeping the first value of every column.
    """
    keep = ["call_id", *[c for c in cols if c != "call_id"]] if cols else attempts.columns
    return attempts.select(*keep).distinct()


def count_attempts(calls: DataFrame) -> DataFrame:
    """Attempts per phone, repeated rows each counting: (phone, attempts)."""
    return calls.groupBy("phone").agg(F.count(F.lit(1)).alias("attempts"))


def top_per_key(df: DataFrame, key: str | list[str], order: list) -> DataFrame:
    """The first row per key under `order`.

    Written as `row_number() == 1`, which Spark plans with a partial
    WindowGroupLimit before the shuffle: every map task forwards at most one
    row per key, so a number dialled millions of times costs one row per task.
    """
    keys = [key] if isinstance(key, str) else key
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def ntz_micros(c: str) -> F.Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, computed from its
    own fields so that no session time zone (or its daylight-saving gaps) enters."""
    ts = F.col(c)
    return (F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 86_400_000_000
            + F.hour(ts).cast("long") * 3_600_000_000 + F.minute(ts).cast("long") * 60_000_000
            + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long"))


# (column, descending, nulls first) triples; descending needs a numeric or timestamp column.
BEST_CALL_KEYS = (("priority", False, True), ("call_ts", True, False), ("status", False, True),
                  ("managed", False, True), ("contacted", False, True), ("effective", False, True))
LATEST_CALL_KEYS = (("call_ts", True, False), ("status", False, True), ("duration_s", False, True))


def order_struct(df: DataFrame, keys, payload: list[str]) -> F.Column:
    """A struct that sorts rows by `keys`, then holds the `payload` as fields named `p_<column>`."""
    fields = []
    for i, (name, descending, nulls_first) in enumerate(keys):
        col = F.col(name)
        fields.append((col.isNotNull() if nulls_first else col.isNull()).alias(f"n{i}"))
        if descending:
            is_ts = isinstance(df.schema[name].dataType, (T.TimestampNTZType, T.TimestampType))
            value = -(ntz_micros(name) if is_ts else col.cast("long"))
        else:
            value = col
        fields.append(value.alias(f"v{i}"))
    fields += [F.col(c).alias(f"p_{c}") for c in payload]
    return F.struct(*fields)


def first_per_key(df: DataFrame, keys: list[str], order, payload: list[str],
                  count_as: str | None = None) -> DataFrame:
    """The first row per key under `order`, as an aggregate: the minimum of one
    struct that encodes the order, then the row's values.

    The aggregate is partial before the shuffle, so a key with millions of rows
    (a heavily dialled number) reaches the reducer as one row per map task, and
    `count_as` adds the key's row count in the same pass.
    """
    aggs = [F.min(order_struct(df, order, payload)).alias("__first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col(f"__first.p_{c}").alias(c) for c in payload],
                      *([count_as] if count_as else []))


def best_call(calls: DataFrame, keys: tuple[str, ...] = ("phone",), count_as: str | None = None) -> DataFrame:
    """The best attempt per phone, with its status, flags, priority and time;
    optionally the phone's number of attempts in the same pass."""
    payload = [c for c in CALL_COLUMNS if c not in keys]
    return first_per_key(calls, list(keys), BEST_CALL_KEYS, payload, count_as)


def first_contacts(calls: DataFrame, keys: list[str]) -> DataFrame:
    """For each series of attempts with equal `keys`: attempts, attempts before the first contact, and its time.

    Attempts are ordered and counted per series and hour first, and only these hourly rows
    meet per series, so a number dialled millions of times is spread over many tasks.
    """
    calls = calls.withColumn("chunk", F.date_trunc("hour", "call_ts"))
    inside = Window.partitionBy(*keys, "chunk").orderBy("call_ts", "call_id")
    contact = F.when(F.col("contacted") == 1, F.struct(F.col("place"), F.col("call_ts")))
    hourly = (calls.withColumn("place", F.row_number().over(inside) - 1).groupBy(*keys, "chunk")
              .agg(F.count(F.lit(1)).alias("attempts"), F.min(contact).alias("contact")))
    earlier = F.sum("attempts").over(Window.partitionBy(*keys).orderBy("chunk")) - F.col("attempts")
    first = F.when(F.col("contact").isNotNull(), F.struct(
        F.col("chunk"), (F.col("earlier") + F.col("contact.place")).alias("before"), F.col("contact.call_ts").alias("ts")))
    return (hourly.withColumn("earlier", earlier).groupBy(*keys)
            .agg(F.sum("attempts").alias("total_attempts"), F.min(first).alias("first"))
            .select(*keys, "total_attempts", F.coalesce("first.before", "total_attempts").alias("attempts_before"),
                    F.col("first.ts").alias("first_contact_ts")))


def contact_stage(has_call: str = "has_call") -> F.Column:
    """Funnel stage reached by a best call; 'not_called' when there is none.

    `has_call` names a boolean column that is true exactly when a best call exists.
    """
    return (F.when(~F.coalesce(F.col(has_call), F.lit(False)), F.lit("not_called"))
             .when(flag("effective") == 1, F.lit("effective"))
             .when(flag("contacted") == 1, F.lit("contacted_not_effective"))
             .when(flag("managed") == 1, F.lit("managed_not_contacted"))
             .otherwise(F.lit("not_managed")))
