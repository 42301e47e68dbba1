"""The calling floor: what agents booked against what the dialer logged, how busy they
were, how many attempts pay off, unusual days, and orders taken elsewhere.

Each takes DataFrames with the declared schemas and returns a lazy DataFrame; matching
bookings and comparing agents run their rounds at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.config import PLACEHOLDER_DOCS
from leadflow.functions.expressions import flag, valid_phone
from leadflow.operators.calls import dedupe_attempts, first_contacts, ntz_micros
from leadflow.operators.effects import two_way_effects
from leadflow.operators.matching import HOUR_US, closest_pairs, one_error_apart
from leadflow.operators.taxonomy import collapse_taxonomy


def match_bookings(bookings: DataFrame, dialer: DataFrame, within_s: int = 60) -> DataFrame:
    """Every booking and every agent's dialer call once: paired, or alone as `no_call` or `not_booked`.

    Both sides of a pair have the same phone and agent and lie at most `within_s` apart.
    """
    booked = bookings.select("booking_id", "phone", "agent_user", "booked_ts", F.col("status").alias("booked_status")).distinct()
    calls = (dialer.where(F.col("agent_user").isNotNull()).select("log_id", "phone", "agent_user", "call_ts", "status").distinct())
    pairs = closest_pairs(booked.select("phone", "agent_user", F.col("booking_id").alias("id"), ntz_micros("booked_ts").alias("us")),
                          calls.select("phone", "agent_user", F.col("log_id").alias("id"), ntz_micros("call_ts").alias("us")),
                          ["phone", "agent_user"], within_s * 1_000_000)
    both = (booked.select("booking_id", "booked_status").join(pairs.withColumnsRenamed({"left_id": "booking_id", "right_id": "log_id"}),
                                                              "booking_id", "left")
            .join(calls.select("log_id", "status"), "log_id", "full"))
    paired = F.col("gap_us").isNotNull()
    return both.select(
        "booking_id", "log_id",
        F.when(paired, "paired").when(F.col("log_id").isNull(), "no_call").otherwise("not_booked").alias("outcome"), "gap_us",
        F.when(paired, F.coalesce(F.col("booked_status") == F.col("status"), F.lit(False))).alias("same_status"))


def credit_shop_orders(orders: DataFrame, leads: DataFrame, phone_length: int = 10) -> DataFrame:
    """Orders taken in shops with the lead they belong to: by phone, else by document, else by one with a typing error."""
    known = leads.where(valid_phone("phone", phone_length)).select("phone", "doc_id").distinct()
    usable = F.col("doc_id").isNotNull() & ~F.col("doc_id").isin(*PLACEHOLDER_DOCS)
    holders = known.where(usable)
    found = [F.count(F.lit(1)).alias("leads"), F.min("phone").alias("lead_phone")]
    by_phone = known.select("phone").distinct().withColumn("by_phone", F.struct(F.lit(1).cast("long").alias("leads"), F.col("phone").alias("lead_phone")))
    by_doc = holders.groupBy("doc_id").agg(*found).select("doc_id", F.struct("leads", "lead_phone").alias("by_doc"))
    taken = (orders.select("order_id", "phone", F.when(usable, F.col("doc_id")).alias("doc_id")).distinct()
             .join(by_phone, "phone", "left").join(by_doc, "doc_id", "left"))
    mistyped = taken.where("by_phone IS NULL AND by_doc IS NULL AND doc_id IS NOT NULL").select("doc_id")
    by_typo = (one_error_apart(mistyped, holders.select(F.col("doc_id").alias("meant"))).join(holders.withColumnRenamed("doc_id", "meant"), "meant")
               .select("doc_id", "phone").distinct().groupBy("doc_id").agg(*found)
               .select("doc_id", F.struct("leads", "lead_phone").alias("by_typo")))
    match = F.coalesce("by_phone", "by_doc", "by_typo")
    return taken.join(by_typo, "doc_id", "left").select(
        "order_id", F.when(F.col("by_phone").isNotNull(), "phone").when(F.col("by_doc").isNotNull(), "document")
        .when(F.col("by_typo").isNotNull(), "typo").otherwise("none").alias("match"),
        F.coalesce(match["leads"], F.lit(0).cast("long")).alias("leads"),
        F.when(match["leads"] == 1, match["lead_phone"]).alias("lead_phone"))


def _timestamp(us: Column) -> Column:
    """A zone-less timestamp from microseconds since 1970."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=(us / F.lit(1_000_000).cast("decimal(20,0)")).cast("decimal(18,6)"))


def agents_on_call(dialer: DataFrame) -> DataFrame:
    """For each hour with calls: the most agents busy at once, since when, and the seconds that agents were busy.

    Calls are cut at full hours, and each agent's overlapping calls joined within the hour.
    Starts and ends then change the number of busy agents; it is summed up minute by
    minute first and within each minute after that, so no hour is one task's work.
    """
    start = ntz_micros("call_ts")
    calls = (dialer.where(F.col("agent_user").isNotNull() & (F.col("duration_s") > 0))
             .select("agent_user", start.alias("start"), (start + F.col("duration_s").cast("long") * 1_000_000).alias("end")).distinct())
    hours = (calls.withColumn("hour", F.explode(F.sequence(F.floor(F.col("start") / HOUR_US), F.floor((F.col("end") - 1) / HOUR_US))))
             .select("agent_user", "hour", F.greatest("start", F.col("hour") * HOUR_US).alias("start"),
                     F.least("end", (F.col("hour") + 1) * HOUR_US).alias("end")))
    in_order = Window.partitionBy("agent_user", "hour").orderBy("start", "end")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    busy = (hours.withColumn("opens", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("agent_user", "hour", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    changes = (busy.select("hour", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), (F.col("end") - F.col("start")).alias("busy_us")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("busy_us")))))
        .groupBy("hour", "at", F.floor(F.col("at") / 60_000_000).alias("minute")).agg(F.sum("change").alias("change"), F.sum("busy_us").alias("busy_us")))
    minutes = changes.groupBy("hour", "minute").agg(F.sum("change").alias("total"))
    earlier = (F.sum("total").over(Window.partitionBy("hour").orderBy("minute")) - F.col("total")).alias("earlier")
    agents = F.col("earlier") + F.sum("change").over(Window.partitionBy("hour", "minute").orderBy("at"))
    return (changes.join(minutes.select("hour", "minute", earlier), ["hour", "minute"]).withColumn("agents", agents)
            .groupBy("hour").agg(F.max("agents").alias("peak_agents"), F.min(F.struct(-F.col("agents"), F.col("at"))).alias("peak"),
                                 F.sum("busy_us").alias("busy_us"))
            .select(_timestamp(F.col("hour") * HOUR_US).alias("hour"), "peak_agents", _timestamp(F.col("peak.at")).alias("peak_ts"),
                    (F.col("busy_us") / 1_000_000).alias("busy_s")))


def first_contact_curve(attempts: DataFrame) -> DataFrame:
    """The chance that the first, second or any later attempt reaches a customer, by period and call campaign.

    A phone's attempts in a period and campaign are one series. It counts up to its first
    contact or its last attempt, so phones never reached lower the chance only as far as
    they were dialled. Series are counted by length, and numbers of attempts at which none
    ends are filled in afterwards.
    """
    group = ["period", "campaign"]
    calls = dedupe_attempts(attempts.where(F.col("phone").isNotNull()), "phone", *group, "contacted", "call_ts")
    length = F.when(F.col("first_contact_ts").isNull(), F.col("total_attempts")).otherwise(F.col("attempts_before") + 1)
    lengths = (first_contacts(calls, ["phone", *group]).groupBy(*group, length.alias("last"))
               .agg(F.count(F.lit(1)).alias("series"), F.count("first_contact_ts").alias("reached")))
    by_length, longest_first = (Window.partitionBy(*group).orderBy(order) for order in (F.col("last"), F.desc("last")))
    curve = (lengths.withColumn("at_risk", F.sum("series").over(longest_first))
             .withColumn("missed", F.product(1 - F.col("reached") / F.col("at_risk")).over(by_length))
             .withColumns({"missed_before": F.lag("missed", 1, 1.0).over(by_length), "after": F.lag("last", 1, 0).over(by_length)})
             .withColumn("attempt_no", F.explode(F.sequence(F.col("after") + 1, F.col("last")))))
    ends = F.col("attempt_no") == F.col("last")
    return (curve.withColumn("reached", F.when(ends, F.col("reached")).otherwise(0))
            .select(*group, "attempt_no", "at_risk", "reached", (F.col("reached") / F.col("at_risk")).alias("chance"),
                    (1 - F.when(ends, F.col("missed")).otherwise(F.col("missed_before"))).alias("reached_by")))


def abnormal_call_days(attempts: DataFrame, days_around: int = 7, limit: float = 3.5) -> DataFrame:
    """Each campaign's attempts, contacts and effective contacts by day, marked where they are far from usual.

    Usual is the median of the days around plus what the weekday usually adds to it; far is
    `limit` times the usual distance. Medians keep single bad days from hiding themselves.
    """
    daily = (dedupe_attempts(attempts, "campaign", "contacted", "effective", "call_ts")
             .groupBy("campaign", F.to_date("call_ts").alias("day"))
             .agg(F.count(F.lit(1)).alias("attempts"), F.sum(flag("contacted")).cast("long").alias("contacts"),
                  F.sum(flag("effective")).cast("long").alias("effective")))
    every = daily.groupBy("campaign").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    measures = F.inline(F.array(*(F.struct(F.lit(name).alias("measure"), F.coalesce(name, F.lit(0).cast("long")).alias("value"))
                                  for name in ("attempts", "contacts", "effective"))))
    series = ["campaign", "measure"]
    around = Window.partitionBy(*series).orderBy("day").rowsBetween(-days_around, days_around)
    value, expected = F.col("value"), F.col("expected")
    usual = (every.join(daily, ["campaign", "day"], "left").select("campaign", "day", measures)
             .withColumn("trend", F.percentile("value", 0.5).over(around))
             .withColumn("expected", F.col("trend") + F.median(value - F.col("trend")).over(Window.partitionBy(*series, F.dayofweek("day"))))
             .withColumn("spread", F.median(F.abs(value - expected)).over(Window.partitionBy(*series)))
             .withColumn("score", (value - expected) / F.nullif(1.4826 * F.col("spread"), F.lit(0.0))))
    return usual.select(*series, "day", "value", "expected", "score", F.coalesce(F.abs("score") > limit, F.lit(False)).alias("abnormal"))


def agent_skill(dialer: DataFrame, dispositions: DataFrame, effective_type: str, ridge: float = 5.0) -> DataFrame:
    """Each agent's rate of effective contacts, as it is and allowing for how hard their customers are to win over."""
    effective = collapse_taxonomy(dispositions).select("status", (F.col("contact_type") == effective_type).alias("effective"))
    calls = (dialer.where(F.col("agent_user").isNotNull() & F.col("phone").isNotNull())
             .select("log_id", "agent_user", "phone", "status").distinct().join(effective, "status", "left")
             .select("agent_user", "phone", F.coalesce(F.col("effective").cast("int"), F.lit(0)).alias("effective")))
    mean = calls.agg(F.avg("effective")).first()[0] or 0.0
    effects = two_way_effects(calls.withColumn("above", F.col("effective") - F.lit(mean)), "agent_user", "phone", "above", ridge)
    rates = calls.groupBy("agent_user").agg(F.count(F.lit(1)).alias("calls"), F.avg("effective").alias("raw_rate"))
    return rates.join(effects, "agent_user").select("agent_user", "calls", "raw_rate", (F.lit(mean) + F.col("effect")).alias("adjusted_rate"))
