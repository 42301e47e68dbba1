"""The disposition taxonomy: one row per status, lookups, no-sale reason tags."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.config import REASON_RULES
from leadflow.functions.expressions import ACCENTED, PLAIN, fold_literal, fold_text, sql_text


def collapse_taxonomy(dispositions: DataFrame) -> DataFrame:
    """One row per status; label and contact type each the greatest, taken separately."""
    return dispositions.groupBy("status").agg(
        F.max("label").alias("label"), F.max("contact_type").alias("contact_type"))


def lookup_disposition(df: DataFrame, taxonomy: DataFrame, how: str = "left",
                       cols: tuple[str, ...] = ("label",)) -> DataFrame:
    """Attach taxonomy columns by status. `taxonomy` is already collapsed."""
    return df.join(taxonomy.select("status", *cols), "status", how)


def meets_rule(rule: tuple[str, tuple[str, ...]], label: str = "label") -> F.Column:
    """True when the folded label passes the (mode, texts) substring test; NULL label is false."""
    mode, texts = rule
    tests = [fold_text(label).contains(fold_literal(t)) for t in texts]
    return F.coalesce(reduce(and_ if mode == "all" else or_, tests), F.lit(False))


def reason_column(metric_id: int) -> str:
    return f"r{metric_id}"


def reason_sql(rule: tuple[str, tuple[str, ...]], folded: str) -> str:
    """The reason test as a SQL expression over an already folded label column."""
    mode, texts = rule
    tests = [f"contains({folded}, {sql_text(fold_literal(t))})" for t in texts]
    return "coalesce(" + (" AND " if mode == "all" else " OR ").join(tests) + ", false)"


def tag_reasons(taxonomy: DataFrame, reasons: dict[int, tuple[str, tuple[str, ...]]] = REASON_RULES) -> DataFrame:
    """One boolean column per no-sale reason, plus `reasons`: the ids met, ascending.

    The label is folded once; the eighteen tests are plain SQL expressions over it.
    """
    folded = taxonomy.withColumn("__fl", F.expr(f"translate(upper(label), '{ACCENTED}', '{PLAIN}')"))
    ids = ", ".join(f"CASE WHEN {reason_column(m)} THEN {m} END" for m in sorted(reasons))
    tagged = folded.select("*", *[F.expr(reason_sql(rule, "__fl")).alias(reason_column(m)) for m, rule in reasons.items()])
    return tagged.select("*", F.expr(f"filter(array({ids}), x -> x IS NOT NULL)").alias("reasons")).drop("__fl")
