"""Scalar column expressions: phone validity, text folding, safe ratios, flags.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.config import OTHER_PLAN_GROUP, PLAN_GROUPS

# Accented capitals folded to their plain letter before substring tests.
ACCENTED = "ÁÉÍÓÚÜÑ"
PLAIN = "AEIOUUN"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_phone(c: str | Column, length: int = 10) -> Column:
    """True when the text has exactly `length` UTF-8 bytes; no trimming, NULL is false."""
    return F.coalesce(F.octet_length(col_(c)) == F.lit(length), F.lit(False))


def fold_text(c: str | Column) -> Column:
    """Upper-case the text and drop the accents of Á É Í Ó Ú Ü Ñ."""
    return F.translate(F.upper(col_(c)), ACCENTED, PLAIN)


def fold_literal(text: str) -> str:
    """The same folding as `fold_text`, for a literal pattern."""
    return text.upper().translate(str.maketrans(ACCENTED, PLAIN))


def sql_text(text: str) -> str:
    """A SQL string literal for `text`."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def flag(c: str | Column) -> Column:
    """A 0/1 flag with NULL read as 0."""
    return F.coalesce(col_(c), F.lit(0))


def safe_ratio(num: str | Column, den: str | Column, scale: int = 1) -> Column:
    """`scale * num / den` as an exact decimal rounded half up to 2 places.

    NULL when the divisor is 0 or NULL. Both must be whole numbers of 0 or more. The
    hundredths are counted in whole numbers, so nothing is rounded twice.
    """
    twice = F.nullif(col_(den).cast("long"), F.lit(0)) * 2
    halves = col_(num).cast("long") * (200 * scale) + col_(den).cast("long")
    return (halves - halves % twice) / twice / 100


def service_count(internet: str = "internet", voice: str = "voice", tv: str = "tv") -> Column:
    """Services sold on one sale: internet + voice + TV, NULL as 0."""
    return flag(internet) + flag(voice) + flag(tv)


def plan_group(c: str | Column = "plan", groups: dict[str, tuple[str, ...]] = PLAN_GROUPS) -> Column:
    """Plan group by exact text: listed codes form their group, all else 'other'."""
    expr = None
    for group, codes in groups.items():
        cond = col_(c).isin(*codes)
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr.otherwise(F.lit(OTHER_PLAN_GROUP))


def yes_no(cond: Column) -> Column:
    """'SI' when the condition holds, else 'NO' (NULL is 'NO')."""
    return F.when(cond, F.lit("SI")).otherwise(F.lit("NO"))


def period_of(ts: str | Column) -> Column:
    """`yyyyMM` text of a timestamp."""
    return F.date_format(col_(ts), "yyyyMM")


def refresh_stamp(ts: str | Column) -> Column:
    """Day-first, 12-hour refresh stamp shown on the dashboard."""
    return F.date_format(col_(ts), "dd/MM/yyyy hh:mm:ss a")
