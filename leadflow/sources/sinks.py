"""Report sinks: the delimited lead export and the JSON dashboard document."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\r\n",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_csv(df: DataFrame, path: str, sold_col: str = "sold", sold_value: str = "SI") -> dict[str, int]:
    """Write a semicolon-delimited UTF-8 export with header, empty NULLs and CRLF
    line ends, and return its control totals (rows written, rows marked sold).

    The totals are observed while the executors write, so the export is read
    once; nothing is collected on the driver but the two counts.
    """
    obs = Observation("export_totals")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"),
                          F.count_if(F.col(sold_col) == F.lit(sold_value)).alias("sold_rows"))
    observed.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    totals = obs.get
    return {"rows": int(totals.get("rows", 0)), "sold_rows": int(totals.get("sold_rows", 0))}


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an export back with every column as text and empty fields as ''.

    Values may hold line breaks, so each part file is read by one task.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    df = (spark.read.schema(schema)
          .options(sep=";", header="true", multiLine="true", encoding="UTF-8", quote='"', escape='"',
                   nullValue="\u0000", emptyValue="", ignoreLeadingWhiteSpace="false",
                   ignoreTrailingWhiteSpace="false")
          .csv(path))
    return df.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns])


def write_json(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines, numbers as numbers and NULL fields kept."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def write_totals(spark: SparkSession, totals: dict[str, int], path: str) -> None:
    """Store control totals next to an export as a one-line JSON file."""
    spark.createDataFrame([(json.dumps(totals),)], "value string").coalesce(1).write.mode("overwrite").text(path)
