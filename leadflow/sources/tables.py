"""Declared schemas of the five raw sources, and how to read and conform them.

Sources are read with an explicit schema so that a drifting extract fails fast
instead of silently changing types. Phones and identity documents are text,
never numbers; periods are `yyyyMM` text; timestamps carry no time zone.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "lead_assignments": _schema(
        ("period", S), ("campaign", S), ("phone", S), ("mobile", S), ("doc_id", S),
        ("customer_name", S), ("address", S), ("zone", S), ("segment", S),
        ("arpu", D), ("loaded_at", TS),
    ),
    "dial_attempts": _schema(
        ("call_id", L), ("phone", S), ("period", S), ("campaign", S), ("status", S),
        ("managed", I), ("contacted", I), ("effective", I), ("priority", I), ("call_ts", TS),
    ),
    "dialer_log": _schema(
        ("log_id", L), ("phone", S), ("campaign_id", S), ("status", S),
        ("duration_s", I), ("call_ts", TS), ("agent_user", S),
    ),
    "dispositions": _schema(("status", S), ("label", S), ("contact_type", S)),
    "home_sales": _schema(
        ("sale_phone", S), ("doc_id", S), ("sale_ts", TS), ("sale_ts_alt", TS), ("plan", S),
        ("internet", I), ("voice", I), ("tv", I),
    ),
    "agent_bookings": _schema(("booking_id", L), ("phone", S), ("agent_user", S), ("status", S), ("booked_ts", TS)),
    "shop_orders": _schema(("order_id", L), ("phone", S), ("doc_id", S), ("ordered_ts", TS), ("plan", S)),
}

# The source system's own table for each source, and its column names where they differ.
RAW_TABLES: dict[str, tuple[str, dict[str, str]]] = {
    "lead_assignments": ("raw_leads", {
        "periodo": "period", "NombreCampana": "campaign", "telenum": "phone", "Celular1": "mobile",
        "NumeroIdentificacion": "doc_id"}),
    "dial_attempts": ("raw_attempts", {
        "phone_number_dialed": "phone", "periodo": "period", "campana": "campaign", "gestionado": "managed",
        "contacto": "contacted", "contacto_efectivo": "effective", "prioridad": "priority", "call_date": "call_ts"}),
    "dialer_log": ("raw_dialer_log", {
        "phone_number_dialed": "phone", "length_in_sec": "duration_s", "call_date": "call_ts"}),
    "dispositions": ("raw_dispositions", {
        "STATUS": "status", "CONCATENADO": "label", "TIPO_CONTACTO": "contact_type"}),
    "home_sales": ("raw_sales", {
        "NUMERO_DE_VENTA": "sale_phone", "cedula_cliente": "doc_id", "FECHA_DE_VENTA": "sale_ts",
        "fecha_venta": "sale_ts_alt", "ptar": "plan", "INTERNET": "internet", "VOZ": "voice", "TV": "tv"}),
}


#: The sources that every campaign has; the other tables are kept by hand beside them.
SOURCE_NAMES = tuple(RAW_TABLES)


@dataclass(frozen=True)
class Sources:
    """The five conformed source tables of a campaign."""

    leads: DataFrame
    attempts: DataFrame
    dialer: DataFrame
    dispositions: DataFrame
    sales: DataFrame


def table_path(location: str, name: str) -> str:
    """Path of one source table below a folder of Parquet extracts."""
    return f"{location.rstrip('/')}/{name}.parquet"


_complete: set[tuple[str, str]] = set()


def _require_columns(spark: SparkSession, name: str, path: str) -> None:
    """Raise an error if the files at `path` lack a declared column, which Spark would read as NULLs.

    Each path is looked at once in a session, since it takes a file's footer.
    """
    key = (spark.sparkContext.applicationId, path)
    if key not in _complete:
        present = {column.lower() for column in spark.read.parquet(path).columns}
        missing = [column for column in SCHEMAS[name].names if column not in present]
        if missing:
            raise ValueError(f"{path} lacks the columns {missing}")
        _complete.add(key)


def read_source(spark: SparkSession, name: str, location: str, fmt: str = "parquet",
                options: Mapping[str, str] | None = None, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Read one raw source with its declared schema. A declared column that it lacks is an error.

    `mapping` goes from raw to working column names, for databases and formats other than
    Parquet.

    `location` is a folder of extracts for file formats, or a JDBC URL with
    `fmt="jdbc"`; for JDBC the caller passes `dbtable`, credentials and, for a
    parallel read, `partitionColumn`/`lowerBound`/`upperBound`/`numPartitions`
    in `options`.
    """
    if fmt == "jdbc":
        df = spark.read.format("jdbc").option("url", location).options(**(options or {})).load()
        return conform(df, mapping or {}, SCHEMAS[name], required=True)
    reader = spark.read.options(**(options or {}))
    if fmt == "parquet":
        _require_columns(spark, name, table_path(location, name))
        return reader.schema(SCHEMAS[name]).parquet(table_path(location, name))
    df = reader.format(fmt).load(table_path(location, name))
    return conform(df, mapping or {}, SCHEMAS[name], required=True)


def read_raw(spark: SparkSession, name: str, location: str) -> DataFrame:
    """One source from the source system's own extract below `location`, with working names, declared types and any extra columns."""
    table, mapping = RAW_TABLES[name]
    return conform(spark.read.parquet(table_path(location, table)), mapping, SCHEMAS[name], required=True)


def conform(df: DataFrame, mapping: Mapping[str, str], schema: T.StructType, required: bool = False) -> DataFrame:
    """Rename raw columns to working names and cast them to the declared types.

    `mapping` goes from raw name to working name; raw names may hold spaces,
    accents or mixed case. Declared columns missing from the input are an error if
    `required`, and added as NULL otherwise; columns outside the schema are kept unchanged after the declared ones.
    A text period such as `202607.0` is not expected: periods are cast to text
    as they are, so a numeric `202607` becomes `'202607'`.
    """
    renamed = {mapping.get(c, c): c for c in df.columns}
    missing = [name for name in schema.names if name not in renamed]
    if required and missing:
        raise ValueError(f"columns {missing} are missing; the input has {df.columns}")
    declared = []
    for field in schema.fields:
        if field.name in renamed:
            src: Column = F.col(f"`{renamed[field.name]}`")
            if field.name == "period":
                src = _period_text(df.schema[renamed[field.name]].dataType, src)
            declared.append(src.cast(field.dataType).alias(field.name))
        else:
            declared.append(F.lit(None).cast(field.dataType).alias(field.name))
    names = {f.name for f in schema.fields}
    extra = [F.col(f"`{raw}`") for work, raw in renamed.items() if work not in names]
    return df.select(*declared, *extra)


def _period_text(dtype: T.DataType, col: Column) -> Column:
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        return col.cast("string")
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return col.cast("long").cast("string")
    return col


def load_sources(spark: SparkSession, location: str, fmt: str = "parquet",
                 options: Mapping[str, Mapping[str, str]] | None = None,
                 mappings: Mapping[str, Mapping[str, str]] | None = None) -> Sources:
    """Read the five raw sources at `location` once, with declared schemas.

    `fmt` is that of `read_source`, and `options` and `mappings` hold its arguments for each
    source by name; for a database these name the table and how to read it in parallel.
    """
    def read(name: str) -> DataFrame:
        return read_source(spark, name, location, fmt, (options or {}).get(name), (mappings or {}).get(name))

    return Sources(leads=read("lead_assignments"), attempts=read("dial_attempts"), dialer=read("dialer_log"),
                   dispositions=read("dispositions"), sales=read("home_sales"))
