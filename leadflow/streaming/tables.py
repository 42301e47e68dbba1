"""Result tables of streaming jobs, kept as Parquet partitions that are replaced whole."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow.sources.storage import path_exists, stored
from leadflow.sources.tables import table_path


def stream_source_path(spark: SparkSession, location: str, name: str) -> str:
    """Path a file stream reads for one source: its folder, or a one-file glob
    when the extract is a single file."""
    path = table_path(location, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


class PartitionedTable:
    """Rows partitioned by `by`, whose partitions are replaced as they are written again.

    With a partition for each micro-batch, a replayed batch replaces what it wrote before.
    `combine` is applied to the stored rows when the table is read.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, by: tuple[str, ...] = ("batch",),
                 combine: Callable[[DataFrame], DataFrame] = lambda rows: rows):
        self.spark, self.path, self.by, self.combine = spark, path.rstrip("/"), by, combine
        kinds = [T.StructField(c, T.LongType() if c == "batch" else T.StringType()) for c in by]
        self.columns = schema.names
        self.schema = T.StructType([*schema.fields, *kinds])

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Write `rows`, replacing only the partitions they belong to."""
        if batch_id is not None:
            rows = rows.withColumn("batch", F.lit(batch_id).cast("long"))
        (rows.select(*self.schema.names).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*self.by).parquet(self.path))

    def rows(self) -> DataFrame:
        """Everything stored, with the partition columns."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def current(self) -> DataFrame:
        """The table's present content."""
        return self.combine(self.rows()).select(*self.columns)


class MergedTable:
    """One row for each key, into which every micro-batch is merged as it arrives.

    Rows lie in `buckets` partitions by a hash of the key; more suit larger tables. A batch
    rewrites only the buckets that it has keys of. `combine` turns stored and new rows into
    one row for each key, whatever their order. The rewritten buckets are first written
    ahead, beside the table: a batch that stopped half-way through replacing them is
    finished from there when it is repeated, so it neither loses rows nor counts them twice.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: tuple[str, ...],
                 combine: Callable[[DataFrame], DataFrame], buckets: int = 16):
        self.spark, self.path, self.keys, self.combine, self.buckets = spark, path.rstrip("/"), keys, combine, buckets
        self.columns = schema.names
        self.schema = T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        ahead = f"{self.path}_ahead/{batch_id % 2}"
        logged = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("batch", T.LongType())]))
        repeated = path_exists(self.spark, f"{ahead}/_SUCCESS") and not logged.parquet(ahead).where(F.col("batch") == batch_id).isEmpty()
        if not repeated:
            new = stored(rows.select(*self.columns).withColumn(
                "bucket", F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")))
            touched = [row.bucket for row in new.select("bucket").distinct().collect()]
            both = self.rows().where(F.col("bucket").isin(touched)).unionByName(new)
            merged = self.combine(both.drop("bucket")).select(
                *self.columns, F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int").alias("bucket"))
            merged.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(ahead)
        (logged.parquet(ahead).drop("batch").repartition("bucket").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(self.path))

    def rows(self) -> DataFrame:
        """Everything stored, with the bucket."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def current(self) -> DataFrame:
        """The table's present content."""
        return self.rows().select(*self.columns)
