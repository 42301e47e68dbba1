"""Where jobs keep their outputs and checkpoints: below the cluster's shared
checkpoint folder (`spark.checkpoint.dir`), never on a machine-local disk."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir` (or set with setCheckpointDir).

    Where neither is set it becomes a folder in the warehouse, which is shared, too.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path below the shared folder; with `fresh`, a new unique sub-folder."""
    path = "/".join([shared_root(spark), "leadflow", *parts])
    return f"{path}/{uuid.uuid4().hex}" if fresh else path


def stored(df: DataFrame) -> DataFrame:
    """`df` written to a new folder of the shared one and read back, which cuts its lineage.

    Unlike a checkpoint, whose size estimate is that of the plan behind it and multiplies
    with every join, the table has the size of its files; steps that repeat need that.
    """
    path = work_path(df.sparkSession, "steps", fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Raised whenever jobs store their results in another way, so that they start anew and don't misread old ones.
LAYOUT = 3


def resumable_path(spark: SparkSession, name: str, *inputs: object) -> str:
    """The same folder in every run of job `name` with equal `inputs`, so that a stopped run can go on.

    It lies in the configured folder itself, since Spark adds a new one below it for each session.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or shared_root(spark)
    key = hashlib.sha256(repr((LAYOUT, *inputs)).encode()).hexdigest()[:16]
    return f"{root.rstrip('/')}/leadflow/{name}/{key}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster file system (any Hadoop scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
