"""Spark session helpers and the shared working folder.

Jobs that must write intermediate tables (a warehouse, a CSV export, a
stream's checkpoint) put them under the folder the cluster names in
``spark.checkpoint.dir``. On a cluster that folder is shared storage, so
work written there survives the loss of an executor.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Rows of a lookup that tasks hold in memory at most: about 100 MB of short rows.
LOOKUP_ROWS = 2_000_000

# How tasks read and write while many lines are loaded.
LOAD_SETTINGS = {
    # A task keeps a file open in each folder of a partitioned table. Else it sorts its rows by
    # folder first, and spills them. Only the rows left after so many folders are sorted.
    "spark.sql.maxConcurrentOutputFileWriters": "100",
    # Lines take a few bytes each when stored, so the usual 128 MB are tens of millions of
    # them, and the lines of a short time would keep only a few tasks busy.
    "spark.sql.files.maxPartitionBytes": "8MB",
}


def build_session(
    app_name: str = "plantline",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    driver_memory: str | None = None,
) -> SparkSession:
    """Create or fetch a session with adaptive execution switched on.

    ``checkpoint_dir`` is applied only when the session has none yet, so a
    cluster's own shared folder always wins.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not shared_folder(spark, required=False):
        use_checkpoint_dir(spark, checkpoint_dir)
    return spark


def use_checkpoint_dir(spark: SparkSession, path: str) -> None:
    """Name ``path`` as the session's checkpoint folder."""
    spark.sparkContext.setCheckpointDir(path)


def shared_folder(spark: SparkSession, required: bool = True) -> str | None:
    """Return the session's checkpoint folder.

    Read from ``spark.checkpoint.dir`` first, then from the SparkContext.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    path = jdir.get() if jdir.isDefined() else spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not path and required:
        raise RuntimeError(
            "this job writes tables; set spark.checkpoint.dir to a shared folder first"
        )
    return path


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A folder path under the shared folder that no earlier run used."""
    root = shared_folder(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str = "table", under: str | None = None) -> DataFrame:
    """Compute ``df`` once, write it to the shared folder and read it back.

    Used for small derived tables (such as the production table, one row per
    SKU and day) that a plan reads several times. Reading the written table
    cuts the lineage, and because the folder is shared storage a lost
    executor never forces the whole input to be recomputed.
    """
    spark = df.sparkSession
    path = f"{under.rstrip('/')}/{label}" if under else new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def as_lookup(rows: DataFrame) -> DataFrame:
    """``rows``, a short list that many lines are joined with, sent to the lines.

    Left to its size limit, Spark shuffles and sorts every line as soon as the list
    takes more than a few hundred thousand or million bytes. A list of more than
    ``LOOKUP_ROWS`` rows is left to Spark.
    """
    return F.broadcast(rows) if rows.count() <= LOOKUP_ROWS else rows


@contextmanager
def load_settings(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside use ``LOAD_SETTINGS``; the session's own settings come back after them."""
    before = {key: spark.conf.get(key) for key in LOAD_SETTINGS}
    try:
        for key, value in LOAD_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this process created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
