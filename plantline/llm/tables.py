"""Reading corpus tables and storing intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.session import new_work_dir, remove_own_folder

#: Words are runs of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The corpus table ``name`` stored as Parquet under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def with_usable_vectors(df: DataFrame, vector: str) -> DataFrame:
    """Rows whose ``vector`` is a filled array without null or non-finite components."""
    finite = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    return df.filter(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)


class Scratch:
    """Intermediate tables of one job under the session's shared folder.

    Written tables cut the lineage: a lost executor repeats only the tasks
    that read them. ``drop`` removes a table that nothing reads any more.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = new_work_dir(spark, label)
        self._count = 0
        self._paths: dict[int, str] = {}

    def store(self, df: DataFrame, **options: str) -> DataFrame:
        """Write ``df`` once, with the writer's options, and return it as read from storage."""
        self._count += 1
        path = f"{self.root}/{self._count}"
        schema = df.schema
        df.write.options(**options).parquet(path)
        stored = self.spark.read.schema(schema).parquet(path)
        self._paths[id(stored)] = path
        return stored

    def drop(self, stored: DataFrame) -> None:
        remove_own_folder(self.spark, self._paths.pop(id(stored)))
