"""File-level operators: routing with arrival order, and stamped landing names.

A dropped name may be reused by every weekly export, so a file is never
identified by its name. Each file keeps a landing name made of its stem,
its drop time to the second and its suffix, plus a counter when several
files would get the same name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.operators.ordering import with_group_position, with_position
from plantline.sources.drop_tables import DELIVERY, PRODUCTION, routed_files

STAMP_FORMAT = "yyyyMMdd_HHmmss"


def route_drop_files(files: DataFrame) -> DataFrame:
    """Target table of every dropped file and its 1-based place in arrival order."""
    routed = routed_files(files)
    ranked = with_position(routed, [F.asc("dropped_at"), F.asc("file_id")], "arrival_rank")
    return ranked.select("file_id", "file_name", "target", "arrival_rank")


def landing_names(files: DataFrame) -> DataFrame:
    """A unique stamped landing name for every file that loads.

    ``delivery_log.csv`` dropped at 2024-01-07 06:15:02 lands as
    ``delivery_log_20240107_061502.csv``; the k-th file (k >= 2, in arrival
    order) to get the same name has ``_k`` before the suffix.
    """
    loads = routed_files(files).filter(F.col("target").isin(PRODUCTION, DELIVERY))
    name = F.col("file_name")
    has_dot = name.contains(".")
    stem = F.when(has_dot, F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)
    suffix = F.when(has_dot, F.regexp_extract(name, r"(\.[^.]*)$", 1)).otherwise(F.lit(""))
    stamped = loads.select(
        "file_id",
        "file_name",
        "dropped_at",
        F.concat(stem, F.lit("_"), F.date_format("dropped_at", STAMP_FORMAT)).alias("_stamped"),
        suffix.alias("_suffix"),
    ).withColumn("_base", F.concat("_stamped", "_suffix"))
    numbered = with_group_position(
        stamped, ["_base"], [F.asc("dropped_at"), F.asc("file_id")], "_k"
    )
    landing = F.when(F.col("_k") == 1, F.col("_base")).otherwise(
        F.concat("_stamped", F.lit("_"), F.col("_k").cast("string"), "_suffix")
    )
    return numbered.select("file_id", "file_name", landing.alias("landing_name"))
