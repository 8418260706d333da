"""Standard spellings of SKU and store names that exports write in several ways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantline.session import materialize

SKU, STORE = "sku", "store"


def same_name(name: Column, kind: str) -> Column:
    """A text that is equal for all spellings of one SKU or store.

    Outer spaces and case don't count; for stores, neither do zeros that lead a
    number, so ``Store_017`` and `` store_17`` are one store.
    """
    plain = F.lower(F.trim(name))
    return F.regexp_replace(plain, r"(?<![0-9])0+(?=[0-9])", "") if kind == STORE else plain


def standard_names(production_lines: DataFrame, delivery_lines: DataFrame) -> DataFrame:
    """``kind, name, standard, lines`` of every name on the accepted lines.

    The standard is the spelling with the most lines, ties to the lowest by code
    point. Lines are counted per spelling first, so a popular name takes no
    longer than others, and each line is read and checked once.
    """
    made = production_lines.select(F.lit(SKU).alias("kind"), F.col("sku").alias("name"))
    delivered = delivery_lines.select(F.col("sku").alias(SKU), F.col("store_id").alias(STORE))
    names = made.unionByName(delivered.unpivot([], [SKU, STORE], "kind", "name"))
    same = F.when(F.col("kind") == STORE, same_name(F.col("name"), STORE)).otherwise(
        same_name(F.col("name"), SKU)
    )
    # Stored, as the lines would be read again for the standards.
    names = materialize(names.groupBy("kind", "name").agg(F.count(F.lit(1)).alias("lines")), "names")
    names = names.withColumn("same", same)
    best = names.groupBy("kind", "same").agg(
        F.min(F.struct((-F.col("lines")).alias("fewer"), "name")).alias("best")
    )
    return names.join(best, ["kind", "same"]).select(
        "kind", "name", F.col("best.name").alias("standard"), "lines"
    )
