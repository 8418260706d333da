"""CSV files in the drop-folder layout: one header row, fields bound by position.

Writing keeps text exactly as stored (no trimming), quotes a field that
holds a comma or a quote, and doubles quotes inside quoted fields as in RFC
4180. Reading binds columns by position with an all-text schema, so the
header's names never matter, and casts explicitly afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PRODUCTION_HEADER = ["date", "sku", "category", "qty_produced", "qty_defective"]
DELIVERY_HEADER = ["date", "sku", "store_id", "qty_delivered"]

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_export(df: DataFrame, header: list[str], path: str) -> None:
    """Write ``df`` (columns in file order) as CSV files under ``path``.

    Dates are written as ``yyyy-MM-dd`` and whole numbers as plain digits.
    """
    out = df.select(
        *[
            (
                F.date_format(F.col(c), "yyyy-MM-dd")
                if dict(df.dtypes)[c] == "date"
                else F.col(c).cast("string")
            ).alias(h)
            for c, h in zip(df.columns, header)
        ]
    )
    out.write.options(**_CSV_OPTIONS).mode("errorifexists").csv(path)


def read_export(spark: SparkSession, path: str, header: list[str]) -> DataFrame:
    """Read CSV export files by position as text columns named by ``header``.

    A quoted field may hold line breaks, so each file is read by one task.
    """
    schema = ", ".join(f"`{h}` string" for h in header)
    return spark.read.options(**_CSV_OPTIONS, multiLine=True).schema(schema).csv(path)


def export_production(production: DataFrame, path: str) -> DataFrame:
    """Write the production table as drop-folder CSV and read it back typed."""
    cols = ["production_date", "sku", "category", "qty_produced", "qty_defective"]
    write_export(production.select(*cols), PRODUCTION_HEADER, path)
    raw = read_export(production.sparkSession, path, PRODUCTION_HEADER)
    return raw.select(
        F.to_date("date", "yyyy-MM-dd").alias("production_date"),
        "sku",
        "category",
        F.col("qty_produced").cast("bigint").alias("qty_produced"),
        F.col("qty_defective").cast("bigint").alias("qty_defective"),
    )


def export_deliveries(deliveries: DataFrame, path: str) -> DataFrame:
    """Write the delivery table as drop-folder CSV and read it back typed."""
    cols = ["delivery_date", "sku", "store_id", "qty_delivered"]
    write_export(deliveries.select(*cols), DELIVERY_HEADER, path)
    raw = read_export(deliveries.sparkSession, path, DELIVERY_HEADER)
    return raw.select(
        F.to_date("date", "yyyy-MM-dd").alias("delivery_date"),
        "sku",
        "store_id",
        F.col("qty_delivered").cast("bigint").alias("qty_delivered"),
    )
