"""Cross-checks between tables: deliveries against good units, calendar gaps,
late backfills, conflicting production copies and repeated delivery lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantline.functions.rates import good_units
from plantline.operators.ingest import ARRIVAL_ORDER
from plantline.operators.ordering import with_prior_max
from plantline.operators.performance import _day, default_period_start, latest_date

PAIR_SUMS_SCHEMA = (
    "date date, sku string, qty_good bigint, qty_delivered bigint, produced boolean"
)
BALANCED = "balanced"
UNDER_DELIVERED = "under_delivered"
OVER_DELIVERED = "over_delivered"
NO_PRODUCTION = "no_production"

LATE_GRACE_DAYS = 7


def pair_sums(production: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Good and delivered units of every (date, SKU); sums of parts of the tables add up.

    ``produced`` tells whether the pair has a production row.
    """
    none = F.lit(0).cast("bigint")
    good = production.select(
        F.col("production_date").alias("date"),
        "sku",
        good_units("qty_produced", "qty_defective").alias("qty_good"),
        none.alias("qty_delivered"),
        F.lit(True).alias("produced"),
    )
    delivered = deliveries.select(
        F.col("delivery_date").alias("date"),
        "sku",
        none.alias("qty_good"),
        "qty_delivered",
        F.lit(False).alias("produced"),
    )
    return _added(good.unionByName(delivered))


def _added(sums: DataFrame) -> DataFrame:
    return sums.groupBy("date", "sku").agg(
        F.sum("qty_good").alias("qty_good"),
        F.sum("qty_delivered").alias("qty_delivered"),
        F.max("produced").alias("produced"),
    )


def reconciliation_of_sums(sums: DataFrame) -> DataFrame:
    """``delivery_reconciliation`` from any number of ``pair_sums``."""
    difference = F.col("qty_delivered") - F.col("qty_good")
    status = (
        F.when(~F.col("produced"), F.lit(NO_PRODUCTION))
        .when(difference == 0, F.lit(BALANCED))
        .when(difference < 0, F.lit(UNDER_DELIVERED))
        .otherwise(F.lit(OVER_DELIVERED))
    )
    return _added(sums).select(
        "date",
        "sku",
        "qty_good",
        "qty_delivered",
        difference.alias("difference"),
        status.alias("status"),
    )


def delivery_reconciliation(production: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered units against good units for every (date, SKU) on either side.

    Both tables are reduced map-side in one aggregation, so the large delivery
    table is never shuffled whole and nothing is joined.
    """
    return reconciliation_of_sums(pair_sums(production, deliveries))


def missing_production_days(production: DataFrame, start=None, end=None) -> DataFrame:
    """Monday-to-Saturday dates in a range on which a SKU has no row.

    Each distinct SKU expands to the range's working days with ``sequence``
    (no join of SKUs against a calendar table); an anti-join on the range's
    rows then removes the days that were produced.
    """
    lo = _day(start, default_period_start(production))
    hi = _day(end, latest_date(production))
    skus = production.select("sku").distinct()
    calendar = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))
    days = skus.select("sku", F.explode(calendar).alias("missing_date"))
    working = days.filter(F.dayofweek("missing_date") != 1)  # 1 is Sunday
    produced = production.filter(F.col("production_date").between(lo, hi)).select(
        "sku", F.col("production_date").alias("missing_date")
    )
    return working.join(produced, ["sku", "missing_date"], "left_anti")


def late_arrivals(production_winners: DataFrame, grace_days: int = LATE_GRACE_DAYS) -> DataFrame:
    """Stored rows whose file arrived after later dates were already loaded.

    ``latest_before`` is the latest production date among rows from files
    strictly earlier in arrival order. Files are reduced to one row each
    (their latest date), and the running maximum over files is computed
    without gathering them into one task.
    """
    per_file = production_winners.groupBy("file_id", "dropped_at").agg(
        F.max("production_date").alias("_file_latest")
    )
    prior = with_prior_max(
        per_file, [F.asc("dropped_at"), F.asc("file_id")], "_file_latest", "latest_before"
    ).select("file_id", "latest_before")
    rows = production_winners.join(prior, "file_id")
    days_behind = F.datediff("latest_before", "production_date")
    return rows.filter(days_behind >= grace_days).select(
        "sku",
        "production_date",
        "file_id",
        "dropped_at",
        "latest_before",
        days_behind.alias("days_behind"),
    )


def production_key_conflicts(accepted: DataFrame) -> DataFrame:
    """Keys whose accepted copies disagree, with the kept and the last numbers.

    ``accepted`` holds accepted production lines, one per line, with their
    arrival order columns.
    """
    triple = F.struct("category", "qty_produced", "qty_defective")
    ordered = F.struct(*ARRIVAL_ORDER, "qty_produced", "qty_defective")
    per_key = accepted.groupBy("production_date", "sku").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(triple).alias("versions"),
        F.min(ordered).alias("_kept"),
        F.max(ordered).alias("_last"),
    )
    return per_key.filter(F.col("versions") > 1).select(
        "production_date",
        "sku",
        "copies",
        "versions",
        F.col("_kept.qty_produced").alias("kept_produced"),
        F.col("_kept.qty_defective").alias("kept_defective"),
        F.col("_last.qty_produced").alias("last_produced"),
        F.col("_last.qty_defective").alias("last_defective"),
    )


def repeated_delivery_lines(deliveries: DataFrame) -> DataFrame:
    """Delivery records stored more than once, with their copy and file counts.

    Equal records meet by one shuffle, which serves the counts per file and those over all files.
    """
    key = ["delivery_date", "sku", "store_id", "qty_delivered"]
    per_file = deliveries.select(*key, "file_id").repartition(*key).groupBy(*key, "file_id")
    return (
        per_file.agg(F.count(F.lit(1)).alias("_lines"))
        .groupBy(*key)
        .agg(F.sum("_lines").alias("copies"), F.count("file_id").alias("files"))
        .filter(F.col("copies") > 1)
    )


def delivery_store_shares(production: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each store's share of a day's deliveries, and its part of the surplus.

    What all stores got of a SKU beyond the day's good units is its surplus;
    each store bears it in proportion to what it got. Delivery lines are summed
    per (date, SKU, store) first, so later steps see at most one row per store.
    They are brought together by (date, SKU) once, for all steps that need it.
    """
    lines = deliveries.select("delivery_date", "sku", "store_id", "qty_delivered")
    per_store = lines.repartition("delivery_date", "sku").groupBy("delivery_date", "sku", "store_id").agg(
        F.sum("qty_delivered").alias("_units")
    )
    good = production.select(
        F.col("production_date").alias("delivery_date"),
        "sku",
        F.greatest(good_units("qty_produced", "qty_defective"), F.lit(0)).alias("_good"),
    )
    all_stores = F.sum("_units").over(Window.partitionBy("delivery_date", "sku"))
    surplus = F.col("_all") - F.coalesce("_good", F.lit(0))
    parts = per_store.withColumn("_all", all_stores).join(good, ["delivery_date", "sku"], "left")
    borne = surplus.cast("double") * F.col("_units") / F.col("_all")
    part = F.when(surplus > 0, borne).otherwise(F.lit(0.0))
    stores = parts.groupBy("delivery_date", "store_id").agg(
        F.sum("_units").alias("qty_delivered"), F.sum(part).alias("surplus_units")
    )
    day = F.sum("qty_delivered").over(Window.partitionBy("delivery_date"))
    return stores.select(
        "delivery_date",
        "store_id",
        "qty_delivered",
        (F.try_divide("qty_delivered", day) * F.lit(100.0)).alias("share_pct"),
        "surplus_units",
    )
