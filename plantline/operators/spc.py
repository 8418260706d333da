"""Statistical process control on daily defect rates.

Each SKU's control chart is its series of daily defect percentages. The
centre line is their plain mean (every day weighs the same), sigma their
sample standard deviation, and the upper control limit (UCL) the mean
plus ``sigmas`` times sigma. The latest point takes part in its own limits.
A SKU needs ``min_obs`` rows, NULL rates included, before it is checked; a
breach is a non-NULL latest rate strictly above the UCL with sigma above 0.

All SKUs are checked in one aggregation: one scan and one shuffle on
``sku``, with partial aggregation before the shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantline.functions.labels import alert_subject
from plantline.functions.rates import defect_pct
from plantline.operators.ordering import with_rank

SIGMAS = 3.0
MIN_OBS = 10
RATE_SUMS_SCHEMA = (
    "sku string, n_obs bigint, n_rates bigint, mean_rate double, squares double, "
    "least_rate double, most_rate double, latest_date date, latest_rate double"
)


def daily_rates(production: DataFrame) -> DataFrame:
    """``sku, production_date, defect_pct`` for every stored row."""
    return production.select(
        "sku", "production_date", defect_pct("qty_defective", "qty_produced").alias("defect_pct")
    )


def _limit_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n_obs"),
        F.count("defect_pct").alias("n_rates"),
        F.avg("defect_pct").alias("mean_defect_pct"),
        F.stddev_samp("defect_pct").alias("sigma"),
    ]


def _ucl(sigmas: float) -> Column:
    return F.col("mean_defect_pct") + F.lit(float(sigmas)) * F.col("sigma")


def breach(latest: Column, ucl: Column, sigma: Column) -> Column:
    """True only when sigma > 0 and a non-NULL latest rate is strictly above the UCL."""
    return F.coalesce((sigma > 0) & latest.isNotNull() & (latest > ucl), F.lit(False))


def spc_limits(production: DataFrame, sigmas: float = SIGMAS) -> DataFrame:
    """Per SKU: rows, non-NULL rates, mean, sigma and UCL over all its days."""
    return (
        daily_rates(production)
        .groupBy("sku")
        .agg(*_limit_aggs())
        .withColumn("ucl", _ucl(sigmas))
    )


def spc_status(
    production: DataFrame, sigmas: float = SIGMAS, min_obs: int = MIN_OBS
) -> DataFrame:
    """Per SKU with enough history: limits, its own latest point, and the verdict."""
    status = (
        daily_rates(production)
        .groupBy("sku")
        .agg(
            *_limit_aggs(),
            F.max("production_date").alias("latest_date"),
            F.max_by("defect_pct", "production_date").alias("latest_defect_pct"),
        )
        .filter(F.col("n_obs") >= min_obs)
    )
    return _verdicts(status, sigmas)


def rate_sums(production: DataFrame) -> DataFrame:
    """Per SKU, what its rows add to its control chart; see ``status_of_sums``.

    ``squares`` is the sum of squared distances from the mean of these rows.
    """
    return (
        daily_rates(production)
        .groupBy("sku")
        .agg(
            F.count(F.lit(1)).alias("n_obs"),
            F.count("defect_pct").alias("n_rates"),
            F.avg("defect_pct").alias("mean_rate"),
            (F.var_pop("defect_pct") * F.count("defect_pct")).alias("squares"),
            F.min("defect_pct").alias("least_rate"),
            F.max("defect_pct").alias("most_rate"),
            F.max("production_date").alias("latest_date"),
            F.max_by("defect_pct", "production_date").alias("latest_rate"),
        )
    )


def status_of_sums(sums: DataFrame, sigmas: float = SIGMAS, min_obs: int = MIN_OBS) -> DataFrame:
    """``spc_status`` from the ``rate_sums`` of any parts of the production table.

    The spread around the common mean is that around each part's own mean plus
    that of the parts' means. SKUs whose rates are all equal have a spread of
    exactly 0, whatever rounding leaves of it.
    """
    weight = F.col("n_rates") * F.col("mean_rate")
    of_sku = Window.partitionBy("sku")
    mean = F.try_divide(F.sum(weight).over(of_sku), F.sum("n_rates").over(of_sku))
    apart = F.col("mean_rate") - F.col("mean_defect_pct")
    merged = (
        sums.withColumn("mean_defect_pct", mean)
        .groupBy("sku")
        .agg(
            F.sum("n_obs").alias("n_obs"),
            F.sum("n_rates").alias("n_rates"),
            F.first("mean_defect_pct").alias("mean_defect_pct"),
            F.sum(F.col("squares") + F.col("n_rates") * apart * apart).alias("squares"),
            (F.min("least_rate") == F.max("most_rate")).alias("constant"),
            F.max("latest_date").alias("latest_date"),
            F.max_by("latest_rate", "latest_date").alias("latest_defect_pct"),
        )
        .filter(F.col("n_obs") >= min_obs)
    )
    spread = F.when(F.col("constant"), 0.0).otherwise(F.sqrt(F.col("squares") / (F.col("n_rates") - 1)))
    return _verdicts(merged.withColumn("sigma", F.when(F.col("n_rates") > 1, spread)), sigmas)


def _verdicts(limits: DataFrame, sigmas: float) -> DataFrame:
    return limits.withColumn("ucl", _ucl(sigmas)).select(
        "sku",
        "n_obs",
        "mean_defect_pct",
        "sigma",
        "ucl",
        "latest_date",
        "latest_defect_pct",
        breach(F.col("latest_defect_pct"), F.col("ucl"), F.col("sigma")).alias("is_breached"),
    )


def spc_status_as_of(
    production: DataFrame, day: date | str | Column, sigmas: float = SIGMAS, min_obs: int = MIN_OBS
) -> DataFrame:
    """The check as it stood on ``day``: only rows dated up to it count."""
    d = day if isinstance(day, Column) else F.lit(day).cast("date")
    return spc_status(production.filter(F.col("production_date") <= d), sigmas, min_obs)


def spc_series(
    production: DataFrame, sigmas: float = SIGMAS, min_obs: int = MIN_OBS
) -> DataFrame:
    """Control-chart data: each checked SKU's daily rates with its mean and UCL."""
    limits = spc_status(production, sigmas, min_obs).select("sku", "mean_defect_pct", "ucl")
    return daily_rates(production).join(limits, "sku").select(
        "sku", "production_date", "defect_pct", "mean_defect_pct", "ucl"
    )


def spc_history(
    production: DataFrame, sigmas: float = SIGMAS, min_obs: int = MIN_OBS
) -> DataFrame:
    """The verdict every SKU would have had on each of its days, had it been the latest.

    Running count, mean and sample deviation over the SKU's rows up to each
    date; a SKU's rows are one per day, so each window partition stays small.
    """
    w = Window.partitionBy("sku").orderBy("production_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    enough = F.col("n_obs") >= min_obs
    running = daily_rates(production).select(
        "sku",
        "production_date",
        "defect_pct",
        F.count(F.lit(1)).over(w).alias("n_obs"),
        F.avg("defect_pct").over(w).alias("_mean"),
        F.stddev_samp("defect_pct").over(w).alias("_sigma"),
    )
    limits = running.select(
        "sku",
        "production_date",
        "defect_pct",
        "n_obs",
        F.when(enough, F.col("_mean")).alias("mean_defect_pct"),
        F.when(enough, F.col("_sigma")).alias("sigma"),
    ).withColumn("ucl", _ucl(sigmas))
    return limits.withColumn(
        "is_breached", enough & breach(F.col("defect_pct"), F.col("ucl"), F.col("sigma"))
    )


def spc_alerts(status: DataFrame) -> DataFrame:
    """One alert record per breached SKU of an ``spc_status`` result."""
    return status.filter("is_breached").select(
        "sku",
        F.col("latest_date").alias("alert_date"),
        F.col("latest_defect_pct").alias("defect_pct"),
        "ucl",
        alert_subject("sku").alias("subject"),
    )


def spc_alert_history(history: DataFrame) -> DataFrame:
    """Every alert a daily check would have raised, with the SKU's earlier alert count."""
    w = Window.partitionBy("sku").orderBy("production_date")
    return history.filter("is_breached").select(
        "sku",
        F.col("production_date").alias("alert_date"),
        "defect_pct",
        "ucl",
        (F.row_number().over(w) - 1).cast("bigint").alias("prior_alerts"),
    )


def spc_breach_counts(history: DataFrame, min_obs: int = MIN_OBS) -> DataFrame:
    """SKUs ranked by how many days broke their limit over their history."""
    per_sku = (
        history.groupBy("sku")
        .agg(
            F.count_if("is_breached").alias("breach_days"),
            F.count_if(F.col("n_obs") >= min_obs).alias("checked_days"),
            F.min(F.when(F.col("is_breached"), F.col("production_date"))).alias("first_breach"),
            F.max(F.when(F.col("is_breached"), F.col("production_date"))).alias("last_breach"),
        )
        .filter(F.col("breach_days") > 0)
    )
    return with_rank(per_sku, [F.desc("breach_days"), F.asc("sku")], "rank")


def spc_moving_limits(
    production: DataFrame, sigmas: float = SIGMAS, min_obs: int = MIN_OBS
) -> DataFrame:
    """Every control-chart point with the limits of its own day and those of today.

    Today's limits are the ones of the SKU's last day, so both agree there
    exactly. SKUs with fewer than ``min_obs`` rows have no chart.
    """
    whole = Window.partitionBy("sku").orderBy("production_date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    points = spc_history(production, sigmas, min_obs).select(
        "sku",
        "production_date",
        "defect_pct",
        F.col("mean_defect_pct").alias("mean_then"),
        F.col("ucl").alias("ucl_then"),
        F.last("mean_defect_pct").over(whole).alias("mean_now"),
        F.last("ucl").over(whole).alias("ucl_now"),
        F.last("n_obs").over(whole).alias("_rows"),
    )
    return points.filter(F.col("_rows") >= min_obs).drop("_rows")


def alerts_as_sent(
    production_winners: DataFrame, sigmas: float = SIGMAS, min_obs: int = MIN_OBS
) -> DataFrame:
    """``sku, alert_date, first_sent_at``: alerts of a check run after each file's load.

    A file changes a SKU's verdict only if it adds rows of that SKU, so the
    checks are replayed over each SKU's own rows in arrival order. Rows of one
    file arrive together: the window's frame ends with the last of them.
    """
    rate = defect_pct("qty_defective", "qty_produced").alias("defect_pct")
    rows = production_winners.select("sku", "production_date", "dropped_at", "file_id", rate)
    loaded = Window.partitionBy("sku").orderBy("dropped_at", "file_id").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    checks = rows.select(
        "sku",
        "dropped_at",
        F.count(F.lit(1)).over(loaded).alias("n_obs"),
        F.avg("defect_pct").over(loaded).alias("mean_defect_pct"),
        F.stddev_samp("defect_pct").over(loaded).alias("sigma"),
        F.max(F.struct("production_date", "defect_pct")).over(loaded).alias("latest"),
    )
    breached = breach(F.col("latest.defect_pct"), _ucl(sigmas), F.col("sigma"))
    return (
        checks.filter((F.col("n_obs") >= min_obs) & breached)
        .groupBy("sku", F.col("latest.production_date").alias("alert_date"))
        .agg(F.min("dropped_at").alias("first_sent_at"))
    )


def spc_alert_audit(
    production_winners: DataFrame, sigmas: float = SIGMAS, min_obs: int = MIN_OBS
) -> DataFrame:
    """Alerts as sent against those that the full data supports.

    ``sent``: in both; ``missed``: no check raised it, as its day was never the
    latest when it was run; ``withdrawn``: sent, but no breach in the full data.
    """
    due = spc_history(production_winners, sigmas, min_obs).filter("is_breached").select(
        "sku", F.col("production_date").alias("alert_date"), F.lit(True).alias("_due")
    )
    sent = alerts_as_sent(production_winners, sigmas, min_obs)
    status = (
        F.when(F.col("first_sent_at").isNull(), F.lit("missed"))
        .when(F.col("_due"), F.lit("sent"))
        .otherwise(F.lit("withdrawn"))
    )
    return due.join(sent, ["sku", "alert_date"], "full_outer").select(
        "sku", "alert_date", status.alias("status"), "first_sent_at"
    )
