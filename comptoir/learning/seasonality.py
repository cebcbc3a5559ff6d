"""Seasonal models of daily and monthly totals for demand forecasting and anomaly detection.

Purchases are first aggregated by series and period, so a window partition has at most one row
per calendar day.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_from_unix_date,
    dayofweek,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    month,
    percentile,
    pmod,
    signum,
    sqrt,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from comptoir.functions.dates import month_label, month_number
from comptoir.functions.money import amount_or_zero, total
from comptoir.learning.models import FORECAST_START
from comptoir.operators.joins import join_lookup
from comptoir.operators.tables import fill_periods
from comptoir.plans.catalog import with_categories
from comptoir.sources.scratch import stage
from comptoir.sources.tables import Tables, open_tables

log = logging.getLogger(__name__)

# Additive smoothing: units added to each month to damp the seasonality of low-volume categories.
PRIOR_UNITS = 2
MAX_GROWTH = 2.0
LEVEL_WINDOW_DAYS = 0.98  # Default ``peak_quantile``; a quantile, not a number of days.
LEVEL_DAYS = 182
MAX_INACTIVE_DAYS = 366
# The 90th percentile of the absolute value of a standard normal variable.
Z_SCORE_90 = 1.645


def forecast_demand(
    tables: Tables, start: date = FORECAST_START, max_growth: float = MAX_GROWTH
) -> DataFrame:
    """Return forecast and actual units per category for 12 months from the month of ``start``.

    The forecast is the product of the category's trailing twelve-month level, its seasonal index
    for the calendar month, and the latest year-over-year growth across all categories. Growth or
    decline is clamped to a factor of ``max_growth``, as larger changes are not expected to repeat.
    """
    start_month = start.year * 12 + start.month - 1
    month_offset = (month_number("date_achat") - start_month).alias("ahead")
    sales = tables["purchases"].select(
        "id_transaction", "id_article", "quantite", month_offset
    )
    monthly = stage(
        with_categories(sales.filter("ahead < 12"), tables)
        .groupBy("categorie", "ahead")
        .agg(F.sum("quantite").alias("units"))
        .withColumn("since", F.min("ahead").over(Window.partitionBy("categorie")))
        .filter("since < 0")
    )
    calendar_months = (
        fill_periods(monthly, ["categorie"], "ahead", last=11)
        .fillna(0, ["units"])
        .groupBy("categorie", pmod("ahead", lit(12)).alias("step"))
        .agg(
            expr("sum(units) FILTER (WHERE ahead >= 0) AS quantite"),
            expr("avg(greatest(units, 0)) FILTER (WHERE ahead < 0) AS usual"),
            expr(
                "avg(greatest(units, 0)) FILTER (WHERE ahead BETWEEN -12 AND -1) AS last"
            ),
        )
    )
    growth = monthly.selectExpr(
        "if(min(ahead) <= -24, try_divide("
        " sum(units) FILTER (WHERE ahead BETWEEN -12 AND -1),"
        " sum(units) FILTER (WHERE ahead BETWEEN -24 AND -13)), NULL)"
    ).scalar()
    growth = coalesce(growth, lit(1.0))
    growth = least(greatest(growth, lit(1 / max_growth)), lit(max_growth))
    by_category = Window.partitionBy("categorie")
    mean_units = avg("usual").over(by_category)
    seasonal_index = (coalesce("usual", mean_units) + PRIOR_UNITS) / (
        mean_units + PRIOR_UNITS
    )
    return calendar_months.withColumn(
        "seasonal", avg("last").over(by_category) * seasonal_index
    ).select(
        "categorie",
        month_label(col("step") + start_month).alias("mois"),
        "quantite",
        (col("seasonal") * growth).alias("prevision"),
        (F.sum("last").over(by_category) / 12).alias("prevision_plate"),
    )


def report_demand_error(forecast: DataFrame) -> dict[str, float]:
    """Log and return the total absolute error of the forecast and of a flat last-year baseline."""
    errors = forecast.selectExpr(
        "sum(abs(prevision - quantite)) AS error",
        "sum(abs(prevision_plate - quantite)) AS error_of_flat_forecast",
    )
    metrics = errors.collect()[0].asDict()
    log.info("Demand forecast: %s", metrics)
    return metrics


def detect_revenue_anomalies(
    purchases: DataFrame,
    customers: DataFrame,
    threshold: float = 4.0,
    peak_quantile: float = LEVEL_WINDOW_DAYS,
    max_inactive_days: int = MAX_INACTIVE_DAYS,
) -> DataFrame:
    """Return actual and expected daily revenue per country and channel, with an ``anomalie`` flag.

    Expected revenue is the product of the series' weekday factor, month factor and level over a
    centred one-year window. ``score`` is a z-score of the residual, using a square-root transform
    to stabilise the variance and a scale estimate that is robust to outliers.
    When fitting seasonality, daily revenue is capped at the ``peak_quantile`` of its series.
    Gaps in sales longer than ``max_inactive_days`` are treated as closures and produce no rows.
    Every day with a purchase is included.
    """
    series_keys = ["dimension", "valeur"]
    daily = stage(_daily_revenue(purchases, customers))
    days = fill_periods(
        daily, series_keys, "numero", max_gap=max_inactive_days
    ).withColumns(
        {"jour": date_from_unix_date("numero"), "ca_total": amount_or_zero("ca_total")}
    )
    by_series = Window.partitionBy(*series_keys)
    revenue = col("ca_total").cast("double")

    # Clip refunds and peaks before fitting, since they are the anomalies to detect.
    upper_bound = percentile(when(revenue > 0, revenue), peak_quantile).over(by_series)
    days = days.withColumn("ordinary", least(greatest(revenue, lit(0.0)), upper_bound))

    def mean_by(*keys: Column) -> Column:
        return avg("ordinary").over(Window.partitionBy(*series_keys, *keys))

    by_date = by_series.orderBy("numero")

    def rolling_sum(cumsum: str) -> Column:
        """Sum over a centred one-year window, using running totals instead of a sliding frame."""
        end_total = coalesce(
            lead(cumsum, LEVEL_DAYS).over(by_date), F.max(cumsum).over(by_series)
        )
        return end_total - lag(cumsum, LEVEL_DAYS + 1, 0).over(by_date)

    cumsums = {
        f"{name}_so_far": F.sum(name).over(by_date) for name in ("ordinary", "pattern")
    }
    level = try_divide(*map(rolling_sum, cumsums))
    residual = signum(revenue) * sqrt(F.abs(revenue)) - sqrt("ca_attendu")
    # Random purchase arrivals put a lower bound on the noise of a sparse series.
    noise_floor = sqrt(
        F.sum("ordinary").over(by_series) / F.sum("nb_ventes").over(by_series)
    )
    scale = greatest(
        percentile(F.abs(residual), 0.9).over(by_series) / Z_SCORE_90, noise_floor
    )
    return (
        days.withColumn("pattern", mean_by(dayofweek("jour")) * mean_by(month("jour")))
        .withColumns(cumsums)
        .withColumn("ca_attendu", zeroifnull(col("pattern") * level))
        .withColumn("score", zeroifnull(try_divide(residual, scale)))
        .select(*series_keys, "jour", "ca_total", "ca_attendu", "score")
        .withColumn("anomalie", F.abs("score") > threshold)
    )


def _daily_revenue(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Sum daily revenue per country and per channel. Unknown customers count only by channel."""
    sales = purchases.drop("id_article", "quantite")
    return (
        join_lookup(sales, customers.select("id_client", "pays"), "id_client", "left")
        .groupBy("pays", "canal", unix_date("date_achat").alias("numero"))
        .agg(count("*").alias("nb_ventes"), total("prix_total").alias("ca_total"))
        .unpivot(
            ["numero", "nb_ventes", "ca_total"],
            ["pays", "canal"],
            "dimension",
            "valeur",
        )
        .filter("valeur IS NOT NULL")
        .groupBy("dimension", "valeur", "numero")
        .agg(F.sum("nb_ventes").alias("nb_ventes"), total("ca_total").alias("ca_total"))
    )


def run_category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = FORECAST_START,
    max_growth: float = MAX_GROWTH,
) -> DataFrame:
    """Forecast twelve months of seasonal unit demand per category."""
    forecast = stage(forecast_demand(open_tables(spark, data_dir), start, max_growth))
    report_demand_error(forecast)
    return forecast.drop("prevision_plate")


def run_revenue_anomalies(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 4.0,
    peak_quantile: float = LEVEL_WINDOW_DAYS,
) -> DataFrame:
    """Flag days on which a country's or channel's revenue deviates from its seasonal pattern."""
    tables = open_tables(spark, data_dir)
    return detect_revenue_anomalies(
        tables["purchases"], tables["customers"], threshold, peak_quantile
    )
