"""Monthly temperature aggregation and weather-related sales analysis."""

import logging

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_set,
    count,
    covar_pop,
    desc,
    explode,
    expr,
    floor,
    inline,
    lit,
    month,
    posexplode,
    regr_intercept,
    regr_slope,
    rint,
    stddev_pop,
    struct,
    try_divide,
    when,
    year,
)

from comptoir.functions.money import amount_or_zero, total
from comptoir.plans.catalog import with_categories
from comptoir.plans.dashboard import join_dimensions
from comptoir.sources.scratch import scope, stage
from comptoir.sources.tables import Tables, open_tables, open_warehouse
from comptoir.sources.warehouse import Warehouse
from comptoir.sources.weather import (
    HOME_STATION,
    daily_temperatures,
    latest_responses,
    parse_responses,
)

log = logging.getLogger(__name__)

# Fallback temperatures in degrees Celsius, January to December, and the years they cover.
FALLBACK_TEMPERATURES = (3, 4, 8, 12, 17, 21, 23, 22, 18, 13, 7, 4)
FALLBACK_YEARS = (2020, 2021, 2022, 2023)

DAILY = "daily_temperatures"
REJECTED = "rejected_responses"
TEMPERATURE_TYPE = "decimal(4,1)"
BAND_DEGREES = 5
PREVIEW_ROWS = 5


def _tenths_to_degrees(tenths: Column) -> Column:
    return (tenths * expr("0.1")).cast(TEMPERATURE_TYPE)


def _year_month_columns(date_column: str) -> list[Column]:
    return [year(date_column).alias("annee"), month(date_column).alias("mois")]


def _fallback_series(stations: DataFrame) -> DataFrame:
    return (
        stations.select("station", explode(lit(list(FALLBACK_YEARS))).alias("annee"))
        .select("*", posexplode(lit(list(FALLBACK_TEMPERATURES))))
        .selectExpr(
            "station",
            "annee",
            "pos + 1 AS mois",
            f"cast(col AS {TEMPERATURE_TYPE}) AS temp_mois",
            "true AS is_fallback",
        )
    )


def _measured_series(parsed: DataFrame) -> DataFrame:
    # Averaging integer tenths keeps .5 ties exact, and rint rounds them half to even.
    mean = _tenths_to_degrees(rint(avg("tenths")).cast("int"))
    return (
        daily_temperatures(parsed)
        .groupBy("station", *_year_month_columns("jour"))
        .agg(mean.alias("temp_mois"), lit(False).alias("is_fallback"))
    )


def ingest_responses(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Publish daily temperatures from valid responses, and rejected responses with a ``reason``."""
    with scope(warehouse.spark):
        parsed = stage(parse_responses(responses))
        daily = daily_temperatures(parsed).withColumn(
            "temperature", _tenths_to_degrees(col("tenths"))
        )
        rejected = parsed.filter("reason IS NOT NULL").drop("days", "temperatures")
        warehouse.publish(
            replace={DAILY: daily.drop("pays", "tenths"), REJECTED: rejected}
        )
    return warehouse[DAILY]


def monthly_temperatures(responses: DataFrame) -> DataFrame:
    """Return monthly means from each station's latest response, or the fallback if it is invalid.

    The fallback replaces an entire series. Months missing from a valid response are not filled.
    """
    parsed = stage(parse_responses(latest_responses(responses)))
    failed = parsed.filter("reason IS NOT NULL")
    return _measured_series(parsed).unionByName(_fallback_series(failed))


def home_temperatures(responses: DataFrame) -> tuple[DataFrame, bool]:
    """Return the head office's monthly temperatures and whether the fallback was used."""
    home_responses = responses.filter(col("station") == HOME_STATION)
    latest_response = parse_responses(
        home_responses.orderBy(desc("fetched_at"), desc("id_response")).limit(1)
    )
    reasons = [row.reason for row in latest_response.select("reason").collect()] or [
        "no_response"
    ]
    if reasons[0] is None:
        log.info("Using the measured temperatures of station '%s'", HOME_STATION)
        return _measured_series(latest_response), False
    log.warning(
        "Using fallback temperatures for station '%s': %s", HOME_STATION, reasons[0]
    )
    home_station = responses.sparkSession.range(1).select(
        lit(HOME_STATION).alias("station")
    )
    return _fallback_series(home_station), True


def with_month_temperature(purchases: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Left join purchases to one station's monthly temperatures; unmatched months are null."""
    # Safe to broadcast: one station has at most twelve rows per calendar year.
    monthly_lookup = broadcast(temperatures.select("annee", "mois", "temp_mois"))
    purchase_columns = ("id_transaction", "id_client", "date_achat", "prix_total")
    return (
        purchases.select(*purchase_columns, *_year_month_columns("date_achat"))
        .join(monthly_lookup, ["annee", "mois"], "left")
        .select(*purchase_columns, "annee", "mois", "temp_mois")
    )


def report_preview(purchases: DataFrame, temperatures: DataFrame) -> list[Row]:
    """Log and return the purchases with the lowest ids, with their temperature."""
    preview = purchases.orderBy("id_transaction").limit(PREVIEW_ROWS)
    enriched = with_month_temperature(preview, temperatures)
    rows = sorted(
        enriched.select("id_transaction", "date_achat", "temp_mois").collect()
    )
    for row in rows:
        log.info("Purchase %s on %s: %s °C", *row)
    return rows


def temperature_band_sales(tables: Tables) -> DataFrame:
    """Aggregate sales by article season and five-degree temperature band.

    Bands use the mean temperature in the customer's country on the purchase date.
    """
    readings = daily_temperatures(
        parse_responses(latest_responses(tables["weather_responses"]))
    )
    band = floor(avg("tenths") / (10 * BAND_DEGREES)) * BAND_DEGREES
    bands = readings.groupBy("pays", col("jour").alias("date_achat")).agg(
        band.cast("int").alias("tranche_temp")
    )
    sales = join_dimensions(
        tables["purchases"].drop("canal"),
        tables["customers"].select("id_client", "pays"),
        tables["articles"].select("id_article", "saison"),
    )
    return (
        sales.groupBy("pays", "date_achat", "saison")
        .agg(
            count("*").alias("nb_ventes"),
            F.sum("quantite").alias("quantite"),
            total("prix_total").alias("ca_total"),
        )
        .join(bands, ["pays", "date_achat"], "left")
        .groupBy("tranche_temp", "saison")
        .agg(
            F.sum("nb_ventes").alias("nb_ventes"),
            F.sum("quantite").alias("quantite"),
            total("ca_total").alias("ca_total"),
        )
    )


def category_temperature_slope(tables: Tables, temperatures: DataFrame) -> DataFrame:
    """Fit a least-squares regression of monthly revenue on temperature for each category.

    Every month with a purchase and a temperature is a data point. Revenue is 0 for months in
    which the category had no sales.
    """
    month_keys = ["annee", "mois"]
    purchases = tables["purchases"].select(
        "id_transaction", "id_article", "prix_total", *_year_month_columns("date_achat")
    )
    monthly_revenue = stage(
        with_categories(purchases, tables, "left")
        .groupBy("categorie", *month_keys)
        .agg(total("prix_total").alias("ca_total"))
        .join(temperatures.filter("temp_mois IS NOT NULL"), month_keys)
    )
    months = monthly_revenue.agg(collect_set(struct(*month_keys, "temp_mois"))).scalar()
    points = (
        monthly_revenue.select("categorie")
        .dropna()
        .distinct()
        .withColumn("months", months)
        .select("categorie", inline("months"))
        .join(monthly_revenue.drop("temp_mois"), ["categorie", *month_keys], "left")
    )
    x = col("temp_mois").cast("double")
    y = amount_or_zero("ca_total").cast("double")
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return points.groupBy("categorie").agg(
        count("*").cast("int").alias("nb_mois"),
        when(x_varies, regr_slope(y, x)).alias("pente"),
        when(x_varies, regr_intercept(y, x)).alias("constante"),
        when(x_varies & y_varies, correlation).alias("correlation"),
    )


def run_weather_json_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse all weather responses into daily temperatures and record rejected responses."""
    warehouse = open_warehouse(spark, data_dir, output)
    return ingest_responses(warehouse, warehouse["weather_responses"])


def run_weather_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly mean temperatures per station, using the fallback if its request failed."""
    return monthly_temperatures(open_tables(spark, data_dir)["weather_responses"])


def run_weather_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each purchase with the monthly mean temperature at the head office."""
    tables = open_tables(spark, data_dir)
    temperatures, _ = home_temperatures(tables["weather_responses"])
    report_preview(tables["purchases"], temperatures)
    return with_month_temperature(tables["purchases"], temperatures)


def run_temperature_band_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by article season and daily temperature band in the customer's country."""
    return temperature_band_sales(open_tables(spark, data_dir))


def run_category_temperature_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each category's monthly revenue on the monthly mean temperature."""
    tables = open_tables(spark, data_dir)
    temperatures, _ = home_temperatures(tables["weather_responses"])
    return category_temperature_slope(tables, temperatures)
