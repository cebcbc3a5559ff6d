"""Read and validate raw weather archive responses and extract their daily temperatures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    exists,
    from_json,
    get,
    inline,
    lit,
    posexplode,
    rint,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType

from comptoir.functions.fields import strict_cast
from comptoir.model import WEATHER_RESPONSES
from comptoir.operators.joins import join_lookup
from comptoir.sources import storage
from comptoir.sources.warehouse import empty_table

HOME_STATION = "home"
MIN_HTTP_ERROR_STATUS = 400

_RESPONSE_SCHEMA = "struct<daily struct<time array<string>, temperature_2m_mean array<double>>, _seal long>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_responses(spark: SparkSession, path: str | None) -> DataFrame:
    """Read responses from a Parquet table, or from raw JSON files for the home station.

    A missing input is treated like a failed API call: the result is empty and nothing is raised.
    """
    if path is None or not storage.exists(spark, path):
        return empty_table(spark, WEATHER_RESPONSES.schema)
    if any(name.endswith(".parquet") for name in storage.list_folder(spark, path)):
        return spark.read.schema(WEATHER_RESPONSES.schema).parquet(path)
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        xxhash64("path").alias("id_response"),
        lit(HOME_STATION).alias("station"),
        lit("").alias("pays"),
        col("modificationTime").alias("fetched_at"),
        lit(200).alias("http_status"),
        col("content").cast("string").alias("payload"),
    )


def latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response per station, selected by id to avoid shuffling payloads."""
    latest_id = F.max(struct("fetched_at", "id_response"))["id_response"].alias(
        "id_response"
    )
    latest_ids = responses.groupBy("station").agg(latest_id).select("id_response")
    return join_lookup(responses, latest_ids, "id_response", "left_semi")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace the payload with its parsed arrays and a rejection ``reason`` (null if valid)."""
    # Spark stops parsing after the first JSON value. To detect trailing content, wrap the payload
    # in an array with a sentinel it cannot predict, and check that the sentinel comes second.
    sentinel = xxhash64("payload")
    wrapped = concat(
        lit('{"values":['), "payload", lit(',{"_seal":'), sentinel, lit("}]}")
    )
    parsed = from_json(
        wrapped, f"values array<{_RESPONSE_SCHEMA}>", _STRICT_JSON_OPTIONS
    )
    is_single_value = (size("values") == 2) & (get("values", 1)["_seal"] == sentinel)
    days = col("body.daily.time")
    temperatures = col("body.daily.temperature_2m_mean")
    reason = (
        when(col("http_status").isNull(), "no_answer")
        .when(col("http_status") >= MIN_HTTP_ERROR_STATUS, "http_error")
        .when(col("body").isNull(), "not_a_json_object")
        .when(days.isNull() | temperatures.isNull(), "no_daily_series")
        .when(size(days) != size(temperatures), "unequal_arrays")
        .when(
            exists(days, lambda day: strict_cast(day, DateType()).isNull()), "bad_date"
        )
    )
    # Use a generator (inline) so the payload is parsed once instead of in every downstream filter.
    return (
        responses.select("*", inline(array(parsed)))
        .withColumn("body", when(is_single_value, get("values", 0)))
        .withColumns({"days": days, "temperatures": temperatures, "reason": reason})
        .drop("payload", "body", "values")
    )


def daily_temperatures(parsed_responses: DataFrame) -> DataFrame:
    """Explode valid responses into one row per array element, in integer ``tenths`` of a degree."""
    return (
        parsed_responses.filter("reason IS NULL")
        .select("*", posexplode(arrays_zip("days", "temperatures")))
        .select(
            "id_response",
            (col("pos") + 1).alias("rang"),
            "station",
            "pays",
            col("col.days").try_cast("date").alias("jour"),
            rint(col("col.temperatures") * 10).cast("int").alias("tenths"),
        )
    )
