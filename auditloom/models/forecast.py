"""Forecast one week of hourly logins per site using weekly seasonality."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    sqrt,
    try_divide,
    when,
)

from auditloom.analytics.inventory import with_site
from auditloom.functions.times import HOUR, HOURS_PER_WEEK, is_weekend, slot, slot_start
from auditloom.operators.audit import is_start


def forecast_logins(
    logins: DataFrame,
    inventory: DataFrame,
    cutoff: datetime,
    decay: float = 0.95,
    pooling_strength: float = 500.0,
) -> DataFrame:
    """Return hourly ``forecast`` and ``actual`` logins per site for the week from ``cutoff``.

    An hour's rate is its exponentially weighted mean over earlier weeks, with a factor of ``decay``
    per week. Low counts make this noisy, so it is shrunk towards the pooled rate of the same hour
    across all weekdays or both weekend days. The two rates have equal weight at
    ``pooling_strength`` expected logins. ``week_before`` is the seasonal naive baseline: the count
    168 hours earlier. ``cutoff`` must be on the hour.
    """
    first_hour = slot(lit(cutoff), HOUR)
    offset, login_count = col("offset"), col("n")
    session_starts = logins.filter(is_start()).dropna(subset="send_timestamp")
    hours_since_cutoff = slot("send_timestamp", HOUR) - first_hour
    session_starts = session_starts.select(
        "event_id", "host", hours_since_cutoff.alias("offset")
    )
    hourly_counts = with_site(session_starts, inventory).groupBy("site", "offset")
    hourly_counts = hourly_counts.agg(count_distinct("event_id").alias("n"))
    hour_offsets = explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1)))
    zero_counts = (
        hourly_counts.select("site").distinct().select("site", hour_offsets, lit(0))
    )

    def sum_if(condition: Column, value: Column = login_count) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    weeks_back = -floor(offset / HOURS_PER_WEEK)
    by_hour_of_week = (
        hourly_counts.union(zero_counts)
        .groupBy("site", pmod(offset, HOURS_PER_WEEK).alias("ahead"))
        .agg(
            sum_if(weeks_back == 0).alias("actual"),
            sum_if(weeks_back == 1).alias("week_before"),
            sum_if(
                weeks_back > 0, login_count * F.pow(lit(decay), weeks_back - 1)
            ).alias("seen"),
            F.max(weeks_back).alias("weeks"),
        )
    )

    hour = first_hour + col("ahead")
    pooling_window = Window.partitionBy("site", is_weekend(hour), pmod(hour, 24))
    total_weight = (1 - F.pow(lit(decay), "weeks")) / (1 - decay)
    unpooled_weight = col("pooled") / (col("pooled") + pooling_strength)
    forecast = (
        unpooled_weight * col("seen") + (1 - unpooled_weight) * col("pooled")
    ) / total_weight
    return (
        by_hour_of_week.withColumn(
            "weeks", F.max("weeks").over(Window.partitionBy("site"))
        )
        .filter("weeks > 0")
        .withColumn("pooled", avg("seen").over(pooling_window))
        .select(
            "site",
            slot_start(hour, HOUR).alias("hour_start"),
            "actual",
            forecast.alias("forecast"),
            "week_before",
        )
    )


def compute_forecast_error(forecasts: DataFrame) -> DataFrame:
    """Return the RMSE of the forecast and of the previous-week baseline, and their ratio."""

    def compute_rmse(column: str) -> Column:
        return sqrt(avg((col(column) - col("actual")) ** 2))

    errors = forecasts.agg(
        compute_rmse("forecast").alias("rmse"),
        compute_rmse("week_before").alias("rmse_week_before"),
    )
    return errors.withColumn("ratio", try_divide("rmse", "rmse_week_before"))
