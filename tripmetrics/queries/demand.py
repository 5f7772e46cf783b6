"""Demand over time: weekly profiles, trends and spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmetrics.operators import demand
from tripmetrics.queries.tables import SourceTables
from tripmetrics.queries.views import LAYER_CTES


def zone_week_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's trip count and mean duration for all 168 weekly hours, with a peak flag."""
    return demand.compute_weekly_profile(SourceTables(spark, data_dir).trips("pickup"))


ZONE_WEEK_HOUR_PROFILE_SQL = f"""{LAYER_CTES},
slots AS (
    SELECT pickup_zone, (slot // 24)::INT AS day_of_week, (slot % 24)::INT AS hour_of_day
    FROM (SELECT pickup_zone, unnest(range(168)) AS slot FROM gold GROUP BY 1))
SELECT pickup_zone, day_of_week, hour_of_day, count(seconds) AS trips,
    avg(seconds) / 60 AS avg_duration_min,
    row_number() OVER (PARTITION BY pickup_zone ORDER BY trips DESC, day_of_week, hour_of_day) = 1
        AS is_peak
FROM slots LEFT JOIN gold USING (pickup_zone, day_of_week, hour_of_day) GROUP BY 1, 2, 3"""


def daily_zone_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trip counts by zone, with a seven-day rolling mean and week-over-week change."""
    return demand.compute_daily_trend(SourceTables(spark, data_dir).trips("pickup"))


DAILY_ZONE_TREND_SQL = f"""{LAYER_CTES},
daily AS (SELECT pickup_zone, pickup_date, count(*) AS trips FROM gold GROUP BY 1, 2)
SELECT a.pickup_zone, a.pickup_date, a.trips,
    sum(b.trips) FILTER (a.pickup_date - b.pickup_date < 7) / 7 AS trips_7d_mean,
    a.trips / sum(b.trips) FILTER (a.pickup_date - b.pickup_date = 7) - 1 AS week_change
FROM daily a JOIN daily b
    ON a.pickup_zone = b.pickup_zone AND a.pickup_date - b.pickup_date BETWEEN 0 AND 7
GROUP BY 1, 2, 3"""


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly pickup spikes relative to each location's baseline for that hour of day."""
    return demand.detect_spikes(SourceTables(spark, data_dir).trips())


DEMAND_SPIKES_SQL = f"""{LAYER_CTES},
hourly AS (
    SELECT pulocationid, date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS trips
    FROM silver WHERE pulocationid IS NOT NULL GROUP BY 1, 2),
compared AS (
    SELECT *, sum(trips) OVER alike AS total, dates * trips - total AS excess,
        dates * sum(trips * trips) OVER alike - total * total AS variance
    FROM (SELECT *, count(DISTINCT hour_start::DATE) OVER () AS dates FROM hourly)
    WINDOW alike AS (PARTITION BY pulocationid, hour(hour_start)))
SELECT pulocationid, hour_start, trips, total / dates AS usual_trips,
    excess / sqrt(variance) AS z_score
FROM compared WHERE trips >= 3 AND excess > 0 AND excess * excess > 16 * variance"""
