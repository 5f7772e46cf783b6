"""Dashboard queries: KPIs, peak periods, revenue shares, leaderboards and the zone map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmetrics.conventions import TRIP_ENDPOINTS
from tripmetrics.operators import dashboard
from tripmetrics.operators.aggregates import AGGREGATE_SPECS, compute_aggregates
from tripmetrics.plans import serving, stages
from tripmetrics.queries.tables import SourceTables
from tripmetrics.queries.views import AVG_DURATION, AVG_FARE, TOTAL_FARE, LAYER_CTES
from tripmetrics.sources.documents import open_store
from tripmetrics.sources.scratch import materialize, new_scratch_path


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs: trip count, revenue, mean duration and active zones."""
    return dashboard.compute_kpis(SourceTables(spark, data_dir).trips("pickup"))


KPI_OVERVIEW_SQL = f"""{LAYER_CTES}
SELECT count(*) AS total_trips,
    (SELECT coalesce(sum(total_fare::DECIMAL(18, 2)), 0)::DOUBLE
     FROM (SELECT {TOTAL_FARE} FROM silver GROUP BY payment_type)) AS total_revenue,
    (SELECT coalesce(avg(avg_duration_min), 0)
     FROM (SELECT {AVG_DURATION} FROM silver GROUP BY hour_of_day)) AS mean_hourly_duration_min,
    coalesce(avg(seconds) / 60, 0) AS mean_trip_duration_min,
    count(DISTINCT pickup_zone) AS active_zones
FROM gold"""


def weekday_weekend_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekday and weekend trips."""
    return dashboard.count_trips_by_day_type(
        AGGREGATE_SPECS["demand_by_day"].of(SourceTables(spark, data_dir).trips())
    )


WEEKDAY_WEEKEND_SPLIT_SQL = f"""{LAYER_CTES}
SELECT false AS is_weekend, count(*) AS trips FROM silver WHERE day_of_week < 5
UNION ALL SELECT true, count(*) FROM silver WHERE day_of_week >= 5"""


def peak_hour_and_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest hour of the day and the busiest day of the week."""
    return dashboard.find_peak_periods(SourceTables(spark, data_dir).trips())


PEAK_HOUR_AND_DAY_SQL = f"""{LAYER_CTES}
(SELECT 'hour' AS period_kind, hour_of_day AS period_number, count(*) AS trips
 FROM silver GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 1)
UNION ALL (SELECT 'day', day_of_week, count(*) FROM silver GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 1)"""


def zone_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the activity map layer with one marker per pickup zone, sized by trip count."""
    tables = SourceTables(spark, data_dir)
    revenue = materialize(AGGREGATE_SPECS["revenue_by_zone"].of(tables.trips("pickup")))
    return dashboard.build_map_layer(revenue, tables.read("zone_markers"))


ZONE_MAP_LAYER_SQL = f"""{LAYER_CTES}
SELECT pickup_zone, lon, lat, count(*) AS trips, {TOTAL_FARE}, {AVG_FARE},
    8 + 32 * count(*) / max(count(*)) OVER () AS radius_px
FROM gold JOIN zone_markers ON zone_name = pickup_zone GROUP BY 1, 2, 3"""


def revenue_share_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment type's share of total revenue."""
    trips = SourceTables(spark, data_dir).trips()
    return dashboard.compute_revenue_shares(
        AGGREGATE_SPECS["revenue_by_payment_type"].of(trips)
    )


REVENUE_SHARE_BY_PAYMENT_SQL = f"""{LAYER_CTES}
SELECT *, total_fare / nullif(sum(total_fare) OVER (), 0) AS revenue_share
FROM (SELECT payment_type, {TOTAL_FARE} FROM silver GROUP BY 1)"""


def zone_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pickup zones by revenue and the top ten by mean duration."""
    return dashboard.build_leaderboards(SourceTables(spark, data_dir).trips("pickup"))


ZONE_LEADERBOARDS_SQL = f"""{LAYER_CTES},
zones AS (SELECT pickup_zone, count(*) AS trips, {TOTAL_FARE}, {AVG_DURATION} FROM gold GROUP BY 1)
SELECT board,
    row_number() OVER (PARTITION BY board ORDER BY score DESC, pickup_zone)::INT AS place,
    pickup_zone, score, trips
FROM (SELECT *, 'revenue' AS board, total_fare AS score FROM zones
    UNION ALL SELECT *, 'duration', avg_duration_min FROM zones)
QUALIFY place <= 10"""


def publish_location_day_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one document per pickup location and day, and read them back as a dashboard would."""
    store_path = new_scratch_path(spark, "store")
    serving.publish_location_days(
        spark, SourceTables(spark, data_dir).path("raw_trips"), store_path
    )
    store = open_store(spark, store_path)
    return store.read_if_published(
        serving.LOCATION_DAYS_COLLECTION, serving.LOCATION_DAYS_SCHEMA
    )


PUBLISH_LOCATION_DAY_DOCUMENTS_SQL = f"""{LAYER_CTES}
SELECT pulocationid, pickup_date, count(*) AS trips, {TOTAL_FARE},
    [{", ".join(f"count(*) FILTER (hour_of_day = {hour})" for hour in range(24))}] AS trips_by_hour
FROM silver GROUP BY 1, 2"""


def serve_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the aggregates and serve every dashboard chart from the published collections."""
    tables = SourceTables(spark, data_dir)
    store_path = new_scratch_path(spark, "store")
    aggregates = compute_aggregates(tables.trips(*TRIP_ENDPOINTS))
    replace_collection = open_store(spark, store_path).replace
    stages.for_each_aggregate(
        spark,
        lambda name: replace_collection(
            name, aggregates[name], AGGREGATE_SPECS[name].keys
        ),
    )
    return serving.serve_dashboard(spark, tables.as_csv("zone_markers"), store_path)


SERVE_DASHBOARD_SQL = f"""
SELECT 'split' AS figure, if(is_weekend, 'weekend', 'weekday') AS label, trips::DOUBLE AS value
FROM ({WEEKDAY_WEEKEND_SPLIT_SQL}) WHERE trips > 0
UNION ALL
SELECT 'peak_' || period_kind, period_number::VARCHAR, trips FROM ({PEAK_HOUR_AND_DAY_SQL})
UNION ALL SELECT 'share', payment_type, revenue_share FROM ({REVENUE_SHARE_BY_PAYMENT_SQL})
UNION ALL SELECT 'radius', pickup_zone, radius_px FROM ({ZONE_MAP_LAYER_SQL})
UNION ALL SELECT board, pickup_zone, score FROM ({ZONE_LEADERBOARDS_SQL})"""
