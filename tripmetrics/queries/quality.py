"""Data quality queries: input profiling and audits of the cleaning steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmetrics.conventions import TRIP_ENDPOINTS
from tripmetrics.operators import quality
from tripmetrics.operators.ingest import with_coordinates
from tripmetrics.plans import screening
from tripmetrics.queries.tables import REPORT_COLUMNS, SourceTables
from tripmetrics.queries.views import (
    CAST_EXPRESSIONS,
    LAYER_CTES,
    in_city,
    epoch_seconds,
)
from tripmetrics.sources.layers import read_layer
from tripmetrics.sources.scratch import new_scratch_path


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each key column before cleaning."""
    return quality.count_nulls(SourceTables(spark, data_dir).bronze())


NULL_PROFILE_SQL = """
SELECT count(*) AS total_rows,
    count(*) - count(tpep_pickup_datetime) AS pickup_datetime,
    count(*) - count(tpep_dropoff_datetime) AS dropoff_datetime,
    count(*) - count(trip_distance) AS trip_distance_km,
    count(*) - count(fare_amount) AS fare_amount,
    count(*) - count(passenger_count) AS passenger_count
FROM raw_trips"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for distance, fare and passenger count before cleaning."""
    return quality.summarize_numeric_columns(SourceTables(spark, data_dir).bronze())


DESCRIBE_NUMERIC_SQL = LAYER_CTES + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(x) AS value_count, count(*) FILTER (is_nan) AS nan_count,
        avg(x) AS mean_value, stddev_samp(x) AS stddev_value,
        min(x) AS min_value, max(x) AS max_value
    FROM (SELECT isnan({name}::DOUBLE) AS is_nan, if(is_nan, NULL, {name}::DOUBLE) AS x
        FROM bronze)"""
    for name in ("trip_distance_km", "fare_amount", "passenger_count")
)


def hour_histogram_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per pickup hour before cleaning."""
    return quality.count_trips_by_hour(SourceTables(spark, data_dir).bronze())


HOUR_HISTOGRAM_BRONZE_SQL = """
SELECT hour(tpep_pickup_datetime)::INT AS pickup_hour, count(*) AS trips
FROM raw_trips GROUP BY 1"""


def outlier_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distance, fare and passenger count for trips where any of them is zero or negative."""
    return screening.review_outliers(SourceTables(spark, data_dir).bronze())


OUTLIER_CANDIDATES_SQL = f"""{LAYER_CTES}
SELECT trip_distance_km, fare_amount, passenger_count FROM bronze
WHERE trip_distance <= 0 OR fare_amount <= 0 OR passenger_count <= 0"""


def stage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile input, output and removed row counts for each stage from raw to gold."""
    tables = SourceTables(spark, data_dir)
    return quality.reconcile_row_counts(
        tables.bronze(), lambda silver: tables.with_zones(silver, *TRIP_ENDPOINTS)
    )


STAGE_AUDIT_SQL = f"""{LAYER_CTES},
stages AS (
    SELECT 'ingest' AS stage, 1 AS stage_order, count(*) AS rows_out FROM bronze
    UNION ALL SELECT 'drop_nulls', 2, count(*) FROM bronze
        WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
            AND NOT isnan(trip_distance) AND NOT isnan(fare_amount)
    UNION ALL SELECT 'drop_outliers', 3, count(*) FROM silver
    UNION ALL SELECT 'enrich', 4, count(*) FROM gold)
SELECT stage, stage_order, lag(rows_out, 1, rows_out) OVER (ORDER BY stage_order) AS rows_in,
    rows_in - rows_out AS rows_removed, rows_out
FROM stages"""


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records and return each with its first rejection reason."""
    accepted_path = new_scratch_path(spark, "accepted")
    rejected_path = new_scratch_path(spark, "rejected")
    screening.quarantine(
        spark,
        SourceTables(spark, data_dir).path("raw_trips"),
        accepted_path,
        rejected_path,
    )
    measure_columns = ("passenger_count", "trip_distance", "fare_amount")
    return read_layer(spark, rejected_path).select(
        *REPORT_COLUMNS, *measure_columns, "reason"
    )


QUARANTINE_REJECTED_TRIPS_SQL = f"""
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
    fare_amount,
    CASE WHEN seconds IS NULL THEN 'missing_time'
        WHEN trip_distance IS NULL OR isnan(trip_distance) THEN 'missing_distance'
        WHEN fare_amount IS NULL OR isnan(fare_amount) THEN 'missing_fare'
        WHEN trip_distance <= 0 THEN 'bad_distance'
        WHEN fare_amount <= 0 THEN 'bad_fare'
        WHEN seconds <= 0 THEN 'bad_duration'
        WHEN seconds > 180 * 60 THEN 'too_long'
        WHEN passenger_count IS NULL OR passenger_count <= 0 THEN 'bad_passengers' END AS reason
FROM (SELECT *, {epoch_seconds("tpep_dropoff_datetime")} - {epoch_seconds("tpep_pickup_datetime")}
        AS seconds
    FROM raw_trips)
WHERE reason IS NOT NULL"""


def type_coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that casting would lose in each column of a string-typed input."""
    return quality.count_cast_outcomes(SourceTables(spark, data_dir).read("text_trips"))


TYPE_COERCION_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count({cast_expr}) AS readable_values,
        count(*) - count({name}) AS null_values,
        count(*) FILTER (trim({name}, ' ') = '') AS blank_values,
        count(*) - readable_values - null_values - blank_values AS unreadable_values
    FROM text_trips""" for name, cast_expr in CAST_EXPRESSIONS.items())


def feed_health_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily record counts and rejected and unlocated shares, and flag likely outages."""
    tables = SourceTables(spark, data_dir)
    bronze = with_coordinates(tables.bronze(), tables.read("location_centroids"))
    return quality.compute_daily_quality_metrics(bronze)


FEED_HEALTH_BY_DAY_SQL = f"""{LAYER_CTES},
daily AS (
    SELECT pickup_datetime::DATE AS pickup_date, count(*) AS reports,
        count(*) FILTER ({in_city("pickup")} AND {in_city("dropoff")}) AS placed
    FROM bronze GROUP BY 1),
accepted AS (SELECT pickup_date, count(*) AS trips FROM silver GROUP BY 1),
typical AS (
    SELECT median(reports) AS level FROM bronze JOIN daily ON pickup_date = pickup_datetime::DATE),
working AS (
    SELECT pickup_date AS worked, reports AS seen, lead(worked) OVER (ORDER BY worked) AS resumed
    FROM daily WHERE pickup_date IS NOT NULL AND reports >= 0.1::DOUBLE * (FROM typical)),
calendar AS (
    SELECT DISTINCT unnest(generate_series(worked, resumed, INTERVAL 1 DAY))::DATE AS pickup_date,
        true AS due
    FROM working WHERE resumed - worked <= 90),
days AS (
    SELECT *, (SELECT median(seen) FROM working WHERE abs(worked - pickup_date) IN (7, 14, 21, 28))
        AS usual_reports
    FROM (FROM daily FULL JOIN calendar USING (pickup_date)) LEFT JOIN accepted USING (pickup_date))
SELECT pickup_date, coalesce(reports, 0) AS reports,
    (reports - coalesce(trips, 0)) / reports AS rejected_share,
    (reports - placed) / reports AS unplaced_share, usual_reports,
    (due IS NOT NULL OR usual_reports IS NOT NULL)
        AND coalesce(reports, 0) < 0.6 * coalesce(usual_reports, (FROM typical)) AS is_quiet,
    due IS NULL AND usual_reports IS NULL AS is_stray
FROM days"""


def meter_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each vendor's fault rate against the fleet-wide rate to find meters to inspect."""
    return quality.score_meter_faults(
        SourceTables(spark, data_dir).bronze(), "vendorid"
    )


METER_FAULT_SCORES_SQL = f"""{LAYER_CTES},
sent AS (SELECT vendorid, count(*) AS reports FROM bronze WHERE vendorid IS NOT NULL GROUP BY 1),
sound AS (
    SELECT vendorid, count(*) AS trips FROM silver
    WHERE trip_distance_km <= 200 AND fare_amount <= 500 GROUP BY 1)
SELECT vendorid, reports, faulty, faulty / reports AS faulty_share,
    (faulty_share - rate) / nullif(sqrt(rate * (1 - rate) / reports), 0) AS z_score
FROM (SELECT *, reports - coalesce(trips, 0) AS faulty,
        sum(faulty) OVER () / sum(reports) OVER () AS rate
    FROM sent LEFT JOIN sound USING (vendorid))"""


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift across the schema change to check that periods are comparable."""
    tables = SourceTables(spark, data_dir)
    return quality.compute_drift(tables.gps_trips(), tables.trips())


_BINNED_METRICS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS metric, {is_later} AS is_later,
        len([edge FOR edge IN {list(edges)} IF edge <= {name}]) AS bin
    FROM {layer}"""
    for name, edges in quality.DRIFT_BINS.items()
    for layer, is_later in {"gps_silver": False, "silver": True}.items()
)
LAYOUT_DRIFT_SQL = f"""{LAYER_CTES},
bins AS (
    SELECT metric, count(*) FILTER (NOT is_later) AS earlier, count(*) FILTER (is_later) AS later
    FROM ({_BINNED_METRICS}) GROUP BY metric, bin)
SELECT metric, sum(earlier)::BIGINT AS earlier_trips, sum(later)::BIGINT AS later_trips,
    sum((q - p) * ln(q / p)) AS stability_index
FROM (SELECT *, (2 * earlier + 1) / sum(2 * earlier + 1) OVER (PARTITION BY metric) AS p,
        (2 * later + 1) / sum(2 * later + 1) OVER (PARTITION BY metric) AS q
    FROM bins)
GROUP BY 1"""
