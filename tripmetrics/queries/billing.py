"""Billing queries: deduplication, refunds, corrections, revenue rollups, fare outliers and tips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmetrics.conventions import ROUTE_COLUMNS
from tripmetrics.operators import billing, routes, versions
from tripmetrics.operators.ingest import RAW_TIMESTAMP_COLUMNS
from tripmetrics.queries import views
from tripmetrics.queries.tables import REPORT_COLUMNS, SourceTables
from tripmetrics.queries.views import TOTAL_FARE, LAYER_CTES, decimal_sum


def drop_repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trip reports, returning one row per trip."""
    trips = SourceTables(spark, data_dir).trips()
    return billing.deduplicate_trip_reports(trips, "vendorid").withColumnsRenamed(
        RAW_TIMESTAMP_COLUMNS
    )


DROP_REPEATED_TRIPS_SQL = f"""{LAYER_CTES}
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
    fare_amount, trip_distance, passenger_count, count(*) OVER trip AS copies
FROM silver
WINDOW trip AS (
    PARTITION BY vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid)
QUALIFY row_number()
    OVER (trip ORDER BY fare_amount DESC, trip_distance DESC, passenger_count DESC) = 1"""


def net_revenue_after_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue net of refunds, using bronze because cleaning drops negative fares."""
    return billing.compute_net_revenue(
        SourceTables(spark, data_dir).bronze(), "vendorid"
    )


NET_REVENUE_AFTER_REFUNDS_SQL = f"""
WITH numbered AS (
    SELECT vendorid, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
        fare_amount AS fare, row_number() OVER (PARTITION BY vendorid, pickup, dropoff, fare) AS nth
    FROM raw_trips WHERE pickup IS NOT NULL AND fare <> 0 AND NOT isnan(fare)),
paired AS (
    SELECT a.*, b.fare IS NOT NULL AS matched
    FROM numbered a LEFT JOIN numbered b ON a.vendorid = b.vendorid AND a.pickup = b.pickup
        AND a.dropoff = b.dropoff AND a.fare = -b.fare AND a.nth = b.nth)
SELECT pickup::DATE AS pickup_date,
    {decimal_sum("if(fare > 0, fare, 0)")} AS gross_fare,
    {decimal_sum("if(fare > 0 AND matched, fare, 0)")} AS refunded_fare,
    {decimal_sum("if(fare > 0 AND NOT matched, fare, 0)")} AS net_fare,
    count(*) FILTER (fare > 0 AND matched) AS refunded_trips,
    count(*) FILTER (fare < 0 AND NOT matched) AS unmatched_refunds
FROM paired GROUP BY 1"""


def revenue_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by borough, location and payment type, with subtotals and a grand total."""
    tables = SourceTables(spark, data_dir)
    return billing.compute_revenue_rollup(
        tables.trips(), tables.read("location_centroids")
    )


REVENUE_DRILLDOWN_SQL = f"""{LAYER_CTES}
SELECT (3 - grouping(borough) - grouping(pulocationid) - grouping(payment_type))::INT
        AS detail_level,
    borough, pulocationid, payment_type, count(*) AS trips, {TOTAL_FARE}
FROM (SELECT silver.*, coalesce(borough, 'Desconocida') AS borough
    FROM silver LEFT JOIN location_centroids ON location_id = pulocationid)
GROUP BY ROLLUP (borough, pulocationid, payment_type) HAVING count(*) > 0"""


def fare_outliers_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose fare passes validation but is an outlier for the route."""
    outliers = routes.detect_fare_outliers(SourceTables(spark, data_dir).trips())
    return outliers.select(
        *REPORT_COLUMNS, *ROUTE_COLUMNS, "fare_amount", "q1_fare", "q3_fare", "side"
    )


FARE_OUTLIERS_BY_ROUTE_SQL = f"""{LAYER_CTES},
quartiles AS (
    SELECT pulocationid, dolocationid,
        list_sort(list(fare_amount))[(count(*) + 3) // 4] AS q1_fare,
        list_sort(list(fare_amount))[(3 * count(*) + 3) // 4] AS q3_fare,
        q1_fare::DECIMAL(28, 9) AS q1, q3_fare::DECIMAL(28, 9) AS q3
    FROM routed GROUP BY 1, 2 HAVING count(*) >= 10)
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
    fare_amount, q1_fare, q3_fare,
    CASE WHEN fare_amount::DECIMAL(28, 9) < q1 - 1.5 * (q3 - q1) THEN 'low'
        WHEN fare_amount::DECIMAL(28, 9) > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
FROM routed JOIN quartiles USING (pulocationid, dolocationid) WHERE side IS NOT NULL"""


def card_tips_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tips on card payments by pickup zone."""
    return billing.aggregate_card_tips(SourceTables(spark, data_dir).trips("pickup"))


CARD_TIPS_BY_ZONE_SQL = f"""{LAYER_CTES}
SELECT pickup_zone, count(*) AS card_trips, count(*) FILTER (tip_amount > 0) AS tipped_trips,
    {decimal_sum("tip_amount")} AS total_tips, sum(tip_amount) / sum(fare_amount) AS tip_rate
FROM gold
WHERE payment_type = 'tarjeta' AND tip_amount >= 0 AND NOT isnan(tip_amount)
GROUP BY 1"""


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize corrections to live trip reports by field, with their revenue impact."""
    return versions.summarize_corrections(
        SourceTables(spark, data_dir).read("trip_updates")
    )


CORRECTION_IMPACT_SQL = f"""
WITH numbered AS (
    SELECT *, if(fare_amount > 0 AND NOT isnan(fare_amount), fare_amount, 0) AS charge,
        row_number() OVER (trip ORDER BY revised_at NULLS FIRST, record_id) AS nth,
        count(*) OVER trip AS records
    FROM trip_updates WINDOW trip AS (PARTITION BY trip_id)),
compared AS (
    SELECT a.charge AS first_charge, b.charge AS current_charge, unnest([
        if(a.pickup_datetime IS DISTINCT FROM b.pickup_datetime, 'pickup_datetime', NULL),
        if(a.dropoff_datetime IS DISTINCT FROM b.dropoff_datetime, 'dropoff_datetime', NULL),
        if(a.trip_distance_km IS DISTINCT FROM b.trip_distance_km, 'trip_distance_km', NULL),
        if(a.fare_amount IS DISTINCT FROM b.fare_amount, 'fare_amount', NULL),
        if(a.passenger_count IS DISTINCT FROM b.passenger_count, 'passenger_count', NULL),
        if(a.payment_type IS DISTINCT FROM b.payment_type, 'payment_type', NULL)]) AS field
    FROM numbered a JOIN numbered b USING (trip_id) WHERE a.nth = 1 AND b.nth = b.records)
SELECT field, count(*) AS corrected_trips, {decimal_sum("first_charge")} AS first_fare,
    {decimal_sum("current_charge")} AS current_fare
FROM compared WHERE field IS NOT NULL GROUP BY 1"""


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily totals at next-day close with totals after late reports and corrections."""
    return versions.compute_restatements(
        SourceTables(spark, data_dir).read("trip_updates")
    )


REVENUE_RESTATEMENTS_SQL = f"""
WITH closings AS (SELECT DISTINCT trip_id, pickup_datetime::DATE AS closing FROM trip_updates),
as_closed AS (
    SELECT * FROM trip_updates JOIN closings USING (trip_id)
    WHERE received_at < closing + INTERVAL 2 DAY
    QUALIFY row_number() OVER (
        PARTITION BY trip_id, closing ORDER BY revised_at DESC NULLS LAST, record_id DESC) = 1),
early AS (
    SELECT pickup_date, count(*) AS trips, {TOTAL_FARE}
    FROM ({views.cleaned_trips_sql("as_closed")}) WHERE pickup_date = closing GROUP BY 1),
late AS (
    SELECT pickup_date, count(*) AS trips, {TOTAL_FARE}
    FROM ({views.cleaned_trips_sql(views.latest_versions_sql())}) GROUP BY 1)
SELECT pickup_date,
    coalesce(early.trips, 0) AS closed_trips, coalesce(early.total_fare, 0) AS closed_fare,
    coalesce(late.trips, 0) AS current_trips, coalesce(late.total_fare, 0) AS current_fare
FROM early FULL JOIN late USING (pickup_date)"""
