"""Shared CTEs, expressions and rounding rules for the SQL equivalents of the queries."""

from __future__ import annotations

BRONZE_COLUMNS = """pickup_datetime, dropoff_datetime, pickup_longitude, pickup_latitude,
    dropoff_longitude, dropoff_latitude, passenger_count, trip_distance_km, fare_amount,
    payment_type, driver_id"""
SILVER_COLUMNS = f"{BRONZE_COLUMNS}, trip_duration_min, hour_of_day, day_of_week"
GOLD_COLUMNS = (
    f"{SILVER_COLUMNS}, pickup_zone, pickup_zone_id, dropoff_zone, dropoff_zone_id"
)


def epoch_seconds(timestamp: str) -> str:
    """Return SQL that converts a timestamp to whole seconds since the Unix epoch."""
    return f"(epoch_us(date_trunc('second', {timestamp})) // 1000000)"


def divide_half_up(dividend: str, divisor: str) -> str:
    """Return SQL that divides two integers and rounds half up to two decimals."""
    return f"((200 * {dividend} + {divisor}) // (2 * {divisor}))::DOUBLE / 100"


def decimal_sum(amount: str, divisor: str = "1") -> str:
    """Return SQL for an exact sum divided by ``divisor``, rounded half up to two decimals."""
    scaled_sum = f"sum((({amount})::DECIMAL(28, 9) * 1000000000)::HUGEINT)"
    return divide_half_up(scaled_sum, f"({divisor} * 1000000000::HUGEINT)")


TOTAL_FARE = f"{decimal_sum('fare_amount')} AS total_fare"
AVG_FARE = f"{decimal_sum('fare_amount', 'count(*)')} AS avg_fare"
AVG_DISTANCE = f"{decimal_sum('trip_distance_km', 'count(*)')} AS avg_distance_km"
AVG_DURATION = (
    f"{divide_half_up('sum(seconds)', '(60 * count(*))')} AS avg_duration_min"
)


def in_city(endpoint: str) -> str:
    """Return a SQL predicate for whether a trip endpoint is within the city's bounding box."""
    return f"""({endpoint}_longitude >= -74.25 AND {endpoint}_longitude < -73.70
        AND {endpoint}_latitude >= 40.50 AND {endpoint}_latitude < 40.92)"""


def in_box(endpoint: str) -> str:
    """Return a SQL predicate that tests an endpoint against the bounding box columns in scope."""
    return f"""({endpoint}_longitude >= min_longitude AND {endpoint}_longitude < max_longitude
        AND {endpoint}_latitude >= min_latitude AND {endpoint}_latitude < max_latitude
        AND NOT isnan(max_longitude) AND NOT isnan(max_latitude))"""


def great_circle_km(start: str, end: str) -> str:
    """Return SQL for the haversine distance between two points, given their column prefixes."""
    return f"""(2 * 6371 * asin(sqrt(pow(sin(radians({end}latitude - {start}latitude) / 2), 2)
        + cos(radians({start}latitude)) * cos(radians({end}latitude))
        * pow(sin(radians({end}longitude - {start}longitude) / 2), 2))))"""


def normalized_trips_sql(table: str) -> str:
    """Return SQL that adds the bronze columns to raw trip records."""
    return f"""
    SELECT * EXCLUDE (payment_type),
        tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
        trip_distance * 1.60934 AS trip_distance_km, vendorid::VARCHAR AS driver_id,
        CASE payment_type WHEN 1 THEN 'tarjeta' WHEN 2 THEN 'efectivo' ELSE 'app' END
            AS payment_type
    FROM {table}"""


def cleaned_trips_sql(table: str) -> str:
    """Return SQL that selects the valid bronze trips and adds the derived columns."""
    return f"""
    SELECT *, {epoch_seconds("dropoff_datetime")} - {epoch_seconds("pickup_datetime")} AS seconds,
        seconds / 60 AS trip_duration_min, hour(pickup_datetime)::INT AS hour_of_day,
        (isodow(pickup_datetime) - 1)::INT AS day_of_week, pickup_datetime::DATE AS pickup_date
    FROM {table}
    WHERE trip_distance_km > 0 AND NOT isnan(trip_distance_km)
        AND fare_amount > 0 AND NOT isnan(fare_amount)
        AND passenger_count > 0 AND seconds > 0 AND seconds <= 180 * 60"""


def latest_versions_sql(table: str = "trip_updates") -> str:
    """Return a subquery that selects the latest record for each trip."""
    return f"""(
    SELECT * FROM {table} WHERE trip_id IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY trip_id ORDER BY revised_at DESC NULLS LAST, record_id DESC) = 1)"""


def zoned_trips_sql(table: str, zones_table: str = "zone_boxes") -> str:
    """Return SQL that adds the name and ID of the best-matching zone for each trip endpoint."""
    zone_subqueries = [
        f"""(SELECT arg_min({{id: zone_id, name: zone_name}}, (priority IS NULL, priority, zone_id))
             FROM {zones_table} WHERE {in_box(endpoint)}) AS {endpoint}_box"""
        for endpoint in ("pickup", "dropoff")
    ]
    return f"""
    SELECT *,
        coalesce(pickup_box.name, 'Desconocida') AS pickup_zone, pickup_box.id AS pickup_zone_id,
        coalesce(dropoff_box.name, 'Desconocida') AS dropoff_zone, dropoff_box.id AS dropoff_zone_id
    FROM (SELECT *, {", ".join(zone_subqueries)} FROM {table})"""


# Shared WITH clause. ``bronze``, ``silver`` and ``gold`` are derived from ``raw_trips``, and their
# ``gps_``-prefixed counterparts from ``gps_trips``.
LAYER_CTES = f"""
WITH RECURSIVE bronze AS (
    SELECT report.*, a.longitude AS pickup_longitude, a.latitude AS pickup_latitude,
        b.longitude AS dropoff_longitude, b.latitude AS dropoff_latitude
    FROM ({normalized_trips_sql("raw_trips")}) report
    LEFT JOIN location_centroids a ON a.location_id = pulocationid
    LEFT JOIN location_centroids b ON b.location_id = dolocationid),
silver AS ({cleaned_trips_sql("bronze")}),
gold AS ({zoned_trips_sql("silver")}),
gps_bronze AS ({normalized_trips_sql("gps_trips")}),
gps_silver AS ({cleaned_trips_sql("gps_bronze")}),
gps_gold AS ({zoned_trips_sql("gps_silver")}),
routed AS (SELECT * FROM silver WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL)"""


def union_aggregates_sql(gold_view: str = "gold") -> str:
    """Return SQL that unions all eight business aggregates of a gold view."""
    revenue = f"{TOTAL_FARE}, {AVG_FARE}"
    duration = f"{AVG_DURATION}, {AVG_DISTANCE}"
    top_ten = "ORDER BY trips DESC, group_key LIMIT 10"
    aggregate_specs = [
        ("revenue_by_zone", "pickup_zone", revenue, ""),
        ("revenue_by_payment_type", "payment_type", revenue, ""),
        ("demand_by_hour", "hour_of_day", AVG_FARE, ""),
        ("demand_by_day", "day_of_week", AVG_FARE, ""),
        ("top_zones_origin", "pickup_zone", TOTAL_FARE, top_ten),
        ("top_zones_destination", "dropoff_zone", TOTAL_FARE, top_ten),
        ("avg_duration_by_hour", "hour_of_day", duration, ""),
        ("avg_duration_by_zone", "pickup_zone", duration, ""),
    ]
    return " UNION ALL BY NAME ".join(
        f"""(SELECT '{name}' AS aggregate_name, {key}::VARCHAR AS group_key, count(*) AS trips,
             {measures} FROM {gold_view} GROUP BY {key} {top_n_clause})"""
        for name, key, measures, top_n_clause in aggregate_specs
    )


def _safe_cast_sql(name: str, pattern: str, sql_type: str) -> str:
    return f"if(regexp_full_match({name}, ' *{pattern} *'), try_cast(trim({name}) AS {sql_type}), NULL)"


_TIMESTAMP_CAST_RULE = (
    r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?",
    "TIMESTAMP",
)
_NUMBER_CAST_RULE = (r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?", "DOUBLE")

# Cast expression for each timestamp and numeric column of ``text_trips``.
CAST_EXPRESSIONS = {
    name: _safe_cast_sql(name, *cast_rule)
    for name, cast_rule in {
        "pickup_datetime": _TIMESTAMP_CAST_RULE,
        "dropoff_datetime": _TIMESTAMP_CAST_RULE,
        "pickup_longitude": _NUMBER_CAST_RULE,
        "pickup_latitude": _NUMBER_CAST_RULE,
        "dropoff_longitude": _NUMBER_CAST_RULE,
        "dropoff_latitude": _NUMBER_CAST_RULE,
        "passenger_count": (r"[-+]?\d+", "INT"),
        "trip_distance_km": _NUMBER_CAST_RULE,
        "fare_amount": _NUMBER_CAST_RULE,
    }.items()
}
