"""Check that every query with a reference SQL statement returns the same result as that SQL."""

from __future__ import annotations

import inspect

import pytest

from tests.compare import assert_matches_sql
from tripmetrics.queries import business
from tripmetrics.queries.catalog import discover_queries

QUERIES_WITH_SQL = {
    name: (query, statement)
    for name, query in discover_queries().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
QUERIES_WITH_GENERATED_IDS = {
    "ingest_trips",
    "ingest_gps_trips",
    "clean_trips",
    "enrich_trips",
    "enrich_gps_trips",
}


@pytest.mark.parametrize(
    "tables", ["city_tables", "awkward_tables", "tables_without_trips"]
)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    query, reference_sql = QUERIES_WITH_SQL[name]
    data_dir = request.getfixturevalue(tables)
    result = query(spark, data_dir)
    if name in QUERIES_WITH_GENERATED_IDS:
        assert result.select("trip_id").dropna().distinct().count() == result.count()
        result = result.drop("trip_id")
    assert_matches_sql(
        result, reference_sql, data_dir, ordered=inspect.getmodule(query) is business
    )
