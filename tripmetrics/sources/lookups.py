"""Manually maintained CSV lookups with a header row: location centroids and zone bounding boxes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmetrics import schemas
from tripmetrics.sources import files
from tripmetrics.sources.layers import write_layer

log = logging.getLogger(__name__)

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_lookup(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of ``schema`` by header name, regardless of their order in the file.

    A missing column or a value of the wrong type fails the job, since a silently incomplete lookup
    would assign trips to the wrong locations.
    """
    header = spark.read.options(multiLine=True, **_CSV_OPTIONS).csv(path).columns
    names = [name.strip().lower() for name in header]
    schemas.require_columns(path, names, schema.names)
    types = {field.name: field.dataType for field in schema}
    file_schema = schemas.build_schema(
        **{name: types.get(name, schemas.STRING) for name in names}
    )
    reader = spark.read.schema(file_schema).options(
        multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
    )
    return reader.csv(path).select(schema.names)


def write_lookup(df: DataFrame, path: str) -> int:
    """Write a DataFrame as a CSV lookup and return the row count."""
    return write_layer(df, path, "csv", emptyValue="", **_CSV_OPTIONS)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone file: one bounding box per row, with its ID, name and priority."""
    return read_lookup(spark, path, schemas.ZONES)


def read_markers(spark: SparkSession, path: str) -> DataFrame:
    """Read the map marker coordinates for each zone."""
    return read_lookup(spark, path, schemas.MARKERS)


def read_locations(spark: SparkSession, path: str) -> DataFrame:
    """Read a centroid file, rejecting duplicate location IDs, which would fan out trip joins."""
    locations_df = read_lookup(spark, path, schemas.CENTROIDS)
    if (
        duplicate := locations_df.groupBy("location_id")
        .count()
        .filter("count > 1")
        .first()
    ):
        raise ValueError(
            f"{path} lists location {duplicate.location_id} more than once"
        )
    return locations_df


def read_location_centroids(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Read the location centroids, or log a warning and return None if the file is missing."""
    if path is None or not files.exists(spark, path):
        log.warning("centroid file %s is absent: locations get substitute points", path)
        return None
    return read_locations(spark, path)
