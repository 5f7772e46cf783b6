"""Source tables in a data directory and the base trip views used by the queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripmetrics import schemas
from tripmetrics.operators.cleaning import to_silver
from tripmetrics.operators.ingest import normalize_raw_trips
from tripmetrics.operators.zones import assign_zones, assign_zones_by_location
from tripmetrics.sources import files
from tripmetrics.sources.lookups import write_lookup
from tripmetrics.sources.scratch import new_scratch_path

# Raw columns that identify a trip record in query results.
REPORT_COLUMNS = ("vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime")

# Lookup tables have fixed schemas. Trip schemas vary, so they are inferred from the files.
_LOOKUP_SCHEMAS = {
    "location_centroids": schemas.LOCATIONS,
    "zone_boxes": schemas.ZONES,
    "service_areas": schemas.ZONES,
    "zone_markers": schemas.MARKERS,
}


@dataclass(frozen=True)
class SourceTables:
    """Reader for the source tables, each a Parquet file or directory named ``<table>.parquet``.

    * ``raw_trips``, ``gps_trips``: meter records with location IDs and coordinates, respectively.
    * ``text_trips``: trips with the bronze columns, all typed as strings.
    * ``trip_updates``: live trip records and their corrections, one row per version.
    * ``location_centroids``: the centroid and borough of each location ID.
    * ``zone_boxes``, ``service_areas``: the reporting zones and a much finer-grained zone lookup.
    * ``zone_markers``: the map marker coordinates of each zone.

    The views are lazy, so a query reads only the columns it uses and materializes no layer.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path to a table."""
        return files.join(self.folder, f"{table}.parquet")

    def read(self, table: str) -> DataFrame:
        """Read a table without transforming it."""
        return self.spark.read.load(
            self.path(table), "parquet", _LOOKUP_SCHEMAS.get(table)
        )

    def as_csv(self, table: str) -> str:
        """Export a lookup table in the CSV format that the jobs expect, and return the path."""
        path = new_scratch_path(self.spark, table)
        write_lookup(self.read(table), path)
        return path

    def bronze(self) -> DataFrame:
        """Return all ``raw_trips`` records, normalized to the bronze column names."""
        return normalize_raw_trips(self.read("raw_trips"))

    def trips(self, *endpoints: str) -> DataFrame:
        """Return the valid trips with location IDs, assigning zones to the given endpoints."""
        trips = to_silver(self.bronze())
        return self.with_zones(trips, *endpoints) if endpoints else trips

    def gps_trips(self, *endpoints: str) -> DataFrame:
        """Return the valid trips with coordinates, assigning zones to the given endpoints."""
        trips = to_silver(normalize_raw_trips(self.read("gps_trips")))
        return (
            assign_zones(trips, self.read("zone_boxes"), endpoints)
            if endpoints
            else trips
        )

    def with_zones(self, df: DataFrame, *endpoints: str) -> DataFrame:
        """Add the reporting zone of each given endpoint, looked up by location ID."""
        centroids = self.read("location_centroids")
        zones = self.read("zone_boxes")
        return assign_zones_by_location(df, centroids, zones, endpoints)
