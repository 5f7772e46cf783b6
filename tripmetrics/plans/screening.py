"""Input data quality jobs: schema validation, sampling, outliers, quarantine and zone checks."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tripmetrics import schemas
from tripmetrics.functions.columns import explode_records
from tripmetrics.operators import cleaning, quality, sampling
from tripmetrics.operators.ingest import RawLayout
from tripmetrics.operators.zones import flag_invalid_boxes
from tripmetrics.plans.report import JobReport, report
from tripmetrics.plans.stages import ingest_reports
from tripmetrics.sources import files
from tripmetrics.sources.layers import (
    read_layer,
    read_raw,
    write_in_source_order,
    write_layer,
)
from tripmetrics.sources.lookups import read_zones

log = logging.getLogger(__name__)


def ingest_valid_deliveries(
    spark: SparkSession,
    deliveries: Mapping[str, DataFrame],
    bronze: str,
    centroids: str | None = None,
) -> DataFrame:
    """Ingest the deliveries that have all required columns and return one status row per delivery.

    An accepted delivery is written to ``<bronze>/<name>``. A rejected one is skipped without
    failing the others, and all its missing columns are listed in ``missing_required``.
    """

    def validate_and_ingest(name: str, raw_trips: DataFrame) -> dict:
        layout = RawLayout.of(raw_trips.columns)
        output_path = files.join(bronze, name)
        missing_columns = ",".join(layout.missing_required)
        row_count = 0
        column_count = 0
        if missing_columns:
            log.error("delivery %s is refused, as it lacks %s", name, missing_columns)
        else:
            row_count = ingest_reports(raw_trips, output_path, centroids).rows_out
            column_count = len(read_layer(spark, output_path).columns)
        return {
            "delivery": name,
            "accepted": not missing_columns,
            "missing_required": missing_columns,
            "coordinate_source": layout.coordinate_source,
            "bronze_rows": lit(row_count).cast("long"),
            "bronze_columns": column_count,
        }

    return spark.range(1).select(
        explode_records(
            validate_and_ingest(*delivery) for delivery in deliveries.items()
        )
    )


def sample(
    spark: SparkSession,
    raw: str,
    output: str,
    fraction: float = sampling.DEFAULT_FRACTION,
    seed: int = sampling.DEFAULT_SEED,
) -> JobReport:
    """Write a reproducible, exact-size random sample, preserving the source row order."""
    files.require_disjoint_paths(spark, output, raw)
    raw_trips = read_raw(spark, raw)
    row_count = raw_trips.count()
    sample_size = sampling.sample_size(row_count, fraction)
    sampled = (
        raw_trips
        if sample_size == row_count
        else sampling.exact_sample(raw_trips, sample_size, seed)
    )
    return report("sample", row_count, write_in_source_order(sampled, output))


def quarantine(
    spark: SparkSession, raw: str, accepted: str, rejected: str
) -> JobReport:
    """Split raw trips into valid rows and rejected rows with a reason, leaving values unchanged."""
    files.require_disjoint_paths(spark, accepted, raw, rejected)
    files.require_disjoint_paths(spark, rejected, raw)
    raw_trips = spark.read.parquet(raw)
    fields = cleaning.RAW_FIELDS
    schemas.require_columns(raw, raw_trips.columns, fields)
    flagged_trips = raw_trips.withColumn("reason", cleaning.rejection_reason(fields))
    rules = cleaning.validity_rules(fields)

    observation = Observation()
    reason_counts = [
        count_if(col("reason") == reason).alias(reason) for reason in rules
    ]
    rejected_count = write_layer(
        flagged_trips.filter("reason IS NOT NULL").observe(observation, *reason_counts),
        rejected,
    )
    accepted_count = write_layer(
        flagged_trips.filter("reason IS NULL").drop("reason"), accepted
    )
    return report(
        "quarantine", accepted_count + rejected_count, accepted_count, **observation.get
    )


def review_outliers(bronze: DataFrame, max_examples: int = 10) -> DataFrame:
    """Return all trips with a non-positive reading, logging their count and a few examples."""
    candidates = quality.find_non_positive_readings(bronze)
    examples = "".join(f"\n  {row.asDict()}" for row in candidates.take(max_examples))
    log.info("%d outlier candidates%s", candidates.count(), examples)
    return candidates


def review_zones(spark: SparkSession, zones: str) -> DataFrame:
    """Load a zone CSV file and flag bounding boxes that cannot contain any point."""
    boxes = flag_invalid_boxes(read_zones(spark, zones))
    zone_count, invalid_count = boxes.agg(count("*"), count("problem")).first()
    log.info(
        "loaded %d zones from %s, of which %d can hold no point",
        zone_count,
        zones,
        invalid_count,
    )
    return boxes
