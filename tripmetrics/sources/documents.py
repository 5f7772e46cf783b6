"""Document stores for dashboards. Executors write documents without collecting to the driver."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import suppress
from threading import Thread
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit, sha2, struct, substring, to_json
from pyspark.sql.types import StructType

from tripmetrics.conventions import DEFAULT_DATABASE
from tripmetrics.sources import files
from tripmetrics.sources.scratch import materialize

log = logging.getLogger(__name__)

# How long a reader waits for an unresponsive store.
TIMEOUT_SECONDS = 3

# Keep null fields and microseconds, both of which Spark's JSON writer drops by default.
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


class DocumentStore(ABC):
    """Base class for a database of named document collections."""

    def __init__(self, spark: SparkSession, location: str, database: str):
        self._spark = spark
        self._location = location
        self._database = database

    def replace(self, name: str, rows: DataFrame, key: Sequence[str]) -> int:
        """Overwrite a collection with one document per row and return the number written.

        Empty input leaves the collection unchanged, so a run that found no data does not blank
        the dashboard. A document's ``_id`` is a hash of its ``key`` columns, so it is stable
        across runs. ``rows`` is evaluated more than once.
        """
        if rows.isEmpty():
            log.warning("%s has no rows: its collection stays as it was", name)
            return 0
        key_hash = sha2(to_json(struct(*key), _JSON_OPTIONS), 256)
        written_count = self._write(
            name, rows.select(substring(key_hash, 1, 24).alias("_id"), "*")
        )
        log.info("stored %d documents in %s.%s", written_count, self._database, name)
        return written_count

    def read_if_published(self, name: str, schema: StructType) -> DataFrame:
        """Read a collection, returning an empty DataFrame if it was never published."""
        return self.read(name, schema)

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """Materialize a collection for display. If unreadable, log an error and return no rows."""
        try:
            self._require_reachable()
            return materialize(self.read(name, schema))
        except (OSError, PySparkException, Py4JJavaError) as error:
            log.error("collection %s is unreadable (%s)", name, type(error).__name__)
            return self._no_documents(schema)

    def _no_documents(self, schema: StructType) -> DataFrame:
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return self._spark.range(0).select(null_columns)

    def _require_reachable(self) -> None:
        """Hook to raise ``TimeoutError`` early for stores whose client timeout is too long."""

    @abstractmethod
    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a collection with ``schema``. ``_id`` is included only if the schema lists it."""

    @abstractmethod
    def _write(self, name: str, documents: DataFrame) -> int:
        """Overwrite the collection and return its document count."""


class JsonStore(DocumentStore):
    """Document store backed by JSON Lines files in ``<location>/<database>/collection=<name>``.

    Each collection is a partition of its database. Dynamic partition overwrite stages the new files
    and swaps them in once complete, so a failed write leaves the previous documents available.
    """

    def read(self, name: str, schema: StructType) -> DataFrame:
        if not files.exists(self._spark, self._folder(name)):
            raise FileNotFoundError(self._folder(name))
        reader = self._spark.read.schema(schema).options(
            mode="FAILFAST", **_JSON_OPTIONS
        )
        return reader.json(self._folder(name))

    def read_if_published(self, name: str, schema: StructType) -> DataFrame:
        try:
            return self.read(name, schema)
        except FileNotFoundError:
            return self._no_documents(schema)

    def _write(self, name: str, documents: DataFrame) -> int:
        observation = Observation()
        collection_df = documents.withColumn("collection", lit(name))
        observed_df = collection_df.observe(observation, count("*").alias("rows"))
        writer = observed_df.write.partitionBy("collection").mode("overwrite")
        writer = writer.options(partitionOverwriteMode="dynamic", **_JSON_OPTIONS)
        writer.json(files.join(self._location, self._database))
        return observation.get["rows"]

    def _require_reachable(self) -> None:
        def ping_store() -> None:
            with suppress(Py4JJavaError):
                files.exists(self._spark, self._location)

        probe = Thread(target=ping_store, daemon=True)
        probe.start()
        probe.join(TIMEOUT_SECONDS)
        if probe.is_alive():
            raise TimeoutError(f"no answer from the store in {TIMEOUT_SECONDS} seconds")

    def _folder(self, name: str) -> str:
        return files.join(self._location, self._database, f"collection={name}")


class MongoStore(DocumentStore):
    """Document store backed by MongoDB. Requires the MongoDB Spark connector on the classpath."""

    def read(self, name: str, schema: StructType) -> DataFrame:
        return self._spark.read.load(
            format="mongodb", schema=schema, **self._options(name)
        )

    def _write(self, name: str, documents: DataFrame) -> int:
        documents.write.save(format="mongodb", mode="overwrite", **self._options(name))
        return self.read(name, documents.select("_id").schema).count()

    def _options(self, name: str) -> dict[str, str]:
        parsed_uri = urlsplit(self._location)
        timeout_params = [
            f"{setting}={1000 * TIMEOUT_SECONDS}"
            for setting in ("serverSelectionTimeoutMS", "connectTimeoutMS")
            if setting.lower() not in parsed_uri.query.lower()
        ]
        query = "&".join(filter(None, [parsed_uri.query, *timeout_params]))
        uri = (
            f"{parsed_uri.scheme}://{parsed_uri.netloc}{parsed_uri.path or '/'}?{query}"
        )
        return {"connection.uri": uri, "database": self._database, "collection": name}


def open_store(
    spark: SparkSession, location: str, database: str = DEFAULT_DATABASE
) -> DocumentStore:
    """Return a ``MongoStore`` for a MongoDB connection string, otherwise a ``JsonStore``."""
    is_mongo = location.startswith(("mongodb://", "mongodb+srv://"))
    return (MongoStore if is_mongo else JsonStore)(spark, location, database)
