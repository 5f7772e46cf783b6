"""Read and write Zstandard-compressed WARC archives on the executors.

Files are streamed record by record through Arrow file systems (a shared mount, HDFS, S3 or GCS),
so task memory usage is independent of file size. The unit of parallelism is one file.
"""

from __future__ import annotations

import re
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)

from tripmetrics.llm import warc_format
from tripmetrics.llm.frames import (
    BLOCK_BYTES,
    Columns,
    bounded_sample,
    map_blocks,
    deterministic_uniform,
)
from tripmetrics.llm.warc_format import (
    DamagedArchive,
    FrameReader,
    parse_record,
    sha1_base32,
)
from tripmetrics.operators.joins import prepare_for_skew_join
from tripmetrics.sources import files
from tripmetrics.sources.scratch import Workspace, measure, workspace

SUFFIX = ".warc.zst"
PAGE_ID_FIELD = "WARC-Page-ID"

# The ISO 28500 profile for revisit records with an unchanged payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# The dictionary is trained on prefixes of sampled pages. With too few, it isn't worth the overhead.
_DICTIONARY_BYTES = 64 * 2**10
_SAMPLE_PAGES, _SAMPLE_PAGE_BYTES, _FEWEST_SAMPLES = 500, 8192, 20

_RECORD_COLUMN_TYPES = {
    "archive": "string",
    "offset": "long",
    "record_id": "string",
    "record_type": "string",
    "url": "string",
    "refers_to": "string",
    "headers": "map<string, string>",
    "payload_bytes": "long",
    "payload_digest": "string",
    "payload": "binary",
    "error": "string",
}


def read_archives(
    spark: SparkSession,
    folder: str,
    with_payloads: bool = True,
    report_damage: bool = False,
    max_record_bytes: int = 2**30,
) -> DataFrame:
    """Recursively read the ``.warc.zst`` files in ``folder`` into one validated row per record.

    Each row has its frame's ``archive`` and ``offset``, ``record_id``, ``record_type``, ``url``,
    ``refers_to``, all ``headers``, the stored ``payload``, ``payload_bytes`` and a base32 SHA-1
    ``payload_digest``. Corrupt data fails the job unless ``report_damage`` is set, which emits an
    ``error`` row instead. Reading continues after a bad record, but a bad frame causes the rest of
    its file to be skipped.
    """
    reader = spark.read.options(pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True)
    paths_df = reader.format("binaryFile").load(folder).select("_metadata.file_path")
    columns = [
        name for name in _RECORD_COLUMN_TYPES if with_payloads or name != "payload"
    ]

    def read_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in blocks:
            for uri in block["file_path"].to_pylist():
                yield from _batch_rows(
                    _read_records(uri, report_damage, max_record_bytes), columns
                )

    return map_blocks(
        paths_df,
        read_partition,
        ", ".join(f"{name} {_RECORD_COLUMN_TYPES[name]}" for name in columns),
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from the referenced record, or null if it is missing.

    Adds the referenced record's headers as ``original_headers``. Scans the input more than once.
    """
    payload_cols = [name for name in records_df.columns if name.startswith("payload")]
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits_df = records_df.filter(is_revisit).drop(*payload_cols)
    originals_df = records_df.filter(~is_revisit)
    lookup_df = originals_df.select("record_id", "headers", *payload_cols)
    lookup_df = lookup_df.toDF("refers_to", "original_headers", *payload_cols)
    return originals_df.unionByName(
        revisits_df.join(lookup_df, "refers_to", "left"), allowMissingColumns=True
    )


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    bytes_per_archive: int = 2**30,
    level: int = 3,
) -> int:
    """Write one record per page from ``page_id``, ``url`` and ``html``, and return the count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    ID becomes the response record and the rest become revisits. ``folder`` must not exist and only
    becomes visible once the write completes.

    Null HTML becomes an empty payload, and a missing URL defaults to a URN built from the page ID.
    Rows with a null ID are dropped. For duplicate IDs the longest payload is kept, with ties broken
    by content. Other columns are ignored. Empty input produces a folder with no archives.
    """
    spark = pages_df.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = (
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload")
    )
    df = pages_df.select(
        col("page_id").cast("long"), col("url").cast("string"), payload
    )
    df = df.dropna(subset="page_id")
    dictionary = _train_dictionary(df, date)

    with workspace(spark, "archives") as scratch, files.drafted(
        spark, folder
    ) as staging_dir:
        dedup_index_df, total_bytes = _deduplicate_payloads(
            df, min_revisit_bytes, scratch
        )
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_archives = max(shuffle_partitions, 1 + total_bytes // bytes_per_archive)
        sorted_df = (
            df.repartition(n_archives, "page_id")
            .join(
                dedup_index_df.repartition(n_archives, "page_id").hint("merge"),
                "page_id",
            )
            .filter(_payload_hash() >= col("identity"))
            .drop("identity")
            .sortWithinPartitions("page_id", "url")
        )
        write_fn = partial(
            _write_archive, files.as_uri(spark, staging_dir), date, dictionary, level
        )
        counts_df = map_blocks(sorted_df, write_fn, "records long")
        return measure(counts_df, records=F.sum("records"))["records"] or 0


def _payload_hash() -> Column:
    """Build the payload deduplication key. Uses SHA-256 because SHA-1 collisions can be crafted."""
    digest = unhex(sha2("payload", 256))
    return struct(length("payload").alias("size"), digest.alias("digest"))


def _deduplicate_payloads(
    df: DataFrame, min_bytes: int, scratch: Workspace
) -> tuple[DataFrame, int]:
    """Return the ``identity`` and ``response_id`` per ``page_id``, and the total payload bytes."""
    hashes_df = df.select("page_id", _payload_hash().alias("identity"))
    hashes_df = hashes_df.groupBy("page_id").agg(F.max("identity").alias("identity"))
    hashes_df, metrics = scratch.save_with(hashes_df, size=F.sum("identity.size"))
    response_ids = hashes_df.filter(col("identity.size") >= min_bytes).groupBy(
        "identity"
    )
    response_ids = prepare_for_skew_join(
        response_ids.agg(F.min("page_id").alias("response_id"))
    )
    return hashes_df.join(response_ids, "identity", "left"), metrics["size"] or 0


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI, possibly with non-ASCII characters, to an Arrow file system and path."""
    return FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", uri), safe=string.punctuation)
    )


def _read_records(
    uri: str, report_damage: bool, max_bytes: int
) -> Iterator[dict[str, Any]]:
    fs, path = _resolve_uri(uri)
    with fs.open_input_stream(
        path, compression=None, buffer_size=BLOCK_BYTES
    ) as source:
        reader = FrameReader(source, max_bytes)
        for row in _parse_frames(reader):
            if "error" in row and not report_damage:
                raise DamagedArchive(f"{uri}, offset {reader.offset}: {row['error']}")
            yield {"archive": uri, "offset": reader.offset, **row}


def _parse_frames(reader: FrameReader) -> Iterator[dict[str, Any]]:
    try:
        yield from map(_parse_frame, reader)
    except DamagedArchive as error:
        yield {"error": str(error)}


def _parse_frame(frame: bytes) -> dict[str, Any]:
    try:
        headers, payload = parse_record(frame)
    except DamagedArchive as error:
        return {"error": str(error)}
    return {
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "url": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "headers": headers,
        "payload_bytes": len(payload),
        "payload_digest": sha1_base32(payload),
        "payload": payload,
    }


def _batch_rows(
    rows: Iterable[dict[str, Any]], columns: list[str]
) -> Iterator[Columns]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += max(row.get("payload_bytes", 0), 1024)
        if batch_bytes > BLOCK_BYTES:
            yield {name: [row.get(name) for row in batch] for name in columns}
            batch, batch_bytes = [], 0
    yield {name: [row.get(name) for row in batch] for name in columns}


def _train_dictionary(df: DataFrame, date: str) -> bytes:
    prefixes_df = df.withColumn("payload", substring("payload", 1, _SAMPLE_PAGE_BYTES))
    sample = bounded_sample(
        prefixes_df, _SAMPLE_PAGES, deterministic_uniform("page_id")
    ).collect()
    if len(sample) < _FEWEST_SAMPLES:
        return b""
    records = [_format_page_record(date, *page) for page in sample]
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, records, k=1024, d=8
    ).as_bytes()


def _write_archive(
    folder: str,
    date: str,
    dictionary: bytes,
    level: int,
    blocks: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Write a partition to a hidden temp file, then rename it over any earlier attempt's output."""
    pages = (page for block in blocks for page in block.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    n_records, last_id = 0, None

    def generate_records() -> Iterator[bytes]:
        nonlocal n_records, last_id
        for page in chain([first_page], pages):
            if page["page_id"] != last_id:
                n_records, last_id = n_records + 1, page["page_id"]
                yield _format_page_record(date, **page)

    task_context, (fs, path) = TaskContext.get(), _resolve_uri(folder)
    temp_path = f"{path}/.attempt-{task_context.taskAttemptId()}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BLOCK_BYTES
    ) as sink:
        warc_format.write_frames(sink, generate_records(), dictionary, level)
    fs.move(temp_path, f"{path}/pages-{task_context.partitionId():05}{SUFFIX}")
    yield {"records": [n_records]}


def _format_page_record(
    date: str,
    page_id: int,
    url: str | None,
    payload: bytes,
    response_id: int | None = None,
) -> bytes:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(date, page_id),
        "WARC-Date": date,
        "WARC-Target-URI": (
            quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"
        ),
        PAGE_ID_FIELD: str(page_id),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = _HTTP_HEADER_TEMPLATE % len(payload)
    if response_id in (None, page_id):
        return warc_format.format_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(date, response_id),
    }
    return warc_format.format_record(headers | revisit_headers, http_headers)


def _record_id(date: str, page_id: int) -> str:
    """Build a deterministic ID from the capture date and page ID, so revisits need no lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}:{date}').urn}>"
