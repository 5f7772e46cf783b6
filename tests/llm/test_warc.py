"""Test lossless WARC round trips and parsing of hand-built archives, including corrupt ones."""

from __future__ import annotations

import base64
import hashlib
import random
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from tests.llm import corpus
from tripmetrics.llm.warc import read_archives, resolve_revisits, write_archives
from tripmetrics.llm.warc_format import DamagedArchive, parse_record

SCHEMA = "page_id long, url string, html string"
RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:test:1>\r\n"
    b"WARC-Date: 2024-01-02T03:04:05Z\r\nWARC-Target-URI:\r\n http://example.org/\r\n"
    b"WARC-Block-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_round_trip_preserves_pages(spark, tmp_path, min_bytes):
    rng = random.Random(1)
    archive_dir = tmp_path / "crawl é 100%"
    bodies = [
        f"<p>{' '.join(corpus.random_words(rng, n))}</p>" for n in [*range(60), 400_000]
    ]
    bodies += [*corpus.EDGE_CASE_TEXTS, RECORD.decode()]
    urls = [
        None,
        "",
        "http://example.org/é",
        "http://example.org/\r\nContent-Length: 0",
    ]
    pages = [(n, rng.choice(urls), html) for n, html in enumerate(2 * bodies, start=-3)]
    pages_df = spark.createDataFrame(
        [*pages, *pages[:5], (0, None, ""), (None, None, "x")], SCHEMA
    )
    pages_df = corpus.with_conflicting_columns(pages_df, "payload", "identity")
    assert write_archives(
        pages_df, str(archive_dir), min_revisit_bytes=min_bytes
    ) == len(pages)
    assert {file.read_bytes()[:4] for file in archive_dir.glob("*.warc.zst")} == {
        b"\x5d\x2a\x4d\x18"
    }

    records = resolve_revisits(read_archives(spark, str(archive_dir))).collect()
    records_by_page = {int(row.headers["warc-page-id"]): row for row in records}
    first_page_ids = {}
    assert len(records) == len(pages)
    for page_id, _, html in pages:
        row, payload = records_by_page[page_id], (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.payload == payload
        assert (row.payload_bytes, row.payload_digest) == (len(payload), digest)
        if (
            first_page_ids.setdefault(payload, page_id) == page_id
            or len(payload) < min_bytes
        ):
            assert (row.record_type, row.refers_to) == ("response", None)
        else:
            assert row.record_type == "revisit"
            assert row.refers_to == records_by_page[first_page_ids[payload]].record_id
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(archive_dir))


def test_empty_table(spark, tmp_path):
    assert (
        write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "none")) == 0
    )
    assert read_archives(spark, str(tmp_path / "none")).collect() == []


def test_reads_external_archives_and_reports_corruption(spark, tmp_path):
    dictionary = zstandard.train_dictionary(
        1024, [RECORD + bytes([n]) for n in range(200)]
    )
    frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(RECORD)
    dict_frame = struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes()
    plain_frame = zstandard.compress(RECORD)
    extension_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    files = {
        "raw_dictionary": (dict_frame + frame + extension_frame + frame, [None, None]),
        "no_dictionary": (plain_frame, [None]),
        "lost_dictionary": (frame, ["undecodable"]),
        "cut": (plain_frame + plain_frame[:-3], [None, "truncated"]),
        "cut_dictionary": (dict_frame[:20], ["truncated"]),
        "two_in_a_frame": (
            zstandard.compress(2 * RECORD) + plain_frame,
            ["content", None],
        ),
        "bomb": (zstandard.compress(bytes(10**7)), ["record"]),
    }
    for name, (content, _) in files.items():
        (tmp_path / f"{name}.warc.zst").write_bytes(content)
    rows = read_archives(
        spark, str(tmp_path), report_damage=True, max_record_bytes=10**6
    ).collect()
    for name, (_, expected_errors) in files.items():
        archive_rows = [
            row for row in rows if row.archive.endswith(f"/{name}.warc.zst")
        ]
        assert [
            row.error and row.error.split()[0] for row in archive_rows
        ] == expected_errors
    valid_rows = [row for row in rows if not row.error]
    assert {(row.url, row.payload) for row in valid_rows} == {
        ("http://example.org/", b"hello")
    }
    assert len(dict_frame + frame + extension_frame) in {
        row.offset for row in valid_rows
    }
    with pytest.raises(PythonException, match="DamagedArchive"):
        read_archives(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    ("sound", "damaged", "complaint"),
    [
        (b"WARC/1.0", b"WARC/9.0", "version"),
        (b"Length: 5", b"Length: 4", "length does not match"),
        (b"Length: 5", b"Length: 50", "length does not match"),
        (b"Length: 5", b"Length: -5", "malformed content-length"),
        (b"WARC-Type: resource", b"WARC-Type resource", "malformed"),
        (b"WARC-Type: resource", b"Content-Length: 5", "repeated"),
        (b"WARC-Target-URI", b"Other", "missing warc-target-uri"),
        (b"2024-01-02T", b"yesterday ", "warc-date"),
        (b"hello", b"jello", "wrong warc-block-digest"),
        (b"\r\n\r\n", b"\r\n", "without an end"),
    ],
)
def test_parse_record_rejects_malformed_input(sound, damaged, complaint):
    with pytest.raises(DamagedArchive, match=complaint):
        parse_record(RECORD.replace(sound, damaged))
