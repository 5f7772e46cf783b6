"""Report queries that run the corpus operators on a directory of ``<table>.parquet`` tables.

* ``documents``: ``doc_id``, ``text``, ``lang``, ``source``.
* ``labels``: ``doc_id`` and ``quality`` (1 or 0) for a subset of the documents.
* ``embeddings``: ``vec_id``, ``embedding``.
* ``pages``: ``page_id``, ``url``, ``html``.
"""

from __future__ import annotations

import os
import string
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_replace, sha2, trim

from tripmetrics.llm import bpe, warc
from tripmetrics.llm.embeddings import embedding_near_duplicates
from tripmetrics.llm.jaccard import jaccard_components
from tripmetrics.llm.languages import train_language_identifier
from tripmetrics.llm.mixing import plan_mix
from tripmetrics.llm.quality_rules import judge_quality
from tripmetrics.llm.substrings import remove_repeated_passages
from tripmetrics.llm.weak_labels import train_quality_scorer
from tripmetrics.llm.words import WHITESPACE_PATTERN, WORD_PATTERN
from tripmetrics.sources import files
from tripmetrics.sources.scratch import materialize, temporary_folder

RANK_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``sf_dir`` without transforming it."""
    return spark.read.parquet(files.join(sf_dir, f"{name}.parquet"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return jaccard_components(read_table(spark, sf_dir, "documents"))


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}'),
        '{WORD_PATTERN}') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[n + 1:n + 5], ' ')
            FOR n IN range(greatest(len(words) - 4, 1))]) AS shingle
    FROM split WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY 1, 2, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS one FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links USING (one))
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles,
    min(one) AS component_id
FROM reached GROUP BY doc_id"""


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words duplicated from earlier documents, and hash the remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    normalized_text = trim(
        regexp_replace(coalesce("kept_text", lit("")), WHITESPACE_PATTERN, " ")
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


REPEATED_PASSAGES_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '{WORD_PATTERN}') AS found FROM documents)),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place
        ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS sequence
    FROM words),
judged AS (
    SELECT doc_id, word,
        bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed,
        place
    FROM (SELECT *, len(sequence) = 13 AND min(doc_id) OVER (PARTITION BY sequence) < doc_id
        AS is_repeat FROM windows))
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY 1"""


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.9, and keep one per cluster."""
    return embedding_near_duplicates(read_table(spark, sf_dir, "embeddings"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata."""

    def extract_page_id(headers_col: str) -> Column:
        return col(headers_col)[warc.PAGE_ID_FIELD.lower()].cast("long")

    with temporary_folder(spark, "archives") as folder:
        warc.write_archives(read_table(spark, sf_dir, "pages"), folder)
        records = materialize(warc.read_archives(spark, folder, with_payloads=False))
    return warc.resolve_revisits(records).select(
        extract_page_id("headers").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("original_headers").alias("refers_to"),
    )


def quality_by_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify every document using the base rules and rules learned from the labelled subset."""
    documents, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judge_quality(documents, labels).select(
        "doc_id", *count_cols, "base_failed", "kept", "rule"
    )


def quality_by_weak_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a classifier trained only on heuristic weak labels."""
    documents = read_table(spark, sf_dir, "documents")
    return (
        train_quality_scorer(documents)
        .score(documents)
        .select("doc_id", "score", "kept")
    )


def load_default_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """Load the BPE rank file from ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.load(Path(folder or os.environ["TOKENIZER_DIR"]) / RANK_FILE)


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's tokens, and hash the token ids and the decoded bytes."""
    tokenized = bpe.round_trip(
        read_table(spark, sf_dir, "documents"), load_default_vocabulary()
    )
    return tokenized.select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan a mix of 1.5 times the corpus size, assigning source weights 5, 2 and 1 round-robin."""
    plan = plan_mix(read_table(spark, sf_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, holding a quarter out of training for evaluation."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    documents = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    predictions = train_language_identifier(documents.filter("NOT held_out")).identify(
        documents
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")
