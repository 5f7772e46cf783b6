"""Build a deduplicated, source-weighted and tokenized training corpus from raw documents.

Run with ``spark-submit corpus_pipeline.py TABLES OUTPUT``, where the TABLES directory contains
``documents.parquet``. ``TOKENIZER_DIR`` points to the directory containing the BPE rank file.

Each stage consumes the full output of the previous stage. All stages except the last return
exactly the columns of ``documents``. Every stage accepts empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, length, octet_length, row_number, when

from tripmetrics.llm.bpe import encode
from tripmetrics.llm.jaccard import jaccard_components
from tripmetrics.llm.languages import train_language_identifier
from tripmetrics.llm.mixing import mix
from tripmetrics.llm.queries import load_default_vocabulary, read_table
from tripmetrics.llm.substrings import remove_repeated_passages
from tripmetrics.session import get_session
from tripmetrics.sources.scratch import make_rolling_materializer

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in the ``lang`` column.

    Duplicate rows and rows with nulls in other columns are filtered on their text like any other.
    """
    predictions = train_language_identifier(docs).identify(
        docs.select(DOCUMENT_COLUMNS)
    )
    return predictions.filter("NOT rejected").select(DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near-duplicates.

    Texts with no words are not treated as duplicates and are kept. Rows with a null ID are dropped.
    If several rows share an ID, the one with the longest text is kept.
    """
    representatives = jaccard_components(docs).filter("doc_id = component_id")
    longest_first = Window.partitionBy("doc_id").orderBy(
        octet_length("text").desc(), *DOCUMENT_COLUMNS[1:]
    )
    representative_docs = docs.select(DOCUMENT_COLUMNS).join(
        representatives, "doc_id", "semi"
    )
    ranked = representative_docs.withColumn("rank", row_number().over(longest_first))
    return ranked.filter("rank = 1").drop("rank")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop documents that lose every word.

    ``n_chars`` is recomputed for modified texts. All other rows are unchanged.
    """
    deduplicated = remove_repeated_passages(docs.select(DOCUMENT_COLUMNS))
    is_modified = col("n_removed") > 0
    n_chars = when(is_modified, length("kept_text")).otherwise(col("n_chars"))
    return (
        deduplicated.filter(~is_modified | (col("n_removed") < col("n_words")))
        .withColumns({"text": col("kept_text"), "n_chars": n_chars})
        .select(DOCUMENT_COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times so that the sources reach their target weights.

    A row sampled twice yields two rows with the same ID. Texts with no words are dropped, and a
    null source is treated as a separate source.
    """
    return mix(docs.select(DOCUMENT_COLUMNS)).select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` (no tokens for null). Fail if the round trip is lossy."""
    encoded = encode(
        docs.select(DOCUMENT_COLUMNS), load_default_vocabulary(), verify=True
    )
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("language_id", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    materialize = make_rolling_materializer(spark, "corpus")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline with the input and output directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("tables")
    parser.add_argument("output")
    args = parser.parse_args()
    run(get_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
