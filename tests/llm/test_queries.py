"""Test corpus queries on the sample tables against SQL, Python references or held-out labels."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_matches_sql
from tests.llm import corpus
from tests.llm.test_bpe import make_reference_encoder
from tests.llm.test_quality import BASE_COUNTS, base_counts
from tripmetrics.llm import queries


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


@pytest.fixture
def with_input(spark, city_tables):
    def run_and_join_input(query, name: str = "documents") -> pd.DataFrame:
        input_df = table(city_tables, name)
        result_df = query(spark, city_tables).toArrow().to_pandas()
        assert len(result_df) == len(input_df)
        return input_df.merge(
            result_df,
            "left",
            input_df.columns[0],
            suffixes=("", "_out"),
            validate="1:1",
        )

    return run_and_join_input


@pytest.mark.parametrize("name", ["near_duplicate_groups", "repeated_passages"])
def test_query_matches_reference_sql(spark, city_tables, name):
    sql = getattr(queries, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(queries, name)(spark, city_tables), sql, city_tables)


def test_archived_page_digests_match_html(with_input):
    pages_df = with_input(queries.archived_pages, "pages")
    digests = [
        base64.b32encode(hashlib.sha1(html.encode()).digest()) for html in pages_df.html
    ]
    assert pages_df.payload_digest.tolist() == [digest.decode() for digest in digests]


def test_token_digests_match_tiktoken_and_source_text(with_input):
    encode = make_reference_encoder(queries.load_default_vocabulary())
    for row in with_input(queries.token_round_trip).itertuples():
        ids = np.array(encode(row.text), "<u4")
        assert (row.n_tokens, row.ids_sha256) == (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
        )
        assert row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()


def test_learned_rules_agree_with_labels(with_input, city_tables):
    result_df = with_input(queries.quality_by_rules)
    assert list(result_df[list(BASE_COUNTS)].itertuples(False)) == list(
        map(base_counts, result_df.text)
    )
    labelled_df = result_df[~result_df.base_failed].merge(table(city_tables, "labels"))
    assert (labelled_df.kept == labelled_df.quality).mean() >= 0.98


def test_weak_labels_agree_with_held_out_labels(with_input, city_tables):
    labelled_df = with_input(queries.quality_by_weak_labels).merge(
        table(city_tables, "labels")
    )
    keep_rates = labelled_df.groupby("quality").kept.mean()
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.05


def test_source_mix_meets_targets_within_tolerance(with_input):
    plan_df = with_input(queries.source_mix)
    assert plan_df["size"].tolist() == [
        len(corpus.split_words(text)) for text in plan_df.text
    ]
    sources_df = plan_df.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert sources_df.target.sum() == pytest.approx(1.5 * plan_df["size"].sum())
    assert (
        (sources_df.taken - sources_df.target).abs() <= sources_df["size"] / 2 + 1e-6
    ).all()


def test_language_detection_accuracy_and_rejection_rate_on_held_out_texts(with_input):
    held_out_df = with_input(queries.document_languages).query("held_out")
    assert (held_out_df.lang_pred == held_out_df.lang).mean() >= 0.97
    assert held_out_df.rejected.mean() <= 0.01 and held_out_df.score.between(0, 1).all()
