"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.llm.test_bpe import make_reference_encoder
from tests.llm.test_languages import generate_text
from tripmetrics.llm.queries import load_default_vocabulary
from tripmetrics.sources.scratch import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PLAIN_DOC_IDS = range(60)
NULL, LETTERLESS, FOREIGN, COPY, NEAR_COPY, QUOTING, EXCERPT, LONG = range(100, 108)


def make_document_rows() -> list[tuple]:
    rng = random.Random(1)
    texts = {n: generate_text(rng, "aa", 150) for n in PLAIN_DOC_IDS}
    passage = " ".join(texts[2].split()[10:70])
    texts |= {
        NULL: None,
        LETTERLESS: "12 34 !",
        FOREIGN: generate_text(rng, "unseen", 150),
        COPY: texts[0],
        NEAR_COPY: f"{texts[1]} kakakakaka",
        QUOTING: f"tototototo\n{passage} mimimimimi",
        EXCERPT: " ".join(texts[5].split()[:60]),
        LONG: generate_text(rng, "aa", 50_000),
        None: generate_text(rng, "aa", 150),
    }
    rows = [
        (
            n,
            text,
            "aa" if n in PLAIN_DOC_IDS else None,
            rng.choice(["web", "books", None]),
            None,
        )
        for n, text in texts.items()
    ]
    return rows + rows[3:5]


@pytest.fixture(scope="module")
def seen(spark, tmp_path_factory) -> dict[str, list]:
    """Capture each stage's input and the final result, adding conflicting columns at each stage."""
    data_dir = tmp_path_factory.mktemp("corpus")
    stage_inputs = {}
    spark.createDataFrame(make_document_rows(), SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )

    def instrument_stage(name, stage):
        def run(session, docs, sf_dir):
            assert docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
            stage_inputs[name] = docs.collect()
            return stage(
                session,
                corpus.with_conflicting_columns(docs, "rejected", "rank", "copy"),
                sf_dir,
            )

        return name, run

    with pytest.MonkeyPatch.context() as patch:
        stages = [instrument_stage(*stage) for stage in corpus_pipeline.STAGES]
        patch.setattr(corpus_pipeline, "STAGES", stages)
        result = corpus_pipeline.run(spark, str(data_dir)).collect()
    return stage_inputs | {"result": result}


def test_each_filter_stage_drops_only_expected_documents(seen):
    ids = [Counter(row.doc_id for row in rows) for rows in seen.values()]
    assert ids[0] - ids[1] == Counter([NULL, LETTERLESS, FOREIGN])
    assert ids[1] - ids[2] == Counter([COPY, NEAR_COPY, None, 3, 4])
    assert ids[2] - ids[3] == Counter([EXCERPT])


def test_substring_dedup_removes_only_quoted_passage(seen):
    (modified_row,) = set(seen["source_mix"]) - set(seen["substring_dedup"])
    assert modified_row.doc_id == QUOTING
    assert (modified_row.text, modified_row.n_chars) == ("tototototo\nmimimimimi", 21)


def test_mix_upsamples_documents_and_every_copy_is_tokenized(seen):
    mixed = seen["byte_bpe"]
    encode = make_reference_encoder(load_default_vocabulary())
    assert set(mixed) <= set(seen["source_mix"]) and max(Counter(mixed).values()) == 2
    expected = sorted((row.doc_id, encode(row.text)) for row in mixed)
    assert sorted((row.doc_id, row.token_ids) for row in seen["result"]) == expected


def test_every_stage_handles_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, ""))
    assert docs.collect() == [] and "token_ids" in docs.columns
