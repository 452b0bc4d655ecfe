"""Tests for the quality and toxicity classifiers: numerical correctness, held-out accuracy and data leakage."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from storepulse.llm import queries, training
from storepulse.llm.quality_model import (
    TrainingConfig,
    fit_quality,
    compute_margin,
    score_quality,
)
from storepulse.llm.toxicity import (
    FtrlConfig,
    drop_toxic_documents,
    fit_toxicity,
    fit_ftrl,
    score_toxicity,
)
from storepulse.llm.training import sample_training_examples
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    corpus,
    sort_records,
    generate_words,
    run_corpus_sql,
)
from tests.support import rows


def make_labels_df(spark, records):
    return spark.createDataFrame(list(records), "doc_id long, label int")


def count_held_out_outcomes(result_df, data_dir, label_col: str) -> Counter:
    true_labels = dict(
        rows(run_corpus_sql(data_dir, f"SELECT doc_id, {label_col} FROM labels"))
    )
    predictions = rows(result_df, "doc_id", "held_out", "predicted")
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _ in predictions
    )
    return Counter(
        (true_labels[doc_id], predicted)
        for doc_id, held_out, predicted in predictions
        if held_out and doc_id in true_labels
    )


def test_margin_matches_brute_force_pairwise_sum():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=(9, 4))
    x = rng.normal(size=9)
    pairwise_sum = sum(
        parameters[i, 1:] @ parameters[j, 1:] * x[i] * x[j]
        for i, j in combinations(range(9), 2)
    )
    assert compute_margin(parameters, x)[0] == pytest.approx(
        parameters[:, 0] @ x + pairwise_sum
    )


def test_ftrl_update_matches_closed_form_and_keeps_zero_weights_for_small_gradients():
    config = FtrlConfig(alpha=2.0, beta=1.0, l1=0.2, l2=0.5, epochs=1, dropout=0)
    weights = fit_ftrl(
        [np.array([1, 2])], np.array([1]), np.array([1.0, 2.0, 0.3, 5.0]), config
    )
    assert weights == pytest.approx([0.3 / 1.25, 0.8 / 1.5, 0, 0])


def test_quality_model_is_accurate_on_held_out_documents(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    confusion = count_held_out_outcomes(
        queries.quality_scores(spark, str(data_dir)), data_dir, "quality"
    )
    assert (
        confusion[0, 0] >= 6 * confusion[0, 1]
        and confusion[1, 1] >= 30 * confusion[1, 0]
        and confusion[0, 0]
    )


def test_toxicity_model_is_accurate_on_held_out_documents(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    confusion = count_held_out_outcomes(
        queries.toxicity_scores(spark, str(data_dir)), data_dir, "toxic"
    )
    assert (
        confusion[1, 1] >= 9 * confusion[1, 0]
        and confusion[0, 0] >= 200 * confusion[0, 1]
        and confusion[1, 1]
    )


@pytest.mark.parametrize("job", [queries.quality_scores, queries.toxicity_scores])
def test_scores_ignore_held_out_labels_languages_sources_and_row_order(
    spark, sample_data, tmp_path, job
):
    data_dir = sample_data / "sf0.001"
    docs = run_corpus_sql(
        data_dir,
        "SELECT * REPLACE ('xx' AS lang, 'yy' AS source) FROM documents ORDER BY doc_id DESC",
    )
    pq.write_table(docs, tmp_path / "documents.parquet")
    labels = pq.read_table(data_dir / "labels.parquet").to_pandas()
    labels.loc[
        [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels.doc_id],
        ["quality", "toxic"],
    ] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    assert rows(job(spark, str(tmp_path))) == rows(job(spark, str(data_dir)))


def test_factorization_machine_learns_nonlinear_feature_interaction(spark):
    records = [(n, "ab"[n % 2], "xy"[n // 2 % 2]) for n in range(400)]
    labels_df = make_labels_df(
        spark, [(n, int((word == "a") == (lang == "x"))) for n, word, lang in records]
    )
    docs_df = corpus(spark, records)
    model = fit_quality(
        docs_df, labels_df, ["lang"], settings=TrainingConfig(factor_rate=0.1)
    )
    assert rows(
        score_quality(docs_df, model).select("doc_id", F.round("score"))
    ) == rows(labels_df)


def test_sharded_training_learns_unigrams_and_skip_grams_with_sparse_weights(spark):
    # The insults are synthetic. "you" and "troll" are toxic only in that order with one word between them.
    def make_text(n: int) -> str:
        words = random.Random(n).choices(generate_words(0, 300), k=6)
        endings = ["Blorg!", f"you {words[0]} troll", f"troll {words[0]} you", *words]
        return " ".join([*words, endings[n % len(endings)]])

    labels_df = make_labels_df(spark, [(n, int(n % 9 < 2)) for n in range(5000)])
    docs_df = corpus(spark, [(n, make_text(n)) for n in range(5000)])
    model = fit_toxicity(docs_df, labels_df)
    test_df = corpus(
        spark,
        enumerate(
            [f"{LONG_TEXT} BLORG", "you utter troll", "troll near you", LONG_TEXT, None]
        ),
    )
    non_toxic_df = drop_toxic_documents(test_df, model)
    assert non_toxic_df.columns == test_df.columns
    assert rows(non_toxic_df, "doc_id") == [(2,), (3,), (4,)]
    assert len(model.features) < 0.02 * len(
        fit_toxicity(docs_df, labels_df, settings=FtrlConfig(l1=0)).features
    )


def test_training_sample_is_bounded_and_deduplicates_valid_ids(spark):
    docs_df = corpus(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels_df = make_labels_df(
        spark, [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (None, 1)]
    )
    assert rows(
        sample_training_examples(docs_df, labels_df, 9).rows, "doc_id", "text", "label"
    ) == [(1, "a", 1), (2, "", 0)]
    assert sample_training_examples(docs_df, labels_df, 1).rows.count() == 1


def test_unmatched_labels_do_not_count_toward_sample_limit(spark):
    docs_df = corpus(spark, [(n, "text") for n in range(20)])
    examples = sample_training_examples(
        docs_df, spark.range(50_000).selectExpr("id AS doc_id", "1 AS label"), 10_000
    )
    assert (examples.rows.count(), examples.shards) == (20, 1)


@pytest.mark.parametrize(("shard_bytes", "shards"), [(3000, 4), (10, 12)])
def test_shard_count_scales_with_text_size_without_empty_shards(
    spark, monkeypatch, shard_bytes, shards
):
    monkeypatch.setattr(training, "BYTES_PER_SHARD", shard_bytes)
    docs_df = corpus(spark, [(n, "word " * 200) for n in range(12)])
    examples = sample_training_examples(
        docs_df, make_labels_df(spark, [(n, n % 2) for n in range(12)]), 99
    )
    assert examples.shards == shards
    assert rows(examples.rows.groupBy("shard").count()) == [
        (shard, 12 // shards) for shard in range(shards)
    ]


@pytest.mark.parametrize(
    "known", [[], [(4, 1)], [(1, 0), (2, 1), (4, 1), (7, 0), (99, 1)]]
)
@pytest.mark.parametrize(
    ("fit", "score"), [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]
)
def test_edge_case_rows_are_scored_with_any_label_set(spark, fit, score, known):
    docs_df = corpus(spark, EDGE_CASE_ROWS)
    scores = rows(score(docs_df, fit(docs_df, make_labels_df(spark, known))))
    assert [row[:1] for row in scores] == sort_records(
        row[:1] for row in EDGE_CASE_ROWS
    )
    assert all(0 <= value <= 1 for _, value in scores)
    assert dict(scores)[1] == dict(scores)[2]
