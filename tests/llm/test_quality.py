"""Tests for the compression-based quality classifier on held-out labels and edge-case rows."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartlake.llm import queries
from cartlake.llm.quality import drop_low_quality, fit_quality_model, score_quality
from cartlake.sources.local import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import get_sample_dir, to_sorted_tuples

LABEL_SCHEMA = "doc_id long, quality int"


def junk(seed: int, words: int) -> str:
    """Generate deliberately corrupted, low-quality text."""
    return prose(seed, words).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(seed, (prose if seed % 3 else junk)(seed, 200)) for seed in range(150)]
    labels = [(seed, int(seed % 3 > 0)) for seed in range(150)]
    edge_case_rows = [rows[0], (200, None), (201, ""), (None, "no id")]
    edge_case_labels = [
        (1, 1),
        (200, 1),
        (201, 0),
        (None, 1),
        (2, None),
        (4, 7),
        (999, 0),
    ]
    docs = documents(spark, rows + edge_case_rows)
    return fit_quality_model(
        docs, create_small_df(spark, labels + edge_case_labels, LABEL_SCHEMA)
    )


def test_classifies_held_out_documents_with_calibrated_scores(spark):
    data_dir = get_sample_dir("sf0.1")
    scores_df = queries.quality_scores(spark, data_dir).filter("held_out")
    labelled_df = scores_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    y_score, y_pred, y_true = np.array(
        to_sorted_tuples(labelled_df, "score", "predicted", "quality")
    ).T
    assert np.array_equal(y_pred, y_score >= 0.3)
    assert y_pred[y_true == 1].mean() > 0.99
    assert y_pred[y_true == 0].mean() < 0.15
    assert abs(y_score.mean() - y_true.mean()) < 0.02


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    data_dir = get_sample_dir("sf0.001")
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    for row in labels:
        row["quality"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{data_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert queries.train_quality_model(
        spark, str(tmp_path)
    ) == queries.train_quality_model(spark, data_dir)


def test_scores_each_row_independently_on_its_full_text(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (4, "a"),
        (50, prose(1, 500) + junk(2, 50_000)),
    ]
    scores = to_sorted_tuples(score_quality(documents(spark, rows), model))
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    scores_by_id = dict(scores)
    assert scores_by_id[0] == scores_by_id[1] > 0.5
    assert scores_by_id[None] == scores_by_id[4]
    assert scores_by_id[50] < 0.1


def test_drop_low_quality_keeps_good_rows_and_all_columns(spark, model):
    good_rows = [(1, prose(901, 100)), (1, prose(901, 100)), (None, prose(902, 100))]
    filtered_df = drop_low_quality(
        documents(spark, [*good_rows, (2, junk(903, 100))]), model
    )
    assert to_sorted_tuples(filtered_df) == to_sorted_tuples(
        documents(spark, good_rows)
    )
    assert drop_low_quality(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_scores_are_constant_when_a_class_is_missing(spark, labels, expected):
    docs = documents(spark, enumerate([prose(0, 50), junk(1, 50), None]))
    constant_model = fit_quality_model(
        docs, create_small_df(spark, labels, LABEL_SCHEMA)
    )
    assert (
        to_sorted_tuples(score_quality(docs, constant_model), "score")
        == [(pytest.approx(expected),)] * 3
    )
