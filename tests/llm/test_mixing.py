"""Tests for raking to target marginals, checked against a NumPy fit and sampled token counts."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from cartlake.llm import mixing, queries
from cartlake.llm.mixing import MarginalTarget, fit_mixture
from cartlake.sources.local import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import physical_plan, get_sample_dir, to_sorted_tuples

TARGET_PROPORTIONS = {
    "source": {"web": 0.4, "books": 0.35, "code": 0.25},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {"news": 0.7, "science": 0.3},
}


def shares(decisions_pdf: pd.DataFrame, group_col: str, weight_col: str) -> dict:
    tokens = (
        (decisions_pdf["n_tokens"] * decisions_pdf[weight_col])
        .groupby(decisions_pdf[group_col].fillna("null"))
        .sum()
    )
    return (tokens / tokens.sum()).to_dict()


@pytest.mark.parametrize("cells_per_task", [0, 100])
def test_raking_matches_all_marginals_on_skewed_corpus(
    spark, monkeypatch, cells_per_task
):
    monkeypatch.setattr(mixing, "MAX_CELLS_PER_TASK", cells_per_task)
    rng, num_docs = np.random.default_rng(0), 40_000
    source = rng.choice(["web", "books", "code"], num_docs, p=[0.7, 0.15, 0.15])
    majority_prob = np.where(source == "web", 0.8, 0.5)
    corpus = pd.DataFrame(
        {
            "doc_id": range(num_docs),
            "source": source,
            "lang": np.where(rng.random(num_docs) < majority_prob, "en", "de"),
            "topic": np.where(rng.random(num_docs) < majority_prob, "news", "science"),
            "n_tokens": rng.integers(1, 100, num_docs),
        }
    )
    marginals = {
        name: MarginalTarget(name, targets)
        for name, targets in TARGET_PROPORTIONS.items()
    }
    docs = spark.createDataFrame(pa.table(corpus))
    decisions_df = fit_mixture(docs, marginals, 0.25, col("n_tokens")).decisions(docs)
    assert not any(
        keyword in physical_plan(decisions_df)
        for keyword in ("Python", "Pandas", "Arrow")
    )
    decisions_pdf = decisions_df.orderBy("doc_id").toPandas()

    expected = pd.Series(0.25, corpus.index)
    token_budget = 0.25 * corpus["n_tokens"].sum()
    for name, targets in [*TARGET_PROPORTIONS.items()] * 50:
        group_tokens = (
            (expected * corpus["n_tokens"]).groupby(corpus[name]).transform("sum")
        )
        expected *= corpus[name].map(targets) * token_budget / group_tokens
    assert np.allclose(decisions_pdf["probability"], expected, rtol=0.005)
    for name, targets in TARGET_PROPORTIONS.items():
        assert shares(decisions_pdf, name, "probability") == pytest.approx(
            targets, abs=0.001
        )
        assert shares(decisions_pdf, name, "sampled") == pytest.approx(
            targets, abs=0.02
        )


def test_undersized_source_is_fully_sampled(spark):
    rows = [
        (doc_id, "w " * 10, "rare" if doc_id < 5 else None) for doc_id in range(100)
    ]
    docs = create_small_df(spark, rows, "doc_id long, text string, source string")
    marginals = {"source": MarginalTarget("source", {"rare": 0.4, "absent": 0.2})}
    probabilities = dict(
        to_sorted_tuples(
            fit_mixture(docs, marginals, 0.38).decisions(docs), "source", "probability"
        )
    )
    assert probabilities == {"rare": 1.0, None: pytest.approx(0.2)}


def test_training_mixture_samples_half_of_tokens_and_is_half_english(spark):
    decisions_pdf = queries.source_mixture(spark, get_sample_dir("sf0.01")).toPandas()
    assert decisions_pdf["n_tokens"] @ decisions_pdf["probability"] == pytest.approx(
        decisions_pdf["n_tokens"].sum() / 2, 0.01
    )
    assert shares(decisions_pdf, "lang", "probability")["en"] == pytest.approx(
        0.5, abs=0.005
    )
    sqrt_tokens = decisions_pdf.groupby("source")["n_tokens"].sum() ** 0.5
    targets = (sqrt_tokens / sqrt_tokens.sum()).to_dict()
    assert shares(decisions_pdf, "source", "probability") == pytest.approx(
        targets, abs=0.001
    )


def test_every_edge_case_row_gets_a_sampling_decision(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "MIT License"),
        (4, "a"),
        (20, prose(0, 100_000)),
    ]
    null_string = lit(None).cast("string")
    docs = documents(spark, rows).withColumns(
        {"source": null_string, "lang": null_string}
    )
    mixture = queries.fit_training_mixture(docs)
    decisions_df = mixture.decisions(docs)
    word_counts = [
        (doc_id, len((text or "").encode().split())) for doc_id, text in rows
    ]
    assert sorted(
        to_sorted_tuples(decisions_df, "doc_id", "n_tokens"), key=str
    ) == sorted(word_counts, key=str)
    assert set(to_sorted_tuples(decisions_df, "topic")) == {("general",), ("legal",)}
    sampled_df = mixture.sample(docs)
    assert "hashpartitioning" not in physical_plan(sampled_df)
    assert sampled_df.columns == docs.columns
    assert to_sorted_tuples(sampled_df, "doc_id") == to_sorted_tuples(
        decisions_df.where("sampled"), "doc_id"
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_tokens_uses_base_sampling_rate(spark, rows):
    docs = documents(spark, rows)
    decisions_df = fit_mixture(docs, {"topic": MarginalTarget("topic")}, 0.5).decisions(
        docs
    )
    assert to_sorted_tuples(decisions_df, "probability") == [(0.5,)] * len(rows)


def test_rejects_invalid_targets(spark):
    with pytest.raises(ValueError, match="add up"):
        MarginalTarget("source", {"web": 0.7, "books": 0.7})
    with pytest.raises(ValueError, match="token_share"):
        fit_mixture(documents(spark, []), {}, 1.5)
