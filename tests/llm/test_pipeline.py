"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest
from pyspark.sql.functions import assert_true, col, isnull, lit, sha2, when

import corpus_pipeline
from cartlake.llm.runtime import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import get_sample_dir, to_sorted_tuples


def with_source_and_lang(docs):
    en_or_null = when(col("doc_id") % 2 == 0, "en")
    return docs.withColumns({"source": en_or_null, "lang": en_or_null})


def test_each_stage_processes_previous_stage_output(spark):
    data_dir = get_sample_dir("sf0.01")
    labelled_df = spark.read.parquet(f"{data_dir}/documents.parquet").join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    good_texts = [
        text
        for (text,) in to_sorted_tuples(
            labelled_df.filter("quality = 1 AND n_chars > 2000"), "text"
        )
    ]
    long_text = " ".join(good_texts)
    # The low-quality text is synthetic.
    injected_docs = {
        101: long_text.replace(" ", "$$$ ### "),
        102: long_text,
        103: long_text.replace("The", "the", 1),
        104: long_text + " more",
    }
    rows = [
        *enumerate(EDGE_CASE_TEXTS + good_texts[::4]),
        *injected_docs.items(),
        (104, injected_docs[104]),
        (None, "a"),
    ]
    docs = with_source_and_lang(documents(spark, rows))
    columns, ids_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir))
        ids_by_stage.append([doc_id for (doc_id,) in to_sorted_tuples(docs, "doc_id")])

    injected_ids_by_stage = [
        [doc_id for doc_id in stage_ids if doc_id in injected_docs]
        for stage_ids in ids_by_stage[:3]
    ]
    assert injected_ids_by_stage == [[102, 103, 104, 104], [103, 104], [103]]
    assert set() < set(ids_by_stage[3]) < set(ids_by_stage[2])
    assert ids_by_stage[4] == ids_by_stage[3]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_every_stage_handles_empty_input(spark, name, stage):
    assert stage(
        spark, with_source_and_lang(documents(spark, [])), get_sample_dir("sf0.001")
    ).isEmpty()


def test_output_token_ids_decode_to_distinct_input_texts(spark):
    data_dir = get_sample_dir("sf0.001")
    encoded_df = corpus_pipeline.run(spark, data_dir)
    joined_df = encoded_df.join(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    digests = to_sorted_tuples(joined_df.select("decoded_sha256", sha2("text", 256)))
    assert 50 < len(set(digests)) == len(digests) < 150
    assert all(decoded == original for decoded, original in digests)


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    calls = []

    def halve(spark, docs, sf_dir):
        calls.append("halve")
        return docs.filter("doc_id % 2 = 0")

    def fail_once(spark, docs, sf_dir):
        calls.append("fail_once")
        retry_assertion = assert_true(
            lit(calls.count("fail_once") > 1), "a made-up outage"
        )
        return docs.filter(isnull(retry_assertion)).select("doc_id")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", halve), ("second", fail_once)]
    )
    with pytest.raises(Exception, match="a made-up outage"):
        corpus_pipeline.run(spark, get_sample_dir("sf0.001"), str(tmp_path))
    for _ in range(2):
        resumed_df = corpus_pipeline.run(
            spark, get_sample_dir("sf0.001"), str(tmp_path)
        )
        assert to_sorted_tuples(resumed_df) == list(zip(range(0, 200, 2)))
    assert calls == ["halve", "fail_once", "fail_once"]
    assert (
        corpus_pipeline.run(spark, get_sample_dir("sf0.01"), str(tmp_path)).count()
        == 500
    )
