"""Turn raw documents into token ids: filter by quality, deduplicate, mix sources and tokenize.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All but
the last preserve their input columns, regardless of name. Null text is treated as empty, long
texts are never truncated, and empty input produces empty output.

    spark-submit --py-files cartlake.zip corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from cartlake.llm import exact_dedup, quality, queries, simhash
from cartlake.llm.runtime import materialize, load_or_compute
from cartlake.session import create_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects. Scoring uses only the text, not the id."""
    return quality.drop_low_quality(docs, queries.train_quality_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring ASCII case, keeping one row with the largest id. Drop null ids."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per SimHash near-duplicate cluster. Drop null ids."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture. Null is a valid label; equal ids get the same random draw."""
    return queries.fit_training_mixture(docs).sample(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's BPE token `ids`, with digests of the ids and of the decoded text."""
    return queries.encode_training_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources", mix_sources),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output.

    With `work_dir`, stage outputs persist across applications, and a rerun on the same corpus
    directory resumes after the last completed stage. Use a new `work_dir` when the corpus changes.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    corpus_key = sha256(sf_dir.encode()).hexdigest()[:16]
    for stage_number, (_, stage) in enumerate(STAGES, start=1):
        compute = partial(stage, spark, docs, sf_dir)
        if work_dir:
            docs = load_or_compute(
                spark, f"{work_dir}/{corpus_key}/stage-{stage_number}", compute
            )
        else:
            docs = materialize(compute())
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training ids."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    parser.add_argument(
        "--work-dir", help="keep each stage here, so that a failed run can resume"
    )
    arguments = parser.parse_args()
    encoded = run(
        create_session("corpus pipeline"), arguments.corpus, arguments.work_dir
    )
    encoded.write.parquet(arguments.output)
