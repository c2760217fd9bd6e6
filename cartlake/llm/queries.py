"""Predefined queries that run the corpus operators with their production settings.

Each takes a SparkSession and a directory containing `documents.parquet`, `labels.parquet` or
`embeddings.parquet`, processes the full table, and reports large outputs as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from cartlake.llm import bpe, exact_dedup, mixing, neighbours, quality, simhash
from cartlake.llm.mixing import MarginalTarget
from cartlake.llm.pii import detect_pii
from cartlake.llm.runtime import (
    prepare_workers,
    create_scratch_dir,
    resolve_tokenizer_path,
    to_utf8_bytes,
    variant,
)
from cartlake.llm.substring_dedup import remove_repeated_passages
from cartlake.llm.token_counts import count_tokens
from cartlake.llm.token_store import read_token_store, write_token_store

STORE_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
CONTEXT_TOKENS = 4096
HOLDOUT_MODULUS = 5
QUERY_ID_MODULUS = 100
MIXTURE_TOKEN_SHARE = 0.5
BASE_PII_KINDS = ("email", "ip", "card", "phone")


def stored_token_ids(
    spark: SparkSession, sf_dir: str, store_path: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read it back and summarise each document."""
    store_path = store_path or f"{create_scratch_dir(spark, 'tokens')}/store"
    docs = _table(spark, sf_dir, "documents")
    write_token_store(
        docs, store_path, resolve_tokenizer_path(STORE_TOKENIZER), END_OF_DOCUMENT_ID
    )
    stored_df = read_token_store(spark, store_path)
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scores_df = quality.score_quality(
        _table(spark, sf_dir, "documents"), train_quality_model(spark, sf_dir)
    )
    predicted = (
        (col("score") >= quality.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    return scores_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with the id of its retained copy and its lowercased text's digest."""
    docs = _table(prepare_workers(spark), sf_dir, "documents")
    digest = exact_dedup.normalised_sha256(to_utf8_bytes())
    digests_df = docs.select(
        "doc_id", variant().alias("variant"), digest.alias("text_sha256")
    )
    groups_df = exact_dedup.find_exact_duplicates(docs).join(
        digests_df, ["doc_id", "variant"]
    )
    return groups_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampling probability and whether it is in the training mixture."""
    docs = _table(spark, sf_dir, "documents")
    return fit_training_mixture(docs).decisions(docs)


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    counts_df = count_tokens(
        _table(spark, sf_dir, "documents"), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's substring deduplication counts and the remaining text's digest."""
    return remove_repeated_passages(_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    groups_df = simhash.find_near_duplicates(_table(spark, sf_dir, "documents"))
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each vector whose id is divisible by `QUERY_ID_MODULUS`."""
    vectors = _table(spark, sf_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    neighbours_df = neighbours.find_nearest_neighbours(
        neighbours.build_index(vectors), queries
    )
    return neighbours_df.withColumnRenamed("distance", "score")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, and report the digests of both results."""
    return encode_training_documents(_table(spark, sf_dir, "documents")).drop("ids")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest for the `BASE_PII_KINDS`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return detect_pii(_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        _sha256(format_spans(filter_spans(*BASE_PII_KINDS))).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def train_quality_model(spark: SparkSession, sf_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the documents in `sf_dir`, excluding the 20% holdout set."""
    train_labels_df = _table(spark, sf_dir, "labels").filter(~_is_held_out())
    return quality.fit_quality_model(
        _table(spark, sf_dir, "documents"), train_labels_df
    )


def fit_training_mixture(docs: DataFrame) -> mixing.Mixture:
    """Fit a 50% English mixture that downweights large sources and slightly boosts rare topics."""
    margins = {
        "source": MarginalTarget("source", exponent=0.5),
        "lang": MarginalTarget("lang", shares={"en": 0.5}, exponent=0.7),
        "topic": MarginalTarget(mixing.classify_topic(), exponent=0.9),
    }
    return mixing.fit_mixture(docs, margins, MIXTURE_TOKEN_SHARE)


def encode_training_documents(docs: DataFrame) -> DataFrame:
    """Return each row's training token `ids`, their count, and digests of ids and decoded text."""
    return bpe.encode_and_decode(
        docs, resolve_tokenizer_path(TRAINING_TOKENIZER)
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256(array_join("ids", ",")).alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
        "ids",
    )


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0


def _sha256(content: Column | str) -> Column:
    return sha2(content, 256)
