"""Exact deduplication using composable polynomial fingerprints, verified chunk by chunk.

The bytes of a text are the coefficients of a polynomial, evaluated at 256 modulo a prime. Since
`h(AB) = h(A) * 256^len(B) + h(B)`, the chunks of a large text can be hashed in separate tasks,
shifted by the number of bytes that follow them, and summed.

A fingerprint only identifies a candidate group. Each member's chunks are compared in a join with
those of the group's representative (the `leader` column). Members that differ form a new group,
so a hash collision never merges two different texts.
"""

from functools import reduce
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from cartlake.llm.runtime import (
    DOCUMENT_KEY,
    select_keyed_content,
    materialize,
    prepare_workers,
    select_documents_by_key,
)

# The largest safe prime below 2^62: powers of 256 do not repeat within any realistic text length.
MODULUS = 2**62 - 10565
CHUNK_BYTES = 1 << 16
MEMBERS_PER_SALT = 64
GROUP = ["n_bytes", "fingerprint"]
MEMBER_COLUMNS = [*DOCUMENT_KEY, *GROUP, "n_rows"]


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, modulus: int = MODULUS
) -> DataFrame:
    """Group texts that are equal after ASCII lower-casing, keeping each group's largest `doc_id`.

    Returns `doc_id`, `variant`, `keep_id`, `group_size` and `kept` per document. Neither
    `chunk_bytes` nor `modulus` affects the result. Null and empty texts form one group. Rows with
    the same id and text are one document, though each counts towards `group_size`. Different texts
    with the same id are separate documents, distinguished by `variant`. Rows with a null id are
    dropped, and empty input produces empty output.
    """
    prepare_workers(docs.sparkSession)
    content_df = select_keyed_content(docs)
    unresolved_df = materialize(fingerprints(content_df, chunk_bytes, modulus))
    resolved_dfs = []
    while True:
        members_df = materialize(_with_group_representatives(unresolved_df))
        collisions_df = materialize(
            _find_hash_collisions(members_df, content_df, chunk_bytes)
        )
        if collisions_df.isEmpty():
            break
        verified_df = members_df.join(collisions_df, DOCUMENT_KEY, "left_anti")
        resolved_dfs.append(
            _with_group_representatives(verified_df.select(*MEMBER_COLUMNS))
        )
        unresolved_df = collisions_df
    return reduce(DataFrame.unionByName, resolved_dfs, members_df).select(
        *DOCUMENT_KEY,
        col("leader.doc_id").alias("keep_id"),
        "group_size",
        _is_representative().alias("kept")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row, with all its columns, for each document kept by `find_exact_duplicates`."""
    return select_documents_by_key(docs, find_exact_duplicates(docs).filter("kept"))


def fingerprints(content_df: DataFrame, chunk_bytes: int, modulus: int) -> DataFrame:
    """Compute `n_bytes`, the ASCII case-insensitive `fingerprint` and `n_rows` per document.

    `content_df` is the output of `select_keyed_content`.
    """

    @arrow_udf("long")
    def shifted_hash_udf(chunks: pa.Array, bytes_after: pa.Array) -> pa.Array:
        hashes = (
            int.from_bytes(chunk.lower()) % modulus for chunk in chunks.to_pylist()
        )
        shifts = (pow(256, count, modulus) for count in bytes_after.to_pylist())
        return pa.array(
            [h * shift % modulus for h, shift in zip(hashes, shifts)], pa.int64()
        )

    is_large = length("content") > chunk_bytes
    rebalanced_df = _explode_chunks(content_df.filter(is_large), chunk_bytes).hint(
        "rebalance", "doc_id", "offset"
    )
    chunks_df = _explode_chunks(content_df.filter(~is_large), chunk_bytes).unionByName(
        rebalanced_df
    )
    term = shifted_hash_udf("chunk", col("n_bytes") - col("offset") - length("chunk"))
    hashed_df = chunks_df.select(*DOCUMENT_KEY, "n_bytes", "offset", term.alias("term"))
    terms_df = hashed_df.groupBy(*hashed_df.columns).count()
    fingerprint = F.sum(col("term").cast("decimal(28, 0)")) % modulus
    return terms_df.groupBy(*DOCUMENT_KEY, "n_bytes").agg(
        fingerprint.cast("long").alias("fingerprint"), F.max("count").alias("n_rows")
    )


def normalised_sha256(content: Column | str) -> Column:
    """Return the hex SHA-256 of ASCII-lower-cased bytes. Only the digest leaves the worker."""

    @arrow_udf("string")
    def sha256_udf(values: pa.Array) -> pa.Array:
        lowercased = (value.as_py().lower() for value in values)
        return pa.array([sha256(text).hexdigest() for text in lowercased], pa.string())

    return sha256_udf(content)


def _lower_ascii(content: Column | str) -> Column:
    """Lower-case A-Z in a binary column, leaving all other bytes unchanged."""

    @arrow_udf("binary")
    def lower_ascii_udf(values: pa.Array) -> pa.Array:
        return pc.ascii_lower(values.cast(pa.binary()).view(pa.string())).view(
            pa.binary()
        )

    return lower_ascii_udf(content)


def _explode_chunks(content_df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode `content` into `n_bytes`, `offset` and `chunk`, with at least one row per text."""
    n_bytes = length("content")
    offsets = sequence(lit(0), greatest(n_bytes - 1, lit(0)), lit(chunk_bytes))
    return (
        content_df.withColumn("n_bytes", n_bytes)
        .withColumn("offset", explode(offsets))
        .withColumn("chunk", substring("content", col("offset") + 1, chunk_bytes))
        .drop("content")
    )


def _with_group_representatives(fingerprints_df: DataFrame) -> DataFrame:
    groups_df = fingerprints_df.groupBy(*GROUP).agg(
        F.max(struct(*DOCUMENT_KEY)).alias("leader"),
        F.sum("n_rows").alias("group_size"),
    )
    return fingerprints_df.join(materialize(groups_df), GROUP)


def _is_representative() -> Column:
    return struct(*DOCUMENT_KEY) == col("leader")


def _find_hash_collisions(
    members_df: DataFrame, content_df: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return the members with at least one chunk that differs from their group representative's.

    The join is salted to avoid skew: the representative's chunks are replicated once per salt, so
    a large group is compared across many tasks.
    """
    candidates_df = content_df.join(
        members_df.filter(col("group_size") > col("n_rows")), DOCUMENT_KEY
    )
    chunks_df = materialize(
        _explode_chunks(candidates_df, chunk_bytes).withColumn(
            "chunk", _lower_ascii("chunk")
        )
    )
    n_salts = ceil(col("group_size") / MEMBERS_PER_SALT)
    # Deduplicate the chunks of a representative with duplicate rows to avoid join fan-out.
    reference_df = chunks_df.filter(_is_representative())
    has_duplicates = col("n_rows") > 1
    reference_df = reference_df.filter(~has_duplicates).union(
        reference_df.filter(has_duplicates).distinct()
    )
    expected_df = reference_df.select(
        "leader",
        "offset",
        explode(sequence(lit(0), n_salts - 1)).alias("salt"),
        col("chunk").alias("expected"),
    )
    actual_df = chunks_df.filter(~_is_representative()).withColumn(
        "salt", pmod(xxhash64("doc_id"), n_salts)
    )
    joined_df = actual_df.join(expected_df, ["leader", "offset", "salt"])
    mismatched_df = joined_df.filter(col("chunk") != col("expected"))
    return mismatched_df.select(*MEMBER_COLUMNS).distinct()
