"""Near-duplicate detection with SimHash and a Gray-order hierarchical index.

Fingerprints are deduplicated first. Two fingerprints within Hamming distance `d` must match on at
least one of any `d + 1` disjoint sets of bits, so each is assigned to that many buckets. An
oversized bucket is split recursively on its remaining bits, without losing any pair. Each task
indexes its buckets and returns a spanning forest instead of all pairs, and Spark merges the forests
into connected components.
"""

import re
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    create_map,
    explode,
    lit,
    xxhash64,
)
from xxhash import xxh64_intdigest

from cartlake.llm.batching import rebatch_by_key
from cartlake.llm.gray_index import GrayIndex
from cartlake.llm.runtime import (
    DOCUMENT_KEY,
    select_keyed_content,
    materialize,
    prepare_workers,
    select_documents_by_key,
)
from cartlake.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
CHUNK_BYTES = 1 << 16
INDEX_ROWS = 1 << 15
WHITESPACE_PATTERN = re.compile(rb"\s")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = 100_000,
) -> DataFrame:
    """Cluster documents whose fingerprints are within Hamming distance `max_distance`.

    Returns `doc_id`, `variant`, `fingerprint` and `component_id`, the smallest `doc_id` in the
    connected component. Buckets with more than `bucket_limit` fingerprints are split, which does
    not affect the result.

    Null, empty and blank texts have fingerprint 0 and are clustered like any other. Duplicate rows
    are preserved, rows with a null `doc_id` are dropped, and empty input produces empty output.
    """
    prepare_workers(docs.sparkSession)

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    hashed = select_keyed_content(docs).select(
        *DOCUMENT_KEY, simhash_udf("content").alias("fingerprint")
    )
    hashed = materialize(hashed)
    fingerprints = materialize(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = materialize(link_fingerprints(fingerprints, max_distance, bucket_limit))
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = materialize(fingerprints.join(components, "fingerprint"))
    min_ids = materialize(
        members.groupBy("component").agg(F.min("first_id").alias("smallest_id"))
    )
    member_labels = members.join(min_ids, "component").select(
        "fingerprint", "smallest_id"
    )
    labels = fingerprints.join(member_labels, "fingerprint", "left").select(
        "fingerprint", coalesce("smallest_id", "first_id").alias("component_id")
    )
    labelled = hashed.join(materialize(labels), "fingerprint")
    return labelled.select(*DOCUMENT_KEY, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest `doc_id` in each `find_near_duplicates` component.

    Each retained document is returned once, with all of its columns.
    """
    clusters = find_near_duplicates(docs, shingle_words, max_distance)
    return select_documents_by_key(
        docs, clusters.filter(col("doc_id") == col("component_id"))
    )


def simhash(content: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the 64-bit SimHash of a text as a signed long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Words
    are split on ASCII whitespace and only A-Z is lowercased. Every occurrence of a shingle counts,
    and a text shorter than `shingle_words` is treated as a single shingle.
    """
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(content, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.uint16)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def _iter_shingles(content: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield the shingles of a text chunk by chunk, with fewer than 2^16 shingles per chunk."""
    start, words, has_full_shingle = 0, [], False
    while start < len(content):
        separator = WHITESPACE_PATTERN.search(content, start + CHUNK_BYTES)
        end = separator.end() if separator else len(content)
        words += content[start:end].lower().split()
        if len(words) >= size:
            yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
            words, has_full_shingle = words[len(words) - size + 1 :], True
        start = end
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return edges `(a, b)` between distinct `fingerprint` values.

    The edges form the same connected components as all pairs within `max_distance` would.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "bucket", INDEX_ROWS):
            unsigned = table["fingerprint"].to_numpy().view(np.uint64)
            a, b = GrayIndex(unsigned, table["bucket"].to_numpy()).spanning_links(
                max_distance
            )
            yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    bucketed = _assign_buckets(fingerprints, max_distance + 1, bucket_limit)
    keyed = bucketed.select(xxhash64("mask", "bits").alias("bucket"), "fingerprint")
    partitioned = keyed.repartition("bucket").sortWithinPartitions("bucket")
    return partitioned.mapInArrow(find_edges, "a long, b long")


def _assign_buckets(
    fingerprints: DataFrame, n_bands: int, bucket_limit: int
) -> DataFrame:
    """Assign fingerprints to (`mask`, `bits`) buckets so that near duplicates share a bucket."""
    # A bucket larger than 2^n_bands has enough unmasked bits to split again, so the loop terminates.
    is_oversized = col("count") > max(bucket_limit, 2 ** min(n_bands, 62))
    bucket_key = ["mask", "bits"]
    pending = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    masks, completed = [0], []
    while True:
        entries = (
            lit(entry)
            for mask in masks
            for entry in (mask, _extend_mask(mask, n_bands))
        )
        extended_mask = explode(create_map(*entries)[col("mask")])
        bucketed = pending.select("fingerprint", extended_mask.alias("mask"))
        bucketed = bucketed.withColumn(
            "bits", col("fingerprint").bitwiseAND(col("mask"))
        )
        oversized = materialize(
            bucketed.groupBy(*bucket_key).count().filter(is_oversized)
        )
        masks = oversized.agg(collect_set("mask")).first()[0]
        if not masks:
            return reduce(DataFrame.unionByName, completed, bucketed)
        completed.append(bucketed.join(oversized, bucket_key, "left_anti"))
        pending = materialize(bucketed.join(oversized, bucket_key, "left_semi"))


def _extend_mask(mask: int, n_bands: int) -> list[int]:
    """Split the unset bits of a signed 64-bit mask into bands; return the mask plus each band."""
    free_bits = [
        -(1 << 63) if bit == 63 else 1 << bit
        for bit in range(64)
        if not mask >> bit & 1
    ]
    return [mask + sum(free_bits[band::n_bands]) for band in range(n_bands)]
