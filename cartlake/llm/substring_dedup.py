"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A suffix array over the whole corpus would not fit on one machine. Identical windows have the same
anchor (see `segments`), so only segments that share an anchor need to be compared.

1. Split texts into segments, shuffling only their metadata. Drop anchors that occur once.
2. Fetch at most two representatives of each distinct segment, however many occurrences it has.
3. Shard the representatives by anchor and build a suffix array per shard. Adjacent suffixes with
   a long enough common prefix are duplicates.
4. Join the duplicate spans back to every occurrence of each segment and remove them from the texts.

A skewed anchor with too many distinct segments, such as one inside a boilerplate line, is not sent
to a single task. Its representatives are processed recursively with longer n-grams, which spread
them over more anchors.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    collect_list,
    collect_set,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from cartlake.llm import segments
from cartlake.llm.batching import sizes_to_offsets, spread, rebatch_by_key
from cartlake.llm.runtime import (
    DOCUMENT_KEY,
    select_keyed_content,
    materialize,
    prepare_workers,
)
from cartlake.llm.suffix_array import build_lcp_array, build_suffix_array
from cartlake.operators.top import top_n_per_key

SEGMENT_KEY = ["anchor", "digest"]
# N-gram to window size ratio per recursion level. At the last, only equal windows share an anchor.
GRAM_WINDOW_RATIOS = (0.25, 0.9, 1)
REPRESENTATIVE_SCHEMA = "anchor long, digest long, crowded boolean, content binary"
REPRESENTATIVES_PER_SHARD = 400
SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
REMAINDER_TYPE = pa.struct({"removed": SPANS_TYPE, "kept": pa.binary()})


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 200, anchor_limit: int = 2000
) -> DataFrame:
    """Remove every substring of at least `min_bytes` that occurs more than once in the corpus.

    All occurrences in the original input are removed, including overlapping ones and those within
    a single text. Returns `doc_id`, `n_bytes`, `removed` (the merged spans, as `start` and `end`
    byte offsets) and `kept` (the remaining UTF-8 bytes). A span boundary may split a multi-byte
    character. Anchors with more than `anchor_limit` distinct segments are split, which does not
    affect the result.

    Null, empty and short texts are left unchanged. Duplicate rows are all returned and count as
    repeats of each other. Rows with a null `doc_id` are dropped, and empty input produces empty
    output.
    """
    if min_bytes < segments.MIN_GRAM_BYTES:
        raise ValueError(f"min_bytes must be at least {segments.MIN_GRAM_BYTES}")
    prepare_workers(docs.sparkSession)

    @arrow_udf(from_arrow_type(REMAINDER_TYPE))
    def remove_spans_udf(contents: pa.Array, spans: pa.Array) -> pa.Array:
        starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
        bounds = sizes_to_offsets(
            spans.value_lengths().fill_null(0).to_numpy()
        ).tolist()
        rows = zip(contents.to_pylist(), map(slice, bounds, bounds[1:]))
        return pa.array(
            [_remove_spans(text, starts[idx], ends[idx]) for text, idx in rows],
            REMAINDER_TYPE,
        )

    texts = select_keyed_content(docs)
    gram_sizes = sorted(
        {
            max(round(ratio * min_bytes), segments.MIN_GRAM_BYTES)
            for ratio in GRAM_WINDOW_RATIOS
        }
    )
    doc_spans = materialize(
        _collect_spans(
            DOCUMENT_KEY,
            _find_repeated_spans(texts, min_bytes, gram_sizes, anchor_limit),
        )
    )
    cleaned = texts.join(doc_spans, DOCUMENT_KEY, "left").select(
        "doc_id",
        F.length("content").cast("long").alias("n_bytes"),
        remove_spans_udf("content", "spans").alias("remainder"),
    )
    return cleaned.select("doc_id", "n_bytes", "remainder.*")


def _find_repeated_spans(
    texts: DataFrame, window_size: int, gram_sizes: Sequence[int], anchor_limit: int
) -> DataFrame:
    """Return the spans (`start`, `end`) that together cover exactly each text's repeated windows."""
    gram_size, *larger_gram_sizes = gram_sizes
    candidates = _segments_with_shared_anchors(texts, window_size, gram_size)
    representatives = _witnesses(texts, candidates, anchor_limit)
    needs_split = F.col("crowded") & lit(bool(larger_gram_sizes))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_key(batches, "anchor", REPRESENTATIVES_PER_SHARD):
            yield from _search_shard(shard, window_size).to_batches()

    sharded = (
        representatives.where(~needs_split)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    matches = sharded.mapInArrow(
        search_partition, "anchor long, digest long, start int, end int"
    )
    if not representatives.where(needs_split).isEmpty():
        # The segment key serves as the document key in the recursive call.
        skewed_texts = (
            representatives.where(needs_split)
            .select(*SEGMENT_KEY, "content")
            .toDF(*texts.columns)
        )
        matches = matches.union(
            _find_repeated_spans(
                skewed_texts, window_size, larger_gram_sizes, anchor_limit
            )
        )

    segment_spans = materialize(_collect_spans(SEGMENT_KEY, matches))
    exploded = candidates.join(segment_spans, SEGMENT_KEY).withColumn(
        "span", explode("spans")
    )
    doc_offsets = (
        (F.col("start") + F.col("span")[field]).alias(field)
        for field in ("start", "end")
    )
    return exploded.select(*DOCUMENT_KEY, *doc_offsets)


def _collect_spans(key: Sequence[str], spans: DataFrame) -> DataFrame:
    """Collect the distinct spans per key. The text or segment length bounds the array size."""
    return spans.groupBy(*key).agg(collect_set(struct("start", "end")).alias("spans"))


def _segments_with_shared_anchors(
    texts: DataFrame, window_size: int, gram_size: int
) -> DataFrame:
    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from segments.segment_texts(batch, window_size, gram_size)

    all_segments = materialize(
        texts.mapInArrow(segment_partition, segments.SEGMENT_SCHEMA)
    )
    shared_anchors = (
        all_segments.groupBy("anchor")
        .agg(F.sum("turns").alias("turns"))
        .where(F.col("turns") > 1)
    )
    return materialize(
        all_segments.drop("turns").join(
            materialize(shared_anchors), "anchor", "left_semi"
        )
    )


def _witnesses(texts: DataFrame, candidates: DataFrame, anchor_limit: int) -> DataFrame:
    """Fetch the `content` of each segment's first and last occurrence as its representatives.

    `crowded` flags anchors with more than `anchor_limit` distinct segments.
    """
    location = struct(*DOCUMENT_KEY, "start", "length")
    first_and_last = array_distinct(array(F.min(location), F.max(location)))
    distinct_segments = materialize(
        candidates.groupBy(*SEGMENT_KEY).agg(first_and_last.alias("places"))
    )
    skewed_anchors = materialize(
        distinct_segments.groupBy("anchor").count().where(F.col("count") > anchor_limit)
    )
    locations = distinct_segments.join(skewed_anchors, "anchor", "left").select(
        *SEGMENT_KEY, isnotnull("count").alias("crowded"), inline("places")
    )
    request = struct(*SEGMENT_KEY, "crowded", "start", "length")
    doc_requests = locations.groupBy(*DOCUMENT_KEY).agg(
        collect_list(request).alias("requests")
    )
    # Duplicate rows share a location. Two are enough to detect the repeat, so shuffle no more.
    capped_texts = top_n_per_key(texts, DOCUMENT_KEY, ["doc_id"], 2)
    joined = capped_texts.join(doc_requests, DOCUMENT_KEY).select("content", "requests")
    return materialize(joined.mapInArrow(_extract_substrings, REPRESENTATIVE_SCHEMA))


def _extract_substrings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the requested substrings. Spark's `substring` would copy the whole text for each."""
    for batch in batches:
        requests = pa.RecordBatch.from_struct_array(batch["requests"].flatten())
        texts, rows = (
            batch["content"].to_pylist(),
            batch["requests"].value_parent_indices(),
        )
        locations = zip(
            *(col.to_pylist() for col in (rows, requests["start"], requests["length"]))
        )
        contents = (
            texts[row][start : start + length] for row, start, length in locations
        )
        metadata = requests.drop_columns(["start", "length"])
        yield metadata.append_column("content", pa.array(contents, pa.binary()))


def _search_shard(shard: pa.Table, window_size: int) -> pa.Table:
    """Find the runs of repeated windows in each representative, using one shared suffix array."""
    contents = shard["content"].to_pylist()
    bounds = sizes_to_offsets([len(content) for content in contents])
    data = np.frombuffer(b"".join(contents), np.uint8)
    is_window_start = np.zeros(len(data), bool)
    is_window_start[spread(bounds[:-1], np.diff(bounds) - window_size + 1)] = True

    suffixes = build_suffix_array(data)
    group_ids = np.cumsum(build_lcp_array(data, suffixes) < window_size)
    has_full_window = is_window_start[suffixes]
    suffixes = suffixes[has_full_window]
    group_ids = group_ids[has_full_window]
    is_repeated = np.zeros(len(data) + 1, bool)
    is_repeated[suffixes[np.bincount(group_ids)[group_ids] > 1] + 1] = True

    run_starts, run_ends = np.flatnonzero(np.diff(is_repeated)).reshape(-1, 2).T
    rows = np.searchsorted(bounds, run_starts, "right") - 1
    spans = {
        "start": run_starts - bounds[rows],
        "end": run_ends + window_size - 1 - bounds[rows],
    }
    keys = {name: shard[name].take(rows) for name in SEGMENT_KEY}
    return pa.table(
        keys | {field: offsets.astype(np.int32) for field, offsets in spans.items()}
    )


def _remove_spans(
    content: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[list[tuple], bytes]:
    """Merge adjacent or overlapping spans; return the merged spans and the remaining bytes."""
    if not len(starts):
        return [], content
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    starts, ends = (
        starts[np.append(True, has_gap)].tolist(),
        ends[np.append(has_gap, True)].tolist(),
    )
    remaining = (
        content[start:end] for start, end in zip([0, *ends], [*starts, len(content)])
    )
    return list(zip(starts, ends)), b"".join(remaining)
