"""Approximate nearest neighbours: one small-world graph per shard, and their answers merged.

Different rows are dealt to shards by their hash, so shards are equally large however vectors or ids
cluster or repeat. A shard is one row of flat arrays, and an index can be stored like any table.
Queries are packed into blocks, and every block visits every shard, which answers with its best
few. Vectors are only compared with vectors of the same length.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from cartlake.llm.batching import sizes_to_offsets, spread
from cartlake.llm.hnsw import NO_NEIGHBOUR, SEARCH_BATCH_SIZE, HnswGraph
from cartlake.llm.runtime import materialize, prepare_workers

SEARCH_BEAM_WIDTH = 192
# Node i of a shard's graph stands for the equal vectors with ids[id_bounds[i]:id_bounds[i + 1]].
INDEX_SCHEMA = (
    "dimensions int, shard long, shards long, degree int, points array<double>,"
    " neighbours array<int>, ids array<long>, id_bounds array<long>"
)


def build_index(
    vectors: DataFrame, shard_rows: int = 8192, degree: int = 16, build_beam: int = 64
) -> DataFrame:
    """Index every usable `vec_id` and `embedding`, in shards of at most about `shard_rows`.

    A row takes no part if its id is null, or its vector is null, empty or zero or has a null or
    non-finite component. Equal vectors share a node, so a flood of copies cannot cut off the rest
    of a graph. No usable rows give an index without rows.
    """
    prepare_workers(vectors.sparkSession)

    def build(rows: pa.Table) -> pa.Table:
        points, node_of_row = np.unique(
            _to_matrix(rows["embedding"]), axis=0, return_inverse=True
        )
        shuffled = np.random.default_rng(0).permutation(len(points))
        owners = np.column_stack(
            [shuffled.argsort()[node_of_row], rows["vec_id"].to_numpy()]
        )
        nodes, ids = np.unique(owners, axis=0).T
        graph = HnswGraph(points[shuffled], degree, build_beam=build_beam)
        arrays = {
            "points": points[shuffled].ravel(),
            "neighbours": graph.neighbours,
            "ids": ids,
            "id_bounds": sizes_to_offsets(np.bincount(nodes)),
        }
        return pa.table(
            {name: rows[name][:1] for name in ("dimensions", "shard", "shards")}
            | {"degree": pa.array([degree], pa.int32())}
            | {
                name: pa.ListArray.from_arrays([0, len(one)], one)
                for name, one in arrays.items()
            }
        )

    dealt, total = _partition_vectors(
        _filter_valid_vectors(vectors).distinct(), shard_rows, "shard"
    )
    shards = dealt.repartition(_choose_num_partitions(total), "dimensions", "shard")
    return materialize(
        shards.groupBy("dimensions", "shard").applyInArrow(build, INDEX_SCHEMA)
    )


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam: int | None = SEARCH_BEAM_WIDTH,
    block_rows: int = 8192,
) -> DataFrame:
    """For each usable query the `k` nearest rows found, other than those with its own `vec_id`.

    Returns `query_id`, `rank` from 1, `vec_id` and `distance`, which is Euclidean and computed in
    double precision on the original vectors. Ties go to the smaller `vec_id`. A wider `beam` raises
    recall, and `None` compares with every row. A repeated id is found once, at its least distance,
    and asks once, with its least vector. With fewer than `k` other rows all are returned, and none
    if either input is empty.
    """
    prepare_workers(index.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for visit in batch.to_struct_array():
                yield from _search_shard(visit, k, beam and max(beam, k + 1))

    asking = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    dealt, n_blocks = _partition_vectors(asking, block_rows, "block")
    blocks = dealt.groupBy("dimensions", "block", "blocks").agg(
        sort_array(collect_list(struct("vec_id", "embedding"))).alias("queries")
    )
    blocks = materialize(blocks)
    visit = ["dimensions", "shard", "block"]
    tasks = _choose_num_partitions(n_blocks * index.count())
    hosts = _replicate_across_parts("block", index, blocks).repartition(tasks, *visit)
    guests = _replicate_across_parts("shard", blocks, index).repartition(tasks, *visit)
    answers = hosts.join(guests.hint("merge"), visit).mapInArrow(
        search, "query_id long, vec_id long, distance double"
    )

    pairs = answers.repartition("query_id").groupBy("query_id", "vec_id")
    nearest = pairs.agg(F.min("distance").alias("distance"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    ranked = nearest.select("query_id", rank.alias("rank"), "vec_id", "distance")
    return ranked.filter(col("rank") <= k)


def measure_recall(
    index: DataFrame, queries: DataFrame, k: int = 10, beam: int = SEARCH_BEAM_WIDTH
) -> float:
    """The share of the true `k` nearest that this `beam` finds, by brute force; 1 if none exist."""
    pair = ["query_id", "vec_id"]
    found = find_nearest_neighbours(index, queries, k, beam).select(
        *pair, lit(1).alias("found")
    )
    judged = find_nearest_neighbours(index, queries, k, beam=None).join(
        found, pair, "left"
    )
    return judged.agg(coalesce(avg(zeroifnull("found")), lit(1.0))).first()[0]


def is_valid_vector(vector: Column) -> Column:
    """Whether a vector is not zero, and all its components are finite numbers."""
    finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return coalesce(finite & exists(vector, lambda value: value != 0), lit(False))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    usable = vectors.filter(isnotnull("vec_id") & is_valid_vector(col("embedding")))
    return usable.select(col("vec_id").cast("long"), "embedding")


def _partition_vectors(
    vectors: DataFrame, size: int, part: str
) -> tuple[DataFrame, int]:
    """Deal the different vectors of each length into parts of `size`; also count all the parts."""
    rows = materialize(vectors.withColumn("dimensions", F.size("embedding")))
    parts = f"{part}s"
    draw = xxhash64("vec_id", "embedding")
    counts = materialize(
        rows.groupBy("dimensions").agg(ceil(count("*") / size).alias(parts))
    )
    dealt = rows.join(counts, "dimensions").withColumn(part, pmod(draw, parts))
    return dealt, counts.agg(F.sum(parts)).first()[0] or 0


def _choose_num_partitions(pieces: int) -> int:
    """Graph work is heavy for its bytes, so it gets enough tasks that few hold two pieces."""
    return min(4 * pieces, 1 << 17) or 1


def _replicate_across_parts(
    part: str, rows: DataFrame, other_side: DataFrame
) -> DataFrame:
    """Repeat each row for every `part` that the other side has for vectors of its length."""
    counts = other_side.filter(col(part) == 0).select("dimensions", f"{part}s")
    numbers = sequence(lit(0), col(f"{part}s") - 1)
    copies = rows.join(counts, "dimensions").withColumn(part, explode(numbers))
    return copies.drop("shards", "blocks")


def _to_matrix(vectors: pa.ChunkedArray | pa.ListArray) -> np.ndarray:
    flat = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(vectors), -1)


def _search_shard(
    visit: pa.StructScalar, k: int, beam: int | None
) -> Iterator[pa.RecordBatch]:
    """One shard's best `k` for each query of one block, by exact distance among those found."""
    points, neighbours, ids, id_bounds = (
        visit[name].values.to_numpy()
        for name in ("points", "neighbours", "ids", "id_bounds")
    )
    points = points.reshape(-1, visit["dimensions"].as_py())
    graph = HnswGraph(points, visit["degree"].as_py(), neighbours)
    # Of equal vectors only the smallest ids can win; one more, since it may be the query's own.
    contenders = np.minimum(np.diff(id_bounds), k + 1)

    def best(
        query_id: int, query: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        nodes = nodes[nodes != NO_NEIGHBOUR]
        distances = np.sqrt(np.square(points[nodes] - query).sum(1)).repeat(
            contenders[nodes]
        )
        found = ids[spread(id_bounds[nodes], contenders[nodes])]
        order = np.lexsort((found, distances))
        order = order[np.sort(np.unique(found[order], return_index=True)[1])]
        order = order[found[order] != query_id][:k]
        return np.full(len(order), query_id), found[order], distances[order]

    block = visit["queries"].values
    for start in range(0, len(block), SEARCH_BATCH_SIZE):
        query_ids, embeddings = block[start : start + SEARCH_BATCH_SIZE].flatten()
        queries = _to_matrix(embeddings)
        reached = (
            graph.search(queries, beam) if beam else repeat(np.arange(len(points)))
        )
        answers = map(best, query_ids.to_pylist(), queries, reached)
        columns = [np.concatenate(column) for column in zip(*answers)]
        yield pa.record_batch(columns, names=["query_id", "vec_id", "distance"])
