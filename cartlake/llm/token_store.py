"""Store a corpus as range-coded token ids, in ascending `doc_id` order.

Each task sorts one `doc_id` range (a shard) and packs it into checksummed blocks (see
`token_blocks`). Spark writes the blocks as uncompressed Parquet values under `blocks/`, so a store
works on any file system and task retries leave no partial output. The `shards/` manifest is written
last and records each shard's token offset and token count, so missing files can be detected.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from cartlake.llm import token_blocks
from cartlake.llm.batching import by_size, sizes_to_offsets, slice_by_offsets
from cartlake.llm.runtime import SHUFFLE_CLEANUP_CONF, prepare_workers, sanitize_text
from cartlake.llm.token_blocks import ID_TYPE, Block, CorruptBlockError
from cartlake.llm.word_cache import word_cache
from cartlake.session import overridden
from cartlake.sources.local import create_small_df

BLOCK_SCHEMA = "shard int, start_in_shard long, n_tokens long, first_id long, last_id long, block binary"
SHARD_SCHEMA = "shard int, start long, n_tokens long"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
TEXT_BATCH_BYTES = 20 << 20
# Each block is megabytes of incompressible data, so keep row groups small and disable compression
# and dictionary encoding.
PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = 1 << 21,
) -> None:
    """Tokenize each text, append `end_id`, and write the result to a new store at `path`.

    `tokenizer_path` points to a `tokenizers` JSON file. A block holds whole documents up to
    `block_ids` tokens; a longer document gets its own block. Null and empty texts are stored as
    just `end_id`. Rows with a duplicate `doc_id` are all kept, ordered by text. Rows with a null
    `doc_id` are dropped, and the store may be empty.
    """
    spark = prepare_workers(docs.sparkSession)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_bytes()
    )
    end_id_bytes = np.array([end_id], ID_TYPE).tobytes()

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_cache(tokenizer_broadcast.value).encode
        batch_groups = by_size(batches, TEXT_BATCH_BYTES, lambda batch: batch.nbytes)
        encoded_docs = (
            (doc_id, ids + end_id_bytes)
            for batch in map(pa.concat_batches, batch_groups)
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encode(batch["text"]).to_pylist()
            )
        )
        token_offset = 0
        for block_docs in by_size(
            encoded_docs, block_ids * ID_TYPE.itemsize, lambda doc: len(doc[1])
        ):
            doc_ids, packed_ids = zip(*block_docs)
            lengths = np.array([len(ids) for ids in packed_ids]) // ID_TYPE.itemsize
            block = Block(
                np.array(doc_ids), lengths, np.frombuffer(b"".join(packed_ids), ID_TYPE)
            )
            yield pa.record_batch(
                {
                    "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "start_in_shard": [token_offset],
                    "n_tokens": [len(block.ids)],
                    "first_id": doc_ids[:1],
                    "last_id": doc_ids[-1:],
                    "block": [token_blocks.pack(block)],
                }
            )
            token_offset += len(block.ids)

    texts = docs.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    blocks = sorted_texts.mapInArrow(pack_shard, BLOCK_SCHEMA)
    with overridden(spark, SHUFFLE_CLEANUP_CONF):
        blocks.write.options(**PARQUET_WRITE_OPTIONS).parquet(f"{path}/blocks")

    shard_sizes = _get_shard_sizes(_read_blocks(spark, path))
    shards = zip(
        shard_sizes,
        sizes_to_offsets(list(shard_sizes.values())).tolist(),
        shard_sizes.values(),
    )
    create_small_df(spark, shards, SHARD_SCHEMA).coalesce(1).write.parquet(
        f"{path}/shards"
    )


def read_token_store(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian uint32, ready for `numpy.frombuffer`. `between` is an inclusive
    `doc_id` range; only overlapping blocks are decoded. A corrupt or missing block fails the read.
    """
    prepare_workers(spark)
    blocks = _read_blocks(spark, path)
    shards = spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards").collect()
    if _get_shard_sizes(blocks) != {shard: size for shard, _, size in shards}:
        raise CorruptBlockError(
            f"{path} has lost or gained blocks since it was written"
        )
    shard_offsets = {shard: start for shard, start, _ in shards}

    def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_row in (row for batch in batches for row in batch.to_pylist()):
            block = token_blocks.unpack(block_row["block"])
            offsets = sizes_to_offsets(block.lengths)
            yield pa.record_batch(
                {
                    "doc_id": block.doc_ids,
                    "start": shard_offsets[block_row["shard"]]
                    + block_row["start_in_shard"]
                    + offsets[:-1],
                    "n_tokens": block.lengths,
                    "ids": slice_by_offsets(block.ids.data, offsets * ID_TYPE.itemsize),
                }
            )

    if between is None:
        return blocks.mapInArrow(unpack_blocks, DOCUMENT_SCHEMA)
    min_doc_id, max_doc_id = between
    matching_blocks = blocks.filter(
        (col("last_id") >= min_doc_id) & (col("first_id") <= max_doc_id)
    )
    return matching_blocks.mapInArrow(unpack_blocks, DOCUMENT_SCHEMA).filter(
        col("doc_id").between(*between)
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")


def _get_shard_sizes(blocks: DataFrame) -> dict[int, int]:
    """Return the token count per shard, in shard order. There is at most one per write task."""
    return dict(sorted(blocks.groupBy("shard").sum("n_tokens").collect()))
