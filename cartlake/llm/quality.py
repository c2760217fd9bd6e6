"""Classify text quality by comparing compressed sizes under two zstandard dictionaries.

One dictionary is trained on good text and one on bad. The compression *advantage* of a text is its
size with the bad dictionary minus its size with the good one, per byte of text. Texts are
compressed in independent chunks, since a long text would otherwise act as its own dictionary.
Logistic calibration (Platt scaling) converts the advantage into a score.

The labelled sample is split into two folds, and a dictionary pair is trained on each. Calibration
is fitted on out-of-fold advantages; scoring averages both pairs.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from io import BytesIO
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    atan,
    broadcast,
    col,
    exp,
    explode,
    length,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from cartlake.llm.runtime import materialize, prepare_workers, to_utf8_bytes
from cartlake.session import run_concurrently

CHUNK_BYTES = 512
COMPRESSION_LEVEL = 3
# Bad text mixes a few patterns with normal words. A small dictionary captures only the patterns.
GOOD_DICTIONARY_BYTES = 1 << 18
BAD_DICTIONARY_BYTES = 1 << 14
# Additive smoothing: assume this many extra typical bytes, so a few bytes cannot cause a low score.
SMOOTHING_BYTES = 48
MIN_TYPICAL_ADVANTAGE = 0.001
FOLDS = (0, 1)
CALIBRATION_STEPS = 100
DEFAULT_THRESHOLD = 0.3

ColumnOrArray = Column | np.ndarray


class DictionaryPair(NamedTuple):
    """A pair of zstandard dictionaries. Both are empty if either class had no training text."""

    good: bytes
    bad: bytes


@dataclass(frozen=True)
class QualityModel:
    """Trained dictionary pairs, the typical advantage of good text, and calibration parameters."""

    pairs: tuple[DictionaryPair, ...]
    usual_advantage: float
    slope: float
    intercept: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is good. Empty text scores like typical good text."""
        content = to_utf8_bytes(text)
        bytes_saved = _bytes_saved(self.pairs, content)
        feature = _squash_advantage(
            bytes_saved, length(content), self.usual_advantage, atan
        )
        return 1 / (1 + exp(-(self.slope * feature + self.intercept)))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 8000
) -> QualityModel:
    """Train on at most `sample_rows` documents whose `labels.quality` is 1 (good) or 0 (bad).

    Documents are sampled by a hash of `doc_id`, and each dictionary is trained on at most
    `sample_rows` chunks. Null ids and other labels are ignored, and ids with conflicting labels
    count as bad. If either class has no text, every text gets the same score: the smoothed fraction
    of good rows.
    """
    spark = prepare_workers(docs.sparkSession)
    valid_labels_df = labels.filter(col("quality").isin(0, 1)).select(
        "doc_id", "quality"
    )
    matched_labels_df = valid_labels_df.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    deduped_labels_df = matched_labels_df.groupBy("doc_id").agg(
        F.min("quality").alias("quality")
    )
    sampled_labels_df = deduped_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
        sample_rows
    )
    texts_df = docs.select("doc_id", to_utf8_bytes().alias("content")).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    sample_df = materialize(
        texts_df.groupBy("doc_id", "quality").agg(F.max("content").alias("content"))
    )

    fold_dfs = [
        sample_df.filter(pmod(F.hash("doc_id"), lit(len(FOLDS))) == fold)
        for fold in FOLDS
    ]
    pairs = run_concurrently(
        spark, lambda fold_df: _train_dictionary_pair(fold_df, sample_rows), fold_dfs
    )
    out_of_fold_dfs = (
        fold_df.select(
            _bytes_saved([pair], col("content")), length("content"), "quality"
        )
        for fold_df, pair in zip(fold_dfs, reversed(pairs))
    )
    calibration_rows = sorted(reduce(DataFrame.union, out_of_fold_dfs).collect())
    bytes_saved, sizes, is_good = np.array(calibration_rows, float).reshape(-1, 3).T
    typical_advantage = max(
        float(bytes_saved @ is_good / max(sizes @ is_good, 1)), MIN_TYPICAL_ADVANTAGE
    )
    slope, intercept = _fit_platt_scaling(
        _squash_advantage(bytes_saved, sizes, typical_advantage, np.arctan), is_good
    )
    return QualityModel(tuple(pairs), typical_advantage, slope, intercept)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id` and quality `score`, computed solely from its full text.

    Null and empty texts score like typical good text, and identical texts get identical scores.
    Null and duplicate ids pass through. Empty input returns no rows.
    """
    prepare_workers(docs.sparkSession)
    return docs.select("doc_id", model.score().alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep rows scoring at least `threshold`, with all their columns. Requires no shuffle."""
    prepare_workers(docs.sparkSession)
    return docs.filter(model.score() >= threshold)


def _train_dictionary_pair(fold_df: DataFrame, max_chunks: int) -> DictionaryPair:
    chunk_starts = sequence(lit(1), length("content"), lit(CHUNK_BYTES))
    exploded_df = fold_df.filter(length("content") > 0).withColumn(
        "start", explode(chunk_starts)
    )
    chunk = substring("content", col("start"), CHUNK_BYTES)
    chunks_df = exploded_df.select(
        "quality", xxhash64("doc_id", "start").alias("draw"), chunk
    )

    def sample_chunks(label: int) -> list[bytes]:
        rows = (
            chunks_df.filter(col("quality") == label).orderBy("draw").take(max_chunks)
        )
        return list(dict.fromkeys(bytes(row[-1]) for row in rows))

    good_chunks = sample_chunks(1)
    bad_chunks = sample_chunks(0)
    if not (good_chunks and bad_chunks):
        return DictionaryPair(b"", b"")
    return DictionaryPair(
        _train_dictionary(good_chunks, GOOD_DICTIONARY_BYTES),
        _train_dictionary(bad_chunks, BAD_DICTIONARY_BYTES),
    )


def _train_dictionary(chunks: list[bytes], size: int) -> bytes:
    try:
        dictionary = zstandard.train_dictionary(
            size, chunks, k=256, d=6, level=COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        # Training fails with too few chunks, so fall back to the raw chunks as the dictionary.
        return b"".join(chunks)[:size]
    return dictionary.as_bytes()


@lru_cache(maxsize=2 * len(FOLDS))
def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, compression_dict, write_dict_id=False
    )


def _bytes_saved(pairs: Sequence[DictionaryPair], content: Column) -> Column:
    """Return the bytes saved by the good dictionary versus the bad one, averaged over pairs."""

    @arrow_udf("long")
    def bytes_saved_udf(texts: pa.Array) -> pa.Array:
        compressors = [
            (_build_compressor(good), _build_compressor(bad)) for good, bad in pairs
        ]

        def count_bytes_saved(text: bytes) -> int:
            return sum(
                len(bad.compress(chunk)) - len(good.compress(chunk))
                for chunk in iter(partial(BytesIO(text).read, CHUNK_BYTES), b"")
                for good, bad in compressors
            )

        return pa.array(map(count_bytes_saved, texts.to_pylist()), pa.int64())

    return bytes_saved_udf(content) / len(pairs)


def _squash_advantage(
    bytes_saved: ColumnOrArray,
    size: ColumnOrArray,
    typical_advantage: float,
    arctan: Callable,
) -> ColumnOrArray:
    """Saturate the advantage below 0 and above its typical value so outliers don't skew the fit."""
    relative_advantage = (bytes_saved / typical_advantage + SMOOTHING_BYTES) / (
        size + SMOOTHING_BYTES
    )
    return arctan(4 * (relative_advantage - 0.5))


def _fit_platt_scaling(feature: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling by damped Newton steps. Label smoothing bounds it on separable data."""
    n_good, n_bad = is_good.sum(), (1 - is_good).sum()
    scale = feature.std() if n_good and n_bad else 0
    if scale < 1e-9:
        return 0.0, float(np.log((n_good + 1) / (n_bad + 1)))
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    design_matrix = np.column_stack([feature / scale, np.ones(len(feature))])
    coefficients = np.zeros(2)
    for _ in range(CALIBRATION_STEPS):
        probs = (1 + np.tanh(design_matrix @ coefficients / 2)) / 2
        hessian = (
            design_matrix.T * probs * (1 - probs)
        ) @ design_matrix + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
        coefficients += step / max(1, np.abs(step).max())
    return float(coefficients[0] / scale), float(coefficients[1])
