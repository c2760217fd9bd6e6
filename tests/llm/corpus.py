"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartlake.sources.local import create_small_df
from tests.support import get_sample_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "Two words",
    "It's 1,234.5 o'clock;  they're   HERE \n\n now ",
    "Größe ÉTÉ été é ΟΔΟΣ İ 語言 😀 no break \x00 \x1c   ▁mark",
    "<|endoftext|> inside<|endoftext|>and <|ENDOFTEXT|> <s> </s> ~ a~",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "cell chunk content fingerprint ids kept n_bytes n_tokens offset probability quality row"
    " sampled score spans start topic variant"
).split()


def prose(seed: int, words: int) -> str:
    """Generate random pseudo-words. Texts from different seeds share no long substring."""
    rng = random.Random(seed)
    syllables = "an ble ed en er ing ka lo mi on or re sh st th tion ür".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, plus all `CONFLICTING_COLUMN_NAMES` columns."""
    docs = create_small_df(spark, rows, "doc_id long, text string")
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def load_sample_texts() -> list[str]:
    """Load the texts of the smallest sample corpus."""
    return pq.read_table(f"{get_sample_dir('sf0.001')}/documents.parquet")[
        "text"
    ].to_pylist()


def write_corpus(corpus_dir: Path, texts: Sequence[str | None]) -> str:
    """Write the texts to Parquet in shuffled order, using each text's list index as its id."""
    doc_ids = random.Random(0).sample(range(len(texts)), len(texts))
    table = pa.table(
        {"doc_id": doc_ids, "text": pa.array([texts[i] for i in doc_ids], pa.string())}
    )
    pq.write_table(table, corpus_dir / "documents.parquet", row_group_size=50)
    return str(corpus_dir)
