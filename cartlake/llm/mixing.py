"""Sample a corpus to target weights using iterative proportional fitting (raking) in Spark SQL.

Documents are first aggregated into cells, one per combination of the target dimensions (source,
language, topic, etc.), so a dominant source does not skew the fit's partitions. Raking rescales the
cell weights to each margin in turn until all margins are satisfied. Weights are capped at 1 during
fitting, so each can be used as the sampling probability for the cell's documents.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from cartlake.llm.runtime import materialize
from cartlake.session import configure_session

log = logging.getLogger(__name__)

# Keywords used to infer a topic for corpora without topic labels. The first match takes precedence.
TOPIC_KEYWORDS = {
    "legal": ("Copyright", "copyright", "License", "license", "rights reserved"),
    "technical": ("api_key", "http://", "https://", "password", "token ="),
}
OTHER_TOPIC = "general"
# Up to this many cells are raked in a single task, several sweeps per job. Larger inputs use joins.
MAX_CELLS_PER_TASK = 100_000
SWEEPS_PER_TASK = 4


@dataclass(frozen=True)
class MarginalTarget:
    """Target distribution of sampled tokens over the values of one column or expression.

    Values listed in `shares` get those shares. All others, including null, split the remainder in
    proportion to their token counts raised to `exponent`: 1 preserves proportions and 0 is uniform.
    If a listed value is missing or the remainder is unassigned, shares are normalised to sum to 1.
    """

    values: Column | str
    shares: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if (
            min(self.shares.values(), default=0) < 0
            or sum(self.shares.values()) > 1 + 1e-9
        ):
            raise ValueError(
                "Shares must not be negative, and must add up to 1 at most"
            )


def classify_topic(keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS) -> Column:
    """Return the first topic with a keyword in `text`, or `OTHER_TOPIC` if none matches."""
    topic_matches = (
        when(col("text").contains(word), topic)
        for topic, words in keywords.items()
        for word in words
    )
    return coalesce(*topic_matches, lit(OTHER_TOPIC))


def word_count() -> Column:
    """Count words in `text`, split on ASCII whitespace, as a tokenizer-free token estimate."""
    return regexp_count("text", lit(r"\S+"))


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling `probability` per `cell`, applied without needing to shuffle documents.

    Sampling hashes `doc_id` and `seed`, so it is deterministic across task retries, and rows with
    the same id (or a null id) get the same random value. Null or empty texts have zero weight and
    use their cell's probability. Rows in unfitted cells are dropped. Empty input returns no rows.
    """

    probabilities: DataFrame
    margins: Mapping[str, MarginalTarget]
    tokens: Column
    seed: int = 0

    def decisions(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, margin values, `n_tokens`, `probability` and `sampled`."""
        margin_cols = (
            col("cell")[axis].alias(name) for axis, name in enumerate(self.margins)
        )
        flagged_df = self._drawn(docs, self.tokens.alias("n_tokens"))
        return flagged_df.select(
            "doc_id", *margin_cols, "n_tokens", "probability", "sampled"
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows with all their columns."""
        return (
            self._drawn(docs, struct("*").alias("row"))
            .filter("sampled")
            .select("row.*")
        )

    def _drawn(self, docs: DataFrame, passthrough_col: Column) -> DataFrame:
        joined_df = docs.select(
            "doc_id", _cell_key(self.margins), passthrough_col
        ).join(self.probabilities, "cell")
        uniform_hash = (
            shiftrightunsigned(xxhash64("doc_id", lit(self.seed)), 11) / 2**53
        )
        return joined_df.withColumn("sampled", uniform_hash < col("probability"))


def fit_mixture(
    docs: DataFrame,
    margins: Mapping[str, MarginalTarget],
    token_share: float,
    tokens: Column | None = None,
    tolerance: float = 1e-3,
    max_sweeps: int = 40,
) -> Mixture:
    """Fit probabilities that sample `token_share` of all tokens while satisfying every margin.

    `tokens` defaults to the word count. Fitting converges when a sweep changes the expected token
    counts by at most `tolerance` of the budget. A value with too few tokens for its target is
    included in full but never oversampled; the other values cover the shortfall.
    """
    if not 0 < token_share <= 1:
        raise ValueError("token_share must be above 0 and at most 1")
    configure_session(docs.sparkSession)
    token_count = greatest(word_count() if tokens is None else tokens, lit(0)).cast(
        "long"
    )
    cells_df = materialize(
        docs.groupBy(_cell_key(margins)).agg(F.sum(token_count).alias("tokens"))
    )
    probabilities_df = _rake_probabilities(
        cells_df, list(margins.values()), token_share, tolerance, max_sweeps
    )
    return Mixture(probabilities_df, margins, token_count)


def _cell_key(margins: Mapping[str, MarginalTarget]) -> Column:
    margin_cols = (
        _as_column(margin.values).cast("string") for margin in margins.values()
    )
    return array(*margin_cols).alias("cell")


def _rake_probabilities(
    cells_df: DataFrame,
    margins: list[MarginalTarget],
    token_share: float,
    tolerance: float,
    max_sweeps: int,
) -> DataFrame:
    """Compute the sampling `probability` of each `cell` by raking."""
    n_cells, total_tokens = cells_df.agg(
        count("*"), zeroifnull(F.sum("tokens"))
    ).first()
    token_budget = token_share * total_tokens
    fits_one_task = n_cells <= MAX_CELLS_PER_TASK
    probability = least("weight", lit(1.0))
    expected_tokens = col("tokens") * probability

    def materialize_cells(df: DataFrame) -> DataFrame:
        return (
            materialize(df.coalesce(1)).coalesce(1)
            if fits_one_task
            else materialize(df)
        )

    def run_sweep(df: DataFrame) -> DataFrame:
        df = df.withColumn("before", expected_tokens)
        for axis in range(len(margins)):
            if fits_one_task:
                margin_window = Window.partitionBy(col("cell")[axis])
                df = df.withColumn("total", F.sum(expected_tokens).over(margin_window))
            else:
                df = _join_margin(
                    df, axis, _compute_marginal_totals(df, axis, expected_tokens)
                )
            scale_factor = coalesce(try_divide(f"target_{axis}", "total"), lit(1.0))
            df = df.withColumn("weight", col("weight") * scale_factor).drop("total")
        return df

    cells_df = fitted_df = materialize_cells(
        cells_df.withColumn("weight", lit(float(token_share)))
    )
    for axis, margin in enumerate(margins):
        fitted_df = _join_margin(
            fitted_df,
            axis,
            _compute_target_tokens(cells_df, axis, margin, token_budget),
        )
    fitted_df = materialize_cells(fitted_df)
    for n_sweeps in range(1, max_sweeps + 1):
        fitted_df = run_sweep(fitted_df)
        if fits_one_task and n_sweeps % SWEEPS_PER_TASK:
            continue
        fitted_df = materialize_cells(fitted_df)
        (token_delta,) = fitted_df.agg(
            zeroifnull(F.sum(F.abs(expected_tokens - col("before"))))
        ).first()
        if token_delta <= tolerance * token_budget:
            break
    else:
        log.warning(
            "Raking has not settled in %d sweeps; only the last margin holds",
            max_sweeps,
        )
    return materialize(fitted_df.select("cell", probability.alias("probability")))


def _compute_target_tokens(
    cells_df: DataFrame, axis: int, margin: MarginalTarget, token_budget: float
) -> DataFrame:
    """Compute the target token count for each `value` of a margin."""
    share_cases = (
        when(col("value") == name, share) for name, share in margin.shares.items()
    )
    explicit_share = coalesce(*share_cases, lit(None).cast("double"))
    relative_weight = when(isnull(explicit_share), F.pow("total", margin.exponent))
    totals_df = _compute_marginal_totals(cells_df, axis, col("tokens")).filter(
        col("total") > 0
    )
    explicit_sum, weight_sum = totals_df.agg(
        F.sum(explicit_share), F.sum(relative_weight)
    ).first()
    remaining_share = max(1 - sum(margin.shares.values()), 0) if weight_sum else 0
    share = coalesce(
        explicit_share, relative_weight * (remaining_share / (weight_sum or 1))
    )
    target_tokens = share * (
        token_budget / ((explicit_sum or 0) + remaining_share or 1)
    )
    return totals_df.select("value", target_tokens.alias(f"target_{axis}"))


def _compute_marginal_totals(
    cells_df: DataFrame, axis: int, amount: Column
) -> DataFrame:
    return cells_df.groupBy(col("cell")[axis].alias("value")).agg(
        F.sum(amount).alias("total")
    )


def _join_margin(cells_df: DataFrame, axis: int, margin_df: DataFrame) -> DataFrame:
    join_condition = col("cell")[axis].eqNullSafe(col("value"))
    return cells_df.join(margin_df, join_condition, "left").drop("value")


def _as_column(col_or_name: Column | str) -> Column:
    return col(col_or_name) if isinstance(col_or_name, str) else col_or_name
