"""Tests that `append_missing` anti-joins on key columns and keeps full rows out of the join."""

import pytest

from cartlake.operators import sieve
from tests.support import rows_entering, to_sorted_tuples


def make_numbered_rows(spark, start, end, day):
    return spark.range(start, end).selectExpr(
        "'payload' AS text", "id", f"{day} AS day"
    )


def test_append_missing_anti_joins_keys_instead_of_full_rows(spark, lake):
    table = lake.silver("rows", ["day"])
    incoming_df = make_numbered_rows(spark, 100, 300, day=2)
    table.replace(make_numbered_rows(spark, 0, 200, day=1))
    with rows_entering(
        type(incoming_df), "join", lambda *args: args[-1] == "left_anti"
    ) as join_input_counts:
        table.append_missing(incoming_df, ["id"])
    key_count, full_row_count = join_input_counts
    assert (key_count, full_row_count) == (100, 0)
    assert table.count() == 300


@pytest.mark.parametrize("words", [1, 6])
def test_saturated_bloom_filters_do_not_drop_or_duplicate_rows(
    spark, lake, monkeypatch, words
):
    monkeypatch.setattr(sieve, "WORDS", words)
    table = lake.silver("rows", ["day"])
    table.replace(make_numbered_rows(spark, 0, 200, day=1))
    table.append_missing(make_numbered_rows(spark, 100, 300, day=2), ["id"])
    assert to_sorted_tuples(table.read()) == [
        ("payload", n, 1 if n < 200 else 2) for n in range(300)
    ]
