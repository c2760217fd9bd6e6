"""DuckDB SQL for the expected result of a lossless round trip of the raw events."""

FORMAT_FIDELITY = """
SELECT unnest(['parquet', 'json', 'csv']) AS file_format, *, 0::BIGINT AS changed_rows
FROM (
    SELECT count(*) AS row_count,
        count(*) FILTER (user_id IS NULL) AS null_user_ids,
        count(*) FILTER (user_id = '') AS empty_user_ids,
        coalesce(sum(length(product_name)), 0)::BIGINT AS name_characters,
        sum(price) AS price_sum
    FROM user_events
)
"""
