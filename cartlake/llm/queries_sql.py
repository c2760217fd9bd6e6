"""DuckDB SQL reference queries for cross-checking corpus results."""

from string import ascii_lowercase, ascii_uppercase

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(lowered) AS text_sha256
FROM (
    SELECT doc_id,
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS lowered
    FROM documents
)
WINDOW copies AS (PARTITION BY lowered)
"""
