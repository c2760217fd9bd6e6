"""Text corpus preparation for LLM training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame with an integer `doc_id` column and a `text` column. They read no other
column unless configured to, so additional columns may have any name. Null text is always treated
as an empty string.
"""
