"""Gold marts as pure functions of Silver tables.

Distinct counts are exact. After map-side partial aggregation, Spark shuffles by both the grouping
key and the counted value, so a hot key (hour, product or country) is spread across all tasks.
"""
