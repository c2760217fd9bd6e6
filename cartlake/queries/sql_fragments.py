"""DuckDB SQL fragments shared by the cross-check queries."""

from collections.abc import Iterable

_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
)
_UTC_OFFSET_PATTERN = r":\d\d(?:\.\d+)?([+-])(\d\d):(\d\d)$"


def instant(expr: str) -> str:
    """Parse an ISO 8601 string to a UTC timestamp, or null if it is invalid."""
    sign, hours, minutes = (
        f"regexp_extract({expr}, '{_UTC_OFFSET_PATTERN}', {group})"
        for group in (1, 2, 3)
    )
    offset_minutes = f"try_cast({sign} || {hours} AS INT) * 60 + try_cast({sign} || {minutes} AS INT)"
    local_timestamp = (
        rf"try_cast(regexp_replace({expr}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)"
    )
    return (
        f"CASE WHEN regexp_full_match({expr}, '{_ISO_TIMESTAMP_PATTERN}')"
        f" THEN {local_timestamp} - to_minutes(coalesce({offset_minutes}, 0)) END"
    )


def trim_spaces(expr: str) -> str:
    """Trim leading and trailing spaces. A plain `trim` would also remove non-breaking spaces."""
    return f"trim({expr}, ' ')"


def label(expr: str) -> str:
    """Trim and lowercase a string."""
    return f"lower({trim_spaces(expr)})"


def place(expr: str) -> str:
    """Trim a string and capitalise each space-separated word."""
    words = f"string_split({trim_spaces(expr)}, ' ')"
    return f"array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN {words}], ' ')"


def ratio(numerator: str, denominator: str) -> str:
    """Divide integers, rounding to two decimals with integer arithmetic. Null on a zero divisor."""
    numerator = f"({numerator})::HUGEINT"
    denominator = f"nullif({denominator}, 0)::HUGEINT"
    return f"(sign({numerator}) * ((200 * abs({numerator}) + {denominator}) // (2 * {denominator})))::DOUBLE / 100"


def percent(numerator: str, denominator: str) -> str:
    """Compute `ratio` as a percentage."""
    return ratio(f"100 * ({numerator})", denominator)


def decimal_sum(amount: str) -> str:
    """Sum amounts exactly by casting their string representation to decimal."""
    return f"sum(({amount})::VARCHAR::DECIMAL(28, 9))"


def decimal_ratio(amount: str, count: str) -> str:
    """Divide a decimal amount by a count, rounding to two decimals."""
    return ratio(f"({amount}) * 1000000000", f"({count})::HUGEINT * 1000000000")


def count_where(condition: str) -> str:
    """Count the rows matching a condition."""
    return f"count(*) FILTER ({condition})"


def actions(action: str) -> str:
    """Count the events with the given action."""
    return count_where(f"action = '{action}'")


def category(action_category: str) -> str:
    """Count the events in the given action category."""
    return count_where(f"action_category = '{action_category}'")


def desc_nulls_last(columns: Iterable[str]) -> str:
    """Build an ORDER BY list that sorts each column descending with nulls last."""
    return ", ".join(f"{column} DESC NULLS LAST" for column in columns)


def year_month(timestamp: str) -> str:
    """Derive the `year` and `month` columns from a timestamp."""
    return f"year({timestamp})::INT AS year, month({timestamp})::INT AS month"


def year_month_day(timestamp: str) -> str:
    """Derive the `year`, `month` and `day` columns from a timestamp."""
    return f"{year_month(timestamp)}, day({timestamp})::INT AS day"


def seconds_between(start: str, end: str) -> str:
    """Compute the seconds between two timestamps, truncating each to whole seconds first."""
    return f"(floor(epoch({end})) - floor(epoch({start})))::BIGINT"


def parse_json_messages(topic: str) -> str:
    """Select a topic's messages and add `doc`: the value if it is a JSON object, otherwise null."""
    valid_json = "CASE WHEN json_valid(message_value) THEN message_value END"
    return f"SELECT *, CASE WHEN json_type({valid_json}) = 'OBJECT' THEN {valid_json} END AS doc FROM {topic}"


def json_string_fields(*field_names: str) -> str:
    """Extract fields of `doc` as string columns with the same names."""
    return ", ".join(f"(doc->>'{name}') AS {name}" for name in field_names)


def json_double(field_name: str, json_expr: str = "doc") -> str:
    """Extract a JSON field as DOUBLE, or null if it is not a number."""
    is_number = (
        f"json_type({json_expr}, '$.{field_name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    )
    return f"CASE WHEN {is_number} THEN try_cast({json_expr}->>'{field_name}' AS DOUBLE) END"


def json_int(field_name: str, json_expr: str = "doc") -> str:
    """Extract a JSON field as INT, or null if it is not an integer."""
    is_integer = f"json_type({json_expr}, '$.{field_name}') IN ('BIGINT', 'UBIGINT')"
    return (
        f"CASE WHEN {is_integer} THEN try_cast({json_expr}->>'{field_name}' AS INT) END"
    )
