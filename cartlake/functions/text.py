"""Normalization of free-form labels. Only spaces are trimmed, and nulls are preserved."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    initcap,
    length,
    lit,
    lower,
    sha2,
    substring,
    trim,
    url_encode,
    when,
)

MAX_PARTITION_VALUE_LENGTH = 64


def lower_label(text: Column | str) -> Column:
    """Trim and lowercase a label, e.g. `' Add_To_Cart '` becomes `'add_to_cart'`."""
    return lower(trim(text))


def place_name(text: Column | str) -> Column:
    """Trim and title-case a place name, e.g. `' nORTH eSTAVIA'` becomes `'North Estavia'`."""
    return initcap(trim(text))


def encode_partition_value(text: Column) -> Column:
    """Encode a string as a short, unique ASCII partition value.

    Values are URL-encoded, so `page_view` is unchanged. If the file system or Spark would reject
    the encoded value or read it as null, it is truncated and suffixed with a hash of the full string.
    """
    encoded = url_encode(text)
    is_valid = length(encoded).between(
        1, MAX_PARTITION_VALUE_LENGTH
    ) & ~encoded.startswith("__")
    hashed = concat(substring(encoded, 1, 24), lit("~"), sha2(text, 256))
    return when(is_valid, encoded).otherwise(hashed)
