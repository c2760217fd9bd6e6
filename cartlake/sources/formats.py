"""Read and write files by format name, with options that ensure a lossless round trip."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartlake.functions.json_text import STRICT_JSON_OPTIONS

# Spark writes timestamps with only millisecond precision by default.
_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Null is written as an empty field and an empty string as "". The reader distinguishes them only
# if `nullValue` is a sentinel that never appears in the data.
_CSV_NULL = "\uffff<null>\uffff"

WRITE_OPTIONS = {
    "parquet": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": {**_CSV_OPTIONS, **_TIMESTAMP_OPTIONS},
}
READ_OPTIONS = {
    "parquet": {},
    "json": STRICT_JSON_OPTIONS,
    "csv": {**_CSV_OPTIONS, "multiLine": "true", "nullValue": _CSV_NULL},
}
FORMATS = tuple(READ_OPTIONS)


def validate_format(
    file_format: str, supported_formats: tuple[str, ...] = FORMATS
) -> str:
    """Return the format name, or raise `ValueError` if it is not supported."""
    if file_format not in supported_formats:
        raise ValueError(
            f"Unknown format {file_format!r}; choose one of {', '.join(supported_formats)}"
        )
    return file_format


def read_files(
    spark: SparkSession, path: str, file_format: str, schema: StructType | None = None
) -> DataFrame:
    """Read a directory of files. Text formats require a schema, as inference costs a full scan."""
    reader = spark.read.format(validate_format(file_format)).options(
        **READ_OPTIONS[file_format]
    )
    if schema is not None:
        return reader.schema(schema).load(path)
    if file_format != "parquet":
        raise ValueError(f"Reading {file_format} files needs a schema")
    return reader.load(path)


def write_files(
    df: DataFrame, path: str, file_format: str, replace: bool = False
) -> None:
    """Write a DataFrame to a directory so that `read_files` reads it back unchanged."""
    writer = df.write.format(validate_format(file_format)).options(
        **WRITE_OPTIONS[file_format]
    )
    writer.mode("overwrite" if replace else "errorifexists").save(path)
