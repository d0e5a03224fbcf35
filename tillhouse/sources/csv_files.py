"""Read many CSV files in one scan, resolving columns from each file's own header.

Given several files, Spark's CSV reader binds fields by position and silently swaps the columns of
a file that orders them differently. This module deliberately reads fields by position, then maps
positions to columns through a small per-file lookup table. The query plan is the same regardless
of the number of headers, and large files are still split across tasks.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    expr,
    from_csv,
    isnull,
    lit,
    raise_error,
    regexp_replace,
    size,
    split,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.sources.filesystem import escape_glob

_FAILED_FILE = re.compile(r"\[FAILED_READ_FILE[^\]]*\] [\w ]+ reading file (\S+)\. ")

# In a quoted field, a backslash escapes a quote. Other backslashes are preserved.
_DIALECT = {"quote": '"', "escape": "\\", "charToEscapeQuoteEscaping": "\0"}

# By default, Spark also treats a carriage return within a value as a line ending. With these
# options the reader only drops the header and blank lines, and returns other lines unparsed.
_WHOLE_LINE_OPTIONS = {"header": True, "lineSep": "\n", "sep": "\n", "quote": "\uffff"}

# Override the session config: the rest of a partially ingested file would never be loaded.
_STRICT_READ_OPTIONS = {"ignoreCorruptFiles": False, "ignoreMissingFiles": False}

_NOT_BLANK = r"[^\x00- ]"
_QUOTED_FIELD = r'(?<![^,])"(?:[^"\\]++|\\"?+|"")*+"'


def column_names(
    header: Sequence[str], reserved: Collection[str], renames: Mapping[str, str]
) -> list[str]:
    """Normalize a header into unique column names by lower-casing it and applying `renames`.

    Empty, duplicate or `reserved` names are suffixed with their position, so no field is lost.
    """
    renames = {old.lower(): new for old, new in renames.items()}
    names: list[str] = []
    for position, raw_name in enumerate(header):
        name = renames.get(raw_name.lower(), raw_name.lower())
        while not name or name in names or name in reserved:
            name = f"{name}_c{position}"
        names.append(name)
    return names


def read_csv_files(
    spark: SparkSession,
    locations: Mapping[str, str],
    headers: Sequence[Sequence[str]],
    constants: pa.Table,
) -> DataFrame:
    """Read the data rows of all files as string columns matched by name. Missing columns are null.

    `locations` comes from `Landing.locate`. `headers` and `constants` have one entry per file, in
    the same order, and the columns of `constants` are added to the rows of their file. They are
    broadcast, so the caller must limit the number of files. Blank lines are skipped, short lines
    are padded with nulls, and extra fields are dropped.
    """
    names = list(dict.fromkeys(name for header in headers for name in header))
    positions = [
        [h.index(name) if name in h else None for name in names] for h in headers
    ]
    file_lookup = constants.append_column(
        "_positions", pa.array(positions, pa.list_(pa.int32()))
    )

    # The unused column triggers column pruning, so the reader skips its per-line field count check.
    reader = spark.read.options(**_WHOLE_LINE_OPTIONS, **_STRICT_READ_OPTIONS)
    lines = reader.csv(
        [*map(escape_glob, locations.values())], "_line string, _unused string"
    )
    lines = _with_fields(lines, max(map(len, headers)))

    value_exprs = [
        f"nullif(get(_fields, _positions[{i}]), '')" for i in range(len(names))
    ]
    df = with_file_constants(lines, locations, file_lookup)
    return df.selectExpr(*value_exprs, *constants.column_names).toDF(
        *names, *constants.column_names
    )


def _with_fields(lines: DataFrame, max_fields: int) -> DataFrame:
    """Strip any trailing carriage return from `_line` and split it into `_fields`.

    Only lines that contain quotes go through the CSV parser.
    """
    line = expr("if(endswith(_line, '\\r'), left(_line, length(_line) - 1), _line)")
    names = [f"field{position}" for position in range(max_fields)]
    parsed = from_csv(line, ", ".join(f"{name} string" for name in names), _DIALECT)
    parsed_fields = expr(f"array({', '.join(f'_parsed.{name}' for name in names)})")
    return lines.withColumn(
        "_parsed", when(col("_line").contains('"'), parsed)
    ).withColumn(
        "_fields", when(isnull("_parsed"), split(line, ",")).otherwise(parsed_fields)
    )


def read_lines(
    spark: SparkSession, locations: Mapping[str, str], constants: pa.Table
) -> DataFrame:
    """Read all non-blank lines, including headers, into `value` and add per-file constants."""
    lines = spark.read.text(
        [escape_glob(path) for path in locations.values()], lineSep="\n"
    )
    return with_file_constants(lines, locations, constants).where(
        col("value").rlike(_NOT_BLANK)
    )


def read_bytes(
    spark: SparkSession, locations: Mapping[str, str], constants: pa.Table
) -> DataFrame:
    """Read each file's raw bytes into `content` and add per-file constants."""
    reader = spark.read.format("binaryFile").options(**_STRICT_READ_OPTIONS)
    files = reader.load([escape_glob(path) for path in locations.values()])
    df = with_file_constants(files, locations, constants)
    return df.select(*constants.column_names, "content")


def with_file_constants(
    scan: DataFrame, uris: Collection[str], constants: pa.Table
) -> DataFrame:
    """Join scanned rows to their file's constants. An unmatched row fails the job."""
    table = constants.append_column("_uri", [list(uris)])
    schema = from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    file_lookup = scan.sparkSession.createDataFrame(table, schema)
    source_uri = col("_read_from")
    joined = scan.withColumn("_read_from", col("_metadata.file_path")).join(
        broadcast(file_lookup), source_uri == col("_uri"), "left"
    )
    error_expr = raise_error(
        concat(lit("read a file that was not asked for: "), source_uri)
    )
    validated = joined.where(when(isnull("_uri"), error_expr).otherwise(True))
    return validated.drop("_uri", "_read_from")


def field_count(line: Column) -> Column:
    """Count the fields in a CSV line, ignoring commas inside quoted fields."""
    unquoted = when(
        line.contains('"'), regexp_replace(line, _QUOTED_FIELD, "")
    ).otherwise(line)
    return size(split(unquoted, ","))


def get_failed_file_uri(error: Exception) -> str | None:
    """Extract the file URI from a `FAILED_READ_FILE` error, or return None for other errors."""
    match = _FAILED_FILE.search(str(error))
    return match[1].replace(":///", ":/", 1) if match else None
