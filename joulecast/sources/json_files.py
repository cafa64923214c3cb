"""Readers and writers for JSON Lines files and pretty-printed JSON arrays."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, StructType

from joulecast.functions.arrays import let
from joulecast.functions.json_values import split_members, extract_raw_value
from joulecast.operators.rows import nullify_non_finite
from joulecast.schemas import (
    CATALOG_ENTRY_SCHEMA,
    COUNT,
    LINK_EVENT_SCHEMA,
    TEXT,
    extend_schema,
    record,
)
from joulecast.sources.files import relative_file_path
from joulecast.sources.lines import whole_file_name

# Spark accepts single quotes and NaN by default; neither is valid JSON.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MAYBE_REFORMATTED_PATTERN = r'\n(?:["\[{]|-?\d++\.)'

# By default, Spark writes timestamps in the session time zone, truncated to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Maps catalog columns to their field names in namespace files. These files list each node once,
# without an entry number.
CAMEL_CASE_CATALOG = {
    "node_id": "NodeID",
    "source_type": "SourceType",
    "site": "Site",
    "country": "Country",
    "region": "Region",
    "geo_location": "geoLocation",
    "energy_context": "energyContext",
}


def _restore_raw_text_fields(
    rows: Column, json_array: Column, schema: StructType
) -> Column:
    """Restore the raw JSON text of decimals, arrays and objects parsed into string fields."""
    string_fields = [field.name for field in schema if field.dataType == TEXT]

    def restore_row(row: Column, raw_json: Column) -> Column:
        def replace_fields(raw_values: Column) -> Column:
            updated_row = row
            for i, name in enumerate(string_fields):
                is_null_or_string = row[name].isNull() | raw_values[i].startswith('"')
                value = F.when(is_null_or_string, row[name]).otherwise(raw_values[i])
                updated_row = updated_row.withField(name, value)
            return updated_row

        return let(
            F.transform(
                F.lit(string_fields), lambda name: extract_raw_value(raw_json, name)
            ),
            replace_fields,
        )

    if not string_fields:
        return rows
    joined_values = F.concat_ws(
        "\n", F.lit(""), *[rows[name] for name in string_fields]
    )
    restored_rows = F.zip_with(rows, split_members(json_array), restore_row)
    return F.when(
        joined_values.rlike(_MAYBE_REFORMATTED_PATTERN), restored_rows
    ).otherwise(rows)


def parse_json_line(line: Column, schema: StructType) -> Column:
    """Parse a line containing a JSON object or an array of objects into an array of rows.

    Fields with a type mismatch become null. A blank line yields no rows, and a malformed line
    yields one all-null row. Spark's parser ignores trailing content after the first value, so the
    line is wrapped in an array where a sentinel (the line's hash) must directly follow it.
    """
    sentinel = F.xxhash64(line)
    is_array = line.rlike(r"\A\s*\[")
    json_array = F.when(is_array, line).otherwise(
        F.concat(F.lit("["), line, F.lit("]"))
    )
    wrapped_json = F.concat(
        F.lit('{"lists":['), json_array, F.lit(',[{"_seal":'), sentinel, F.lit("}]]}")
    )
    lists_type = ArrayType(ArrayType(extend_schema(schema, _seal=COUNT)))
    options = STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "fault"}
    fallback_rows = F.array(F.lit(None))

    def extract_rows(parsed: Column) -> Column:
        rows = F.get(parsed["lists"], 0)
        trailer = F.get(parsed["lists"], 1)
        is_well_formed = (
            (F.get(trailer, 0)["_seal"] == sentinel)
            & ((F.size(rows) <= 1) | is_array)
            & F.forall(rows, F.isnotnull)
            # The parser also continues after syntax errors, so revalidate lines flagged as corrupt.
            & (parsed["fault"].isNull() | F.json_object_keys(wrapped_json).isNotNull())
        )
        return F.coalesce(
            F.when(is_well_formed, _restore_raw_text_fields(rows, json_array, schema)),
            fallback_rows,
        )

    return let(
        F.from_json(wrapped_json, record(lists=lists_type, fault=TEXT), options),
        extract_rows,
    )


def scan_json_lines(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: StructType,
    *metadata_cols: Column,
) -> DataFrame:
    """Parse all files under ``path`` with ``parse_json_line``, prepending any metadata columns."""
    lines_df = reader.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines_df.select(
        *metadata_cols, F.inline(parse_json_line(F.col("value"), schema))
    ).drop("_seal")


def read_link_events(
    spark: SparkSession, path: str, root: str | None = None
) -> DataFrame:
    """Read transfer events from the JSON Lines files in a directory tree or matching a glob.

    Type mismatches and malformed lines do not fail the job; see ``parse_json_line``. If ``root``
    is given, a leading ``source_file`` column holds each file's path relative to it.
    """
    if root is None:
        return scan_json_lines(spark.read, path, LINK_EVENT_SCHEMA)
    source_file = whole_file_name(
        relative_file_path(spark, root, F.col("_metadata.file_path"))
    )
    return scan_json_lines(
        spark.read, path, LINK_EVENT_SCHEMA, source_file.alias("source_file")
    )


def read_ndjson(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read JSON Lines records, skipping blank lines and failing on malformed ones.

    Without a schema, Spark infers one in an extra pass over the files.
    """
    return spark.read.json(
        path, schema, mode="FAILFAST", recursiveFileLookup=True, **STRICT_JSON_OPTIONS
    )


def write_ndjson(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one line of standard JSON per row; non-finite numbers become null."""
    nullify_non_finite(df).write.options(**_LOSSLESS_JSON_OPTIONS).json(
        path, mode="overwrite"
    )


def store_report(report: DataFrame, path: str) -> DataFrame:
    """Write a report as JSON Lines and read it back."""
    write_ndjson(report, path)
    return read_ndjson(report.sparkSession, path, report.schema)


def read_node_catalog(
    spark: SparkSession, path: str, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Read catalog entries from files that each contain one JSON array, pretty-printed or not.

    ``column_mapping`` maps catalog columns to source field names, e.g. ``CAMEL_CASE_CATALOG``.
    """
    source_names = column_mapping or {}
    schema = record(
        **{source_names.get(f.name, f.name): f.dataType for f in CATALOG_ENTRY_SCHEMA}
    )
    return spark.read.json(path, schema, multiLine=True, mode="FAILFAST").toDF(
        *CATALOG_ENTRY_SCHEMA.names
    )


def write_node_catalog(
    catalog_df: DataFrame, path: str, entries_per_file: int = 5000
) -> None:
    """Overwrite ``path`` with pretty-printed JSON arrays, each small enough for a task to read."""
    entries_df = nullify_non_finite(catalog_df).select(
        F.floor(F.monotonically_increasing_id() / entries_per_file).alias("file_no"),
        F.to_json(
            F.struct(*catalog_df.columns), {**_LOSSLESS_JSON_OPTIONS, "pretty": "true"}
        ).alias("entry"),
    )
    indented = F.replace(
        F.array_join(F.collect_list("entry"), ",\n"), F.lit("\n"), F.lit("\n  ")
    )
    arrays_df = entries_df.groupBy("file_no").agg(
        F.concat(F.lit("[\n  "), indented, F.lit("\n]"))
    )
    arrays_df.drop("file_no").write.mode("overwrite").option(
        "maxRecordsPerFile", 1
    ).text(path)
