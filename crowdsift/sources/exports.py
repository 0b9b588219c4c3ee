"""JSON, CSV and Parquet exports that round-trip losslessly."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from crowdsift.sources.store import FORMAT_OPTIONS, TIMESTAMP_OPTIONS

_OPTIONS = {
    **FORMAT_OPTIONS,
    "csv": {
        **TIMESTAMP_OPTIONS,
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # Multiline CSV is not splittable: each file is read by a single task, so keep files small.
        "maxRecordsPerFile": "1000000",
    },
}
FORMATS = tuple(_OPTIONS)


def _get_format_options(file_format: str) -> dict[str, str]:
    if file_format not in _OPTIONS:
        raise ValueError(
            f"format must be one of {', '.join(FORMATS)}, not {file_format!r}"
        )
    return _OPTIONS[file_format]


def _nested_columns(schema: StructType) -> dict[str, DataType]:
    nested_types = (ArrayType, MapType, StructType)
    return {f.name: f.dataType for f in schema if isinstance(f.dataType, nested_types)}


def write_export(df: DataFrame, file_format: str, target: str) -> None:
    """Write ``df`` to the ``target`` folder, which must not already exist.

    In CSV, nested columns become JSON, null is an empty field and the empty string is ``""``.
    """
    if file_format == "csv":
        df = df.withColumns(
            {name: to_json(name) for name in _nested_columns(df.schema)}
        )
    df.write.save(target, file_format, **_get_format_options(file_format))


def read_export(
    spark: SparkSession, file_format: str, target: str, schema: StructType
) -> DataFrame:
    """Read an export back with its original schema."""
    options = _get_format_options(file_format)
    if file_format != "csv":
        return spark.read.load(target, file_format, schema, **options)
    nested = _nested_columns(schema)
    fields = [
        StructField(f.name, StringType() if f.name in nested else f.dataType)
        for f in schema
    ]
    # Spark also reads "" as null by default, so set nullValue to a sentinel that is never written.
    df = spark.read.load(
        target, "csv", StructType(fields), nullValue=uuid4().hex, **options
    )
    return df.withColumns(
        {name: from_json(name, dtype) for name, dtype in nested.items()}
    )
