"""Test helpers for building tables, running reference SQL, and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crowdsift.functions.times import DEFAULT_AS_OF
from crowdsift.sources.schemas import LAYOUTS

T = DEFAULT_AS_OF


def at(seconds: float) -> datetime:
    """Return a timestamp offset from ``T``, which is the start of a five-minute window."""
    return T + timedelta(seconds=seconds)


# Factories for synthetic test rows. All IDs, addresses and texts passed to them are also synthetic.
def request(seconds: float = 0, **fields) -> dict:
    return {"ts": at(seconds), "channel_id": "ch", "session_id": "s", **fields}


def decision(seconds: float = 0, **fields) -> dict:
    defaults = {"score": 0.1, "confidence": 0.8, "reasons": [], "action": "count"}
    return request(seconds, **{**defaults, "model_version": "v1", **fields})


def order(seconds: float = 0, **fields) -> dict:
    return request(
        seconds, **{"action": "block", "duration_seconds": 60, "reason": "r", **fields}
    )


def beacon(seconds: float = 0, event_type: str = "heartbeat", **fields) -> dict:
    return request(seconds, **{"viewer_id": "v", "event_type": event_type, **fields})


def challenge(seconds: float = 0, outcome: str = "pass", **fields) -> dict:
    return {"ts": at(seconds), "session_id": "s", "outcome": outcome, **fields}


def review(
    result: str | None, seconds: float | None = 0, session_id: str | None = "s"
) -> dict:
    review_date = None if seconds is None else at(seconds)
    return {
        "session_id": session_id,
        "review_date": review_date,
        "manual_review_result": result,
    }


def message(
    msg_id: int, payload: Mapping | str | None, received_seconds: float = 0
) -> dict:
    if isinstance(payload, Mapping):
        payload = json.dumps(payload, default=datetime.isoformat)
    return {"msg_id": msg_id, "received_at": at(received_seconds), "payload": payload}


def arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Missing columns default to null."""
    schema = to_arrow_schema(StructType.fromDDL(LAYOUTS[table_name].schema))
    return pa.Table.from_pylist(list(rows), schema)


def frame(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, rows))


def add_files(data_dir: Path, **tables: Iterable[Mapping] | pa.Table) -> str:
    """Append one Parquet file to each named table in ``data_dir`` and return the directory."""
    for table_name, rows in tables.items():
        table_dir = data_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = rows if isinstance(rows, pa.Table) else arrow_table(table_name, rows)
        pq.write_table(
            table, table_dir / "_partial"
        )  # Hide partial writes from running streams.
        (table_dir / "_partial").rename(table_dir / f"{uuid4().hex}.parquet")
    return str(data_dir)


def list_data_files(directory: Path | str) -> set[Path]:
    """Recursively list the part files in a directory."""
    return set(Path(directory).rglob("part-*"))


@contextmanager
def settings_of(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


def crash_on_call(
    target_class: type, method_name: str, call_number: int
) -> AbstractContextManager:
    """Patch a method to raise on its nth call (1-based), simulating a process crash."""
    original = getattr(target_class, method_name)
    call_counter = count(1)

    def fail_on_nth_call(*args):
        if next(call_counter) == call_number:
            raise OSError("made-up crash")
        return original(*args)

    return patch.object(target_class, method_name, fail_on_nth_call)


def crash_after_writes(job, method_name="process"):
    """Make the job fail after the method writes its output but before Spark commits the batch."""
    write = getattr(job, method_name)

    def write_then_fail(df, batch):
        write(df, batch)
        raise OSError("made-up crash")

    setattr(job, method_name, write_then_fail)
    return job


@contextmanager
def merging_every(batches: int) -> Iterator[None]:
    """Temporarily lower the batch count at which streams compact their output."""
    with (
        patch("crowdsift.sources.batches.MERGED_AT_ONCE", batches),
        patch("crowdsift.sources.store.MERGED_AT_ONCE", batches),
    ):
        yield


def run_duckdb_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in LAYOUTS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(pattern)).create_view(table_name)
        return connection.sql(query).to_arrow_table()


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as a sorted list of tuples, or of values for a single column."""
    rows = sorted(
        (tuple(row.values()) for row in collect_records(df.select(*columns))),
        key=_sort_key,
    )
    return rows if len(columns) > 1 else [value for (value,) in rows]


def _sort_key(value) -> tuple:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    return (
        (0,)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows (including duplicates) match in any order, within float tolerance."""
    tables = [
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    ]
    assert sorted(tables[0].column_names) == sorted(tables[1].column_names)
    columns = [
        f.name
        for f in sorted(tables[0].schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual_rows, expected_rows = (
        sorted(table.select(columns).to_pylist(), key=_sort_key) for table in tables
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        mismatches = {
            col: expected_row[col]
            for col in columns
            if not _is_close(actual_row[col], expected_row[col])
        }
        assert not mismatches, f"expected {mismatches} in {actual_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"expected {len(expected_rows)} rows, got {len(actual_rows)}"
