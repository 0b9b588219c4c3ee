"""Output tables with idempotent writes.

A table is a folder of plain Parquet or JSON files::

    decision_log.parquet/dt=2024-01-31/batch=0000000007/part-....parquet

Spark writes each batch to a staging folder, which is then renamed into place. A batch folder is
never overwritten, so a retried write is a no-op and readers never see a partial batch within a
partition. Later batches can replace or compact earlier ones; see ``batches``.

A table supports one writer at a time and requires a file system with atomic folder renames.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass
from datetime import date, datetime
from functools import reduce
from itertools import accumulate
from operator import or_
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    concat,
    desc,
    floor,
    isnotnull,
    least,
    lit,
    lpad,
    pmod,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.types import StructType

from crowdsift.functions.text import ColumnOrName, column
from crowdsift.functions.times import (
    ALL_TIME,
    DAY,
    FIVE_MINUTES,
    HOUR,
    LAST_SECOND,
    MINUTE,
    TimeRange,
    to_utc,
    utc_day,
)
from crowdsift.operators.skew import rebalance_with_salt, subtract_rows, top_k_per_key
from crowdsift.runtime import materialize
from crowdsift.sources.batches import (
    MERGED_AT_ONCE,
    Batch,
    select_batches_to_compact,
    live,
)
from crowdsift.sources.folders import Folder

TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {**TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
}

_SEEDED_MARKER = "_seeded"
_REVISED_MARKER = "_revised"
_MAX_RANGES = 32


def _window_number(time_col: ColumnOrName) -> Column:
    return floor(unix_seconds(time_col) / FIVE_MINUTES)


def _window_range_filter(time_col: Column, ranges: Sequence[tuple[int, int]]) -> Column:
    """Build a predicate for ranges of five-minute windows.

    Each range is an inclusive pair of window numbers. If there are more than ``_MAX_RANGES``,
    those separated by the smallest gaps are merged.
    """
    if not ranges:
        return lit(False)
    starts, ends = zip(*sorted(ranges), strict=True)
    adjacent_bounds = zip(accumulate(ends, max), starts[1:], strict=False)
    gaps = [(left + 1, right) for left, right in adjacent_bounds if right > left + 1]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    bounds = sorted(
        [starts[0], max(ends) + 1, *(bound for gap in widest_gaps for bound in gap)]
    )
    timestamps = [timestamp_seconds(lit(bound * FIVE_MINUTES)) for bound in bounds]
    time_ranges = zip(timestamps[::2], timestamps[1::2], strict=True)
    return reduce(
        or_, [(time_col >= start) & (time_col < end) for start, end in time_ranges]
    )


@dataclass
class Table:
    """A table stored at ``<root>/<name>.<file_format>``.

    Attributes:
        time: timestamp column used to partition the table by UTC day or, if ``hourly``, by hour.
            ``None`` leaves it unpartitioned.
        order: sort order of the rows within each file.
        key: turns appends into upserts. Reads return one row per key: the highest by
            ``precedence``, with ties going to the latest write. Keys must be unique within a
            batch. If the table has a ``revision`` column, rows where it is null are never replaced.
        streamed: batches arrive frequently with increasing IDs, so they are compacted on append.
        one_pass: appended rows may be evaluated only once, as with an uncached micro-batch. They
            are not counted before the write, so skewed partitions are not salted.
        followed: downstream streams may read the batches, so they are retained after compaction.
        keep_seconds: how long compacted batches and replaced snapshots stay available to readers.
            After that, a later write deletes them if this instance wrote them.
    """

    spark: SparkSession
    root: str
    name: str
    schema: str
    _: KW_ONLY
    time: ColumnOrName | None = "ts"
    hourly: bool = False
    order: Sequence[str] = ()
    key: Sequence[str] = ()
    precedence: Sequence[str] = ()
    file_format: str = "parquet"
    streamed: bool = False
    one_pass: bool = False
    followed: bool = False
    keep_seconds: float = HOUR

    def __post_init__(self) -> None:
        self.path = f"{self.root}/{self.name}.{self.file_format}"
        self._folder = Folder(self.spark, self.path)
        self._fields = StructType.fromDDL(self.schema)
        self._period = "hour" if self.hourly else "dt"

    @property
    def columns(self) -> list[str]:
        """The table's column names."""
        return self._fields.fieldNames()

    def has_batches(self) -> bool:
        """Return whether the path contains a table in the batch folder layout."""
        return any(self._batches(partition) for partition in self._periods()[:1])

    def is_seeded(self) -> bool:
        """Return whether ``seed`` has completed."""
        return self._folder.exists(_SEEDED_MARKER)

    def is_revised(self) -> bool:
        """Return whether the table was seeded for revisions, which need deduplicating by key."""
        return self._folder.exists(_REVISED_MARKER)

    def row(self, **values: object) -> DataFrame:
        """Build a single-row DataFrame with the table's schema from the given column values."""
        cols = [
            lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in self._fields
        ]
        return self.spark.range(1, numPartitions=1).select(*cols)

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self.row().limit(0)

    def read(
        self, time_range: TimeRange = ALL_TIME, *, before: int | None = None
    ) -> DataFrame:
        """Read the rows in ``time_range``, using only batches with IDs below ``before``.

        Partitions outside the range are pruned without listing their contents.
        """
        first = time_range.start and self._folder_of(time_range.start)
        last = time_range.end and self._folder_of(time_range.end)
        candidates = self._periods(commonprefix([first or "", last or ""]))
        partitions = [p for p in candidates if (first or p) <= p <= (last or p)]
        return self._load(partitions, before, time_range.covers(self.time))

    def read_beside(self, df: DataFrame, *, before: int | None = None) -> DataFrame:
        """Read the rows in the same five-minute windows as ``df``. May return extra rows."""
        if self.time is None or not self._has_batches_before(before):
            return self.read(before=before)
        window = _window_number(self.time)
        window_sets = (
            df.groupBy(self._label_of(self.time)).agg(collect_set(window)).collect()
        )
        partitions = [f"{self._period}={label}" for label, _ in window_sets]
        time_col = column(self.time)
        ranges = [(w, w) for _, ids in window_sets for w in ids]
        return self._load(
            partitions,
            before,
            _window_range_filter(time_col, ranges) | time_col.isNull(),
        )

    def read_during(
        self, intervals_df: DataFrame, *, before: int | None = None
    ) -> DataFrame:
        """Read the rows between ``start`` and ``end`` of any interval. May return extra rows."""
        if not self._has_batches_before(before):
            return self.read(before=before)
        # Cap the end time, since partition values with five-digit years would not sort as strings.
        end = least(F.max("end"), timestamp_seconds(lit(LAST_SECOND)))
        intervals = (
            intervals_df.filter("start <= end")
            .groupBy(_window_number("start"))
            .agg(
                _window_number(end), self._label_of(F.min("start")), self._label_of(end)
            )
            .collect()
        )
        bounds = {
            (f"{self._period}={lo}", f"{self._period}={hi}") for *_, lo, hi in intervals
        }
        partitions = [
            p for p in self._periods() if any(lo <= p <= hi for lo, hi in bounds)
        ]
        ranges = [(first, last) for first, last, *_ in intervals if first <= last]
        return self._load(
            partitions, before, _window_range_filter(column(self.time), ranges)
        )

    def read_since(
        self, df: DataFrame, time_col: ColumnOrName, *, before: int | None = None
    ) -> DataFrame:
        """Read the rows at or after the earliest ``time_col`` value in ``df``."""
        if not self._has_batches_before(before):
            return self.read(before=before)
        first, micros = df.agg(
            self._label_of(F.min(time_col)), unix_micros(F.min(time_col))
        ).first()
        partitions = [p for p in self._periods() if p >= f"{self._period}={first}"]
        start = timestamp_micros(lit(micros).cast("bigint"))
        return self._load(partitions, before, column(self.time) >= start)

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append rows as the next batch, or under the ID ``batch`` unless it already exists."""
        self._folder.sweep(self.keep_seconds)
        batch_id = self._number(batch)
        partitions = self._write(df, Batch(batch_id, batch_id), self.one_pass)
        if self.streamed and batch_id >= MERGED_AT_ONCE:
            for partition in partitions:
                # Exclude this batch from compaction so a retry can still read the prior state.
                prior_batches = live(self._batches(partition), before=batch_id)
                self._merge_batches(
                    partition,
                    select_batches_to_compact(prior_batches, 1 if self.hourly else 2),
                )

    def append_missing(
        self,
        df: DataFrame,
        key_cols: Sequence[ColumnOrName] | None = None,
        batch: int | None = None,
    ) -> None:
        """Append only the rows that are not already stored, making the load idempotent.

        Rows are matched on ``key_cols``. If omitted, whole rows are compared as in ``EXCEPT ALL``:
        only the copies of a row beyond those already stored are appended.
        """
        df = df.select(*self.columns)
        if self._has_batches_before(batch):
            stored_df = self.read_beside(df, before=batch)
            if key_cols is None:
                df = subtract_rows(df, stored_df)
            else:
                join_key = struct(*key_cols)
                stored_keys_df = stored_df.select(
                    join_key.alias("_identity")
                ).distinct()
                df = df.withColumn("_identity", join_key).join(
                    stored_keys_df, "_identity", "anti"
                )
        self.append(df, batch)

    def merge(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Upsert rows on ``key_cols``, which must include the time column.

        Intended for tables without a ``key``. Only partitions that change are rewritten.
        """
        df = df.select(*self.columns)
        if not self.has_batches():
            self.append(df)
            return
        changed_df = materialize(subtract_rows(df, self.read_beside(df)))
        labels = changed_df.select(self._label_of(self.time)).distinct().collect()
        stored_df = self._load(
            [f"{self._period}={label}" for (label,) in labels], None, lit(True)
        )
        unchanged_df = stored_df.join(changed_df, list(key_cols), "anti")
        self.replace(
            df.join(changed_df, list(key_cols), "semi").unionByName(unchanged_df)
        )

    def replace(self, df: DataFrame, batch: int | None = None) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned."""
        self._folder.sweep(self.keep_seconds)
        snapshots = live(self._batches("")) if self.time is None else []
        replacement = Batch(self._number(batch), 0, full=True)
        self._write(df, replacement)
        self._retire("", [old for old in snapshots if old.last < replacement.last])

    def seed(self, df: DataFrame) -> None:
        """Run the initial load of a new table. This is a no-op once it has succeeded."""
        if not self.is_seeded():
            if "revision" in self.columns:
                self._folder.make(_REVISED_MARKER)
            self._write(df, Batch(0, 0))
            self._folder.make(_SEEDED_MARKER)

    def compact(self, day: date) -> None:
        """Compact a day's batches into one per partition, dropping superseded rows.

        The result reuses the latest batch ID, so a stream can continue writing afterwards.
        """
        for partition in self._periods(f"{self._period}={day.isoformat()}"):
            self._merge_batches(partition, live(self._batches(partition)))

    def live_batches(self) -> dict[str, list[Batch]]:
        """Map each partition to the batches that hold its current rows."""
        return {
            partition: live(self._batches(partition)) for partition in self._periods()
        }

    def superseded(self) -> list[str]:
        """List superseded batch folders, which can be deleted once all streams are past them."""
        return sorted(
            f"{self.path}/{batch.folder(partition)}"
            for partition, live_batches in self.live_batches().items()
            for batch in {*self._batches(partition)} - {*live_batches}
        )

    def _has_batches_before(self, batch: int | None) -> bool:
        return batch != 0 and bool(
            self._batches("") if self.time is None else self._periods()
        )

    def _label_of(self, time_col: ColumnOrName) -> Column:
        label = utc_day(time_col).cast("string")
        if self.hourly:
            hour = floor(pmod(unix_seconds(time_col), lit(DAY)) / HOUR)
            label = concat(label, lit("T"), lpad(hour.cast("string"), 2, "0"))
        return coalesce(label, lit("undated"))

    def _folder_of(self, timestamp: datetime) -> str:
        timestamp = to_utc(timestamp)
        hour_suffix = f"T{timestamp.hour:02d}" if self.hourly else ""
        return f"{self._period}={timestamp.date().isoformat()}{hour_suffix}"

    def _periods(self, prefix: str = "") -> list[str]:
        if self.time is None:
            return [""]
        return self._folder.children(prefix=prefix or f"{self._period}=")

    def _batches(self, partition: str) -> list[Batch]:
        return [
            Batch.named(name) for name in self._folder.children(partition, "batch=")
        ]

    def _number(self, batch: int | None) -> int:
        if batch is not None:
            return batch
        if self.is_revised():
            raise ValueError(
                f"{self.path} belongs to a stream, which numbers its batches itself"
            )
        return 1 + max(
            (b.last for p in self._periods() for b in self._batches(p)), default=0
        )

    def _load(
        self, partitions: list[str], before: int | None, predicate: Column
    ) -> DataFrame:
        return self._scan(
            [(p, b) for p in partitions for b in live(self._batches(p), before)],
            predicate,
        )

    def _scan(self, batches: list[tuple[str, Batch]], predicate: Column) -> DataFrame:
        if not batches:
            return self.empty()
        partition_ddl = "" if self.time is None else f"{self._period} string, "
        df = self.spark.read.load(
            [f"{self.path}/{batch.folder(p)}" for p, batch in batches],
            self.file_format,
            f"{self.schema}, {partition_ddl}batch string",
            basePath=self.path,
            **FORMAT_OPTIONS[self.file_format],
        ).filter(predicate)
        batch_ids = {
            n for _, b in batches for n in (b.last, b.first if b.merges else b.last)
        }
        if self.key and len(batch_ids) > 1:
            is_replaceable = (
                isnotnull("revision") if "revision" in self.columns else lit(True)
            )
            newest_first = [desc(name) for name in (*self.precedence, "batch")]
            latest_df = top_k_per_key(df.filter(is_replaceable), self.key, newest_first)
            df = df.filter(~is_replaceable).unionByName(latest_df.drop("position"))
        return df.select(*self.columns)

    def _merge_batches(self, partition: str, batches: list[Batch]) -> None:
        if len(batches) > 1:
            df = self._scan([(partition, batch) for batch in batches], lit(True))
            self._write(df, Batch.merging(batches))
            self._retire(partition, [] if self.followed else batches)

    def _retire(self, partition: str, batches: list[Batch]) -> None:
        for batch in batches:
            self._folder.retire(batch.folder(partition))

    def _neighbours(self) -> list[ColumnOrName]:
        """Return salt keys for skewed partitions: entity and minute, co-located for compression."""
        dtypes = {field.name: field.dataType.simpleString() for field in self._fields}
        entity_cols = [name for name in self.order if dtypes[name] != "timestamp"]
        return [*entity_cols, floor(unix_seconds(self.time) / MINUTE)]

    def _write(self, df: DataFrame, batch: Batch, one_pass: bool = False) -> list[str]:
        """Write one batch to each partition present in ``df``, and return those partitions."""
        df = df.select(*self.columns).withColumn("batch", lit(batch.label))
        partition_cols = ["batch"]
        if self.time is None:
            df = df.hint("rebalance")
        else:
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            df = df.withColumn(self._period, self._label_of(self.time))
            if one_pass:
                df = df.hint("rebalance", self._period)
            else:
                df = rebalance_with_salt(df, self._period, self._neighbours())
            partition_cols.insert(0, self._period)
        writer = df.sortWithinPartitions(
            *partition_cols, *self.order
        ).write.partitionBy(*partition_cols)
        with self._folder.staging() as staging_dir:
            writer.options(**FORMAT_OPTIONS[self.file_format]).save(
                f"{self.path}/{staging_dir}", self.file_format
            )
            return self._publish(staging_dir, batch)

    def _publish(self, staging_dir: str, batch: Batch) -> list[str]:
        if self.time is None:
            if batch.full:  # An empty snapshot must still replace the existing rows.
                self._folder.make(batch.folder(staging_dir))
            partitions = [""] if self._folder.exists(batch.folder(staging_dir)) else []
        else:
            partitions = self._folder.children(staging_dir, f"{self._period}=")
        for partition in partitions:
            name = batch.folder(partition)
            if batch.full and partition and not self._folder.exists(partition):
                # Nothing to replace, so publish it as a plain append that streams can consume.
                name = Batch(batch.last, batch.last).folder(partition)
                self._folder.rename(
                    f"{staging_dir}/{batch.folder(partition)}", f"{staging_dir}/{name}"
                )
            self._folder.publish(staging_dir, name)
        return partitions
