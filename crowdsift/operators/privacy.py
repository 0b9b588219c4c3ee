"""Find rows covered by deletion requests and write sanitised copies verified against the source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_if,
    explode,
    expr,
    lit,
    sha2,
    split,
    struct,
    to_json,
    when,
    xxhash64,
)

from crowdsift.functions.text import masked, is_non_empty
from crowdsift.operators.skew import BROADCAST_BYTES, broadcast_if_small
from crowdsift.sources.store import FORMAT_OPTIONS, Table

_VIEWER_COLUMNS = ("viewer_id", "user_id")
_RAW_TEXT_COLUMNS = ("payload", "body")


class DeletionList:
    """Viewers who requested erasure, and the sessions linked to them by player events."""

    def __init__(
        self,
        viewers: DataFrame,
        events: DataFrame,
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> None:
        self._broadcast_bytes = broadcast_bytes
        self._viewers = self._ids(viewers, "viewer_id")
        viewer_sessions = events.select("viewer_id", "session_id").distinct()
        matched = viewer_sessions.join(
            self._viewers, col("viewer_id") == col("_id"), "semi"
        )
        self._sessions = self._ids(matched, "session_id")

    def _ids(self, df: DataFrame, name: str) -> DataFrame:
        ids = df.filter(is_non_empty(name)).select(col(name).alias("_id"))
        return broadcast_if_small(ids.distinct(), self._broadcast_bytes)

    def _texts_naming_a_session(self, df: DataFrame, name: str) -> DataFrame:
        """Return hashes of raw texts containing a listed session id in quotes, even if not JSON."""
        tokenised = df.select(
            sha2(name, 256).alias("digest"), split(name, '"').alias("pieces")
        )
        tokens = tokenised.select(
            "digest", explode(array_distinct("pieces")).alias("_id")
        )
        return self._ids(tokens.join(self._sessions, "_id", "semi"), "digest")

    def mark(self, df: DataFrame) -> DataFrame:
        """Add a ``listed`` flag for rows whose ids or raw text match a listed viewer or session."""
        marked = df.withColumn("listed", lit(False))
        for name in df.columns:
            if name in _RAW_TEXT_COLUMNS:
                join_key = sha2(name, 256)
                ids = self._texts_naming_a_session(df, name)
            elif name == "session_id" or name in _VIEWER_COLUMNS:
                join_key = col(name)
                ids = self._sessions if name == "session_id" else self._viewers
            else:
                continue
            joined = marked.join(ids, join_key == col("_id"), "left")
            marked = joined.withColumn(
                "listed", expr("listed OR _id IS NOT NULL")
            ).drop("_id")
        return marked

    def erase(self, df: DataFrame, target: Table, *, mask: bool) -> DataFrame:
        """Write ``df`` to ``target``, removing the listed rows or masking their session ids.

        Raises if the written data fails checksum verification. Returns ``rows_before``,
        ``rows_removed``, ``rows_masked`` and ``rows_after``.
        """
        marked, is_listed = self.mark(df), col("listed")
        if mask:
            session_id = when(is_listed, masked("session_id")).otherwise(
                col("session_id")
            )
            masked_cols = {"session_id": session_id}
            if (
                "revision" in df.columns
            ):  # Stops masked decisions being treated as duplicates.
                masked_cols["revision"] = when(~is_listed, col("revision"))
            marked = marked.withColumns(masked_cols)
        total_count, affected_count = write_verified_copy(
            marked, target, is_listed, remove=not mask
        )
        removed_count = 0 if mask else affected_count
        return build_counts_row(
            target,
            rows_before=total_count,
            rows_removed=removed_count,
            rows_masked=affected_count - removed_count,
            rows_after=total_count - removed_count,
        )


def build_counts_row(table: Table, **counts: int) -> DataFrame:
    """Return a single-row DataFrame with one column per count."""
    columns = [lit(count).cast("bigint").alias(name) for name, count in counts.items()]
    return table.spark.range(1, numPartitions=1).select(*columns)


def _checksum(columns: Sequence[str], condition: Column) -> Column:
    """Aggregate matching rows into an order-independent checksum: row count and sum of hashes."""
    row_hash = xxhash64(to_json(struct(*columns), FORMAT_OPTIONS["json"]))
    return struct(
        count_if(condition), F.sum(when(condition, row_hash.cast("decimal(28,0)")))
    )


def write_verified_copy(
    df: DataFrame, target: Table, is_affected: Column, *, remove: bool = True
) -> tuple[int, int]:
    """Seed ``target``, dropping affected rows if ``remove``; return total and affected row counts.

    A rerun writes nothing. It raises if the existing output no longer matches the expected
    checksum, so a stale copy is never mistaken for a sanitised one.
    """
    should_keep = ~is_affected if remove else lit(True)
    target.seed(df.filter(should_keep))
    stats = df.agg(
        F.count("*"), count_if(is_affected), _checksum(target.columns, should_keep)
    )
    total_count, affected_count, expected = stats.first()
    (actual,) = target.read().agg(_checksum(target.columns, lit(True))).first()
    if actual != expected:
        raise RuntimeError(
            f"{target.path} still holds a copy of {actual[0]} rows that differ from the {expected[0]} now "
            "due, as the source or the request has changed; give a new output folder"
        )
    return total_count, affected_count
