"""Batch folder naming, and resolution of the batches that hold a table's current rows.

``batch=0000000007`` appends rows. ``batch=0000000007-full`` replaces all batches up to that ID.
``batch=0000000016-merged1-from1`` adds no rows, but compacts batches 1 to 16 into fewer files.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from itertools import takewhile
from typing import NamedTuple

FULL_SUFFIX = "-full"
MERGED_AT_ONCE = 16

_BATCH_NAME_PATTERN = re.compile(
    rf"batch=(\d+)(?:({FULL_SUFFIX})|-merged(\d+)-from(\d+))?"
)


class Batch(NamedTuple):
    """A folder covering batch IDs ``first`` to ``last``, at compaction level ``merges``."""

    last: int
    first: int
    merges: int = 0
    full: bool = False

    @classmethod
    def named(cls, name: str) -> Batch:
        """Parse a batch from its folder name."""
        last, full, merges, first = _BATCH_NAME_PATTERN.fullmatch(name).groups()
        return cls(
            int(last), 0 if full else int(first or last), int(merges or 0), bool(full)
        )

    @classmethod
    def merging(cls, batches: Sequence[Batch]) -> Batch:
        """Return the batch that results from compacting consecutive batches."""
        return cls(
            batches[-1].last,
            batches[0].first,
            max(batch.merges for batch in batches) + 1,
        )

    @property
    def is_plain(self) -> bool:
        """Whether this is a plain append, rather than a full snapshot or a compacted batch."""
        return not (self.full or self.merges)

    @property
    def label(self) -> str:
        """The partition value that follows ``batch=`` in the folder name."""
        merged_suffix = f"-merged{self.merges}-from{self.first}" if self.merges else ""
        return f"{self.last:010d}{FULL_SUFFIX if self.full else merged_suffix}"

    def folder(self, partition: str) -> str:
        """Return the path relative to the table. ``partition`` is empty if it is unpartitioned."""
        return f"{partition}/batch={self.label}".lstrip("/")


def live(batches: Iterable[Batch], before: int | None = None) -> list[Batch]:
    """Return the batches that are not superseded, oldest first, ignoring IDs >= ``before``."""
    live_batches = []
    for batch in sorted(
        batches, key=lambda b: (b.last, b.full, b.merges), reverse=True
    ):
        if before is None or batch.last < before:
            live_batches.append(batch)
            before = batch.first
    return live_batches[::-1]


def select_batches_to_compact(
    live_batches: Sequence[Batch], max_merges: int
) -> list[Batch]:
    """Return the newest run of same-level batches that is long enough to compact, if any."""
    newest_first = live_batches[::-1]
    for level in range(max_merges):
        candidates = list(
            takewhile(lambda b, n=level: b.merges == n and not b.full, newest_first)
        )
        if len(candidates) >= MERGED_AT_ONCE:
            return candidates[::-1]
        newest_first = newest_first[len(candidates) :]
    return []
