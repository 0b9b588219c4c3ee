"""Look up IP addresses in ranges that may be nested or overlapping.

Overlaps are resolved once by splitting the range table into disjoint segments. Each request then
matches at most one segment, so the log needs a single join and no deduplication afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lead,
    lit,
    pmod,
    sequence,
    struct,
)

from crowdsift.functions.network import ipv4_number
from crowdsift.operators.skew import BROADCAST_BYTES, broadcast_if_small

# Segments never cross a block boundary, which gives the range join an equi-join key to hash on.
_BLOCK_SIZE = 1 << 16
_PREFIX_SIZES = [1 << bits for bits in range(33)]


def _align_address(address: Column, size: Column | int) -> Column:
    return address - pmod(address, lit(size))


def _explode_prefix_sizes() -> Column:
    return explode(lit(_PREFIX_SIZES)).alias("size")


def _ranges_to_prefixes(ranges: DataFrame) -> DataFrame:
    """Cover each range with CIDR prefixes, using the first and last of each size that fit in it."""
    size = col("size")
    first = _align_address(col("low") + size - 1, size)
    last = _align_address(col("high") + 1, size) - size
    return (
        ranges.select("*", _explode_prefix_sizes())
        .filter(first <= last)
        .select("owner", "size", explode(array(first, last)).alias("prefix"))
        .groupBy("size", "prefix")
        .agg(F.min("owner").alias("owner"))
    )


def resolve_overlapping_ranges(ip_asn: DataFrame) -> DataFrame:
    """Split ranges into disjoint ``low`` to ``high`` segments, with the best match as ``owner``.

    The narrowest range takes precedence. Ties are broken by lowest start, then lowest ASN metadata.
    """
    low, high = col("low"), col("high")
    asn_cols = ("asn", "as_org", "country", "is_hosting_provider")
    ranges = (
        ip_asn.withColumns(
            {"low": ipv4_number("ip_start"), "high": ipv4_number("ip_end")}
        )
        .filter(low <= high)
        .select(
            low,
            high,
            struct((high - low).alias("width"), low, *asn_cols).alias("owner"),
        )
    )
    block_starts = sequence(
        _align_address(low, _BLOCK_SIZE), high, lit(_BLOCK_SIZE).cast("bigint")
    )
    boundaries = ranges.select(
        explode(concat(array(low, high + 1), block_starts)).alias("low")
    )
    next_boundary = lead("low").over(Window.partitionBy("block").orderBy("low"))
    return (
        boundaries.distinct()
        .select(low, _explode_prefix_sizes())
        .withColumn("prefix", _align_address(low, col("size")))
        .join(_ranges_to_prefixes(ranges), ["size", "prefix"], "left")
        .groupBy("low")
        .agg(F.min("owner").alias("owner"))
        .withColumn("block", _align_address(low, _BLOCK_SIZE))
        .withColumn("high", coalesce(next_boundary, col("block") + _BLOCK_SIZE) - 1)
        .filter(col("owner").isNotNull())
    )


def with_asn_info(
    requests: DataFrame, ip_asn: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Add ``range_asn``, ``as_org``, ``range_country`` and ``is_hosting_provider`` to each request.

    They are null if ``client_ip`` is not a valid IPv4 address or matches no range. The log is
    shuffled only if the segment table exceeds ``broadcast_bytes``.
    """
    segments = resolve_overlapping_ranges(ip_asn).select(struct("*").alias("_segment"))
    address = col("_address")
    segment = col("_segment")
    join_condition = (
        _align_address(address, _BLOCK_SIZE) == segment["block"]
    ) & address.between(segment["low"], segment["high"])
    matched_range = segment["owner"]
    return (
        requests.withColumn("_address", ipv4_number("client_ip"))
        .join(broadcast_if_small(segments, broadcast_bytes), join_condition, "left")
        .select(
            *requests.columns,
            matched_range["asn"].alias("range_asn"),
            matched_range["as_org"].alias("as_org"),
            matched_range["country"].alias("range_country"),
            matched_range["is_hosting_provider"].alias("is_hosting_provider"),
        )
    )
