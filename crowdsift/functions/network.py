"""Client features derived from a request's IP address, ASN and connection fingerprint."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, length, lit, sha2, substring_index, when

from crowdsift.functions.text import ColumnOrName, column, empty_if_null, is_non_empty

# Autonomous system numbers (ASNs) of major cloud and hosting providers.
HOSTING_ASNS = (8075, 13335, 14061, 15169, 16509)

_OCTET_PATTERN = "(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_IPV4_PATTERN = rf"\A{_OCTET_PATTERN}(\.{_OCTET_PATTERN}){{3}}\z"
_MIN_BROWSER_JA4_LENGTH = 20


def ipv4_number(address: ColumnOrName) -> Column:
    """Convert a dotted IPv4 address to its 32-bit numeric value; null if invalid."""
    ip_number = lit(0)
    for position in range(1, 5):
        octet = substring_index(substring_index(address, ".", position), ".", -1)
        ip_number = ip_number * 256 + octet.try_cast("bigint")
    return when(column(address).rlike(_IPV4_PATTERN), ip_number)


def asn_type(asn: Column) -> Column:
    """Classify an ASN as ``hosting`` or ``residential``, or ``unknown`` if it is null or 0."""
    return (
        when(asn.isin(*HOSTING_ASNS), "hosting")
        .when(asn != 0, "residential")
        .otherwise("unknown")
    )


def ja4_rarity(ja4: Column) -> Column:
    """Score how unusual a JA4 fingerprint is for a browser, from 0 (no evidence) to 0.9."""
    return (
        when(~is_non_empty(ja4), 0.0)
        .when(ja4.rlike("(?i)bot") | (length(ja4) < _MIN_BROWSER_JA4_LENGTH), 0.9)
        .when(ja4.startswith("ja4h_"), 0.3)
        .otherwise(0.6)
    )


def device_fingerprint() -> Column:
    """Build a device key that does not expose the raw IP address or user agent."""
    hashes = [sha2(empty_if_null(name), 256) for name in ("client_ip", "user_agent")]
    return concat_ws(":", *hashes, empty_if_null("ja4"))
