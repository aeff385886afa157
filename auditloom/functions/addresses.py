"""Convert IPv4 and IPv6 addresses to bit strings, so CIDR matching is a string prefix match."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    conv,
    length,
    lit,
    lpad,
    regexp_extract_all,
    repeat,
    split,
    substring_index,
    transform,
    when,
)

_OCTET = r"(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"{_OCTET}(\.{_OCTET}){{3}}"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_IPV6_SUFFIX = rf"({_HEXTET}:){{0,7}}({_HEXTET}|{_IPV4})"
_COMPRESSED_IPV6 = rf"({_HEXTET}(:{_HEXTET}){{0,6}})?::({_IPV6_SUFFIX})?"

# A sequence of digits and dots with exactly four groups, ignoring trailing dots.
_IPV4_CANDIDATE = r"(?<![\d.])(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}+)\.*+(?!\d)"


def address_to_bits(address: Column) -> Column:
    """Convert an IP address to a string of 32 or 128 bits; null if it is not a valid address."""
    head = _hextets_to_bits(substring_index(address, "::", 1))
    tail = _hextets_to_bits(substring_index(address, "::", -1))
    pad_length = 128 - length(head) - length(tail)
    expanded = when(pad_length > 0, concat(head, repeat(lit("0"), pad_length), tail))
    return (
        when(address.rlike(rf"\A{_IPV4}\z"), _ipv4_to_bits(address))
        .when(address.rlike(rf"\A{_COMPRESSED_IPV6}\z"), expanded)
        .when(address.rlike(rf"\A{_IPV6_SUFFIX}\z") & (length(head) == 128), head)
    )


def extract_ipv4_addresses(text: Column | str) -> Column:
    """Extract all IPv4-like substrings in order, without validating or normalizing them."""
    return regexp_extract_all(text, lit(_IPV4_CANDIDATE), 1)


def _ipv4_to_bits(address: Column) -> Column:
    octets = split(address, r"\.")
    return array_join(
        transform(octets, lambda octet: lpad(conv(octet, 10, 2), 8, "0")), ""
    )


def _hextets_to_bits(hextets: Column) -> Column:
    def group_to_bits(group: Column) -> Column:
        hextet_bits = lpad(conv(group, 16, 2), 16, "0")
        return when(group.contains("."), _ipv4_to_bits(group)).when(
            group != "", hextet_bits
        )

    return array_join(transform(split(hextets, ":"), group_to_bits), "")
