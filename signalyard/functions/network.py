"""Conversion of IPv4 addresses to integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_IPV4_ADDRESS = 2**32 - 1

_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_IPV4_PATTERN = rf"\A{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def ipv4_to_long(address: Column) -> Column:
    """Convert a dotted-quad IPv4 address to a bigint, or null if it is malformed."""
    octets = [
        F.substring_index(F.substring_index(address, ".", position), ".", -1).cast(
            "bigint"
        )
        for position in (1, 2, 3, 4)
    ]
    numeric_address = ((octets[0] * 256 + octets[1]) * 256 + octets[2]) * 256 + octets[
        3
    ]
    return F.when(address.rlike(_IPV4_PATTERN), numeric_address)
