"""Normalisation and validation of coin addresses.

Base58 addresses (starting ``1`` or ``3``) are case-sensitive; bech32
addresses (``bc1q``, ``bc1p``) are case-insensitive and are lower-cased.
Checksums are not verified.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Base58 alphabet: digits and letters without 0, O, I and l.
BASE58_ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
# The bech32 data alphabet, used after the "bc1" prefix.
BECH32_ALPHABET = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalise_address(address: Column | str) -> Column:
    """Strip surrounding white space; lower-case the whole text if it starts with ``bc1`` in any case."""
    stripped = F.regexp_replace(_col(address), r"^\s+|\s+$", "")
    return F.when(F.lower(F.substring(stripped, 1, 3)) == "bc1", F.lower(stripped)).otherwise(stripped)


def address_problem(normalised: Column | str) -> Column:
    """The first reason a normalised address cannot be one, NULL when it can."""
    a = _col(normalised)
    n = F.length(a)
    base58 = a.startswith("1") | a.startswith("3")
    bech_q = a.startswith("bc1q")
    bech_p = a.startswith("bc1p")
    length_ok = (
        F.when(base58, (n >= 26) & (n <= 35))
        .when(bech_q, (n == 42) | (n == 62))
        .when(bech_p, n == 62)
    )
    chars_ok = F.when(base58, a.rlike(f"^[{BASE58_ALPHABET}]+$")).otherwise(
        F.substring(a, 4, 1_000_000).rlike(f"^[{BECH32_ALPHABET}]*$")
    )
    return (
        F.when(a.isNull() | ~(base58 | bech_q | bech_p), F.lit("bad_prefix"))
        .when(~length_ok, F.lit("bad_length"))
        .when(~chars_ok, F.lit("bad_chars"))
    )
