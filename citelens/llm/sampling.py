"""Choosing a share of all rows by a hash of their key."""

from __future__ import annotations


def hash_bound(wanted: int, rows: int) -> int:
    """The largest 64-bit hash of a key in a sample of about ``wanted`` out of
    ``rows`` rows, and of all rows if there are no more. Exact for any share,
    however small."""
    return min(2**64 - 1, 2**64 * wanted // max(1, rows)) - 2**63
