"""Row hashes that reduce shuffle size by replacing a wide row with a 16-byte digest."""

from __future__ import annotations

from collections.abc import Iterable

from twinledger.functions.numbers import to_wide_decimal


def row_digest(values: Iterable[str]) -> str:
    """Compute a 128-bit digest of the values, as a struct of two independently seeded hashes.

    Spark's hash functions skip nulls, so each value is prefixed with a null flag; otherwise a value shifted
    into an adjacent null column would go undetected. The digest detects accidental changes, not tampering.
    """
    hash_args = "".join(f", isnull({value}), {value}" for value in values)
    return (
        f"named_struct('high', xxhash64(1{hash_args}), 'low', xxhash64(2{hash_args}))"
    )


def fingerprint(digest: str) -> str:
    """Aggregate row digests into an order-independent checksum that is sensitive to duplicate rows."""
    sums = ", ".join(
        f"sum({to_wide_decimal(f'{digest}.{field}')})" for field in ("high", "low")
    )
    return f"sha2(concat_ws(':', count(*), {sums}), 256)"
