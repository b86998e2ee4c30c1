"""Parquet Bloom filters, for keys whose cardinality is too high to partition or sort by."""

from __future__ import annotations

from collections.abc import Iterable

ROWS_PER_GROUP = 200_000
# Enough for a 1% false positive rate even if every key in a row group is distinct.
MAX_FILTER_BYTES = 256 * 1024


def bloom_filter_options(columns: Iterable[str]) -> dict[str, object]:
    """Return writer options that add an adaptively sized Bloom filter per column and row group.

    Readers can then skip row groups that cannot match an ``=`` or ``IN`` predicate.
    """
    options = {
        "parquet.block.row.count.limit": ROWS_PER_GROUP,
        "parquet.bloom.filter.max.bytes": MAX_FILTER_BYTES,
        "parquet.bloom.filter.adaptive.enabled": True,
    }
    for column in columns:
        options[f"parquet.bloom.filter.enabled#{column}"] = True
        options[f"parquet.bloom.filter.candidates.number#{column}"] = 8
        # Parquet omits the Bloom filter for dictionary-encoded columns, and cannot prune on an OR
        # of two columns if one has only a dictionary and the other only a Bloom filter.
        options[f"parquet.enable.dictionary#{column}"] = False
    return options
