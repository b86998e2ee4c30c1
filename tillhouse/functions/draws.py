"""Deterministic, seeded pseudorandom values for each row.

``rand(seed)`` depends on partitioning, so its values differ between clusters. Hashing the
seed, a tag and the row key makes the values reproducible across clusters and runs.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, pmod, substr, xxhash64

CODE_ALPHABET = string.ascii_uppercase + string.digits


@dataclass(frozen=True, eq=False)
class RowRandom:
    """Uniform random generator keyed by ``row``. Different tags give independent values."""

    seed: int
    row: Column

    def whole(self, tag: str, low: int, high: int) -> Column:
        """Return a random integer between ``low`` and ``high``, inclusive."""
        if high < low:
            raise ValueError(f"Cannot draw {tag} from {low} to {high}")
        row_hash = xxhash64(lit(f"{self.seed}:{tag}"), self.row)
        return pmod(row_hash, lit(high - low + 1)) + low

    def hundredths(self, tag: str, low: str, high: str) -> Column:
        """Return a random decimal with scale 2 between ``low`` and ``high``, inclusive."""
        unscaled = self.whole(tag, int(Decimal(low) * 100), int(Decimal(high) * 100))
        return unscaled * lit(Decimal("0.01"))

    def code(self, tag: str, length: int) -> Column:
        """Return a random string of uppercase letters and digits."""
        positions = (
            self.whole(f"{tag}:{i}", 1, len(CODE_ALPHABET)) for i in range(length)
        )
        return concat(*(substr(lit(CODE_ALPHABET), pos, lit(1)) for pos in positions))
