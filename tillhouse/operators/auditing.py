"""Collect data quality metrics for a table while it is being written."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql.functions import count, count_if, isnull

from tillhouse.functions.rules import any_of, is_out_of_range
from tillhouse.operators.constraints import (
    collect_null_counts,
    collect_range_violations,
)
from tillhouse.operators.joins import alias_columns
from tillhouse.sources.schema import Table


@dataclass(frozen=True)
class AuditResult:
    """Counts of all rows and of rows with a null required column, an out-of-range value or either.

    ``nulls`` and ``ranges`` match the output of ``null_counts`` and ``range_violations``.
    """

    row_count: int
    null_rows: int
    range_rows: int
    faulty_rows: int
    nulls: list[Row]
    ranges: list[Row]

    def passes(self, max_faulty_percent: float) -> bool:
        """Return whether the percentage of faulty rows is within the threshold.

        The comparison is exact, so a rate equal to the threshold passes, as does an empty table.
        """
        return (
            100 * self.faulty_rows <= Fraction(str(max_faulty_percent)) * self.row_count
        )


def write_with_audit(
    table: Table, df: DataFrame, write: Callable[[DataFrame], object]
) -> AuditResult:
    """Pass the rows unchanged to ``write`` and collect audit metrics in the same pass.

    ``write`` must not shuffle: Spark only avoids double-counting retried tasks in a job's final
    stage.
    """
    has_null = any_of(isnull(field.name) for field in table.required_fields)
    out_of_range = any_of(map(is_out_of_range, table.ranged_fields))
    metrics = {
        "row_count": count("*"),
        "null_rows": count_if(has_null),
        "range_rows": count_if(out_of_range),
        "faulty_rows": count_if(has_null | out_of_range),
        "nulls": collect_null_counts(table),
        "ranges": collect_range_violations(table),
    }
    observation = Observation()
    write(df.observe(observation, *alias_columns(metrics)))
    return AuditResult(**observation.get)
