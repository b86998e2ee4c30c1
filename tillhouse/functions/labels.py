"""Display labels and audit columns for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_timestamp,
    date_format,
    lit,
    lpad,
    session_user,
)

from tillhouse.functions.money import or_zero

UNKNOWN = "UNKNOWN"


def region_label(region_id: Column | str) -> Column:
    """Format a region ID as a label: 5 becomes ``REG-005`` and null becomes ``REG-000``.

    IDs are truncated to three characters, so labels can collide. Group by ID before labeling.
    """
    return concat(lit("REG-"), lpad(or_zero(region_id).cast("string"), 3, "0"))


def audit_columns() -> dict[str, Column]:
    """Return columns for a report's generation timestamp (second precision) and user."""
    return {
        "generated_at": date_format(current_timestamp(), "yyyy-MM-dd HH:mm:ss"),
        "generated_by": session_user(),
    }
