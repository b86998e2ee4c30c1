"""Change data capture (CDC) for the fact table: row-level inserts (I), updates (U), deletes (D)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    struct,
    when,
)

from tillhouse.functions.money import net_amount
from tillhouse.functions.rules import first_violated_rule
from tillhouse.operators.constraints import select_parent_keys
from tillhouse.operators.joins import flag_existing_keys, look_up, union_all
from tillhouse.operators.ordering import with_running_totals
from tillhouse.sources.readers import TableReader
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import AMOUNT, FACT_SALES

SALE_VALUE_COLUMNS = tuple(
    name for name in FACT_SALES.columns if name not in ("sale_id", "line_amount")
)


def change_order() -> Column:
    """Return the sort key for a sale's changes: the timestamp, with the id as tiebreaker."""
    return struct("changed_at", "change_id")


def is_valid_change() -> Column:
    """Return whether a change has a non-null ``sale_id`` and a known ``change_kind``."""
    return isnotnull("sale_id") & col("change_kind").isin("I", "U", "D")


def _line_amount() -> Column:
    return net_amount().try_cast(AMOUNT).alias("line_amount")


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each sale, from a batch or streaming DataFrame.

    Changes with an unknown kind or a null ``sale_id`` are ignored. A delete is kept as a tombstone
    with ``deleted`` set and null values. Partial aggregation reduces a frequently changed sale to
    one row per task before the shuffle.
    """
    valid_changes = changes.where(is_valid_change())
    is_deleted = col("change_kind") == "D"
    values = (when(~is_deleted, col(name)).alias(name) for name in SALE_VALUE_COLUMNS)
    version = struct("changed_at", "change_id", is_deleted.alias("deleted"), *values)
    latest = valid_changes.groupBy("sale_id").agg(
        max_by(version, change_order()).alias("winner")
    )
    return latest.select("sale_id", "winner.*")


def changes_to_facts(latest: DataFrame) -> DataFrame:
    """Convert the latest changes to fact rows, dropping deletes. Overflowing amounts are null."""
    return latest.where(~col("deleted")).select(
        "sale_id", *SALE_VALUE_COLUMNS, _line_amount()
    )


def apply_latest_changes(facts: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert or delete each changed sale, replacing all existing rows with its ``sale_id``."""
    return look_up(facts, latest.select("sale_id"), "left_anti").unionByName(
        changes_to_facts(latest)
    )


def validate_latest_changes(latest: DataFrame, reader: TableReader) -> DataFrame:
    """Add the ``reason`` a load would reject each change, or null for valid rows and deletes."""
    df = latest.select("*", _line_amount())
    flag_cols = []
    for field in FACT_SALES.foreign_keys:
        flag_cols.append(f"known_{field.name}")
        df = flag_existing_keys(
            df, select_parent_keys(field, reader(field.parent)), flag_cols[-1]
        )
    reason = coalesce(
        first_violated_rule(FACT_SALES), when(~least(*flag_cols), "foreign_key")
    )
    return df.select(*latest.columns, when(~col("deleted"), reason).alias("reason"))


def build_sale_versions(facts: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: every fact row, insert and update with its validity interval.

    A version is valid until the sale's next change. Changes are numbered and self-joined to their
    successors, because a window would sort all changes to a hot key in a single task.
    """
    deduplicated = changes.where(is_valid_change()).distinct()
    numbered = with_running_totals(
        deduplicated, ["sale_id"], [change_order()], {"version_no": lit(1)}
    )
    numbered = materialize(numbered)
    valid_from = col("changed_at").alias("valid_from")
    upserts = numbered.where(col("change_kind") != "D").select(
        "*", valid_from, _line_amount()
    )
    version_ends = numbered.select(
        "sale_id",
        (col("version_no") - 1).alias("version_no"),
        col("changed_at").alias("valid_to"),
        col("change_kind").alias("ended_by"),
    )
    versions = union_all(
        [
            look_up(facts, version_ends.where(col("version_no") == 0), "left"),
            upserts.join(version_ends, ["sale_id", "version_no"], "left"),
        ]
    )
    validity_cols = ("change_id", "valid_from", "valid_to", "ended_by")
    return versions.select("sale_id", *validity_cols, *FACT_SALES.columns[1:])


def get_facts_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the facts valid at the timezone-naive ``as_of`` from ``build_sale_versions`` output."""
    timestamp = lit(as_of.isoformat()).cast("timestamp_ntz")
    has_started = isnull("valid_from") | (col("valid_from") <= timestamp)
    not_expired = isnull("valid_to") | (col("valid_to") > timestamp)
    return versions.where(has_started & not_expired).select(*FACT_SALES.columns)
