"""Incrementally refresh a summary from change records without re-aggregating unchanged sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from tillhouse.functions.money import total
from tillhouse.jobs import job
from tillhouse.operators.changes import change_order, changes_to_facts, latest_changes
from tillhouse.operators.dimensional import Star
from tillhouse.operators.joins import estimate_size_bytes, look_up, union_all
from tillhouse.plans.summaries.definitions import YEAR_CATEGORY, Summary
from tillhouse.sources import files
from tillhouse.sources.batches import UpsertTable
from tillhouse.sources.readers import locate_table, read_table
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import SALE_CHANGES, STAR_TABLES
from tillhouse.sources.warehouse import Warehouse


def _signed_measures(sign: Column) -> dict[str, Column]:
    """Return aggregates that add or retract each row according to ``sign``.

    The non-null counts distinguish a sum whose values have all been retracted from a sum of zero.
    """
    amount = col("line_amount")
    quantity = col("quantity_sold").cast("bigint")
    return {
        "total_amount": total(when(sign > 0, amount).otherwise(-amount)),
        "cnt_rows": F.sum(sign),
        "sum_qty": F.sum(quantity * sign),
        "amount_values": F.sum(when(amount.isNotNull(), sign)),
        "qty_values": F.sum(when(quantity.isNotNull(), sign)),
    }


class IncrementalSummary:
    """An incrementally maintained summary of the star schema in ``folder``.

    The latest change for each corrected sale is stored alongside the totals. It records the sale's
    current contribution and allows duplicate and outdated changes to be skipped. The totals are
    committed last, so an interrupted update has no effect. The state is rebuilt if the version or
    size of any source table has changed since the totals were initialized.
    """

    def __init__(
        self, warehouse: Warehouse, folder: str, summary: Summary = YEAR_CATEGORY
    ) -> None:
        spark, folder = warehouse.spark, files.qualify_path(
            warehouse.spark, str(folder)
        )
        star = Star.read(spark, folder)
        source_fingerprints = [
            f"{locate_table(spark, folder, table).pattern}: {estimate_size_bytes(star.table(table))}"
            for table in STAR_TABLES
        ]
        self._star, self._keys = star, summary.keys
        self._folder = warehouse.state_from(
            summary.incremental_state.name, source_fingerprints
        )
        initial_totals = star.totals(self._keys, _signed_measures(lit(1)))
        self._totals = self._table("totals", initial_totals, self._keys)
        if self._totals.next_batch() == 0:
            self._totals.upsert(initial_totals, 0)

    def read(self) -> DataFrame:
        """Return the current summary, equivalent to a full refresh over the corrected facts."""
        non_empty_groups = self._totals.read().where(col("cnt_rows") > 0)
        return non_empty_groups.select(
            *self._keys,
            when(col("amount_values") > 0, col("total_amount")).alias("total_amount"),
            "cnt_rows",
            when(col("qty_values") > 0, col("sum_qty")).alias("sum_qty"),
        )

    def apply(self, changes: DataFrame) -> None:
        """Retract the previous values of the changed sales and add their new values."""
        deduplicated_changes = latest_changes(changes)
        changes_table = self._table("changes", deduplicated_changes, ["sale_id"])
        batch_no = self._totals.next_batch()
        applied_changes = changes_table.read(before=batch_no)
        applied_versions = applied_changes.select(
            "sale_id", change_order().alias("applied_version")
        )
        is_first_change = isnull("applied_version")
        new_changes = look_up(deduplicated_changes, applied_versions, "left")
        new_changes = materialize(
            new_changes.where(
                is_first_change | (change_order() > col("applied_version"))
            )
        )

        original_facts = look_up(
            self._star.facts,
            new_changes.where(is_first_change).select("sale_id"),
            "left_semi",
        )
        superseded_facts = changes_to_facts(
            look_up(applied_changes, new_changes.select("sale_id"), "left_semi")
        )
        signed_facts = union_all(
            df.withColumn("sign", lit(sign))
            for df, sign in (
                (original_facts, -1),
                (superseded_facts, -1),
                (changes_to_facts(new_changes), 1),
            )
        )
        changes_table.upsert(new_changes.drop("applied_version"), batch_no)
        deltas = self._star.over(signed_facts).totals(
            self._keys, _signed_measures(col("sign"))
        )
        self._totals.add(deltas, batch_no)

    def _table(self, name: str, like: DataFrame, keys: Sequence[str]) -> UpsertTable:
        return UpsertTable(
            like.sparkSession, f"{self._folder}/{name}", like.schema, keys
        )


@job
def summary_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the year and category summary from the sale change records.

    The first run initializes the summary from the uncorrected facts. Later runs on the same
    ``output_dir`` apply only new changes, or rebuild the state if the source tables have changed.
    """
    summary = IncrementalSummary(Warehouse(spark, output_dir), data_dir)
    summary.apply(read_table(spark, data_dir, SALE_CHANGES))
    return summary.read()
