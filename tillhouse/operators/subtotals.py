"""Aggregate a star schema's facts at several grains in a single scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tillhouse.operators.dimensional import Star
from tillhouse.operators.joins import fits_broadcast, look_up, alias_columns
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import FACT_SALES

GRAIN_COLUMN = "subtotal_grain"


class Subtotals(Star):
    """A star schema with pre-aggregated facts. Supports only the precomputed grains and measures."""

    def totals(self, keys: Sequence[str], measures: Mapping[str, Column]) -> DataFrame:
        grain_df = self.facts.where(col(GRAIN_COLUMN) == ",".join(keys))
        # Subtotals have few rows per key, so they can join a large dimension without regrouping.
        joined_star = self.over(reduce(look_up, self._dimensions(keys), grain_df))
        return Star.totals(joined_star, keys, {name: F.sum(name) for name in measures})

    def _dimensions(self, attributes: Sequence[str]) -> list[DataFrame]:
        return super()._dimensions(
            [name for name in attributes if name not in self.facts.columns]
        )


def precompute_subtotals(
    star: Star, grains: Sequence[Sequence[str]], measures: Mapping[str, Column]
) -> Star:
    """Pre-aggregate the facts into ``Subtotals`` for several sets of dimension attributes.

    Every fact must match exactly one row in each dimension, as it does in a star schema loaded
    with its constraints enforced. Broadcastable dimensions are joined during the scan; for a larger
    one, the facts are grouped by its foreign key. If more than one grain needs that, the star is
    returned unchanged, since a single task would have to hold the many groups of each such grain.
    """
    df, required_attributes, key_by_attribute = star.facts, set().union(*grains), {}
    for field in FACT_SALES.foreign_keys:
        if attributes := [
            name for name in field.parent.columns[1:] if name in required_attributes
        ]:
            dimension_df = star.table(field.parent).select(field.name, *attributes)
            if fits_broadcast(dimension_df):
                df = look_up(df, dimension_df)
            else:
                key_by_attribute |= dict.fromkeys(attributes, field.name)
    if sum(any(name in key_by_attribute for name in grain) for grain in grains) > 1:
        return star

    grouping_sets = [
        sorted({key_by_attribute.get(name, name) for name in grain}) for grain in grains
    ]
    columns = sorted(set().union(*grouping_sets))

    def build_grain_label(grain: Sequence[str], grouping_set: Sequence[str]) -> Column:
        grouping_id = sum(
            2**bit
            for bit, name in enumerate(reversed(columns))
            if name not in grouping_set
        )
        return when(F.grouping_id() == grouping_id, ",".join(grain))

    grain_label = coalesce(*map(build_grain_label, grains, grouping_sets)).alias(
        GRAIN_COLUMN
    )
    subtotals_df = df.groupingSets(grouping_sets, *columns).agg(
        grain_label, *alias_columns(measures)
    )
    return Subtotals(materialize(subtotals_df), star.table)
