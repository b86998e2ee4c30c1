"""Filter fact rows by a combination of predicates on the star schema's tables.

A selection is plain data. ``{table: condition}`` applies a SQL condition to a fact row or to the
dimension row it references. ``{"all": [...]}`` and ``{"any": [...]}`` combine selections::

    {"any": [{"dim_product": "brand_name = 'Acme'"}, {"fact_sales": "store_id IN (1, 2)"}]}
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from tillhouse.operators.dimensional import Star
from tillhouse.operators.hot_keys import join_dimension
from tillhouse.sources.tables import FACT_SALES

Selection = Mapping[str, Any]

MAX_LISTED_KEYS = 5_000
DIMENSIONS_BY_NAME = {
    field.parent.name: field.parent for field in FACT_SALES.foreign_keys
}
LOGICAL_OPERATORS = {"all": (operator.and_, True), "any": (operator.or_, False)}


class _Predicate(NamedTuple):
    """A pre-join filter on fact columns only, paired with the full post-join filter."""

    before_joins: Column
    after_joins: Column

    @classmethod
    def on_facts(cls, condition: Column) -> _Predicate:
        return cls(condition, condition)


def select_facts(star: Star, selection: Selection) -> DataFrame:
    """Return the fact rows that match a selection, preserving duplicates.

    A null or a missing dimension row fails only the condition that depends on it. The selection
    is compiled into a single filter on the fact table's keys, which is pushed down to the scan and
    its indexes. A condition that matches more than ``MAX_LISTED_KEYS`` keys would prune little, so
    it is applied as a join on the rows that remain after the other conditions.
    """
    flag_dfs: list[DataFrame] = []

    def build_predicate(node: Selection) -> _Predicate:
        valid_names = [*LOGICAL_OPERATORS, FACT_SALES.name, *DIMENSIONS_BY_NAME]
        if len(node) != 1 or next(iter(node)) not in valid_names:
            raise ValueError(
                f"A selection has exactly one of the keys {valid_names}, unlike {node}"
            )
        ((name, body),) = node.items()
        if name in LOGICAL_OPERATORS:
            logical_op, identity = LOGICAL_OPERATORS[name]
            predicates = [
                _Predicate.on_facts(lit(identity)),
                *map(build_predicate, body),
            ]
            return _Predicate(
                *(reduce(logical_op, operands) for operands in zip(*predicates))
            )
        if name == FACT_SALES.name:
            return _Predicate.on_facts(expr(body))
        dimension = DIMENSIONS_BY_NAME[name]
        keys_df = star.table(dimension).where(body).select(dimension.key)
        if len(key_rows := keys_df.take(MAX_LISTED_KEYS + 1)) <= MAX_LISTED_KEYS:
            return _Predicate.on_facts(
                col(dimension.key).isin([key for (key,) in key_rows])
            )
        flag_dfs.append(keys_df.withColumn(f"_meets_{len(flag_dfs)}", lit(True)))
        return _Predicate(lit(True), col(flag_dfs[-1].columns[-1]))

    predicate = build_predicate(selection)
    df = candidates_df = star.facts.where(predicate.before_joins)
    for flag_df in flag_dfs:
        df = join_dimension(df, flag_df, "left", like=candidates_df)
    return df.where(predicate.after_joins).select(star.facts.columns)
