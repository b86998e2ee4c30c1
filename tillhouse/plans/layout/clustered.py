"""Clustered copies of the fact table, each supporting lookups by day, product and store."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.functions.dates import PERIOD_END, PERIOD_START
from tillhouse.jobs import job
from tillhouse.operators.curves import BLOCK_NO, ROWS_PER_BLOCK, cluster
from tillhouse.operators.dimensional import Star
from tillhouse.operators.joins import union_all
from tillhouse.operators.selection import Selection, select_facts
from tillhouse.plans.layout.copies import FACT_FOREIGN_KEYS
from tillhouse.sources.bloom import bloom_filter_options
from tillhouse.sources.derived import DerivedTable, DerivedTableKind
from tillhouse.sources.readers import make_table_reader
from tillhouse.sources.tables import FACT_SALES
from tillhouse.sources.warehouse import Warehouse

CLUSTERED_FACTS = DerivedTable(
    "fact_sales_clustered",
    DerivedTableKind.COPY,
    [FACT_SALES],
    lambda read, **layout: cluster(read(FACT_SALES), **layout),
)
INDEXED_FACTS = DerivedTable(
    "fact_sales_indexed",
    DerivedTableKind.INDEX,
    [FACT_SALES],
    lambda read: cluster(read(FACT_SALES), FACT_FOREIGN_KEYS).drop(BLOCK_NO),
    options=bloom_filter_options(FACT_FOREIGN_KEYS),
)

STORE_SELECTION = {"fact_sales": "store_id IN (1, 2, 3)"}
DEFAULT_SELECTIONS = {
    "products": {"fact_sales": "product_id IN (1, 2)"},
    "stores": STORE_SELECTION,
    "all_of": {
        "all": [
            {
                "dim_calendar": f"full_date >= '{PERIOD_START}' AND full_date < '{PERIOD_END}'"
            },
            {"dim_product": "category_name = 'Pantry'"},
            {"dim_store": "country_name = 'Ostrevane'"},
        ]
    },
    "any_of": {"any": [{"dim_product": "category_name = 'Garden'"}, STORE_SELECTION]},
}


@job
def layout_multi_key(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    key_columns: Sequence[str] = FACT_FOREIGN_KEYS,
    rows_per_block: int = ROWS_PER_BLOCK,
    where: str = "true",
    look_up_only: bool = False,
) -> DataFrame:
    """Write one copy of the facts, in blocks that each cover a narrow range of every key column.

    Each block is a file, which Parquet min/max statistics can prune for a point or range filter on
    any key. Returns the stored rows that match the SQL condition ``where``, with their
    ``block_no``. With ``look_up_only``, nothing is written and the rows are read from the existing
    copy in ``output_dir``.
    """
    warehouse = Warehouse(spark, output_dir)
    if not look_up_only:
        layout = {"keys": list(key_columns), "rows_per_block": rows_per_block}
        CLUSTERED_FACTS.store(warehouse, make_table_reader(spark, data_dir), **layout)
    return warehouse.read(CLUSTERED_FACTS.name).where(where)


@job
def star_row_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    selections: Mapping[str, Selection] = DEFAULT_SELECTIONS,
    look_up_only: bool = False,
) -> DataFrame:
    """Write one copy of the facts indexed by day, product and store, and run selections on it.

    The facts are clustered on the three keys, with a Bloom filter on each. Min/max statistics prune
    most row groups, and the Bloom filters prune those whose range covers a key they do not contain.
    See ``operators.selection`` for the selection syntax. With ``look_up_only``, nothing is written
    and the rows are read from the existing table in ``output_dir``.
    """
    warehouse = Warehouse(spark, output_dir)
    read = make_table_reader(spark, data_dir)
    if not look_up_only:
        INDEXED_FACTS.store(warehouse, read)
    star = Star(warehouse.read(INDEXED_FACTS.name), read)
    return union_all(
        select_facts(star, selection).select(lit(name).alias("selection"), "*")
        for name, selection in selections.items()
    )
