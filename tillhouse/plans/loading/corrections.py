"""Jobs that apply change data and corrections to the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit

from tillhouse.functions.labels import UNKNOWN
from tillhouse.functions.money import net_amount
from tillhouse.jobs import job
from tillhouse.operators.changes import (
    apply_latest_changes,
    is_valid_change,
    latest_changes,
    build_sale_versions,
    validate_latest_changes,
)
from tillhouse.operators.joins import (
    flag_existing_keys,
    look_up,
    materialize_unless_small,
    union_all,
)
from tillhouse.operators.screening import with_defaults
from tillhouse.plans.loading.extracts import get_quarantine_name
from tillhouse.sources.derived import DerivedTable, DerivedTableKind
from tillhouse.sources.readers import literal_rows, read_table, make_table_reader
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import AMOUNT, DIM_PRODUCT, FACT_SALES, SALE_CHANGES
from tillhouse.sources.warehouse import Warehouse

SALE_HISTORY = DerivedTable("fact_sales_history", DerivedTableKind.RECORD, [FACT_SALES])
UNKNOWN_PRODUCT_ID = -1
PRODUCT_NAME_COLUMNS = (
    "product_name",
    "category_name",
    "subcategory_name",
    "brand_name",
)


@job
def net_line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net amount of each incoming insert and update, and flag amounts that overflow."""
    changes = read_table(spark, data_dir, SALE_CHANGES).where(
        col("change_kind").isin("I", "U")
    )
    sales = changes.select(
        "change_id", "sale_id", "quantity_sold", "unit_price", "discount_pct"
    )
    amount = net_amount()
    cast_amount = amount.try_cast(AMOUNT)
    return sales.distinct().select(
        "change_id",
        "sale_id",
        cast_amount.alias("line_amount"),
        (amount.isNotNull() & cast_amount.isNull()).alias("too_large"),
    )


@job
def merge_sale_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the latest insert, update or delete for each sale into the fact table.

    Facts are read from ``output_dir``, or from the input on the first run. The table is rewritten
    in one pass, with no shuffle as long as the changed ids can be broadcast. The previous version
    stays current until the merge completes, so an interrupted run loses no data. Changes are not
    validated against the table's rules.
    """
    warehouse = Warehouse(spark, output_dir)
    latest = materialize_unless_small(
        latest_changes(read_table(spark, data_dir, SALE_CHANGES))
    )
    facts = warehouse.tables(at_first=data_dir)(FACT_SALES)
    return warehouse.write(FACT_SALES.name, apply_latest_changes(facts, latest))


def merge_sound_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Merge each sale's latest change into the warehouse's fact table if it passes validation.

    A change that fails is quarantined with the violated rule, with no fallback to an earlier
    change. Changes with no sale id or an unknown kind are quarantined as ``unusable``.
    """
    reader = make_table_reader(warehouse.spark, warehouse.folder)
    validated = materialize(validate_latest_changes(latest_changes(changes), reader))
    rejected = look_up(changes, validated.select("change_id", "reason").dropna())
    unusable = changes.where(~is_valid_change().eqNullSafe(True)).withColumn(
        "reason", lit("unusable")
    )
    warehouse.write(
        get_quarantine_name(SALE_CHANGES), union_all([rejected, unusable]).distinct()
    )
    valid_changes = validated.where(isnull("reason"))
    warehouse.write(
        FACT_SALES.name, apply_latest_changes(reader(FACT_SALES), valid_changes)
    )


@job
def sale_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of every sale with its validity interval (SCD Type 2).

    The facts are the initial versions, and each insert or update adds a new one. Use
    ``operators.changes.get_facts_as_of`` for point-in-time queries on the stored table.
    """
    facts, changes = (
        read_table(spark, data_dir, table) for table in (FACT_SALES, SALE_CHANGES)
    )
    return SALE_HISTORY.write(
        Warehouse(spark, output_dir), build_sale_versions(facts, changes)
    )


@job
def add_missing_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append placeholder products so that sales of unknown products stay in the reports.

    Product -1 represents sales with a null product id. The dimension in ``output_dir`` is
    initialized from the input, and facts stored there take precedence over the input's. Returns
    the full dimension with an ``added`` flag and each product's ``line_count``.
    """
    warehouse = Warehouse(spark, output_dir)
    reader = warehouse.tables(at_first=data_dir)
    products = warehouse.read_or_start(DIM_PRODUCT.name, reader(DIM_PRODUCT))
    sale_lines = reader(FACT_SALES).select(
        coalesce("product_id", lit(UNKNOWN_PRODUCT_ID)).alias("product_id"),
        lit(1).alias("lines"),
    )
    unknown_product = literal_rows(
        spark, [(UNKNOWN_PRODUCT_ID, 0)], "product_id bigint, lines int"
    )
    line_counts = materialize_unless_small(
        sale_lines.unionByName(unknown_product)
        .groupBy("product_id")
        .agg(F.sum("lines").alias("line_count"))
    )
    # Materialize first: re-evaluating the anti join after the append would return no rows.
    missing = materialize(
        look_up(line_counts, products.select("product_id"), "left_anti")
    )
    placeholders = missing.withColumns(
        dict.fromkeys(PRODUCT_NAME_COLUMNS, lit(UNKNOWN))
    )
    all_products = warehouse.append(
        DIM_PRODUCT.name, with_defaults(DIM_PRODUCT, placeholders)
    )

    flagged = flag_existing_keys(all_products, missing.select("product_id"), "added")
    return look_up(flagged, line_counts, "left").fillna(0, "line_count")
