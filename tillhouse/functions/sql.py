"""SQL UDF versions of the business functions. Spark inlines them into the calling query."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillhouse.sources.tables import SALE_LINE_STRUCT, PRODUCT_STRUCT, STORE_STRUCT

_PRODUCT_DDL = PRODUCT_STRUCT.simpleString()
_LINE_DDL = SALE_LINE_STRUCT.simpleString()
_STORE_DDL = STORE_STRUCT.simpleString()
_ALL_LINES_SQL = "flatten(filter(stores.lines, own -> own IS NOT NULL))"

# Listed in dependency order: each function comes after the ones it calls.
SQL_FUNCTION_DEFINITIONS = {
    # Spark casts arguments to the parameter types first. These are the widest decimal types whose
    # product is still exact, so a price such as 1.005 is not rounded before it is multiplied.
    "line_value": """(price DECIMAL(22, 10), units DECIMAL(15, 4)) RETURNS DECIMAL(38, 2)
        RETURN coalesce(round(price * units, 2), 0)""",
    "region_label": """(id BIGINT) RETURNS STRING
        RETURN concat('REG-', lpad(CAST(coalesce(id, 0) AS STRING), 3, '0'))""",
    "product_revenue": f"""(product {_PRODUCT_DDL}, units DECIMAL(15, 4)) RETURNS DECIMAL(38, 2)
        RETURN line_value(product.unit_price, units)""",
    "sale_line_value": f"""(line {_LINE_DDL}) RETURNS DECIMAL(38, 2)
        RETURN product_revenue(line.prod, line.qty)""",
    "store_value": f"""(lines ARRAY<{_LINE_DDL}>) RETURNS DECIMAL(38, 2)
        RETURN zeroifnull(aggregate(lines, CAST(0 AS DECIMAL(38, 2)),
            (so_far, line) -> so_far + zeroifnull(line.prod.unit_price * line.qty)))""",
    "region_total_value": f"""(stores ARRAY<{_STORE_DDL}>) RETURNS DECIMAL(38, 2)
        RETURN store_value({_ALL_LINES_SQL})""",
    "region_total_qty": f"""(stores ARRAY<{_STORE_DDL}>) RETURNS BIGINT
        RETURN zeroifnull(aggregate({_ALL_LINES_SQL}, 0L,
            (so_far, line) -> so_far + zeroifnull(line.qty)))""",
}


def register_functions(spark: SparkSession, *names: str) -> None:
    """Register the named functions (all by default) as temporary SQL functions in this session.

    They return the same results as the column functions of the same names.
    """
    for name in names or SQL_FUNCTION_DEFINITIONS:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{SQL_FUNCTION_DEFINITIONS[name]}"
        )


def create_persistent_functions(spark: SparkSession, database: str) -> None:
    """Create ``line_value`` and ``region_label`` in ``database`` for use by any session."""
    for name in ("line_value", "region_label"):
        spark.sql(
            f"CREATE OR REPLACE FUNCTION {database}.{name}{SQL_FUNCTION_DEFINITIONS[name]}"
        )
