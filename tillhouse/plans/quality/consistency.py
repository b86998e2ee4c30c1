"""Checks for inconsistencies that violate no declared constraint but still distort reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnotnull,
    regexp_replace,
    struct,
    trim,
    upper,
    when,
)

from tillhouse.functions.dates import calendar_fields
from tillhouse.jobs import job
from tillhouse.operators.dimensional import Snowflake
from tillhouse.operators.joins import look_up, union_all
from tillhouse.operators.nesting import line_objects
from tillhouse.sources.readers import read_region_fields, read_table
from tillhouse.sources.tables import DIM_CALENDAR, DIM_PRODUCT, DIM_STORE, FACT_SALES

DATE_PARTS = ("year_no", "quarter_no", "month_no", "day_no")
SALE_FIELDS = (
    "region_id",
    "store_id",
    "product_id",
    "p_name",
    "unit_price",
    "qty",
    "sale_date",
)
GROUPING_COLUMNS = (
    (DIM_PRODUCT, ("category_name", "subcategory_name", "brand_name")),
    (DIM_STORE, ("country_name", "region_name", "city_name", "store_name")),
)


def _format_findings(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or an empty string if none."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


@job
def check_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calendar rows with inconsistent date parts or duplicate dates, and count their sales.

    Reports group by the stored year, quarter and month, so such rows put sales in the wrong
    period. ``faults`` lists the mismatched fields, plus ``no_date`` for a null date or
    ``repeated_date`` for all but the lowest id of a date.
    """
    calendar = read_table(spark, data_dir, DIM_CALENDAR)
    first_ids = calendar.groupBy("full_date").agg(
        F.min("calendar_id").alias("first_id")
    )
    has_date = isnotnull("full_date")
    expected_parts = struct(*calendar_fields(col("full_date")))
    conditions = {
        "no_date": ~has_date,
        "repeated_date": col("calendar_id") > col("first_id"),
        **{
            name: has_date & ~col(name).eqNullSafe(expected_parts[name])
            for name in DATE_PARTS
        },
    }
    checked_df = look_up(calendar, first_ids, "left").withColumn(
        "faults", _format_findings(conditions)
    )
    invalid_df = checked_df.where(col("faults") != "").select(
        "calendar_id", "full_date", "faults"
    )

    facts = read_table(spark, data_dir, FACT_SALES)
    line_counts = facts.groupBy("calendar_id").agg(count("*").alias("line_count"))
    return look_up(invalid_df, line_counts, "left").fillna(0, "line_count")


@job
def check_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that differ from a more frequent spelling only in case or whitespace.

    Reports compare names exactly, so each variant splits a group. ``usual_name`` is the spelling
    with the most dimension rows; ties go to the lowest by code point.
    """
    names = union_all(
        read_table(spark, data_dir, table).unpivot(
            [], list(columns), "column_name", "name"
        )
        for table, columns in GROUPING_COLUMNS
    )
    normalized_name = upper(trim(regexp_replace("name", r"[\s\p{Z}]+", " ")))
    spellings = (
        names.dropna()
        .groupBy("column_name", "name")
        .agg(count("*").alias("member_count"))
        .withColumn("plain", normalized_name)
    )
    most_frequent = F.min(struct(-col("member_count"), "name"))["name"]
    canonical_names = spellings.groupBy("column_name", "plain").agg(
        most_frequent.alias("usual_name")
    )
    joined_df = spellings.join(canonical_names, ["column_name", "plain"])
    return joined_df.where(col("name") != col("usual_name")).drop("plain")


@job
def reconcile_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived lines that differ from the flat sale with the same sale id.

    These are the lines that a merge would change, so only sales whose product, store and region
    exist are compared. ``differences`` lists the mismatched fields.
    """
    regions = read_region_fields(spark, data_dir, "sale_id", *SALE_FIELDS)
    archived = line_objects(regions).select("*", "line.*", "line.prod.*")
    position = struct("region_id", "store_pos", "line_pos").alias("place")
    archived = archived.select("sale_id", position, struct(*SALE_FIELDS).alias("old"))
    snowflake = Snowflake.read(spark, data_dir)
    matched = snowflake.over(
        archived.join(snowflake.sales.dropDuplicates(["sale_id"]), "sale_id")
    )
    old = col("old")
    differences = _format_findings(
        {name: ~col(name).eqNullSafe(old[name]) for name in SALE_FIELDS}
    )
    changed_df = matched.lines().where(differences != "")
    return changed_df.select("place.*", "sale_id", differences.alias("differences"))
