"""Time-series sales reports.

Window functions run over monthly or daily aggregates, so the size of a window partition is bounded
by the calendar regardless of sales volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, unix_date, when

from tillhouse.functions.money import or_zero, total
from tillhouse.jobs import job
from tillhouse.operators.dimensional import Star


@job
def region_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's monthly sales with the same month exactly one year earlier.

    ``growth`` is null unless the prior-year amount is positive. Null amounts count as zero, and
    calendar rows with a null year or month are excluded.
    """
    keys = ["region_name", "year_no", "month_no"]
    monthly = Star.read(spark, data_dir).totals(
        keys, {"amount": total(or_zero("line_amount"))}
    )

    yoy_window = Window.partitionBy("region_name", "month_no").orderBy(
        col("year_no").cast("bigint")
    )
    ytd_window = Window.partitionBy("region_name", "year_no").orderBy("month_no")
    prior_amount = F.max("amount").over(yoy_window.rangeBetween(-1, -1))
    growth = (col("amount") - prior_amount).cast("double") / prior_amount.cast("double")
    # Repartition by region so that both windows share one shuffle.
    valid_months = monthly.dropna(subset=["year_no", "month_no"]).repartition(
        "region_name"
    )
    return valid_months.withColumns(
        {
            "prior_amount": prior_amount,
            "growth": when(prior_amount > 0, growth),
            "year_to_date": F.sum("amount").over(ytd_window),
        }
    )


@job
def store_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily store sales with a rolling 7-day sum, running total and days since last sale.

    The rolling window covers the date and the six preceding calendar days. Store ids missing from
    the dimension are included, and calendar rows with the same date are grouped as one day.
    """
    keys = ["store_id", "full_date"]
    daily = Star.read(spark, data_dir).totals(
        keys, {"day_amount": total(or_zero("line_amount"))}
    )
    valid_days = daily.dropna(subset=keys).withColumn("day", unix_date("full_date"))

    store_window = Window.partitionBy("store_id").orderBy("day")
    cumulative_window = store_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return valid_days.select(
        *daily.columns,
        F.sum("day_amount").over(store_window.rangeBetween(-6, 0)).alias("week_amount"),
        F.sum("day_amount").over(cumulative_window).alias("running_amount"),
        (col("day") - lag("day").over(store_window)).alias("days_since_previous"),
    )
