"""Demand models: sample-based estimates, discount response regression and daily forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    when,
)

from tillhouse.functions.draws import RowRandom
from tillhouse.functions.money import TOTAL_TYPE, or_zero
from tillhouse.functions.rules import is_out_of_range, is_too_wide
from tillhouse.jobs import job
from tillhouse.operators.dimensional import Star
from tillhouse.operators.forecasting import OUTLIER_TOLERANCE, forecast_counts
from tillhouse.operators.joins import union_all
from tillhouse.sources.tables import DIM_PRODUCT, FACT_SALES

EPSILON = 1e-9


@job
def sampled_category_estimate(
    spark: SparkSession, data_dir: str, *, one_in: int = 10, seed: int = 42
) -> DataFrame:
    """Estimate each category's line count and amount from a deterministic sample of the facts.

    Sampling is keyed on a row's values and its index within its file. Duplicate rows are therefore
    sampled independently, and the sample does not depend on file names or input partitioning.
    """
    star = Star.read(spark, data_dir)
    sample_key = struct(*FACT_SALES.columns, "_metadata.row_index")
    is_sampled = RowRandom(seed, sample_key).whole("sample", 1, one_in) == 1
    measures = {"lines": count("line_amount"), "amount": F.sum("line_amount")}
    sample_totals = star.where(is_sampled).totals(["category_name"], measures)
    categories = star.table(DIM_PRODUCT).select("category_name")
    return (
        union_all([sample_totals, categories])
        .groupBy("category_name")
        .agg(
            (or_zero(F.sum("lines")) * one_in).alias("est_rows"),
            (or_zero(F.sum("amount")) * one_in).cast(TOTAL_TYPE).alias("est_amount"),
        )
    )


@job
def discount_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the additional units sold per line for each point of discount, by category.

    Fits a least-squares regression of quantity on discount, using the lines where both values pass
    validation. The fit is null if the discount is constant, and ``r_squared`` is also null if the
    quantity is constant. All categories are fitted in a single aggregation.
    """
    quantity, discount = map(FACT_SALES.field, ("quantity_sold", "discount_pct"))
    is_valid = ~(
        is_out_of_range(quantity) | is_too_wide(quantity) | is_out_of_range(discount)
    )
    lines = Star.read(spark, data_dir).where(is_valid).rows_with("category_name")
    y = col(quantity.name).cast("double")
    x = col(discount.name).cast("double")

    def clean_statistic(statistic: Column, *variables: Column) -> Column:
        has_variance = least(
            lit(True), *(F.min(column) < F.max(column) for column in variables)
        )
        return when(
            has_variance, when(F.abs(statistic) < EPSILON, 0.0).otherwise(statistic)
        )

    return lines.groupBy("category_name").agg(
        count("*").alias("train_rows"),
        clean_statistic(regr_intercept(y, x), x).alias("intercept"),
        clean_statistic(regr_slope(y, x), x).alias("slope"),
        clean_statistic(regr_r2(y, x), x, y).alias("r_squared"),
    )


@job
def daily_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    history_start: date = date(2018, 1, 1),
    start: date = date(2020, 10, 1),
    end: date = date(2021, 1, 1),
    tolerance: float = OUTLIER_TOLERANCE,
) -> DataFrame:
    """Forecast each region's daily sale line count over ``[start, end)``.

    The model is trained on every day in ``[history_start, start)`` and on no later data. A day
    that deviates by ``tolerance`` times its expected total gets half the weight. For evaluation,
    each prediction comes with the actual count and the region's historical mean as a baseline.
    """
    keys = ["region_name", "full_date"]
    counts = Star.read(spark, data_dir).totals(keys, {"count": count("*")}).dropna()
    series = counts.toDF("series", "day", "count")
    forecast = forecast_counts(series, history_start, start, end, tolerance)
    return forecast.toDF(*keys, "actual_lines", "baseline_lines", "predicted_lines")
