"""Reports on statement costs and run plan structure.

A statement's latest run is the one with the highest ``plan_id``, regardless of when it was logged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnull,
    left,
    length,
    lit,
    max_by,
    try_divide,
    when,
)

from tillhouse.jobs import job
from tillhouse.operators.forests import compute_tree_positions
from tillhouse.operators.joins import materialize_unless_small, union_all
from tillhouse.operators.ordering import sort_with_skew_handling, top_n_per_group
from tillhouse.sources.readers import literal_rows, read_table
from tillhouse.sources.tables import RUN_LOG

# The operation that marks a run's root step, and the subjects a comparison lists by default.
ROOT_OPERATION = "SELECT STATEMENT"
DEFAULT_SUBJECTS = ("Q1", "Q2", "Q3")
# Maps each variant's statement id suffix to its output column.
VARIANT_COST_COLUMNS = {
    "_NO_IDX": "no_index_cost",
    "_BTREE": "btree_cost",
    "_BITMAP": "bitmap_cost",
}


def compute_run_costs(log_df: DataFrame, missing: int | None = 0) -> DataFrame:
    """Return the maximum root ``cost`` of each statement run, or null if the run has no root.

    The root operation is matched by case-insensitive prefix. A null cost defaults to ``missing``.
    """
    is_root = isnull("parent_id") & col("operation").rlike(f"(?i)^{ROOT_OPERATION}")
    root_cost = F.max(when(is_root, coalesce("cost", lit(missing))))
    return log_df.groupBy("statement_id", "plan_id").agg(root_cost.alias("cost"))


@job
def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of each statement's latest run."""
    log_df = read_table(spark, data_dir, RUN_LOG)
    # Aggregate and join to avoid skew: a window would sort a frequently run statement in one task.
    latest_runs = materialize_unless_small(
        log_df.groupBy("statement_id").agg(F.max("plan_id").alias("plan_id"))
    )
    return log_df.join(latest_runs, latest_runs.columns, "left_semi").select(
        *latest_runs.columns, "step_id", "parent_id", "operation", "cost"
    )


@job
def latest_run_pivot(
    spark: SparkSession, data_dir: str, *, subjects: Sequence[str] = DEFAULT_SUBJECTS
) -> DataFrame:
    """Pivot the latest root cost of each subject's three variants into columns.

    ``subjects`` are listed even if they never ran. A cost is null when the variant's latest run
    has no root; there is no fallback to an older run.
    """
    statement_id = col("statement_id")
    variant = coalesce(
        *(
            when(statement_id.endswith(suffix), suffix)
            for suffix in VARIANT_COST_COLUMNS
        )
    )
    runs = compute_run_costs(
        read_table(spark, data_dir, RUN_LOG).where(variant.isNotNull())
    ).withColumns(
        {
            "variant": variant,
            "subject": left(statement_id, length(statement_id) - length(variant)),
        }
    )
    required_subjects = literal_rows(
        spark, [(subject,) for subject in subjects], "subject string"
    )
    latest_costs = (
        max_by("cost", when(col("variant") == suffix, col("plan_id"))).alias(column)
        for suffix, column in VARIANT_COST_COLUMNS.items()
    )
    return union_all([runs, required_subjects]).groupBy("subject").agg(*latest_costs)


@job
def run_cost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the statements whose root cost changed between their last two runs.

    A statement is omitted if either run has no root cost; there is no fallback to an older run.
    ``cost_ratio`` is the latest cost divided by the previous cost, or null if that was zero.
    """
    log_df = read_table(spark, data_dir, RUN_LOG).dropna(
        subset=["statement_id", "plan_id"]
    )
    runs = compute_run_costs(log_df, missing=None)
    pivot_exprs = (
        F.max(when(col("place") == rank, col(name))).alias(f"{prefix}{name}")
        for rank, prefix in ((1, ""), (2, "previous_"))
        for name in ("plan_id", "cost")
    )
    last_two_runs = top_n_per_group(runs, ["statement_id"], [desc("plan_id")], 2)
    pivoted_df = last_two_runs.groupBy("statement_id").agg(*pivot_exprs)
    changed_df = pivoted_df.where(col("cost") != col("previous_cost"))
    return changed_df.withColumn("cost_ratio", try_divide("cost", "previous_cost"))


@job
def run_root_values(
    spark: SparkSession, data_dir: str, *, statement_ids: Sequence[str] | None = None
) -> DataFrame:
    """List every run's root cost, sorted by statement and optionally filtered by ``statement_ids``."""
    statement_id = col("statement_id")
    is_selected = (
        statement_id.isNotNull()
        if statement_ids is None
        else statement_id.isin(list(statement_ids))
    )
    is_root = isnull("parent_id") & (col("operation") == ROOT_OPERATION)
    roots = read_table(spark, data_dir, RUN_LOG).where(is_selected & is_root)
    return sort_with_skew_handling(
        roots.select(statement_id, col("cost").alias("root_cost")), [statement_id]
    )


@job
def run_step_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the root, depth and descendant count of each step in each run.

    A step logged with multiple parents uses the lowest parent id. All three values are null for a
    step whose parent is missing or whose ancestors form a cycle, which identifies malformed runs.
    """
    log_df = read_table(spark, data_dir, RUN_LOG).dropna(subset=["plan_id", "step_id"])
    steps = log_df.groupBy("plan_id", "step_id").agg(F.min("parent_id"))
    positions = compute_tree_positions(steps.toDF("forest", "node", "parent"))
    return positions.toDF("plan_id", "step_id", "root_step_id", "depth", "descendants")
