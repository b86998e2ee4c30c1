import re

import pytest
from pyspark.sql.functions import lit

from tests.support import assert_matches_sql, query, rows_of
from tillhouse.plans.nested.upkeep import nest_sales
from tillhouse.plans.summaries.definitions import SUMMARY_NAMES
from tillhouse.plans.workflows import snowflake_nested, star_update
from tillhouse.plans.workflows.snowflake_nested import snowflake_nested_job
from tillhouse.plans.workflows.steps import StepFailed
from tillhouse.sources.joblog import read_job_log

STAR_RESULTS = (
    *("column_statistics", "volume_report", "fact_sales_by_sale_id", "star_reports"),
    *SUMMARY_NAMES,
)


def fail(*_):
    raise OSError("disk on fire")


def get_last_run_outcomes(warehouse):
    entries = read_job_log(warehouse).orderBy("logged_at").collect()
    return [
        (entry.step, entry.outcome)
        for entry in entries
        if entry.run_id == entries[-1].run_id
    ]


def test_snowflake_job_fails_on_flat_and_nested_mismatch(
    spark, small_dir, out_dir, monkeypatch
):
    mismatch_df = spark.range(1).select(
        lit(1).alias("flat_value"), lit(2).alias("nested_value")
    )
    for step in ("load_tables", "nest_sales", "_store_statistics"):
        monkeypatch.setattr(snowflake_nested, step, lambda *_: None)
    monkeypatch.setattr(snowflake_nested, "compare_shapes", lambda *_: mismatch_df)
    with pytest.raises(StepFailed, match="compare"):
        snowflake_nested_job(spark, small_dir, out_dir)


def test_star_update_recovers_from_failure_and_quarantines_rejected_rows_once(
    spark, odd_dir, out_dir, monkeypatch
):
    update_job = star_update.star_update_job
    with monkeypatch.context() as patch, pytest.raises(
        StepFailed, match="merge_changes"
    ):
        patch.setattr(star_update, "merge_sound_changes", fail)
        update_job(spark, odd_dir, out_dir)
    assert_matches_sql(update_job(spark, odd_dir, out_dir), update_job, odd_dir)
    processed_ids_sql = (
        "SELECT feed_id FROM sale_feed_rejected UNION ALL FROM sale_feed_booked"
    )
    source_ids = query(odd_dir, "SELECT DISTINCT feed_id FROM sale_feed")
    assert rows_of(query(out_dir, processed_ids_sql)) == rows_of(source_ids)
    rejected = rows_of(
        query(out_dir, "SELECT change_id, reason FROM sale_changes_rejected")
    )
    assert (
        len(dict(rejected)) == len(rejected) and "unusable" in dict(rejected).values()
    )
