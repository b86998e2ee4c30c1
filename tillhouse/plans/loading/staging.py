"""Write-audit-publish: stage raw extracts and publish those that pass data quality checks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import job
from tillhouse.operators.auditing import AuditResult, write_with_audit
from tillhouse.session import run_concurrently
from tillhouse.sources.derived import DerivedTable, DerivedTableKind, refresh_dependents
from tillhouse.sources.readers import literal_rows, read_table
from tillhouse.sources.schema import Table
from tillhouse.sources.tables import FLAT_TABLES
from tillhouse.sources.warehouse import Warehouse

# Staging tables depend only on the extracts, so changes to published tables do not affect them.
STAGING_TABLES = {
    table.name: DerivedTable(f"{table.name}_staged", DerivedTableKind.RECORD, [])
    for table in FLAT_TABLES
}
STAGING_AUDIT = DerivedTable(
    "staging_audit", DerivedTableKind.RECORD, STAGING_TABLES.values()
)
NULL_FINDINGS = DerivedTable(
    "staging_nulls", DerivedTableKind.RECORD, STAGING_TABLES.values()
)
RANGE_FINDINGS = DerivedTable(
    "staging_ranges", DerivedTableKind.RECORD, STAGING_TABLES.values()
)

AUDIT_SCHEMAS = {
    STAGING_AUDIT: """table_name string, row_count bigint, null_rows bigint, range_rows bigint,
        faulty_rows bigint, released boolean, released_rows bigint""",
    NULL_FINDINGS: "table_name string, column_name string, row_count bigint, null_count bigint",
    RANGE_FINDINGS: """table_name string, column_name string, violation_count bigint,
        lowest_bad decimal(14,2), highest_bad decimal(14,2)""",
}


def stage_table(warehouse: Warehouse, data_dir: str, table: Table) -> AuditResult:
    """Copy a full extract to its staging table unchanged, and audit it in the same pass."""
    extract = read_table(warehouse.spark, data_dir, table)
    return write_with_audit(
        table, extract, partial(STAGING_TABLES[table.name].write, warehouse)
    )


def release_table(warehouse: Warehouse, name: str) -> int:
    """Overwrite a table with its staged data and return the published row count."""
    return warehouse.write(name, warehouse.read(STAGING_TABLES[name].name)).count()


@job
def audited_staging_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_faulty_percent: float = 1.25,
) -> DataFrame:
    """Stage the eight flat extracts and publish those within the ``max_faulty_percent`` threshold.

    A row is faulty if a required value is null or any value is out of range. A table that passes
    is published in full and its dependents are refreshed. A table that fails stays in
    ``<table>_staged``, and its previously published version is unchanged. ``staging_nulls`` and
    ``staging_ranges`` list the violations by column. Every write is a full overwrite, so the job
    is safe to rerun after a failure. Returns the stored audit, one row per table.
    """
    warehouse = Warehouse(spark, output_dir, apart_from=data_dir)
    audit_results = run_concurrently(
        spark, partial(stage_table, warehouse, data_dir), FLAT_TABLES
    )
    audits_by_table = dict(zip(STAGING_TABLES, audit_results, strict=True))
    passed = [
        name
        for name, audit in audits_by_table.items()
        if audit.passes(max_faulty_percent)
    ]
    published_counts = dict(
        zip(passed, run_concurrently(spark, partial(release_table, warehouse), passed))
    )

    def build_audit_row(name: str, audit: AuditResult) -> tuple:
        counts = audit.row_count, audit.null_rows, audit.range_rows, audit.faulty_rows
        return name, *counts, name in published_counts, published_counts.get(name, 0)

    findings = {
        STAGING_AUDIT: map(build_audit_row, audits_by_table, audit_results),
        NULL_FINDINGS: (row for audit in audit_results for row in audit.nulls),
        RANGE_FINDINGS: (row for audit in audit_results for row in audit.ranges),
    }
    audit_tables = warehouse.write_all(
        {
            table.name: literal_rows(spark, rows, AUDIT_SCHEMAS[table]).coalesce(1)
            for table, rows in findings.items()
        }
    )
    refresh_dependents(warehouse, passed, warehouse.tables(at_first=data_dir))
    return audit_tables[STAGING_AUDIT.name]
