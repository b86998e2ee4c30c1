import pytest

from tests.support import query, rows_of
from tillhouse import cli
from tillhouse.jobs import get_all_jobs


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark.newSession())


def test_every_job_has_documented_subcommand_requiring_only_a_folder():
    parser = cli.build_parser()
    for name, job in get_all_jobs().items():
        assert parser.parse_args([name, "tables"]).function is job
        assert name in parser.format_help()


def test_parses_typed_options_and_saves_result(small_dir, tmp_path):
    period_args = ["--start", "2018-01-01", "--end", "2018-02-01"]
    cli.main(
        [
            "nested_period_qty",
            small_dir,
            *period_args,
            "--save",
            f"{tmp_path}/january.parquet",
        ]
    )
    cli.main(["nested_period_qty", small_dir, "--save", f"{tmp_path}/spring.parquet"])
    january, spring = (
        rows_of(query(tmp_path, f"FROM {name}")) for name in ("january", "spring")
    )
    assert len(january) == 1 and january != spring

    args = cli.build_parser().parse_args(
        ["region_subset_stats", "x", "--region-ids", "4", "7"]
    )
    assert args.region_ids == [4, 7]


def test_sql_command_queries_tables_in_folder(small_dir, capsys):
    cli.main(["sql", small_dir, "SELECT region_label(region_id) FROM snow_region"])
    assert "REG-001" in capsys.readouterr().out
