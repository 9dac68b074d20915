"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

from tallyhouse import cli
from tallyhouse.dashboards.filters import LineFilters
from tallyhouse.jobs import get_all_jobs
from tallyhouse.plans.refresh import KPI_TABLE
from tallyhouse.quality.suite import REPORT_TABLE, all_passed
from tallyhouse.session import PARTITIONS_SETTING, generate_scratch_name
from tallyhouse.sources.schemas import ERP_TABLES
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.stock.slow_moving import SlowMovingRule
from tests.support import assert_rows, month, settings


def test_list_shows_all_jobs_with_descriptions(capsys):
    assert cli.main(["list"]) == cli.SUCCESS
    listed_jobs = dict(
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    )
    assert listed_jobs.keys() == get_all_jobs().keys()


@pytest.mark.parametrize(
    ("job", "options", "arguments"),
    [
        (
            "sales_rankings",
            "--as-of 2024-06-30 --days 400 --category Desks Chairs --product-id 1",
            {
                "as_of": date(2024, 6, 30),
                "days": 400,
                "filters": LineFilters((), ["Desks", "Chairs"], [1]),
            },
        ),
        (
            "slow_moving_summary",
            "--min-quantity 2.5",
            {"rule": SlowMovingRule(min_quantity=2.5)},
        ),
        ("kpi_sales_conversion", "--no-count-cancelled", {"count_cancelled": False}),
        (
            "segment_profile",
            "--centres [0,0,0,0] [1,1,1,1.5]",
            {"centres": [[0, 0, 0, 0], [1, 1, 1, 1.5]]},
        ),
    ],
)
def test_run_passes_options_to_job(
    spark, small_extracts, tmp_path, job, options, arguments
):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            ["run", job, small_extracts, "--output", output_path, *options.split()],
            spark,
        )
        == cli.SUCCESS
    )
    expected = get_all_jobs()[job](spark, small_extracts, **arguments).collect()
    assert expected
    assert_rows(spark.read.parquet(output_path), expected)


def test_run_writes_table_to_named_warehouse(spark, small_extracts, tmp_path, capsys):
    command = [
        "--name",
        "trial",
        "run",
        "silver_sales",
        small_extracts,
        "--warehouse",
        str(tmp_path),
    ]
    assert cli.main(command, spark) == cli.SUCCESS
    assert spark.catalog.tableExists("trial_silver.silver_sales")
    assert "silver_sales" in Warehouse(spark, str(tmp_path)).silver
    assert "id_penjualan" in capsys.readouterr().out


@pytest.mark.parametrize(("configured", "expected"), [(8, 12), (20, 20)])
def test_shuffle_partitions_scale_with_input_size_but_never_decrease(
    spark, small_extracts, monkeypatch, configured, expected
):
    input_bytes = sum(
        path.stat().st_size
        for path in Path(small_extracts).rglob("*")
        if path.is_file()
    )
    monkeypatch.setattr(
        "tallyhouse.session.INPUT_BYTES_PER_PARTITION", input_bytes // 12
    )
    with settings(spark, {PARTITIONS_SETTING: configured}):
        cli.main(["run", "kpi_sales_conversion", small_extracts], spark)
        assert spark.conf.get(PARTITIONS_SETTING) == str(expected)


def test_strict_refresh_completes_before_reporting_data_quality_failures(
    spark, small_extracts, tmp_path
):
    targets = tmp_path / "targets.csv"
    targets.write_text("month,target_sales\n1999-01-01,500\n")
    root = str(tmp_path / "warehouse")
    command = [
        "refresh",
        root,
        "--extracts",
        small_extracts,
        "--targets",
        str(targets),
        "--strict",
    ]
    assert cli.main(command, spark) == cli.TESTS_FAILED
    achievement_df = (
        Warehouse(spark, root).gold[KPI_TABLE].filter("kpi = 'sales_achievement'")
    )
    assert_rows(
        achievement_df, [("sales_achievement", month("1999-01"), 0.0, 1.0, False)]
    )
    assert cli.main(["run", "sales_rankings", root], spark) == cli.SUCCESS


def test_refresh_loads_bronze_from_jdbc_and_plan_files(spark, tmp_path):
    url = f"jdbc:derby:memory:{generate_scratch_name()};create=true"
    # Dummy username. Table names resolve only for the user that created the tables.
    for table in ERP_TABLES:
        spark.range(2, numPartitions=1).toDF("ID").write.jdbc(
            url, table, properties={"user": "reader"}
        )
    targets = tmp_path / "targets.csv"
    budgets = tmp_path / "budgets.csv"
    targets.write_text("month,target_sales\n")
    budgets.write_text("month,budget\n2024-01-01,7\n")

    root = str(tmp_path / "warehouse")
    source_args = [
        "--jdbc-url",
        url,
        "--jdbc-user",
        "reader",
        "--targets",
        str(targets),
        "--budgets",
        str(budgets),
    ]
    assert (
        cli.main(["refresh", root, *source_args, "--stages", "bronze"], spark)
        == cli.SUCCESS
    )
    assert_rows(Warehouse(spark, root).bronze["stock_move"], [("0",), ("1",)])
    assert_rows(
        Warehouse(spark, root).bronze["alokasi_anggaran"], [("2024-01-01", "7")]
    )


def test_stage_with_missing_input_aborts_with_message(spark, tmp_path, caplog):
    assert (
        cli.main(["refresh", str(tmp_path), "--stages", "kpis"], spark) == cli.STOPPED
    )
    assert "run the job that writes it" in caplog.text


def test_refresh_requires_all_sources(tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["refresh", str(tmp_path), "--targets", "targets.csv"])
    assert "loading bronze needs" in capsys.readouterr().err


def test_strict_exit_code_reflects_data_quality_results(
    spark, small_extracts, empty_extracts, tmp_path
):
    def run_dq_suite(extracts: str) -> tuple[int, bool, int]:
        exit_code = cli.main(
            [
                "run",
                "dq_test_suite",
                extracts,
                "--warehouse",
                str(tmp_path),
                "--strict",
            ],
            spark,
        )
        report_df = Warehouse(spark, str(tmp_path)).audit[REPORT_TABLE]
        return exit_code, all_passed(report_df), report_df.count()

    assert run_dq_suite(small_extracts) == (cli.TESTS_FAILED, False, 62)
    assert run_dq_suite(empty_extracts) == (cli.SUCCESS, True, 62)
