from datetime import date
from decimal import Decimal

import pytest

from tarnhouse import cli


@pytest.mark.parametrize(
    ("arguments", "option", "expected"),
    [
        ("dim_location raw --as-of 2026-08-01", "as_of", date(2026, 8, 1)),
        ("dim_location raw", "lake_dir", None),
        ("budget_status raw --budget 99.5", "budget", Decimal("99.5")),
        (
            "warehouse_daily_build raw --select fact_orders dim_time",
            "select",
            ["fact_orders", "dim_time"],
        ),
        ("warehouse_daily_build raw --downstream", "downstream", True),
        (
            "company_bulk_ingest raw --csv-files 2026-06-01=a=b.csv",
            "csv_files",
            {date(2026, 6, 1): "a=b.csv"},
        ),
        ("stream_daily_sales raw --files-per-batch 3", "files_per_batch", 3),
    ],
)
def test_options_are_derived_from_job_signature(arguments, option, expected):
    assert getattr(cli.build_parser().parse_args(arguments.split()), option) == expected


def test_help_lists_jobs():
    assert "lakehouse_build" in cli.build_parser().format_help()


def test_job_writes_to_lake_dir_and_prints_result(
    spark, tiny_tables, lake, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["mart_daily_sales", tiny_tables, "--lake-dir", lake.root, "--show", "2"])
    assert "daily_revenue" in capsys.readouterr().out
    assert lake.table_folders() == ["adl/mart_daily_sales"]
