"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from featureloom.cli import discover_jobs, main


def test_list_prints_job_descriptions(capsys):
    main(["list"])
    assert (
        "run_time_by_method            Compare the total time"
        in capsys.readouterr().out
    )


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs/jobs.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"| `{name}`" not in job_docs] == []


def test_retail_reports_calculated_and_loaded_features(
    spark, small_dir, tmp_path, capsys
):
    tables = {
        "history": "sales_wide",
        "calendar": "retail_calendar",
        "prices": "sell_prices",
    }
    source_args = [
        f"--{source}={small_dir}/{name}.parquet" for source, name in tables.items()
    ]
    main(
        [
            "retail",
            *source_args,
            "--format=parquet",
            f"--output={tmp_path}",
            "--day-ratio=1/50",
            "--items=2",
        ]
    )
    stdout = capsys.readouterr().out
    assert stdout.count("calculated") == stdout.count("loaded") == 5
    assert (tmp_path / "prepared/sales_days_0.02_items_2").is_dir()
