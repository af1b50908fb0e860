"""Tests for the command-line interface."""

import pytest

from tests.support import assert_same_rows
from tillmark import cli
from tillmark.functions.rules import Thresholds
from tillmark.plans.segments import segments_by_thresholds


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())


def test_prints_requested_number_of_rows(shop_dir, capsys):
    cli.main(["member_preview", shop_dir, "--rows", "2"])
    assert (
        len(
            [
                line
                for line in capsys.readouterr().out.splitlines()
                if line.startswith("|")
            ]
        )
        == 3
    )


def test_passes_options_to_job_and_saves_result(spark, shop_dir, tmp_path):
    cli.main(
        [
            "segments_by_thresholds",
            shop_dir,
            "--thresholds",
            "30",
            "4",
            "100",
            "--save",
            f"{tmp_path}/result",
        ]
    )
    expected_df = segments_by_thresholds(
        spark, shop_dir, thresholds=Thresholds(30, 4, 100)
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/result"), expected_df)


def test_invalid_threshold_raises_usage_error(shop_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["rule_dashboard", shop_dir, "--thresholds", "0", "4", "100"])
    assert "recency threshold" in capsys.readouterr().err


def test_option_accepts_multiple_values(shop_dir, capsys):
    cli.main(
        ["recover_purchase_dates", shop_dir, "--layouts", "yyyy-MM-dd", "dd.MM.yyyy"]
    )
    assert "recovered_lines" in capsys.readouterr().out
