"""Test that the CLI exposes every job and parses typed options."""

from datetime import date, datetime

import pytest

from shelfrank import cli
from shelfrank.jobs import JOBS
from shelfrank.plans.merchandising_sql import DAILY_TOP_ITEMS
from tests.tables import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def parser():
    return cli.build_parser()


@pytest.mark.parametrize("name", JOBS)
def test_every_job_prints_help(parser, capsys, name):
    with pytest.raises(SystemExit, match="0"):
        parser.parse_args([name, "--help"])

    assert "--data-dir" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("words", "setting", "value"),
    [
        (
            ["stale_cache_audit", "--clock", "2025-07-05T13:00"],
            "clock",
            datetime(2025, 7, 5, 13),
        ),
        (
            ["archive_events_by_day", "--days", '["2025-07-05"]'],
            "days",
            [date(2025, 7, 5)],
        ),
    ],
)
def test_options_are_parsed_by_type(parser, words, setting, value):
    assert getattr(parser.parse_args([*words, "--data-dir", "shop"]), setting) == value


def test_runs_job_and_writes_result(spark, monkeypatch, caplog, odd_shop, output_dir):
    monkeypatch.setattr(cli, "start_session", lambda name: spark)

    with caplog.at_level("INFO", "shelfrank"):
        cli.main(["daily_top_items", "--data-dir", odd_shop, "--result", output_dir])

    assert_same_rows(spark.read.parquet(output_dir), run_sql(odd_shop, DAILY_TOP_ITEMS))
