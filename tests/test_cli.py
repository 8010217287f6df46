"""Test the command-line interface."""

from datetime import date

import pytest

from rollbook import cli
from rollbook.plans import report, report_sql
from rollbook.plans.trace import counts
from tests.support import assert_matches_sql


def parse_args(command_line: str):
    return cli.build_parser().parse_args(command_line.split())


def test_keyword_parameters_become_typed_options():
    options = parse_args(
        "weekly_report --data-dir d --run-date 2024-01-30 --schools 11 12"
    )
    assert (options.job, options.run_date, options.schools) == (
        report.weekly_report,
        date(2024, 1, 30),
        [11, 12],
    )


def test_run_defaults_to_today_only():
    assert parse_args("mail_outbox --data-dir d").days == 1
    options = parse_args("trace bands --data-dir d")
    assert (options.job, options.run_date) == (counts.bands, date.today())


def test_parameter_without_default_is_required(capsys):
    with pytest.raises(SystemExit):
        parse_args("import_code_sheet --data-dir d")
    assert "--sheet-path" in capsys.readouterr().err


def test_result_is_written_under_job_name_and_printed(
    spark, messy_dir, tmp_path, capsys
):
    cli.main(
        f"recent_school_days --data-dir {messy_dir} --output-dir {tmp_path} --run-date 2024-05-28".split()
    )
    output_df = spark.read.parquet(str(tmp_path / "recent_school_days"))
    assert_matches_sql(output_df, report_sql.RECENT_SCHOOL_DAYS, messy_dir)
    assert "day_label" in capsys.readouterr().out
