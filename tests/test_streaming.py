"""Tests that streaming jobs handle out-of-order data and recover from failures."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from rollbook.sources.upsert_table import UpsertTable
from rollbook.streaming import follow_up, live_tables
from tests.builders import january, make_attendance_row, make_school_tables
from tests.messy_district import generate_messy_tables
from tests.statements import STREAMING_JOBS
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    override_config,
    job_name,
    collect_sorted_rows,
    write_district,
)


def fail_after_write(write_fn):
    """Wrap a write function to raise after the write succeeds, before Spark commits the micro-batch."""

    def wrapper(*args):
        write_fn(*args)
        raise RuntimeError("stopped")

    return wrapper


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=job_name)
def test_out_of_order_batches_match_sql_after_restart(
    spark, tmp_path, monkeypatch, job
):
    tables = generate_messy_tables(seed=2)
    attendance = tables["attendance"]
    data_dir = write_district(
        tmp_path / "data", **tables | {"attendance": attendance[::3]}
    )
    output_dir = str(tmp_path)
    job(spark, data_dir, output_dir=output_dir)

    append_parquet_file(data_dir, "attendance", attendance[1::3])
    append_parquet_file(data_dir, "attendance", attendance[2::3] + attendance[:90])
    with override_config(spark, files_per_batch=1, max_live_commits=2):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(UpsertTable, "upsert", fail_after_write(UpsertTable.upsert))
            patch.setattr(
                live_tables, "append_rows", fail_after_write(live_tables.append_rows)
            )
            job(spark, data_dir, output_dir=output_dir)
        result_df = job(spark, data_dir, output_dir=output_dir)
    assert assert_matches_sql(result_df, STREAMING_JOBS[job], data_dir) > 0


def test_late_arriving_mark_merges_two_episodes_despite_mistyped_year(spark, tmp_path):
    mistyped_date = date(2042, 1, 23)
    days = [january(19), january(25), mistyped_date]
    data_dir = write_district(
        tmp_path / "data",
        **make_school_tables(),
        attendance=[make_attendance_row(1, d, "A") for d in days]
    )

    def run_episodes_stream() -> list[tuple]:
        episodes_df = follow_up.stream_absence_episodes(
            spark, data_dir, output_dir=str(tmp_path)
        )
        return collect_sorted_rows(
            episodes_df, "first_date", "last_date", "absent_days"
        )

    assert run_episodes_stream() == [(day, day, 1) for day in days]
    append_parquet_file(
        data_dir, "attendance", [make_attendance_row(1, january(22), "i ")]
    )
    assert run_episodes_stream() == [
        (january(19), january(25), 3),
        (mistyped_date, mistyped_date, 1),
    ]


def test_deleted_day_stays_deleted_when_older_version_arrives(spark, tmp_path):
    day = january(22)
    tombstone = make_attendance_row(
        1, day, "A", deleted=1, recorded_at=datetime(2024, 1, 24)
    )
    data_dir = write_district(
        tmp_path / "data",
        **make_school_tables(),
        attendance=[make_attendance_row(1, day, "A", p1="A")]
    )

    def run_totals_stream() -> list[tuple]:
        return collect_sorted_rows(
            live_tables.stream_absence_totals(spark, data_dir, output_dir=str(tmp_path))
        )

    assert run_totals_stream() == [(16, 1, 1, 1, 1)]
    for row in (
        tombstone,
        make_attendance_row(1, day, "I", recorded_at=datetime(2024, 1, 23)),
    ):
        append_parquet_file(data_dir, "attendance", [row])
        assert run_totals_stream() == [(16, 1, 0, 0, 0)]
