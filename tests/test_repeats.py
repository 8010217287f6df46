"""Test that deduplication finds every duplicate while limiting full-row comparison to candidate rows."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import col
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame

from rollbook.operators.repeats import DuplicateKeyFilter
from rollbook.plans.audits import source_key_audit
from rollbook.sources.csv_files import write_csv
from rollbook.sources.deliveries import load_deliveries
from rollbook.sources.district import District
from rollbook.streaming import live_tables
from tests.builders import january, make_attendance_row, make_school_tables
from tests.support import append_parquet_file, collect_sorted_rows, write_district


@pytest.mark.parametrize("words", [1, 2**20])
def test_duplicate_key_filter_has_no_false_negatives_at_any_size(spark, words):
    df = spark.range(500).selectExpr("nullif(id % 480, 3) AS key")
    unique_df, candidates_df = DuplicateKeyFilter.of(df, col("key"), words).split(df)
    assert collect_sorted_rows(unique_df.union(candidates_df)) == collect_sorted_rows(
        df
    )
    assert collect_sorted_rows(
        unique_df.union(candidates_df.distinct())
    ) == collect_sorted_rows(df.distinct())


def test_stream_ingest_compares_only_candidate_duplicates(spark, tmp_path):
    attendance = [
        make_attendance_row(n, january(22), "A", entry_id=n) for n in range(40)
    ]
    data_dir = write_district(tmp_path / "data", attendance=attendance[:20])
    live_tables.stream_attendance_ingest(spark, data_dir, output_dir=str(tmp_path))
    append_parquet_file(data_dir, "attendance", [*attendance[19:], attendance[30]])
    with patch.object(
        live_tables, "not_yet_stored", wraps=live_tables.not_yet_stored
    ) as dedup_spy:
        ingested_df = live_tables.stream_attendance_ingest(
            spark, data_dir, output_dir=str(tmp_path)
        )
    assert collect_sorted_rows(dedup_spy.call_args.args[0], "entry_id") == [
        (19,),
        (30,),
    ]
    assert collect_sorted_rows(ingested_df, "entry_id") == [(n,) for n in range(40)]


def test_compressed_delivery_is_deduplicated_without_checkpointing_rows(
    spark, tmp_path
):
    valid_row = make_attendance_row(1, january(22), "A", entry_id=1)
    misdated_row = make_attendance_row(1, january(23), "A", entry_id=2, day_no=1)
    attendance = [
        valid_row,
        valid_row,
        misdated_row,
        misdated_row,
        make_attendance_row(1, january(27), "A", entry_id=3),
    ]
    district = District(
        spark,
        write_district(
            tmp_path / "data", **make_school_tables(), attendance=attendance
        ),
    )
    write_csv(district.attendance, str(tmp_path / "in"), compression="gzip")
    with patch.object(
        ClassicFrame, "checkpoint", autospec=True, side_effect=ClassicFrame.checkpoint
    ) as checkpoint_spy:
        result = load_deliveries(district, str(tmp_path / "in"), str(tmp_path))
    assert collect_sorted_rows(result, "entry_id", "status") == [
        (1, "accepted"),
        (2, "bad_day"),
        (3, "bad_day"),
    ]
    assert not any(
        "entry_id" in call.args[0].columns for call in checkpoint_spy.call_args_list
    )


def test_key_audit_compares_only_candidate_duplicates(spark, tmp_path):
    attendance = [
        make_attendance_row(n, january(22), "A", entry_id=n) for n in range(40)
    ]
    # Spark's hash skips nulls, so this row's hash collides with that of attendance[1].
    colliding_row = attendance[1] | {"all_day": None, "p0": "A"}
    data_dir = write_district(
        tmp_path, attendance=[*attendance, attendance[0], colliding_row]
    )
    with patch.object(
        ClassicFrame, "groupBy", autospec=True, side_effect=ClassicFrame.groupBy
    ) as group_by_spy:
        audit_df = source_key_audit(spark, data_dir)
    assert collect_sorted_rows(audit_df.filter("table_name = 'attendance'")) == [
        ("attendance", 42, 0, 2, 2, 1)
    ]
    (candidates_df,) = (
        call.args[0]
        for call in group_by_spy.call_args_list
        if "all_day" in map(str, call.args[1:])
    )
    assert candidates_df.count() == 4
