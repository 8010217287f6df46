"""Test that sketches and samples match the exact results within their stated error bounds."""

from collections import Counter

import numpy as np
import pytest

from rollbook.plans import audits, estimates
from rollbook.plans.common_sql import ABSENCES, LEDGER
from tests.messy_district import generate_messy_tables
from tests.support import collect_sorted_rows, run_sql, get_sample_dir, write_district


@pytest.fixture(params=["messy", "sf0.01"])
def data_dir(request, messy_dir):
    return messy_dir if request.param == "messy" else get_sample_dir(request.param)


def test_approx_quantiles_are_observed_rates_within_rank_tolerance(spark, data_dir):
    exact = run_sql(
        f"WITH {LEDGER} SELECT *, absent_days / enrolled_days AS rate FROM totals",
        data_dir,
    ).to_pandas()
    rows = estimates.approx_absence_quantiles(spark, data_dir).collect()
    assert {row.school_id for row in rows} == {None, *exact.school_id}
    for row in rows:
        rates = (
            exact if row.school_id is None else exact[exact.school_id == row.school_id]
        ).rate.to_numpy()
        assert row.students == len(rates)
        for column, quantile in estimates.QUANTILES.items():
            assert row[column] in rates
            assert (rates < row[column]).sum() <= (quantile + 0.005) * len(rates) + 1
            assert (rates <= row[column]).sum() >= (quantile - 0.005) * len(rates) - 1


def test_merged_sketches_approximate_distinct_counts_at_every_cube_level(
    spark, data_dir, tmp_path
):
    exact_rows = run_sql(
        f"""WITH {ABSENCES}
        SELECT school_id, CAST(date_trunc('month', att_date) AS DATE) AS month_start, count(*) AS absences,
            count(DISTINCT (school_id, student_no)) AS students
        FROM absences GROUP BY CUBE (school_id, month_start)""",
        data_dir,
    ).to_pylist()
    approx_rows = estimates.approx_absent_students(
        spark, data_dir, output_dir=str(tmp_path)
    ).collect()
    estimates_by_key = {(row.school_id, row.month_start): row for row in approx_rows}
    assert len(approx_rows) == len(exact_rows)
    for row in exact_rows:
        estimate = estimates_by_key[row["school_id"], row["month_start"]]
        assert estimate.absences == row["absences"]
        assert abs(estimate.absent_students - row["students"]) <= max(
            2, 0.05 * row["students"]
        )
    sketches_df = spark.read.parquet(str(tmp_path / "absent_student_sketches"))
    assert sketches_df.count() == sum(None not in key for key in estimates_by_key)


def test_sample_has_expected_size_weights_and_distribution(spark, data_dir):
    absences = run_sql(
        f"WITH {ABSENCES} SELECT school_id, student_no, att_date FROM absences",
        data_dir,
    )
    population = {tuple(row.values()) for row in absences.to_pylist()}
    stratum_sizes = Counter(school for school, _, _ in population)
    sample = audits.audit_sample(spark, data_dir).collect()
    sampled_keys = {row[:3] for row in sample}

    assert sampled_keys <= population and len(sampled_keys) == len(sample)
    assert Counter(row.school_id for row in sample) == {
        school: min(25, size) for school, size in stratum_sizes.items()
    }
    for row in sample:
        assert (row.population, row.weight) == (
            stratum_sizes[row.school_id],
            max(1, stratum_sizes[row.school_id] / 25),
        )
    expected_by_month = Counter()
    for school, _, day in population:
        expected_by_month[day.month] += min(1, 25 / stratum_sizes[school])
    actual_by_month = Counter(day.month for _, _, day in sampled_keys)
    assert all(
        abs(actual_by_month[month] - mean) <= 5 * np.sqrt(mean) + 3
        for month, mean in expected_by_month.items()
    )


def test_sample_depends_on_seed_but_not_row_order(spark, messy_dir, tmp_path):
    reversed_dir = write_district(
        tmp_path,
        **{name: rows[::-1] for name, rows in generate_messy_tables(seed=1).items()},
    )
    sample = collect_sorted_rows(audits.audit_sample(spark, messy_dir))
    assert collect_sorted_rows(audits.audit_sample(spark, reversed_dir)) == sample
    assert collect_sorted_rows(audits.audit_sample(spark, messy_dir, seed=2)) != sample
