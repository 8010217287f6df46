"""Test models for holdout performance, recovery of synthetic effects, and data leakage."""

import random
from datetime import date, datetime, timedelta

import pandas as pd
import pyarrow.parquet as pq
import pytest

from rollbook.models.chronic_risk import chronic_absence_risk
from rollbook.models.excuses import excuse_likelihood
from rollbook.models.forecast import school_absence_forecast
from rollbook.models.marking_staff import unusual_marking_staff
from rollbook.models.message_effect import message_effect_estimate
from rollbook.models.profiles import COUNT_COLUMNS, attendance_profiles
from rollbook.plans.common_sql import (
    LEDGER,
    VERSIONS,
    absent_predicate,
    unpivot_cells_sql,
)
from rollbook.sources.schemas import SCHEMAS
from tests.builders import (
    MONDAY,
    enrollment,
    make_attendance_row,
    make_school_tables,
    student,
    list_weekdays,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    get_sample_dir,
    write_district,
)

CHRONIC_OUTCOMES = f"""
WITH {LEDGER}, days AS (SELECT *, cal_date >= '2024-01-01' AS late FROM ledger)
SELECT school_id, student_no, count(*) FILTER (late AND absent) * 10 >= count(*) FILTER (late) AS chronic,
    student_no % 5 = 0 AS held_out, avg(CAST(absent AS INT)) FILTER (NOT late) AS early_rate
FROM days GROUP BY school_id, student_no
HAVING count(*) FILTER (late) >= 20 AND count(*) FILTER (NOT late) >= 20"""

EXCUSE_OUTCOMES = f"""
WITH {VERSIONS}
SELECT school_id, student_no, day_no, n.code IN ('I', 'E', 'M') AS excused, f.recorded_at < '2024-03-01' AS early
FROM first_versions f JOIN newest_versions n USING (school_id, student_no, day_no) WHERE f.code = 'A'"""

PROFILE_COUNTS = f"""
WITH judged AS (SELECT *, {absent_predicate("cell")} AS missed FROM ({unpivot_cells_sql("attendance")}) a WHERE deleted = 0)
SELECT school_id, student_no, count(DISTINCT att_date) FILTER (slot = 'AL' AND missed) AS absent_days,
    count(DISTINCT att_date) FILTER (upper(rtrim(cell, ' ')) = 'T') AS tardy_days,
    count(DISTINCT att_date) FILTER (slot <> 'AL' AND missed AND coalesce(rtrim(all_day, ' '), '') = '') AS partial_days
FROM judged WHERE school_id IS NOT NULL AND student_no IS NOT NULL GROUP BY ALL"""

MAY_DAYS = f"""
WITH {LEDGER},
earlier AS (SELECT school_id, avg(CAST(absent AS INT)) AS rate FROM ledger WHERE cal_date < '2024-05-01' GROUP BY ALL)
SELECT school_id, cal_date, count(*) AS enrolled, count(*) FILTER (absent) AS actual,
    coalesce(sum(rate), 0) AS baseline
FROM ledger LEFT JOIN earlier USING (school_id) WHERE cal_date >= '2024-05-01' GROUP BY ALL"""


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def squared_error(predictions, labels: pd.Series) -> float:
    return ((predictions - labels.astype(float)) ** 2).mean()


def read_quality_metrics(model_dir) -> dict:
    return pq.read_table(model_dir / "quality").to_pylist()[0]


def write_modified_sample(output_dir, transform) -> str:
    """Write a copy of the smallest sample district with ``transform`` applied to each attendance row."""
    tables = {
        name: pq.read_table(f"{get_sample_dir('sf0.001')}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    return write_district(
        output_dir,
        **tables | {"attendance": [transform(row) for row in tables["attendance"]]},
    )


def generate_school_year_with_patterns() -> dict[str, list[dict]]:
    """Generate a school year with fixed per-student rates, higher Friday absence, and some invalid rows."""
    rng = random.Random(7)
    start_date = date(2023, 9, 4)
    end_date = date(2024, 5, 28)
    enrollments, attendance = [], []
    for student_no in range(400):
        absence_rate, tardy_rate, excuse_rate = (
            rng.choice(rates) for rates in ([0.02, 0.02, 0.2], [0, 0.2], [0.1, 0.9])
        )
        school = {"school_id": rng.choice([16, 11])}
        enrollments += [enrollment(student_no, start_date, **school)] * rng.choice(
            [1, 2]
        )
        for day in list_weekdays(start_date, end_date):
            if rng.random() < absence_rate * (2 if day.weekday() == 4 else 1):
                attendance += [
                    make_attendance_row(
                        student_no, day, rng.choice(["A", "a "]), **school
                    )
                ] * rng.choice([1, 1, 2])
                if rng.random() < excuse_rate:
                    attendance.append(
                        make_attendance_row(student_no, day, "I", **school)
                    )
            elif rng.random() < tardy_rate:
                attendance.append(
                    make_attendance_row(
                        student_no,
                        day,
                        " ",
                        p1="T",
                        p6=rng.choice([None, "A"]),
                        **school,
                    )
                )
    columns_to_null = ["school_id", "student_no", "day_no", "att_date", "deleted"]
    attendance += [
        make_attendance_row(1, start_date, "A") | {column: None}
        for column in columns_to_null
    ] + [make_attendance_row(2, date(2042, 1, 1), "?")]
    enrollments += [
        enrollment(900, None),
        enrollment(901, end_date, start_date),
        enrollment(902, end_date),
    ]
    return make_school_tables(start_date, end_date, (16, 11)) | {
        "enrollments": enrollments,
        "attendance": attendance,
    }


@pytest.fixture(scope="module", params=["habits", "sf0.01"])
def data_dir(request, tmp_path_factory):
    if request.param == "habits":
        return write_district(
            tmp_path_factory.mktemp("habits"), **generate_school_year_with_patterns()
        )
    return get_sample_dir(request.param)


def test_risk_model_is_competitive_with_baselines_on_holdout_set(
    spark, data_dir, tmp_path
):
    result = chronic_absence_risk(spark, data_dir, output_dir=str(tmp_path))
    assert_matches_sql(
        result.drop("risk"),
        f"SELECT * EXCLUDE (early_rate) FROM ({CHRONIC_OUTCOMES})",
        data_dir,
    )

    students = (
        run_sql(CHRONIC_OUTCOMES, data_dir)
        .to_pandas()
        .merge(result.toArrow().to_pandas())
    )
    holdout = students[students.held_out]
    base_rate = students[~students.held_out].chronic.mean()
    auc = roc_auc(holdout.risk, holdout.chronic)
    assert students.risk.between(0, 1).all()
    assert auc >= roc_auc(holdout.early_rate, holdout.chronic) - 0.03
    assert squared_error(holdout.risk, holdout.chronic) < squared_error(
        base_rate, holdout.chronic
    )
    assert read_quality_metrics(tmp_path / "chronic_absence_risk")[
        "roc_auc"
    ] == pytest.approx(auc, abs=0.005)


def test_holdout_labels_do_not_leak_into_risk_scores(spark, tmp_path):
    def mark_holdout_absent(row: dict) -> dict:
        in_label_period = (row["att_date"] or date.min) >= date(2024, 1, 1)
        return (
            row | {"all_day": "A"}
            if in_label_period and (row["student_no"] or 1) % 5 == 0
            else row
        )

    risk_dfs = [
        chronic_absence_risk(spark, path)
        for path in (
            get_sample_dir("sf0.001"),
            write_modified_sample(tmp_path, mark_holdout_absent),
        )
    ]
    assert risk_dfs[0].where("chronic").count() < risk_dfs[1].where("chronic").count()
    assert_same_rows(*[df.drop("chronic").toArrow() for df in risk_dfs])


def test_excuse_model_outperforms_training_base_rate(spark, data_dir, tmp_path):
    predictions = (
        excuse_likelihood(spark, data_dir, output_dir=str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    base_rate = (
        run_sql(EXCUSE_OUTCOMES, data_dir).to_pandas().query("early").excused.mean()
    )
    mse = squared_error(predictions.probability, predictions.excused)
    assert predictions.probability.between(0, 1).all()
    assert mse <= 0.9 * squared_error(base_rate, predictions.excused)
    assert read_quality_metrics(tmp_path / "excuse_likelihood")[
        "squared_error"
    ] == pytest.approx(mse)


def test_excuse_model_uses_default_probability_on_dirty_input_without_training_data(
    spark, messy_dir
):
    expected_sql = f"SELECT * EXCLUDE (early), CAST(0.5 AS DOUBLE) AS probability FROM ({EXCUSE_OUTCOMES})"
    assert (
        assert_matches_sql(excuse_likelihood(spark, messy_dir), expected_sql, messy_dir)
        > 0
    )


def test_excuse_probabilities_ignore_future_records_and_deleted_flag(spark, tmp_path):
    cutoff = datetime(2024, 4, 15)

    def modify_row(row: dict) -> dict:
        return (
            row
            | {"deleted": 0}
            | ({"all_day": "I"} if row["recorded_at"] >= cutoff else {})
        )

    modified_df = excuse_likelihood(
        spark, write_modified_sample(tmp_path, modify_row)
    ).drop("excused")
    original_df = excuse_likelihood(spark, get_sample_dir("sf0.001")).drop("excused")
    assert modified_df.count() > 50
    assert_same_rows(
        modified_df.toArrow(),
        original_df.join(modified_df, modified_df.columns[:3], "left_semi").toArrow(),
    )


def test_profiles_form_compact_clusters(spark, data_dir, tmp_path):
    students = (
        attendance_profiles(spark, data_dir, output_dir=str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    scaled = (students[COUNT_COLUMNS] - students[COUNT_COLUMNS].mean()) / students[
        COUNT_COLUMNS
    ].std(ddof=0)
    centroids = scaled.groupby(students.profile).mean()
    distances = pd.DataFrame(
        {
            profile: ((scaled - centroid) ** 2).sum(axis=1)
            for profile, centroid in centroids.iterrows()
        }
    )

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (students.groupby(COUNT_COLUMNS).profile.nunique() == 1).all()
    assert (distances.idxmin(axis=1) == students.profile).mean() >= 0.95
    assert (
        (scaled - centroids.loc[students.profile].to_numpy()) ** 2
    ).sum().sum() <= 0.5 * (scaled**2).sum().sum()
    stored_profiles = (
        pq.read_table(tmp_path / "attendance_profiles").to_pandas().set_index("profile")
    )
    assert (
        stored_profiles.students.to_dict() == students.profile.value_counts().to_dict()
    )


def test_profile_counts_match_sql_on_dirty_input(spark, messy_dir):
    assert_matches_sql(
        attendance_profiles(spark, messy_dir).drop("profile"), PROFILE_COUNTS, messy_dir
    )


@pytest.mark.parametrize("data_dir", ["habits", "sf0.01", "sf0.1"], indirect=True)
def test_forecast_outperforms_historical_school_rate(spark, data_dir, tmp_path):
    result = (
        school_absence_forecast(spark, data_dir, output_dir=str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    days = run_sql(MAY_DAYS, data_dir).to_pandas().merge(result, how="outer")
    mae, baseline_mae = (
        (days[column] - days.actual).abs().mean() for column in ("forecast", "baseline")
    )
    assert days.baseline.notna().all() and days.forecast.between(0, days.enrolled).all()
    assert mae < baseline_mae
    metrics = read_quality_metrics(tmp_path / "school_absence_forecast")
    assert list(metrics.values()) == pytest.approx([len(days), mae, baseline_mae])


def test_forecast_ignores_attendance_in_forecast_period(spark, messy_dir, tmp_path):
    tables = {
        name: pq.read_table(f"{messy_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    training_rows = [
        row
        for row in tables["attendance"]
        if (row["att_date"] or date.max) < date(2024, 5, 1)
    ]
    training_only_df = school_absence_forecast(
        spark, write_district(tmp_path, **tables | {"attendance": training_rows})
    )
    full_data_df = school_absence_forecast(spark, messy_dir)
    assert_matches_sql(
        full_data_df.drop("forecast"),
        f"SELECT * EXCLUDE (baseline) FROM ({MAY_DAYS})",
        messy_dir,
    )
    assert not training_only_df.where("forecast > 0").isEmpty()
    assert_same_rows(
        training_only_df.drop("actual").toArrow(), full_data_df.drop("actual").toArrow()
    )


def test_flags_synthetic_outlier_teachers(spark, tmp_path):
    rng = random.Random(5)
    rates_by_teacher = {teacher: (0.05, 0.3) for teacher in range(12)} | {
        12: (0.7, 0.3),
        13: (0.05, 0.98),
    }
    attendance = [
        make_attendance_row(
            student_no,
            MONDAY,
            teacher_no=teacher,
            p1="T" if rng.random() < tardy_rate else "F",
        )
        | (
            {"recorded_at": datetime(2024, 1, 26)}
            if rng.random() < late_entry_rate
            else {}
        )
        for teacher, (late_entry_rate, tardy_rate) in rates_by_teacher.items()
        for student_no in range(rng.randrange(80, 120))
    ]
    dirty_rows = [
        *[attendance[0]] * 2000,
        make_attendance_row(1, MONDAY),
        make_attendance_row(1, MONDAY, teacher_no=99, att_date=None),
    ]
    staff = [{"school_id": 16, "staff_no": 12, "staff_name": "Kim"}] * 2
    result = unusual_marking_staff(
        spark, write_district(tmp_path, attendance=attendance + dirty_rows, staff=staff)
    )
    assert result.count() == 15
    flagged = (
        result.where("is_unusual")
        .select("teacher_no", "staff_name", "signal", "direction")
        .collect()
    )
    assert sorted(flagged) == [
        (12, "Kim", "late_share", "high"),
        (13, None, "tardy_share", "high"),
    ]


def test_stratifying_by_school_recovers_synthetic_effect(spark, tmp_path):
    """School is a confounder: messaged students miss one fewer day in 20 but mostly attend the higher-absence school."""
    rng = random.Random(6)
    end_date = MONDAY + timedelta(days=25)
    tables = {"students": [], "enrollments": [], "attendance": []}
    for student_no in range(400):
        school = 16 if student_no < 200 else 11
        is_messaged = rng.random() < (0.85 if school == 16 else 0.15)
        absent_days = (6 if school == 16 else 2) - is_messaged + rng.randrange(-1, 2)
        email_override = (
            {}
            if is_messaged
            else {"parent_email": rng.choice([None, "", "none@home.invalid"])}
        )
        tables["students"] += [
            student(student_no, school_id=school, **email_override)
        ] * 2
        tables["enrollments"].append(enrollment(student_no, school_id=school))
        tables["attendance"] += [
            make_attendance_row(student_no, d, "A", school_id=school)
            for d in list_weekdays(MONDAY, end_date)[:absent_days]
        ]
    data_dir = write_district(
        tmp_path, **make_school_tables(last=end_date, schools=(16, 11)), **tables
    )

    estimates = {
        row.comparison: row
        for row in message_effect_estimate(spark, data_dir).collect()
    }
    stratified = estimates["same_school"]
    assert estimates["unadjusted"].effect > 0
    assert stratified.effect_low < -0.05 < stratified.effect_high < 0
    assert stratified.messaged_students + stratified.other_students == 400
