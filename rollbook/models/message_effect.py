"""Estimate whether students whose families can receive the weekly message have lower absence rates."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from rollbook.config import DEFAULT_RUN_DATE
from rollbook.functions.records import all_not_null, is_valid_email
from rollbook.functions.text import parse_integer
from rollbook.operators.ledger import absence_rate, compute_student_totals
from rollbook.operators.roster import get_eligible_students, get_family_addresses
from rollbook.operators.scope import SingleRun
from rollbook.sources.district import District
from rollbook.sources.schemas import STUDENT_SCHOOL_KEY

COVARIATES = ["school_id", "grade", "language"]
# Maps each comparison to the covariates on which students must match exactly.
COMPARISONS = {
    "unadjusted": [],
    "same_grade_and_language": ["grade", "language"],
    "same_school": ["school_id"],
    "same_school_grade_and_language": COVARIATES,
}
# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96


def _build_student_outcomes(district: District, run_date: date) -> DataFrame:
    """Return one row per eligible enrollment with its covariates, absence ``rate`` and ``messaged`` flag."""
    eligible_students = get_eligible_students(district, SingleRun(run_date))
    reachable_students = (
        get_family_addresses(eligible_students, district.contacts, district.rules)
        .filter(is_valid_email(col("address")))
        .select("student_id", lit(True).alias("reachable"))
        .distinct()
    )
    scheduled_schools = district.cohort_schedule.select(
        "school_id", lit(True).alias("scheduled")
    ).distinct()
    return (
        eligible_students.filter(all_not_null("student_id"))
        .join(reachable_students, "student_id", "left")
        .join(scheduled_schools, "school_id", "left")
        .groupBy(*STUDENT_SCHOOL_KEY)
        .agg(
            F.max("grade").alias("grade"),
            F.min(parse_integer("home_lang")).alias("language"),
            bool_or(all_not_null("reachable", "scheduled")).alias("messaged"),
        )
        .join(compute_student_totals(district, run_date), STUDENT_SCHOOL_KEY)
        .withColumn("rate", absence_rate())
    )


def _compute_strata_stats(students: DataFrame) -> DataFrame:
    """Compute each arm's moments per comparison and stratum, keeping only strata that contain both arms."""
    arms = {"messaged": col("messaged"), "other": ~col("messaged")}
    days, rate = col("enrolled_days"), col("rate")
    terms = {
        "count": lit(1),
        "days": days,
        "days_squared": days**2,
        "sum": days * rate,
        "squares": days * rate**2,
    }
    moments = {
        f"{arm}_{name}": F.sum(when(in_arm, term).otherwise(0.0))
        for arm, in_arm in arms.items()
        for name, term in terms.items()
    }
    stratum_keys = [
        struct(
            lit(name).alias("comparison"),
            *[
                when(lit(covariate in match_cols), col(covariate)).alias(covariate)
                for covariate in COVARIATES
            ],
        )
        for name, match_cols in COMPARISONS.items()
    ]
    return (
        students.groupBy(*COVARIATES)
        .agg(*[agg_expr.alias(name) for name, agg_expr in moments.items()])
        .select(inline(array(*stratum_keys)), *moments)
        .groupBy("comparison", *COVARIATES)
        .agg(*[F.sum(name).alias(name) for name in moments])
        .filter(least("messaged_count", "other_count") > 0)
    )


def message_effect_estimate(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Estimate the absence rate of messaged students minus that of matched controls, for four comparisons.

    A student counts as messaged if their school is on the schedule and the family has a valid email
    address. The two arms are compared within each stratum, and the differences are averaged over the
    messaged students. A negative ``effect`` means they are absent less often. Students are weighted by
    enrolled days, so short enrollments are included without distorting the result.

    Assignment was not random. Families without an address may differ in unobserved ways, so even the
    strictest comparison shows association, not causation.
    """
    messaged_days = col("messaged_days")
    other_days = col("other_days")

    def weighted_rate(arm: str) -> Column:
        return F.sum(messaged_days * col(f"{arm}_sum") / col(f"{arm}_days")) / F.sum(
            messaged_days
        )

    def sum_squared_deviations(arm: str) -> Column:
        return col(f"{arm}_squares") - col(f"{arm}_sum") ** 2 / col(f"{arm}_days")

    def weighted_mean_days(arm: str) -> Column:
        return col(f"{arm}_days_squared") / col(f"{arm}_days")

    # Many strata have only one control student, so the variance is pooled across all strata.
    pooled_variance = try_divide(
        greatest(
            F.sum(sum_squared_deviations("messaged") + sum_squared_deviations("other")),
            lit(0.0),
        ),
        F.sum(
            messaged_days
            + other_days
            - weighted_mean_days("messaged")
            - weighted_mean_days("other")
        ),
    )
    squared_weights = F.sum(
        messaged_days * weighted_mean_days("messaged")
        + messaged_days**2 * weighted_mean_days("other") / other_days
    )
    std_error = sqrt(pooled_variance * squared_weights) / F.sum(messaged_days)
    effect = col("effect")
    margin = Z_95 * col("std_error")
    return (
        _compute_strata_stats(
            _build_student_outcomes(District(spark, data_dir), run_date)
        )
        .groupBy("comparison")
        .agg(
            F.sum("messaged_count").cast("bigint").alias("messaged_students"),
            F.sum("other_count").cast("bigint").alias("other_students"),
            weighted_rate("messaged").alias("messaged_rate"),
            weighted_rate("other").alias("comparable_rate"),
            (weighted_rate("messaged") - weighted_rate("other")).alias("effect"),
            std_error.alias("std_error"),
        )
        .withColumns({"effect_low": effect - margin, "effect_high": effect + margin})
    )
