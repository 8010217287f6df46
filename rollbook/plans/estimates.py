"""Approximate dashboard metrics, using sketches whose size does not grow with the student count."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from rollbook.config import DEFAULT_RUN_DATE
from rollbook.functions.dates import month_start
from rollbook.functions.daymask import day_of_month_mask
from rollbook.operators.ledger import absence_rate, compute_student_totals
from rollbook.operators.marks import filter_full_day_absences
from rollbook.sources.district import District
from rollbook.sources.schemas import STUDENT_SCHOOL_KEY
from rollbook.sources.storage import resolve_job_dir, replace_table

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# 2**14 registers: at most 16 kB per sketch, with a standard error below 1%.
SKETCH_PRECISION = 14


def approx_absence_quantiles(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Estimate student absence rate quantiles per school; a null ``school_id`` is the district rollup."""
    estimates = percentile_approx("rate", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        compute_student_totals(District(spark, data_dir), run_date)
        .withColumn("rate", absence_rate())
        .rollup("school_id")
        .agg(
            count("*").alias("students"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def build_monthly_sketches(district: District) -> DataFrame:
    """Return exact ``absences`` and a HyperLogLog sketch of absent ``students`` per school and month."""
    return (
        filter_full_day_absences(
            district.attendance, district.absence_codes, district.rules
        )
        .groupBy(*STUDENT_SCHOOL_KEY, month_start("att_date").alias("month_start"))
        .agg(bit_or(day_of_month_mask("att_date")).alias("absent"))
        .groupBy("school_id", "month_start")
        .agg(
            F.sum(bit_count("absent")).alias("absences"),
            hll_sketch_agg(xxhash64(*STUDENT_SCHOOL_KEY), SKETCH_PRECISION).alias(
                "students"
            ),
        )
    )


def approx_absent_students(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct absent students per school and month, with subtotals and a grand total.

    Writes one sketch per school and month. Totals are computed by merging the stored sketches,
    which also support any other grouping of schools or months without rereading the source.
    """
    sketches = build_monthly_sketches(District(spark, data_dir))
    return (
        replace_table(
            sketches, resolve_job_dir(spark, output_dir, "absent_student_sketches")
        )
        .cube("school_id", "month_start")
        .agg(
            F.sum("absences").alias("absences"),
            hll_sketch_estimate(hll_union_agg("students")).alias("absent_students"),
        )
    )
