"""Cluster students by attendance pattern."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    lit,
    stddev_pop,
    when,
)

from rollbook.functions.dates import month_start
from rollbook.functions.daymask import day_of_month_mask
from rollbook.functions.records import all_not_null, any_of, is_not_deleted
from rollbook.operators.marks import (
    has_no_all_day_mark,
    is_absent,
    is_tardy,
    with_absent_codes,
)
from rollbook.sources.district import District
from rollbook.sources.schemas import PERIOD_CELLS, STUDENT_SCHOOL_KEY
from rollbook.sources.storage import checkpointed, resolve_job_dir, replace_table

COUNT_COLUMNS = ["absent_days", "tardy_days", "partial_days"]
# There are few distinct count combinations, and fixed partitioning makes k-means initialisation reproducible.
TRAINING_PARTITIONS = 4


def _count_days_by_type(district: District) -> DataFrame:
    conditions = [
        is_absent("all_day"),
        is_tardy(district.rules),
        has_no_all_day_mark()
        & any_of(is_absent(period_col) for period_col in PERIOD_CELLS),
    ]
    masks = [
        bit_or(when(condition, day_of_month_mask("att_date"))).alias(name)
        for name, condition in zip(COUNT_COLUMNS, conditions, strict=True)
    ]
    valid_attendance = district.attendance.filter(
        is_not_deleted() & all_not_null(*STUDENT_SCHOOL_KEY)
    )
    return (
        with_absent_codes(valid_attendance, district.absence_codes)
        .groupBy(*STUDENT_SCHOOL_KEY, month_start("att_date"))
        .agg(*masks)
        .groupBy(*STUDENT_SCHOOL_KEY)
        .agg(
            *[
                coalesce(F.sum(bit_count(name)), lit(0)).alias(name)
                for name in COUNT_COLUMNS
            ]
        )
    )


def _fit_kmeans_profiles(students: DataFrame, profiles: int, seed: int) -> Column:
    """Fit k-means and return an expression for the nearest centroid's index, ordered from least to most absent."""
    stddevs = students.agg(*[stddev_pop(name) for name in COUNT_COLUMNS]).first()
    scaled_features = [
        col(name) / stddev
        for name, stddev in zip(COUNT_COLUMNS, stddevs, strict=True)
        if stddev
    ]
    if not scaled_features:
        return lit(0)
    weighted_df = (
        students.groupBy(*COUNT_COLUMNS)
        .count()
        .repartition(TRAINING_PARTITIONS, *COUNT_COLUMNS)
        .sortWithinPartitions(*COUNT_COLUMNS)
        .select(array_to_vector(array(*scaled_features)).alias("features"), "count")
    )
    model = KMeans(k=profiles, seed=seed, weightCol="count", maxIter=100, tol=0.01).fit(
        weighted_df
    )
    distances = array(
        *[
            sum(
                (feature - coordinate) ** 2
                for feature, coordinate in zip(
                    scaled_features, centroid.tolist(), strict=True
                )
            )
            for centroid in sorted(model.clusterCenters(), key=sum)
        ]
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def attendance_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    profiles: int = 5,
    seed: int = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each student's absent, tardy and partial-absence day counts and assigned ``profile``.

    Profile 0 has the least absence. Clusters are fitted on the distinct count combinations, weighted
    by number of students, so training cost does not grow with the population. Each profile's size
    and mean counts are written to a summary table.
    """
    students = checkpointed(_count_days_by_type(District(spark, data_dir)))
    students = students.withColumn(
        "profile", _fit_kmeans_profiles(students, profiles, seed)
    )
    summary = students.groupBy("profile").agg(
        count("*").alias("students"),
        *[avg(name).alias(f"mean_{name}") for name in COUNT_COLUMNS],
    )
    replace_table(summary, resolve_job_dir(spark, output_dir, "attendance_profiles"))
    return students
