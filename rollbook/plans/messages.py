"""Jobs that route, render and queue report messages. A separate mailer sends them from the outbox table."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    sort_array,
)

from rollbook.config import DEFAULT_RUN_DATE
from rollbook.functions.display import RED_CELL
from rollbook.functions.records import all_not_null, is_valid_email
from rollbook.operators.counts import ALL_DAY, compute_roster_counts
from rollbook.operators.messages import MailMerge, with_template
from rollbook.operators.ordering import first_per_key
from rollbook.operators.report import COMPACT_COLUMNS, build_report_rows
from rollbook.operators.roster import get_eligible_students, get_family_addresses
from rollbook.operators.scope import ScheduledRuns, SingleRun, consecutive_dates
from rollbook.operators.week import RUN_STUDENT_KEY, ReportWeek
from rollbook.plans.report import SEND_DAYS
from rollbook.sources.district import District
from rollbook.sources.storage import (
    append_rows,
    checkpointed,
    resolve_job_dir,
    not_yet_stored,
    read_table,
    replace_table,
)

log = logging.getLogger(__name__)

MESSAGE_KEY = ["run_date", "sc", "id", "address"]


def _with_short_ids(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"sc": col("school_id"), "id": col("student_id")})


def template_routing(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = SEND_DAYS,
) -> DataFrame:
    """Select a template by school layout and family language for each report due on ``days`` run dates."""
    district = District(spark, data_dir)
    scope = ScheduledRuns(district.cohort_schedule, consecutive_dates(run_date, days))
    routed_df = with_template(
        scope.with_layout(compute_roster_counts(district, scope, measures=[])),
        district.templates,
    )
    return _with_short_ids(routed_df).select(
        "run_date", "sc", "id", "cl", "layout", "template_name", "is_fallback"
    )


def render_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = SEND_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Render each report due on ``days`` run dates with its template and write the HTML bodies.

    Unresolved placeholders render as empty strings. They are written to the ``unsupplied_fields``
    table alongside the messages, and a warning is logged.
    """
    district = District(spark, data_dir)
    job_dir = resolve_job_dir(spark, output_dir, "rendered_messages")
    mail_merge = MailMerge(district.templates, district.rules)

    unresolved_path = f"{job_dir}/unsupplied_fields"
    if unresolved_count := replace_table(
        mail_merge.unsupplied_fields(), unresolved_path
    ).count():
        log.warning(
            "%d template fields are supplied by nothing; see %s",
            unresolved_count,
            unresolved_path,
        )

    scope = ScheduledRuns(district.cohort_schedule, consecutive_dates(run_date, days))
    messages = (
        with_template(
            scope.with_layout(build_report_rows(district, scope)), district.templates
        )
        .transform(mail_merge.with_body)
        .transform(_with_short_ids)
        .select("run_date", "sc", "id", "template_name", "body")
    )
    return replace_table(messages, f"{job_dir}/messages")


def mail_outbox(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = SEND_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Queue one message per run date, school, student and valid address, and return the outbox.

    The job is idempotent: only messages missing from the outbox are rendered and appended, so
    rerunning a date after an interruption or correction creates no duplicates. Invalid addresses
    are written to the ``rejected_addresses`` table for the school office to correct.
    """
    district = District(spark, data_dir)
    job_dir = resolve_job_dir(spark, output_dir, "mail_outbox")
    outbox_path = f"{job_dir}/outbox"
    rejects_path = f"{job_dir}/rejected_addresses"
    run_dates = consecutive_dates(run_date, days)
    scope = ScheduledRuns(district.cohort_schedule, run_dates)

    routed_df = with_template(
        scope.with_layout(build_report_rows(district, scope)), district.templates
    )
    reports = first_per_key(
        routed_df.filter(all_not_null("student_id", "template_name")).select(
            *COMPACT_COLUMNS, "template_name"
        ),
        RUN_STUDENT_KEY,
        ["template_name", desc(ALL_DAY), "last_name", "first_name", "cl"],
    )
    # Also include parent addresses from a student's records at schools not scheduled for this run.
    students = get_eligible_students(district, SingleRun(run_dates[-1]))
    addressed_df = checkpointed(
        reports.join(
            get_family_addresses(students, district.contacts, district.rules),
            "student_id",
        )
        .filter(col("known_since") <= col("run_date"))
        .transform(_with_short_ids)
    )

    is_valid_address = is_valid_email(col("address"))
    in_run_dates = col("run_date").isin(run_dates)
    rejected_df = not_yet_stored(
        addressed_df.filter(~is_valid_address), rejects_path, MESSAGE_KEY, in_run_dates
    )
    append_rows(rejected_df.select(*MESSAGE_KEY), rejects_path)

    # The body is by far the widest column, so render it last to avoid shuffling it.
    pending_df = not_yet_stored(
        addressed_df.filter(is_valid_address), outbox_path, MESSAGE_KEY, in_run_dates
    )
    messages = MailMerge(district.templates, district.rules).with_body(pending_df)
    messages = messages.select(*MESSAGE_KEY, "template_name", "body")
    append_rows(messages, outbox_path, divided_by="run_date", rebalance=False)
    return read_table(spark, outbox_path, messages.schema).drop("body")


def household_digest(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return one row per valid address with its students and their red mark counts for the report days.

    This lets a family with multiple students receive a single message instead of one per student.
    """
    district = District(spark, data_dir)
    scope = SingleRun(run_date)
    red_mark_counts = (
        ReportWeek.of(district, scope)
        .marks()
        .filter(col("colour") == RED_CELL)
        .groupBy("student_id")
        .agg(count("*").alias("red"))
    )
    return (
        get_family_addresses(
            get_eligible_students(district, scope), district.contacts, district.rules
        )
        .filter(is_valid_email(col("address")))
        .join(red_mark_counts, "student_id", "left")
        .groupBy("address")
        .agg(
            sort_array(collect_list("student_id")).alias("student_ids"),
            count("*").alias("students"),
            coalesce(F.sum("red"), lit(0)).alias("red_marks"),
            count("red").alias("students_with_red"),
        )
    )
