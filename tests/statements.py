"""Map each job that can be expressed in SQL to its reference query."""

from rollbook.models import adjusted_rates, adjusted_rates_sql
from rollbook.plans import (
    ad_hoc,
    ad_hoc_sql,
    audits,
    audits_sql,
    comparisons,
    comparisons_sql,
    corrections,
    corrections_sql,
    early_warning,
    early_warning_sql,
    exports,
    exports_sql,
    families,
    families_sql,
    messages,
    messages_sql,
    mobility,
    mobility_sql,
    periods,
    periods_sql,
    publishing,
    publishing_sql,
    rates,
    rates_sql,
    report,
    report_history,
    report_history_sql,
    report_sql,
    roster,
    roster_sql,
)
from rollbook.plans.trace import counts as trace_counts
from rollbook.plans.trace import counts_sql as trace_counts_sql
from rollbook.plans.trace import grid as trace_grid
from rollbook.plans.trace import grid_sql as trace_grid_sql
from rollbook.plans.trace import roster as trace_roster
from rollbook.plans.trace import roster_sql as trace_roster_sql
from rollbook.streaming import follow_up, follow_up_sql, live_tables, live_tables_sql

BATCH_JOBS = {
    report.weekly_report: report_sql.WEEKLY_REPORT,
    report.send_week_reports: report_sql.SEND_WEEK_REPORTS,
    report.absence_counts: report_sql.ABSENCE_COUNTS,
    report.cohort_comparison: report_sql.COHORT_COMPARISON,
    report.recent_school_days: report_sql.RECENT_SCHOOL_DAYS,
    report.recent_attendance: report_sql.RECENT_ATTENDANCE,
    report.week_marks: report_sql.WEEK_MARKS,
    report.absence_code_catalog: report_sql.ABSENCE_CODE_CATALOG,
    roster.active_roster: roster_sql.ACTIVE_ROSTER,
    roster.student_contacts: roster_sql.STUDENT_CONTACTS,
    roster.unreachable_students: roster_sql.UNREACHABLE_STUDENTS,
    roster.primary_student_record: roster_sql.PRIMARY_STUDENT_RECORD,
    roster.student_code_decode: roster_sql.STUDENT_CODE_DECODE,
    roster.duplicate_students: roster_sql.DUPLICATE_STUDENTS,
    messages.template_routing: messages_sql.TEMPLATE_ROUTING,
    messages.render_messages: messages_sql.RENDERED_MESSAGES,
    messages.mail_outbox: messages_sql.MAIL_OUTBOX,
    messages.household_digest: messages_sql.HOUSEHOLD_DIGEST,
    report_history.counts_snapshot_refresh: report_history_sql.COUNTS_SNAPSHOT,
    report_history.report_backfill: report_history_sql.REPORT_HISTORY_BY_SCHOOL,
    comparisons.band_transitions: comparisons_sql.BAND_TRANSITIONS,
    comparisons.school_grade_comparison: comparisons_sql.SCHOOL_GRADE_COMPARISON,
    comparisons.counselor_watchlist: comparisons_sql.COUNSELOR_WATCHLIST,
    comparisons.school_recent_days: comparisons_sql.SCHOOL_RECENT_DAYS,
    exports.report_csv: exports_sql.REPORT_CSV,
    exports.report_preview: exports_sql.REPORT_PREVIEW,
    exports.report_snapshot: report_sql.WEEKLY_REPORT,
    exports.numbered_report: exports_sql.NUMBERED_REPORT,
    exports.report_head: exports_sql.REPORT_HEAD,
    exports.student_history_export: exports_sql.STUDENT_HISTORIES,
    publishing.school_report_republish: publishing_sql.REPUBLISHED_REPORTS,
    audits.report_grid_audit: audits_sql.REPORT_GRID_AUDIT,
    ad_hoc.run_statement: ad_hoc_sql.ENTERED_STUDENTS,
    corrections.attendance_upsert: corrections_sql.CURRENT_MARKS,
    corrections.absence_totals_refresh: corrections_sql.REFRESHED_ABSENCE_TOTALS,
    corrections.mark_history: corrections_sql.MARK_HISTORY,
    corrections.entry_lag: corrections_sql.ENTRY_LAG,
    corrections.mark_corrections: corrections_sql.MARK_CORRECTIONS,
    corrections.corrections_after_send: corrections_sql.CORRECTIONS_AFTER_SEND,
    mobility.enrollment_spans: mobility_sql.ENROLLMENT_SPANS,
    mobility.merged_enrollments: mobility_sql.MERGED_ENROLLMENTS,
    mobility.student_transfers: mobility_sql.STUDENT_TRANSFERS,
    mobility.year_to_year_flows: mobility_sql.YEAR_TO_YEAR_FLOWS,
    mobility.concurrent_enrollments: mobility_sql.CONCURRENT_ENROLLMENTS,
    mobility.district_absence_totals: mobility_sql.DISTRICT_ABSENCE_TOTALS,
    rates.student_day_ledger: rates_sql.STUDENT_DAY_LEDGER,
    rates.chronic_absence_tiers: rates_sql.CHRONIC_ABSENCE_TIERS,
    rates.daily_attendance_rates: rates_sql.DAILY_ATTENDANCE_RATES,
    rates.monthly_attendance_rollup: rates_sql.MONTHLY_ATTENDANCE_ROLLUP,
    rates.language_group_absence: rates_sql.LANGUAGE_GROUP_ABSENCE,
    rates.break_adjacent_absence: rates_sql.BREAK_ADJACENT_ABSENCE,
    early_warning.absence_streaks: early_warning_sql.ABSENCE_STREAKS,
    early_warning.rolling_absence_peak: early_warning_sql.ROLLING_ABSENCE_PEAK,
    early_warning.truancy_milestones: early_warning_sql.TRUANCY_MILESTONES,
    early_warning.absence_spike_days: early_warning_sql.ABSENCE_SPIKE_DAYS,
    periods.period_marks: periods_sql.PERIOD_MARKS,
    periods.period_absence_profile: periods_sql.PERIOD_ABSENCE_PROFILE,
    periods.frequent_day_patterns: periods_sql.FREQUENT_DAY_PATTERNS,
    periods.missed_period_rules: periods_sql.MISSED_PERIOD_RULES,
    families.family_groups: families_sql.FAMILY_GROUPS,
    families.sibling_absence_days: families_sql.SIBLING_ABSENCE_DAYS,
    audits.source_key_audit: audits_sql.SOURCE_KEY_AUDIT,
    audits.orphan_marks: audits_sql.ORPHAN_MARKS,
    audits.report_overcount_audit: audits_sql.REPORT_OVERCOUNT_AUDIT,
    audits.stored_totals_reconciliation: audits_sql.STORED_TOTALS_RECONCILIATION,
    audits.code_definition_conflicts: audits_sql.CODE_DEFINITION_CONFLICTS,
    adjusted_rates.adjusted_absence_rates: adjusted_rates_sql.ADJUSTED_ABSENCE_RATES,
}

STREAMING_JOBS = {
    live_tables.stream_attendance_ingest: live_tables_sql.CLEAN_ATTENDANCE,
    live_tables.stream_daily_counts: live_tables_sql.DAILY_COUNTS,
    live_tables.stream_absence_totals: live_tables_sql.ABSENCE_TOTALS,
    live_tables.stream_week_grid: live_tables_sql.WEEK_GRID,
    follow_up.stream_absence_notices: follow_up_sql.ABSENCE_NOTICES,
    follow_up.stream_threshold_alerts: follow_up_sql.THRESHOLD_ALERTS,
    follow_up.stream_absence_episodes: follow_up_sql.ABSENCE_EPISODES,
    follow_up.stream_excuse_matches: follow_up_sql.EXCUSE_MATCHES,
    follow_up.stream_illness_windows: follow_up_sql.ILLNESS_WINDOWS,
}

TRACE_VIEWS = {
    trace_roster.records_due: trace_roster_sql.RECORDS_DUE,
    trace_roster.run_summary: trace_roster_sql.RUN_SUMMARY,
    trace_roster.undeleted_records: trace_roster_sql.UNDELETED_RECORDS,
    trace_roster.active_records: trace_roster_sql.ACTIVE_RECORDS,
    trace_roster.regular_class_records: trace_roster_sql.REGULAR_CLASS_RECORDS,
    trace_roster.entered_records: trace_roster_sql.ENTERED_RECORDS,
    trace_roster.ranked_records: trace_roster_sql.RANKED_RECORDS,
    trace_roster.school_names: trace_roster_sql.SCHOOL_NAMES,
    trace_roster.assigned_counselors: trace_roster_sql.ASSIGNED_COUNSELORS,
    trace_roster.shown_counselors: trace_roster_sql.SHOWN_COUNSELORS,
    trace_roster.fluency_labels: trace_roster_sql.FLUENCY_LABELS,
    trace_roster.birth_dates: trace_roster_sql.BIRTH_DATES,
    trace_roster.letter_languages: trace_roster_sql.LETTER_LANGUAGES,
    trace_roster.language_numbers: trace_roster_sql.LANGUAGE_NUMBERS,
    trace_roster.report_identities: trace_roster_sql.REPORT_IDENTITIES,
    trace_roster.willing_contacts: trace_roster_sql.WILLING_CONTACTS,
    trace_roster.contacts_by_record: trace_roster_sql.CONTACTS_BY_RECORD,
    trace_roster.address_pairs: trace_roster_sql.ADDRESS_PAIRS,
    trace_roster.mailing_list: trace_roster_sql.MAILING_LIST,
    trace_counts.current_school_year: trace_counts_sql.CURRENT_SCHOOL_YEAR,
    trace_counts.current_year_rows: trace_counts_sql.CURRENT_YEAR_ROWS,
    trace_counts.open_and_closed_rows: trace_counts_sql.OPEN_AND_CLOSED_ROWS,
    trace_counts.counted_intervals: trace_counts_sql.COUNTED_INTERVALS,
    trace_counts.school_day_saves: trace_counts_sql.SCHOOL_DAY_SAVES,
    trace_counts.saved_cells: trace_counts_sql.SAVED_CELLS,
    trace_counts.cell_meanings: trace_counts_sql.CELL_MEANINGS,
    trace_counts.cell_schedules: trace_counts_sql.CELL_SCHEDULES,
    trace_counts.covered_absences: trace_counts_sql.COVERED_ABSENCES,
    trace_counts.missed_days: trace_counts_sql.MISSED_DAYS,
    trace_counts.missed_classes: trace_counts_sql.MISSED_CLASSES,
    trace_counts.enrolled_days: trace_counts_sql.ENROLLED_DAYS,
    trace_counts.counted_roster: trace_counts_sql.COUNTED_ROSTER,
    trace_counts.sorted_counts: trace_counts_sql.SORTED_COUNTS,
    trace_counts.exact_median: trace_counts_sql.EXACT_MEDIAN,
    trace_counts.cohort_medians: trace_counts_sql.COHORT_MEDIANS,
    trace_counts.school_medians: trace_counts_sql.SCHOOL_MEDIANS,
    trace_counts.band_baselines: trace_counts_sql.BAND_BASELINES,
    trace_counts.student_bars: trace_counts_sql.STUDENT_BARS,
    trace_counts.cohort_bars: trace_counts_sql.COHORT_BARS,
    trace_counts.bands: trace_counts_sql.BANDS,
    trace_grid.report_day_saves: trace_grid_sql.REPORT_DAY_SAVES,
    trace_grid.saves_per_report_day: trace_grid_sql.SAVES_PER_REPORT_DAY,
    trace_grid.record_days: trace_grid_sql.RECORD_DAYS,
    trace_grid.stay_spans: trace_grid_sql.STAY_SPANS,
    trace_grid.days_since_entry: trace_grid_sql.DAYS_SINCE_ENTRY,
    trace_grid.day_headings: trace_grid_sql.DAY_HEADINGS,
    trace_grid.periods_met: trace_grid_sql.PERIODS_MET,
    trace_grid.marks_by_day_number: trace_grid_sql.MARKS_BY_DAY_NUMBER,
    trace_grid.marks_by_date: trace_grid_sql.MARKS_BY_DATE,
    trace_grid.chosen_rows: trace_grid_sql.CHOSEN_ROWS,
    trace_grid.grid_marks: trace_grid_sql.GRID_MARKS,
    trace_grid.slot_names: trace_grid_sql.SLOT_NAMES,
    trace_grid.sheet_lines: trace_grid_sql.SHEET_LINES,
    trace_grid.mark_definitions: trace_grid_sql.MARK_DEFINITIONS,
    trace_grid.mark_labels: trace_grid_sql.MARK_LABELS,
    trace_grid.mark_colours: trace_grid_sql.MARK_COLOURS,
    trace_grid.legend_entries: trace_grid_sql.LEGEND_ENTRIES,
    trace_grid.legend_lines: trace_grid_sql.LEGEND_LINES,
    trace_grid.wide_grids: trace_grid_sql.WIDE_GRIDS,
}
