"""Registry of jobs that can be run by name.

A job is a function that takes a SparkSession and a data folder and returns a DataFrame. Jobs that
write data also take an `output` folder.
"""

from scoreloom.identity import conflicts, groups, linkage, near_duplicates
from scoreloom.models import (
    clusters,
    effects,
    retake_forecast,
    total_estimate,
    value_added,
)
from scoreloom.plans import (
    backlog,
    cleanup,
    enrolment,
    imports,
    merge,
    nightly,
    replay,
    score_history,
    table_loads,
)
from scoreloom.privacy import pseudonyms, public_report, suppression
from scoreloom.quality import cells, deliveries, files, sampling, staging, stored
from scoreloom.reports import (
    correlations,
    distributions,
    equity,
    performance,
    publishing,
    retakes,
    sketches,
    students,
    trends,
)
from scoreloom.streaming import events, latest, model, monitor

JOBS = {
    job.__name__: job
    for job in (
        cleanup.feed_cleanup,
        cleanup.feed_file_cleanup,
        nightly.feed_file_import,
        nightly.nightly_run_from_files,
        table_loads.schools_load,
        table_loads.students_load,
        table_loads.demographics_load,
        table_loads.scores_load,
        imports.nightly_import,
        imports.import_by_student_id,
        imports.model_row_counts,
        backlog.nightly_import_resume,
        backlog.guarded_nightly_import,
        replay.late_delivery_replay,
        merge.student_records_merge,
        score_history.scores_append_new,
        score_history.scores_strict_typed,
        score_history.duplicate_scores_removal,
        enrolment.enrolment_history,
        students.student_latest_score,
        students.student_profile,
        performance.school_performance,
        performance.race_performance,
        performance.gender_performance,
        performance.performance_cube,
        performance.race_flag_performance,
        performance.district_performance_from_feed,
        performance.report_coverage,
        equity.school_equity_gap,
        equity.equity_gap_significance,
        equity.gap_within_between_schools,
        equity.school_gender_gap,
        equity.subscore_gaps,
        distributions.score_distribution,
        distributions.school_score_quartiles,
        distributions.student_percentile_ranks,
        distributions.top_students_per_school,
        distributions.approx_score_norms,
        trends.school_rank_trend,
        trends.school_performance_as_of,
        retakes.superscores,
        retakes.retake_gains,
        retakes.student_growth_percentiles,
        correlations.score_correlations,
        sketches.approx_distinct_students,
        publishing.publish_reporting_views,
        publishing.live_reporting_views,
        publishing.report_refresh_after_import,
        files.feed_file_audit,
        cells.feed_column_profile,
        cells.date_format_census,
        cells.code_mapping_audit,
        cells.conversion_loss_report,
        deliveries.already_cleaned_check,
        deliveries.delivery_overlap,
        deliveries.reporting_lag,
        deliveries.delivery_score_drift,
        deliveries.score_revisions,
        staging.either_key_matches,
        staging.delete_preview,
        staging.demographics_changes,
        staging.staged_row_quarantine,
        stored.orphan_rows,
        stored.score_rule_violations,
        stored.date_rule_violations,
        stored.race_code_consistency,
        sampling.audit_sample,
        conflicts.identity_conflicts,
        near_duplicates.near_duplicate_students,
        groups.student_identity_groups,
        groups.school_alias_groups,
        linkage.probabilistic_student_linkage,
        pseudonyms.pseudonymised_feed_export,
        public_report.public_equity_report,
        suppression.cube_complementary_suppression,
        effects.school_and_date_effects,
        value_added.school_value_added,
        total_estimate.missing_total_estimate,
        retake_forecast.retake_threshold_forecast,
        clusters.skill_profile_clusters,
        model.stream_nightly_import,
        latest.stream_latest_score,
        latest.stream_school_performance,
        events.stream_distinct_results,
        events.stream_threshold_alerts,
        monitor.stream_arrival_monitor,
    )
}
