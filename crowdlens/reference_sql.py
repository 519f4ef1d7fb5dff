"""Reference SQL (DuckDB dialect) that states what each exact job returns.

Each ``.sql`` file sits beside the operator that computes the job and runs
over the survey tables registered as views under their table names. The
tests compare every job with its reference query; the SQL is a statement
of the result, not how the Spark job computes it.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent

# job name -> reference query file (relative to the package)
REFERENCE_FILES = {
    "compile_responses": "sources/compiled_responses.sql",
    "quarantine_responses": "sources/quarantine_reasons.sql",
    "latest_rater_profiles": "sources/latest_rater_profiles.sql",
    "latest_answers": "sources/latest_answers.sql",
    "compile_from_export": "operators/compile_from_export.sql",
    "enrich_responses": "sources/enriched_responses.sql",
    "label_normalise": "sources/label_normalise.sql",
    "valid_target": "sources/valid_target.sql",
    "distinct_versions": "sources/distinct_versions.sql",
    "crowd_features": "operators/crowd_features.sql",
    "crowd_gold": "operators/crowd_gold.sql",
    "gold_mode_raw": "operators/gold_mode_raw.sql",
    "question_scores": "operators/question_scores.sql",
    "first_score_per_question": "operators/first_scores.sql",
    "first_non_blank_category": "operators/first_non_blank.sql",
    "score_question_table": "operators/score_question_table.sql",
    "confusion_counts": "operators/confusion_counts.sql",
    "classification_metrics": "operators/classification_metrics.sql",
    "crowd_majority_metrics": "operators/crowd_majority_metrics.sql",
    "single_human_metrics": "operators/single_human_metrics.sql",
    "fold_macro_metrics": "operators/fold_macro_metrics.sql",
    "score_auc": "operators/score_auc.sql",
    "behaviour_signal_auc": "operators/behaviour_signal_auc.sql",
    "rater_vote_accuracy": "operators/rater_vote_accuracy.sql",
    "top_raters": "operators/top_raters.sql",
    "rater_calibration": "operators/rater_calibration.sql",
    "rater_resolution": "operators/rater_resolution.sql",
    "rater_agreement": "operators/rater_agreement.sql",
    "rater_version_overlap": "operators/rater_version_overlap.sql",
    "cohort_question_metrics": "operators/cohort_question_metrics.sql",
    "lovo_folds": "operators/lovo_folds.sql",
    "fold_user_stats": "operators/fold_user_stats.sql",
    "question_train_stats": "operators/question_train_stats.sql",
    "fold_minmax": "operators/fold_minmax.sql",
    "response_base_features": "operators/response_base_features.sql",
    "fold_impute_medians": "operators/fold_medians.sql",
    "fold_scaler": "operators/fold_scaler.sql",
    "fold_category_modes": "operators/fold_category_modes.sql",
    "fold_category_vocabulary": "operators/fold_category_vocabulary.sql",
    "feature_kinds": "operators/feature_kinds.sql",
    "late_arrivals": "operators/late_arrivals.sql",
    "click_trace_summary": "operators/click_trace_summary.sql",
    "orphan_clicks": "operators/orphan_clicks.sql",
    "explode_survey_export": "operators/explode_survey_export.sql",
    "export_reconciliation": "operators/export_reconciliation.sql",
    "crowd_size_curve": "operators/crowd_size_curve.sql",
    "practice_effect": "operators/practice_effect.sql",
    "explanation_effect": "operators/explanation_effect.sql",
    "domain_crowd_accuracy": "operators/domain_crowd_accuracy.sql",
    "knn_vote": "operators/knn_vote.sql",
    "stream_compile_responses": "streaming/stream_compiled.sql",
    "stream_question_votes": "streaming/question_votes.sql",
    "stream_daily_activity": "streaming/daily_activity.sql",
}


def reference_sql(name: str) -> str:
    """The reference query text of a job."""
    return (_ROOT / REFERENCE_FILES[name]).read_text()


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in REFERENCE_FILES}
