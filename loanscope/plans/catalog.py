"""Catalogue of the ready-to-run jobs by name, for the command line and tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loanscope.plans import distribution, features, ingest, monitoring, mutual_info, portfolio, quality, register, scoring, settings, streaming

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "risk_components": scoring.risk_components,
    "risk_scores": scoring.risk_scores,
    "scaled_components": scoring.scaled_components,
    "instalment_flags": scoring.instalment_flags,
    "check_required_columns": scoring.check_required_columns,
    "coerce_ledger": scoring.coerce_ledger,
    "ledger_coercion_report": scoring.ledger_coercion_report,
    "workbook_coercion_report": scoring.workbook_coercion_report,
    "grace_period_sensitivity": scoring.grace_period_sensitivity,
    "risk_scores_per_workbook": scoring.risk_scores_per_workbook,
    "score_scenarios": scoring.score_scenarios,
    "scenario_summary": distribution.scenario_summary,
    "describe_scores": distribution.describe_scores,
    "score_histogram": distribution.score_histogram,
    "score_density": distribution.score_density,
    "score_box_stats": distribution.score_box_stats,
    "score_outliers_iqr": distribution.score_outliers_iqr,
    "score_outliers_zscore": distribution.score_outliers_zscore,
    "outlier_summary": distribution.outlier_summary,
    "approx_score_quantiles": distribution.approx_score_quantiles,
    "approx_outliers_iqr": distribution.approx_outliers_iqr,
    "outlier_details_export": distribution.outlier_details_export,
    "outlier_details_zscore": distribution.outlier_details_zscore,
    "register_ages": quality.register_ages,
    "register_overview": quality.register_overview,
    "register_missing_values": quality.register_missing_values,
    "register_duplicate_rows": quality.register_duplicate_rows,
    "register_duplicate_keys": quality.register_duplicate_keys,
    "register_column_profile": quality.register_column_profile,
    "register_top_values": quality.register_top_values,
    "describe_register_numeric": quality.describe_register_numeric,
    "approx_distinct_profile": quality.approx_distinct_profile,
    "register_key_conflicts": quality.register_key_conflicts,
    "ledger_missing_values": quality.ledger_missing_values,
    "ledger_duplicate_rows": quality.ledger_duplicate_rows,
    "ledger_column_profile": quality.ledger_column_profile,
    "ledger_top_values": quality.ledger_top_values,
    "scored_register": register.scored_register,
    "unmatched_scored_loans": register.unmatched_scored_loans,
    "unscored_register_rows": register.unscored_register_rows,
    "segment_variables": register.segment_variables,
    "segment_domains": register.segment_domains,
    "segment_members": register.segment_members,
    "segment_performance": register.segment_performance,
    "batch_segment_performance": register.batch_segment_performance,
    "imputation_values": features.imputation_values,
    "feature_kinds": features.feature_kinds,
    "insight_feature_matrix": features.insight_feature_matrix,
    "ordinal_codes": features.ordinal_codes,
    "score_quantile_bins": features.score_quantile_bins,
    "correlation_ranking": features.correlation_ranking,
    "linear_trend": features.linear_trend,
    "grouped_box_stats": features.grouped_box_stats,
    "contingency_table": features.contingency_table,
    "chi_square_test": features.chi_square_test,
    "cramers_v": features.cramers_v,
    "anova_oneway": features.anova_oneway,
    "group_tests": features.group_tests,
    "feature_insights": features.feature_insights,
    "level_score_means": features.level_score_means,
    "mi_feature_matrix": mutual_info.mi_feature_matrix,
    "mi_discrete": mutual_info.mi_discrete,
    "mi_mixed": mutual_info.mi_mixed,
    "mi_continuous": mutual_info.mi_continuous,
    "rank_features_mi": mutual_info.rank_features_mi,
    "rank_features_mi_binned": mutual_info.rank_features_mi_binned,
    "ingest_report": ingest.ingest_report,
    "streaming_risk_components": streaming.streaming_risk_components,
    "streaming_risk_scores": streaming.streaming_risk_scores,
    "incremental_risk_scores": streaming.incremental_risk_scores,
    "daily_collections_stream": streaming.daily_collections_stream,
    "overdue_alerts_stream": streaming.overdue_alerts_stream,
    "workbook_score_summary": monitoring.workbook_score_summary,
    "scenario_rank_stability": monitoring.scenario_rank_stability,
    "segment_comparison_tests": monitoring.segment_comparison_tests,
    "workbook_drift": monitoring.workbook_drift,
    "rank_features_mi_insights": mutual_info.rank_features_mi_insights,
    "arrears_worklist": portfolio.arrears_worklist,
    "vintage_curves": portfolio.vintage_curves,
    "collection_stage_transitions": portfolio.collection_stage_transitions,
    "score_history": portfolio.score_history,
    "clean_register": portfolio.clean_register,
    "applicant_risk_predictions": portfolio.applicant_risk_predictions,
    "settings_run": settings.settings_run,
    "analysis_run": settings.analysis_run,
    "custom_settings_run": settings.custom_settings_run,
    "arrears_survival": portfolio.arrears_survival,
    "portfolio_at_risk": portfolio.portfolio_at_risk,
    "score_backtest": portfolio.score_backtest,
    "dealer_track_record": portfolio.dealer_track_record,
    "office_delay_quantiles": portfolio.office_delay_quantiles,
    "borrower_exposure": portfolio.borrower_exposure,
    "risky_segments": register.risky_segments,
    "custom_analysis_run": settings.custom_analysis_run,
}
