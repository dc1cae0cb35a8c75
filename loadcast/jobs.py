"""Job registry, keyed by job name."""

from loadcast.plans import (
    accuracy,
    backtests,
    exploration,
    features,
    feeds,
    ingestion,
    lifecycle,
    selection,
    series_models,
    serving,
    training,
    upkeep,
)
from loadcast.streaming import features as live_features
from loadcast.streaming import ingestion as live_ingestion
from loadcast.streaming import monitoring as live_monitoring
from loadcast.streaming import scoring as live_scoring

_JOBS = (
    ingestion.ingest_demand,
    ingestion.ingest_weather,
    ingestion.hourly_ingest_run,
    ingestion.pull_and_upsert_demand,
    ingestion.backfill_demand,
    ingestion.backfill_weather,
    feeds.scan_demand_pulls,
    feeds.parse_demand_records,
    feeds.parse_weather_arrays,
    feeds.expand_weather_grids,
    feeds.read_demand_csv,
    feeds.feed_quarantine,
    feeds.demand_pull_audit,
    feeds.weather_pull_audit,
    feeds.resolve_clock_changes,
    feeds.demand_upsert_changes,
    feeds.demand_revisions,
    feeds.missed_pulls,
    features.build_feature_table,
    features.refresh_features_incremental,
    upkeep.backfill_ingest_refresh,
    upkeep.feeds_to_features,
    upkeep.feeds_to_regional_features,
    features.join_demand_weather,
    features.weather_join_coverage,
    features.us_holiday_calendar,
    features.calendar_features,
    features.own_holiday_flags,
    features.weather_features,
    features.demand_lag_features,
    features.clock_lag_features,
    features.day_ahead_lag_features,
    features.respondent_load_features,
    features.first_rows_preview,
    features.warmup_report,
    features.chronological_split,
    features.shared_cutoff_split,
    features.standardize_features,
    exploration.explore_demand_history,
    exploration.category_counts,
    exploration.constant_columns,
    exploration.daily_mean_demand,
    exploration.peak_demand_day,
    exploration.profile_readings,
    exploration.profile_features_approx,
    exploration.demand_distribution_approx,
    exploration.demand_gaps,
    exploration.demand_outliers,
    exploration.seasonal_load_shape,
    exploration.feature_correlations,
    exploration.pooled_feature_correlations,
    accuracy.naive_baseline_metrics,
    accuracy.forecast_metrics,
    accuracy.forecast_error_by_hour,
    accuracy.weather_forecast_error,
    accuracy.forecast_weather_impact,
    selection.best_trials,
    selection.model_leaderboard,
    selection.promote_champion,
    selection.champion_history,
    serving.score_requests,
    serving.score_pooled,
    lifecycle.promote_and_serve,
    serving.feeds_to_predictions,
    serving.validate_requests,
    serving.champion_attribution,
    serving.recursive_day_ahead_forecast,
    live_ingestion.stream_ingest_demand,
    live_ingestion.stream_ingest_weather,
    live_features.stream_feature_table,
    live_scoring.stream_score_requests,
    live_scoring.stream_score_pooled,
    live_monitoring.stream_daily_demand,
    live_monitoring.stream_forecast_metrics,
    series_models.ols_per_series,
    series_models.refit_best_elastic_net,
    backtests.walk_forward_backtest,
    backtests.day_ahead_leakage_check,
    backtests.nonlinear_model_attribution,
    training.train_compare_promote,
    series_models.retrain_series_models,
    lifecycle.challenge_series_champions,
    training.train_on_table,
    training.ols_forecast,
    training.ols_significance,
    training.elastic_net_fit,
    training.random_forest_forecast,
    training.boosted_trees_forecast,
    training.kernel_svr_forecast,
    training.tune_elastic_net,
    training.tune_random_forest,
    training.tune_boosted_trees,
    training.tune_kernel_svr,
    lifecycle.retrain_and_serve,
    lifecycle.score_requests_boosted,
)

JOBS = {job.__name__: job for job in _JOBS}
