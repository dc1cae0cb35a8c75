"""Definitions of all warehouse tables."""

from loadcast.columns import LOCATION_HOUR, SERIES_HOUR
from loadcast.sinks.warehouse import TableSpec

# Provenance columns used to rank stored readings, in order of precedence: source tier (backfill or live feed), pull
# time, source payload ID, position in the payload and, if fetched by this pipeline, pull ID. These columns are null
# for a table's seed rows, so any other reading takes precedence over them.
PROVENANCE = {
    "tier": "int",
    "pulled_at": "timestamp",
    "source_id": "bigint",
    "position": "bigint",
    "pull_id": "bigint",
}
BACKFILL_TIER, FEED_TIER = 1, 2

# Live tables.
DEMAND = TableSpec("demand", SERIES_HOUR, "period", tuple(PROVENANCE))
WEATHER = TableSpec("weather", LOCATION_HOUR, "period", tuple(PROVENANCE))
PULL_RECORDS = TableSpec("pull_records")
JOINED = TableSpec("demand_with_weather", SERIES_HOUR, "period")
FEATURE_TABLE = TableSpec("features", SERIES_HOUR, "period")
SERIES_ZONES = TableSpec("settings/series_zones")

# Stored inside the feature table's directory, where readers ignore it and it is deleted with the rows it describes.
FEATURE_SPANS = TableSpec("features/_index/spans", ("series_id",))

# Quarantined input, with the rejection reason and raw content, for repair and replay.
QUARANTINED_PAGES = TableSpec("quarantine/demand_pages", ("source_id",), "pulled_at")
QUARANTINED_PAYLOADS = TableSpec(
    "quarantine/weather_payloads", ("source_id",), "pulled_at"
)
UNRESOLVED_HOURS = TableSpec(
    "quarantine/weather_hours", ("source_id", "position"), "pulled_at"
)
QUARANTINED_GRIDS = TableSpec("quarantine/weather_grids", ("grid_id",))
QUARANTINED_LINES = TableSpec("quarantine/export_lines", ("file_id", "line_number"))
FAILED_PULLS = TableSpec("quarantine/pulls", ("pull_id",))
QUARANTINED_REQUESTS = TableSpec("quarantine/requests", ("request_id",), "received_at")

# Exploration.
STAGED_HISTORY = TableSpec("exploration/staged_history")
HISTORY_DAILY_MEANS = TableSpec("exploration/daily_means")

# Models.
FEATURE_SCALERS = TableSpec("series_models/scalers")
SERIES_OLS = TableSpec("series_models/ols")
SERIES_ELASTIC_NETS = TableSpec("series_models/elastic_net")
SERIES_REGISTRY = TableSpec("series_models/registry", ("model_id",))
SERIES_TRIALS = TableSpec(
    "series_models/trials", ("series_id", "run_id", "trial_number")
)
UNTRAINED_SERIES = TableSpec("series_models/too_few_rows")
LEADERBOARD = TableSpec("series_models/leaderboard")
CHAMPION_CONTRIBUTIONS = TableSpec("attribution/champions")
POOLED_CONTRIBUTIONS = TableSpec("attribution/pooled_models")
POOLED_TRIALS = TableSpec("registry/trials", ("search_id", "trial_number"))
POOLED_RESULTS = TableSpec("registry/results", ("version",))

# Serving.
ACCEPTED_INSTANCES = TableSpec("serving/accepted_instances")
PREDICTION_RESPONSES = TableSpec("serving/replies", ("request_id",), "received_at")
HOURLY_PREDICTIONS = TableSpec("serving/hourly_predictions", SERIES_HOUR, "period")
DAY_AHEAD_FORECASTS = TableSpec("serving/day_ahead_forecasts")
FORECAST_SHORTFALLS = TableSpec("serving/forecast_shortfalls")

# Live monitoring and its streaming state tables.
SEEN_READINGS = TableSpec("monitoring/seen_readings", SERIES_HOUR, "period")
DAILY_DEMAND = TableSpec("monitoring/daily_demand", ("series_id", "day"), "day_start")
LATEST_FORECASTS = TableSpec(
    "monitoring/latest_forecasts", ("model_id", "period"), "period", ("issued_at",)
)
DAILY_ERRORS = TableSpec(
    "monitoring/daily_errors", ("model_id", "day_start"), buckets=16
)
FORECAST_METRICS = TableSpec("monitoring/forecast_metrics", ("model_id",), buckets=16)
STREAMED_DEMAND = TableSpec("feature_inputs/demand", SERIES_HOUR, "period")
STREAMED_WEATHER = TableSpec("feature_inputs/weather", LOCATION_HOUR, "period")
