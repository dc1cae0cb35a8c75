"""Column names and types shared by the feature table, models and prediction requests."""

LABEL = "demand_mwh"
PREDICTION = "prediction"

SERIES_HOUR = ("series_id", "period")
LOCATION_HOUR = ("location_id", "period")

WEATHER_VARIABLES = ("temperature_2m", "precipitation", "rain", "snowfall")

# Feature names and types, in the order used for table schemas and model inputs.
FEATURE_TYPES = {
    "temperature_2m": "double",
    "precipitation": "double",
    "rain": "double",
    "snowfall": "double",
    "hour": "int",
    "day_of_week": "int",
    "month": "int",
    "is_weekend": "boolean",
    "is_holiday": "boolean",
    "hour_sin": "double",
    "hour_cos": "double",
    "day_of_week_sin": "double",
    "day_of_week_cos": "double",
    "did_rain": "boolean",
    "did_snow": "boolean",
    "heating_degree_hours": "double",
    "cooling_degree_hours": "double",
    "lag_24h": "double",
    "lag_48h": "double",
    "lag_168h": "double",
    "rolling_24h_mean": "double",
    "rolling_168h_mean": "double",
}
FEATURES = tuple(FEATURE_TYPES)

# Precipitation features that are not significant predictors of load; excluded from the OLS model.
INSIGNIFICANT_FEATURES = ("precipitation", "rain", "snowfall", "did_snow")
SIGNIFICANT_FEATURES = tuple(
    name for name in FEATURES if name not in INSIGNIFICANT_FEATURES
)

FEATURE_TABLE_COLUMNS = (*SERIES_HOUR, LABEL, *FEATURES)
