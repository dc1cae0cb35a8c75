"""Linear models stored as table rows (one or more per series) and scored with a join and column expressions.

A saved model has an ``intercept`` and ``terms``, each of which adds ``weight * (feature - center) / scale``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    col,
    expr,
    forall,
    lit,
    transform,
    try_divide,
    zip_with,
)

from loadcast.columns import FEATURES, PREDICTION, SERIES_HOUR
from loadcast.functions.numbers import finite_or_null
from loadcast.operators.joins import join_dimension
from loadcast.operators.latest import get_latest_records
from loadcast.operators.scaling import fit_scalers

# Alias of the production model.
PROD = "prod"

TERMS_TYPE = (
    "array<struct<feature: string, center: double, scale: double, weight: double>>"
)


def get_champion_models(versions: DataFrame) -> DataFrame:
    """Return each series' production model, converted by ``to_coefficient_form``, if it is a valid linear model.

    If several versions have the alias, the latest is used. If it is invalid, there is no fallback to an older version.
    """
    prod_models = versions.filter(col("model_alias") == PROD).select(
        "series_id", "model_id", "intercept", "terms"
    )
    known_features = lit(list(FEATURES))

    def is_valid_term(term: Column) -> Column:
        center, scale, weight = (
            finite_or_null(term[name]) for name in ("center", "scale", "weight")
        )
        return (
            center.isNotNull()
            & weight.isNotNull()
            & (scale != 0)
            & array_contains(known_features, term["feature"])
        )

    latest_models = get_latest_records(prod_models, ["series_id"], ["model_id"])
    return to_coefficient_form(
        latest_models.filter(
            finite_or_null("intercept").isNotNull() & forall("terms", is_valid_term)
        )
    )


def should_promote(challenger_mape: Column, champion_mape: Column) -> Column:
    """Return whether the challenger's MAPE is strictly lower than the champion's, or the champion's is null."""
    return champion_mape.isNull() | (challenger_mape < champion_mape)


def to_coefficient_form(models: DataFrame) -> DataFrame:
    """Replace ``intercept`` and ``terms`` with an ``offset`` and a ``slopes`` array in ``FEATURES`` order.

    This matches terms to features by name once per model instead of once per scored row.
    """

    def term_slope(term: Column) -> Column:
        return try_divide(term["weight"], term["scale"])

    def feature_slope(feature: Column) -> Column:
        matching_terms = F.filter("terms", lambda term: term["feature"] == feature)
        return aggregate(
            matching_terms, lit(0.0), lambda acc, term: acc + term_slope(term)
        )

    offset = aggregate(
        "terms", "intercept", lambda acc, term: acc - term_slope(term) * term["center"]
    )
    slopes = transform(lit(list(FEATURES)), feature_slope)
    return models.withColumns({"offset": offset, "slopes": slopes}).drop(
        "intercept", "terms"
    )


def linear_predictor(features: Sequence[str] = FEATURES) -> Column:
    """Return ``offset`` plus the dot product of the given features and their slopes, or null if any feature is null."""
    products = (
        f"slopes[{FEATURES.index(name)}] * CAST(`{name}` AS DOUBLE)"
        for name in features
    )
    return expr(" + ".join(["`offset`", *products]))


def predict(
    df: DataFrame,
    models: DataFrame,
    keys: Sequence[str] = ("series_id",),
    how: str = "inner",
) -> DataFrame:
    """Join rows to their model, adding ``prediction`` and the model's other columns. ``models`` has one row per key."""
    return (
        join_dimension(df, models, keys, how)
        .withColumn(PREDICTION, linear_predictor())
        .drop("offset", "slopes")
    )


def with_baselines(df: DataFrame, models: DataFrame) -> DataFrame:
    """Return the models for the series in ``df``, with feature ``centers`` and the mean prediction as ``baseline``."""
    with_centers = models.join(
        fit_scalers(df, ["series_id"]).select("series_id", "centers"), "series_id"
    )
    products = zip_with("slopes", "centers", lambda slope, center: slope * center)
    return with_centers.withColumn(
        "baseline", aggregate(products, "offset", lambda acc, product: acc + product)
    )


def compute_shap_values(df: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute exact SHAP values per row and feature. They sum to the row's prediction minus ``baseline``."""
    shap_cols = (
        expr(f"slopes[{i}] * (CAST(`{name}` AS DOUBLE) - centers[{i}])").alias(name)
        for i, name in enumerate(FEATURES)
    )
    return join_dimension(df, baselines, ["series_id"]).select(
        *SERIES_HOUR, "model_id", "baseline", *shap_cols
    )
