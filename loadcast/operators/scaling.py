"""Per-group z-score standardization."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, transform, when

from loadcast.columns import FEATURES
from loadcast.operators.joins import join_dimension

# Variation below this threshold is floating-point noise, so the feature is treated as constant.
CONSTANT_FEATURE_THRESHOLD = 1e-9


def fit_scalers(
    df: DataFrame, keys: Sequence[str], features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return each group's ordered ``features`` with their ``centers`` (means) and ``scales`` (population stddevs).

    Constant features get a scale of 1.
    """
    means = ", ".join(f"avg(CAST(`{name}` AS DOUBLE))" for name in features)
    stddevs = ", ".join(f"stddev_pop(CAST(`{name}` AS DOUBLE))" for name in features)
    scales = transform(
        expr(f"array({stddevs})"),
        lambda s: when(s < CONSTANT_FEATURE_THRESHOLD, 1.0).otherwise(s),
    )
    return df.groupBy(*keys).agg(
        lit(list(features)).alias("features"),
        expr(f"array({means})").alias("centers"),
        scales.alias("scales"),
    )


def standardize(
    df: DataFrame,
    scalers: DataFrame,
    keys: Sequence[str],
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Replace the features with their z-scores. Rows in groups without a scaler are dropped."""
    z_scores = {
        name: expr(f"(CAST(`{name}` AS DOUBLE) - centers[{index}]) / scales[{index}]")
        for index, name in enumerate(features)
    }
    return (
        join_dimension(df, scalers.drop("features"), keys)
        .withColumns(z_scores)
        .drop("centers", "scales")
    )
