"""Column profiling: value counts, constant columns, distributions and correlations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    rint,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)

from loadcast.operators.features import to_double_array, column_name_at
from loadcast.operators.groups import Groups
from loadcast.operators.joins import join_dimension
from loadcast.operators.quantiles import QUARTILES, exact_quantiles
from loadcast.operators.scaling import CONSTANT_FEATURE_THRESHOLD
from loadcast.sinks.scratch import materialize
from loadcast.sources.local import create_local_dataframe

# The rank error of an approximate quantile is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000

# The HyperLogLog sketch uses 2 ** DISTINCT_SKETCH_BITS registers, for a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14

PROFILE_COLUMNS = (
    "column_name",
    "n",
    "n_null",
    "n_distinct",
    "min_value",
    "max_value",
    "mean_value",
    "stddev",
)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each ``value`` per ``column_name``, including nulls. The columns must share a type."""
    return (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )


def find_constant_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Report whether each column is constant within each group. Null counts as a distinct value."""
    n_rows = count("*")

    def summarize_column(name: str) -> Column:
        n_non_null = count(name)
        is_constant = (n_non_null == 0) | (
            (n_non_null == n_rows) & (F.min(name) == F.max(name))
        )
        return struct(
            lit(name).alias("column_name"),
            n_rows.alias("n_rows"),
            (n_rows - n_non_null).alias("n_null"),
            is_constant.alias("is_constant"),
        )

    summaries = df.groupBy(*keys).agg(
        array(*map(summarize_column, columns)).alias("verdicts")
    )
    return summaries.select(*keys, inline("verdicts"))


def drop_constant_columns(df: DataFrame) -> DataFrame:
    """Drop columns that have the same value in every row. Detecting them takes one pass over the data."""
    constant_columns = (
        find_constant_columns(df, [], df.columns)
        .filter("is_constant AND n_rows > 0")
        .collect()
    )
    return df.drop(*(row.column_name for row in constant_columns))


def exact_profile(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact counts, range, mean, sample stddev and quartiles from ``value_counts`` output."""
    counts = materialize(counts)
    value = col("value")
    weight = when(value.isNotNull(), col("count")).otherwise(0)
    totals = counts.groupBy("column_name").agg(
        F.sum(weight).alias("n"),
        F.sum(col("count") - weight).alias("n_null"),
        count(value).alias("n_distinct"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        try_divide(F.sum(value * weight), F.sum(weight)).alias("mean_value"),
    )

    non_null_counts = counts.filter(value.isNotNull())
    sum_of_squares = F.sum(weight * F.pow(value - col("mean_value"), 2))
    stddevs = (
        join_dimension(
            non_null_counts, totals.select("column_name", "mean_value"), ["column_name"]
        )
        .groupBy("column_name")
        .agg(sqrt(try_divide(sum_of_squares, F.sum(weight) - 1)).alias("stddev"))
    )
    quartiles = exact_quantiles(
        non_null_counts,
        Groups.measure(non_null_counts, ["column_name"]),
        "value",
        QUARTILES,
    )
    return _fill_missing_column_profiles(
        columns,
        totals.join(stddevs, "column_name", "left").join(
            quartiles, "column_name", "left"
        ),
    )


def approximate_profile(
    df: DataFrame, columns: Sequence[str], decimals: int = 6
) -> DataFrame:
    """Approximate ``exact_profile`` in a single pass that shuffles only sketches.

    Values are rounded to ``decimals`` places for the distinct count.
    """
    values = df.select(posexplode(to_double_array(columns)).alias("place", "value"))
    value = col("value")
    # Hash the value because the sketch accepts integers, not doubles. Adding zero normalizes -0.0 to 0.0.
    value_hash = when(value.isNotNull(), xxhash64(rint(value * 10.0**decimals) + 0.0))
    profile = values.groupBy("place").agg(
        count(value).alias("n"),
        count_if(value.isNull()).alias("n_null"),
        hll_sketch_estimate(hll_sketch_agg(value_hash, DISTINCT_SKETCH_BITS)).alias(
            "n_distinct"
        ),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        avg(value).alias("mean_value"),
        stddev_samp(value).alias("stddev"),
        *approximate_quantiles(value, QUARTILES),
    )
    return _fill_missing_column_profiles(
        columns, profile.withColumn("column_name", column_name_at("place", columns))
    )


def approximate_quantiles(
    value: Column, probabilities: Mapping[str, float]
) -> list[Column]:
    """Return one named quantile aggregate per probability, all computed from the same mergeable sketch."""
    quantiles = percentile_approx(
        value, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]


def compute_correlations(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], label: str
) -> DataFrame:
    """Compute each feature's Pearson correlation with the label per group, using rows where both are non-null.

    The result is null if either side is constant, a case in which ``corr`` would fail or amplify floating-point noise.
    """
    values = df.select(
        *keys, label, posexplode(to_double_array(features)).alias("place", "value")
    )
    both_non_null = col("value").isNotNull() & col(label).isNotNull()
    pairs = values.withColumns(
        {"x": when(both_non_null, col("value")), "y": when(both_non_null, col(label))}
    )

    both_vary = (
        least(F.max("x") - F.min("x"), F.max("y") - F.min("y"))
        >= CONSTANT_FEATURE_THRESHOLD
    )
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    clamped = greatest(lit(-1.0), least(lit(1.0), pearson))
    stats = pairs.groupBy(*keys, "place").agg(
        count("x").alias("n"), when(both_vary, clamped).alias("correlation")
    )
    return stats.select(
        *keys, column_name_at("place", features).alias("feature"), "n", "correlation"
    )


def _fill_missing_column_profiles(
    columns: Sequence[str], profile: DataFrame
) -> DataFrame:
    """Ensure every column has a profile row. Columns of an empty table get zero counts and null statistics."""
    names = create_local_dataframe(
        profile.sparkSession,
        [{"column_name": name} for name in columns],
        "column_name string",
    )
    filled = names.join(profile, "column_name", "left").fillna(
        0, ["n", "n_null", "n_distinct"]
    )
    return filled.select(*PROFILE_COLUMNS, *QUARTILES)
