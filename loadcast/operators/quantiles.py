"""Exact quantiles that, unlike ``percentile``, avoid collecting all of a group's values in a single task."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, floor, lit, when

from loadcast.operators.groups import Groups

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def exact_quantiles(
    histogram: DataFrame,
    groups: Groups,
    column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute the named quantiles per group by linear interpolation at rank ``probability * (n - 1)``.

    ``histogram`` must have one row per group and distinct non-null value, with its ``count``.
    """
    ranked = groups.running(histogram, [column], "sum", col("count"), "below", "n")
    first_rank = coalesce("below", lit(0))

    def value_at(rank: Column) -> Column:
        return F.max(when(first_rank <= rank, col(column)))

    def quantile(probability: float) -> Column:
        rank = probability * (col("n") - 1)
        low = value_at(floor(rank))
        high = value_at(ceil(rank))
        return low + F.max(rank % 1) * (high - low)

    return ranked.groupBy(*groups.keys).agg(
        *(quantile(p).alias(name) for name, p in probabilities.items())
    )
