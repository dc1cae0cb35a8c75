"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key according to the ``order_by`` columns, with nulls sorting first.

    Uses an aggregation instead of a window so that each task reduces its rows before the shuffle. Keys with many
    revisions therefore do not cause skew.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_columns), struct(*order_by))
    return (
        df.groupBy(*keys)
        .agg(latest.alias("winner"))
        .select(*keys, "winner.*")
        .select(*df.columns)
    )
