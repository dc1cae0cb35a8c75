"""Fit a separate linear model for each series."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadcast.columns import FEATURES, LABEL
from loadcast.models.linear import LinearFit
from loadcast.models.moments import Moments, moments_per_group
from loadcast.operators.champions import TERMS_TYPE

# A series needs one week of training rows to cover every hour of the week.
MIN_TRAINING_ROWS = 168

_FIT_SCHEMA = f"n_train bigint, intercept double, terms {TERMS_TYPE}, left_out map<string, string>"
_COLUMNS = (*FEATURES, LABEL)


def fit_each_series(
    train_df: DataFrame,
    fit_fn: Callable[[Moments, dict[str, Any]], LinearFit],
    settings_df: DataFrame | None = None,
    min_rows: int = MIN_TRAINING_ROWS,
    clustered: bool = False,
) -> DataFrame:
    """Fit each series with at least ``min_rows`` rows and return one row per model in the registry's linear format.

    ``fit_fn`` receives a series' moments rather than its rows, so series length is unbounded. If ``settings_df`` (one
    row per series) is given, only those series are fitted and ``fit_fn`` also receives their settings. Set
    ``clustered`` to skip the sort when the input is already grouped by series.
    """
    moments_df = moments_per_group(train_df, "series_id", _COLUMNS, clustered)
    if settings_df is not None:
        moments_df = moments_df.join(settings_df, "series_id")
    schema = StructType(
        [*moments_df.drop("moments").schema, *StructType.fromDDL(_FIT_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            models = []
            for series in batch.to_pylist():
                moments = Moments.from_bytes(_COLUMNS, series.pop("moments"))
                if moments.n >= min_rows:
                    models.append(
                        {
                            **series,
                            "n_train": moments.n,
                            **fit_fn(moments, series).as_record(),
                        }
                    )
            if models:
                yield pa.RecordBatch.from_pylist(models, arrow_schema)

    return moments_df.mapInArrow(fit_partition, schema)
