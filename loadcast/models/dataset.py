"""Training and test data for pooled (global) models, which are fitted across all series."""

from collections.abc import Callable
from functools import reduce
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import BooleanType, NumericType

from loadcast.columns import LABEL, PREDICTION, SERIES_HOUR
from loadcast.models.moments import Moments, collect_moments
from loadcast.operators.splits import TRAINING_SPLITS, SharedCutoffs
from loadcast.sinks.warehouse import PARTITION

# Feature table columns that aren't model inputs. Some loaders store unparseable values in _rescued_data.
NON_FEATURE_COLUMNS = (*SERIES_HOUR, LABEL, "_rescued_data", PARTITION)

# Columns added during training and prediction.
_RESERVED_COLUMNS = ("split", "usable", "features", PREDICTION)


class Dataset:
    """The usable rows of a persisted feature table, split at shared cutoffs, with statistics reused across fits.

    Every column not in ``NON_FEATURE_COLUMNS`` is a feature. If the table still has its partition column, pass the
    warehouse's ``partition_of`` as ``partition_fn`` to enable partition pruning when reading a split.
    """

    def __init__(
        self, table: DataFrame, partition_fn: Callable[[Column], Column] | None = None
    ):
        self.spark = table.sparkSession
        self.input_schema = _feature_types(table)
        self.features = tuple(self.input_schema)
        self.cutoffs = SharedCutoffs.find(table, features=self.features)
        self._rows = self.cutoffs.split(table).filter("usable").drop("usable")
        self._partition_of = partition_fn
        self._moments: dict[str, Moments] | None = None
        self._moments_lock = Lock()

    def rows(self, *splits: str) -> DataFrame:
        df = self._rows.filter(self.cutoffs.covers(*splits))
        start, end = self.cutoffs.span(*splits)
        if self._partition_of and start is not None:
            df = df.filter(col(PARTITION) >= self._partition_of(start))
        if self._partition_of and end is not None:
            df = df.filter(col(PARTITION) <= self._partition_of(end))
        return df.drop(PARTITION)

    def size(self, *splits: str) -> int:
        return sum(self.cutoffs.sizes[split] for split in splits)

    def moments(self, *splits: str) -> Moments:
        """Return the feature and label moments over the given splits.

        The first call computes and caches the moments of all training splits in a single pass.
        """
        with self._moments_lock:
            if self._moments is None:
                self._moments = collect_moments(
                    self.rows(*TRAINING_SPLITS), "split", [*self.features, LABEL]
                )
        return reduce(
            Moments.merge,
            (self._moments[split] for split in splits if self.size(split)),
        )

    def input_example(self, n_rows: int = 5) -> list[dict[str, Any]]:
        """Return the features of the first training rows, ordered by period and then series."""
        example_df = (
            self.rows(*TRAINING_SPLITS).orderBy("period", "series_id").limit(n_rows)
        )
        return [row.asDict() for row in example_df.select(*self.features).collect()]

    def sample(self, n_rows: int, seed: int, *splits: str) -> list[dict[str, Any]]:
        """Return a uniform sample of feature rows, selected by lowest key hash so it is independent of partitioning."""
        sample_df = (
            self.rows(*splits).orderBy(xxhash64(lit(seed), *SERIES_HOUR)).limit(n_rows)
        )
        return [row.asDict() for row in sample_df.select(*self.features).collect()]


def _feature_types(table: DataFrame) -> dict[str, str]:
    types = {}
    for field in table.drop(*NON_FEATURE_COLUMNS).schema:
        type_name = field.dataType.simpleString()
        if not isinstance(field.dataType, NumericType | BooleanType):
            raise ValueError(
                f"the feature {field.name} must be a number or a flag, not {type_name}"
            )
        if field.name in _RESERVED_COLUMNS or set(field.name) & set(".`"):
            raise ValueError(f"a feature can't be named {field.name}")
        types[field.name] = type_name if type_name in ("boolean", "int") else "double"
    return types
