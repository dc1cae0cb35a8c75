"""Chronological splits of the feature table. A random split would leak future data into training."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from loadcast.columns import FEATURES, LABEL
from loadcast.operators.features import all_not_null, has_all_features
from loadcast.operators.groups import Groups
from loadcast.sinks.scratch import materialize, scratch_scope

TUNE_TRAIN = "tune_train"
TUNE_VAL = "tune_val"
TEST = "test"
TRAINING_SPLITS = (TUNE_TRAIN, TUNE_VAL)


@dataclass(frozen=True)
class SplitRatios:
    """The fraction of rows used for training, and the fraction of those used to fit hyperparameter search trials."""

    training: float = 0.8
    tuning: float = 0.8

    def test_from(self, n: Column) -> Column:
        return floor(self.training * n)

    def validation_from(self, n: Column) -> Column:
        return floor(self.tuning * self.test_from(n))


DEFAULT_SPLIT_RATIOS = SplitRatios()


def has_full_history(features: Sequence[str] = FEATURES) -> Column:
    """Check whether a row has a full week of history, based on the weekly columns present in ``features``."""
    return all_not_null(
        [name for name in ("lag_168h", "rolling_168h_mean") if name in features]
    )


def is_usable() -> Column:
    """Check whether the label and all features are non-null, as required for training and testing."""
    return col(LABEL).isNotNull() & has_all_features()


def is_training() -> Column:
    return col("split") != TEST


def split_each_series(
    features: DataFrame, series: Groups, ratios: SplitRatios = DEFAULT_SPLIT_RATIOS
) -> DataFrame:
    """Split each series by its own row count, for per-series models.

    Drops warm-up rows and adds the ``split`` and ``usable`` columns.
    """
    numbered = series.numbered(
        features.filter(has_full_history()), ["period"], "_row", "_rows"
    )
    n_rows = col("_rows")
    split = _split(
        col("_row"), ratios.validation_from(n_rows), ratios.test_from(n_rows)
    )
    return numbered.withColumns({"split": split, "usable": is_usable()}).drop(
        "_row", "_rows"
    )


@dataclass(frozen=True)
class SharedCutoffs:
    """Validation and test cutoffs shared by all series, in epoch microseconds. Used for pooled models.

    ``sizes`` holds the usable row count of each split, plus the ``unusable`` and ``lost_to_warmup`` counts.
    """

    validation_from: int
    test_from: int
    sizes: dict[str, int]
    features: Sequence[str]

    @classmethod
    def find(
        cls,
        df: DataFrame,
        ratios: SplitRatios = DEFAULT_SPLIT_RATIOS,
        features: Sequence[str] = FEATURES,
    ) -> "SharedCutoffs":
        """Compute the exact cutoffs in one pass by counting rows per period instead of sorting them."""
        with scratch_scope():
            period_counts = materialize(
                df.groupBy(
                    lit("all").alias("pool"), unix_micros("period").alias("instant")
                ).agg(
                    count("*").alias("n_rows"),
                    count_if(has_full_history(features)).alias("n_warm"),
                    count_if(all_not_null([LABEL, *features])).alias("n_usable"),
                )
            )
            pool = Groups.measure(period_counts, ["pool"])
            ranked = pool.running(
                period_counts, ["instant"], "sum", col("n_warm"), "before", "n"
            )
            # Assign each period to the split of its last row, since a cutoff within a period applies to all its rows.
            last_index = coalesce("before", lit(0)) + col("n_warm") - 1
            n = col("n")
            grouped = ranked.groupBy(
                _split(
                    last_index, ratios.validation_from(n), ratios.test_from(n)
                ).alias("split")
            )
            counts = (
                F.sum(name).alias(name) for name in ("n_rows", "n_warm", "n_usable")
            )
            splits = grouped.agg(F.min("instant").alias("start"), *counts).collect()

        starts = {row.split: row.start for row in splits}
        sizes = {
            "lost_to_warmup": sum(row.n_rows - row.n_warm for row in splits),
            "unusable": sum(row.n_warm - row.n_usable for row in splits),
            **dict.fromkeys([*TRAINING_SPLITS, TEST], 0),
            **{row.split: row.n_usable for row in splits},
        }
        test_from = starts.get(TEST, 0)
        return cls(starts.get(TUNE_VAL, test_from), test_from, sizes, features)

    def split(self, df: DataFrame) -> DataFrame:
        """Drop warm-up rows and add the ``split`` and ``usable`` columns."""
        split = _split(unix_micros("period"), self.validation_from, self.test_from)
        usable = all_not_null([LABEL, *self.features])
        return df.filter(has_full_history(self.features)).withColumns(
            {"split": split, "usable": usable}
        )

    def span(self, *splits: str) -> tuple[Column | None, Column | None]:
        """Return the start and end timestamps spanning the given splits, with None for an unbounded side."""
        bounds = [
            None,
            *(
                timestamp_micros(lit(cutoff))
                for cutoff in (self.validation_from, self.test_from)
            ),
            None,
        ]
        indices = [(*TRAINING_SPLITS, TEST).index(split) for split in splits]
        return bounds[min(indices)], bounds[max(indices) + 1]

    def covers(self, *splits: str) -> Column:
        """Check whether ``period`` is in any given split, using range predicates for Parquet row group pruning."""
        past_tuning, past_training = (
            col("period") >= timestamp_micros(lit(cutoff))
            for cutoff in (self.validation_from, self.test_from)
        )
        predicates = {
            TUNE_TRAIN: ~past_tuning,
            TUNE_VAL: past_tuning & ~past_training,
            TEST: past_training,
        }
        return reduce(operator.or_, (predicates[split] for split in splits))


def split_at_global_cutoffs(
    features: DataFrame, ratios: SplitRatios = DEFAULT_SPLIT_RATIOS
) -> DataFrame:
    """Split all series at shared cutoffs, dropping warm-up rows and adding the ``split`` and ``usable`` columns.

    ``features`` is read twice, so it should be a materialized table.
    """
    return SharedCutoffs.find(features, ratios).split(features)


def _split(
    position: Column, validation_from: Column | int, test_from: Column | int
) -> Column:
    return (
        when(position >= test_from, TEST)
        .when(position >= validation_from, TUNE_VAL)
        .otherwise(TUNE_TRAIN)
    )
