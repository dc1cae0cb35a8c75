"""Random forests and boosted trees, trained with MLlib if its cached data fits in memory and out of core otherwise."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from functools import reduce
from typing import TypeVar

from pyspark import StorageLevel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from loadcast.columns import LABEL, PREDICTION, SERIES_HOUR
from loadcast.functions.metrics import mape
from loadcast.models.binned_rows import (
    BinnedRows,
    TreeGrowthConfig,
    bootstrap_weights,
    subsample_weights,
)
from loadcast.models.dataset import Dataset
from loadcast.models.family import SEED, FittedModel, Params, ParamRange, TunableFamily
from loadcast.models.tree_sums import TreeSumModel
from loadcast.operators.splits import TUNE_TRAIN, TUNE_VAL
from loadcast.session import map_concurrently
from loadcast.sinks.scratch import (
    cached,
    materialize,
    scratch_scope,
    resolve_checkpoint_dir,
)

Outcome = TypeVar("Outcome")

MAX_BINS = 32

# Tree training runs thousands of short jobs. Smaller tasks are dominated by overhead and larger ones are slow to retry,
# so as the data grows, increase the partition count first, then the partition size, then the count again.
_SMALL_TASK_ROWS = 100_000
_LARGE_TASK_ROWS = 2_000_000
_MANY_TASKS = 1000

_CHECKPOINT_INTERVAL = 30

# Each MLlib fit caches a copy of the training data. Limit concurrent fits to this many cached rows per core in total.
_CACHED_ROWS_PER_CORE = 2_000_000

# MLlib's copy takes over 200 bytes per row and can't be stored off-heap. Larger tables are streamed from binned files.
_MOST_CACHED_ROWS = 1_000_000

# Each pass over the binned files applies all trees added since the last write, so rewrite after this many tree levels.
_LEVELS_PER_REWRITE = 75


class TreeEnsemble(TunableFamily):
    """Base class for ensembles that split on ``max_bins`` quantiles per feature. More bins make deep trees costlier.

    Ensemble size and depth are searched on a log scale because the relative change is what matters: adding 100 trees
    affects a small ensemble far more than a large one.
    """

    def __init__(self, max_bins: int = MAX_BINS):
        self.max_bins = max_bins

    def _binned(self, data: Dataset, splits: Sequence[str]) -> closing[BinnedRows]:
        return closing(BinnedRows.of(data, splits, self.max_bins))

    @contextmanager
    def _vectors(self, data: Dataset, splits: Sequence[str]) -> Iterator[DataFrame]:
        """Yield the splits as feature vectors, persisting the rows to disk to leave memory for MLlib's binned copy.

        MLlib samples by row position within each partition, so partitioning and sort order depend only on the data.
        This makes fits reproducible across clusters and input layouts, and sampling deterministic on task retries.
        """
        resolve_checkpoint_dir(data.spark)
        n_rows = data.size(*splits)
        n_partitions = max(
            min(math.ceil(n_rows / _SMALL_TASK_ROWS), _MANY_TASKS),
            math.ceil(n_rows / _LARGE_TASK_ROWS),
            1,
        )
        df = (
            data.rows(*splits)
            .repartition(n_partitions, *SERIES_HOUR)
            .sortWithinPartitions(*SERIES_HOUR)
        )
        with cached(
            df.select(*SERIES_HOUR, *data.features, LABEL), StorageLevel.DISK_ONLY
        ) as cached_df:
            yield _build_assembler(data).transform(cached_df).select(
                *SERIES_HOUR, "features", LABEL
            )


class BoostedTrees(TreeEnsemble):
    """Gradient-boosted trees with squared error loss. ``colsample`` is the fraction of features sampled per split."""

    name = "boosted_trees"
    defaults = {
        "n_estimators": 100,
        "max_depth": 3,
        "learning_rate": 0.2,
        "subsample": 1.0,
        "colsample": 1.0,
    }
    space = {
        "n_estimators": ParamRange(100, 500, log=True),
        "max_depth": ParamRange(3, 12, log=True),
        "learning_rate": ParamRange(0.005, 0.3, log=True),
        "subsample": ParamRange(0.5, 1.0),
        "colsample": ParamRange(0.5, 1.0),
    }

    def fit(self, data: Dataset, splits: Sequence[str], params: Params) -> FittedModel:
        if _exceeds_cache_limit(data, splits):
            with self._binned(data, splits) as binned:
                return self.fitted(
                    data, params, [self._boost_from_files(binned, params)]
                )
        with self._vectors(data, splits) as train_df:
            return self.fitted(
                data, params, [_build_assembler(data), self._boost(train_df, params)]
            )

    def validation_errors(
        self, data: Dataset, candidates: Sequence[Params]
    ) -> list[float]:
        with self._trials(data) as fit_predict:

            def evaluate(params: Params) -> float:
                return (
                    fit_predict(params)
                    .agg(mape(col(LABEL), col(PREDICTION)))
                    .first()[0]
                )

            return _run_longest_first(data, evaluate, candidates)

    @contextmanager
    def _trials(self, data: Dataset) -> Iterator[Callable[[Params], DataFrame]]:
        """Yield a function that fits a model on ``TUNE_TRAIN`` and returns the ``TUNE_VAL`` rows with predictions."""
        if _exceeds_cache_limit(data, [TUNE_TRAIN]):
            with self._binned(data, [TUNE_TRAIN]) as binned:
                yield lambda params: self._boost_from_files(binned, params).transform(
                    data.rows(TUNE_VAL)
                )
        else:
            with self._vectors(data, [TUNE_TRAIN]) as train_df, self._vectors(
                data, [TUNE_VAL]
            ) as val_df:
                yield lambda params: self._boost(train_df, params).transform(val_df)

    def _boost_from_files(self, binned: BinnedRows, params: Params) -> TreeSumModel:
        """Train out of core. As in MLlib, the first tree has weight 1 and the rest are scaled by the learning rate."""
        config = TreeGrowthConfig(
            params["max_depth"],
            params["colsample"],
            subsample_weights(params["subsample"]),
        )
        trees, n_applied = [], 0
        with ExitStack() as cleanup:
            for iteration in range(params["n_estimators"]):
                if (iteration - n_applied) * config.max_depth >= _LEVELS_PER_REWRITE:
                    binned, n_applied = binned.less(trees[n_applied:]), iteration
                    cleanup.close()
                    cleanup.callback(binned.close)
                (tree,) = binned.grow([iteration], config, trees[n_applied:])
                trees.append(tree.scaled(params["learning_rate"] if iteration else 1.0))
        return TreeSumModel.of(binned.binning, trees)

    def _boost(self, train_df: DataFrame, params: Params) -> GBTRegressionModel:
        regressor = GBTRegressor(
            labelCol=LABEL,
            lossType="squared",
            maxIter=params["n_estimators"],
            maxDepth=params["max_depth"],
            maxBins=self.max_bins,
            # The learning rate is the fraction of the residual each tree removes; MLlib fits twice the residual.
            stepSize=params["learning_rate"] / 2,
            subsamplingRate=params["subsample"],
            featureSubsetStrategy=_feature_subset_strategy(params["colsample"]),
            # Trees since the last checkpoint are serialized with every task, so checkpoint deep trees more often.
            checkpointInterval=max(2, _CHECKPOINT_INTERVAL // params["max_depth"]),
            seed=SEED,
        )
        return regressor.fit(train_df)


class RandomForest(TreeEnsemble):
    """A random forest in which every tree bootstraps from all rows.

    It is trained as *subforests*: small, independently seeded MLlib forests. This bounds training memory and lets
    hyperparameter search keep each subforest's predictions while discarding its trees.
    """

    name = "random_forest"
    defaults = {
        "n_estimators": 100,
        "max_depth": 8,
        "min_samples_leaf": 5,
        "max_features": 0.5,
    }
    space = {
        "n_estimators": ParamRange(100, 500, log=True),
        "max_depth": ParamRange(3, 20, log=True),
        "min_samples_leaf": ParamRange(1, 10),
        "max_features": ParamRange(0.3, 1.0),
    }

    def fit(self, data: Dataset, splits: Sequence[str], params: Params) -> FittedModel:
        if _exceeds_cache_limit(data, splits):
            # Clip predictions so that rounding errors in the histograms can't push them outside the label range.
            bounds = [
                float(bound)
                for bound in data.rows(*splits).agg(F.min(LABEL), F.max(LABEL)).first()
            ]
            with self._binned(data, splits) as binned:
                return self.fitted(
                    data,
                    params,
                    [
                        self._grow_from_files(
                            binned, _split_into_subforests(params), bounds
                        )
                    ],
                )
        with self._vectors(data, splits) as train_df:
            parallelism = _max_concurrent_fits(data, splits)
            models = map_concurrently(
                data.spark,
                lambda subforest: self._grow(train_df, subforest),
                _split_into_subforests(params),
                parallelism,
            )
        weighted_sum = " + ".join(
            f"{model.getNumTrees} * {model.getPredictionCol()}" for model in models
        )
        averager = SQLTransformer(
            statement=f"SELECT *, ({weighted_sum}) / {params['n_estimators']} AS {PREDICTION} FROM __THIS__"
        )
        return self.fitted(data, params, [_build_assembler(data), *models, averager])

    def validation_errors(
        self, data: Dataset, candidates: Sequence[Params]
    ) -> list[float]:
        subforests = [
            {**subforest, "trial": trial}
            for trial, params in enumerate(candidates)
            for subforest in _split_into_subforests(params)
        ]
        with self._trials(data) as fit_predict, scratch_scope():

            def compute_weighted_predictions(subforest: Params) -> DataFrame:
                weight = (
                    subforest["n_estimators"]
                    / candidates[subforest["trial"]]["n_estimators"]
                )
                vote_cols = {
                    "trial": lit(subforest["trial"]),
                    "vote": weight * col(PREDICTION),
                }
                return materialize(
                    fit_predict(subforest)
                    .withColumns(vote_cols)
                    .select(*SERIES_HOUR, LABEL, *vote_cols)
                )

            votes = reduce(
                DataFrame.union,
                _run_longest_first(data, compute_weighted_predictions, subforests),
            )
            predictions = votes.groupBy("trial", *SERIES_HOUR, LABEL).agg(
                F.sum("vote").alias(PREDICTION)
            )
            errors = (
                predictions.groupBy("trial")
                .agg(mape(col(LABEL), col(PREDICTION)))
                .collect()
            )
        return [error for _, error in sorted(errors)]

    @contextmanager
    def _trials(self, data: Dataset) -> Iterator[Callable[[Params], DataFrame]]:
        """Yield a function that fits a subforest on ``TUNE_TRAIN`` and returns ``TUNE_VAL`` rows with predictions."""
        if _exceeds_cache_limit(data, [TUNE_TRAIN]):
            with self._binned(data, [TUNE_TRAIN]) as binned:
                yield lambda subforest: self._grow_from_files(
                    binned, [subforest]
                ).transform(data.rows(TUNE_VAL))
        else:
            with self._vectors(data, [TUNE_TRAIN]) as train_df, self._vectors(
                data, [TUNE_VAL]
            ) as val_df:
                yield lambda subforest: self._grow(
                    train_df, subforest
                ).setPredictionCol(PREDICTION).transform(val_df)

    def _grow_from_files(
        self,
        binned: BinnedRows,
        subforests: Sequence[Params],
        bounds: Sequence[float] | None = None,
    ) -> TreeSumModel:
        """Train one forest's subforests out of core, sharing passes over the data, and average their trees."""
        params = subforests[0]
        config = TreeGrowthConfig(
            params["max_depth"],
            params["max_features"],
            bootstrap_weights(),
            params["min_samples_leaf"],
        )
        seeds = [
            subforest["number"] * 2**20 + i
            for subforest in subforests
            for i in range(subforest["n_estimators"])
        ]
        return TreeSumModel.of(
            binned.binning,
            (tree.scaled(1 / len(seeds)) for tree in binned.grow(seeds, config)),
            bounds,
        )

    def _grow(
        self, train_df: DataFrame, subforest: Params
    ) -> RandomForestRegressionModel:
        regressor = RandomForestRegressor(
            labelCol=LABEL,
            predictionCol=f"_grove_{subforest['number']}",
            numTrees=subforest["n_estimators"],
            maxDepth=subforest["max_depth"],
            maxBins=self.max_bins,
            minInstancesPerNode=subforest["min_samples_leaf"],
            featureSubsetStrategy=_feature_subset_strategy(subforest["max_features"]),
            # Subforests train concurrently, and each uses this much memory per task for split statistics.
            maxMemoryInMB=64,
            # Cache each row's node ID to avoid sending large trees to the tasks at every level.
            cacheNodeIds=subforest["max_depth"] > 10,
            # MLlib adds the partition index to the seed, so space the subforest seeds far apart.
            seed=SEED + subforest["number"] * 2**20,
        )
        return regressor.fit(train_df)


def _split_into_subforests(params: Params) -> list[Params]:
    """Return the parameters for each subforest of a forest. Deeper trees mean fewer trees per subforest."""
    n_trees = params["n_estimators"]
    n_subforests = math.ceil(n_trees / (13 if params["max_depth"] > 6 else 50))
    return [
        {**params, "number": i, "n_estimators": len(range(i, n_trees, n_subforests))}
        for i in range(n_subforests)
    ]


def _run_longest_first(
    data: Dataset, run_trial: Callable[[Params], Outcome], trials: Sequence[Params]
) -> list[Outcome]:
    """Run trials concurrently, longest first to avoid stragglers, and return the results in input order."""
    order = sorted(
        range(len(trials)),
        key=lambda i: -trials[i]["n_estimators"] * trials[i]["max_depth"],
    )
    parallelism = _max_concurrent_fits(data, [TUNE_TRAIN])
    results = dict(
        zip(
            order,
            map_concurrently(
                data.spark, lambda i: run_trial(trials[i]), order, parallelism
            ),
        )
    )
    return [results[i] for i in range(len(trials))]


def _exceeds_cache_limit(data: Dataset, splits: Sequence[str]) -> bool:
    return data.size(*splits) > _MOST_CACHED_ROWS


def _max_concurrent_fits(data: Dataset, splits: Sequence[str]) -> int:
    row_budget = _CACHED_ROWS_PER_CORE * data.spark.sparkContext.defaultParallelism
    return max(row_budget // max(data.size(*splits), 1), 1)


def _build_assembler(data: Dataset) -> VectorAssembler:
    return VectorAssembler(inputCols=list(data.features), outputCol="features")


def _feature_subset_strategy(fraction: float) -> str:
    """Format the fraction as a float, since MLlib parses ``"1"`` as one feature and ``"1.0"`` as all features."""
    return repr(float(fraction))
