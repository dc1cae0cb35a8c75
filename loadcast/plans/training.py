"""Training, tuning and comparison of pooled models, which are shared across all series."""

import json
import time
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loadcast.columns import FEATURES, LABEL, PREDICTION, SERIES_HOUR
from loadcast.functions.metrics import METRICS, error_metrics
from loadcast.models.dataset import Dataset
from loadcast.models.family import (
    Family,
    FittedModel,
    Params,
    SearchSpace,
    TunableFamily,
)
from loadcast.models.kernel_family import KernelSVR
from loadcast.models.linear import compute_significance
from loadcast.models.linear_families import ElasticNet, LeastSquares
from loadcast.models.registry import AliasedVersion, ModelRegistry
from loadcast.models.tree_families import MAX_BINS, BoostedTrees, RandomForest
from loadcast.operators.champions import PROD
from loadcast.operators.splits import TEST, TRAINING_SPLITS, TUNE_TRAIN, TUNE_VAL
from loadcast.plans.feature_table import FeatureTable
from loadcast.session import map_concurrently
from loadcast.sinks import layout
from loadcast.sinks.files import unique_name
from loadcast.sinks.warehouse import Warehouse
from loadcast.sources.local import create_local_dataframe
from loadcast.sources.tables import nullify_non_finite

N_TRIALS = 20
MODEL_FAMILIES = {
    family_cls.name: family_cls
    for family_cls in (LeastSquares, ElasticNet, RandomForest, BoostedTrees, KernelSVR)
}

# Baseline MAPE that a model must beat to be promoted when no registered model is in production.
INCUMBENT_MAPE = 0.08

_METRIC_COLUMNS = ", ".join(f"{name} double" for name in METRICS)
_COMPARISON_COLUMNS = f"family string, version int, params string, n_train bigint, n_test bigint, {_METRIC_COLUMNS}"
_TRIAL_COLUMNS = "n_fit bigint, n_val bigint, val_mape double, is_best boolean"


@dataclass(frozen=True)
class Trial:
    number: int
    params: Params
    val_mape: float
    is_best: bool


@dataclass(frozen=True)
class FitResult:
    model: FittedModel
    seconds: float


class TrainingRun:
    """Shared training steps, using a warehouse's model registry and either its feature table or a user-supplied one."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        warehouse_dir: str | None,
        table: DataFrame | None = None,
    ):
        self.spark = spark
        self.warehouse = Warehouse(spark, warehouse_dir)
        self.registry = ModelRegistry(self.warehouse)
        if table is None:
            features = FeatureTable(self.warehouse, data_dir)
            features.build_if_absent()
            self.data = Dataset(features.table.scan(), self.warehouse.partition_of)
        else:
            self.data = Dataset(table)
        self.warehouse.report("training_rows", self.data.cutoffs.sizes)

    @property
    def can_fit(self) -> bool:
        return self.data.size(*TRAINING_SPLITS) > 0

    @property
    def can_search(self) -> bool:
        return all(self.data.size(split) for split in TRAINING_SPLITS)

    def search(
        self, family: TunableFamily, n_trials: int, ranges: SearchSpace | None = None
    ) -> list[Trial]:
        """Evaluate candidate hyperparameters on the validation split. ``ranges`` overrides the default search ranges."""
        if unknown_params := set(ranges or ()) - set(family.space):
            raise ValueError(
                f"{family.name} has no parameters {sorted(unknown_params)}"
            )
        candidates = family.candidates(
            {**family.space, **(ranges or {})}, n_trials, family.search_seed
        )
        errors = family.validation_errors(self.data, candidates)
        best_index = errors.index(min(errors))
        return [
            Trial(index, *result, index == best_index)
            for index, result in enumerate(zip(candidates, errors))
        ]

    def log_trials(
        self, family: Family, trials: Sequence[Trial]
    ) -> list[dict[str, Any]]:
        """Append a search's trials to the trials table and return the new rows."""
        search_metadata = {"search_id": unique_name(), "family": family.name}
        split_sizes = {
            "n_fit": self.data.size(TUNE_TRAIN),
            "n_val": self.data.size(TUNE_VAL),
        }
        rows = [
            {
                **search_metadata,
                **split_sizes,
                **vars(trial),
                "trial_number": trial.number,
                "params": _as_json(trial.params),
            }
            for trial in trials
        ]
        ddl = f"search_id string, family string, trial_number int, params string, {_TRIAL_COLUMNS}"
        self.warehouse.table(layout.POOLED_TRIALS).insert_new(
            create_local_dataframe(self.spark, rows, ddl).coalesce(1)
        )
        return rows

    def fit(self, family: Family, params: Params | None = None) -> FitResult:
        """Fit a model on all training rows. ``params`` overrides the family's defaults."""
        start_time = time.perf_counter()
        model = family.fit(
            self.data, TRAINING_SPLITS, {**family.defaults, **(params or {})}
        )
        return FitResult(model, time.perf_counter() - start_time)

    def save(self, fit: FitResult) -> int:
        return self.registry.register([fit.model], self.data.input_example())[0]

    def register(self, fits: Sequence[FitResult]) -> list[dict[str, Any]]:
        """Register, reload and evaluate the models, then append to the results table and return the new rows."""
        versions = self.registry.register(
            [fit.model for fit in fits], self.data.input_example()
        )

        def evaluate_version(versioned_fit: tuple[int, FitResult]) -> dict[str, Any]:
            version, fit = versioned_fit
            loaded_model = self.registry.load(version)
            start_time = time.perf_counter()
            metrics = (
                loaded_model.predict(self.data.rows(TEST))
                .agg(*error_metrics(*METRICS))
                .first()
            )
            return {
                "family": loaded_model.family,
                "version": version,
                "params": _as_json(loaded_model.params),
                "n_train": self.data.size(*TRAINING_SPLITS),
                "n_test": self.data.size(TEST),
                **metrics.asDict(),
                "fit_time_sec": fit.seconds,
                "predict_time_sec": time.perf_counter() - start_time,
            }

        results = map_concurrently(self.spark, evaluate_version, zip(versions, fits))
        results_df = create_local_dataframe(
            self.spark,
            results,
            f"{_COMPARISON_COLUMNS}, fit_time_sec double, predict_time_sec double",
        )
        self.warehouse.table(layout.POOLED_RESULTS).insert_new(results_df.coalesce(1))
        return results

    def compare_and_promote(
        self,
        families: Sequence[Family] | None,
        n_trials: int,
        incumbent_mape: float = INCUMBENT_MAPE,
    ) -> list[dict[str, Any]]:
        """Tune, refit and register each family (all five by default); promote the best if it beats the incumbent."""
        if not (self.can_search and self.data.size(TEST)):
            return []
        families = families or [family_cls() for family_cls in MODEL_FAMILIES.values()]

        def search_and_refit(family: Family) -> tuple[list[Trial], FitResult]:
            trials = (
                self.search(family, n_trials)
                if isinstance(family, TunableFamily)
                else []
            )
            return trials, self.fit(family, _best_params(trials))

        searches, fits = zip(*map_concurrently(self.spark, search_and_refit, families))
        for family, trials in zip(families, searches):
            if trials:
                self.log_trials(family, trials)
        results = self.register(fits)

        best = min(results, key=lambda result: (result["mape"], result["version"]))
        incumbent = vars(
            self.registry.holder(PROD) or AliasedVersion(None, incumbent_mape)
        )
        promoted = self.registry.promote(
            PROD, AliasedVersion(best["version"], best["mape"]), incumbent_mape
        )
        self.warehouse.report(
            "train_compare_promote",
            {
                "results": results,
                "best": best,
                "incumbent": incumbent,
                "promoted": promoted,
            },
        )
        return [
            {
                **result,
                "is_best": result is best,
                "promoted": result is best and promoted,
            }
            for result in results
        ]


def train_compare_promote(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    n_trials: int = N_TRIALS,
    incumbent_mape: float = INCUMBENT_MAPE,
    families: Sequence[Family] | None = None,
) -> DataFrame:
    """Run the full training pipeline: tune, refit, register and compare five model families, and promote the best.

    Hyperparameters are selected on a validation split of the training rows; the test rows only rank the final models.
    The ``prod`` alias is reassigned only if the best MAPE is strictly below the incumbent's, or below ``incumbent_mape``
    if the alias is unassigned. Returns one row per family, or no rows if there is too little data to train and test on.
    """
    rows = TrainingRun(spark, data_dir, warehouse_dir).compare_and_promote(
        families, n_trials, incumbent_mape
    )
    return create_local_dataframe(
        spark, rows, f"{_COMPARISON_COLUMNS}, is_best boolean, promoted boolean"
    )


def train_on_table(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    table: str = "features",
    family: str = ElasticNet.name,
    params: Params | None = None,
) -> DataFrame:
    """Fit and save a model on the feature columns of ``<table>.parquet``, and predict the held-out hours.

    Every column except ``series_id``, ``period``, ``demand_mwh`` and ``_rescued_data`` is a feature and must be numeric
    or boolean. The saved model requires only those features. ``family`` must be a key of ``MODEL_FAMILIES``.
    """
    if family not in MODEL_FAMILIES:
        raise ValueError(
            f"the family must be one of {list(MODEL_FAMILIES)}, not {family}"
        )
    features_df = nullify_non_finite(spark.read.parquet(f"{data_dir}/{table}.parquet"))
    return _predict_test_rows(
        TrainingRun(spark, data_dir, warehouse_dir, features_df),
        MODEL_FAMILIES[family](),
        params,
    )


def ols_forecast(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit and save an OLS model on the 18 significant features, and predict the held-out hours."""
    return _predict_test_rows(
        TrainingRun(spark, data_dir, warehouse_dir), LeastSquares(), None
    )


def random_forest_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    params: Params | None = None,
    max_bins: int = MAX_BINS,
) -> DataFrame:
    """Fit and save a random forest, and predict the held-out hours."""
    return _predict_test_rows(
        TrainingRun(spark, data_dir, warehouse_dir), RandomForest(max_bins), params
    )


def boosted_trees_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    params: Params | None = None,
    max_bins: int = MAX_BINS,
) -> DataFrame:
    """Fit and save gradient-boosted trees, and predict the held-out hours."""
    return _predict_test_rows(
        TrainingRun(spark, data_dir, warehouse_dir), BoostedTrees(max_bins), params
    )


def kernel_svr_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    params: Params | None = None,
) -> DataFrame:
    """Fit and save a support vector regression model with an RBF kernel, and predict the held-out hours."""
    return _predict_test_rows(
        TrainingRun(spark, data_dir, warehouse_dir), KernelSVR(), params
    )


def ols_significance(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    level: float = 0.05,
) -> DataFrame:
    """Test the significance of the 22 features in an OLS fit, and flag constant and linearly dependent features."""
    run = TrainingRun(spark, data_dir, warehouse_dir)
    rows = (
        compute_significance(run.data.moments(*TRAINING_SPLITS), FEATURES, level)
        if run.can_fit
        else []
    )
    ddl = "feature string, status string, coefficient double, std_error double, t_value double, p_value double"
    return create_local_dataframe(spark, rows, ddl)


def elastic_net_fit(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    alpha: float = 1.0,
    l1_ratio: float = 0.5,
) -> DataFrame:
    """Fit and save an elastic net on standardized features, and return its regularized weights and intercept."""
    run = TrainingRun(spark, data_dir, warehouse_dir)
    rows = []
    if run.can_fit:
        version = run.save(
            run.fit(ElasticNet(), {"alpha": alpha, "l1_ratio": l1_ratio})
        )
        details = run.registry.describe(version)["details"]
        rows = [
            *details["terms"],
            {
                "feature": "intercept",
                "center": 0.0,
                "scale": 1.0,
                "weight": details["intercept"],
            },
        ]
    return create_local_dataframe(
        spark, rows, "feature string, center double, scale double, weight double"
    )


def tune_elastic_net(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    n_trials: int = N_TRIALS,
    ranges: SearchSpace | None = None,
) -> DataFrame:
    """Tune the elastic net penalty on the validation split, then refit, save and evaluate the best model."""
    return _tune(
        TrainingRun(spark, data_dir, warehouse_dir), ElasticNet(), n_trials, ranges
    )


def tune_random_forest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    n_trials: int = N_TRIALS,
    ranges: SearchSpace | None = None,
    max_bins: int = MAX_BINS,
) -> DataFrame:
    """Tune forest size and tree structure on the validation split, then refit, save and evaluate the best model."""
    return _tune(
        TrainingRun(spark, data_dir, warehouse_dir),
        RandomForest(max_bins),
        n_trials,
        ranges,
    )


def tune_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    n_trials: int = N_TRIALS,
    ranges: SearchSpace | None = None,
    max_bins: int = MAX_BINS,
) -> DataFrame:
    """Tune GBT size, learning rate and sampling on the validation split, then refit, save and evaluate the best model."""
    return _tune(
        TrainingRun(spark, data_dir, warehouse_dir),
        BoostedTrees(max_bins),
        n_trials,
        ranges,
    )


def tune_kernel_svr(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    n_trials: int = N_TRIALS,
    ranges: SearchSpace | None = None,
) -> DataFrame:
    """Tune SVR cost, margin and kernel width on the validation split, then refit, save and evaluate the best model."""
    return _tune(
        TrainingRun(spark, data_dir, warehouse_dir), KernelSVR(), n_trials, ranges
    )


def _predict_test_rows(
    run: TrainingRun, family: Family, params: Params | None
) -> DataFrame:
    """Fit and save a model, then predict the test rows with the reloaded copy so the results match serving."""
    if not run.can_fit:
        return create_local_dataframe(
            run.spark,
            [],
            f"series_id bigint, period timestamp, {LABEL} double, {PREDICTION} double",
        )
    loaded_model = run.registry.load(run.save(run.fit(family, params)))
    return loaded_model.predict(run.data.rows(TEST)).select(
        *SERIES_HOUR, LABEL, PREDICTION
    )


def _tune(
    run: TrainingRun, family: TunableFamily, n_trials: int, ranges: SearchSpace | None
) -> DataFrame:
    """Run a hyperparameter search and return one row per trial.

    The best trial's row also includes test metrics from refitting on all training rows.
    """
    rows = []
    if run.can_search:
        trials = run.search(family, n_trials, ranges)
        trial_rows = run.log_trials(family, trials)
        (result,) = run.register([run.fit(family, _best_params(trials))])
        test_metrics = {"test_mape": result["mape"], "test_r2": result["r2"]}
        rows = [
            {**row, **trial.params, **(test_metrics if trial.is_best else {})}
            for row, trial in zip(trial_rows, trials)
        ]
    param_columns = (
        f"{name} {'int' if isinstance(value, int) else 'double'}"
        for name, value in family.defaults.items()
    )
    ddl = f"trial_number int, {', '.join(param_columns)}, {_TRIAL_COLUMNS}, test_mape double, test_r2 double"
    return create_local_dataframe(run.spark, rows, ddl)


def _best_params(trials: Sequence[Trial]) -> Params | None:
    return next((trial.params for trial in trials if trial.is_best), None)


def _as_json(params: Params) -> str:
    return json.dumps(params, separators=(",", ":"))
