"""Support vector regression with an RBF kernel, with training time linear in the row count.

An exact solver needs the full pairwise kernel matrix. Here the model is a weighted sum of kernels centered on a fixed
number of *landmark* rows (the Nystroem method; Williams and Seeger 2001), fitted on all rows. The loss is minimized by
iteratively reweighted least squares (IRLS). Each iteration is one Spark aggregation shared by all trials of a search.
"""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.param import Param
from pyspark.ml.param import Params as SparkParams
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from loadcast.columns import LABEL, PREDICTION
from loadcast.functions.metrics import mape
from loadcast.models.dataset import Dataset
from loadcast.models.family import SEED, FittedModel, Params, ParamRange, TunableFamily
from loadcast.models.linear import scales
from loadcast.models.moments import as_matrix
from loadcast.operators.features import to_double_array
from loadcast.operators.splits import TUNE_TRAIN, TUNE_VAL
from loadcast.sinks.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

# Rows per block, small enough for a block's kernel matrix to fit in the CPU cache.
_BLOCK_ROWS = 512
_FEWEST_TASK_ROWS = 5_000
_MOST_TASK_ROWS = 2_000_000

# Number of partial sums combined at each node of the tree aggregation.
_FAN_IN = 64

# Eigenvalues of the landmark kernel matrix below this fraction of the largest are dropped as numerical noise.
_EIGENVALUE_CUTOFF = 1e-7

# Smoothing width at the non-differentiable points of the loss, as a fraction of the label's standard deviation.
_SMOOTHING = 1e-3

# Any step under twice the distance to a quadratic bound's minimum lowers it. Over-relaxing saves a third of the passes.
_OVER_RELAXATION = 1.8

_MAX_MAGNITUDE = 1e100


class KernelRegressionModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage for a fitted kernel model, including its feature scaling."""

    expansion = Param(
        SparkParams._dummy(),
        "expansion",
        "features, centers, scales, landmarks, gamma and coefficients",
    )

    def scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps a feature matrix to predictions, for use on executors."""
        basis, model = self._parts()
        return lambda rows: basis.scores(rows, [model])[:, 0]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        basis, model = self._parts()
        return dataset.withColumn(PREDICTION, basis.predictions([model])[0])

    def _parts(self) -> tuple["Basis", tuple[float, np.ndarray]]:
        state = self.getOrDefault(self.expansion)
        basis = Basis(
            state["features"],
            *(np.array(state[name]) for name in ("centers", "scales", "landmarks")),
        )
        return basis, (state["gamma"], np.array(state["coefficients"]))


@dataclass(frozen=True)
class Basis:
    """Feature standardization parameters and the standardized landmarks."""

    features: Sequence[str]
    centers: np.ndarray
    scales: np.ndarray
    landmarks: np.ndarray

    def squared_distances(
        self, rows: np.ndarray, inner_product: Callable = np.inner
    ) -> np.ndarray:
        """Compute squared row-to-landmark distances in one matrix product, clipping inputs to avoid overflow."""
        points = np.clip(
            (rows - self.centers) / self.scales, -_MAX_MAGNITUDE, _MAX_MAGNITUDE
        )
        left = np.column_stack([points, (points**2).sum(axis=1), np.ones(len(points))])
        right = np.column_stack(
            [
                -2 * self.landmarks,
                np.ones(len(self.landmarks)),
                (self.landmarks**2).sum(axis=1),
            ]
        )
        return inner_product(left, right)

    def scores(
        self, rows: np.ndarray, models: Sequence[tuple[float, np.ndarray]]
    ) -> np.ndarray:
        """Score every row with every model. Each model is ``(gamma, coefficients)``, with the intercept last."""

        def deterministic_inner(
            points: np.ndarray, landmarks: np.ndarray
        ) -> np.ndarray:
            # BLAS rounding depends on a row's position in the batch, but identical rows must get identical predictions.
            return np.einsum("ij,kj->ik", points, landmarks)

        predictions = np.empty((len(rows), len(models)))
        for block in _blocks(len(rows)):
            distances = self.squared_distances(rows[block], deterministic_inner)
            for i, (gamma, weights) in enumerate(models):
                predictions[block, i] = (np.exp(-gamma * distances) * weights[:-1]).sum(
                    axis=1
                ) + weights[-1]
        return predictions

    def predictions(self, models: Sequence[tuple[float, np.ndarray]]) -> Column:
        """Return an array column with one prediction per model, computed by ``scores``."""

        @arrow_udf("array<double>")
        def predict(inputs: pa.Array) -> pa.Array:
            scores = self.scores(as_matrix(inputs), models)
            return pa.FixedSizeListArray.from_arrays(scores.ravel(), len(models)).cast(
                pa.list_(pa.float64())
            )

        return predict(to_double_array(self.features))


@dataclass
class _Descent:
    """Optimizer state for one parameter set. ``weights`` are in whitened coordinates, where the penalty is plain L2."""

    params: Params
    to_coefficients: np.ndarray
    weights: np.ndarray
    objectives: list[float] = field(default_factory=list)

    @classmethod
    def start(cls, params: Params, basis: Basis, mean_label: float) -> "_Descent":
        distances = ((basis.landmarks[:, None] - basis.landmarks) ** 2).sum(axis=2)
        eigenvalues, eigenvectors = np.linalg.eigh(np.exp(-params["gamma"] * distances))
        above_cutoff = eigenvalues > _EIGENVALUE_CUTOFF * eigenvalues[-1]
        to_coefficients = np.pad(
            eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff]), (0, 1)
        )
        to_coefficients[-1, -1] = 1.0
        return cls(
            params, to_coefficients, np.append(np.zeros(above_cutoff.sum()), mean_label)
        )

    @property
    def coefficients(self) -> np.ndarray:
        return self.to_coefficients @ self.weights

    def advance(self, sums: np.ndarray) -> None:
        """Take one IRLS step, given the ``_make_bound_aggregator`` terms summed over all rows."""
        cost = self.params["c"]
        size = len(self.to_coefficients)
        loss = sums[0]
        neg_gradient = sums[1 : size + 1]
        hessian = sums[size + 1 :].reshape(size, size)
        penalty_mask = np.append(np.ones(len(self.weights) - 1), 0.0)
        step_size = _OVER_RELAXATION if self.objectives else 1.0
        self.objectives.append(penalty_mask @ self.weights**2 / 2 + cost * loss)
        self.weights = self.weights + step_size * np.linalg.solve(
            np.diag(penalty_mask)
            + cost * self.to_coefficients.T @ hessian @ self.to_coefficients,
            cost * self.to_coefficients.T @ neg_gradient - penalty_mask * self.weights,
        )

    def has_settled(self, tolerance: float) -> bool:
        return len(self.objectives) > 2 and math.isclose(
            *self.objectives[-2:], rel_tol=tolerance
        )


class KernelSVR(TunableFamily):
    """Minimizes ``|w| ** 2 / 2 + c * sum(max(0, |error| - epsilon))`` with the kernel ``exp(-gamma * distance ** 2)``.

    Training stops once the relative change in the objective is within ``tolerance``. A model that has not converged
    after ``max_iterations`` is saved with ``converged`` set to false in its details.
    """

    name = "kernel_svr"
    defaults = {"c": 100.0, "epsilon": 1.0, "gamma": 0.005}
    space = {
        "c": ParamRange(0.01, 1000.0, log=True),
        "epsilon": ParamRange(0.001, 10.0, log=True),
        "gamma": ParamRange(0.0001, 1.0, log=True),
    }

    def __init__(
        self, n_landmarks: int = 128, tolerance: float = 1e-4, max_iterations: int = 200
    ):
        self.n_landmarks = n_landmarks
        self.tolerance = tolerance
        self.max_iterations = max_iterations

    def fit(self, data: Dataset, splits: Sequence[str], params: Params) -> FittedModel:
        basis, (solver,) = self._descend(data, splits, [params])
        scaling = {
            "features": list(data.features),
            "centers": basis.centers.tolist(),
            "scales": basis.scales.tolist(),
        }
        kernel_terms = {
            "landmarks": basis.landmarks.tolist(),
            "coefficients": solver.coefficients.tolist(),
        }
        stage = KernelRegressionModel()
        stage.set(
            stage.expansion, {**scaling, **kernel_terms, "gamma": params["gamma"]}
        )
        convergence = {
            "objectives": solver.objectives,
            "converged": solver.has_settled(self.tolerance),
        }
        return self.fitted(data, params, [stage], scaling | convergence)

    def validation_errors(
        self, data: Dataset, candidates: Sequence[Params]
    ) -> list[float]:
        basis, solvers = self._descend(data, [TUNE_TRAIN], candidates)
        predictions = basis.predictions(
            [(solver.params["gamma"], solver.coefficients) for solver in solvers]
        )
        scored_df = data.rows(TUNE_VAL).select(LABEL, predictions.alias("by_trial"))
        return list(
            scored_df.agg(
                *(mape(col(LABEL), col("by_trial")[i]) for i in range(len(solvers)))
            ).first()
        )

    def _descend(
        self, data: Dataset, splits: Sequence[str], candidates: Sequence[Params]
    ) -> tuple[Basis, list[_Descent]]:
        basis = self._basis(data, splits)
        label_moments = data.moments(*splits).select([LABEL])
        solvers = [
            _Descent.start(params, basis, label_moments.mean.item())
            for params in candidates
        ]

        parallelism = data.spark.sparkContext.defaultParallelism
        tasks = max(
            min(parallelism, label_moments.n // _FEWEST_TASK_ROWS),
            label_moments.n // _MOST_TASK_ROWS + 1,
        )
        train_df = data.rows(*splits).select(
            *(col(name).cast("double") for name in (*data.features, LABEL))
        )
        with scratch_scope():
            # Each pass streams from the source files, so memory use is independent of the row count. Materialize a
            # repartitioned copy only if those files yield far too few partitions.
            if 2 * train_df.rdd.getNumPartitions() < tasks:
                train_df = materialize(train_df.repartition(tasks))
            elif train_df.rdd.getNumPartitions() > 2 * tasks:
                # Each task emits one matrix per trial, and a single executor holds many tasks' output in memory.
                train_df = train_df.coalesce(tasks)
            tasks = train_df.rdd.getNumPartitions()
            for iteration in range(self.max_iterations):
                unconverged = [
                    solver
                    for solver in solvers
                    if not solver.has_settled(self.tolerance)
                ]
                if not unconverged:
                    break
                # Wide initial smoothing makes the first step a ridge regression, giving a warm start near the minimum.
                smoothing = scales(label_moments).item() * (
                    _SMOOTHING if iteration else 1.0
                )
                states = [
                    (solver.params, solver.coefficients) for solver in unconverged
                ]
                totals = _sum_over_blocks(
                    train_df, tasks, _make_bound_aggregator(basis, states, smoothing)
                )
                for solver, sums in zip(
                    unconverged, totals.reshape(len(unconverged), -1)
                ):
                    solver.advance(sums)
            else:
                log.warning(
                    "kernel regression stopped at its limit of %d iterations",
                    self.max_iterations,
                )
        return basis, solvers

    def _basis(self, data: Dataset, splits: Sequence[str]) -> Basis:
        """Build the basis, using a uniform sample of rows as landmarks."""
        moments = data.moments(*splits).select(data.features)
        landmarks = np.array(
            [
                list(row.values())
                for row in data.sample(self.n_landmarks, SEED, *splits)
            ],
            dtype=float,
        )
        return Basis(
            data.features,
            moments.mean,
            scales(moments),
            (landmarks - moments.mean) / scales(moments),
        )


def _make_bound_aggregator(
    basis: Basis, states: Sequence[tuple[Params, np.ndarray]], smoothing: float
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function computing, per state, a block's loss and its quadratic bound's negative gradient and Hessian.

    Up to a constant, the loss is ``(|error - epsilon| + |error + epsilon|) / 2``. Each absolute value is bounded above
    by the quadratic tangent to it at the current error.
    """

    def aggregate_block(rows: np.ndarray) -> np.ndarray:
        # Pad with a zero distance, whose kernel value of one provides the intercept column.
        distances = np.pad(basis.squared_distances(rows[:, :-1]), ((0, 0), (0, 1)))
        kernels, parts = np.empty_like(distances), []
        for params, coefficients in states:
            np.exp(np.multiply(distances, -params["gamma"], out=kernels), out=kernels)
            residuals = rows[:, -1] - kernels @ coefficients
            shifted_residuals = (
                residuals + np.array([[-1.0], [1.0]]) * params["epsilon"]
            )
            irls_weights = 0.5 / np.maximum(np.abs(shifted_residuals), smoothing)
            loss = np.maximum(np.abs(residuals) - params["epsilon"], 0).sum()
            neg_gradient = (irls_weights * shifted_residuals).sum(axis=0) @ kernels
            kernels *= np.sqrt(irls_weights.sum(axis=0))[:, None]
            parts += [[loss], neg_gradient, (kernels.T @ kernels).ravel()]
        return np.concatenate(parts)

    return aggregate_block


def _sum_over_blocks(
    rows: DataFrame, tasks: int, summarize: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum fixed-size block summaries within each partition, then tree-aggregate across partitions."""

    def sum_partitions(
        df: DataFrame, get_terms: Callable[[pa.RecordBatch], Iterator[np.ndarray]]
    ) -> DataFrame:
        def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(term for batch in batches for term in get_terms(batch))
            if isinstance(total, np.ndarray):
                yield pa.RecordBatch.from_pydict({"block": [total.tobytes()]})

        return df.mapInArrow(sum_batches, "block binary")

    def summarize_blocks(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        matrix = np.array([column.to_numpy() for column in batch.columns]).T
        return (summarize(matrix[block]) for block in _blocks(len(matrix)))

    def deserialize_sums(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (np.frombuffer(serialized.as_py()) for serialized in batch["block"])

    partial_df = sum_partitions(rows, summarize_blocks)
    while tasks > _FAN_IN:
        tasks = math.ceil(tasks / _FAN_IN)
        partial_df = sum_partitions(partial_df.repartition(tasks), deserialize_sums)
    return sum(np.frombuffer(row.block) for row in partial_df.collect())


def _blocks(n_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _BLOCK_ROWS) for start in range(0, n_rows, _BLOCK_ROWS)
    )
