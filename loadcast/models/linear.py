"""Least squares and elastic net solved from moments. Cost depends on the feature count, not the row count."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

import numpy as np

from loadcast.columns import LABEL
from loadcast.models.moments import Moments
from loadcast.operators.scaling import CONSTANT_FEATURE_THRESHOLD

# A feature is linearly dependent if the others leave less than this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-9

# Cooling minus heating degree hours is linear in temperature, so one of the three must always be dropped.
_FIRST_FEATURE_TO_DROP = "temperature_2m"

# Relative differences below this are floating-point noise.
_NUMERICAL_TOLERANCE = 1e-12


class Term(NamedTuple):
    feature: str
    center: float
    scale: float
    weight: float


@dataclass(frozen=True)
class LinearFit:
    """The model ``intercept + sum(weight * (feature - center) / scale)``, with feature drop reasons in ``left_out``."""

    intercept: float
    terms: list[Term]
    left_out: dict[str, str] = field(default_factory=dict)

    def as_sql(self) -> str:
        """Return the prediction as a SQL expression over the feature columns."""
        products = (
            f"{weight!r}D * (CAST(`{feature}` AS DOUBLE) - {center!r}D) / {scale!r}D"
            for feature, center, scale, weight in self.terms
        )
        return " + ".join([f"{self.intercept!r}D", *products])

    def as_record(self) -> dict[str, Any]:
        return {
            "intercept": self.intercept,
            "terms": [t._asdict() for t in self.terms],
            "left_out": self.left_out,
        }


def scales(moments: Moments) -> np.ndarray:
    """Return each column's standardization divisor: its population standard deviation, or 1 if it is constant."""
    return np.where(
        moments.deviation < CONSTANT_FEATURE_THRESHOLD, 1.0, moments.deviation
    )


def find_redundant_features(
    moments: Moments, features: Sequence[str]
) -> dict[str, str]:
    """Find features that are ``constant`` or ``dependent`` on earlier retained ones. Temperature is checked last."""
    ordered = moments.select(
        sorted(features, key=lambda name: name == _FIRST_FEATURE_TO_DROP)
    )
    residual_cov = _correlation(ordered)
    stddev = ordered.deviation
    redundant = {}
    for i, name in enumerate(ordered.columns):
        if stddev[i] < CONSTANT_FEATURE_THRESHOLD:
            redundant[name] = "constant"
        elif residual_cov[i, i] < COLLINEARITY_TOLERANCE:
            redundant[name] = "dependent"
        else:
            residual_cov = (
                residual_cov
                - np.outer(residual_cov[i], residual_cov[i]) / residual_cov[i, i]
            )
    return redundant


def fit_least_squares(moments: Moments, features: Sequence[str]) -> LinearFit:
    """Fit ordinary least squares with an intercept on the non-redundant features, in their original units."""
    redundant = find_redundant_features(moments, features)
    retained = moments.select([name for name in features if name not in redundant])
    slopes = np.linalg.solve(
        _correlation(retained), _label_covariance(moments, retained)
    ) / scales(retained)
    terms = [
        Term(name, 0.0, 1.0, slope)
        for name, slope in zip(retained.columns, slopes.tolist())
    ]
    return LinearFit(
        float(moments.select([LABEL]).mean[0] - slopes @ retained.mean),
        terms,
        redundant,
    )


def compute_significance(
    moments: Moments, features: Sequence[str], level: float
) -> list[dict[str, Any]]:
    """Run a classical two-sided t-test on the intercept and each coefficient from ``fit_least_squares``."""
    fit = fit_least_squares(moments, features)
    retained = moments.select([term.feature for term in fit.terms])
    n = moments.n
    slopes = np.array([term.weight for term in fit.terms])
    scale = scales(retained)

    total_ss = moments.select([LABEL]).scatter.item()
    residual_ss = total_ss - n * (slopes * scale) @ _label_covariance(moments, retained)
    dof = n - len(fit.terms) - 1
    precision = np.linalg.inv(_correlation(retained)) / np.outer(scale, scale) / n
    var_factors = [
        1 / n + retained.mean @ precision @ retained.mean,
        *np.diag(precision),
    ]

    rows = [
        {"feature": name, "status": status} for name, status in fit.left_out.items()
    ]
    for name, coefficient, var_factor in zip(
        ["intercept", *retained.columns], [fit.intercept, *slopes], var_factors
    ):
        row = {"feature": name, "status": "not_significant", "coefficient": coefficient}
        if dof > 0 and residual_ss > _NUMERICAL_TOLERANCE * total_ss:
            std_error = math.sqrt(var_factor * residual_ss / dof)
            p_value = two_sided_p_value(coefficient / std_error, dof)
            row |= {
                "std_error": std_error,
                "t_value": coefficient / std_error,
                "p_value": p_value,
            }
            if p_value < level:
                row["status"] = "significant"
        rows.append(row)
    return rows


def two_sided_p_value(t_value: float, dof: int) -> float:
    """Return the two-sided p-value of ``t_value`` under Student's t-distribution with ``dof`` degrees of freedom.

    With ``t = sqrt(dof) * tan(angle)`` the density is proportional to ``cos(angle) ** (dof - 1)``, which is
    smooth on a finite interval, so Gaussian quadrature is accurate from one degree of freedom to trillions.
    """
    nodes, weights = np.polynomial.legendre.leggauss(96)

    def integrate_tail(start: float) -> float:
        width = min(math.pi / 2 - start, 12 / math.sqrt(dof))
        angles = start + width * (nodes + 1) / 2
        return width * weights @ np.exp((1 - dof) / 2 * np.log1p(np.tan(angles) ** 2))

    return float(
        integrate_tail(math.atan(abs(t_value) / math.sqrt(dof))) / integrate_tail(0.0)
    )


def elastic_net(
    moments: Moments, features: Sequence[str], alpha: float, l1_ratio: float
) -> LinearFit:
    """Fit an elastic net on standardized features. The label is not scaled.

    The objective is ``SSE / (2n) + alpha * l1_ratio * sum(|w|) + alpha * (1 - l1_ratio) * sum(w ** 2) / 2``.
    """
    if alpha < 0 or not 0 <= l1_ratio <= 1:
        raise ValueError(
            f"need alpha >= 0 and 0 <= l1_ratio <= 1, not {alpha} and {l1_ratio}"
        )
    inputs = moments.select(features)
    non_constant = inputs.deviation >= CONSTANT_FEATURE_THRESHOLD
    hessian = _correlation(inputs) * np.outer(non_constant, non_constant)
    hessian += max(alpha * (1 - l1_ratio), _NUMERICAL_TOLERANCE) * np.eye(len(features))
    weights = _solve_l1_active_set(
        hessian, _label_covariance(moments, inputs) * non_constant, alpha * l1_ratio
    )
    terms = [
        Term(*term)
        for term in zip(
            features, inputs.mean.tolist(), scales(inputs).tolist(), weights.tolist()
        )
    ]
    return LinearFit(float(moments.select([LABEL]).mean[0]), terms)


def _solve_l1_active_set(
    hessian: np.ndarray, rhs: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimize ``w @ hessian @ w / 2 - rhs @ w + penalty * sum(|w|)`` with a sign-based active-set method.

    For fixed weight signs, the minimum takes one linear solve. Coordinate descent converges slowly on highly collinear
    features such as the lags, whereas this reaches the exact minimum in a few dozen solves.
    """
    weights = np.zeros_like(rhs)
    signs = np.zeros_like(rhs)
    visited = set()
    # The objective decreases at every step, so a sign pattern can only repeat due to numerical noise at the minimum.
    while signs.tobytes() not in visited:
        visited.add(signs.tobytes())
        neg_gradient = rhs - hessian @ weights
        kkt_violations = np.where(signs == 0, np.abs(neg_gradient) - penalty, 0.0)
        entering = kkt_violations.argmax()
        if kkt_violations[entering] <= _NUMERICAL_TOLERANCE * np.abs(rhs).max():
            break
        signs[entering] = np.sign(neg_gradient[entering])
        while True:
            active, candidate = signs != 0, np.zeros_like(rhs)
            candidate[active] = np.linalg.solve(
                hessian[np.ix_(active, active)], (rhs - penalty * signs)[active]
            )
            sign_changes = np.flatnonzero(candidate * signs < 0)
            if not len(sign_changes):
                weights = candidate
                break
            step_sizes = weights[sign_changes] / (
                weights[sign_changes] - candidate[sign_changes]
            )
            weights = weights + step_sizes.min() * (candidate - weights)
            leaving = sign_changes[step_sizes.argmin()]
            weights[leaving] = signs[leaving] = 0.0
    return weights


def _correlation(moments: Moments) -> np.ndarray:
    scale = scales(moments)
    return moments.scatter / moments.n / np.outer(scale, scale)


def _label_covariance(moments: Moments, inputs: Moments) -> np.ndarray:
    """Return the covariance between the label and each standardized input."""
    return (
        moments.select([LABEL, *inputs.columns]).scatter[0, 1:]
        / moments.n
        / scales(inputs)
    )
