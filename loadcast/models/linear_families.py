"""Pooled linear model families. Each fitted model is a single SQL expression, so scoring runs in generated JVM code."""

from collections.abc import Sequence

from pyspark.ml.feature import SQLTransformer
from pyspark.sql.functions import col, expr

from loadcast.columns import (
    INSIGNIFICANT_FEATURES,
    LABEL,
    PREDICTION,
    SIGNIFICANT_FEATURES,
)
from loadcast.functions.metrics import mape
from loadcast.models.dataset import Dataset
from loadcast.models.family import (
    Family,
    FittedModel,
    Params,
    ParamRange,
    TunableFamily,
)
from loadcast.models.linear import LinearFit, elastic_net, fit_least_squares
from loadcast.operators.splits import TUNE_TRAIN, TUNE_VAL


class LeastSquares(Family):
    """Ordinary least squares on the significant features."""

    name = "ols"
    defaults = {"n_features": len(SIGNIFICANT_FEATURES)}

    def features_of(self, data: Dataset) -> tuple[str, ...]:
        return tuple(
            name for name in data.features if name not in INSIGNIFICANT_FEATURES
        )

    def fit(self, data: Dataset, splits: Sequence[str], params: Params) -> FittedModel:
        features = self.features_of(data)
        return _to_fitted_model(
            self,
            data,
            {"n_features": len(features)},
            fit_least_squares(data.moments(*splits), features),
        )


class ElasticNet(TunableFamily):
    """Elastic net on standardized features. A full hyperparameter search takes one pass to fit and one to validate."""

    name = "elastic_net"
    defaults = {"alpha": 1.0, "l1_ratio": 0.5}
    space = {
        "alpha": ParamRange(1e-4, 100.0, log=True),
        "l1_ratio": ParamRange(0.0, 1.0),
    }

    def fit(self, data: Dataset, splits: Sequence[str], params: Params) -> FittedModel:
        return _to_fitted_model(
            self,
            data,
            params,
            elastic_net(data.moments(*splits), data.features, **params),
        )

    def validation_errors(
        self, data: Dataset, candidates: Sequence[Params]
    ) -> list[float]:
        fits = [
            elastic_net(data.moments(TUNE_TRAIN), data.features, **params)
            for params in candidates
        ]
        return list(
            data.rows(TUNE_VAL)
            .agg(*(mape(col(LABEL), expr(fit.as_sql())) for fit in fits))
            .first()
        )


def _to_fitted_model(
    family: Family, data: Dataset, params: Params, fit: LinearFit
) -> FittedModel:
    stage = SQLTransformer(
        statement=f"SELECT *, {fit.as_sql()} AS {PREDICTION} FROM __THIS__"
    )
    return family.fitted(data, params, [stage], fit.as_record())
