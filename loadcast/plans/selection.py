"""Per-series model selection from logged tuning trials and registered models."""

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    lag,
    lead,
    min_by,
    struct,
    when,
)

from loadcast.functions.metrics import METRICS
from loadcast.models.series_registry import SeriesRegistry
from loadcast.operators.champions import PROD, should_promote
from loadcast.operators.groups import Groups
from loadcast.sinks import layout
from loadcast.sinks.scratch import materialize
from loadcast.sinks.warehouse import Warehouse
from loadcast.sources.tables import nullify_non_finite, read_finite

_RUN_KEYS = ("series_id", "run_id")

# Among models with the same error, the one registered first ranks higher.
_TIE_BREAK = ("registered_at", "model_id")


def best_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best logged trial of each hyperparameter search, with total and failed trial counts."""
    trials = read_finite(spark, data_dir, "tuning_trials").distinct()
    is_failed = col("val_mape").isNull()
    searches = trials.groupBy(*_RUN_KEYS, "family").agg(
        count("*").alias("n_trials"),
        count_if(is_failed).alias("n_failed"),
        F.min(
            when(~is_failed, struct("val_mape", "trial_number", "trial_id", "params"))
        ).alias("best"),
    )
    return searches.select(
        *_RUN_KEYS,
        "family",
        "n_trials",
        "n_failed",
        "best.trial_id",
        "best.trial_number",
        "best.params",
        "best.val_mape",
    )


def model_leaderboard(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return a leaderboard ranking each training run's models by MAPE and by RMSE, which often disagree."""
    models = _read_scored_models(spark, data_dir).withColumn(
        "lacks_rmse", col("rmse").isNull()
    )
    run_groups = Groups.measure(models, _RUN_KEYS)
    mape_order = ["mape", *_TIE_BREAK]
    ranked = run_groups.numbered(models, mape_order, "mape_rank", "n_models")
    ranked = run_groups.running(
        ranked, mape_order, "min", col("mape"), "better_mape", "best_mape"
    )
    ranked = run_groups.numbered(
        ranked, ["lacks_rmse", "rmse", *_TIE_BREAK], "rmse_rank", "n_models"
    )
    leaderboard = ranked.select(
        "model_id",
        *_RUN_KEYS,
        "family",
        "version",
        *METRICS,
        "fit_time_sec",
        (col("mape_rank") + 1).cast("int").alias("mape_place"),
        when(~col("lacks_rmse"), col("rmse_rank") + 1).cast("int").alias("rmse_place"),
        (col("mape") - col("best_mape")).alias("mape_gap"),
    )
    return (
        Warehouse(spark, warehouse_dir).table(layout.LEADERBOARD).replace(leaderboard)
    )


def promote_champion(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Decide whether to promote the best model from each series' latest run, and return the decisions.

    Writes the updated registry with all versions, setting the ``prod`` alias only on the champions. All subsequent
    prediction jobs on this warehouse use the updated registry.
    """
    registry = SeriesRegistry(Warehouse(spark, warehouse_dir), data_dir)
    decisions = materialize(
        decide_promotions(registry.versions().filter("series_id IS NOT NULL"))
    )
    registry.move_aliases(decisions)
    return decisions


def decide_promotions(versions: DataFrame) -> DataFrame:
    """Return each series' challenger (best model of the latest run), incumbent and champion. Ties keep the incumbent."""
    mape = col("mape")
    # Bitwise NOT of the run ID sorts the latest run first.
    sort_key = struct(bitwise_not("run_id"), mape.isNull(), mape, *_TIE_BREAK)
    model = struct("model_id", mape)
    candidates = (
        nullify_non_finite(versions)
        .groupBy("series_id")
        .agg(
            F.max("run_id").alias("run_id"),
            min_by(when(mape.isNotNull(), model), sort_key).alias("challenger"),
            F.max(when(col("model_alias") == PROD, model)).alias("incumbent"),
        )
    )
    challenger = col("challenger")
    incumbent = col("incumbent")
    is_promoted = challenger.isNotNull() & should_promote(
        challenger["mape"], incumbent["mape"]
    )
    return candidates.select(
        *_RUN_KEYS,
        challenger["model_id"].alias("challenger_id"),
        challenger["mape"].alias("challenger_mape"),
        incumbent["model_id"].alias("incumbent_id"),
        incumbent["mape"].alias("incumbent_mape"),
        is_promoted.alias("promoted"),
        when(is_promoted, challenger)
        .otherwise(incumbent)["model_id"]
        .alias("champion_id"),
    )


def champion_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each series' training runs under the strict promotion rule and return each champion's validity interval."""
    models = _read_scored_models(spark, data_dir)
    series_groups = Groups.measure(models, ["series_id"])
    best_model = F.min(struct("mape", *_TIE_BREAK, "family")).alias("best")
    best_per_run = (
        models.groupBy(*_RUN_KEYS).agg(best_model).select(*_RUN_KEYS, "best.*")
    )
    with_running_min = series_groups.running(
        best_per_run, ["run_id"], "min", col("mape"), "to_beat", "lowest"
    )
    promoted = with_running_min.filter(should_promote(col("mape"), col("to_beat")))

    def add_history_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                "replaced_id": lag("model_id").over(window),
                "valid_to": lead("registered_at").over(window),
            }
        )

    return series_groups.sliding(
        promoted, ["run_id"], add_history_columns, behind=1, ahead=1
    ).select(
        "model_id",
        *_RUN_KEYS,
        "family",
        "mape",
        "replaced_id",
        col("registered_at").alias("valid_from"),
        "valid_to",
    )


def _read_scored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_finite(spark, data_dir, "model_versions")
        .filter(col("mape").isNotNull())
        .drop("terms")
    )
