"""Champion/challenger retraining of link models as windows close.

Each micro-batch of closed windows goes through three steps:

1. Each target's champion, which was fitted before the batch, forecasts the batch's windows.
2. Challengers are fitted on the train and validation splits of each link's full history.
3. The champion and challengers are evaluated on the batch's held-out test windows. A challenger
   that beats the champion by the required margin is promoted, starting with the next batch.

Outputs are written under the batch ID and prior state is read only from earlier IDs, so replaying
a batch is idempotent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from joulecast.functions.arrays import array_mean
from joulecast.functions.errors import rmse
from joulecast.models.arima import ARIMA_MODEL, fitted, one_step_forecasts, order_terms
from joulecast.models.evaluation import MIN_ARIMA_VALUES, PREDICTION_KEY
from joulecast.operators.rows import repartition_across_cores
from joulecast.operators.series import (
    assign_splits,
    in_split,
    stack_targets,
    series_window,
    collect_ordered_values,
)
from joulecast.schemas import (
    COUNT,
    INSTANT,
    LINK_TARGET_KEY,
    NUMBER,
    TARGETS,
    TEXT,
    WINDOW_START,
    record,
)
from joulecast.session import materialize, scratch_folder
from joulecast.settings import ArimaOrder, FeatureSettings
from joulecast.sources.streams import read_table_stream
from joulecast.sources.tables import read_or_empty, small_table, write_batch
from joulecast.streaming.links import CLOSED_WINDOW_SCHEMA
from joulecast.streaming.running import StreamRun

CHALLENGERS = {"ar1": ArimaOrder(1, 0, 0), "arima": ArimaOrder(1, 0, 1)}

# The initial champion, and the fallback for links that a later champion has no model for.
FALLBACK, FALLBACK_VERSION = "rolling_mean", -1

_LINK_TARGET_FIELDS = dict.fromkeys(LINK_TARGET_KEY, TEXT)
_CANDIDATE_KEY = ["target", "model_type", "version"]

CHALLENGER_SCHEMA = record(
    **_LINK_TARGET_FIELDS, model_type=TEXT, model=ARIMA_MODEL, batch_id=COUNT
)
TRIAL_SCHEMA = record(
    target=TEXT,
    model_type=TEXT,
    version=COUNT,
    n_test=COUNT,
    rmse=NUMBER,
    is_champion=BooleanType(),
)
LIVE_FORECAST_SCHEMA = record(
    **_LINK_TARGET_FIELDS,
    window_start_ts=INSTANT,
    y=NUMBER,
    y_hat=NUMBER,
    model_type=TEXT,
    version=COUNT,
)


@dataclass(frozen=True)
class RetrainSettings:
    """Thresholds that a challenger must meet to be promoted to champion."""

    min_test_rows: int = 30
    min_gain: float = 0.005


def _load_series_history(batch_df: DataFrame, windows_path: str) -> DataFrame:
    """Load each series' non-null ``values`` up to the end of the batch, and its ``new_windows``."""
    window_start_s = F.unix_seconds(WINDOW_START)
    min_start_s, max_start_s = map(
        F.lit, batch_df.agg(F.min(window_start_s), F.max(window_start_s)).first()
    )
    windows = read_or_empty(
        batch_df.sparkSession, windows_path, CLOSED_WINDOW_SCHEMA
    ).filter(window_start_s <= max_start_s)
    stacked_df = stack_targets(assign_splits(windows, series_window()))
    preceding_rows = series_window(LINK_TARGET_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    new_window = F.when(
        window_start_s >= min_start_s, F.struct(WINDOW_START, "y", "split", "n_before")
    )
    return (
        stacked_df.withColumn("n_before", F.count("y").over(preceding_rows).cast("int"))
        .groupBy(*LINK_TARGET_KEY)
        .agg(
            collect_ordered_values(F.isnotnull("y")).alias("values"),
            F.count(F.when(in_split("train", "val"), F.col("y")))
            .cast("int")
            .alias("n_fit"),
            F.collect_list(new_window).alias("new_windows"),
        )
    )


def _fit_challengers(series: DataFrame) -> DataFrame:
    orders = [
        F.struct(F.lit(name).alias("model_type"), order_terms(order).alias("terms"))
        for name, order in CHALLENGERS.items()
    ]
    model = fitted(F.slice("values", 1, F.col("n_fit")), F.col("terms"))
    return (
        repartition_across_cores(
            series.filter(F.col("n_fit") >= MIN_ARIMA_VALUES), LINK_TARGET_KEY
        )
        .select("*", F.inline(F.array(*orders)))
        .select(*LINK_TARGET_KEY, "model_type", model.alias("model"))
    )


def _predict(series: DataFrame, candidates: DataFrame, models: DataFrame) -> DataFrame:
    """Forecast the new windows with every candidate model for their target.

    There are only a few candidates per target, so they are broadcast.
    """

    def add_forecast(window: Column) -> Column:
        n_recent = F.least(window["n_before"], F.lit(FeatureSettings.rolling))
        rolling_mean = array_mean(
            F.slice("values", window["n_before"] - n_recent + 1, n_recent)
        )
        y_hat = F.coalesce(F.get("path", window["n_before"]), rolling_mean)
        return window.withField("y_hat", y_hat)

    with_candidates = series.filter(F.size("new_windows") > 0).join(
        F.broadcast(candidates), "target"
    )
    with_models = with_candidates.join(
        models, [*LINK_TARGET_KEY, "model_type", "version"], "left"
    )
    return with_models.withColumn("path", one_step_forecasts("model", "values")).select(
        *LINK_TARGET_KEY,
        "model_type",
        "version",
        F.isnotnull("path").alias("has_model"),
        F.inline_outer(F.transform("new_windows", add_forecast)),
    )


def select_champions(
    trials: DataFrame, version: int, settings: RetrainSettings
) -> DataFrame:
    """Flag each target's next champion among the incumbent and the challengers of ``version``."""
    is_incumbent = F.col("version") < version
    error = F.col("rmse")
    adjusted_error = F.when(is_incumbent, error * (1 - settings.min_gain)).otherwise(
        error
    )
    score = F.when(F.col("n_test") >= settings.min_test_rows, adjusted_error)
    rank_window = Window.partitionBy("target").orderBy(
        score.asc_nulls_last(), "version", "model_type"
    )
    return trials.withColumn("is_champion", F.row_number().over(rank_window) == 1)


def _load_previous_champions(
    spark: SparkSession, output_dir: str, batch_id: int
) -> list[tuple]:
    """Return each target's ``(target, model_type, version)`` champion, or the fallback model."""
    trials = read_or_empty(
        spark, f"{output_dir}/trials/batch_id={batch_id - 1}", TRIAL_SCHEMA
    )
    champions = trials.filter("is_champion").select(_CANDIDATE_KEY).take(len(TARGETS))
    return champions or [(target, FALLBACK, FALLBACK_VERSION) for target in TARGETS]


def retrain_and_forecast(
    spark: SparkSession,
    windows_path: str,
    output_dir: str,
    run: StreamRun,
    settings: RetrainSettings = RetrainSettings(),
) -> None:
    """Stream from a table of closed link windows, writing ``forecasts``, ``models`` and ``trials``.

    Every closed window gets one forecast row per target. Its ``y_hat`` is null only if the link
    has no earlier value for that target.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        candidate_keys = _load_previous_champions(session, output_dir, batch_id)
        candidate_keys += [
            (target, name, batch_id) for target in TARGETS for name in CHALLENGERS
        ]
        candidates = small_table(
            session, candidate_keys, TRIAL_SCHEMA[: len(_CANDIDATE_KEY)]
        )
        with scratch_folder(session) as scratch_dir:
            series = materialize(
                _load_series_history(batch_df, windows_path), scratch_dir
            )
            write_batch(_fit_challengers(series), f"{output_dir}/models", batch_id)
            models = (
                read_or_empty(session, f"{output_dir}/models", CHALLENGER_SCHEMA)
                .withColumnRenamed("batch_id", "version")
                .filter(
                    F.col("version").isin(
                        *{version for _, _, version in candidate_keys}
                    )
                )
            )
            predictions = materialize(_predict(series, candidates, models), scratch_dir)

            has_model = F.col("has_model")
            champion_forecasts = predictions.filter(F.col("version") < batch_id).select(
                *PREDICTION_KEY,
                "y",
                "y_hat",
                F.when(has_model, F.col("model_type"))
                .otherwise(FALLBACK)
                .alias("model_type"),
                "version",
            )
            write_batch(champion_forecasts, f"{output_dir}/forecasts", batch_id)

            test_by_candidate = predictions.filter(in_split("test")).groupBy(
                _CANDIDATE_KEY
            )
            test_metrics = test_by_candidate.agg(
                F.count("*").alias("n_test"), rmse().alias("rmse")
            )
            trials = candidates.join(test_metrics, _CANDIDATE_KEY, "left").fillna(
                0, ["n_test"]
            )
            write_batch(
                select_champions(trials, batch_id, settings),
                f"{output_dir}/trials",
                batch_id,
            )

    windows = read_table_stream(spark, windows_path, CLOSED_WINDOW_SCHEMA).select(
        WINDOW_START
    )
    run.execute(spark, retrain=windows.writeStream.foreachBatch(process_batch))
