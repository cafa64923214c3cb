"""Predict a transfer's energy and duration from features available before it starts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joulecast.functions.numbers import clamp_min, finite, safe_divide
from joulecast.functions.times import extract_calendar_parts, period_start
from joulecast.models.trees import TabularModel
from joulecast.operators.events import EVENT_ID
from joulecast.operators.rows import join_dimension
from joulecast.operators.series import assign_splits, in_split, series_window
from joulecast.operators.windows import WINDOW_S
from joulecast.schemas import LINK_KEY, LINK_WINDOW_KEY, WINDOW_START
from joulecast.session import materialize
from joulecast.settings import TreeSettings
from joulecast.sources.tables import read_table, overwrite_and_reload

COST_TARGETS = ("energy_Wh", "duration_s")
COST_TREE_SETTINGS = TreeSettings(
    n_trees=12, max_depth=5, learning_rate=0.2, min_leaf_rows=20
)

_REQUEST_COLUMNS = ("data_amount_mb", "bandwidth_req_mbps", "hour", "dow")
_FEATURE_COLUMNS = (
    *_REQUEST_COLUMNS,
    "requested_s",
    "link_cost",
    "cost_by_size",
    "cost_by_request",
)


def with_window_splits(events: DataFrame, scratch: str) -> DataFrame:
    """Return each clean event's request features and costs, labeled with its link window's split.

    Splits are chronological, so the join needs only two boundaries per link. A table of all windows
    compresses so well on disk that Spark would broadcast it, even though it grows with the events.
    """
    window_start = F.col(WINDOW_START)
    windowed_df = events.withColumns(
        {
            WINDOW_START: period_start("start_ts", WINDOW_S),
            **extract_calendar_parts("start_ts"),
        }
    )
    splits_df = assign_splits(
        windowed_df.select(*LINK_WINDOW_KEY).distinct(), series_window()
    )
    boundaries_df = splits_df.groupBy(*LINK_KEY).agg(
        *[
            F.min(F.when(in_split(name), window_start)).alias(f"{name}_from")
            for name in ("val", "test")
        ]
    )
    split = F.when(window_start >= F.col("test_from"), "test").when(
        window_start >= F.col("val_from"), "val"
    )
    joined_df = join_dimension(
        windowed_df.dropna(subset=list(LINK_WINDOW_KEY)),
        materialize(boundaries_df, scratch),
        LINK_KEY,
    )
    labeled_df = joined_df.withColumn("split", split.otherwise("train"))
    return labeled_df.select(
        EVENT_ID, *LINK_KEY, "start_ts", *_REQUEST_COLUMNS, *COST_TARGETS, "split"
    )


def _requested_duration_seconds() -> Column:
    return finite(safe_divide(8 * F.col("data_amount_mb"), "bandwidth_req_mbps"))


def _add_cost_features(transfers: DataFrame, link_rates: DataFrame) -> DataFrame:
    return join_dimension(transfers, link_rates, LINK_KEY).withColumns(
        {
            "requested_s": _requested_duration_seconds(),
            "cost_by_size": finite(F.col("per_mb") * F.col("data_amount_mb")),
            "cost_by_request": finite(
                F.col("per_requested_s") * _requested_duration_seconds()
            ),
        }
    )


@dataclass(frozen=True)
class CostModel:
    """Per-link median training costs, refined by a fleet-wide tree ensemble.

    Link statistics are joined from a lookup table, so the feature count does not grow with the
    fleet. Predictions for unseen links depend only on the request features.
    """

    link_rates: DataFrame
    trees: TabularModel

    @staticmethod
    def train(
        transfers: DataFrame, target_col: str, path: str, settings: TreeSettings
    ) -> None:
        """Fit a model for one cost target on all of ``transfers`` and save it under ``path``."""
        rate_exprs = {
            "link_cost": F.col(target_col),
            "per_mb": safe_divide(target_col, "data_amount_mb"),
            "per_requested_s": safe_divide(target_col, _requested_duration_seconds()),
        }
        medians = [
            F.percentile_approx(rate, 0.5).alias(name)
            for name, rate in rate_exprs.items()
        ]
        link_rates = overwrite_and_reload(
            transfers.groupBy(*LINK_KEY).agg(*medians), f"{path}/link_rates"
        )
        features_df = _add_cost_features(transfers, link_rates)
        trees = TabularModel.fit(
            features_df, target_col, _FEATURE_COLUMNS, [EVENT_ID], settings, impute=True
        )
        trees.save(f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CostModel:
        """Load a model saved by ``train``."""
        return cls(
            read_table(spark, f"{path}/link_rates"), TabularModel.load(f"{path}/trees")
        )

    def predict(self, transfers: DataFrame) -> DataFrame:
        """Replace the request columns with the predicted cost ``y_hat``, clamped at 0."""
        predictions_df = self.trees.predict(
            _add_cost_features(transfers, self.link_rates)
        )
        return predictions_df.withColumn("y_hat", clamp_min(F.col("y_hat"), 0.0))
