"""Batch and streaming scoring of forecast requests. Invalid requests are flagged in ``error``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joulecast.functions.numbers import finite
from joulecast.models.power_lstm import SequenceModel
from joulecast.models.registry import Champion
from joulecast.models.trees import TabularModel
from joulecast.operators.validation import Aliases

TABULAR_MODEL_TYPES = ("baseline", "trees")
SEQUENCE_MODEL_TYPE = "lstm"

# Feature name aliases used by monitoring agents, in order of precedence.
REQUEST_ALIASES = {
    "cpu_usage_percent": ("cpu_util", "cpu", "cpu_usage"),
    "memory_used_bytes": ("mem_util", "mem", "memory_usage"),
}


def resolve_aliases(requests: DataFrame, aliases: Aliases) -> DataFrame:
    """Rename aliased request features to their canonical names and add ``applied_aliases``.

    A canonical name takes precedence when present, even with a null value; otherwise the first
    alias present is used. Names must match exactly.
    """
    keys = F.map_keys("features")

    def find_alias(name: str) -> Column:
        present_names = F.array_intersect(F.lit([name, *aliases[name]]), keys)
        return F.nullif(F.get(present_names, 0), F.lit(name))

    def canonicalize_key(key: Column, _: Column) -> Column:
        return F.coalesce(
            *[F.when(key == find_alias(name), name) for name in aliases], key
        )

    applied_aliases = F.array_compact(
        F.array(*map(find_alias, aliases)).cast("array<string>")
    )
    return requests.withColumns(
        {
            "features": F.transform_keys("features", canonicalize_key),
            "applied_aliases": F.when(F.isnotnull("features"), applied_aliases),
        }
    )


def _get_request_feature(name: str) -> Column:
    """Return a request's feature value: 0 if the key is absent, null if the value is not finite."""
    features = F.col("features")
    return F.when(F.map_contains_key(features, name), finite(features[name])).otherwise(
        0.0
    )


def align_features(requests: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Add the ``aligned`` values in model input order, with counts of padded and dropped features.

    If ``feature_names`` is empty, values pass through in the request's own order.
    """
    keys = F.map_keys("features")
    expected_keys = F.lit(list(feature_names)) if feature_names else keys
    aligned = (
        F.array(*map(_get_request_feature, feature_names))
        if feature_names
        else F.map_values("features")
    )
    return requests.withColumns(
        {
            "aligned": F.when(F.isnotnull("features"), aligned),
            "n_padded": F.array_size(F.array_except(expected_keys, keys)),
            "n_dropped": F.array_size(F.array_except(keys, expected_keys)),
        }
    )


def score_tabular(requests: DataFrame, model: TabularModel) -> DataFrame:
    """Add ``power_forecast`` from each request's feature map, or an ``error`` if the map is null."""
    inputs_df = requests.withColumns(
        {name: _get_request_feature(name) for name in model.feature_names}
    )
    has_features = F.isnotnull("features")
    return model.predict(inputs_df).select(
        *requests.columns,
        F.when(has_features, F.col("y_hat")).alias("power_forecast"),
        F.when(~has_features, "missing_features").alias("error"),
    )


def score_sequences(requests: DataFrame, model: SequenceModel) -> DataFrame:
    """Add ``power_forecast`` from each request's window, or an ``error`` if missing or invalid."""

    def is_valid_step(step: Column) -> Column:
        all_finite = F.forall(step, lambda value: finite(value).isNotNull())
        return step.isNotNull() & (F.size(step) == model.n_inputs) & all_finite

    window = F.col("window_values")
    error = F.when(window.isNull(), "missing_window").when(
        (F.size(window) == 0) | ~F.forall(window, is_valid_step), "bad_window"
    )
    forecast = model.predict(F.when(F.isnull("error"), window))
    validated_df = requests.withColumn("error", error)
    return validated_df.select(
        *requests.columns, forecast.alias("power_forecast"), "error"
    )


def score_with_champion(requests: DataFrame, champion: Champion) -> DataFrame:
    """Load the champion's stored model and score the requests with it."""
    tagged_df = requests.withColumn("model_type", F.lit(champion.model_type))
    if champion.model_type in TABULAR_MODEL_TYPES:
        return score_tabular(tagged_df, TabularModel.load(champion.model_path))
    if champion.model_type == SEQUENCE_MODEL_TYPE:
        return score_sequences(
            tagged_df, SequenceModel.load(tagged_df.sparkSession, champion.model_path)
        )
    supported_types = ", ".join((*TABULAR_MODEL_TYPES, SEQUENCE_MODEL_TYPE))
    raise ValueError(
        f"Cannot score with model_type {champion.model_type!r}; use {supported_types}."
    )
