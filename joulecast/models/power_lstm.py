"""A global LSTM that forecasts power for all hosts, fitted with data-parallel training.

In every epoch each shard of the windows runs mini-batch Adam from the same weights, and the results
are averaged, weighted by row count (iterative parameter mixing; McDonald, Hall and Mann, 2010).
Each task reads only its own shard, and only the averaged vector is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from joulecast.models.network import Adam, Network, as_single
from joulecast.operators.series import safe_stddev
from joulecast.schemas import NUMBER, record
from joulecast.session import checkpointed
from joulecast.settings import LstmSettings
from joulecast.sources.tables import read_table, write_table

_SHUFFLE_BLOCK_ROWS = 8192

_MODEL_SCHEMA = record(
    hidden_size=IntegerType(),
    n_layers=IntegerType(),
    means=ArrayType(NUMBER),
    deviations=ArrayType(NUMBER),
    weights=BinaryType(),
)


@dataclass(frozen=True)
class SequenceModel:
    """A network and its scaler; ``means`` and ``deviations`` list the inputs, then the label."""

    hidden_size: int
    n_layers: int
    means: list[float]
    deviations: list[float]
    weights: bytes

    @property
    def n_inputs(self) -> int:
        """The number of input features per time step."""
        return len(self.means) - 1

    def network(self) -> Network:
        """Build a network and load this model's weights into it."""
        return Network(self.n_inputs, self.hidden_size, self.n_layers).restored(
            self.weights
        )

    def standardised(self, flat_windows: pd.Series) -> np.ndarray:
        """Reshape and standardise equal-length flattened windows into network input."""
        windows = np.stack(flat_windows.to_numpy()).reshape(
            len(flat_windows), -1, self.n_inputs
        )
        return as_single((windows - self.means[:-1]) / self.deviations[:-1])

    def predict(self, window: Column) -> Column:
        """Forecast from a well-formed window of any length; a null window yields null."""

        def predict_batch(flat_windows: pd.Series) -> pd.Series:
            network = self.network()
            non_null_windows = flat_windows.dropna()
            outputs = pd.Series(np.nan, flat_windows.index)
            for _, length_group in non_null_windows.groupby(non_null_windows.map(len)):
                outputs[length_group.index] = network.predict(
                    self.standardised(length_group)
                )
            return outputs * self.deviations[-1] + self.means[-1]

        return F.pandas_udf(predict_batch, NUMBER)(F.flatten(window))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights and scaler as a single-row table."""
        columns = [F.lit(value).alias(name) for name, value in asdict(self).items()]
        write_table(spark.range(1, numPartitions=1).select(columns), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SequenceModel:
        """Load a model written by ``save``."""
        return cls(**read_table(spark, path, _MODEL_SCHEMA).first().asDict())


def _fit_scaler(train_df: DataFrame) -> tuple[list[float], list[float]]:
    """Compute the mean and standard deviation of each input over all steps, then of the label."""
    inputs_df = train_df.select(F.explode("window_values").alias("step")).select(
        F.posexplode("step")
    )
    labels_df = train_df.select(F.size(F.col("window_values")[0]), "label")
    by_position = inputs_df.union(labels_df).groupBy("pos")
    stats = sorted(
        by_position.agg(F.avg("col"), safe_stddev(F.stddev_samp("col"))).collect()
    )
    # Round away floating-point differences caused by the order in which partitions are summed.
    _, means, stddevs = (
        [float(f"{value:.9g}") for value in column] for column in zip(*stats)
    )
    return means, stddevs


def compute_shard_count(n_rows: int, batch_size: int) -> int:
    """Choose a shard count so that both it and the steps per shard per epoch grow with the data.

    Sharding affects the fitted weights, so the count must not depend on cluster size.
    """
    return max(2, math.ceil(math.sqrt(n_rows / batch_size) / 2))


def _rebatch_fixed_size(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rebatch rows into fixed-size blocks, independent of the session's Arrow batch size."""
    buffer = None
    for batch in batches:
        buffer = pd.concat([buffer, batch])
        while len(buffer) > _SHUFFLE_BLOCK_ROWS:
            yield buffer.iloc[:_SHUFFLE_BLOCK_ROWS]
            buffer = buffer.iloc[_SHUFFLE_BLOCK_ROWS:]
    if buffer is not None:
        yield buffer


def _pack_shards(shards_df: DataFrame, model: SequenceModel) -> DataFrame:
    """Pack each shard into blocks of standardised windows and labels for reuse across epochs."""

    def pack_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _rebatch_fixed_size(batches):
            labels = (block["label"].to_numpy() - model.means[-1]) / model.deviations[
                -1
            ]
            windows = model.standardised(block["flat_window"])
            yield pd.DataFrame({"windows": [windows.tobytes()], "labels": [labels]})

    return shards_df.mapInPandas(pack_partition, "windows binary, labels array<double>")


def _mixed_epoch(
    shards_df: DataFrame,
    model: SequenceModel,
    start: Adam,
    settings: LstmSettings,
    epoch: int,
) -> tuple[SequenceModel, Adam]:
    """Train every shard for one epoch and average the shards' weights and optimiser state."""

    def train_shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rng = np.random.default_rng(
            [settings.seed, epoch, TaskContext.get().partitionId()]
        )
        network = model.network()
        optimiser = replace(start)
        n_rows = 0
        for batch in batches:
            for window_bytes, labels in batch.itertuples(index=False):
                windows = np.frombuffer(window_bytes, np.float32).reshape(
                    len(labels), -1, model.n_inputs
                )
                network.train_epoch(windows, labels, optimiser, settings, rng)
                n_rows += len(labels)
        if n_rows:
            state = [
                network.weights,
                optimiser.mean,
                optimiser.square,
                [optimiser.steps],
            ]
            yield pd.DataFrame(
                {"n_rows": [float(n_rows)], "state": [np.concatenate(state)]}
            )

    states_df = shards_df.mapInPandas(train_shard, "n_rows double, state array<double>")
    avg_state = states_df.agg(
        Summarizer.mean(array_to_vector("state"), F.col("n_rows"))
    ).first()[0]
    weights, first_moment, second_moment = np.split(
        avg_state.toArray()[:-1].astype(np.float32), 3
    )
    return replace(model, weights=weights.tobytes()), Adam(
        first_moment, second_moment, math.ceil(avg_state[-1])
    )


def fit_sequence_model(
    train_df: DataFrame, settings: LstmSettings = LstmSettings()
) -> SequenceModel:
    """Fit the LSTM on ``window_values`` and ``label``, standardised with training statistics."""
    n_rows = train_df.count()
    if not n_rows:
        raise ValueError("There is no window to train the sequence model on.")
    means, stddevs = _fit_scaler(train_df)
    network = Network(len(means) - 1, settings.hidden_size, settings.n_layers)
    weights = network.randomized(np.random.default_rng(settings.seed)).weights.tobytes()
    model = SequenceModel(
        settings.hidden_size, settings.n_layers, means, stddevs, weights
    )

    # Hash in single precision so that the summation order of upstream means does not change the key.
    shuffle_key = F.xxhash64(
        F.col("flat_window").cast("array<float>"), F.col("label").cast("float")
    )
    optimiser = Adam()
    partitioned_df = (
        train_df.select(F.flatten("window_values").alias("flat_window"), "label")
        .repartition(compute_shard_count(n_rows, settings.batch_size), shuffle_key)
        .sortWithinPartitions(shuffle_key)
    )
    with checkpointed(_pack_shards(partitioned_df, model)) as shards_df:
        for epoch in range(settings.epochs):
            model, optimiser = _mixed_epoch(
                shards_df, model, optimiser, settings, epoch
            )
    return model
