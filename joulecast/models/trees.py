"""Gradient-boosted regression trees with distributed training in MLlib."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import Imputer, ImputerModel, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from joulecast.operators.rows import escaped, named
from joulecast.session import checkpointed
from joulecast.settings import TreeSettings

FEATURE_VECTOR_COLUMN = "input_vector"

# Each tree level takes one pass over the data. Tasks should be large enough to amortize the
# scheduling overhead, and small enough to fit their binned rows in memory: MLlib stores binned
# rows densely, even when the feature vector is sparse.
_MIN_CELLS_PER_TASK = 1_000_000
_MAX_CELLS_PER_TASK = 64_000_000
_BYTES_PER_BIN = 24
_SMALL_ENSEMBLE_TREES = 64


def select_features(df: DataFrame, target: str) -> list[str]:
    """Return the numeric and boolean columns except the target.

    Key, timestamp and split columns are excluded because they are not numeric.
    """
    numeric_cols = [
        f.name for f in df.schema if isinstance(f.dataType, (NumericType, BooleanType))
    ]
    return [name for name in numeric_cols if name != target]


def fill_missing(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Fill missing feature values with 0."""
    return (
        df.fillna(dict.fromkeys(map(escaped, feature_cols), 0)) if feature_cols else df
    )


def compute_partition_count(n_cells: int, n_trees: int = 1) -> int:
    """Return the number of training partitions. Their count and size both grow with the data.

    Rows are sampled per partition, so the count must not depend on cluster size. Large ensembles
    use smaller partitions, so the total work per partition is no more than for a small ensemble.
    """
    ensemble_factor = max(1, n_trees / _SMALL_ENSEMBLE_TREES)
    balanced_count = math.ceil(
        ensemble_factor * math.sqrt(n_cells / _MIN_CELLS_PER_TASK)
    )
    return max(2, balanced_count, math.ceil(n_cells / _MAX_CELLS_PER_TASK))


def fit_boosted_trees(
    train_df: DataFrame,
    label_col: str,
    feature_stages: Sequence[Estimator | Transformer],
    n_features: int,
    row_key: Sequence[str],
    settings: TreeSettings,
) -> PipelineModel:
    """Fit a pipeline of ``feature_stages`` followed by boosted trees that predict ``y_hat``.

    The stages must produce a ``FEATURE_VECTOR_COLUMN`` of size ``n_features``.

    MLlib samples rows by their position in a partition, so they are partitioned and sorted by a
    hash of ``row_key`` and checkpointed: a retried task then draws the same sample. MLlib samples
    features per split, and gives the first tree full weight.
    """
    histogram_mb = math.ceil(n_features * settings.max_bins * _BYTES_PER_BIN / 2**20)
    regressor = GBTRegressor(
        featuresCol=FEATURE_VECTOR_COLUMN,
        labelCol=label_col,
        predictionCol="y_hat",
        lossType="squared",
        maxIter=settings.n_trees,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.row_sample,
        featureSubsetStrategy=str(float(settings.column_sample)),
        minInstancesPerNode=settings.min_leaf_rows,
        maxBins=settings.max_bins,
        seed=settings.seed,
    )
    regressor.setMaxMemoryInMB(max(regressor.getMaxMemoryInMB(), histogram_mb))
    value_cols = train_df.drop(*row_key).columns
    partitioned_df = (
        train_df.select(*map(named, value_cols), F.xxhash64(*row_key).alias("_place"))
        .repartition(
            compute_partition_count(train_df.count() * n_features, settings.n_trees),
            "_place",
        )
        .sortWithinPartitions("_place", F.xxhash64(*map(named, value_cols)))
    )
    with checkpointed(partitioned_df) as checkpointed_df:
        return Pipeline(stages=[*feature_stages, regressor]).fit(checkpointed_df)


@dataclass(frozen=True)
class TabularModel:
    """A tree ensemble over named numeric features that fills missing values as in training."""

    pipeline: PipelineModel

    @property
    def feature_names(self) -> list[str]:
        """The feature column names, in the order the model expects."""
        return self.pipeline.stages[0].getInputCols()

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        label_col: str,
        feature_cols: Sequence[str],
        row_key: Sequence[str],
        settings: TreeSettings,
        impute: bool = False,
    ) -> TabularModel:
        """Fit the model, filling missing values with 0 or, with ``impute``, the training median."""
        feature_cols = list(feature_cols)
        if impute:
            non_null_counts = train_df.agg(
                *[F.count(escaped(name)) for name in feature_cols]
            ).first()
            zero_fill_cols = [
                name for name, count in zip(feature_cols, non_null_counts) if not count
            ]
            assembler_cols = [f"{name}_imputed" for name in feature_cols]
            stages = [
                Imputer(
                    strategy="median", inputCols=feature_cols, outputCols=assembler_cols
                )
            ]
        else:
            zero_fill_cols = feature_cols
            assembler_cols = feature_cols
            stages = []
        stages.append(
            VectorAssembler(inputCols=assembler_cols, outputCol=FEATURE_VECTOR_COLUMN)
        )
        filled_df = fill_missing(
            train_df.select(*row_key, label_col, *map(named, feature_cols)),
            zero_fill_cols,
        )
        return cls(
            fit_boosted_trees(
                filled_df, label_col, stages, len(feature_cols), row_key, settings
            )
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns of a batch or stream with the prediction ``y_hat``."""
        feature_cols = self.feature_names
        if not isinstance(self.pipeline.stages[0], ImputerModel):
            df = fill_missing(df, feature_cols)
        return self.pipeline.transform(df).select(
            *df.drop(*feature_cols).columns, "y_hat"
        )

    def save(self, path: str) -> None:
        """Save the feature names, imputer and trees as one pipeline."""
        self.pipeline.write().overwrite().save(path)

    @classmethod
    def load(cls, path: str) -> TabularModel:
        """Load a model written by ``save``."""
        return cls(PipelineModel.load(path))
