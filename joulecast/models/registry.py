"""Model registry that maps each target to its champion model."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joulecast.functions.errors import ERROR_METRICS
from joulecast.schemas import TEXT, record
from joulecast.sources.files import exists
from joulecast.sources.json_files import read_ndjson, write_ndjson


class Champion(NamedTuple):
    """The model family and storage path of a target's best model."""

    target: str
    model_type: str
    model_path: str


def register_champions(comparison_df: DataFrame, path: str, model_path: Column) -> None:
    """Write one JSON record per target for the champion selected by ``compare_models``."""
    champions_df = comparison_df.filter("is_champion").select(
        "target",
        F.col("model").alias("model_type"),
        model_path.alias("model_path"),
        "n_shared",
        *ERROR_METRICS,
    )
    write_ndjson(champions_df, path)


def read_champions(spark: SparkSession, path: str) -> list[Champion]:
    """Read the registered champions, deduplicated by target."""
    if not exists(spark, path):
        raise LookupError(f"No champion is registered at {path}.")
    champions_df = read_ndjson(
        spark, path, record(**dict.fromkeys(Champion._fields, TEXT))
    )
    return [Champion(*row) for row in champions_df.dropDuplicates(["target"]).collect()]


def read_champion(spark: SparkSession, path: str, target: str) -> Champion:
    """Read the champion registered for ``target``."""
    for champion in read_champions(spark, path):
        if champion.target == target:
            return champion
    raise LookupError(f"No champion for {target!r} is registered at {path}.")
