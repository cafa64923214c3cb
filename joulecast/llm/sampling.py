"""Size-limited sampling of labelled texts for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from joulecast.llm.documents import clean_text_column
from joulecast.llm.tasks import materialize_step
from joulecast.operators.rows import join_dimension, named
from joulecast.session import scratch_folder

_SLOTS = 256
_OVERSAMPLING_FACTOR = 1.5
_MAX_BROADCAST_IDS = 1 << 20


@dataclass(frozen=True)
class SampleLimits:
    """Per-label limits on the number and total byte size of distinct, untruncated texts."""

    texts: int = 4096
    text_bytes: int = 1 << 26

    def draw(
        self,
        labelled_df: DataFrame,
        label_column: str,
        text_column: str,
        scratch_dir: str,
    ) -> DataFrame:
        """Materialize a deterministic stratified sample as (``label``, ``text``, ``draw``).

        The sample depends only on the texts and labels. Texts are hashed into buckets that each get
        an equal share of the limits, so a frequent label is never shuffled to a single task. Texts
        larger than a bucket's byte limit are excluded. Duplicates are sampled at most once, and
        rows without a label or a text are dropped.
        """
        n_buckets = min(_SLOTS, self.texts)
        bucket_bytes = self.text_bytes // n_buckets
        text_size = F.octet_length("text")
        hashed_df = labelled_df.select(
            named(label_column).alias("label"),
            named(text_column).alias("text"),
            F.shiftrightunsigned(F.xxhash64(named(text_column)), 1).alias("draw"),
        ).filter(F.col("label").isNotNull())
        label_counts_df = materialize_step(
            hashed_df.groupBy("label").count(), scratch_dir
        )
        is_sampled = F.col(
            "draw"
        ) / 2.0**63 < _OVERSAMPLING_FACTOR * self.texts / F.col("count")
        candidates_df = join_dimension(hashed_df, label_counts_df, ["label"]).filter(
            is_sampled & text_size.between(1, bucket_bytes)
        )

        bucket_window = Window.partitionBy("label", F.col("draw") % n_buckets).orderBy(
            "draw", "text"
        )
        is_within_limits = (
            F.row_number().over(bucket_window) <= self.texts // n_buckets
        ) & (F.sum(text_size).over(bucket_window) <= bucket_bytes)
        sample_df = (
            candidates_df.distinct().withColumn("fits", is_within_limits).filter("fits")
        )
        return materialize_step(
            sample_df.select("label", clean_text_column("text").alias("text"), "draw"),
            scratch_dir,
        )

    def with_labels(
        self,
        docs_df: DataFrame,
        labels_df: DataFrame,
        label_column: str,
        id_column: str = "doc_id",
    ) -> DataFrame:
        """Join documents to a sample of a separate labels table, keeping enough rows for ``draw``.

        The ids are sampled first so that they can be broadcast, which avoids shuffling the texts.
        """
        join_key = named(id_column).cast("string")
        ids_df = labels_df.select(
            named(label_column).alias("label"), join_key.alias("id")
        )
        with scratch_folder(docs_df.sparkSession) as scratch_dir:
            sample_df = SampleLimits(texts=2 * self.texts).draw(
                ids_df, "label", "id", scratch_dir
            )
            sampled_ids_df = materialize_step(
                sample_df.select("text", "label").toDF("sampled_id", label_column)
            )
        if sampled_ids_df.count() <= _MAX_BROADCAST_IDS:
            sampled_ids_df = F.broadcast(sampled_ids_df)
        return (
            docs_df.drop(label_column)
            .join(sampled_ids_df, join_key == sampled_ids_df["sampled_id"])
            .drop(sampled_ids_df["sampled_id"])
        )
