"""Streaming jobs that ingest power exports and score forecast requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from joulecast.models.scoring import resolve_aliases, score_tabular
from joulecast.models.trees import TabularModel
from joulecast.operators.csv_files import CSV_SUFFIX
from joulecast.operators.power import build_power_series
from joulecast.operators.validation import Aliases
from joulecast.schemas import COUNT, INSTANT, NUMBER, TEXT, record
from joulecast.session import scratch_folder
from joulecast.sources.lines import number_lines, scan_text
from joulecast.sources.streams import rate_limited_reader
from joulecast.sources.tables import write_batch
from joulecast.streaming.running import StreamRun, parquet_append_writer

SCORING_RESPONSE_SCHEMA = record(
    request_id=COUNT, received_at=INSTANT, power_forecast=NUMBER, error=TEXT
)


def ingest_power_files(
    spark: SparkSession, landing_dir: str, path: str, run: StreamRun
) -> None:
    """Ingest each CSV file under ``landing_dir`` into the canonical power table exactly once.

    Files must be written atomically. Headers are read as data, so a schema change does not
    require a restart.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_folder(batch_df.sparkSession) as scratch_dir:
            write_batch(
                build_power_series(number_lines(batch_df, landing_dir, scratch_dir)),
                path,
                batch_id,
            )

    lines = scan_text(
        rate_limited_reader(spark, run.max_batch_bytes), landing_dir, f"*{CSV_SUFFIX}"
    )
    run.execute(spark, power_files=lines.writeStream.foreachBatch(ingest_batch))


def score_request_stream(
    requests: DataFrame,
    model: TabularModel,
    path: str,
    run: StreamRun,
    aliases: Aliases | None = None,
) -> None:
    """Append a response for every request, using the same code path as batch scoring."""
    responses = score_tabular(resolve_aliases(requests, aliases or {}), model).select(
        SCORING_RESPONSE_SCHEMA.names
    )
    run.execute(requests.sparkSession, answers=parquet_append_writer(responses, path))
