"""Streaming ingestion of rate lines and meter readings into upsert tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.session import run_dir
from furrow.sources import meters, rates
from furrow.sources.tables import read_table
from furrow.streaming.upsert import append_batch, compact, read_reduced, run_to_end, stream_source

# Uncovered micro-batches that trigger a compaction after a run.
COMPACT_EVERY = 8


def ingest_rate_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                       max_files: int | None = None, schema=None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Stream rate lines from ``source`` into the clean rates table at
    ``table`` (with its quarantine beside it), resuming from ``checkpoint``,
    and compact the version batches once ``compact_every`` are uncovered;
    returns the clean table."""
    schema = schema or spark.read.parquet(source).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(rates.reduce_rate_versions(rates.rate_versions(batch)), f"{table}/versions", batch_id)
        append_batch(rates.quarantine_lines(batch), f"{table}/quarantine", batch_id)

    run_to_end(stream_source(spark, source, schema, max_files), handle, checkpoint)
    compact(spark, f"{table}/versions", rates.reduce_rate_versions, min_batches=compact_every)
    return clean_rates_table(spark, table)


def clean_rates_table(spark: SparkSession, table: str) -> DataFrame:
    state = read_reduced(spark, f"{table}/versions", rates.reduce_rate_versions)
    if state is None:
        return spark.createDataFrame([], "currency string, rate_date date, rate double, line_id long")
    return rates.state_to_clean(state)


def ingest_meter_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                        max_files: int | None = None, schema=None, on_batch=None,
                        compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Stream meter readings into the current readings table; a late or
    corrected version replaces an earlier one only through ``received_at``.
    Version batches are compacted once ``compact_every`` are uncovered."""
    schema = schema or spark.read.parquet(source).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(meters.reduce_versions(meters.reading_versions(batch)), f"{table}/versions", batch_id)
        if on_batch is not None:
            on_batch(batch, batch_id)

    run_to_end(stream_source(spark, source, schema, max_files), handle, checkpoint)
    compact(spark, f"{table}/versions", meters.reduce_versions, min_batches=compact_every)
    return current_readings_table(spark, table)


def current_readings_table(spark: SparkSession, table: str) -> DataFrame:
    state = read_reduced(spark, f"{table}/versions", meters.reduce_versions)
    return meters.state_to_current(state)


def stream_rate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate lines ingested as a stream; the stream is stopped and restarted
    from its checkpoint once, which must add nothing."""
    base = run_dir(spark, "stream_rate_files")
    source = f"{data_dir.rstrip('/')}/rate_lines.parquet"
    schema = read_table(spark, data_dir, "rate_lines").schema
    ingest_rate_stream(spark, source, f"{base}/table", f"{base}/checkpoint", schema=schema)
    return ingest_rate_stream(spark, source, f"{base}/table", f"{base}/checkpoint", schema=schema)


def stream_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meter readings ingested as a stream with upserts, restarted once."""
    base = run_dir(spark, "stream_meter_readings")
    source = f"{data_dir.rstrip('/')}/meter_readings.parquet"
    schema = read_table(spark, data_dir, "meter_readings").schema
    ingest_meter_stream(spark, source, f"{base}/table", f"{base}/checkpoint", schema=schema)
    return ingest_meter_stream(spark, source, f"{base}/table", f"{base}/checkpoint", schema=schema)
