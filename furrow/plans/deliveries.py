"""Jobs that load raw deliveries into tables.

Each writes its tables below ``table``, by default a fresh folder of the
shared folder, and returns the clean table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.plans import digits as digit_jobs
from furrow.plans import rates as rate_jobs
from furrow.plans import tumours as tumour_jobs
from furrow.session import run_dir, written_at
from furrow.sources import meters, rates, tumours
from furrow.sources.tables import read_table
from furrow.streaming.ingest import current_readings_table
from furrow.streaming.upsert import append_batch, committed_batches


def merge_readings(readings: DataFrame, table: str) -> DataFrame:
    """Merge one delivery of raw readings into the current readings table at
    ``table``, with a report on its shape in ``checks``."""
    spark = readings.sparkSession
    number = max(committed_batches(spark, f"{table}/versions"), default=-1) + 1
    append_batch(meters.shape_report(readings), f"{table}/checks", number)
    append_batch(meters.reduce_versions(meters.reading_versions(readings)), f"{table}/versions", number)
    return current_readings_table(spark, table)


def load_meter_readings(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """One current reading per house and time, merged into what ``table``
    holds already."""
    return merge_readings(read_table(spark, data_dir, "meter_readings"), table or run_dir(spark, "meter-readings"))


def load_rate_files(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Clean rates in ``rates``, unusable lines with their reason in
    ``quarantine`` and line counts in ``counts``."""
    table = table or run_dir(spark, "rate-files")
    lines = rate_jobs.raw_lines(spark, data_dir)
    written_at(rates.quarantine_lines(lines), f"{table}/quarantine")
    written_at(rates.ingest_counts(lines), f"{table}/counts")
    return written_at(rates.clean_rates(lines), f"{table}/rates")


def load_tumour_samples(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Clean samples in ``samples`` and dropped rows by reason in ``dropped``."""
    table = table or run_dir(spark, "tumour-samples")
    written_at(tumours.drop_counts(read_table(spark, data_dir, "tumour_samples")), f"{table}/dropped")
    return written_at(tumour_jobs.ingest_tumour_samples(spark, data_dir), f"{table}/samples")


def load_digit_images(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Decoded images in ``images`` and invalid ones with the failed check in
    ``quarantine``."""
    return digit_jobs.load_images(digit_jobs.raw_images(spark, data_dir), table or run_dir(spark, "digit-images"))
