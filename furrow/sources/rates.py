"""Daily reference-rate files delivered as text lines.

Each line carries a currency header, a date and a rate as text. A line is
usable when its date is a real year-month-day date and its rate a plain
decimal. Among usable lines for one currency and date, the one loaded last
wins (ties to the larger line id), which applies re-deliveries and revision
files without depending on row order. The winner is a struct ``max`` per
(currency, date), aggregated partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from furrow.functions.parsing import parse_decimal, parse_ymd

CLEAN_COLUMNS = ["currency", "rate_date", "rate", "line_id"]


def currency_code(column_name: Column) -> Column:
    """Three-letter code from a header such as 'USD/EUR', ' usd/eur ' or
    'Euro reference rate USD'."""
    t = F.upper(F.trim(column_name))
    pair = F.regexp_extract(t, r"^([A-Z]{3})\s*/\s*EUR$", 1)
    tail = F.regexp_extract(t, r"([A-Z]{3})$", 1)
    return F.coalesce(F.nullif(pair, F.lit("")), F.nullif(tail, F.lit("")))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every line with its currency, parsed date and rate and a fault reason."""
    d = parse_ymd(F.col("rate_date"))
    r = parse_decimal(F.col("rate_text"))
    return lines.select(
        "line_id", "file_name", "line_no", "loaded_at",
        currency_code(F.col("column_name")).alias("currency"),
        d.alias("parsed_date"),
        r.alias("parsed_rate"),
    ).withColumn(
        "reason",
        F.when(F.col("parsed_date").isNull(), F.lit("bad_date"))
        .when(F.col("parsed_rate").isNull(), F.lit("bad_rate")),
    )


def rate_versions(lines: DataFrame) -> DataFrame:
    """Usable lines as mergeable version rows: (currency, rate_date, w)."""
    p = parsed_lines(lines).where(F.col("reason").isNull())
    return p.select(
        "currency",
        F.col("parsed_date").alias("rate_date"),
        F.struct("loaded_at", "line_id", F.col("parsed_rate").alias("rate")).alias("w"),
    )


def reduce_rate_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy("currency", "rate_date").agg(F.max("w").alias("w"))


def state_to_clean(state: DataFrame) -> DataFrame:
    return state.select(
        "currency", "rate_date", F.col("w.rate").alias("rate"), F.col("w.line_id").alias("line_id")
    )


def clean_rates(lines: DataFrame) -> DataFrame:
    """One clean rate per currency and date."""
    return state_to_clean(reduce_rate_versions(rate_versions(lines)))


def merge_rate_lines(state: DataFrame | None, new_lines: DataFrame) -> DataFrame:
    """Upsert newly delivered lines into a merge state."""
    fresh = rate_versions(new_lines)
    return reduce_rate_versions(fresh if state is None else state.unionByName(fresh))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot become a rate, with the first failed check."""
    return parsed_lines(lines).where(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "reason"
    )


def ingest_counts(lines: DataFrame) -> DataFrame:
    """Lines read, usable and quarantined, and clean rates kept, as a long
    (measure, value) table."""
    p = parsed_lines(lines)
    line_counts = p.groupBy().agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.col("reason").isNull()).alias("lines_usable"),
        F.count_if(F.col("reason").isNotNull()).alias("lines_quarantined"),
    ).select(F.inline(F.array(
        F.struct(F.lit("lines_read").alias("measure"), F.col("lines_read").alias("value")),
        F.struct(F.lit("lines_usable").alias("measure"), F.col("lines_usable").alias("value")),
        F.struct(F.lit("lines_quarantined").alias("measure"), F.col("lines_quarantined").alias("value")),
    )))
    kept = clean_rates(lines).groupBy().agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("rates_kept").alias("measure"), "value"
    )
    return line_counts.unionByName(kept)


def revision_audit(lines: DataFrame, suffix: str = "-rev.csv") -> DataFrame:
    """What each revision file changes: the clean rates against those that
    would stand without its lines.

    For every currency and date the best line of the best two files is enough to
    tell this for all files at once: only the winner's file matters, and without
    it the runner-up stands. One row per file whose name ends in ``suffix``."""
    w = F.struct("loaded_at", "line_id", F.col("parsed_rate").alias("rate"))
    usable = parsed_lines(lines).where(F.col("reason").isNull())
    per_file = usable.groupBy("currency", F.col("parsed_date").alias("rate_date"), "file_name").agg(F.max(w).alias("w"))
    place = F.row_number().over(Window.partitionBy("currency", "rate_date").orderBy(F.desc("w")))
    best = per_file.withColumn("place", place).where("place <= 2").groupBy("currency", "rate_date").agg(
        F.max(F.when(F.col("place") == 1, F.struct("file_name", "w.rate"))).alias("won"),
        F.max(F.when(F.col("place") == 2, F.struct("w.rate"))).alias("next"))
    change = F.when(F.col("won.rate") != F.col("next.rate"), F.abs(F.col("won.rate") - F.col("next.rate")))
    effects = best.select("won.file_name", change.alias("change"), F.col("next").isNull().alias("added"))
    revision = F.col("file_name").endswith(suffix)
    effects = effects.where(revision).groupBy("file_name").agg(
        F.count("change").alias("changed"), F.count_if("added").alias("added"), F.avg("change").alias("mean_abs_change"), F.max("change").alias("max_abs_change"))
    restated = per_file.where(revision).groupBy("file_name").agg(F.count("*").alias("restated"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("restated", "changed", "added")]
    return lines.where(revision).select("file_name").distinct().join(restated, "file_name", "left").join(effects, "file_name", "left").select(
        "file_name", *counts, "mean_abs_change", "max_abs_change")
