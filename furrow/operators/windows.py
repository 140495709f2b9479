"""Sliding windows over keyed series, and padding of ragged sequences.

A series of ``n`` rows gives ``max(0, n - L - H - A + 2)`` windows at stride
one. A window's last input row is its anchor; its inputs are the ``L`` rows
ending at the anchor and its targets the ``H`` rows starting ``A`` rows after
the anchor (``A = 1`` is the very next row). Windows count rows, not time.

Plan: rank every row within its series (bucketed, see ``ordering``), cut the
ranks into blocks of ``block_rows``, copy the few rows a block needs from its
neighbours (``L - 1`` before, ``A + H - 1`` after), and evaluate both frames
with one ``Window`` partitioned by (series, block). No task ever holds more
than one block, however long a series is, and the copies cost
``(L + A + H) / block_rows`` extra rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from furrow.operators.ordering import COUNT, RANK, ranked_within_keys
from furrow.session import ensure_checkpoint_dir

POS = "_pos"
M = "_m"


def day_bucket(col: str) -> Column:
    """Calendar day of a timestamp or date: one sort unit per series and day."""
    return F.unix_date(F.to_date(F.col(col)))


def year_bucket(col: str) -> Column:
    return F.year(F.col(col))


def sliding_windows(series: DataFrame, keys: Sequence[str], order: str, values: Sequence[str],
                    L: int, H: int, A: int, bucket: Column | None = None,
                    block_rows: int = 100_000, materialize: bool = True) -> DataFrame:
    """One row per complete window: keys, ``anchor`` (the anchor's ``order``
    value), ``x_rows`` (L structs of ``order`` and ``values``, oldest first),
    ``y_rows`` (H structs), ``_pos`` (0-based window position in anchor order)
    and ``_m`` (windows in the series). With ``materialize`` the projected
    series is checkpointed first (worth it whenever ``series`` is not a
    plain scan)."""
    if L < 1 or H < 1 or A < 1:
        raise ValueError("L, H and A must be positive")
    keys = list(keys)
    block_rows = max(block_rows, 4 * (L + A + H))
    bucket = bucket if bucket is not None else day_bucket(order)
    src = series.select(*keys, order, *values)
    if materialize:
        # Ranking reads its input twice (bucket counts and rows). A series
        # derived by a shuffle, such as deduplicated readings, is written
        # once to the shared checkpoint folder instead of being derived twice.
        ensure_checkpoint_dir(src.sparkSession)
        src = src.checkpoint(eager=True)
    ranked = ranked_within_keys(src, keys, [order], bucket)
    blk = F.floor(F.col(RANK) / block_rows)
    within = F.col(RANK) - blk * block_rows
    copies = F.array_compact(F.array(
        blk,
        F.when(within >= block_rows - (L - 1), blk + 1),
        F.when((within < A + H - 1) & (blk > 0), blk - 1),
    ))
    spread = ranked.withColumn("_block", F.explode(copies))
    w = Window.partitionBy(*keys, "_block").orderBy(RANK)
    row = F.struct(F.col(order), *[F.col(v) for v in values])
    framed = spread.select(
        *keys, order, RANK, COUNT, "_block",
        F.collect_list(row).over(w.rowsBetween(-(L - 1), 0)).alias("x_rows"),
        F.collect_list(row).over(w.rowsBetween(A, A + H - 1)).alias("y_rows"),
    )
    owned = framed.where(
        (F.col("_block") == F.floor(F.col(RANK) / block_rows))
        & (F.size("x_rows") == L) & (F.size("y_rows") == H)
    )
    return owned.select(
        *keys,
        F.col(order).alias("anchor"),
        "x_rows", "y_rows",
        (F.col(RANK) - (L - 1)).alias(POS),
        F.greatest(F.col(COUNT) - (L + H + A - 2), F.lit(0)).alias(M),
    )


def values_of(rows: str, field: str) -> Column:
    return F.transform(F.col(rows), lambda r: r[field])


def vectors_of(rows: str, fields: Sequence[str]) -> Column:
    return F.transform(F.col(rows), lambda r: F.array(*[r[f] for f in fields]))


def pad_sequences(df: DataFrame, col: str, max_len: int, width: int) -> DataFrame:
    """``seq_len`` = min(steps, max_len) and ``padded`` = the first seq_len
    steps followed by zero steps up to ``max_len``. NULL or empty input gives
    length 0; over-long input is truncated."""
    n = F.least(F.coalesce(F.size(F.col(col)), F.lit(0)), F.lit(max_len))
    n = F.when(F.col(col).isNull(), F.lit(0)).otherwise(n)
    zero_step = F.array(*[F.lit(0.0) for _ in range(width)])
    kept = F.when(n > 0, F.slice(F.col(col), 1, n)).otherwise(F.array().cast(df.schema[col].dataType))
    padded = F.concat(kept, F.array_repeat(zero_step, (F.lit(max_len) - n).cast("int")))
    return df.withColumn("seq_len", n.cast("int")).withColumn("padded", padded)


def flatten_targets(windows: DataFrame, keys: Sequence[str], value: str, time: str) -> DataFrame:
    """One row per window and horizon step: horizon (1-based), target time
    and value."""
    z = windows.select(*keys, "anchor", F.posexplode("y_rows").alias("h", "r"))
    return z.select(
        *keys, "anchor", (F.col("h") + 1).cast("int").alias("horizon"),
        F.col(f"r.{time}").alias("target_time"), F.col(f"r.{value}").alias("value"),
    )
