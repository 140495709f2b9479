"""Meter readings: one current version per house and reading time.

Gateways resend readings (same ``reading_id``) and send corrections (same
house and ``ts``, a new ``reading_id`` and a later ``received_at``). The current
reading of a house at a time is the version received last, ties going to the
larger ``reading_id``. The reduction is a ``max`` over a struct ordered by
(received_at, reading_id), which Spark aggregates partially on the map side, so
a house holding a large share of all rows still spreads over many tasks: the
grouping key is the pair (house, time), not the house.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.arrays import array_mean_non_null

CURRENT_COLUMNS = [
    "house_id", "ts", "reading_id", "appliances_wh", "lights_wh",
    "mean_room_temp_c", "t_out", "n_versions",
]

ROOMS = 9


def reading_versions(raw: DataFrame) -> DataFrame:
    """Raw readings as mergeable version rows: (house_id, ts, w, ids)."""
    return raw.select(
        "house_id",
        "ts",
        F.struct(
            F.col("received_at"),
            F.col("reading_id"),
            F.col("appliances_wh"),
            F.col("lights_wh"),
            array_mean_non_null(F.col("room_temp_c")).alias("mean_room_temp_c"),
            F.col("outdoor.t_out").alias("t_out"),
        ).alias("w"),
        F.array(F.col("reading_id")).alias("ids"),
    )


def reduce_versions(versions: DataFrame) -> DataFrame:
    """Merge version rows so each (house_id, ts) keeps its winner and the set
    of reading ids seen. Associative and commutative, so any split of the
    input into deliveries gives the same state. Copies of one reading carry
    equal id arrays, which the set drops on the map side, so a reading resent
    any number of times costs one entry per task, not one per copy."""
    return versions.groupBy("house_id", "ts").agg(
        F.max("w").alias("w"),
        F.array_distinct(F.flatten(F.collect_set("ids"))).alias("ids"),
    )


def state_to_current(state: DataFrame) -> DataFrame:
    """Readable current readings from the merge state."""
    return state.select(
        "house_id",
        "ts",
        F.col("w.reading_id").alias("reading_id"),
        F.col("w.appliances_wh").alias("appliances_wh"),
        F.col("w.lights_wh").alias("lights_wh"),
        F.col("w.mean_room_temp_c").alias("mean_room_temp_c"),
        F.col("w.t_out").alias("t_out"),
        F.size("ids").cast("long").alias("n_versions"),
    )


def current_readings(raw: DataFrame) -> DataFrame:
    """One current reading per house and time from raw deliveries."""
    return state_to_current(reduce_versions(reading_versions(raw)))


def current_readings_with_arrays(raw: DataFrame) -> DataFrame:
    """Current readings keeping the winner's nine room temperatures."""
    w = raw.groupBy("house_id", "ts").agg(
        F.max(F.struct("received_at", "reading_id", "room_temp_c", "appliances_wh")).alias("w")
    )
    return w.select(
        "house_id", "ts",
        F.col("w.reading_id").alias("reading_id"),
        F.col("w.room_temp_c").alias("room_temp_c"),
        F.col("w.appliances_wh").alias("appliances_wh"),
    )


def merge_deliveries(state: DataFrame | None, new_raw: DataFrame) -> DataFrame:
    """Upsert a new delivery of raw readings into an existing merge state."""
    fresh = reading_versions(new_raw)
    return reduce_versions(fresh if state is None else state.unionByName(fresh))


def shape_report(raw: DataFrame) -> DataFrame:
    """Counts of rows whose room arrays are not nine wide, per check."""
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.size("room_temp_c") != ROOMS).alias("bad_room_temp_width"),
        F.count_if(F.size("room_rh_pct") != ROOMS).alias("bad_room_rh_width"),
        F.count_if(F.col("outdoor").isNull()).alias("missing_outdoor"),
    )


def appliance_series(current: DataFrame) -> DataFrame:
    """The appliance-energy series: current readings with a value."""
    return current.where(F.col("appliances_wh").isNotNull()).select(
        "house_id", "ts", "appliances_wh", "lights_wh", "t_out"
    )
