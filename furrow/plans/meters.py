"""Jobs over household energy meter readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.arrays import add_offsets
from furrow.operators import distributions
from furrow.operators import steps as between
from furrow.operators.joins import join_hot
from furrow.operators.linear import pooled_line_report
from furrow.operators.metrics import column_summary, histogram
from furrow.operators.ordering import COUNT, RANK, ranked_within_keys
from furrow.operators.splits import chrono_split
from furrow.operators.windows import M, POS, day_bucket, sliding_windows, values_of
from furrow.session import ensure_checkpoint_dir
from furrow.sources import meters
from furrow.sources.tables import read_table

# Default per-room calibration offsets, one per room position.
ROOM_OFFSETS = [-0.5, 0.0, 0.25, 0.0, 0.0, 0.1, -0.2, 0.0, 0.3]


def raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_readings")


def ingest_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current reading per house and time: the latest-received version,
    with the mean room temperature, outdoor temperature and version count."""
    return meters.current_readings(raw_readings(spark, data_dir))


def appliance_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return meters.appliance_series(ingest_meter_readings(spark, data_dir))


def appliance_windows(spark: SparkSession, data_dir: str, L: int, H: int, A: int) -> DataFrame:
    """Windows of each house's appliance energy series with their times."""
    s = appliance_series(spark, data_dir)
    return sliding_windows(s, ["house_id"], "ts", ["appliances_wh"], L, H, A, bucket=day_bucket("ts"))


def _window_values(w: DataFrame) -> DataFrame:
    return w.select(
        "house_id", F.col("anchor").alias("anchor_ts"),
        values_of("x_rows", "appliances_wh").alias("x"),
        values_of("y_rows", "appliances_wh").alias("y"),
    )


def meter_sliding_windows(spark: SparkSession, data_dir: str, L: int = 28, H: int = 1, A: int = 14) -> DataFrame:
    """Fixed-length input windows of appliance energy with a target A readings ahead."""
    return _window_values(appliance_windows(spark, data_dir, L, H, A))


def meter_timed_windows(spark: SparkSession, data_dir: str, L: int = 28, H: int = 1, A: int = 14) -> DataFrame:
    """Sliding windows carrying the reading times of inputs and targets."""
    w = appliance_windows(spark, data_dir, L, H, A)
    return w.select(
        "house_id", F.col("anchor").alias("anchor_ts"),
        values_of("x_rows", "appliances_wh").alias("x"), values_of("y_rows", "appliances_wh").alias("y"),
        values_of("x_rows", "ts").alias("x_ts"), values_of("y_rows", "ts").alias("y_ts"),
    )


def meter_multi_horizon_windows(spark: SparkSession, data_dir: str, L: int = 14, H: int = 3, A: int = 1) -> DataFrame:
    """Windows whose target spans H consecutive future readings (H <= L)."""
    if H > L:
        raise ValueError("H may not exceed L")
    return _window_values(appliance_windows(spark, data_dir, L, H, A))


def flatten_window_targets(spark: SparkSession, data_dir: str, L: int = 14, H: int = 3, A: int = 1) -> DataFrame:
    """One row per window and horizon step with the target time and value."""
    w = appliance_windows(spark, data_dir, L, H, A)
    z = w.select("house_id", F.col("anchor").alias("anchor_ts"), F.posexplode("y_rows").alias("h", "r"))
    return z.select(
        "house_id", "anchor_ts", (F.col("h") + 1).cast("int").alias("horizon"),
        F.col("r.ts").alias("target_ts"), F.col("r.appliances_wh").alias("value"),
    )


def meter_trim_tail(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Every house's series without its n latest readings."""
    s = appliance_series(spark, data_dir).select("house_id", "ts", "appliances_wh")
    r = ranked_within_keys(s, ["house_id"], ["ts"], day_bucket("ts"))
    return r.where(F.col(RANK) < F.col(COUNT) - n).select("house_id", "ts", "appliances_wh")


def meter_room_temp_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, population standard deviation, max and min of all
    non-NULL room temperatures of each house's current readings."""
    cur = meters.current_readings_with_arrays(raw_readings(spark, data_dir))
    return column_summary(cur, "room_temp_c", by=["house_id"])


def room_temp_calibration(spark: SparkSession, data_dir: str, offsets=None) -> DataFrame:
    """Room temperatures of every current reading plus per-room offsets."""
    offsets = ROOM_OFFSETS if offsets is None else list(offsets)
    cur = meters.current_readings_with_arrays(raw_readings(spark, data_dir))
    return cur.select("house_id", "ts", add_offsets(F.col("room_temp_c"), offsets).alias("calibrated"))


def appliance_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of appliance energy over current readings."""
    cur = ingest_meter_readings(spark, data_dir)
    return histogram(cur, "appliances_wh", bins)


def split_windows(w: DataFrame, k: int = 4) -> DataFrame:
    return w.withColumn("split", chrono_split(F.col(POS), F.col(M), k))


def meter_last_value_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well does a house's latest reading predict the one 14 readings
    later? A pooled least-squares line on training windows, RMSE per split."""
    w = split_windows(appliance_windows(spark, data_dir, 28, 1, 14))
    pairs = w.select("split", F.element_at(values_of("x_rows", "appliances_wh"), -1).alias("last"),
                     F.element_at(values_of("y_rows", "appliances_wh"), 1).alias("target"))
    return pooled_line_report(pairs, "last", "target")


def series_health(current: DataFrame, houses: DataFrame, L: int = 28, H: int = 1, A: int = 14) -> DataFrame:
    """Length and regularity of each house's appliance series: readings, the
    usual step between them, gaps, and windows that a gap runs through. Houses
    without readings have a row too."""
    key = ["house_id"]
    ensure_checkpoint_dir(current.sparkSession)
    current = current.select("house_id", "ts", F.col("appliances_wh").isNull().alias("empty")).checkpoint()
    counts = current.groupBy(*key).agg(F.count_if(~F.col("empty")).alias("readings"), F.count_if("empty").alias("null_readings"))
    found = between.steps(ranked_within_keys(current.where("not empty").select("house_id", "ts"), key, ["ts"], day_bucket("ts")), key, "ts").checkpoint()
    middle = between.middle_steps(found, key).checkpoint()
    n = F.greatest(F.col("readings") - (L + H + A - 2), F.lit(0))
    gaps = join_hot(between.gaps(found, middle, key), counts.select("house_id", n.alias("_windows")), key).checkpoint()
    long = gaps.groupBy(*key).agg(F.count("*").alias("gaps"), (F.max("step") / 1e6).alias("longest_gap_s"))
    over = between.windows_over_gaps(gaps, key, L + H + A - 2)
    every = houses.select("house_id").union(current.select("house_id")).distinct()
    for part in (counts, middle, long, over):
        every = every.join(part, "house_id", "left")
    every = every.fillna(0, ["readings", "null_readings", "gaps", "gap_windows"])
    return every.select("house_id", "readings", "null_readings", (F.col("twice") / 2e6).alias("usual_s"), "gaps", "longest_gap_s", n.alias("windows"), "gap_windows")


def meter_series_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which houses' readings are fit for forecasting."""
    return series_health(ingest_meter_readings(spark, data_dir), read_table(spark, data_dir, "houses"))


def drift(series: DataFrame, L: int = 28, H: int = 1, A: int = 14, k: int = 4) -> DataFrame:
    """How far each month's new readings of a house lie from those that its
    forecaster was trained on: all up to the target of the last training window.
    ``shift`` is the largest difference between the two shares of readings not
    above a value, from 0 to 1, and off by less than 0.01."""
    ensure_checkpoint_dir(series.sparkSession)
    ranked = ranked_within_keys(series.select("house_id", "ts", "appliances_wh"), ["house_id"], ["ts"], day_bucket("ts"))
    windows = F.col(COUNT) - (L + H + A - 2)
    rest = windows - F.floor(windows / (k + 1))
    train_windows = rest - F.floor(rest / (k + 1))
    readings = ranked.where(windows > 0).select(
        "house_id", F.trunc("ts", "month").alias("month"), "appliances_wh", (F.col(RANK) >= train_windows + L + H + A - 2).alias("new")).checkpoint()
    key = ["house_id", "month"]
    months = distributions.summaries(readings, [*key, "new"], "appliances_wh").checkpoint()
    trained = distributions.merged(months.where("not new"), ["house_id"])
    ranges = trained.select("house_id", F.col("low").alias("_low"), F.col("high").alias("_high"))
    value = F.col("appliances_wh")
    outside = join_hot(readings.where("new"), ranges, "house_id").groupBy(*key).agg(
        F.count_if((value < F.col("_low")) | (value > F.col("_high"))).alias("outside"))
    new = months.where("new").select(*key, F.struct("n", "numbers", "sketch").alias("now"))
    old = trained.select("house_id", F.struct("n", "numbers", "sketch").alias("then"))
    return new.join(old, "house_id").join(outside, key).select(
        *key, F.col("now.n").alias("readings"), "outside", distributions.largest_difference("now", "then").alias("shift"))


def meter_drift_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by month, how far each house's energy use has moved away from the
    readings its forecaster was trained on."""
    return drift(appliance_series(spark, data_dir))


# Reference SQL (DuckDB) restating what the jobs above return.

CURRENT_READING_VERSIONS_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY house_id, ts ORDER BY received_at DESC, reading_id DESC) AS rn
  FROM meter_readings)
"""

CURRENT_READINGS_SQL = CURRENT_READING_VERSIONS_SQL + """
, nv AS (SELECT house_id, ts, count(DISTINCT reading_id) AS n FROM meter_readings GROUP BY 1, 2)
SELECT v.house_id, v.ts, v.reading_id, v.appliances_wh, v.lights_wh,
       list_avg(v.room_temp_c) AS mean_room_temp_c, v.outdoor.t_out AS t_out, nv.n::BIGINT AS n_versions
FROM v JOIN nv USING (house_id, ts) WHERE v.rn = 1
"""

APPLIANCE_SERIES_SQL = CURRENT_READING_VERSIONS_SQL + """
, cur AS (SELECT house_id, ts, appliances_wh FROM v WHERE rn = 1 AND appliances_wh IS NOT NULL)
"""


SERIES_HEALTH_SQL = APPLIANCE_SERIES_SQL + """
, r AS (SELECT house_id, row_number() OVER s - 1 AS k, count(*) OVER (PARTITION BY house_id) AS n,
               epoch_us(lead(ts) OVER s) - epoch_us(ts) AS step FROM cur WINDOW s AS (PARTITION BY house_id ORDER BY ts))
, m AS (SELECT house_id, median(step) AS usual FROM r GROUP BY house_id)
, g AS (SELECT r.*, coalesce(step > 1.5 * usual, false) AS gap FROM r JOIN m USING (house_id))
, w AS (SELECT *, bool_or(gap) OVER (PARTITION BY house_id ORDER BY k ROWS BETWEEN CURRENT ROW AND 40 FOLLOWING) AS bridged FROM g)
, c AS (SELECT house_id, count(*) AS readings, count(*) FILTER (gap) AS gaps, max(step) FILTER (gap) / 1e6 AS longest,
               count(*) FILTER (k < n - 41) AS windows, count(*) FILTER (k < n - 41 AND bridged) AS gap_windows FROM w GROUP BY house_id)
, e AS (SELECT house_id, count(*) AS empty FROM v WHERE rn = 1 AND appliances_wh IS NULL GROUP BY house_id)
SELECT h.house_id, coalesce(readings, 0) AS readings, coalesce(empty, 0) AS null_readings, usual / 1e6 AS usual_s, coalesce(gaps, 0) AS gaps,
       longest AS longest_gap_s, coalesce(windows, 0) AS windows, coalesce(gap_windows, 0) AS gap_windows
FROM (SELECT house_id FROM houses UNION SELECT house_id FROM meter_readings) h
LEFT JOIN c USING (house_id) LEFT JOIN m USING (house_id) LEFT JOIN e USING (house_id)
"""


#: Exact shift; the job's may be off by 0.01.
DRIFT_SQL = APPLIANCE_SERIES_SQL + """
, r AS (SELECT house_id, date_trunc('month', ts)::DATE AS month, appliances_wh AS a, row_number() OVER (PARTITION BY house_id ORDER BY ts) - 1 AS k,
               count(*) OVER (PARTITION BY house_id) - 41 AS w FROM cur)
, s AS (SELECT *, k >= (w - w // 5) - (w - w // 5) // 5 + 41 AS new FROM r WHERE w > 0)
, t AS (SELECT house_id, min(a) AS low, max(a) AS high, count(*) AS n FROM s WHERE NOT new GROUP BY house_id)
, m AS (SELECT house_id, month, count(*) AS readings, count(*) FILTER (a < low OR a > high) AS outside, any_value(n) AS n
        FROM s JOIN t USING (house_id) WHERE new GROUP BY house_id, month)
, e AS (SELECT house_id, month, a, 1 / readings AS d FROM s JOIN m USING (house_id, month) WHERE new
        UNION ALL SELECT house_id, m.month, a, -1 / n FROM s JOIN m USING (house_id) WHERE NOT new)
, c AS (SELECT house_id, month, sum(d) OVER (PARTITION BY house_id, month ORDER BY a) AS apart FROM e)
, x AS (SELECT house_id, month, max(abs(apart)) AS shift FROM c GROUP BY house_id, month)
SELECT house_id, month, readings, outside, shift FROM m JOIN x USING (house_id, month)
"""


def _windows_sql(L: int, H: int, A: int, timed: bool = False) -> str:
    extra = ""
    if timed:
        extra = (f", list(ts ORDER BY ts) OVER (PARTITION BY house_id ORDER BY ts ROWS BETWEEN {L - 1} PRECEDING "
                 f"AND CURRENT ROW) AS x_ts, list(ts ORDER BY ts) OVER (PARTITION BY house_id ORDER BY ts "
                 f"ROWS BETWEEN {A} FOLLOWING AND {A + H - 1} FOLLOWING) AS y_ts")
    return APPLIANCE_SERIES_SQL + f"""
, w AS (
  SELECT house_id, ts AS anchor_ts,
    list(appliances_wh ORDER BY ts) OVER (PARTITION BY house_id ORDER BY ts ROWS BETWEEN {L - 1} PRECEDING AND CURRENT ROW) AS x,
    list(appliances_wh ORDER BY ts) OVER (PARTITION BY house_id ORDER BY ts ROWS BETWEEN {A} FOLLOWING AND {A + H - 1} FOLLOWING) AS y
    {extra}
  FROM cur)
SELECT * FROM w WHERE len(x) = {L} AND len(y) = {H}
"""


SLIDING_WINDOWS_SQL = _windows_sql(28, 1, 14)
TIMED_WINDOWS_SQL = _windows_sql(28, 1, 14, timed=True)
MULTI_HORIZON_WINDOWS_SQL = _windows_sql(14, 3, 1)

FLATTENED_TARGETS_SQL = APPLIANCE_SERIES_SQL + """
, r AS (SELECT *, row_number() OVER (PARTITION BY house_id ORDER BY ts) AS rn,
               count(*) OVER (PARTITION BY house_id) AS n,
               lead(ts, 1) OVER s AS t1, lead(ts, 2) OVER s AS t2, lead(ts, 3) OVER s AS t3,
               lead(appliances_wh, 1) OVER s AS v1, lead(appliances_wh, 2) OVER s AS v2, lead(appliances_wh, 3) OVER s AS v3
        FROM cur WINDOW s AS (PARTITION BY house_id ORDER BY ts))
SELECT house_id, ts AS anchor_ts, h.horizon, h.target_ts, h.value
FROM r, (SELECT 1 AS horizon, r.t1 AS target_ts, r.v1 AS value UNION ALL SELECT 2, r.t2, r.v2
         UNION ALL SELECT 3, r.t3, r.v3) h
WHERE rn >= 14 AND rn <= n - 3
"""

TRIMMED_SERIES_SQL = APPLIANCE_SERIES_SQL + """
SELECT house_id, ts, appliances_wh FROM (
  SELECT *, row_number() OVER (PARTITION BY house_id ORDER BY ts DESC) AS back FROM cur) WHERE back > 3
"""

ROOM_TEMP_SUMMARY_SQL = CURRENT_READING_VERSIONS_SQL + """
, e AS (SELECT house_id, unnest(room_temp_c) AS t FROM v WHERE rn = 1)
SELECT house_id, count(t)::BIGINT AS n, avg(t) AS mean, stddev_pop(t) AS std_pop, max(t) AS max, min(t) AS min
FROM e WHERE t IS NOT NULL GROUP BY house_id
"""

CALIBRATED_TEMPS_SQL = CURRENT_READING_VERSIONS_SQL + """
SELECT house_id, ts,
  CASE WHEN len(room_temp_c) = 9 THEN list_transform(range(9),
    lambda i: room_temp_c[i + 1] + [-0.5, 0.0, 0.25, 0.0, 0.0, 0.1, -0.2, 0.0, 0.3][i + 1]) END AS calibrated
FROM v WHERE rn = 1
"""

APPLIANCE_HISTOGRAM_SQL = CURRENT_READING_VERSIONS_SQL + """
, c AS (SELECT appliances_wh AS a FROM v WHERE rn = 1 AND appliances_wh IS NOT NULL)
, s AS (SELECT min(a) AS lo, max(a) AS hi, (max(a) - min(a)) / 20 AS w FROM c)
, b AS (SELECT CASE WHEN s.w > 0 THEN least(floor((a - s.lo) / s.w) + 1, 20) ELSE 1 END::INT AS bin FROM c, s)
, g AS (SELECT range::INT AS bin FROM range(1, 21))
SELECT g.bin, s.lo + (g.bin - 1) * s.w AS bin_lo,
       CASE WHEN g.bin = 20 THEN s.hi ELSE s.lo + g.bin * s.w END AS bin_hi,
       count(b.bin)::BIGINT AS count
FROM g CROSS JOIN s LEFT JOIN b ON b.bin = g.bin GROUP BY g.bin, s.lo, s.w, s.hi
"""

LAST_VALUE_REGRESSION_SQL = SLIDING_WINDOWS_SQL.replace(
    "SELECT * FROM w WHERE len(x) = 28 AND len(y) = 1", """
, ww AS (SELECT house_id, x[28] AS last, y[1] AS target,
                row_number() OVER (PARTITION BY house_id ORDER BY anchor_ts) - 1 AS p,
                count(*) OVER (PARTITION BY house_id) AS m
         FROM w WHERE len(x) = 28 AND len(y) = 1)
, sp AS (SELECT *, CASE WHEN p >= m - m // 5 THEN 'test'
                        WHEN p >= (m - m // 5) - (m - m // 5) // 5 THEN 'val' ELSE 'train' END AS split FROM ww)
, fit AS (SELECT regr_slope(target, last) AS slope, regr_intercept(target, last) AS intercept FROM sp WHERE split = 'train')
SELECT split, count(*)::BIGINT AS windows, any_value(slope) AS slope, any_value(intercept) AS intercept,
       sqrt(avg((target - intercept - slope * last) ^ 2)) AS rmse
FROM sp, fit GROUP BY split""")
