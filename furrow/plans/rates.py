"""Jobs over daily reference-rate file lines."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.operators.linear import pooled_line_report
from furrow.operators.splits import chrono_split, expanding_folds, recent_train_split, without_overlap
from furrow.operators.windows import M, POS, sliding_windows, values_of, vectors_of, year_bucket
from furrow.session import written
from furrow.sources import rates
from furrow.sources.tables import read_table


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rate_lines")


def ingest_rate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean rate per currency and date; the usable line loaded last wins."""
    return rates.clean_rates(raw_lines(spark, data_dir))


def quarantine_rate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that cannot become a rate, with 'bad_date' or 'bad_rate'."""
    return rates.quarantine_lines(raw_lines(spark, data_dir))


def rate_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read, usable, quarantined and clean rates kept."""
    return rates.ingest_counts(raw_lines(spark, data_dir))


def rate_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many clean rates each revision file changed, and by how much."""
    return rates.revision_audit(raw_lines(spark, data_dir))


def rate_align_series(spark: SparkSession, data_dir: str, left: str = "HKD", right: str = "HUF") -> DataFrame:
    """Dates on which both currencies have a clean rate, with both rates."""
    c = ingest_rate_files(spark, data_dir).where(F.col("currency").isin(left, right))
    g = c.groupBy("rate_date").agg(
        F.max(F.when(F.col("currency") == left, F.col("rate"))).alias("left_rate"),
        F.max(F.when(F.col("currency") == right, F.col("rate"))).alias("right_rate"),
    )
    return g.where(F.col("left_rate").isNotNull() & F.col("right_rate").isNotNull())


def time_features(clean: DataFrame, as_of: _dt.date) -> DataFrame:
    """t = epoch days of the date over epoch days of ``as_of``; signal = sin(100 t)."""
    denom = float((as_of - _dt.date(1970, 1, 1)).days)
    t = F.unix_date("rate_date").cast("double") / F.lit(denom)
    return clean.select("currency", "rate_date", "rate", t.alias("t"), F.sin(F.lit(100.0) * t).alias("signal"))


def rate_time_features(spark: SparkSession, data_dir: str, as_of: _dt.date = _dt.date(2019, 1, 1)) -> DataFrame:
    """Clean rates with a normalised time and a periodic signal of it."""
    return time_features(ingest_rate_files(spark, data_dir), as_of)


def rate_summary_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days, first and last date, mean, population std, max and min per currency."""
    c = ingest_rate_files(spark, data_dir)
    return c.groupBy("currency").agg(
        F.count(F.lit(1)).alias("days"), F.min("rate_date").alias("first_date"),
        F.max("rate_date").alias("last_date"), F.avg("rate").alias("mean"),
        F.stddev_pop("rate").alias("std_pop"), F.max("rate").alias("max"), F.min("rate").alias("min"),
    )


def rate_windows(spark: SparkSession, data_dir: str, L: int = 28, H: int = 1, A: int = 14) -> DataFrame:
    c = ingest_rate_files(spark, data_dir)
    return sliding_windows(c, ["currency"], "rate_date", ["rate"], L, H, A, bucket=year_bucket("rate_date"))


def rate_chrono_split(spark: SparkSession, data_dir: str, k: int = 4, gap: bool = False) -> DataFrame:
    """Chronological train/val/test label of every currency's windows; with
    ``gap``, without windows that reach into the next part."""
    w = rate_windows(spark, data_dir).withColumn("split", chrono_split(F.col(POS), F.col(M), k))
    w = without_overlap(w, ["currency"], "rate_date") if gap else w
    return w.select("currency", F.col("anchor").alias("anchor_date"), "split")


def rate_expanding_folds(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Expanding-window cross-validation folds of every currency's windows."""
    w = rate_windows(spark, data_dir)
    f = expanding_folds(w, POS, M, k)
    return f.select("currency", "fold", F.col("anchor").alias("anchor_date"), "role")


def rate_recent_train_split(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Newest windows train, oldest test, at L=7, H=1, A=4."""
    w = rate_windows(spark, data_dir, 7, 1, 4)
    return w.select("currency", F.col("anchor").alias("anchor_date"),
                    recent_train_split(F.col(POS), F.col(M), k).alias("split"))


def joint_series(clean: DataFrame, currencies: list[str]) -> DataFrame:
    """Dates on which every chosen currency has a rate, one column each."""
    c = clean.where(F.col("currency").isin(*currencies))
    g = c.groupBy("rate_date").agg(*[F.max(F.when(F.col("currency") == cur, F.col("rate"))).alias(f"r_{cur}")
                                     for cur in currencies])
    ok = F.lit(True)
    for cur in currencies:
        ok = ok & F.col(f"r_{cur}").isNotNull()
    return g.where(ok).withColumn("series", F.lit(0))


def rate_multivariate_windows(spark: SparkSession, data_dir: str, currencies=("HKD", "HUF"),
                              L: int = 7, H: int = 1, A: int = 4) -> DataFrame:
    """Windows over the common dates of several currencies, one feature each."""
    cur = list(currencies)
    j = joint_series(ingest_rate_files(spark, data_dir), cur)
    fields = [f"r_{c}" for c in cur]
    w = sliding_windows(j, ["series"], "rate_date", fields, L, H, A, bucket=year_bucket("rate_date"))
    return w.select(F.col("anchor").alias("anchor_date"), vectors_of("x_rows", fields).alias("x"),
                    vectors_of("y_rows", fields).alias("y"))


def currency_pairs(clean: DataFrame, L: int = 7, H: int = 1, A: int = 4) -> DataFrame:
    """Every two currencies with a common date: their common dates, the joint
    forecasting windows these give, and the correlation of the changes from one
    common date to the next. A date has one row per currency, so the join makes
    at most half the square of the number of currencies from each."""
    clean = written(clean.select("currency", "rate_date", "rate"), "clean_rates")
    left = clean.withColumnsRenamed({"currency": "left_currency", "rate": "left_rate"})
    right = clean.withColumnsRenamed({"currency": "right_currency", "rate": "right_rate"})
    pair = ["left_currency", "right_currency"]
    both = left.join(right, "rate_date").where("left_currency < right_currency")
    before = Window.partitionBy(*pair).orderBy("rate_date")
    change = {s: F.round(F.col(f"{s}_rate") - F.lag(f"{s}_rate").over(before), 6).alias(s) for s in ("left", "right")}
    n = F.count("*")
    moves = (F.min("left") < F.max("left")) & (F.min("right") < F.max("right"))
    return both.select(*pair, *change.values()).groupBy(*pair).agg(
        n.alias("common_dates"), F.greatest(n - (L + H + A - 2), F.lit(0)).cast("long").alias("windows"),
        F.when(moves, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr("left", "right")))).alias("correlation"))


def rate_currency_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which currencies share enough dates, and move together closely enough,
    to be forecast jointly."""
    return currency_pairs(ingest_rate_files(spark, data_dir))


def rate_last_value_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """A pooled line from a currency's latest rate to the rate 14 business
    days later, fitted on training windows; RMSE per split."""
    w = rate_windows(spark, data_dir).withColumn("split", chrono_split(F.col(POS), F.col(M), 4))
    pairs = w.select("split", F.element_at(values_of("x_rows", "rate"), -1).alias("last"),
                     F.element_at(values_of("y_rows", "rate"), 1).alias("target"))
    return pooled_line_report(pairs, "last", "target")


def window_split_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows, series, input and target lengths and feature count per split."""
    w = rate_windows(spark, data_dir).withColumn("split", chrono_split(F.col(POS), F.col(M), 4))
    return w.groupBy("split").agg(
        F.count(F.lit(1)).alias("windows"), F.count_distinct("currency").alias("series"),
        F.max(F.size("x_rows")).cast("int").alias("input_len"),
        F.max(F.size("y_rows")).cast("int").alias("target_len"),
        F.lit(1).alias("features"),
    )


# Reference SQL (DuckDB) restating what the jobs above return.

PARSED_LINES_CTE = r"""
WITH p AS (
  SELECT line_id, file_name, line_no, loaded_at,
    coalesce(nullif(regexp_extract(upper(trim(column_name)), '^([A-Z]{3})\s*/\s*EUR$', 1), ''),
             nullif(regexp_extract(upper(trim(column_name)), '([A-Z]{3})$', 1), '')) AS currency,
    CASE WHEN regexp_full_match(trim(rate_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN try_strptime(trim(rate_date), '%Y-%m-%d')::DATE END AS d,
    CASE WHEN regexp_full_match(trim(rate_text), '[+-]?[0-9]+(\.[0-9]+)?') THEN trim(rate_text)::DOUBLE END AS r
  FROM rate_lines)
"""

CLEAN_RATES_CTE = PARSED_LINES_CTE + """
, clean AS (
  SELECT currency, d AS rate_date, r AS rate, line_id FROM (
    SELECT *, row_number() OVER (PARTITION BY currency, d ORDER BY loaded_at DESC, line_id DESC) AS rn
    FROM p WHERE d IS NOT NULL AND r IS NOT NULL) WHERE rn = 1)
"""

CLEAN_RATES_SQL = CLEAN_RATES_CTE + "SELECT * FROM clean"

QUARANTINED_LINES_SQL = PARSED_LINES_CTE + """
SELECT line_id, file_name, line_no, CASE WHEN d IS NULL THEN 'bad_date' ELSE 'bad_rate' END AS reason
FROM p WHERE d IS NULL OR r IS NULL
"""

REVISION_AUDIT_SQL = CLEAN_RATES_CTE + """
, f AS (SELECT DISTINCT file_name AS f FROM rate_lines WHERE file_name LIKE '%-rev.csv')
, u AS (SELECT * FROM p WHERE d IS NOT NULL AND r IS NOT NULL)
, without AS (SELECT f, currency, d, r FROM (
    SELECT *, row_number() OVER (PARTITION BY f, currency, d ORDER BY loaded_at DESC, line_id DESC) AS rn
    FROM f, u WHERE file_name <> f) WHERE rn = 1)
, compared AS (SELECT f.f, c.rate, w.r, w.f IS NULL AS added FROM f CROSS JOIN clean c LEFT JOIN without w
           ON w.f = f.f AND w.currency IS NOT DISTINCT FROM c.currency AND w.d = c.rate_date)
, e AS (SELECT f, count(*) FILTER (rate <> r) AS changed, count(*) FILTER (added) AS added,
               avg(abs(rate - r)) FILTER (rate <> r) AS mean_abs, max(abs(rate - r)) FILTER (rate <> r) AS max_abs FROM compared GROUP BY f)
SELECT f.f AS file_name, (SELECT count(*) FROM (SELECT DISTINCT currency, d FROM u WHERE file_name = f.f)) AS restated,
       coalesce(changed, 0) AS changed, coalesce(added, 0) AS added, mean_abs AS mean_abs_change, max_abs AS max_abs_change
FROM f LEFT JOIN e USING (f)
"""

ALIGNED_RATES_SQL = CLEAN_RATES_CTE + """
SELECT a.rate_date, a.rate AS left_rate, b.rate AS right_rate
FROM clean a JOIN clean b ON a.rate_date = b.rate_date AND a.currency = 'HKD' AND b.currency = 'HUF'
"""

CURRENCY_PAIRS_SQL = CLEAN_RATES_CTE + """
, moves AS (SELECT a.currency AS left_currency, b.currency AS right_currency, round(a.rate - lag(a.rate) OVER w, 6) AS dl, round(b.rate - lag(b.rate) OVER w, 6) AS dr
        FROM clean a JOIN clean b ON a.rate_date = b.rate_date AND a.currency < b.currency
        WINDOW w AS (PARTITION BY a.currency, b.currency ORDER BY a.rate_date))
SELECT left_currency, right_currency, count(*) AS common_dates, greatest(count(*) - 10, 0) AS windows,
       CASE WHEN min(dl) < max(dl) AND min(dr) < max(dr) THEN corr(dl, dr) END AS correlation
FROM moves GROUP BY left_currency, right_currency
"""

TIME_FEATURES_SQL = CLEAN_RATES_CTE + """
SELECT currency, rate_date, rate, (rate_date - DATE '1970-01-01') / (DATE '2019-01-01' - DATE '1970-01-01') AS t,
       sin(100 * ((rate_date - DATE '1970-01-01') / (DATE '2019-01-01' - DATE '1970-01-01'))) AS signal
FROM clean
"""

RATE_SUMMARY_SQL = CLEAN_RATES_CTE + """
SELECT currency, count(*)::BIGINT AS days, min(rate_date) AS first_date, max(rate_date) AS last_date,
       avg(rate) AS mean, stddev_pop(rate) AS std_pop, max(rate) AS max, min(rate) AS min
FROM clean GROUP BY currency
"""


def _rate_windows_sql(L: int, H: int, A: int) -> str:
    return CLEAN_RATES_CTE + f"""
, w AS (
  SELECT currency, rate_date AS anchor_date,
    list(rate ORDER BY rate_date) OVER (PARTITION BY currency ORDER BY rate_date ROWS BETWEEN {L - 1} PRECEDING AND CURRENT ROW) AS x,
    list(rate ORDER BY rate_date) OVER (PARTITION BY currency ORDER BY rate_date ROWS BETWEEN {A} FOLLOWING AND {A + H - 1} FOLLOWING) AS y
  FROM clean)
, ww AS (SELECT *, row_number() OVER (PARTITION BY currency ORDER BY anchor_date) - 1 AS p,
                count(*) OVER (PARTITION BY currency) AS m
         FROM w WHERE len(x) = {L} AND len(y) = {H})
"""


CHRONO_SPLIT_SQL = _rate_windows_sql(28, 1, 14) + """
SELECT currency, anchor_date, CASE WHEN p >= m - m // 5 THEN 'test'
  WHEN p >= (m - m // 5) - (m - m // 5) // 5 THEN 'val' ELSE 'train' END AS split FROM ww
"""

EXPANDING_FOLDS_SQL = _rate_windows_sql(28, 1, 14) + """
, f AS (SELECT ww.*, fold, m // 5 AS t FROM ww, range(4) r(fold))
SELECT currency, fold::INT AS fold, anchor_date,
  CASE WHEN p >= m - (4 - fold) * t THEN 'test' ELSE 'train' END AS role
FROM f WHERE t > 0 AND p < m - (4 - fold) * t + t
"""

RECENT_TRAIN_SPLIT_SQL = _rate_windows_sql(7, 1, 4) + """
SELECT currency, anchor_date, CASE WHEN p >= m - m // 3 THEN 'train'
  WHEN p >= (m - m // 3) - (m - m // 3) // 3 THEN 'val' ELSE 'test' END AS split FROM ww
"""

RATE_LAST_VALUE_REGRESSION_SQL = _rate_windows_sql(28, 1, 14) + """
, sp AS (SELECT x[28] AS last, y[1] AS target, CASE WHEN p >= m - m // 5 THEN 'test'
  WHEN p >= (m - m // 5) - (m - m // 5) // 5 THEN 'val' ELSE 'train' END AS split FROM ww)
, fit AS (SELECT regr_slope(target, last) AS slope, regr_intercept(target, last) AS intercept FROM sp WHERE split = 'train')
SELECT split, count(*)::BIGINT AS windows, any_value(slope) AS slope, any_value(intercept) AS intercept,
       sqrt(avg((target - intercept - slope * last) ^ 2)) AS rmse
FROM sp, fit GROUP BY split
"""

WINDOW_SPLIT_SHAPES_SQL = _rate_windows_sql(28, 1, 14) + """
, sp AS (SELECT currency, x, y, CASE WHEN p >= m - m // 5 THEN 'test'
  WHEN p >= (m - m // 5) - (m - m // 5) // 5 THEN 'val' ELSE 'train' END AS split FROM ww)
SELECT split, count(*)::BIGINT AS windows, count(DISTINCT currency)::BIGINT AS series,
       max(len(x))::INT AS input_len, max(len(y))::INT AS target_len, 1 AS features
FROM sp GROUP BY split
"""

MULTIVARIATE_WINDOWS_SQL = CLEAN_RATES_CTE + """
, j AS (SELECT a.rate_date, [a.rate, b.rate] AS v FROM clean a JOIN clean b
        ON a.rate_date = b.rate_date AND a.currency = 'HKD' AND b.currency = 'HUF')
, w AS (SELECT rate_date AS anchor_date,
    list(v ORDER BY rate_date) OVER (ORDER BY rate_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS x,
    list(v ORDER BY rate_date) OVER (ORDER BY rate_date ROWS BETWEEN 4 FOLLOWING AND 4 FOLLOWING) AS y FROM j)
SELECT * FROM w WHERE len(x) = 7 AND len(y) = 1
"""
