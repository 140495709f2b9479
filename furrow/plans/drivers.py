"""What drives the energy use of houses: one linear model of weather, rooms and
buildings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.joins import join_hot
from furrow.operators.regression import least_squares, predicted, scatter
from furrow.operators.windows import M, POS, day_bucket, sliding_windows
from furrow.session import run_dir, written_at
from furrow.sources import meters
from furrow.sources.classes import add_classes
from furrow.sources.tables import read_table

AHEAD = 14
PLAIN = ["appliances_wh", "lights_wh"]
ROOMS = [f"{name}_{i}" for name in ("room_temp_c", "room_rh_pct") for i in range(1, meters.ROOMS + 1)]
WEATHER = ["t_out", "pressure_mm_hg", "rh_out", "windspeed"]
FEATURES = PLAIN + ROOMS + WEATHER


def _numbers(w: str) -> Column:
    """All features of a reading in one array."""
    rooms = [F.get(F.col(f"{w}.{name}"), F.lit(i)) for name in ("room_temp_c", "room_rh_pct") for i in range(meters.ROOMS)]
    return F.array(*[F.col(f"{w}.{c}").cast("double") for c in PLAIN], *rooms, *[F.col(f"{w}.outdoor.{c}") for c in WEATHER])


def driver_windows(readings: DataFrame, ahead: int = AHEAD) -> DataFrame:
    """(house_id, ts, x, target_ts, y, split) for every current reading with all
    its numbers and the house's energy ``ahead`` readings later. The last fifth of
    a house is test; windows whose target is not before it train."""
    whole = F.struct("received_at", "reading_id", *PLAIN, "room_temp_c", "room_rh_pct", "outdoor")
    current = readings.groupBy("house_id", "ts").agg(F.max(whole).alias("w")).select("house_id", "ts", _numbers("w").alias("x"))
    finite = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    w = sliding_windows(current.where(finite), ["house_id"], "ts", ["x"], 1, 1, ahead, bucket=day_bucket("ts"))
    test = F.col(M) - F.floor(F.col(M) / 5)
    # Windows are as many rows apart as their readings, so positions tell which target comes before the test part.
    split = F.when(F.col(POS) >= test, "test").when((test == F.col(M)) | (F.col(POS) + ahead < test), "train")
    first, last = F.element_at("x_rows", 1), F.element_at("y_rows", 1)
    return w.select("house_id", first["ts"].alias("ts"), first["x"].alias("x"), last["ts"].alias("target_ts"), F.element_at(last["x"], 1).alias("y"), split.alias("split")).where("split is not null")


def fit_drivers(readings: DataFrame, houses: DataFrame, table: str) -> DataFrame:
    """Fit the model and return a row for each feature with its weight and the
    model's error on the test windows. Below ``table`` are written ``classes``,
    whose numbers never change, ``model`` and the test ``forecasts``."""
    spark = readings.sparkSession
    named = houses.select("house_id", *(F.concat(F.lit(f"{c}="), c).alias(c) for c in ("region", "building")))
    classes = add_classes(named.select(F.explode(F.array("region", "building")).alias("name")), f"{table}/classes")
    names = FEATURES + list(classes)
    flags = F.array(*[((F.col("region") == c) | (F.col("building") == c)).cast("double") for c in classes]) if classes else F.array().cast("array<double>")
    one_each = named.groupBy("house_id").agg(F.min("region").alias("region"), F.min("building").alias("building"))
    one_each = one_each.select("house_id", F.transform(flags, lambda v: F.coalesce(v, F.lit(0.0))).alias("flags"))
    windows = join_hot(driver_windows(readings), one_each, "house_id", "inner", F.xxhash64("ts"))
    windows = written_at(windows.select("house_id", "ts", "target_ts", "split", "y", F.concat("x", "flags").alias("x")), f"{table}/windows")

    s = scatter(windows.where("split = 'train'"), F.concat("x", F.array("y")), len(names) + 1)
    schema = "feature string, weight double"
    weights, intercept = least_squares(s)
    model = spark.createDataFrame([*zip(names, map(float, weights)), ("intercept", intercept)] if s.n else [], schema)
    model = written_at(model, f"{table}/model")
    tests = windows.where("split = 'test'").select("house_id", "ts", "target_ts", predicted(F.col("x"), weights, intercept).alias("forecast"), F.col("y").alias("actual"))
    tests = written_at(tests, f"{table}/forecasts")
    error = F.col("forecast") - F.col("actual")
    report = tests.agg(F.count("*").alias("test_windows"), F.sqrt(F.avg(error * error)).alias("test_rmse"),
                       (1 - F.try_divide(F.avg(error * error), F.var_pop("actual"))).alias("test_r2"))
    totals = {"train_windows": s.n, **report.first().asDict()}
    return model.select("feature", "weight", *(F.lit(v).cast("long" if k.endswith("windows") else "double").alias(k) for k, v in totals.items()))


def energy_driver_forecast(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """How much weather, rooms and building count for a house's energy use
    fourteen readings later."""
    return fit_drivers(read_table(spark, data_dir, "meter_readings"), read_table(spark, data_dir, "houses"), table or run_dir(spark, "energy-drivers"))
