"""Jobs over handwritten digit images and ten-class models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.arrays import argmax_first
from furrow.operators.metrics import confusion_matrix, softmax_cross_entropy
from furrow.operators.scoring import score_affine
from furrow.operators.splits import epoch_batches
from furrow.plans.checkpoints import LATEST_CHECKPOINT_CTE
from furrow.plans.tumours import minmax_apply, minmax_fit, stored_weights
from furrow.session import run_dir, written, written_at
from furrow.sources import checkpoints as ck
from furrow.sources import digits
from furrow.sources.tables import read_table

DIGIT_RUN = 5104


def raw_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "digit_images")


def ingest_digit_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid images decoded to 784 floats in [0, 1]."""
    return digits.decode_images(raw_images(spark, data_dir))


def load_images(raw: DataFrame, table: str) -> DataFrame:
    """Write decoded images to ``images`` and invalid ones, with the check they
    failed, to ``quarantine`` below ``table``; returns the decoded ones."""
    written_at(digits.quarantine_images(raw), f"{table}/quarantine")
    return written_at(digits.decode_images(raw), f"{table}/images")


def digit_minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pixel position scaled with min and max of the training subset."""
    d = ingest_digit_images(spark, data_dir).withColumn("features", F.col("features").cast("array<double>"))
    lo, hi = minmax_fit(d, "features", digits.WIDTH, F.col("subset") == "train")
    return d.select("image_id", "subset", minmax_apply(F.col("features"), lo, hi).alias("scaled"))


def digit_epoch_batches(spark: SparkSession, data_dir: str, size: int = 100, epochs: int = 5, seed: int = 7) -> DataFrame:
    """Each epoch reshuffles the training images and cuts batches of ``size``."""
    train = ingest_digit_images(spark, data_dir).where(F.col("subset") == "train").select("image_id")
    return epoch_batches(train, "image_id", size, epochs, seed)


def digit_scores(df: DataFrame, kernel, bias) -> DataFrame:
    s = score_affine(df.withColumn("features", F.col("features").cast("array<double>")), "features", kernel, bias,
                     ["image_id", "subset", "label"])
    return s.withColumn("pred", argmax_first(F.col("logits")))


def score_digits_softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded images scored by the stored ten-class linear model."""
    p = stored_weights(spark, data_dir, DIGIT_RUN)
    return digit_scores(ingest_digit_images(spark, data_dir), p["dense/kernel"], p["dense/bias"])


def digit_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean softmax cross-entropy of the stored model per subset."""
    s = score_digits_softmax(spark, data_dir)
    return s.groupBy("subset").agg(F.count(F.lit(1)).alias("images"),
                                   F.avg(softmax_cross_entropy(F.col("logits"), F.col("label"))).alias("mean_loss"))


def digit_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-by-ten confusion matrix of the stored model on the test subset."""
    s = score_digits_softmax(spark, data_dir).where(F.col("subset") == "test")
    return confusion_matrix(s, "label", "pred", digits.N_CLASSES)


def fit_softmax(images: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """Kernel, bias and number of iterations of a multinomial logistic
    regression of ``label`` on ``features``. Digits that no image has get
    hardly any probability; without images all digits are equally likely."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    if images.isEmpty():
        return np.zeros((digits.WIDTH, digits.N_CLASSES)), np.zeros(digits.N_CLASSES), 0
    train = images.select(array_to_vector(F.col("features").cast("array<double>")).alias("fv"), "label")
    lr = LogisticRegression(featuresCol="fv", labelCol="label", family="multinomial", maxIter=100,
                            regParam=1e-3, standardization=False)
    model = lr.fit(train)
    kernel = model.coefficientMatrix.toArray().T
    # With a single digit MLlib gives it an infinite bias.
    bias = np.nan_to_num(model.interceptVector.toArray(), posinf=1e9, neginf=-1e9)
    pad = digits.N_CLASSES - kernel.shape[1]
    return np.pad(kernel, ((0, 0), (0, pad))), np.pad(bias, (0, pad), constant_values=-1e9), int(model.summary.totalIterations)


def digit_softmax_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit multinomial logistic regression on the training subset (MLlib,
    distributed L-BFGS) and report images, accuracy and mean cross-entropy
    per subset; writes the quarantine, checkpoint and test confusion matrix."""
    out_dir = out_dir or run_dir(spark, "digit_softmax_job")
    d = load_images(raw_images(spark, data_dir), out_dir)
    kernel, bias, iterations = fit_softmax(d.where(F.col("subset") == "train"))
    ck.write_checkpoint(ck.params_frame(spark, {"dense/kernel": kernel, "dense/bias": bias}, 9104,
                                        "digits_softmax", iterations), f"{out_dir}/checkpoint")
    s = digit_scores(d, kernel, bias)
    s.write.mode("overwrite").parquet(f"{out_dir}/scores")
    s = spark.read.parquet(f"{out_dir}/scores")
    confusion_matrix(s.where(F.col("subset") == "test"), "label", "pred", digits.N_CLASSES).write.mode(
        "overwrite").parquet(f"{out_dir}/test_confusion")
    return s.groupBy("subset").agg(
        F.count(F.lit(1)).alias("images"),
        F.avg((F.col("pred") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(softmax_cross_entropy(F.col("logits"), F.col("label"))).alias("mean_loss"),
    )


def label_suspects(images: DataFrame, folds: int = 5) -> DataFrame:
    """Each image judged by a model fitted on the other folds only. A hash of
    the pixels sets the fold, so copies of an image share it and never vouch
    for each other's labels; labels play no part in it."""
    fold = F.pmod(F.xxhash64("features"), F.lit(folds)).cast("int")
    images = written(images.select("image_id", "label", "features", fold.alias("fold")), "label_suspects")
    fits = [fit_softmax(images.where(F.col("fold") != k)) for k in range(folds)]
    # One pass scores all models side by side; each image takes its own fold's.
    every = score_affine(images.withColumn("features", F.col("features").cast("array<double>")), "features",
                         np.hstack([f[0] for f in fits]), np.concatenate([f[1] for f in fits]), ["image_id", "label", "fold"])
    own = every.withColumn("logits", F.slice("logits", F.col("fold") * digits.N_CLASSES + 1, digits.N_CLASSES))
    return own.withColumn("predicted", argmax_first(F.col("logits"))).select(
        "image_id", "fold", "label", "predicted", F.exp(-softmax_cross_entropy(F.col("logits"), F.col("label"))).alias("prob_label"),
        (F.col("predicted") != F.col("label")).alias("suspect"))


def digit_label_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images that probably carry a wrong label."""
    return label_suspects(ingest_digit_images(spark, data_dir))


# Reference SQL (DuckDB) restating what the jobs above return.

DECODED_IMAGES_CTE = """
, img AS (SELECT image_id, subset, label::INT AS label, hex(pixels) AS hx FROM digit_images
          WHERE octet_length(pixels) = 784 AND label BETWEEN 0 AND 9)
, dec AS (SELECT image_id, subset, label,
            list_transform(range(784), lambda i: (('0x' || substr(hx, 2 * i + 1, 2))::INT)::FLOAT / 255::FLOAT) AS features
          FROM img)
"""

DECODED_IMAGES_SQL = "WITH dummy AS (SELECT 1)" + DECODED_IMAGES_CTE + "SELECT * FROM dec"

MINMAX_SCALED_SQL = "WITH dummy AS (SELECT 1)" + DECODED_IMAGES_CTE + """
, e AS (SELECT i, features[i + 1]::DOUBLE AS v FROM dec, range(784) r(i) WHERE subset = 'train')
, s AS (SELECT list(lo ORDER BY i) AS lo, list(hi ORDER BY i) AS hi FROM (SELECT i, min(v) AS lo, max(v) AS hi FROM e GROUP BY i))
SELECT image_id, subset, list_transform(range(784), lambda i: CASE WHEN hi[i + 1] > lo[i + 1]
         THEN (features[i + 1]::DOUBLE - lo[i + 1]) / (hi[i + 1] - lo[i + 1]) ELSE 0.0 END) AS scaled
FROM dec, s"""

EPOCH_BATCHES_SQL = "WITH dummy AS (SELECT 1)" + DECODED_IMAGES_CTE + """
, e AS (SELECT epoch::INT AS epoch, image_id,
          (('0x' || substr(md5('7:epoch:' || epoch || ':' || image_id), 1, 13))::BIGINT + 0.5) / 4503599627370496.0 AS u
        FROM dec, range(5) r(epoch) WHERE subset = 'train')
SELECT epoch, image_id, ((row_number() OVER (PARTITION BY epoch ORDER BY u, image_id) - 1) // 100)::INT AS batch FROM e"""

DIGIT_SCORES_CTE = LATEST_CHECKPOINT_CTE + DECODED_IMAGES_CTE + """
, k AS (SELECT max(CASE WHEN name = 'dense/kernel' THEN vals END) AS kk, max(CASE WHEN name = 'dense/bias' THEN vals END) AS bb
        FROM lc WHERE run_id = 5104)
, lg AS (SELECT image_id, subset, label, list_transform(range(10), lambda j: list_sum(list_transform(range(784),
           lambda i: features[i + 1]::DOUBLE * kk[i * 10 + j + 1])) + bb[j + 1]) AS logits FROM dec, k)
, scored AS (SELECT image_id, subset, label, logits, (list_position(logits, list_max(logits)) - 1)::INT AS pred FROM lg)
"""

DIGIT_SCORES_SQL = DIGIT_SCORES_CTE + "SELECT * FROM scored"

DIGIT_CROSS_ENTROPY_SQL = DIGIT_SCORES_CTE + """
SELECT subset, count(*)::BIGINT AS images, avg(list_max(logits) + ln(list_sum(list_transform(logits,
         lambda v: exp(v - list_max(logits))))) - logits[label + 1]) AS mean_loss FROM scored GROUP BY subset"""

DIGIT_CONFUSION_SQL = DIGIT_SCORES_CTE + """
, g AS (SELECT a::INT AS actual, b::INT AS predicted FROM range(10) r1(a), range(10) r2(b))
SELECT g.actual, g.predicted, count(s.image_id)::BIGINT AS count
FROM g LEFT JOIN (SELECT * FROM scored WHERE subset = 'test') s ON s.label = g.actual AND s.pred = g.predicted
GROUP BY g.actual, g.predicted"""
