"""Jobs over labelled tumour measurements and two-class models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.arrays import argmax_first
from furrow.operators.metrics import classification_counts, confusion_matrix, roc_auc
from furrow.operators.scoring import score_affine
from furrow.operators.splits import random_split
from furrow.plans.checkpoints import LATEST_CHECKPOINT_CTE
from furrow.session import run_dir
from furrow.sources import checkpoints as ck
from furrow.sources import tumours
from furrow.sources.tables import read_table

TUMOUR_RUN = 5101


def ingest_tumour_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean samples: label, one-hot label and 30 features per sample id."""
    return tumours.clean_samples(read_table(spark, data_dir, "tumour_samples"))


def tumour_drop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tumours.drop_counts(read_table(spark, data_dir, "tumour_samples"))


def tumour_random_split(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Exact-size repeatable random split: ceil(.33 n) test, ceil(.33 rest) val."""
    return random_split(ingest_tumour_samples(spark, data_dir), "sample_id", seed).select("sample_id", "split")


def stored_weights(spark: SparkSession, data_dir: str, run_id: int) -> dict:
    cp = ck.latest_checkpoint(read_table(spark, data_dir, "model_params")).where(F.col("run_id") == run_id)
    return ck.load_params(cp)


def softmax_scores(df: DataFrame, kernel: np.ndarray, bias: np.ndarray, keep: list[str]) -> DataFrame:
    """Logits, malignant probability (stable two-class softmax) and class."""
    s = score_affine(df, "features", kernel, bias, keep)
    l0, l1 = F.element_at("logits", 1), F.element_at("logits", 2)
    return s.withColumn("prob_m", F.lit(1.0) / (F.lit(1.0) + F.exp(l0 - l1))).withColumn(
        "pred", argmax_first(F.col("logits")))


def score_tumour_softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean samples scored by the stored two-class linear model."""
    p = stored_weights(spark, data_dir, TUMOUR_RUN)
    return softmax_scores(ingest_tumour_samples(spark, data_dir), p["dense/kernel"], p["dense/bias"],
                          ["sample_id", "label"])


def tumour_accuracy_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and malignant-class precision of the stored classifier."""
    return classification_counts(score_tumour_softmax(spark, data_dir), "label", "pred").select(
        "rows", "accuracy", "precision")


def tumour_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the stored classifier's malignant probability."""
    return roc_auc(score_tumour_softmax(spark, data_dir), "label", "prob_m")


def tumour_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-by-two counts of actual against predicted class, zeros included."""
    return confusion_matrix(score_tumour_softmax(spark, data_dir), "label", "pred", 2)


def minmax_fit(df: DataFrame, col: str, width: int, fit_filter) -> tuple[np.ndarray, np.ndarray]:
    """Per-position min and max of an array column over the fitting rows."""
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    rows = df.where(fit_filter)
    if rows.isEmpty():
        return np.zeros(width), np.zeros(width)
    found = rows.select(Summarizer.metrics("min", "max").summary(array_to_vector(F.col(col))).alias("s")).first()["s"]
    return found["min"].toArray(), found["max"].toArray()


def minmax_apply(col, lo: np.ndarray, hi: np.ndarray):
    """(v - lo) / (hi - lo) per position, 0 where hi equals lo."""
    span = np.where(hi > lo, hi - lo, 0.0)
    lo_a = F.array(*[F.lit(float(v)) for v in lo])
    span_a = F.array(*[F.lit(float(s)) for s in span])
    return F.zip_with(F.zip_with(col, lo_a, lambda v, l: v - l), span_a, lambda d, s: F.when(s > 0, d / s).otherwise(F.lit(0.0)))


def tumour_classifier_job(spark: SparkSession, data_dir: str, seed: int = 7, out_dir: str | None = None) -> DataFrame:
    """Train a two-class softmax model on min-max scaled measurements of the
    training split and report accuracy, precision, AUC and positives per split.

    MLlib's multinomial logistic regression fits it with distributed
    gradients (L-BFGS over ``treeAggregate``); the scaler is fitted on
    training rows only. The model is saved with its scaling below ``model``,
    and as a checkpoint, with per-split confusion matrices beside it."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    out_dir = out_dir or run_dir(spark, "tumour_classifier_job")
    clean = ingest_tumour_samples(spark, data_dir)
    split = random_split(clean, "sample_id", seed)
    lo, hi = minmax_fit(split, "features", tumours.N_FEATURES, F.col("split") == "train")
    scaled = split.withColumn("features", minmax_apply(F.col("features"), lo, hi)).persist()
    train = scaled.where(F.col("split") == "train").select(array_to_vector("features").alias("fv"), "label")
    lr = LogisticRegression(featuresCol="fv", labelCol="label", family="multinomial", maxIter=200,
                            regParam=1e-4, standardization=False)
    model = lr.fit(train)
    kernel = model.coefficientMatrix.toArray().T
    bias = model.interceptVector.toArray()
    params, steps = {"dense/kernel": kernel, "dense/bias": bias, "scale/lo": lo, "scale/hi": hi}, int(model.summary.totalIterations)
    ck.save_model(spark, f"{out_dir}/model", params, split.where("split = 'train'").select("sample_id", "label", "features"), 9101, "tumour_softmax", steps)
    ck.write_checkpoint(ck.params_frame(spark, params, 9101, "tumour_softmax", steps), f"{out_dir}/checkpoint")
    scored = softmax_scores(scaled, kernel, bias, ["sample_id", "label", "split"])
    scored.write.mode("overwrite").parquet(f"{out_dir}/scores")
    scored = spark.read.parquet(f"{out_dir}/scores")
    confusion_matrix(scored, "label", "pred", 2, by=["split"]).write.mode("overwrite").parquet(f"{out_dir}/confusion")
    counts = classification_counts(scored, "label", "pred", by=["split"]).select(
        "split", "rows", "accuracy", "precision")
    auc = roc_auc(scored, "label", "prob_m", by=["split"]).select("split", "auc", "positives")
    scaled.unpersist()
    return counts.join(auc, "split").select("split", "rows", "accuracy", "precision", "auc", "positives")


def diagnose(samples: DataFrame, params: dict) -> DataFrame:
    """(sample_id, missing, prob_m, predicted) for rows of ``unlabelled_samples``
    by a saved model with its scaling. Samples with a missing measurement get
    no probability."""
    whole = F.col("missing") == 0
    scaled = minmax_apply(F.transform("features", lambda v: F.coalesce(v, F.lit(0.0))), params["scale/lo"], params["scale/hi"])
    s = softmax_scores(samples.withColumn("features", scaled), params["dense/kernel"], params["dense/bias"], ["sample_id", "missing"])
    return s.select("sample_id", "missing", F.when(whole, F.col("prob_m")).alias("prob_m"),
                    F.when(whole, F.when(F.col("prob_m") > 0.5, "M").otherwise("B")).alias("predicted"))


def tumour_diagnose_unlabelled(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Diagnosis of the samples that have none, by the model saved at ``model``;
    without one, the classifier is fitted on the diagnosed samples first."""
    if model is None:
        out_dir = run_dir(spark, "tumour_diagnose_unlabelled")
        tumour_classifier_job(spark, data_dir, out_dir=out_dir)
        model = f"{out_dir}/model"
    return diagnose(tumours.unlabelled_samples(read_table(spark, data_dir, "tumour_samples")), ck.load_model(spark, model))


# Reference SQL (DuckDB) restating what the jobs above return.


CLEAN_SAMPLES_CTE = """
, n AS (SELECT sample_id, upper(trim(diagnosis)) AS d, [rv_1, rv_2, rv_3, rv_4, rv_5, rv_6, rv_7, rv_8, rv_9, rv_10, rv_11, rv_12, rv_13, rv_14, rv_15, rv_16, rv_17, rv_18, rv_19, rv_20, rv_21, rv_22, rv_23, rv_24, rv_25, rv_26, rv_27, rv_28, rv_29, rv_30]::DOUBLE[] AS f FROM tumour_samples
        WHERE sample_id IS NOT NULL AND upper(trim(diagnosis)) IN ('B', 'M') AND rv_1 IS NOT NULL AND rv_2 IS NOT NULL AND rv_3 IS NOT NULL AND rv_4 IS NOT NULL AND rv_5 IS NOT NULL AND rv_6 IS NOT NULL AND rv_7 IS NOT NULL AND rv_8 IS NOT NULL AND rv_9 IS NOT NULL AND rv_10 IS NOT NULL AND rv_11 IS NOT NULL AND rv_12 IS NOT NULL AND rv_13 IS NOT NULL AND rv_14 IS NOT NULL AND rv_15 IS NOT NULL AND rv_16 IS NOT NULL AND rv_17 IS NOT NULL AND rv_18 IS NOT NULL AND rv_19 IS NOT NULL AND rv_20 IS NOT NULL AND rv_21 IS NOT NULL AND rv_22 IS NOT NULL AND rv_23 IS NOT NULL AND rv_24 IS NOT NULL AND rv_25 IS NOT NULL AND rv_26 IS NOT NULL AND rv_27 IS NOT NULL AND rv_28 IS NOT NULL AND rv_29 IS NOT NULL AND rv_30 IS NOT NULL)
, u AS (SELECT DISTINCT sample_id, d, f FROM n)
, ok AS (SELECT sample_id FROM u GROUP BY sample_id HAVING count(*) = 1)
, clean AS (SELECT sample_id, CASE WHEN d = 'M' THEN 1 ELSE 0 END::INT AS label,
                   CASE WHEN d = 'M' THEN [0, 1] ELSE [1, 0] END AS onehot, f AS features FROM u JOIN ok USING (sample_id))
"""

CLEAN_SAMPLES_SQL = "WITH dummy AS (SELECT 1)" + CLEAN_SAMPLES_CTE + "SELECT * FROM clean"

RANDOM_SPLIT_SQL = "WITH dummy AS (SELECT 1)" + CLEAN_SAMPLES_CTE + """
, h AS (SELECT sample_id, (('0x' || substr(md5('7:split:' || sample_id), 1, 13))::BIGINT + 0.5) / 4503599627370496.0 AS u
        FROM clean)
, r AS (SELECT sample_id, row_number() OVER (ORDER BY u, sample_id) - 1 AS k, count(*) OVER () AS n FROM h)
SELECT sample_id, CASE WHEN k < ceil(0.33 * n) THEN 'test'
  WHEN k < ceil(0.33 * n) + ceil(0.33 * (n - ceil(0.33 * n))) THEN 'val' ELSE 'train' END AS split FROM r"""

TUMOUR_SCORES_CTE = LATEST_CHECKPOINT_CTE + CLEAN_SAMPLES_CTE + """
, k AS (SELECT max(CASE WHEN name = 'dense/kernel' THEN vals END) AS kk, max(CASE WHEN name = 'dense/bias' THEN vals END) AS bb
        FROM lc WHERE run_id = 5101)
, lg AS (SELECT sample_id, label, list_transform(range(2), lambda j: list_sum(list_transform(range(30),
           lambda i: features[i + 1] * kk[i * 2 + j + 1])) + bb[j + 1]) AS logits FROM clean, k)
, scored AS (SELECT sample_id, label, logits, 1 / (1 + exp(logits[1] - logits[2])) AS prob_m,
                    CASE WHEN logits[2] > logits[1] THEN 1 ELSE 0 END AS pred FROM lg)
"""

TUMOUR_SCORES_SQL = TUMOUR_SCORES_CTE + "SELECT * FROM scored"

ACCURACY_PRECISION_SQL = TUMOUR_SCORES_CTE + """
SELECT count(*)::BIGINT AS rows, avg(CASE WHEN pred = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       coalesce(sum(CASE WHEN pred = 1 AND label = 1 THEN 1 END) / nullif(sum(CASE WHEN pred = 1 THEN 1 END), 0), 0.0)
         AS precision FROM scored"""

SCORE_AUC_SQL = TUMOUR_SCORES_CTE + """
, pos AS (SELECT prob_m FROM scored WHERE label = 1), neg AS (SELECT prob_m FROM scored WHERE label = 0)
, c AS (SELECT (SELECT count(*) FROM pos) AS p, (SELECT count(*) FROM neg) AS q)
SELECT c.p::BIGINT AS positives, c.q::BIGINT AS negatives,
  CASE WHEN c.p > 0 AND c.q > 0 THEN (SELECT sum(CASE WHEN pos.prob_m > neg.prob_m THEN 1.0
       WHEN pos.prob_m = neg.prob_m THEN 0.5 ELSE 0.0 END) FROM pos, neg) / (c.p * c.q) END AS auc FROM c"""

TUMOUR_CONFUSION_SQL = TUMOUR_SCORES_CTE + """
, g AS (SELECT a::INT AS actual, b::INT AS predicted FROM range(2) r1(a), range(2) r2(b))
SELECT g.actual, g.predicted, count(s.sample_id)::BIGINT AS count
FROM g LEFT JOIN scored s ON s.label = g.actual AND s.pred = g.predicted GROUP BY g.actual, g.predicted"""
