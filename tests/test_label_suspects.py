"""Wrong labels found by models that never saw them."""

from pyspark.sql import functions as F

from furrow.plans import digits


def test_changed_labels_are_suspects(spark, large_dir):
    images = digits.ingest_digit_images(spark, large_dir)
    copies = images.where("image_id % 50 = 0").withColumn("image_id", -F.col("image_id") - 1)
    # Every 50th label is made wrong on purpose.
    wrong = F.pmod(F.xxhash64("image_id"), F.lit(50)) == 0
    spoilt = images.union(copies).withColumn("label", F.when(wrong, (F.col("label") + 1 + F.pmod("image_id", F.lit(9))) % 10).otherwise(F.col("label")).cast("int"))
    found = digits.label_suspects(spoilt).withColumn("wrong", wrong).cache()
    n = {r.wrong: (r.n, r.share) for r in found.groupBy("wrong").agg(F.count("*").alias("n"), F.avg(F.col("suspect").cast("int")).alias("share")).collect()}
    assert n[True][0] + n[False][0] == images.count() + copies.count()
    assert n[True][1] >= 0.9 and n[False][1] <= 0.1
    assert found.where("prob_label < 0 or prob_label > 1 or prob_label is null").count() == 0
    twins = found.where("image_id < 0").select((-F.col("image_id") - 1).alias("image_id"), F.col("fold").alias("other"), F.col("predicted").alias("same"))
    assert found.join(twins, "image_id").where("fold != other or predicted != same").count() == 0


def test_few_images(spark, small_dir):
    images = digits.ingest_digit_images(spark, small_dir)
    for few in (images.limit(0), images.limit(1), images.where("label = 3").limit(4)):
        rows = digits.label_suspects(few).collect()
        assert len(rows) == few.count() and all(0 <= r.prob_label <= 1 for r in rows)
