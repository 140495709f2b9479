"""Joins of operators whose both sides grow with the data."""

from pyspark.sql import functions as F

from furrow.llm import collocations, links, paragraph_dedup
from furrow.llm.marks import rows_among

COPIES = "_salt_of_join"


def test_blocks_of_groups_without_copied_rows(spark, capsys):
    members = spark.createDataFrame([(i, i % 3, 900_000) for i in range(9)], "item long, root long, n long")
    got = links.with_blocks(members)
    got.explain()
    assert COPIES not in capsys.readouterr().out
    assert {(r.item, r.root, r.blocks) for r in got.collect()} == {(i, i % 3, 3) for i in range(9)}


def test_paragraphs_without_copied_rows(spark, capsys):
    line = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, line), (2, line), (3, "other")], "doc_id long, text string")
    got = paragraph_dedup.similar_paragraphs(docs, 80, 50, 0.99)
    got.explain()
    assert COPIES not in capsys.readouterr().out
    assert [(r.doc_id, r.at, r.kept_doc_id) for r in got.collect()] == [(2, 0, 1)]


def test_phrases_without_copied_rows(spark, capsys):
    got = collocations.collocations(spark.createDataFrame([("en", "new york")] * 4, "lang string, text string"), least=3)
    got.explain()
    assert COPIES not in capsys.readouterr().out
    assert [(r.phrase, r.a, r.l, r.r, r.n) for r in got.collect()] == [("new york", 4, 4, 4, 8)]


def test_rows_among_keeps_all_wanted_and_few_others(spark):
    df = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("doc_id"), F.lit("x").alias("text"))
    got = {r.doc_id for r in rows_among(df, "doc_id", df.where("doc_id % 100 = 0")).collect()}
    assert set(range(100, 20_000, 100)) <= got and len(got) < 250


def test_few_links_are_merged_by_few_tasks(spark):
    chain = spark.range(300).selectExpr("id as a", "id + 1 as b")
    found = links.components(chain)
    assert found.count() == 300 and found.where("root != 0").count() == 0
    assert len(found.inputFiles()) == 1
