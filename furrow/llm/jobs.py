"""The operators applied to the tables of a data folder.

Each function takes (spark, data_dir), reads whole tables and returns the
full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import collocations, divergence, language_id, license_scan, mixing, paragraph_dedup, pieces, secret_scan, similarity_join, site_template, sliced_index, token_alignment
from furrow.sources.tables import read_table

#: Two thirds of the tokens come from curated sources and a third from the crawl; half of each is English.
MIXTURE = {"domain": {"crawl": 1.0, "curated": 2.0}, "lang": {"en": 3.0, "*": 1.0}}
CRAWL_SOURCE = "src0"


def piece_model() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def tokenizer_pair() -> token_alignment.Pair:
    """A byte-level and a SentencePiece vocabulary in the same folder."""
    return token_alignment.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), piece_model())


def identify_documents(docs: DataFrame) -> DataFrame:
    """Documents declare a language and have a source in place of a host."""
    return language_id.identify(docs, F.col("lang"), F.col("source"), F.lit(None).cast("string"))


def mix_documents(docs: DataFrame) -> DataFrame:
    domain = F.when(F.col("source") == CRAWL_SOURCE, "crawl").otherwise("curated")
    return mixing.mix(docs, {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}, MIXTURE)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, and whether it has one at all."""
    return identify_documents(read_table(spark, data_dir, "documents"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page, from its text, its markup's declaration,
    the suffix of its address and the other pages of its host."""
    pages = read_table(spark, data_dir, "pages")
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>|&#?\w+;", " ")
    declared = F.nullif(F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]+)", 1), F.lit(""))
    host = F.nullif(site_template.host_of(F.col("url")), F.lit(""))
    return language_id.identify(pages.withColumn("text", text), declared, host, F.substring_index(host, ".", -1), key="page_id")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.scan(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether to keep it."""
    return divergence.judge(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return site_template.main_text(read_table(spark, data_dir, "pages"))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that a mixture by domain, language and source takes, and how
    often."""
    return mix_documents(read_table(spark, data_dir, "documents")).select("doc_id", "leaf.*", "n_tokens", "copies")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with passages that earlier documents have, and where."""
    return paragraph_dedup.repeated_passages(read_table(spark, data_dir, "documents")).select("doc_id", "passages", F.length("rest").cast("long").alias("n_chars_left"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles are at least 80 %
    similar, directly or through others."""
    return similarity_join.similar_documents(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth."""
    return sliced_index.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them."""
    return pieces.encode_texts(read_table(spark, data_dir, "documents"), piece_model())


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language in the documents."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens match in every document."""
    return token_alignment.align(read_table(spark, data_dir, "documents"), tokenizer_pair())


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts, a digest of what patterns found, and
    all spans as ``kind:start:end``."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    named = F.filter("spans", lambda s: s["kind"] != "model")
    counts = [count(k) for k in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(joined(named), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
