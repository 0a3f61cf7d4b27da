"""The corpus operations applied to whole tables: ``query(spark, folder) -> DataFrame``."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodline.llm import (
    decontamination, fingerprints, language, near_duplicates, nearest_vectors, packing, page_text, pseudonyms, quality,
    secret_scan, url_rules)
from floodline.llm.tables import corpus_table, written

PSEUDONYM_KEY = "spark.floodline.pseudonymKey"


def _share(id_col: str, parts: int) -> Column:
    """A fixed number from 0 to ``parts`` - 1 per document, for holding documents out of training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def pseudonym_key(spark: SparkSession) -> str:
    """The key of the session's setting, or a new one for this run."""
    return spark.conf.get(PSEUDONYM_KEY, None) or secrets.token_hex(32)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens, with a checksum of its ids."""
    pieces = packing.tokenize(corpus_table(spark, folder, "documents"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, one row per document and item."""
    return decontamination.benchmark_passages(corpus_table(spark, folder, "documents"),
                                              corpus_table(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document at a similarity of 85 %, and which one to keep."""
    groups = near_duplicates.near_duplicates(corpus_table(spark, folder, "documents"), percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with pseudonyms for personal numbers, dates and addresses."""
    return pseudonyms.pseudonymize(corpus_table(spark, folder, "documents"), pseudonym_key(spark))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is held out of training."""
    docs = corpus_table(spark, folder, "documents").withColumn("held_out", _share("doc_id", 5) == 0)
    model = language.learn_languages(docs.where("not held_out"))
    return language.identify_languages(docs, model, keep=("doc_id", "held_out"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, and how like it is to an edited copy and to the next document."""
    copies = fingerprints.edited_copies(corpus_table(spark, folder, "documents"))
    both = F.array(F.struct(F.lit("own").alias("side"), "text"), F.struct(F.lit("edited").alias("side"), F.col("edited").alias("text")))
    keys = ["id", "place", "next_id", "n_chars", "edited_sha256"]
    sides = copies.select("id", "place", "next_id", F.length("text").cast("long").alias("n_chars"),
                          F.sha2("edited", 256).alias("edited_sha256"), F.inline(both))
    prints = fingerprints.fingerprints(sides, [*keys, "side"]).groupBy(*keys).agg(*[
        F.max(F.when(F.col("side") == side, F.col("fingerprint"))).alias(name)
        for side, name in (("own", "fingerprint"), ("edited", "edited_fingerprint"))])
    prints = written(prints, "fingerprints")
    following = prints.where("place = 1").select(F.col("id").alias("next_id"),
                                                 F.col("fingerprint").alias("next_fingerprint"))
    found = prints.join(following, "next_id", "left")
    near = {f"near_{name}": fingerprints.likeness(F.col("fingerprint"), F.col(f"{name}_fingerprint"))
            for name in ("edited", "next")}
    shown = {c: fingerprints.as_text(F.col(c)) for c in ("fingerprint", "edited_fingerprint")}
    return found.withColumns(near).withColumns(shown).select(
        F.col("id").alias("doc_id"), "n_chars", "edited_sha256", *shown, *near)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: how many stand openly by kind, and the spans of all."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    found = secret_scan.find_secrets(corpus_table(spark, folder, "documents"))
    plain = F.filter("spans", lambda s: s["depth"] == 0)
    counts = [F.size(F.filter(plain, lambda s: s["kind"] == F.lit(k))).cast("long").alias(f"n_{k}")
              for k in secret_scan.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


#: Rules of the site list: host, path, verdict.
SITE_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block")]


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's address with the rule that fits it and the verdict."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(corpus_table(spark, folder, "pages"), rules)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = page_text.extract_text(corpus_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; a quarter of them is held out of training."""
    docs = corpus_table(spark, folder, "documents").withColumn("held_out", _share("doc_id", 4) == 2)
    network = quality.learn_quality(docs.where("not held_out"), corpus_table(spark, folder, "labels"))
    scores = quality.score_quality(docs, network, keep=("doc_id", "held_out"))
    return scores.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def vectors_nearest_to_some(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = corpus_table(spark, folder, "embeddings")
    return nearest_vectors.nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors, k=20)
