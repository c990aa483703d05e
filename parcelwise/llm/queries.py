"""Jobs over a folder of corpus tables, each a function of (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.llm import (
    byte_bpe,
    cotraining,
    divergence,
    host_rules,
    jaccard_join,
    language_id,
    line_runs,
    merge_dropout,
    mixing,
    page_templates,
    secret_scan,
    vector_search,
    whitening,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def piece_model() -> str:
    """The vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def byte_ranks() -> str:
    """The rank file of the byte-level vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the training mix holds, and when they are due.

    The words are counted in the mix itself, text by text in training order.
    """
    docs = _table(spark, root, "documents").select("doc_id", "text", "source")
    mix = mixing.mix_documents(docs, copy="copy", plan="plan").where("plan.size > 0")
    # Only one row of a source has its words at a given time, so rows that share an id stay apart.
    taken = mix.groupBy("doc_id", "source", "plan").agg(
        F.sum(mixing.word_count(F.col("text"))).alias("taken"),
        F.sort_array(F.collect_list(F.col("plan.due")[F.col("copy")])).alias("due"))
    columns = ["doc_id", "plan.size", "plan.source_size", "plan.target", "taken", "due"]
    # Documents that are left out of the mix, or have no words to bring.
    others = (mixing.schedule_documents(docs, columns=["doc_id"]).withColumnRenamed("_mix", "plan")
              .where("plan.size = 0 OR plan.copies = 0")
              .select(*columns[:4], F.lit(0).cast("long").alias("taken"), "plan.due"))
    return taken.select(*columns).unionByName(others)


def dedupe_line_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and how many lines went."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return line_runs.remove_repeated_runs(docs).withColumnRenamed("_removed", "n_removed_lines")


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts by kind, a digest of pattern matches, and all spans."""
    found = secret_scan.find_secrets(_table(spark, root, "documents"))
    patterns = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select("doc_id", *[secret_scan.count_of(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
                        F.sha2(secret_scan.span_text(patterns).cast("binary"), 256).alias("base_sha256"),
                        secret_scan.span_text(F.col("spans")).alias("spans"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, root, "documents")
    pieces = language_id.piece_numbers(piece_model())
    models = language_id.train(docs.where(~language_id.held_out(F.col("doc_id"))), pieces)
    return language_id.identify(docs.select("doc_id", language_id.held_out(F.col("doc_id")).alias("held_out"),
                                            "text"), models, pieces)


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts of every document, and whether it and its source are fit to keep."""
    return host_rules.judge_documents(_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return vector_search.nearest_vectors(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def encode_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Every document as tokenizer pieces under merge-dropout, checked to decode to its text."""
    return merge_dropout.encode_documents(_table(spark, root, "documents").select("doc_id", "text"), piece_model())


def classify_quality(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is of good quality, and whether to keep it."""
    docs = _table(spark, root, "documents")
    model = cotraining.train(docs, _table(spark, root, "labels"))
    scored = cotraining.score_documents(docs, model)
    return scored.select("doc_id", "_quality.by_text", "_quality.by_page", "_quality.score",
                         (F.col("_quality.score") >= cotraining.MIN_SCORE).alias("kept"))


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return page_templates.extract_pages(_table(spark, root, "pages"))


def join_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies of every document, and how many others it is linked to."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return jaccard_join.join_near_copies(docs).select("doc_id", "_near.class_id", "_near.n_links")


def audit_sources(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return divergence.audit_sources(_table(spark, root, "documents"))


def encode_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's byte-level tokens and of what they decode to."""
    encode, decode = byte_bpe.tokenizer(spark, byte_ranks())
    return (_table(spark, root, "documents").select("doc_id", encode("text").alias("ids"))
            .select("doc_id", "ids", decode("ids").alias("decoded"))
            .select("doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def whiten_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector along the four directions in which vectors vary most, scaled to unit variance."""
    vectors = _table(spark, root, "embeddings")
    model = whitening.fit(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    return (vectors.select("vec_id", model.transform(F.col("embedding")).alias("white"))
            .where(F.col("white").isNotNull())
            .select("vec_id", "white.deviation", F.posexplode("white.whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", F.element_at(F.lit(list(model.explained)), F.col("place") + 1).alias("explained"),
                    F.lit(model.identity_error).cast("double").alias("identity_error")))
