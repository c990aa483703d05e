"""From raw documents to training input: five stages, each written before the next one starts.

Documents of poor quality go; passages that earlier documents already hold are
cut; one document stays of every group of near copies; sources are mixed to
their target weights; and what is left is encoded as tokenizer pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.llm import cotraining, jaccard_join, line_runs, merge_dropout, mixing
from parcelwise.llm.queries import piece_model
from parcelwise.session import saved


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the co-trained classifier does not reject.

    Null and empty texts are judged like others, by what is known about the page; repeated rows stay or go together.
    """
    model = cotraining.train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    scored = cotraining.score_documents(docs, model)
    return scored.where(F.col("_quality.score") >= cotraining.MIN_SCORE).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages that an earlier document has; those left without a line go.

    Texts that were null or empty before stay as they are.  Rows equal in id and text count as one document.
    """
    cut = line_runs.remove_repeated_runs(docs)
    return (cut.where((F.col("_removed") == 0) | F.col("text").rlike(mixing.WORD))
            .withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"])).select(*docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near copies, repeated rows included; those without a word all stay."""
    return jaccard_join.drop_near_copies(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents in training order, repeated or left out as the source targets ask.

    Null and empty texts take no room in the mix and are planned like the documents around them.
    """
    return mixing.mix_documents(docs, copy="copy")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents as tokenizer pieces, each copy cut in its own way; null and empty texts have none."""
    return merge_dropout.encode_documents(docs, piece_model(), key=["doc_id", "copy"]).drop("copy")


STAGES = [
    ("quality", keep_good_quality),
    ("passages", cut_repeated_passages),
    ("near copies", keep_one_of_near_copies),
    ("mix", mix_to_weights),
    ("encode", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table in folder ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
