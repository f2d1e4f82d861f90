"""Training corpus from raw documents: keep good ones once, without benchmark passages and secrets, as tokens.

``STAGES`` are applied in order, each to the rows that the one before it kept. ``run`` writes every
stage's result to the cluster's shared folder and reads it again, so that a lost executor costs the
current stage at most.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.llm.bpe import decode_ids, encode_texts
from cellcast.llm.cotraining import fit_quality, score_quality
from cellcast.llm.decontaminate import benchmark_matches
from cellcast.llm.jaccard import text_links
from cellcast.llm.secrets import redact_secrets, scan_secrets
from cellcast.session import scratch_path


#: The columns that the stages read; others are carried along.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def carrying_others(stage: Stage) -> Stage:
    """Gives all columns but ``COLUMNS`` other names during a stage, so that none clashes with one that it makes.

    A column that the stage returns under the same name takes the place of the one carried along.
    """

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        others = {f"other_{n}": c for n, c in enumerate(docs.columns) if c not in COLUMNS}
        result = stage(spark, docs.withColumnsRenamed({c: other for other, c in others.items()}), folder)
        made = {c.lower() for c in result.columns}
        return result.drop(*(other for other, c in others.items() if c.lower() in made)).withColumnsRenamed(others)

    return run


@carrying_others
def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model accepts. Null texts, languages and sources count as empty."""
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, model).where("kept").select(*docs.columns)


@carrying_others
def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Repeated rows and copies without an id go too. Different texts that share an id are told apart.
    """
    rows = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    classes = text_links(rows, id_col="row").groupBy("row").agg(F.min("class_id").alias("class"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    first = rows.select("row", "doc_id").join(classes, "row").groupBy("class").agg(F.min(order).alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").dropDuplicates(["row"]).select(*docs.columns)


@carrying_others
def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark.

    Each row is judged by its own text, also where ids are missing or shared; null texts stay.
    """
    rows = docs.withColumn("row", F.xxhash64("text"))
    leaks = benchmark_matches(rows, spark.read.parquet(f"{folder}/benchmark.parquet"), id_col="row")
    return rows.join(leaks.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select(*docs.columns)


@carrying_others
def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret. Null texts stay null."""
    return redact_secrets(scan_secrets(docs)).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


@carrying_others
def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents as token ids, with the text that the ids stand for. Null texts become empty."""
    return decode_ids(encode_texts(docs).drop("text"), text_col="text").withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_distinct),
    ("benchmark decontamination", drop_leaks),
    ("secret scan", mask_secrets),
    ("BPE encoding and decoding", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of ``folder`` and returns the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = scratch_path(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{n}")
        docs = spark.read.parquet(f"{out}/{n}")
    return docs
