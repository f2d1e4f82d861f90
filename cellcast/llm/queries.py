"""The operators applied to whole tables: each function takes the session and the folder of the tables."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.llm.bpe import decode_ids, default_tokenizer, encode_texts
from cellcast.llm.chat import format_chats, learnt_texts, parse
from cellcast.llm.cotraining import fit_quality, score_quality
from cellcast.llm.decontaminate import benchmark_matches
from cellcast.llm.html_text import extract_text
from cellcast.llm.jaccard import text_links
from cellcast.llm.lattice import embedding_links
from cellcast.llm.licenses import find_licenses
from cellcast.llm.phrases import collocations
from cellcast.llm.secrets import scan_secrets
from cellcast.llm.urls import judge_urls, rule_table

#: Host, path and verdict of the rules for fetched pages.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding, at a cosine of 0.95 or more."""
    return embedding_links(_read(spark, folder, "embeddings"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in documents, with their edit distance."""
    return benchmark_matches(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    return find_licenses(_read(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document.

    ``base_sha256`` is the digest of the spans of known forms as ``kind:start:end``, comma-joined; ``spans``
    lists those and the random strings.
    """
    found = scan_secrets(_read(spark, folder, "documents").select("doc_id", "text")).drop("text")
    known = F.filter("spans", lambda s: s["kind"] != "random")

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select(
        "doc_id",
        *map(number, ("assign", "access", "hex")),
        F.sha2(joined(known), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def page_verdicts(pages: DataFrame, blocked: DataFrame) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL, by ``URL_RULES`` and a list of blocked URLs."""
    return judge_urls(pages.select("page_id", "url"), rule_table(pages.sparkSession, URL_RULES), blocked).drop("url")


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Links and class of every document, at a Jaccard similarity of 0.8 or more of five-word shingles."""
    return text_links(_read(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them."""
    encoded = encode_texts(_read(spark, folder, "documents").select("doc_id", "text")).drop("text")
    return decode_ids(encoded).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page."""
    return extract_text(_read(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it is kept."""
    docs = _read(spark, folder, "documents")
    return score_quality(docs, fit_quality(docs, _read(spark, folder, "labels"))).select("doc_id", "quality_score", "kept")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 firmest phrases of each language of the documents."""
    return collocations(_read(spark, folder, "documents"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their text, tokens and masks.

    Returns per conversation its id, ``n_turns``, ``turns_sha256`` (of role and text, each with a line end),
    ``loss_chars`` and ``loss_sha256`` (of all learnt text) and ``formatted_chars``.
    """
    path = default_tokenizer()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    chats = format_chats(turns, tokenizer=path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for formatted, ids, learnt in zip(batch["formatted"], batch["ids"], batch["learnt"], strict=True):
                said = parse(text := formatted.as_py())
                turns_text = "".join(f"{role}\n{body}\n" for role, body in said)
                mask = np.asarray(learnt.values.to_numpy(zero_copy_only=False), dtype=bool)
                loss = "".join(learnt_texts(ids.values.to_numpy(), mask, path))
                rows.append((len(said), _digest(turns_text), len(loss), _digest(loss), len(text)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names)

    return chats.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()
