"""Secrets in texts: known forms, and random strings that a BPE vocabulary can't shorten.

Words of a language take few tokens for their length, random strings take many. A string with few
characters per token is reported, unless it is a digest, a UUID or covered by a known form. It needs
letters but no digits. Without digits, names made of short words in one case (``HAVE_SYS_IO_H``) look
random too and aren't tested.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.llm.wordhash import pieces
from cellcast.llm.workers import returning_memory

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_STRING = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
_KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")

#: Shortest string for the token test, and the characters per token below which it is random.
STRING_CHARS = 20
CHARS_PER_TOKEN = 2.2

#: The same for strings without digits, which finds 96 to 99 % of random keys in lower case and nearly all others,
#: but hardly any long compound words. Roman numerals, DNA and the like have fewer different characters.
CHARS_PER_TOKEN_NO_DIGITS = 2.05
DIFFERENT_CHARS = 8

#: Digests (MD5, SHA-1, SHA-2) and UUIDs, which are random but no secrets.
_DIGEST = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}",
    re.IGNORECASE,
)

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SPANS = "array<struct<kind:string,start:int,end:int>>"


def default_vocabulary() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def _byte_set(pattern: str) -> np.ndarray:
    return np.array([b < 128 and re.match(pattern, chr(b)) is not None for b in range(256)])


_STRING_BYTES = _byte_set("[A-Za-z0-9+/_-]")


def _long_runs(data: np.ndarray, starts: np.ndarray, members: np.ndarray, least: int) -> np.ndarray:
    """Start of runs of at least ``least`` of the given bytes, each within one text."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = members[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[starts] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return start[end - start >= least]


def suspects(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Texts in UTF-8 bytes that may hold a secret, found without decoding them."""
    places = [_long_runs(data, starts, _STRING_BYTES, STRING_CHARS)]  # long hexadecimal strings are among them
    raw = data.tobytes()
    for text, words in ((raw, [b"AKIA"]), (raw.lower(), _KEYWORDS)):
        for word in words:
            at = text.find(word)
            while at >= 0:
                places.append([at])
                at = text.find(word, at + 1)  # a match across two texts may overlap the next one
    return np.unique(np.searchsorted(starts, np.concatenate(places), side="right") - 1).astype(np.int64)


def _most_per_token(word: str) -> float:
    """Characters per token below which a string is random; 0 if it can't be told."""
    if not re.search("[A-Za-z]", word):
        return 0
    if re.search("[0-9]", word):
        return CHARS_PER_TOKEN
    one_case = word in (word.lower(), word.upper())
    if len(set(word)) < DIFFERENT_CHARS or (one_case and max(map(len, re.split("[^A-Za-z]", word))) < STRING_CHARS):
        return 0
    return CHARS_PER_TOKEN_NO_DIGITS


def find_spans(text: str, encoding: tiktoken.Encoding) -> list[tuple[str, int, int]]:
    """Kind, start and end of every secret, by start and kind."""
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text) if len(m[0]) >= 32]
    known = sorted(x[1:] for x in spans)
    starts, ends = [a for a, _ in known], list(accumulate((b for _, b in known), max))
    for m in _STRING.finditer(text):
        word = m[0]
        if len(word) < STRING_CHARS or not (most := _most_per_token(word)):
            continue
        if _DIGEST.fullmatch(word) or (before := bisect_left(starts, m.end())) and ends[before - 1] > m.start():
            continue
        if len(word) < most * len(encoding.encode_ordinary(word)):
            spans.append(("random", *m.span()))
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0])))


def scan_secrets(df: DataFrame, text_col: str = "text", spans_col: str = "spans", vocabulary: str | None = None) -> DataFrame:
    """Adds the secrets of each whole text as an array of ``kind``, ``start`` and ``end`` (characters).

    Kinds: ``assign`` (a password, token or key with its value), ``access`` (access key ids), ``hex``
    (long hexadecimal strings) and ``random`` (other strings that fail the token test). ``vocabulary``
    is a rank file that every machine can read under that path. A null or empty text has no spans. All
    rows and other columns stay as they are; ``spans_col`` is replaced if it exists.
    """
    path = vocabulary or default_vocabulary()
    schema = df.drop(spans_col).select("*", F.lit(None).cast(SPANS).alias(spans_col)).schema
    names = schema.names
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @returning_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list] = [[] for _ in range(len(batch))]
            for first, _, data, starts in pieces(batch[text_col], 1 << 20):
                raw = data.data
                for row in suspects(data, starts).tolist():
                    text = str(raw[starts[row] : starts[row + 1]], "utf-8")
                    found[first + row] = [dict(zip(("kind", "start", "end"), x, strict=True)) for x in find_spans(text, _encoding(path))]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names[:-1]), pa.array(found, kind)], names)

    return df.mapInArrow(run, schema)


def redact_secrets(df: DataFrame, text_col: str = "text", spans_col: str = "spans", mark: str = "[secret]") -> DataFrame:
    """Replaces every span of ``spans_col`` in the text by ``mark`` and drops that column.

    Spans that overlap are replaced together. Texts without spans, nulls included, stay as they are.
    """

    text = F.col(text_col)

    def passed(done, span):
        replaced = F.struct(
            F.concat(done["text"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mark)).alias("text"),
            span["end"].alias("at"),
        )
        covered = F.struct(done["text"].alias("text"), F.greatest(done["at"], span["end"]).alias("at"))
        return F.when(span["start"] >= done["at"], replaced).otherwise(covered)

    cut = F.aggregate(
        spans_col,
        F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        passed,
        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))),
    )
    return df.withColumn(text_col, F.when(F.size(spans_col) > 0, cut).otherwise(text)).drop(spans_col)
