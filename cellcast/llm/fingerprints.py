"""MinHash fingerprints of texts, and near copies found through them.

A fingerprint holds the least value that each of many universal hash functions takes on the text's
five-word shingles. The share of places in which two fingerprints agree estimates the Jaccard
similarity of the texts. Near copies are found by joining bands of the fingerprints, and verified on
the shingles themselves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cellcast.llm.buckets import comparison_groups, first_meeting, linked_nodes, pairs_to_compare
from cellcast.llm.components import connected_components
from cellcast.llm.jaccard import similar
from cellcast.llm.wordhash import mix, pieces, shingle_hashes, word_hashes
from cellcast.session import reliable_checkpoint

#: Hash functions, each with a value of 16 bits (four hexadecimal digits) in the fingerprint.
VALUES = 128
DIGITS = 4
#: A pair of similarity 0.8 shares no band of five values with a probability of 5 in 100,000.
BANDS = 25
BAND_VALUES = 5

#: Factor and summand of each hash function ``a * x + b`` on whole numbers of 32 bits, modulo 2**64.
_FACTORS = mix(np.arange(1, VALUES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_SUMMANDS = mix(np.arange(1, VALUES + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Least value of each hash function on each text's shingles (texts x functions); no text may lack shingles.

    Least values of long texts are all small, so each is mixed before it is cut to 16 bits.
    """
    short = shingles >> np.uint64(32)
    values = np.empty((len(bounds) - 1, VALUES), dtype=np.uint64)
    for k in range(VALUES if len(values) else 0):
        values[:, k] = np.minimum.reduceat(short * _FACTORS[k] + _SUMMANDS[k], bounds[:-1])
    return (mix(values) >> np.uint64(48)).astype(np.uint16)


def text_shingles(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Shingle hashes of runs of texts, and each text's bounds in them. A text without words is one shingle."""
    for first, end, data, starts in pieces(texts):
        shingles, bounds = shingle_hashes(*word_hashes(data, starts))
        if len(empty := np.flatnonzero(np.diff(bounds) == 0)):
            whole = [xxh3_64_intdigest(texts[first + int(i)].as_py() or "") for i in empty]
            shingles = np.insert(shingles, bounds[empty], np.array(whole, dtype=np.uint64))
            bounds = bounds + np.searchsorted(empty, np.arange(end - first + 1))
        yield shingles, bounds


def with_fingerprints(rows: DataFrame, texts: Sequence[str] = ("text",)) -> DataFrame:
    """The rows with a fingerprint in place of each text column: ``VALUES`` times four hexadecimal digits.

    Words are runs of letters, digits and non-ASCII characters in either case; a text of fewer than five
    words is one shingle. Equal texts have equal fingerprints, null and empty texts too. Other columns stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            for name in texts:
                found = [signatures(*run).astype(">u2").tobytes().hex() for run in text_shingles(columns[name])]
                digits = np.frombuffer("".join(found).encode(), dtype=np.uint8)
                offsets = np.arange(len(batch) + 1, dtype=np.int32) * VALUES * DIGITS
                columns[name] = pa.Array.from_buffers(pa.string(), len(batch), [None, pa.py_buffer(offsets), pa.py_buffer(digits)])
            yield pa.RecordBatch.from_pydict(columns)

    fields = [f"`{f.name}` {'string' if f.name in texts else f.dataType.simpleString()}" for f in rows.schema]
    return rows.mapInArrow(run, ", ".join(fields))


def likeness(left: str | Column, right: str | Column) -> Column:
    """Share of places in which two fingerprints agree, from 0 to 1: an estimate of the texts' Jaccard similarity."""
    left, right = (F.regexp_extract_all(c, F.lit(f"[0-9a-f]{{{DIGITS}}}"), F.lit(0)) for c in (left, right))
    return F.size(F.filter(F.zip_with(left, right, lambda a, b: a == b), lambda same: same)) / F.lit(float(VALUES))


def _bands(values: np.ndarray) -> np.ndarray:
    """A key for each text and band of values."""
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(values), BANDS))
    for k in range(BAND_VALUES):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, k : BANDS * BAND_VALUES : BAND_VALUES])
    return keys.view(np.int64)


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """Texts whose sets of shingles have a Jaccard similarity of ``threshold`` or more, by fingerprint bands.

    Returns the id of each row that has one, ``class_id`` (smallest id reachable by such links, its own
    included) and ``n_links`` (other rows linked directly). Equal texts are linked. Rows without an id are
    left out, as are other columns; ids should be unique. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).where("id IS NOT NULL")
    distinct = rows.groupBy("text").agg(F.min("id").alias("node"), F.count("*").alias("copies"))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, (shingles, bounds) in _counted(text_shingles(batch["text"])):
                nodes = batch["node"].slice(first, len(bounds) - 1).to_numpy()
                buckets = _bands(signatures(shingles, bounds)).ravel()
                yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(np.repeat(nodes, BANDS))], ["bucket", "node"])

    def compare(table: pa.Table, bounds: np.ndarray) -> Iterator[tuple]:
        sets, bands = [], []
        for shingles, cuts in text_shingles(table["text"].combine_chunks() if isinstance(table["text"], pa.ChunkedArray) else table["text"]):
            bands.append(_bands(signatures(shingles, cuts)))
            sets += [np.unique(x) for x in np.split(shingles, cuts[1:-1])]
        keys, buckets = np.concatenate(bands)[:, :, None], table["bucket"].to_numpy()
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            i, j = np.nonzero(pairs_to_compare(table, start, end))
            if len(i):
                own = first_meeting(buckets[start], keys[start:end][i], keys[start:end][j])
                i, j = i[own], j[own]
                near = similar(sets[start:end], i, j, threshold)
                yield start, end, i[near], j[near]

    groups = comparison_groups(distinct.mapInArrow(keyed, "bucket long, node long"))
    links = reliable_checkpoint(linked_nodes(groups.join(distinct, "node"), compare))
    totals = links.groupBy("node").agg(F.sum("links").alias("links"))
    classes = distinct.join(totals, "node", "left").join(connected_components(links), "node", "left").select(
        "text", F.coalesce("component", "node").alias("class_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    return rows.join(classes, "text").select(F.col("id").alias(id_col), "class_id", "n_links")


def _counted(runs: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    first = 0
    for shingles, bounds in runs:
        yield first, (shingles, bounds)
        first += len(bounds) - 1
