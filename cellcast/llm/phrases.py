"""Collocations: phrases whose words stand together far more often than their parts do.

All phrase counts come from one weighted de Bruijn graph. Its edges are the longest phrases (four
words), which lead from the node of their first three words to the node of their last three. The
tasks count edges; a node's flow, the sum of its outgoing edges plus the times that a piece ends there, is
the count of its three words, and flows summed by their first two words and first word give the
shorter counts. A node whose flow passes (nearly) whole through one edge stands on an unbranched path
and is folded into that edge, so that only the longer phrase is reported.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.llm.wordhash import BYTE_VALUES, mix, pieces, run_hashes
from cellcast.operators.ranking import rank_within_groups
from cellcast.session import reliable_checkpoint

#: Words of the longest phrase.
LONGEST = 4
#: Bytes of text that a task counts at once.
CHUNK_BYTES = 2 << 20

_WORD, _BLANK, _CUT = range(3)
_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[[0x20, 0x09]] = _BLANK
_KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = _CUT
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

BLOCK_SCHEMA = "group long, lang string, phrases string, counts array<long>"
#: Groups of nodes that edges are dealt to, at least, and for each shuffle partition.
GROUPS = 1024
GROUPS_PER_PARTITION = 4
#: Groups that the pairs with one first word are spread over.
SPREAD = 8


def _chunks(texts: pa.Array, limit: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and row starts of runs of texts; longer texts are cut where a piece ends."""
    for row, _, data, starts in pieces(texts, limit):
        at = 0
        while len(data) - at > 2 * limit:
            cuts = np.flatnonzero(_KINDS[data[at + limit :]] == _CUT)
            if not len(cuts):
                break
            end = at + limit + int(cuts[0]) + 1
            yield row, data[at:end], np.zeros(1, dtype=np.int64)
            at = end
        yield row, data[at:], np.maximum(starts[:-1] - at, 0)


def _numbered(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A number from 1 for each different pair of numbers below 2**32."""
    return np.unique(left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64), return_inverse=True)[1] + 1


def _string_hashes(texts: pa.Array) -> np.ndarray:
    """The same hash for equal strings in all tasks."""
    _, offsets, data = texts.cast(pa.large_string()).buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if len(texts) else np.zeros(0, dtype=np.uint8)
    return run_hashes(BYTE_VALUES[data], offsets[:-1] - offsets[0], offsets[1:] - offsets[0])


def count_edges(data: np.ndarray, starts: np.ndarray, langs: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Phrases of up to four words that start at each word, counted by language.

    A phrase ends early only where its piece ends. Returns for each different one the language (a
    number of ``langs``, which has one for every text), a hash of its first three words, the phrase and
    the count.
    """
    kinds, lower = _KINDS[data], _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = kinds == _WORD
    border = np.zeros(len(data) + 1, dtype=bool)
    border[starts] = True
    first = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    n = len(first)
    if not n:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64), pa.array([], pa.large_string()), np.zeros(0, dtype=np.int64)
    offsets = np.concatenate([[0], np.cumsum(end - first)]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_string(), n, [None, pa.py_buffer(offsets), pa.py_buffer(lower[inside[1:-1]])]).dictionary_encode()
    row = np.searchsorted(starts, first, side="right") - 1
    piece = np.cumsum(kinds == _CUT, dtype=np.int32)[first] + row
    left = np.searchsorted(piece, piece, side="right") - np.arange(n)  # words from here to the piece's end

    def after(values: np.ndarray, steps: int) -> np.ndarray:
        return np.where(left > steps, np.concatenate([values[steps:], np.zeros(min(steps, n), dtype=values.dtype)])[:n], values.dtype.type(0))

    # Numbered in alphabetical order, so that neighbouring phrases are alike and pack well.
    order = pc.sort_indices(words.dictionary).to_numpy()
    ids = np.argsort(order)[words.indices.to_numpy()] + 1
    dictionary = words.dictionary.take(pa.array(order))
    pairs = _numbered(_numbered(ids, langs[row]), after(ids, 1))
    keys = pairs.astype(np.uint64) << np.uint64(32) | after(pairs, 2).astype(np.uint64)
    _, at, counts = np.unique(keys, return_index=True, return_counts=True)
    columns = [
        dictionary.take(pa.array(ids[np.minimum(at + k, n - 1)] - 1, mask=left[at] <= k))
        for k in range(LONGEST)
    ]
    hashes = _string_hashes(dictionary)[ids - 1]
    node = mix(mix(hashes + after(hashes, 1) * np.uint64(3)) + after(hashes, 2))[at]
    return langs[row[at]], node, pc.binary_join_element_wise(*columns, pa.scalar(" ", pa.large_string()), null_handling="skip"), counts


def _blocks(lang: pa.Array, phrases: pa.Array, n: np.ndarray, groups: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of ``BLOCK_SCHEMA`` that hold the counted phrases of one group and language."""
    if not len(n):
        return
    lang = lang.combine_chunks() if isinstance(lang, pa.ChunkedArray) else lang
    langs = lang.dictionary_encode()
    key = (groups - groups.min()) * len(langs.dictionary) + langs.indices.to_numpy()
    order = np.argsort(key, kind="stable")
    cuts = np.flatnonzero(np.diff(key[order], prepend=-1))
    ends = pa.array(np.append(cuts, len(key)), pa.int32())
    lines = pa.ListArray.from_arrays(ends, phrases.take(pa.array(order)).cast(pa.string()))
    first = order[cuts]
    columns = [pa.array(groups[first]), lang.take(pa.array(first)), pc.binary_join(lines, "\n"), pa.ListArray.from_arrays(ends, pa.array(n[order]))]
    yield from pa.table(columns, ["group", "lang", "phrases", "counts"]).to_batches(max_chunksize=1024)


def _edges(groups: int):
    """A ``mapInArrow`` function from ``lang, text`` to blocks of counted edges; those of a node are in one group."""

    def counted(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        langs = rows["lang"].combine_chunks().dictionary_encode()
        codes = langs.indices.to_numpy()
        for row, data, starts in _chunks(rows["text"], CHUNK_BYTES):
            lang, node, phrases, n = count_edges(data, starts, codes[row : row + len(starts)])
            yield from _blocks(langs.dictionary.take(pa.array(lang)), phrases, n, (node % np.uint64(groups)).astype(np.int64))
            pa.default_memory_pool().release_unused()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.nbytes
            if size >= CHUNK_BYTES:
                yield from counted(pa.Table.from_batches(waiting))
                waiting, size = [], 0
        if waiting:
            yield from counted(pa.Table.from_batches(waiting))

    return run


def _flows(sizes: Sequence[int], least: int, groups: int):
    """A ``mapInArrow`` function over blocks sorted by group, whose longest phrases have ``sizes[0]`` words.

    Sums the counts, and sums those again by all words but the last, once for each of ``sizes``. Gives the
    phrases of these sizes that occur ``least`` times or more, in groups below 0, and the flows that are left.
    Blocks of groups below 0 are passed on.
    """

    def summed(phrases: pa.Table) -> pa.Table:
        found = phrases.group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")])
        return found.rename_columns(["lang", "phrase", "n"] if found.column_names[-1] == "n_sum" else ["n", "lang", "phrase"])

    def folded(table: pa.Table) -> Iterator[pa.RecordBatch]:
        counts = table["counts"].combine_chunks()
        lines = pc.split_pattern(table["phrases"].combine_chunks(), "\n")
        lang = table["lang"].combine_chunks().take(pc.list_parent_indices(lines))
        now = summed(pa.table([lang, lines.flatten(), counts.flatten()], ["lang", "phrase", "n"]))
        for size in sizes:
            full = pc.equal(pc.count_substring(now["phrase"], " "), size - 1)
            often = now.filter(pc.and_(full, pc.greater_equal(now["n"], least))).combine_chunks()
            if len(often):
                phrases = often["phrase"].combine_chunks()
                away = -1 - (_string_hashes(phrases) % np.uint64(groups)).astype(np.int64)
                yield from _blocks(often["lang"], phrases, often["n"].to_numpy(), away)
            shorter = pc.if_else(full, pc.replace_substring_regex(now["phrase"], " [^ ]*$", ""), now["phrase"])
            now = summed(now.set_column(1, "phrase", shorter))
        phrases = now["phrase"].combine_chunks()
        # Most words are rare: their pairs stay together, while those of a frequent word are spread.
        word = _string_hashes(pc.replace_substring_regex(phrases, " .*$", ""))
        group = (word + _string_hashes(phrases) % np.uint64(SPREAD)) % np.uint64(groups)
        yield from _blocks(now["lang"], phrases, now["n"].to_numpy(), group.astype(np.int64))
        pa.default_memory_pool().release_unused()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            done = int(np.searchsorted(batch["group"].to_numpy(), 0))
            if done:
                yield batch.slice(0, done)
            rest = batch.slice(done)
            if not len(rest):
                continue
            group = rest["group"].to_numpy()
            if size >= CHUNK_BYTES:  # whole groups only
                same = int(np.searchsorted(group, waiting[-1]["group"][-1].as_py(), side="right"))
                waiting.append(rest.slice(0, same))
                rest = rest.slice(same)
                if len(rest):
                    yield from folded(pa.Table.from_batches(waiting))
                    waiting, size = [], 0
            if len(rest):
                waiting.append(rest)
                size += rest.nbytes
        if waiting:
            yield from folded(pa.Table.from_batches(waiting))

    return run


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30) -> DataFrame:
    """Phrases of one to four words that occur ``least`` times or more in a language.

    Returns ``lang, phrase, size`` (words) and ``n``; the row of size 0 counts all words of the language.

    Counted phrases travel in blocks, one for each language and group of nodes, which take half the space
    of a row for each phrase.
    """
    rows = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    groups = max(GROUPS, GROUPS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    blocks = rows.mapInArrow(_edges(groups), BLOCK_SCHEMA)
    for sizes in ((4, 3), (2,)):
        blocks = blocks.repartition("group").sortWithinPartitions("group").mapInArrow(_flows(sizes, least, groups), BLOCK_SCHEMA)
    counts = (
        blocks.select("lang", F.inline(F.arrays_zip(F.split("phrases", "\n").alias("phrase"), F.col("counts").alias("n"))))
        .groupBy("lang", "phrase")
        .agg(F.sum("n").alias("n"))
    )
    size = (F.length("phrase") - F.length(F.replace("phrase", F.lit(" "))) + 1).cast("int")
    words = F.when(size == 1, F.col("n"))
    return (
        counts.rollup("lang", "phrase").agg(F.sum("n").alias("n"), F.sum(words).alias("words"))
        .where(F.col("lang").isNotNull() & (F.col("phrase").isNull() | (F.col("n") >= least)))
        .select("lang", "phrase", F.coalesce(size, F.lit(0)).alias("size"), F.when(F.col("phrase").isNull(), F.col("words")).otherwise(F.col("n")).alias("n"))
    )


def collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    least: int = 30,
    folded: int = 80,
    top: int = 2000,
) -> DataFrame:
    """The ``top`` phrases of two to four words of each language by how firmly their words hold together.

    Letters A-Z count as small ones; words stand between blanks and tabs, and phrases don't reach across
    punctuation (``.,;:!?``) or line ends. A phrase that occurs ``a`` times is cut in two parts, of ``l``
    and ``r`` occurrences, where ``2000000 * a / (l + r)`` is least; that is its ``score``, rounded down.
    Phrases rarer than ``least`` are left out, as are those of whose occurrences ``folded`` percent or more
    stand inside one longer phrase that isn't rarer than ``least``.

    Returns ``lang, rank, phrase, a, l, r, n`` (all words of the language) and ``score``. Equal scores are
    ordered by ``a``, then phrase. Texts without a language count as ``und``; null texts are empty.
    Repeated rows count as often as they occur. An empty table gives an empty result.
    """
    counts = reliable_checkpoint(phrase_counts(docs, text_col, lang_col, least))
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).selectExpr(
        "*", "substring_index(phrase, ' ', cut) AS start", "substring_index(phrase, ' ', cut - size) AS rest"
    )
    for part, count in (("start", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    # A phrase inside one two words longer is also inside the one between them, which is no rarer.
    shorter = F.explode(F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)")))
    around = phrases.where("size > 2").select("lang", "a", shorter.alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = (
        best.join(around, ["lang", "phrase"], "left")
        .where(F.col("around").isNull() | (100 * F.col("around") < folded * F.col("a")))
        .select("lang", "phrase", "a", "best.l", "best.r", "best.score")
    )
    ranked = rank_within_groups(kept, ["lang"], [F.desc("score"), F.desc("a"), "phrase"]).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
