"""Benchmark passages in texts, found in spite of small edits.

An item that may differ in k characters is split into k + 1 pieces: one of them must stand in the
text unchanged. An automaton finds all pieces of all items in one pass over a text; around each hit,
Myers' bit-parallel algorithm gives the edit distance of the item to the best matching passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from unicodedata import category

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.llm.workers import returning_memory

#: One edit is allowed for so many characters of an item.
CHARS_PER_EDIT = 16

#: Characters of benchmark text searched in one pass; a larger benchmark takes more passes.
PASS_CHARS = 1 << 21

#: Letters of scripts without blanks between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")

MATCHES = "doc_id long, item_id long, distance int, start int, end int"


def normalized(text: str) -> str:
    """Lower case, with each run of white space as one blank."""
    return " ".join(text.lower().split())


def within_word(text: str, at: int) -> bool:
    """Whether the characters before and after a place belong to one word."""
    around = text[at - 1 : at + 1] if at else ""
    return len(around) == 2 and all(category(c)[0] in "LMN" for c in around) and not _UNSPACED.search(around)


def best_match(item: str, masks: dict[str, int], text: str) -> tuple[int, int]:
    """Least edit distance of ``item`` to any passage of ``text``, and where the first such passage ends.

    ``masks`` has a bit for each place of a character in the item.
    """
    length = len(item)
    full, last = (1 << length) - 1, 1 << (length - 1)
    plus, minus = full, 0
    distance = best = length
    end = 0
    for at, letter in enumerate(text, 1):
        equal = masks.get(letter, 0)
        diagonal = (((equal & plus) + plus) ^ plus) | equal | minus
        up = minus | (full & ~(diagonal | plus))
        down = plus & diagonal
        if up & last:
            distance += 1
        elif down & last:
            distance -= 1
        up = up << 1 & full
        down = down << 1 & full
        plus = down | (full & ~(diagonal | up))
        minus = up & diagonal
        if distance < best:
            best, end = distance, at
    return best, end


def place_masks(item: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for at, letter in enumerate(item):
        masks[letter] = masks.get(letter, 0) | 1 << at
    return masks


class Finder:
    """Searches texts for a set of items; items are normalized and not empty."""

    def __init__(self, items: list[tuple[int, str]], chars_per_edit: int = CHARS_PER_EDIT) -> None:
        self.items = [(i, text, len(text) // chars_per_edit, place_masks(text)) for i, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, edits, _) in enumerate(self.items):
            cuts = [len(text) * k // (edits + 1) for k in range(edits + 2)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                pieces.setdefault(text[a:b], []).append((n, b))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """Item id, distance, start and end (about the start if edited) of each item's best passage."""
        hits: dict[int, list[int]] = {}
        for end, places in self.automaton.iter(text):
            for n, offset in places:
                hits.setdefault(n, []).append(end + 1 - offset)
        for n, starts in hits.items():
            item, pattern, edits, masks = self.items[n]
            if not edits:  # short enough to stand inside other words
                starts = [s for s in starts if not within_word(text, s) and not within_word(text, s + len(pattern))]
            best = None
            done = -1  # end of the text searched for this item so far
            for start in sorted(set(starts)):
                first, end = max(0, start - edits), start + len(pattern) + edits
                if end <= done:
                    continue
                if best and best[0] == 0:
                    break
                found = text.startswith(pattern, start) if start >= 0 else False
                distance, at = (0, start + len(pattern) - first) if found else best_match(pattern, masks, text[first:end])
                done = end if distance <= edits else done
                if distance <= edits and (best is None or distance < best[0]):
                    best = distance, max(0, first + at - len(pattern)), first + at
            if best:
                yield item, *best


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    chars_per_edit: int = CHARS_PER_EDIT,
) -> DataFrame:
    """Benchmark items that stand in whole texts, with up to one edit for ``chars_per_edit`` characters.

    Case and the kind of white space don't count. Returns ``doc_id, item_id, distance, start, end`` for
    each row and item found, with the best passage's distance and place in the normalized text. Null and
    empty texts and items match nothing; items shorter than ``chars_per_edit`` must match exactly and
    not begin or end within a word. Rows with a null id are searched like others; equal rows give equal matches. Other columns are left out.

    The benchmark is read in parts of at most ``PASS_CHARS`` characters (or one item), each of which is
    sent to all machines for one pass over the texts.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-2 * total // PASS_CHARS) or 1

    def one_pass(part: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).distinct().collect()
        known = [(r["item"], text) for r in rows if (text := normalized(r["text"]))]

        @returning_memory
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = Finder(known, chars_per_edit) if known else None
            for batch in batches if finder else ():
                found = [
                    (doc, *match)
                    for doc, text in zip(batch["doc"].to_pylist(), batch["text"], strict=True)
                    if text.is_valid
                    for match in finder.find(normalized(text.as_py()))
                ]
                columns = zip(*found, strict=True) if found else [[]] * 5
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
                arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "item_id", "distance", "start", "end"])

        return texts.mapInArrow(run, MATCHES)

    return reduce(DataFrame.unionAll, map(one_pass, range(parts)))
