"""Byte-level BPE encoding and decoding with the merge table of a tokenizer file.

Each distinct word of a batch is encoded once, many words at a time. A word's adjacent pairs are the
leaves of a segment tree of merge ranks: its root names the leftmost pair of lowest rank, and a merge
changes three leaves and their parents. Merging ends when no pair has a rank.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.llm.wordhash import BYTE_VALUES, pieces, run_hashes
from cellcast.llm.workers import returning_memory

#: Kinds of characters that a text is cut by.
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

#: Characters with the Unicode property White_Space.
_SPACES = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

#: Distinct words whose ids a worker remembers; the store starts anew beyond it.
REMEMBERED_WORDS = 1 << 18

#: Tree leaves worked on at once.
LEAVES_AT_ONCE = 1 << 16

#: Bytes from which a word is merged by itself.
LONG_WORD = 128

_NONE = np.int64(1) << 62


def default_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files, as letter to byte."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    kinds = np.zeros(0x110000, dtype=np.uint8)
    for code in range(0x110000):
        if (category := unicodedata.category(chr(code))[0]) in "LN":
            kinds[code] = _LETTER if category == "L" else _NUMBER
    kinds[_SPACES] = _SPACE
    return kinds


class ByteBpe:
    """Encoder and decoder for one tokenizer file of the ``tokenizers`` library (byte-level BPE).

    ``more`` names further added tokens, whose ids follow those of the file.
    """

    def __init__(self, path: str, more: tuple[str, ...] = ()) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, letters = spec["model"], _byte_letters()
        vocabulary = model["vocab"]
        added = {x["content"]: x["id"] for x in spec["added_tokens"]}
        size = max([*vocabulary.values(), *added.values()]) + 1
        added |= {token: size + n for n, token in enumerate(more)}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.size = size + len(more)
        pairs = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.rank_of = dict(zip(pairs.tolist(), range(len(pairs)), strict=True))
        self.merged = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)
        self.first_ids = np.zeros(256, dtype=np.int64)
        for letter, byte in letters.items():
            self.first_ids[byte] = vocabulary[letter]
        self.bytes = [b""] * self.size
        for token, i in vocabulary.items():
            self.bytes[i] = bytes(letters[c] for c in token)
        for token, i in added.items():
            self.bytes[i] = token.encode()
        self.byte_counts = np.array([len(x) for x in self.bytes], dtype=np.int64)
        self.byte_starts = np.cumsum(self.byte_counts) - self.byte_counts
        self.all_bytes = np.frombuffer(b"".join(self.bytes), dtype=np.uint8)
        self.added = {token.encode(): i for token, i in added.items()}
        self.kinds = _character_kinds()
        self.forget()

    def forget(self) -> None:
        """Empties the store of encoded words."""
        self.place: dict[int, int] = {}
        self.ids = np.zeros(0, dtype=np.int32)
        self.starts = self.counts = np.zeros(0, dtype=np.int64)

    def _added_tokens(self, data: np.ndarray, starts: np.ndarray) -> list[tuple[int, int, int]]:
        """Added tokens that stand in the texts: start, end, id."""
        raw, found = data.tobytes(), []
        for token, i in self.added.items():
            at = raw.find(token)
            while at >= 0:
                if np.searchsorted(starts, at, side="right") == np.searchsorted(starts, at + len(token) - 1, side="right"):
                    found.append((at, at + len(token), i))
                    at += len(token) - 1
                at = raw.find(token, at + 1)
        free, out = 0, []
        for first, end, i in sorted(found, key=lambda x: (x[0], -x[1])):
            if first >= free:
                out.append((first, end, i))
                free = end
        return out

    def split(self, data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """Starts of the words in UTF-8 bytes; no word crosses a cut (the first is 0, the last the end).

        A word is a run of letters, of numbers or of other characters, with one blank before it if
        there is one; a contraction such as 's; or white space that no word takes.
        """
        place = np.flatnonzero((data & 0xC0) != 0x80)
        code = data[place].astype(np.int32)
        wide = np.flatnonzero(code >= 0xC0)
        if len(wide):
            more = np.concatenate([data, np.zeros(3, dtype=np.uint8)]).astype(np.int32) & 0x3F
            lead, at = code[wide], place[wide]
            two = (lead & 0x1F) << 6 | more[at + 1]
            three = (lead & 0x0F) << 12 | more[at + 1] << 6 | more[at + 2]
            four = (lead & 0x07) << 18 | more[at + 1] << 12 | more[at + 2] << 6 | more[at + 3]
            code[wide] = np.where(lead < 0xE0, two, np.where(lead < 0xF0, three, four))
        n = len(code)
        cut = np.zeros(n + 4, dtype=bool)
        cut[np.searchsorted(place, cuts)] = True
        kind = self.kinds[code]
        space = kind == _SPACE
        start = cut[:n].copy()
        start[1:] |= np.where(
            space[1:] | space[:-1], (space[1:] != space[:-1]) & (space[1:] | (code[:-1] != 32)), kind[1:] != kind[:-1]
        )
        start[:-1] |= space[:-1] & ~space[1:] & ~cut[1:n]
        mark = np.flatnonzero(start & (code == ord("'")))
        if len(mark):
            start = np.concatenate([start, np.ones(4, dtype=bool)])
            code = np.concatenate([code, np.zeros(3, dtype=np.int32)])
            one, two = code[mark + 1], code[mark + 2]
            single = np.isin(one, [ord(c) for c in "stmd"]) & ~cut[mark + 1]
            double = np.any([(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")], axis=0)
            double &= ~cut[mark + 1] & ~cut[mark + 2]
            start[mark[single | double] + 1] = False
            start[mark[single] + 2] = True
            start[mark[double] + 3] = True
        return place[start[:n]]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], -1)

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merges many words at once (words x ids, short ones filled up with -1; their number is a
        power of two). In the result -1 also stands where a symbol went into the one before it."""
        n, leaves = symbols.shape
        out = np.full((n, leaves), -1, dtype=np.int64)
        symbols = np.concatenate([symbols, np.full((n, 1), -1)], axis=1)  # a border on the right
        after = np.tile(np.arange(1, leaves + 2), (n, 1))
        before = np.tile(np.arange(-1, leaves), (n, 1))
        tree = np.full((n, 2 * leaves), _NONE)
        ranks = self._rank(symbols[:, :-1], symbols[:, 1:])
        tree[:, leaves:] = np.where(ranks >= 0, ranks * leaves + np.arange(leaves), _NONE)
        for node in range(leaves - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        words = np.arange(n)
        while len(words):
            going = tree[:, 1] < _NONE
            if 2 * np.count_nonzero(going) <= len(words) or not going.any():
                out[words[~going]] = symbols[~going, :-1]
                words, symbols, after, before, tree = (x[going] for x in (words, symbols, after, before, tree))
                going = going[going]
            row = np.flatnonzero(going)
            rank, at = np.divmod(tree[row, 1], leaves)
            gone = after[row, at]
            following, previous = after[row, gone], before[row, at]
            symbols[row, at] = merged = self.merged[rank]
            symbols[row, gone] = -1
            after[row, at] = following
            before[row, following] = at
            tree[row, leaves + gone] = _NONE
            rank = self._rank(merged, symbols[row, following])
            tree[row, leaves + at] = np.where(rank >= 0, rank * leaves + at, _NONE)
            left = np.maximum(previous, 0)
            rank = self._rank(np.where(previous >= 0, symbols[row, left], -1), merged)
            has = previous >= 0
            tree[row[has], leaves + left[has]] = np.where(rank >= 0, rank * leaves + left, _NONE)[has]
            changed = np.stack([at, gone, np.where(has, left, at)]) + leaves
            for _ in range(leaves.bit_length() - 1):
                changed >>= 1
                tree[row, changed] = np.minimum(tree[row, 2 * changed], tree[row, 2 * changed + 1])
        return out

    def merge_long(self, symbols: list[int]) -> list[int]:
        """The same for one long word, on plain lists."""
        n, none = len(symbols), int(_NONE)
        leaves = 1 << (n - 1).bit_length()
        rank_of, size, merged = self.rank_of, self.size, self.merged.tolist()
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        tree = [none] * (2 * leaves)

        def pair(at: int) -> int:
            """Tree value of the pair that starts at a place."""
            if after[at] >= n:
                return none
            rank = rank_of.get(symbols[at] * size + symbols[after[at]])
            return none if rank is None else rank * leaves + at

        tree[leaves : leaves + n] = map(pair, range(n))
        for node in range(leaves - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < none:
            rank, at = divmod(tree[1], leaves)
            gone = after[at]
            symbols[at], symbols[gone] = merged[rank], -1
            after[at] = after[gone]
            if after[at] < n:
                before[after[at]] = at
            for place in (gone, at, before[at]):
                if place >= 0:
                    node = leaves + place
                    tree[node] = none if place == gone else pair(place)
                    while node > 1:
                        node >>= 1
                        tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return [x for x in symbols if x >= 0]

    def learn(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, hashes: np.ndarray) -> None:
        """Encodes the words at ``starts`` and adds them to the store under their hashes."""
        order = np.argsort(sizes, kind="stable")
        sizes, starts = sizes[order], starts[order]
        found, counts, at = [], [], 0
        while at < len(order):
            size = int(sizes[at])
            if size > LONG_WORD:
                ids = self.merge_long(self.first_ids[data[starts[at] : starts[at] + size]].tolist())
                found.append(np.array(ids, dtype=np.int32))
                counts.append([len(ids)])
                at += 1
                continue
            width = 1 << max(3, (size - 1).bit_length())
            end = min(int(np.searchsorted(sizes, width, side="right")), at + LEAVES_AT_ONCE // width)
            places = np.arange(width)
            ids = self.first_ids[data[np.minimum(starts[at:end, None] + places, len(data) - 1)]]
            merged = self.merge(np.where(places < sizes[at:end, None], ids, -1))
            found.append(merged[merged >= 0].astype(np.int32))
            counts.append((merged >= 0).sum(axis=1))
            at = end
        self.add(hashes[order], np.concatenate(found), np.concatenate(counts))

    def add(self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        known, stored = len(self.starts), len(self.ids)
        self.place.update(zip(hashes.tolist(), range(known, known + len(hashes)), strict=True))
        self.starts = np.concatenate([self.starts, stored + np.cumsum(counts) - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of texts that stand one after the other in UTF-8 bytes, from ``cuts`` to ``cuts``.

        Returns the ids, each text's start among them (and the end), and each id's first byte.
        """
        if not len(data):
            return self.ids[:0], np.zeros(len(cuts), dtype=np.int64), np.zeros(0, dtype=np.int64)
        added = self._added_tokens(data, cuts)
        edges = np.unique(np.concatenate([cuts, *[x[:2] for x in added]]).astype(np.int64))
        first = self.split(data, edges)
        if added:  # an added token is one word
            inside = np.zeros(len(first), dtype=bool)
            for a, b, _ in added:
                inside[np.searchsorted(first, a) + 1 : np.searchsorted(first, b)] = True
            first = first[~inside]
        whole = np.searchsorted(first, [x[0] for x in added])
        sizes = np.diff(first, append=len(data))
        hashes = run_hashes(BYTE_VALUES[data], first, first + sizes)
        hashes[whole] = [x[2] for x in added]  # no other word's hash is so small
        distinct, example, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.place) > REMEMBERED_WORDS:
            self.forget()
        place = list(map(self.place.get, distinct.tolist()))
        if None in place:
            new = np.array([p is None for p in place])
            special = np.isin(example, whole) & new
            if special.any():
                self.add(distinct[special], distinct[special].astype(np.int32), np.ones(special.sum(), dtype=np.int64))
            if (new & ~special).any():
                new = example[new & ~special]
                self.learn(data, first[new], sizes[new], hashes[new])
            place = list(map(self.place.__getitem__, distinct.tolist()))
        place = np.array(place)[inverse]
        counts = self.counts[place]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(self.starts[place] - ends[:-1], counts) + np.arange(ends[-1])]
        if not self.stand_for(ids, data):
            # Two different words have one hash: encode every word by itself.
            words = [data[a : a + size].tobytes() for a, size in zip(first.tolist(), sizes.tolist(), strict=True)]
            known = {words[k]: [int(hashes[k])] for k in whole.tolist()}
            for word in {*words} - {*known}:
                known[word] = self.merge_long(self.first_ids[np.frombuffer(word, dtype=np.uint8)].tolist())
            found = [known[word] for word in words]
            ids = np.array([i for word in found for i in word], dtype=np.int32)
            ends = np.concatenate([[0], np.cumsum([len(word) for word in found])])
        widths = np.cumsum(self.byte_counts[ids])
        return ids, ends[np.searchsorted(first, cuts)], np.concatenate([[0], widths[:-1]])

    def stand_for(self, ids: np.ndarray, data: np.ndarray, step: int = 1 << 15) -> bool:
        """Whether a run of ids stands for these bytes, compared a part at a time to save memory."""
        at = 0
        for first in range(0, len(ids), step):
            part = self.bytes_of(ids[first : first + step])
            if not np.array_equal(part, data[at : at + len(part)]):
                return False
            at += len(part)
        return at == len(data)

    def bytes_of(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that a run of ids stands for."""
        counts = self.byte_counts[ids]
        ends = np.concatenate([[0], np.cumsum(counts)])
        return self.all_bytes[np.repeat(self.byte_starts[ids] - ends[:-1], counts) + np.arange(ends[-1])]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """Texts of runs of ids; bytes that aren't UTF-8 become U+FFFD."""
        data = self.bytes_of(ids).tobytes()
        cuts = np.concatenate([[0], np.cumsum(self.byte_counts[ids])])[bounds].tolist()
        return [data[a:b].decode("utf-8", errors="replace") for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


@lru_cache(maxsize=4)
def loaded(path: str, more: tuple[str, ...] = ()) -> ByteBpe:
    """The tokenizer of a file, read once per process."""
    return ByteBpe(path, more)


def _with_column(df: DataFrame, out_col: str, kind: str, function) -> DataFrame:
    schema = df.drop(out_col).select("*", F.lit(None).cast(kind).alias(out_col)).schema
    names = schema.names

    @returning_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, made in function(batch):
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*(part[c] for c in names[:-1]), made], names)

    return df.mapInArrow(run, schema)


def encode_texts(df: DataFrame, text_col: str = "text", ids_col: str = "ids", tokenizer: str | None = None) -> DataFrame:
    """Adds the BPE token ids of whole texts; a null text is empty and has no ids.

    ``tokenizer`` is a tokenizer file that every machine can read under that path (default: see
    ``default_tokenizer``). All rows and other columns stay as they are; ``ids_col`` is replaced if
    it exists.
    """
    path = tokenizer or default_tokenizer()

    def encode(batch: pa.RecordBatch) -> Iterator[tuple]:
        for first, end, data, cuts in pieces(batch[text_col], 1 << 19):
            ids, bounds, _ = loaded(path).encode(data, cuts)
            yield first, end, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))

    return _with_column(df, ids_col, "array<int>", encode)


def decode_ids(df: DataFrame, ids_col: str = "ids", text_col: str = "decoded", tokenizer: str | None = None) -> DataFrame:
    """Adds the text that token ids stand for; a null list gives an empty text, null ids are left out.

    Parameters and other columns as in ``encode_texts``.
    """
    path = tokenizer or default_tokenizer()

    def decode(batch: pa.RecordBatch) -> Iterator[tuple]:
        for first in range(0, len(batch), 256):
            lists = batch[ids_col].slice(first, 256)
            if lists.flatten().null_count:
                lists = pa.array([[i for i in x or () if i is not None] for x in lists.to_pylist()], pa.list_(pa.int32()))
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
            texts = loaded(path).decode(lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)]))
            yield first, first + len(lists), pa.array(texts, pa.string())

    return _with_column(df, text_col, "string", decode)
