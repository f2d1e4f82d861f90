"""Chats as training text: one string per conversation, its token ids and which tokens are learnt."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.llm.bpe import default_tokenizer, loaded

#: Control strings; each is one token.
START, BODY, END = CONTROLS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")

#: Characters rendered and encoded at once; a longer conversation is encoded by itself.
CHARS_AT_ONCE = 1 << 20


def escape(text: str) -> str:
    r"""Writes ``<|`` as ``<\|``, with one more backslash if there are some, so that no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """Undoes ``escape``."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    turns = [x.split(BODY) for x in formatted.split(END)[:-1]]
    return [(unescape(role.removeprefix(START)), unescape(text)) for role, text in turns]


def format_chats(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    learnt_role: str = "assistant",
    tokenizer: str | None = None,
) -> DataFrame:
    """Renders each conversation whole and marks the tokens of ``learnt_role``.

    Returns one row per conversation: the id, ``formatted``, ``ids`` (token ids; control strings follow
    the ids of the tokenizer file) and ``learnt`` (true for tokens of the learnt role's texts, without
    control strings). Turns stand by ``turn_col``, null first, equal ones by role and text; repeated rows
    are repeated turns. Null roles and texts are empty. Rows without an id are conversations of their own
    (equal ones together). Other columns are left out. A conversation is one training example and has to
    fit into a task's memory.
    """
    path = tokenizer or default_tokenizer()
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    alone = F.when(F.col(id_col).isNull(), F.xxhash64(turn_col, role, text))
    chats = (
        turns.select(
            F.col(id_col).alias("id"), alone.alias("alone"), F.struct(F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text")).alias("said")
        )
        .groupBy("id", "alone")
        .agg(F.sort_array(F.collect_list("said")).alias("turns"))
        .select(F.col("id").alias(id_col), F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))
    )
    schema = chats.select(id_col, F.lit("").alias("formatted"), F.array(F.lit(0)).alias("ids"), F.array(F.lit(True)).alias("learnt")).schema

    def encoded(rendered: list[bytes], spans: list[tuple[int, int]]) -> tuple[pa.Array, pa.Array]:
        """Ids and mask of rendered chats; spans are the learnt bytes in all of them, in order."""
        data = np.frombuffer(b"".join(rendered), dtype=np.uint8)
        cuts = np.cumsum([0, *map(len, rendered)])
        ids, bounds, first = loaded(path, CONTROLS).encode(data, cuts)
        # Control tokens stand around each text, so no token crosses the border of a span.
        edges = np.searchsorted(first, np.array(spans, dtype=np.int64).reshape(-1, 2))
        change = np.zeros(len(ids) + 1, dtype=np.int64)
        np.add.at(change, edges[:, 0], 1)
        np.add.at(change, edges[:, 1], -1)
        bounds = pa.array(bounds, pa.int32())
        learnt = pa.array(np.cumsum(change)[:-1] > 0)
        return pa.ListArray.from_arrays(bounds, pa.array(ids)), pa.ListArray.from_arrays(bounds, learnt)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rendered: list[bytes] = []
            spans: list[tuple[int, int]] = []
            first = at = 0
            for row, (roles, texts) in enumerate(zip(batch["roles"].to_pylist(), batch["texts"].to_pylist(), strict=True), 1):
                parts = []
                for said_by, said in zip(roles, texts, strict=True):
                    head, body = f"{START}{escape(said_by)}{BODY}".encode(), escape(said).encode()
                    if said_by == learnt_role and body:
                        spans.append((at + len(head), at + len(head) + len(body)))
                    parts += [head, body, END.encode()]
                    at += len(head) + len(body) + len(END)
                rendered.append(b"".join(parts))
                if at >= CHARS_AT_ONCE or row == len(batch):
                    formatted = pa.array([x.decode() for x in rendered], pa.string())
                    yield pa.RecordBatch.from_arrays([batch[id_col].slice(first, row - first), formatted, *encoded(rendered, spans)], schema.names)
                    rendered, spans, first, at = [], [], row, 0

    return chats.mapInArrow(run, schema)


def learnt_texts(ids: np.ndarray, learnt: np.ndarray, tokenizer: str) -> list[str]:
    """The texts that a chat's mask marks, read back from its tokens."""
    edges = np.flatnonzero(np.diff(learnt.astype(np.int8), prepend=0, append=0))
    texts = loaded(tokenizer, CONTROLS).decode(ids, np.concatenate([[0], edges, [len(ids)]]))
    return [unescape(t) for t in texts[1::2]]
