"""Document quality by co-training a text view and a metadata view.

Two logistic models see different sides of a document: its words and style, and its language, source
and length. In each round both judge all unlabelled documents, and what one model is sure about becomes
training data of the other. Both are then calibrated on labelled documents that they weren't fitted on,
and their evidence is added up to score all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcast.llm.wordhash import pieces, word_hashes
from cellcast.llm.workers import returning_memory
from cellcast.session import reliable_checkpoint

#: Labelled documents that the models are fitted on, at most.
LABELLED = 12_000

ROUNDS = 3
#: A pseudo-label needs this probability. So many documents of each class, drawn among all that reach it, teach the
#: other model in a round.
SURE = 0.98
SURE_DOCUMENTS = 1_000

#: Words whose presence the text model uses: those that tell the classes apart best.
WORDS = 256
#: Least labelled documents with a word.
WORD_DOCUMENTS = 5
#: Languages and sources that the metadata model knows: the most frequent of all documents.
VALUES = 64

#: What the models see of a document, in a fixed size: style shares, a bit for each of the model's words, and metadata.
VIEWS = "style array<double>, words binary, lang string, source string, size double"

_STYLE = 7


def _bytes(of: str) -> np.ndarray:
    found = np.zeros(256, dtype=bool)
    found[[ord(c) for c in of]] = True
    return found


_UPPER, _DIGIT = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes("0123456789")
_SIGNS, _LINE = _bytes("!\"#$%&()*+/:;<=>?@[\\]^_`{|}~"), _bytes("\n")


def described(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Style shares, sizes in bytes, word hashes and their bounds for runs of whole texts."""
    for _, _, data, starts in pieces(texts):
        words, bounds = word_hashes(data, starts)
        size = np.maximum(np.diff(starts), 1)
        count = np.maximum(np.diff(bounds), 1)

        def share(members: np.ndarray, data=data, starts=starts, size=size) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(members[data])])[starts]) / size

        def repeats(gap: int, words=words, bounds=bounds, count=count) -> np.ndarray:
            same = np.zeros(len(words) + 1, dtype=np.int64)
            np.cumsum(np.concatenate([np.zeros(gap, dtype=bool), words[gap:] == words[:-gap]])[: len(words)], out=same[1:])
            return np.diff(same[bounds]) / count

        style = np.stack(
            [share(_UPPER), share(_DIGIT), share(_SIGNS), share(_LINE), repeats(1), repeats(2), size / count / 10], axis=1
        )
        yield style, size, words.view(np.int64), bounds


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a ridge logistic regression, the intercept last, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty), x.T @ (y - p) - penalty * w)
        w += step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return w


def _logit(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.clip(x @ w[:-1] + w[-1], -30, 30)


class QualityModel:
    """Both views' models, of fixed size: weights, vocabularies and calibration."""

    def __init__(self, words: list[int], langs: list[str], sources: list[str]) -> None:
        self.words = np.array(sorted(words), dtype=np.int64)
        self.values = {"lang": langs, "source": sources}
        self.center, self.spread = np.zeros(_STYLE), np.ones(_STYLE)
        self.prior = 0.5
        self.weights: list[np.ndarray] = []
        self.scales: list[np.ndarray] = []

    def describe(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """What the models see (``VIEWS``) of documents with ``text``, ``lang`` and ``source``."""
        style, sizes, there = [np.zeros((0, _STYLE))], [np.zeros(0)], [np.zeros((0, len(self.words)), dtype=bool)]
        for shares, size, words, bounds in described(batch["text"]):
            found = np.zeros((len(size), len(self.words)), dtype=bool)
            if len(self.words) and len(words):
                at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
                hits = np.flatnonzero(self.words[at] == words)
                found[np.searchsorted(bounds, hits, side="right") - 1, at[hits]] = True
            style.append(shares)
            sizes.append(size)
            there.append(found)
        bits = [row.tobytes() for row in np.packbits(np.concatenate(there), axis=1)]
        shares = np.concatenate(style)
        columns = [
            pa.ListArray.from_arrays(pa.array(np.arange(len(shares) + 1) * _STYLE, pa.int32()), pa.array(shares.ravel())),
            pa.array(bits, pa.binary()),
            batch["lang"],
            batch["source"],
            pa.array(np.concatenate(sizes).astype(float)),
        ]
        return pa.RecordBatch.from_arrays(columns, ["style", "words", "lang", "source", "size"])

    def views(self, seen: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
        """Inputs of the text model and of the metadata model."""
        n = len(seen)
        style = np.array(seen["style"].to_pylist(), dtype=float).reshape(n, _STYLE)
        bits = np.frombuffer(b"".join(seen["words"].to_pylist()), dtype=np.uint8).reshape(n, -(-len(self.words) // 8))
        there = np.unpackbits(bits, axis=1, count=len(self.words)) if len(self.words) else np.zeros((n, 0))
        text = np.column_stack([np.clip((style - self.center) / self.spread, -8, 8), there])
        known = [
            np.array([(v or "") == value for v in values], dtype=float)
            for name in ("lang", "source")
            for values in [seen[name].to_pylist()]
            for value in self.values[name]
        ]
        length = np.log1p(seen["size"].to_numpy()) / 10
        return [text, np.column_stack([*known, length, length**2])]

    def fit(self, views: list[np.ndarray], labels: list[np.ndarray]) -> None:
        """Fits each view's model to its own labels; rows with the label NaN take no part."""
        rows = [np.flatnonzero(~np.isnan(y)) for y in labels]
        self.weights = [fit_logistic(x[r], y[r]) for x, y, r in zip(views, labels, rows, strict=True)]

    def calibrate(self, views: list[np.ndarray], good: np.ndarray) -> None:
        self.scales = [fit_logistic(_logit(x, w)[:, None], good) for x, w in zip(views, self.weights, strict=True)]

    def sure(self, seen: pa.RecordBatch) -> list[np.ndarray]:
        """For each model, the class (0 or 1) of the documents that it is sure about, and -1 for the others."""
        odds = (_logit(x, w) for x, w in zip(self.views(seen), self.weights, strict=True))
        least = np.log(SURE / (1 - SURE))
        return [np.where(np.abs(o) < least, -1, o > 0).astype(np.int32) for o in odds]

    def score(self, batch: pa.RecordBatch) -> np.ndarray:
        """Probability that each document is good."""
        odds = -np.log(self.prior / (1 - self.prior))  # both views hold the prior
        for x, w, scale in zip(self.views(self.describe(batch)), self.weights, self.scales, strict=True):
            odds = odds + _logit(_logit(x, w)[:, None], scale)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _telling_words(rows: DataFrame) -> list[int]:
    """Hashes of the words whose document share differs most between good and other rows (``good, text``)."""
    sizes = {r["good"]: r["count"] for r in rows.groupBy("good").count().collect()}
    if len(sizes) < 2:
        return []

    @returning_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good, row = batch["good"].to_numpy(), 0
            for _, size, words, bounds in described(batch["text"]):
                for k in range(len(size)):
                    found = np.unique(words[bounds[k] : bounds[k + 1]])
                    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(found), good[row + k]))], ["word", "good"])
                row += len(size)

    share = (F.col("bad") + F.col("fine")) / sum(sizes.values())
    spread = F.sqrt(share * (1 - share) * (1 / sizes[0] + 1 / sizes[1])) + 1e-9
    return [
        r["word"]
        for r in rows.mapInArrow(run, "word long, good int")
        .groupBy("word")
        .agg(F.count_if(F.col("good") == 0).alias("bad"), F.count_if(F.col("good") == 1).alias("fine"))
        .where(F.col("bad") + F.col("fine") >= WORD_DOCUMENTS)
        .orderBy(F.desc(F.abs(F.col("bad") / sizes[0] - F.col("fine") / sizes[1]) / spread), "word")
        .limit(WORDS)
        .collect()
    ]


def _frequent(docs: DataFrame, column: str) -> list[str]:
    value = F.coalesce(column, F.lit("")).alias("value")
    return [r["value"] for r in docs.groupBy(value).count().orderBy(F.desc("count"), "value").limit(VALUES).collect()]


def _sure_documents(seen: DataFrame, model: QualityModel) -> pa.Table:
    """Views of unlabelled documents that one model is sure about, with ``taught`` (the other one) and ``label``.

    Of each model and class, ``SURE_DOCUMENTS`` are drawn by a hash among all documents.
    """
    names = seen.columns

    @returning_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for teacher, label in enumerate(model.sure(batch) if len(batch) else ()):
                rows = np.flatnonzero(label >= 0)
                taught = pa.array(np.full(len(rows), 1 - teacher, dtype=np.int32))
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(rows)).columns, taught, pa.array(label[rows])], [*names, "taught", "label"])

    schema = seen.select("*", F.lit(0).alias("taught"), F.lit(0).alias("label")).schema
    draw = Window.partitionBy("taught", "label").orderBy("key")
    drawn = seen.mapInArrow(run, schema).withColumn("n", F.row_number().over(draw)).where(F.col("n") <= SURE_DOCUMENTS)
    return drawn.orderBy("taught", "label", "n").toArrow()


def fit_quality(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> QualityModel:
    """Fits the model on at most ``labelled`` labelled documents, picked by a hash of their id, and on all others.

    ``docs`` has ``doc_id, text, lang, source``; ``labels`` has ``doc_id, quality, toxic`` (0 or 1). A
    document is good if its quality is 1 and it isn't toxic. Labels without a document or quality are
    left out; of several labels for one document the worst counts, and of several rows with one id a single
    one is fitted. Labelled documents beyond the bound count as unlabelled.

    What the models see of each document is computed once and kept in the shared checkpoint folder, at about a
    hundred bytes a document; each round of co-training reads it again. The driver gets labelled documents and
    the drawn sure ones in this form only, never texts.
    """
    picked = (
        labels.where("quality is not null and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.min(((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) != 1)).cast("int")).alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(labelled)
    )
    known = docs.select("doc_id", "text", "lang", "source").join(F.broadcast(picked), "doc_id", "left")  # at most ``labelled`` rows
    held = F.pmod(F.xxhash64("doc_id", F.lit("held")), F.lit(4)) == 0  # for calibration
    model = QualityModel(_telling_words(known.where(F.col("good").isNotNull() & ~held).select("good", "text")), *(_frequent(docs, c) for c in ("lang", "source")))

    @returning_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = model.describe(batch)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keys), *seen.columns], [*keys, *seen.schema.names])

    keys = ["doc_id", "good", "held", "key"]
    rows = known.select("doc_id", "good", held.alias("held"), F.xxhash64("doc_id", "text").alias("key"), "text", "lang", "source")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    seen = reliable_checkpoint(rows.mapInArrow(run, f"doc_id {id_type}, good int, held boolean, key long, {VIEWS}"))

    sample = seen.where("good is not null").groupBy("doc_id").agg(F.min_by(F.struct(*seen.columns[1:]), "key").alias("row"))
    sample = sample.select("row.*").orderBy("key").toArrow()
    good = sample["good"].to_numpy().astype(float)
    apart = sample["held"].to_numpy().astype(bool)
    if len(good):
        style = np.array(sample["style"].to_pylist())
        model.center, model.spread = style.mean(axis=0), style.std(axis=0) + 1e-6
    model.prior = (good.sum() + 1) / (len(good) + 2)
    views = model.views(sample)
    fitted = np.where(apart, np.nan, good)
    model.fit(views, [fitted, fitted])
    free = seen.where("good is null").drop("doc_id", "good", "held")
    for _ in range(ROUNDS if len(good) else 0):
        drawn = _sure_documents(free, model)
        taught = drawn["taught"].to_numpy()
        more = [np.where(taught == k, drawn["label"].to_numpy(), np.nan) for k in (0, 1)]
        both = [np.concatenate(x) for x in zip(views, model.views(drawn), strict=True)]
        model.fit(both, [np.concatenate([fitted, y]) for y in more])
    rows = np.flatnonzero(apart) if len(set(good[apart])) == 2 else np.arange(len(good))
    model.calibrate([x[rows] for x in views], good[rows])
    return model


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """Adds ``quality_score`` (0 to 1) and ``kept`` (the score reaches ``threshold``) to every document.

    Null texts, languages and sources count as empty. Rows and other columns stay as they are; columns
    of the two names are replaced. A model fitted without labels scores all documents alike and keeps them.
    """
    rows = docs.drop("quality_score", "kept")
    names = rows.columns
    schema = rows.select("*", F.lit(0.0).alias("quality_score"), F.lit(True).alias("kept")).schema

    @returning_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(batch) if len(batch) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score), pa.array(score >= threshold - 1e-9)], [*names, "quality_score", "kept"])

    return rows.mapInArrow(run, schema)
