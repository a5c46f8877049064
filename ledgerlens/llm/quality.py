"""Quality classifier trained on two views of a page that teach each other.

The text view sees which short byte sequences a text is made of.  The metadata
view sees the page's source, language and layout figures.  Both start from the
labelled documents of a bounded sample.  In each round, every view labels the
unlabelled documents that it is sure of, and the other view trains on them too.
Held-out labels then calibrate each view, and a document's quality is the
combined probability of both.  Toxic language is learned from the same two views
in the same way, because a toxic text can be well written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.shipping import ship_by_value
from ledgerlens.llm.arrow_text import BYTE_CODES, IS_SPACE, LOWER, mix64, text_chunks
from ledgerlens.plans.storage import materialize

ship_by_value(__name__)

# Documents that the training sample holds, labelled or not.
SAMPLE_DOCS = 20_000
ROUNDS = 3
# A view passes on documents that it gives at least this probability of either class.
SURE = 0.99
BUCKETS = 1024
TRIGRAM = 3
PLACES = 32
# Rows whose weighted copy a training step holds at once.
FIT_ROWS = 2048
# Labels that are learned, each with the probability that documents get when it cannot be.
TARGETS = {"quality": 1.0, "toxic": 0.0}
SCORES = "doc_id long, text_quality double, metadata_quality double, quality double, toxic double"


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Share of each hashed three-byte sequence in each row, square-rooted."""
    rows = len(offsets) - 1
    if len(data) < TRIGRAM:
        return np.zeros((rows, BUCKETS), np.float32)
    codes = BYTE_CODES[LOWER[data]]
    grams = codes[:-2] + codes[1:-1] * np.uint64(3) + codes[2:] * np.uint64(5)
    bucket = (mix64(grams) >> np.uint64(54)).astype(np.int64)
    row = np.repeat(np.arange(rows), np.diff(offsets))
    whole = row[:-2] == row[2:]
    counts = np.bincount(row[:-2][whole] * BUCKETS + bucket[whole], minlength=rows * BUCKETS).reshape(rows, BUCKETS)
    return np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True))).astype(np.float32)


def _places(names: list[str | None]) -> np.ndarray:
    """One of ``PLACES`` columns set for each name."""
    out = np.zeros((len(names), PLACES), np.float32)
    for i, name in enumerate(names):
        codes = BYTE_CODES[np.frombuffer((name or "").encode(), np.uint8)]
        out[i, int((codes * np.arange(1, 2 * len(codes), 2, dtype=np.uint64)).sum(dtype=np.uint64) >> np.uint64(59))] = 1
    return out


def metadata_features(data: np.ndarray, offsets: np.ndarray, sources: list, langs: list) -> np.ndarray:
    """Source, language, length, and the make-up of lines, words and characters of each row."""
    lengths = np.diff(offsets).astype(np.float64)

    def share(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(1, lengths)

    space = IS_SPACE[data]
    letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z")) | (data >= 128)
    digit = (data >= ord("0")) & (data <= ord("9"))
    repeated = np.zeros(len(data), bool)
    repeated[1:] = data[1:] == data[:-1]
    kinds = [space, letter, digit, ~(space | letter | digit), data == 10, (data >= 65) & (data <= 90), repeated]
    shares = np.stack([share(k) for k in kinds], axis=1)
    figures = np.column_stack([np.log1p(lengths) / 10, np.log1p(lengths) ** 2 / 100, np.sqrt(shares), shares])
    return np.concatenate([figures.astype(np.float32), _places(sources), _places(langs)], axis=1)


def _views(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, text features, metadata features) of the chunks of (id, source, lang, text)."""
    sources, langs = batch.column(1).to_pylist(), batch.column(2).to_pylist()
    for first, data, offsets in text_chunks(batch.column(3)):
        end = first + len(offsets) - 1
        yield first, end, text_features(data, offsets), metadata_features(data, offsets, sources[first:end], langs[first:end])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, text, meta in _views(batch):
            packed = [pa.array([row.tobytes() for row in view.astype(np.float16)], pa.binary()) for view in (text, meta)]
            yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], *packed], names=["id", "text_view", "meta_view"])


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method; the last weight is the constant."""
    w, keep = np.zeros(x.shape[1] + 1), np.full(x.shape[1] + 1, ridge)
    keep[-1] = 1e-3
    for _ in range(steps):
        slope, curve = -keep * w, np.diag(keep)
        for first in range(0, len(x), FIT_ROWS):
            rows = x[first : first + FIT_ROWS]
            rows = np.column_stack([rows, np.ones(len(rows), x.dtype)])
            p = _chance(rows @ w)
            slope += rows.T @ (y[first : first + FIT_ROWS] - p)
            curve += (rows * (p * (1 - p) + 1e-6)[:, None]).T @ rows
        step = np.linalg.solve(curve, slope)
        w = w + step
        if np.abs(step).max() < 1e-3:
            break
    return w


def _raw(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]


def _chance(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def co_train(views: list[np.ndarray], labels: np.ndarray, rounds: int = ROUNDS, sure: float = SURE) -> dict | None:
    """Two calibrated views and their combination, from labels 1, 0 and -1 (none); None without both classes."""
    known = np.flatnonzero(labels >= 0)
    held, taught = known[::4], np.delete(known, np.s_[::4])
    if min(np.bincount(labels[held], minlength=2)[:2].min(), np.bincount(labels[taught], minlength=2)[:2].min()) < 1:
        return None
    free = np.flatnonzero(labels < 0)
    extra = [np.full(len(labels), -1), np.full(len(labels), -1)]
    for turn in range(rounds + 1):
        weights, levels = [], []
        for view, own in zip(views, extra, strict=True):
            rows = np.concatenate([taught, np.flatnonzero(own >= 0)])
            w = fit_logistic(view[rows], np.where(own[rows] >= 0, own[rows], labels[rows]))
            weights.append(w)
            levels.append(fit_logistic(_raw(view[held], w)[:, None], labels[held]))
        if turn < rounds and len(free):
            for k in (0, 1):
                p = _chance(_raw(_raw(views[k][free], weights[k])[:, None], levels[k]))
                extra[1 - k][free] = np.where(p >= sure, 1, np.where(p <= 1 - sure, 0, -1))
    z = np.column_stack([_raw(_raw(v[held], w)[:, None], c) for v, w, c in zip(views, weights, levels, strict=True)])
    return {"weights": weights, "levels": levels, "both": fit_logistic(z, labels[held])}


def _chances(model: dict | None, views: list[np.ndarray], otherwise: float) -> list[np.ndarray]:
    """Probabilities by the first view, by the second and by both; ``otherwise`` without a model."""
    if model is None:
        return [np.full(len(views[0]), otherwise)] * 3
    z = np.column_stack([_raw(_raw(v, w)[:, None], c) for v, w, c in zip(views, model["weights"], model["levels"], strict=True)])
    return [_chance(z[:, 0]), _chance(z[:, 1]), _chance(_raw(z, model["both"]))]


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for batch in batches:
            for first, end, *views in _views(batch):
                quality, toxic = (_chances(models[t], views, otherwise) for t, otherwise in TARGETS.items())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], *map(pa.array, [*quality, toxic[2]])],
                    names=["doc_id", "text_quality", "metadata_quality", "quality", "toxic"],
                )

    return run


def _drawn(rows: DataFrame, key: str, size: int, wanted: int) -> DataFrame:
    """About ``wanted`` of each ``size`` rows, drawn by a hash of their key."""
    return rows.where(F.pmod(F.xxhash64(key), F.lit(max(1, size))) < wanted)


def score_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS, rounds: int = ROUNDS) -> DataFrame:
    """``doc_id, text_quality, metadata_quality, quality, toxic`` of every document.

    The first three figures are probabilities of good quality, the last one is
    that of toxic language.  ``labels`` has ``doc_id``, ``quality`` (1 good, 0
    bad) and, if known, ``toxic`` (1 toxic, 0 not) for some of the documents.
    About ``sample_docs`` documents, drawn by a hash of their id, train the
    models on the driver; all others are only scored.  At least half of them are
    labelled, if there are so many, however few of all documents have labels.
    Null sources, languages and texts are valid: a missing text counts as empty.
    A label of which the sample lacks one class cannot be learned: all qualities
    are then 1, or ``toxic`` is 0.
    """
    rows = docs.select("doc_id", "source", "lang", "text")
    given = [F.max(F.when(F.col(t).isin(0, 1), F.col(t))).alias(t) for t in TARGETS if t in labels.columns]
    any_label = F.coalesce(*[t for t in TARGETS if t in labels.columns])
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(*given).where(any_label.isNotNull())
    found = docs.select("doc_id")
    marked = materialize(found.join(marks, F.col("doc_id") == F.col("id")).drop("doc_id"))
    total, labelled = max(1, docs.count()), marked.count()
    taught = max(sample_docs // 2, sample_docs * labelled // total)
    known = _drawn(marked, "id", labelled, taught).toArrow().to_pylist()
    free = _drawn(found, "doc_id", total - labelled, sample_docs - min(labelled, taught))
    free = free.join(marks, F.col("doc_id") == F.col("id"), "left_anti").toArrow()["doc_id"].to_pylist()
    wanted = docs.sparkSession.createDataFrame([(i,) for i in {*free, *(k["id"] for k in known)} - {None}], "id long")
    sample = rows.join(F.broadcast(wanted), F.col("doc_id") == F.col("id"), "left_semi")
    views = sample.mapInArrow(_features, "id long, text_view binary, meta_view binary").toArrow()
    ids = views["id"].to_pylist()
    order = np.argsort(np.array(ids, np.int64), kind="stable")
    models = dict.fromkeys(TARGETS)
    if len(order):
        stacked = []
        for name in ("text_view", "meta_view"):
            packed = views[name].combine_chunks()
            stacked.append(np.stack([np.frombuffer(packed[int(i)].as_buffer(), np.float16) for i in order]).astype(np.float32))
        del views, packed
        for target in TARGETS:
            given = {k["id"]: k[target] for k in known if k.get(target) in (0, 1)}
            truth = np.array([given.get(i, -1) for i in ids], np.int64)[order]
            models[target] = co_train(stacked, truth, rounds)
    if not any(models.values()):
        good, toxic = map(F.lit, TARGETS.values())
        return docs.select(
            "doc_id", good.alias("text_quality"), good.alias("metadata_quality"), good.alias("quality"), toxic.alias("toxic")
        )
    return rows.mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(models)), SCORES)
