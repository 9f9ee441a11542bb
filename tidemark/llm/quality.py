"""Document quality by co-training a text classifier and a metadata classifier.

The text view sees a document's words and its share of symbols, repeats and the like; the metadata
view sees source, language and length. Each view labels documents that it is sure of for the other
over several rounds. Their calibrated answers are then combined to score every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shingles import distinct_per_text, hashed_words, text_bytes, text_slices
from tidemark.llm.storage import small_hashes, written

BUCKETS = 1 << 18
LABELLED, EXCHANGED = 12_000, 4_000
ROUNDS = 3
SURE = 0.97
PASSES = 120
METADATA_BUCKETS = 1 << 10
LEAST_SCORE = 0.35


@dataclass
class View:
    """A sparse logistic regression: weights of present features, and of dense ones."""

    sparse: np.ndarray
    dense: np.ndarray
    bias: float = 0.0

    def margins(self, indices: np.ndarray, offsets: np.ndarray, dense: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(self.sparse[indices])])
        return sums[offsets[1:]] - sums[offsets[:-1]] + dense @ self.dense + self.bias


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _fit(indices: np.ndarray, offsets: np.ndarray, dense: np.ndarray, targets: np.ndarray, size: int) -> View:
    """Full passes of Adagrad with a soft threshold, which leaves words without evidence at zero."""
    view = View(np.zeros(size), np.zeros(dense.shape[1]))
    seen = np.bincount(indices, minlength=size)
    rows = np.repeat(np.arange(len(targets)), np.diff(offsets))
    squares, dense_squares, bias_square = np.full(size, 1e-8), np.full(dense.shape[1], 1e-8), 1e-8
    n = max(1, len(targets))
    for _ in range(PASSES):
        error = _sigmoid(view.margins(indices, offsets, dense)) - targets
        slope = np.bincount(indices, error[rows], size) / n
        squares += slope * slope
        rate = 0.5 / np.sqrt(squares)
        moved = view.sparse - rate * slope
        view.sparse = np.where(seen >= 3, np.sign(moved) * np.maximum(np.abs(moved) - rate * 4e-4, 0), 0.0)
        slope = dense.T @ error / n
        dense_squares += slope * slope
        view.dense -= 0.5 * slope / np.sqrt(dense_squares)
        bias_square += error.mean() ** 2
        view.bias -= 0.5 * error.mean() / np.sqrt(bias_square)
    return view


def _text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word buckets with their offsets, and dense measures between 0 and about 1."""
    hashes, _, _, words = hashed_words(column)
    indices, offsets = distinct_per_text((hashes % np.uint64(BUCKETS)).astype(np.int64), words)
    data, at = text_bytes(column)
    kinds = np.zeros(256, np.int64)
    kinds[[*range(48, 58)]] = 1
    kinds[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:!?'\"()-"]] = 2
    kinds[[ord(c) for c in ".,;:!?'\"()-"]] = 3
    kinds[[ord("\n")]] = 4
    size = np.maximum(np.diff(at), 1)
    shares = [np.diff(np.concatenate([[0], np.cumsum(kinds[data] == k)])[at]) / size for k in (1, 2, 3, 4)]
    n_words = np.maximum(np.diff(words), 1)
    distinct = np.diff(offsets) / n_words ** 0.75
    dense = [*(np.minimum(s * 10, 1) for s in shares), np.minimum(distinct, 2), size / n_words / 10,
             np.log1p(n_words) / 10, n_words < 20]
    return indices, offsets, np.minimum(np.stack(dense, axis=1).astype(float), 5)


def _metadata_features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of source and language, and the length on a logarithmic scale."""
    columns = []
    for name in ("source", "lang"):
        hashes, _, _, offsets = hashed_words(batch.column(name))
        keys = np.zeros(batch.num_rows, np.int64)
        full = np.diff(offsets) > 0
        keys[full] = (hashes[offsets[:-1][full]] % np.uint64(METADATA_BUCKETS // 2)).astype(np.int64)
        columns.append(keys + METADATA_BUCKETS // 2 * (name == "lang"))
    length = np.log1p(np.maximum(np.nan_to_num(batch.column("n_chars").cast(pa.float64()).to_numpy(zero_copy_only=False)), 0)) / 10
    indices = np.stack(columns, axis=1).ravel()
    return indices, np.arange(0, len(indices) + 1, 2), np.stack([length, length ** 2, length < 0.5], axis=1).astype(float)


def _chosen(features: tuple, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    indices, offsets, dense = features
    parts = [indices[offsets[i]:offsets[i + 1]] for i in rows]
    return (np.concatenate(parts) if parts else indices[:0],
            np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64), dense[rows])


@dataclass
class QualityModel:
    """Both views and the weights that combine their margins into one calibrated score."""

    text: View
    metadata: View
    combined: np.ndarray

    def scores(self, batch: pa.RecordBatch) -> np.ndarray:
        margins = [self.text.margins(*_text_features(batch.column("text"))),
                   self.metadata.margins(*_metadata_features(batch))]
        return _sigmoid(np.stack([*margins, np.ones(batch.num_rows)], axis=1) @ self.combined)


def _calibrated(margins: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Logistic regression of the targets on margins (with a column of ones), by Newton steps."""
    weights = np.zeros(margins.shape[1])
    for _ in range(30):
        p = _sigmoid(margins @ weights)
        curve = (margins * (p * (1 - p))[:, None]).T @ margins + 1e-2 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, margins.T @ (p - targets) + 1e-2 * weights)
    return weights


def _joined(a: tuple, b: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features of the rows of `a`, then those of `b`."""
    return np.concatenate([a[0], b[0]]), np.concatenate([a[1], a[1][-1] + b[1][1:]]), np.concatenate([a[2], b[2]])


def train(documents: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Co-trains both views on at most LABELLED rows of `labels`, those with the smallest hashes of their ids.

    In every round each view looks at all other documents and labels those it is sure of; at most
    EXCHANGED of them teach the other view. A document is acceptable if its quality is 1 and it is
    not toxic. A fifth of the labelled rows is kept for calibration. None if no labelled document
    exists or all have one answer.
    """
    documents = documents.select("doc_id", "text", "source", "lang", "n_chars")
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min(F.expr("int(quality = 1 and coalesce(toxic, 0) = 0)")).alias("by_text"))
    known = small_hashes(known, F.xxhash64("doc_id"), LABELLED).orderBy(F.xxhash64("doc_id")).limit(LABELLED)
    known = written(known.withColumn("by_metadata", F.col("by_text")), "labelled")
    views, (good, _) = _features_of(documents, known)
    if len(np.unique(good)) < 2:
        return None
    rows = np.arange(len(good))
    held, learned = rows[::5], np.delete(rows, np.s_[::5])
    if len(np.unique(good[held])) < 2 or len(np.unique(good[learned])) < 2:
        held = learned = rows
    sizes = (BUCKETS, METADATA_BUCKETS)
    taught = [_chosen(view, learned) for view in views]
    models = [_fit(*features, good[learned], size) for features, size in zip(taught, sizes, strict=True)]
    ones = np.ones(len(held))
    for turn in range(1, ROUNDS):
        scales = [_calibrated(np.stack([m.margins(*_chosen(view, held)), ones], axis=1), good[held])
                  for m, view in zip(models, views, strict=True)]
        sure = written(_sure_labels(documents, models, scales).join(F.broadcast(known.select("doc_id")), "doc_id", "left_anti"), "sure-labels")
        order = F.xxhash64("doc_id", F.lit(turn))
        drawn, said = _features_of(documents, small_hashes(sure, order, EXCHANGED).orderBy(order).limit(EXCHANGED))
        if not len(said[0]):
            break
        models = []
        for k, size in enumerate(sizes):
            told = np.flatnonzero(~np.isnan(said[1 - k]))
            models.append(_fit(*_joined(taught[k], _chosen(drawn[k], told)), np.concatenate([good[learned], said[1 - k][told]]), size))
    margins = np.stack([*(m.margins(*_chosen(view, held)) for m, view in zip(models, views, strict=True)), ones], axis=1)
    return QualityModel(*models, _calibrated(margins, good[held]))


def _sure_labels(documents: DataFrame, models: list[View], scales: list[np.ndarray]) -> DataFrame:
    """doc_id, by_text and by_metadata of documents that a view is sure of: 1 good, 0 poor, null if unsure."""
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            said = []
            for model, scale, features in zip(models, scales, (_text_features(batch.column("text")), _metadata_features(batch)), strict=True):
                chance = _sigmoid(model.margins(*features) * scale[0] + scale[1])
                said.append(pa.array((chance > 0.5).astype(np.int32), mask=(chance < SURE) & (chance > 1 - SURE)))
            found = pa.RecordBatch.from_arrays([batch.column("doc_id"), *said], ["doc_id", "by_text", "by_metadata"])
            yield found.filter(pa.array(said[0].is_valid().to_numpy(False) | said[1].is_valid().to_numpy(False)))

    return documents.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(label, "doc_id long, by_text int, by_metadata int")


def _features_of(documents: DataFrame, labelled: DataFrame) -> tuple[list[tuple], list[np.ndarray]]:
    """Features of both views for the documents in `labelled`, a small table, and their labels by view."""
    # the ids are few, so documents are filtered where they are read
    sample = documents.join(F.broadcast(labelled), "doc_id").mapInArrow(
        _sampled, "doc_id long, by_text int, by_metadata int, words array<int>, text_dense array<double>,"
                  " tags array<int>, tag_dense array<double>").orderBy("doc_id").toArrow()
    said = [sample.column(name).cast(pa.float64()).to_numpy(zero_copy_only=False) for name in ("by_text", "by_metadata")]
    views = []
    for sparse, dense in (("words", "text_dense"), ("tags", "tag_dense")) if sample.num_rows else ():
        lists = sample.column(sparse).combine_chunks()
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        views.append((flat, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64),
                      np.stack(sample.column(dense).to_pylist()).astype(float)))
    return views, said


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of both views for every row, to train on."""
    for batch in text_slices(batches):
        columns = [batch.column(name) for name in ("doc_id", "by_text", "by_metadata")]
        for indices, offsets, dense in (_text_features(batch.column("text")), _metadata_features(batch)):
            columns.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(indices, pa.int32())))
            columns.append(pa.array(list(dense), pa.list_(pa.float64())))
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "by_text", "by_metadata", "words", "text_dense", "tags", "tag_dense"])


def _scores(model: QualityModel | None, batch: pa.RecordBatch) -> np.ndarray:
    found = model.scores(batch) if model else np.ones(batch.num_rows)
    found[np.diff(hashed_words(batch.column("text"))[3]) == 0] = 0.0
    return found


def score_quality(documents: DataFrame, labels: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """Scores every document between 0 (reject) and 1 (clean).

    `documents` needs doc_id, text, source, lang and n_chars; `labels` needs doc_id, quality and
    toxic. Returns one row per input row: doc_id, score and kept (score >= `least`). Null columns
    count as absent; a document without words has score 0 and is rejected. Without labels of both
    kinds all other documents score 1. An empty table gives no rows.
    """
    model = train(documents, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = _scores(model, batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found), pa.array(found >= least)], ["doc_id", "score", "kept"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "source", "lang", "n_chars").mapInArrow(
        score, "doc_id long, score double, kept boolean")


def keep_good(documents: DataFrame, labels: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """The rows of `documents` that `score_quality` keeps, with all their columns."""
    model = train(documents, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield batch.filter(pa.array(_scores(model, batch) >= least))

    return documents.mapInArrow(keep, documents.schema)
