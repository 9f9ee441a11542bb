"""Language identification by a convolutional network over bytes.

Filters of several widths slide over windows of one-hot bytes; each filter's largest answer in a
window goes to a softmax layer. As inputs are one-hot, a filter is a table from byte to weight and
applying it takes look-ups only. Training runs in numpy on a bounded sample of labelled documents;
every window of every text is then scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shingles import text_bytes, text_slices

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
SAMPLE_DOCUMENTS = 8_000
SAMPLE_CHARS = 4 * WINDOW
STEPS, BATCH, RATE = 1_500, 64, 0.01
WINDOWS_AT_ONCE = 64


class ByteNetwork:
    """Filters and output layer; `languages` names the outputs."""

    def __init__(self, languages: list[str]) -> None:
        draw = np.random.default_rng(0)
        self.languages = languages
        self.filters = [draw.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.output = draw.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def answers(self, windows: np.ndarray) -> list[np.ndarray]:
        """Of each width, every filter's answer at every place of every window."""
        out = []
        for width, table in zip(WIDTHS, self.filters, strict=True):
            places = windows.shape[1] - width + 1
            total = table[0][windows[:, :places]]
            for k in range(1, width):
                total += table[k][windows[:, k:k + places]]
            out.append(total)
        return out

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Per window of WINDOW bytes, the probability of each language."""
        parts = []
        for begin in range(0, len(windows), WINDOWS_AT_ONCE):
            pooled = np.concatenate([a.max(axis=1) for a in self.answers(windows[begin:begin + WINDOWS_AT_ONCE])], axis=1)
            parts.append(_softmax(np.maximum(pooled, 0) @ self.output + self.bias))
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)), np.float32)

    def train(self, windows: np.ndarray, targets: np.ndarray) -> None:
        """Adam over random batches; only the winning place of a filter passes its error on."""
        draw = np.random.default_rng(1)
        weights = [*self.filters, self.output, self.bias]
        means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
        for step in range(1, STEPS + 1):
            rows = draw.integers(0, len(windows), BATCH)
            batch = windows[rows]
            answers = self.answers(batch)
            won = [a.argmax(axis=1) for a in answers]
            pooled = np.concatenate([np.take_along_axis(a, w[:, None], 1)[:, 0] for a, w in zip(answers, won, strict=True)], axis=1)
            active = np.maximum(pooled, 0)
            error = _softmax(active @ self.output + self.bias)
            error[np.arange(BATCH), targets[rows]] -= 1
            error /= BATCH
            back = (error @ self.output.T) * (pooled > 0)
            slopes = []
            for i, (width, places) in enumerate(zip(WIDTHS, won, strict=True)):
                slope = np.zeros_like(self.filters[i])
                passed = back[:, i * FILTERS:(i + 1) * FILTERS]
                for k in range(width):
                    seen = np.take_along_axis(batch, places + k, 1)
                    np.add.at(slope[k], (seen, np.arange(FILTERS)[None]), passed)
                slopes.append(slope)
            slopes += [active.T @ error, error.sum(axis=0)]
            for w, g, m, v in zip(weights, slopes, means, squares, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)


def _softmax(values: np.ndarray) -> np.ndarray:
    out = np.exp(values - values.max(axis=1, keepdims=True))
    return out / out.sum(axis=1, keepdims=True)


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows, the last of a text filled up with zero bytes; windows per text."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    firsts = np.concatenate([[0], np.cumsum(counts)])
    out = np.zeros(int(firsts[-1]) * WINDOW, np.uint8)
    out[np.arange(len(data)) + np.repeat(firsts[:-1] * WINDOW - offsets[:-1], sizes)] = data
    return out.reshape(-1, WINDOW), counts


def train_network(labelled: DataFrame) -> ByteNetwork | None:
    """Trains on at most SAMPLE_DOCUMENTS rows of `labelled` (doc_id, text, lang), chosen by hash.

    Of each text a stretch of SAMPLE_CHARS characters from anywhere in it serves as example. Null labels,
    null texts and texts without letters are left out; None if nothing is left.
    """
    labelled = labelled.where("lang is not null").select("lang", "text", F.xxhash64("doc_id").alias("order"))
    # only about twice as many rows as needed are sorted, however large the table is
    share = 2 * SAMPLE_DOCUMENTS / max(labelled.count(), 1)
    if share < 1:
        labelled = labelled.where(F.col("order") < int(2**64 * share) - 2**63)
    start = F.pmod(F.xxhash64("order"), F.greatest(F.char_length("text") - SAMPLE_CHARS + 1, F.lit(1))) + 1
    rows = (labelled.where(F.col("text").rlike(r"\p{L}"))
            .select("order", "lang", F.substring("text", start.cast("int"), F.lit(SAMPLE_CHARS)).alias("text"))
            .orderBy("order", "lang", "text").limit(SAMPLE_DOCUMENTS).toArrow())
    if not rows.num_rows:
        return None
    languages = sorted(set(rows.column("lang").to_pylist()))
    windows, counts = _windows(*text_bytes(rows.column("text").combine_chunks()))
    targets = np.repeat([languages.index(x) for x in rows.column("lang").to_pylist()], counts)
    network = ByteNetwork(languages)
    network.train(windows, targets)
    return network


def _predicted(network: ByteNetwork | None, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Label and score of every text; `und` and 0 where there is no letter or no network."""
    text = column.cast(pa.large_string()).fill_null("")
    lettered = pc.match_substring_regex(text, r"\pL").to_numpy(zero_copy_only=False)
    names, scores = np.full(len(text), "und", object), np.zeros(len(text))
    if network and lettered.any():
        windows, counts = _windows(*text_bytes(text))
        chances = network.probabilities(windows).astype(float)
        rows = np.flatnonzero(counts)
        firsts = np.concatenate([[0], np.cumsum(counts[rows])[:-1]])
        evidence = np.add.reduceat(np.log(chances + 1e-9), firsts, axis=0).argmax(axis=1)
        means = np.add.reduceat(chances, firsts, axis=0) / counts[rows, None]
        names[rows] = np.array(network.languages, object)[evidence]
        scores[rows] = np.clip(means[np.arange(len(rows)), evidence], 0, 1)
        names[~lettered], scores[~lettered] = "und", 0.0
    return names, scores


def identify_languages(documents: DataFrame, held_out: Column) -> DataFrame:
    """Predicts the language of every whole text.

    `documents` needs doc_id, text and lang; a label serves for training only where it is not null
    and `held_out` is false, and never in a prediction. Returns one row per input row: doc_id,
    held_out, lang_pred (a learned label; `und` if the text is null or has no letter, or if there
    is nothing to learn from) and score (mean probability over the text's windows; 0 for `und`).
    An empty table gives no rows.
    """
    network = train_network(documents.where(~held_out))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            names, scores = _predicted(network, batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(names, pa.string()), pa.array(scores)],
                ["doc_id", "held_out", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), "text").mapInArrow(
        predict, "doc_id long, held_out boolean, lang_pred string, score double")


def keep_identified(documents: DataFrame) -> DataFrame:
    """The rows of `documents` whose text is in a language that can be told, with all columns.

    Texts without letters go; so do all texts if no row has a label to learn from.
    """
    network = train_network(documents)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield batch.filter(pa.array(_predicted(network, batch.column("text"))[0] != "und", pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
