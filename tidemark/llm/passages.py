"""Long passages that repeat across documents, found through compact windows.

A text is read as its five-word shingles. For each of several hash functions, the smallest shingle
of a span splits it as in a Cartesian tree: the shingle and the span around it form one compact
window, which stands for every passage inside the span that contains the shingle. Two documents
that share a passage have windows with the same smallest shingle. Documents whose windows meet
under enough hash functions are compared on their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shingles import SHINGLE_WORDS, hashed_words, mix, shingles, text_slices, universal_hashes
from tidemark.llm.storage import written

HASHES = 8
ENOUGH_HASHES = 2
PASSAGE_WORDS = 50
SIMILARITY = 0.8
# Where a window lies: its document and the first bytes of the window and its shingle, and the window's end.
PLACE = ["doc_id", "begin", "at", "end"]
PLACE_TYPES = [np.int64, np.int32, np.int32, np.int32]


def _spread(values: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Marks values that the same text holds less than `width` places before."""
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.argsort(values, kind="stable")
    near = (values[order][1:] == values[order][:-1]) & (np.diff(order) < width) & (np.diff(texts[order]) == 0)
    out = np.zeros(len(values), bool)
    out[order[1:][near]] = True
    return out


def compact_windows(values: np.ndarray, offsets: np.ndarray, repeated: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """First place, place of the smallest value and end of every compact window of `width` or more.

    All texts go down their Cartesian trees together, one level at a time. Places marked as
    `repeated` are never a smallest value, so that periodic text gives few windows.
    """
    bits = np.uint64(max(1, int(len(values)).bit_length()))
    keyed = (values >> bits << bits) | np.arange(len(values), dtype=np.uint64)
    keyed[repeated] = np.iinfo(np.uint64).max
    keyed = np.append(keyed, np.iinfo(np.uint64).max)
    begins, ends = offsets[:-1], offsets[1:]
    found = []
    while True:
        wide = ends - begins >= width
        begins, ends = begins[wide], ends[wide]
        if not len(begins):
            break
        least = np.minimum.reduceat(keyed, np.stack([begins, ends], axis=1).ravel())[::2]
        real = least != np.iinfo(np.uint64).max
        begins, ends = begins[real], ends[real]
        places = (least[real] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        found.append((begins, places, ends))
        begins, ends = np.stack([begins, places + 1], axis=1).ravel(), np.stack([places, ends], axis=1).ravel()
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every document's windows: their shingle and the bytes from start to shingle to end.

    Where several texts of a slice have a window with one shingle, only the first of them goes on to
    meet other slices. The later ones meet the first and the one before them here: they carry that
    window along as partner_* and get a number of their own for `shingle`. So a shingle that very many
    documents have gives one row per slice to the tasks behind.
    """
    width = PASSAGE_WORDS - SHINGLE_WORDS + 1
    factors, terms = universal_hashes(HASHES, seed=2)
    for batch in text_slices(batches):
        hashes, firsts, lasts, words = hashed_words(batch.column("text"))
        values, offsets = shingles(hashes, words)
        repeated = _spread(values, offsets, width)
        doc_ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
        # a text of n words has n - 4 shingles: their places in the word arrays differ by text
        shift = words[:-1] - offsets[:-1]
        for k in range(HASHES):
            begins, places, ends = compact_windows(mix(values * factors[k] + terms[k]), offsets, repeated, width)
            text = np.searchsorted(offsets, places, side="right") - 1
            keys, docs = values[places] + np.uint64(k), doc_ids[text]
            place = [docs, firsts[begins + shift[text]], firsts[places + shift[text]], lasts[ends + shift[text] + SHINGLE_WORDS - 2]]
            order = np.lexsort((docs, keys))
            new_key = np.append(True, keys[order][1:] != keys[order][:-1])[:len(order)]
            new_doc = new_key | np.append(True, docs[order][1:] != docs[order][:-1])[:len(order)]
            at = np.arange(len(order))
            head = np.maximum.accumulate(np.where(new_key, at, 0))
            # the last window of the document before this one; the head's own windows have none
            before = np.maximum.accumulate(np.where(new_doc, at, 0)) - 1
            later = np.flatnonzero(before >= head)
            twice = later[before[later] > head[later]]
            alone = np.flatnonzero(before < head)
            rows = order[np.concatenate([alone, later, twice])]
            partners = order[np.concatenate([alone, before[later], head[twice]])]
            unmet = np.arange(len(rows)) < len(alone)
            shingle = np.where(unmet, keys[rows], mix(keys[rows] ^ mix(docs[rows].view(np.uint64))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingle.view(np.int64)), pa.array(np.full(len(rows), 1 << k, np.int32)),
                 *(pa.array(c[rows].astype(t)) for c, t in zip(place, PLACE_TYPES, strict=True)),
                 *(pa.array(c[partners].astype(t), mask=unmet) for c, t in zip(place, PLACE_TYPES, strict=True))],
                ["shingle", "hash", *PLACE, *(f"partner_{c}" for c in PLACE)])


def _matching(values: np.ndarray, others: np.ndarray) -> Iterator[tuple[int, int]]:
    """Spans of `values` that agree with `others` to SIMILARITY or more and are long enough."""
    order = np.argsort(others, kind="stable")
    at = np.minimum(np.searchsorted(others[order], values), max(len(others) - 1, 0))
    same = np.flatnonzero(others[order][at] == values) if len(others) else np.zeros(0, np.int64)
    if not len(same):
        return
    cuts = np.flatnonzero(np.diff(same) > 1)
    runs = zip(same[np.concatenate([[0], cuts + 1])], same[np.concatenate([cuts, [len(same) - 1]])] + 1, strict=True)
    spans: list[list[int]] = []
    for begin, end in runs:
        spans.append([int(begin), int(end), int(end - begin)])
        while len(spans) > 1:
            matched = spans[-2][2] + spans[-1][2]
            length = spans[-1][1] - spans[-2][0]
            if matched < SIMILARITY * (2 * length - matched):
                break
            spans[-2:] = [[spans[-2][0], spans[-1][1], matched]]
    for begin, end, _ in spans:
        if end - begin >= PASSAGE_WORDS - SHINGLE_WORDS + 1:
            yield begin, end


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the parts of two texts in which windows met and gives the passages they share."""
    for batch in text_slices(batches, "part"):
        hashes, firsts, lasts, words = hashed_words(batch.column("part"))
        values, offsets = shingles(hashes, words)
        others, bounds = shingles(*(lambda x: (x[0], x[3]))(hashed_words(batch.column("first_part"))))
        rows = []
        for i, (doc_id, first_doc_id, begin) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("doc_id", "first_doc_id", "begin")), strict=True)):
            if words[i + 1] - words[i] < PASSAGE_WORDS:
                continue
            for a, b in _matching(values[offsets[i]:offsets[i + 1]], others[bounds[i]:bounds[i + 1]]):
                a, b = a + words[i], b + words[i] + SHINGLE_WORDS - 2
                rows.append((doc_id, begin + int(firsts[a]), begin + int(lasts[b]), int(b - a) + 1, first_doc_id))
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                         ["doc_id", "begin", "end", "n_words", "first_doc_id"])


def _part(text: str, begin: str, end: str) -> Column:
    """Bytes `begin` to `end` of a text column."""
    return F.expr(f"substring(cast({text} as binary), {begin} + 1, {end} - {begin})")


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Passages of PASSAGE_WORDS words or more that a document with a smaller id has as well.

    Two passages are the same if their five-word shingles agree to SIMILARITY or more. `documents`
    needs doc_id (long) and text. Returns doc_id, begin and end (bytes of the UTF-8 text), n_words
    and first_doc_id, an earlier document that has the passage. Passages of one document may overlap.
    Repeats inside one document, null ids, null texts and texts of fewer words give no rows.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    places = ", ".join(f"{c} {t}" for c, t in zip(PLACE, ["long", "int", "int", "int"], strict=True))
    windows = documents.mapInArrow(_windows, f"shingle long, hash int, {places}, partner_{places.replace(', ', ', partner_')}")
    # each window meets the first document with its shingle and the one before its own, never all of them
    in_order = Window.partitionBy("shingle").orderBy("doc_id", "begin")
    partner = F.when(F.col("partner_doc_id").isNotNull(), F.struct(*[F.col(f"partner_{c}").alias(c) for c in PLACE]))
    found = windows.select("shingle", "hash", *PLACE, partner.alias("partner"), F.first(F.struct(*PLACE)).over(in_order).alias("earliest"),
                           F.lag(F.struct(*PLACE)).over(in_order).alias("previous"))
    met = (found.select("hash", *PLACE, F.explode(F.array_distinct(F.array("partner", "earliest", "previous"))).alias("first"))
           .where("first.doc_id < doc_id")
           .withColumn("before", F.expr("least(at - begin, first.at - first.begin)"))
           .withColumn("after", F.expr("least(end - at, first.end - first.at)")))
    pairs = written(met.groupBy("doc_id", F.col("first.doc_id").alias("first_doc_id")).agg(
        F.bit_count(F.expr("bit_or(hash)")).alias("hashes"),
        F.min(F.expr("at - before")).alias("begin"), F.max(F.expr("at + after")).alias("end"),
        F.min(F.expr("first.at - before")).alias("first_begin"), F.max(F.expr("first.at + after")).alias("first_end"))
        .where(F.col("hashes") >= ENOUGH_HASHES).drop("hashes"), "passage-pairs")
    needed = pairs.select("doc_id").union(pairs.select("first_doc_id")).distinct()
    texts = written(documents.join(needed, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "passage-texts")
    parts = (pairs.join(texts, "doc_id").withColumn("part", _part("text", "begin", "end")).drop("text", "end")
             .join(texts.withColumnRenamed("doc_id", "first_doc_id"), "first_doc_id")
             .withColumn("first_part", _part("text", "first_begin", "first_end")))
    return parts.select("doc_id", "first_doc_id", "begin", "part", "first_part").mapInArrow(
        _verified, "doc_id long, begin long, end long, n_words int, first_doc_id long")


def without_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """`documents` with the given passages (doc_id, begin, end) cut out of their texts.

    All columns and rows stay; n_chars, where there is one, follows the new text. A document whose
    whole text repeats keeps an empty text.
    """
    spans = written(passages.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("_spans")), "spans")
    kept = F.expr("""aggregate(_spans, struct(cast(0 as bigint) as done, cast('' as binary) as text),
        (s, x) -> struct(greatest(s.done, x.end) as done,
                         concat(s.text, substring(_bytes, int(s.done) + 1, int(greatest(x.begin - s.done, 0)))) as text),
        s -> decode(concat(s.text, substring(_bytes, int(s.done) + 1)), 'UTF-8'))""")
    out = (documents.join(spans, "doc_id", "left").withColumn("_bytes", F.col("text").cast("binary"))
           .withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(kept)))
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(
            F.length("text").cast(documents.schema["n_chars"].dataType)))
    return out.select(documents.columns)
