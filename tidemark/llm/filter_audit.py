"""How document filters interact: what each would remove in every order of applying them.

Every document fails some of five filters. Counting documents per set of failed filters is enough to
work out any order of the filters, because the counts add up. Four filters look at the text alone. The
fifth looks for an equal text with a smaller doc_id: a counting Bloom filter over hashes of all texts
first clears those that are surely unique, and only the others are grouped by their whole text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shingles import mix, universal_hashes

FILTERS = "ABCDE"
MIN_WORDS = 200
SLOTS_PER_TEXT = 8
HASHES = 3
# Slots of one row of the stored filter, and of the whole one: it takes 128 MB at most. Past some
# 10**8 texts it clears fewer of them, and more texts take part in the exact comparison.
SEGMENT_SLOTS = 1 << 20
MOST_SLOTS = 1 << 30
FLUSH_TEXTS = 1 << 18


def _slots(hashes: np.ndarray, slots: int) -> np.ndarray:
    """HASHES slots for each text hash, one column per text."""
    factors, terms = universal_hashes(HASHES, seed=3)
    return (mix(hashes.view(np.uint64)[None] * factors[:, None] + terms[:, None]) & np.uint64(slots - 1)).astype(np.int64)


def _sketch(slots: int):
    """Slots that the texts of a task hit, by segment; a slot hit more than once is named twice."""
    def flush(hashes: list[np.ndarray]) -> pa.RecordBatch:
        texts, copies = np.unique(np.concatenate(hashes), return_counts=True)
        hit = np.concatenate([_slots(texts, slots).ravel(), _slots(texts[copies > 1], slots).ravel()])
        hit, counts = np.unique(hit, return_counts=True)
        hit = np.repeat(hit, np.minimum(counts, 2))
        segments, firsts = np.unique(hit // SEGMENT_SLOTS, return_index=True)
        parts = np.split((hit % SEGMENT_SLOTS).astype(np.uint32), firsts[1:])
        return pa.RecordBatch.from_arrays(
            [pa.array(segments.astype(np.int32)), pa.array([p.tobytes() for p in parts], pa.binary())], ["segment", "slots"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held = [], 0
        for batch in batches:
            hashes.append(batch.column(0).to_numpy(zero_copy_only=False))
            held += batch.num_rows
            if held >= FLUSH_TEXTS:
                yield flush(hashes)
                hashes, held = [], 0
        if held:
            yield flush(hashes)

    return run


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the sketches of each segment, which follow each other, and marks slots hit just once."""
    def marked(segment: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([np.packbits(counts == 1).tobytes()])],
                                          ["segment", "once"])

    current, counts = None, None
    for batch in batches:
        for segment, slots in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if segment != current:
                if current is not None:
                    yield marked(current, counts)
                current, counts = segment, np.zeros(SEGMENT_SLOTS, np.int32)
            np.add.at(counts, np.frombuffer(slots, np.uint32), 1)
    if current is not None:
        yield marked(current, counts)


def maybe_repeated(texts: DataFrame):
    """A test on text hashes: false only if no two of `texts` (one column of hashes) have that hash.

    The filter behind the test has SLOTS_PER_TEXT bits per text and MOST_SLOTS at most, so that it can
    go to every task.
    """
    slots = SEGMENT_SLOTS
    while slots < min(SLOTS_PER_TEXT * texts.count(), MOST_SLOTS):
        slots *= 2
    merged = (texts.mapInArrow(_sketch(slots), "segment int, slots binary")
              .repartition("segment").sortWithinPartitions("segment").mapInArrow(_merged, "segment int, once binary"))
    once = np.zeros(slots // 8, np.uint8)
    width = SEGMENT_SLOTS // 8
    for segment, bits in merged.collect():
        once[segment * width:(segment + 1) * width] = np.frombuffer(bits, np.uint8)

    @F.arrow_udf("boolean")
    def test(hashes: pa.Array) -> pa.Array:
        at = _slots(hashes.to_numpy(zero_copy_only=False), slots)
        unique = (once[at // 8] >> (7 - at % 8).astype(np.uint8)) & 1
        return pa.array(~unique.any(axis=0))

    return test


def text_failures(text: Column) -> Column:
    """Bit set of the filters A to D that a text fails.

    A: under MIN_WORDS words. B: under half of the words are distinct. C: over 2 % of the characters
    are A-Z. D: holds one of # $ % & * |.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    upper = F.regexp_count(text, F.lit("[A-Z]"))
    fails = [F.size(words) < MIN_WORDS, 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
             100 * upper > 2 * F.char_length(text), text.rlike(r"[#$%&*|]")]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails[1:], 1)), F.when(fails[0], 1).otherwise(0))


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and set of failed filters: part, mask, docs, good and toxic.

    The counts are additive: those of several tables with different texts, or of several parts, may
    be summed.
    """
    text = F.coalesce("text", F.lit(""))
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"),
                                 text.alias("text"), F.xxhash64(text).alias("hash"))
    repeated = maybe_repeated(documents.select("hash"))
    # each text's smallest document passes, so the others need no second look at their texts
    firsts = (documents.where(F.col("doc_id").isNotNull() & repeated("hash")).groupBy("text").agg(F.min("doc_id").alias("doc_id"))
              .select("doc_id", F.xxhash64("text").alias("hash"), F.lit(True).alias("first")))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    flags = documents.select("doc_id", "part", "hash", text_failures(F.col("text")).alias("mask"), repeated("hash").alias("maybe"))
    again = F.when(F.col("maybe") & F.col("doc_id").isNotNull() & F.col("first").isNull(), 1 << 4).otherwise(0)
    return (flags.join(firsts, ["doc_id", "hash"], "left").join(marks, "doc_id", "left")
            .groupBy("part", (F.col("mask") + again).alias("mask"))
            .agg(F.count("*").alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))


def _steps() -> Column:
    """Every step of every order of the filters, with the bits of its own filter and of those before."""
    steps = [{"filter_order": "".join(order), "step": i + 1, "own": 1 << FILTERS.index(order[i]),
              "before": sum(1 << FILTERS.index(f) for f in order[:i])}
             for order in permutations(FILTERS) for i in range(len(order))]
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, own int, before int>>")


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What every step of every order of the five filters keeps and removes, per source.

    `documents` needs doc_id, text and source, `labels` doc_id, quality and toxic; other columns are
    ignored. Filters A to D are those of `text_failures`; E removes a text that a smaller doc_id has
    as well, whether or not that document is removed.

    Returns part (the source; a null one is ''), filter_order, step and these counts of documents:
    kept after the step, removed by it, redundant (failing its filter, but removed before),
    unique_fails (failing no other filter), good_lost and toxic_lost (removed by it, with quality 1 or
    toxic 1) and shapley (removed by its filter, summed over all orders). A null text counts as empty.
    A row without doc_id never fails E and makes no other fail it; rows that repeat a doc_id count one
    by one; an id labelled twice is good or toxic if any of its labels is. An empty table gives no rows.
    """
    rows = failure_counts(documents, labels).select("*", F.inline(_steps()))
    fails, free = F.col("mask").bitwiseAND(F.col("own")) != 0, F.col("mask").bitwiseAND(F.col("before")) == 0

    def total(condition: Column, count: Column | str = "docs") -> Column:
        return F.sum(F.when(condition, F.col(count) if isinstance(count, str) else count).otherwise(0)).cast("long")

    return rows.groupBy("part", "filter_order", "step").agg(
        total(free & ~fails).alias("kept"),
        total(free & fails).alias("removed"),
        total(~free & fails).alias("redundant"),
        total(F.col("mask") == F.col("own")).alias("unique_fails"),
        total(free & fails, "good").alias("good_lost"),
        total(free & fails, "toxic").alias("toxic_lost"),
        # a document failing k filters is removed by each of them in one k-th of the 120 orders
        total(fails, F.expr("docs * (120 div greatest(bit_count(mask), 1))")).alias("shapley"))
