"""Near-duplicate documents by MinHash over word shingles.

Every text's distinct shingles give many universal hash minima. Bands of minima deal documents to
buckets. Each document is first compared with one member of its buckets, which joins most groups. In
buckets whose members are still apart, all then meet each other in blocks: signatures tell who has a
likely partner, and whole shingle sets are compared inside the block's task, which returns one link for
each group it joins, never the pairs. Groups are connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.shingles import distinct_per_text, hashed_words, minima, mix, shingles, text_bytes, text_slices, universal_hashes
from tidemark.llm.storage import written

BANDS, ROWS = 24, 5
PART_MEMBERS = 256
PART_SHINGLES = 1 << 20


def _sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, _, _, offsets = hashed_words(column)
    return distinct_per_text(*shingles(hashes, offsets))


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value per row of a contiguous matrix."""
    width = rows.shape[1] * rows.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(width), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, a 128-bit key of the set and one bucket number per band, for every document."""
    hashes = universal_hashes(BANDS * ROWS, seed=1)
    for batch in text_slices(batches):
        values, offsets = _sets(batch.column("text"))
        sizes = np.diff(offsets)
        sums = [np.concatenate([[0], np.cumsum(mix(values ^ np.uint64(seed)), dtype=np.uint64)]) for seed in (1, 2)]
        keys = [(s[offsets[1:]] - s[offsets[:-1]]).view(np.int64) for s in sums]
        rows = minima(values, offsets, *hashes).reshape(len(sizes), BANDS, ROWS).astype(np.uint64)
        buckets = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2]).copy()
        for k in range(ROWS):
            buckets = mix(buckets * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), pa.array(keys[0]), pa.array(keys[1]),
             pa.ListArray.from_arrays(np.arange(0, buckets.size + 1, BANDS, dtype=np.int32), buckets.ravel().view(np.int64))],
            ["doc_id", "n_shingles", "key_a", "key_b", "buckets"])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lowest byte of every minimum: equal minima always agree, others once in 256 times."""
    hashes = universal_hashes(BANDS * ROWS, seed=1)
    for batch in text_slices(batches):
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), _binary(minima(*_sets(batch.column("text")), *hashes).astype(np.uint8)), batch.column("text")],
            ["id", "signature", "text"])


def _least_agreement(similarity: float) -> float:
    """Equal places in the signatures of sets of `similarity`, less four deviations."""
    n = BANDS * ROWS
    return n * similarity - 4 * (n * similarity * (1 - similarity)) ** 0.5


def _alike(similarity: float):
    """Keeps pairs whose signatures agree as far as sets of `similarity` do."""
    least = _least_agreement(similarity)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)
                           for c in ("signature_a", "signature_b"))
            yield batch.select(["a", "b"]).filter(pa.array((left == right).sum(axis=1) >= least))

    return keep


def _partnered(similarity: float):
    """Members of each block whose signature agrees, as far as needed, with one of another component."""
    least = _least_agreement(similarity)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column("members")
            cuts = np.concatenate([[0], np.cumsum(blocks.value_lengths().to_numpy(zero_copy_only=False))])
            ids, components, parts, signatures = blocks.flatten().flatten()
            components, parts = (x.to_numpy(zero_copy_only=False) for x in (components, parts))
            signatures = text_bytes(signatures)[0].reshape(-1, BANDS * ROWS)
            partnered = np.zeros(len(ids), bool)
            for low, high, begin, end in zip(*(batch.column(c).to_pylist() for c in ("low", "high")), cuts[:-1], cuts[1:], strict=True):
                left, right = (begin + np.flatnonzero(parts[begin:end] == p) for p in (low, high))
                equal = np.zeros((len(left), len(right)), np.uint8)
                for x, y in zip(signatures[left].T, signatures[right].T, strict=True):
                    equal += x[:, None] == y
                alike = (equal >= least) & (components[left][:, None] != components[right])
                partnered[left] |= alike.any(axis=1)
                partnered[right] |= alike.any(axis=0)
            kept = np.flatnonzero(partnered)
            block = np.searchsorted(cuts, kept, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(block)) for c in ("bucket", "low", "high")), ids.take(pa.array(kept)), pa.array(components[kept])],
                ["bucket", "low", "high", "id", "component"])

    return compare


def joining_links(values: np.ndarray, offsets: np.ndarray, components: np.ndarray, part: int, whole: int) -> list[tuple[int, int]]:
    """Links that join all components between which any two sets reach part / whole.

    Sets are compared with one member at a time, those of the largest component last: once only these
    are left, no link can be missing.
    """
    sizes, components = np.diff(offsets), components.copy()
    codes = np.unique(values, return_inverse=True)[1]
    waiting, links = np.ones(len(sizes), bool), []
    while True:
        names, counts = np.unique(components, return_counts=True)
        apart = np.flatnonzero(waiting & (components != names[np.argmax(counts)]))
        if not len(apart):
            return links
        at = apart[0]
        waiting[at] = False
        held = np.zeros(len(values), np.int64)
        held[codes[offsets[at]:offsets[at + 1]]] = 1
        both = np.add.reduceat(held[codes], offsets[:-1])
        linked = np.flatnonzero((whole * both >= part * (sizes + sizes[at] - both)) & (components != components[at]))
        joined, firsts = np.unique(components[linked], return_index=True)
        links += [(int(at), int(linked[i])) for i in firsts]
        components[np.isin(components, joined)] = components[at]


def _linked(part: int, whole: int):
    """Compares the whole shingle sets of each block's members and gives the links that join them."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column("members"):
                ids, components, texts = members.values.flatten()
                links = joining_links(*_sets(texts), components.to_numpy(zero_copy_only=False), part, whole)
                a, b = np.array(links, np.int64).reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(b))], ["a", "b"])

    return compare


def _confirmed(part: int, whole: int):
    """Keeps pairs with whole * intersection >= part * union of their full shingle sets."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text_a"):
            left, at = _sets(batch.column("text_a"))
            right, to = _sets(batch.column("text_b"))
            linked = []
            for i in range(batch.num_rows):
                x, y = left[at[i]:at[i + 1]], right[to[i]:to[i + 1]]
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(both > 0 and whole * both >= part * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return keep


def near_duplicates(documents: DataFrame, part: int = 80, whole: int = 100) -> DataFrame:
    """Groups documents whose shingle sets have whole * intersection >= part * union.

    `documents` needs doc_id (long) and text; other columns are ignored. Returns one row per input
    row: doc_id, n_shingles, component_id (smallest doc_id reachable by links) and kept (whether
    the document is that smallest one). Null, empty or blank texts have no shingles and link with
    nothing; a null doc_id gives a null component and is kept; rows that repeat a doc_id share its
    component. An empty table gives no rows.

    Equal sets are linked by key, and only the first document of each meets others.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    found = written(documents.mapInArrow(
        _bands, "doc_id long, n_shingles long, key_a long, key_b long, buckets array<long>"), "sketches")
    worded = found.where("n_shingles > 0 and doc_id is not null")
    firsts = written(worded.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("first")), "equal-sets")
    copies = worded.select("doc_id", "key_a", "key_b").join(firsts, ["key_a", "key_b"]).where("doc_id <> first").select("doc_id", "first")

    dealt = worded.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select(
        F.col("doc_id").alias("id"), "n_shingles", F.explode("buckets").alias("bucket"))
    shared = written(dealt.groupBy("bucket").agg(F.min("id").alias("pivot"), F.max("id").alias("high")).where("pivot < high"), "shared-buckets")
    members = written(dealt.join(shared.select("bucket", "pivot"), "bucket"), "bucket-members")
    texts = written(documents.join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
                    .dropDuplicates(["doc_id"]).mapInArrow(_signatures, "id long, signature binary, text string"), "texts")
    # one pair per document: the smallest of its buckets' first members
    pairs = members.where("id <> pivot").groupBy(F.col("id").alias("b")).agg(F.min("pivot").alias("a")).select("a", "b")
    alike = written(_with(pairs, texts, "signature").mapInArrow(_alike(part / whole), "a long, b long"), "alike")
    links = written(_with(alike, texts, "text").mapInArrow(_confirmed(part, whole), "a long, b long"), "confirmed")
    components = written(connected_components(links), "components")

    block = ["bucket", "low", "high"]
    partnered = (_blocks(members, components, texts).mapInArrow(_partnered(part / whole), "bucket long, low long, high long, id long, component long")
                 .join(texts.select("id", "text"), "id").groupBy(*block).agg(F.collect_list(F.struct("id", "component", "text")).alias("members")))
    joined = written(partnered.select("members").mapInArrow(_linked(part, whole), "a long, b long").distinct(), "joined")
    components = written(connected_components(copies.union(links).union(joined)), "components")
    return (found.select("doc_id", "n_shingles")
            .join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _blocks(members: DataFrame, components: DataFrame, texts: DataFrame) -> DataFrame:
    """Blocks in which all members of a bucket that are in different components meet.

    Members are dealt to parts of about PART_MEMBERS, fewer if their sets are large, and a block holds
    two parts. Those of the bucket's largest component have parts of their own, which meet only the
    parts of the others.
    """
    placed = written(members.join(components, "id", "left").select(
        "bucket", "id", "n_shingles", F.coalesce("component_id", "id").alias("component")), "placed")
    sizes = placed.groupBy("bucket", "component").agg(
        F.sum(F.expr(f"greatest(1 / {PART_MEMBERS}, n_shingles / {PART_SHINGLES})")).alias("parts"))
    open_ = written(sizes.groupBy("bucket").agg(
        F.max(F.struct("parts", "component")).alias("most"), F.sum("parts").alias("total"), F.count("*").alias("components"))
        .where("components > 1").select("bucket", F.col("most.component").alias("largest"),
        F.expr("greatest(1, ceil(total - most.parts))").alias("others"), F.expr("ceil(most.parts)").alias("own")), "open-buckets")
    dealt = placed.join(open_, "bucket").withColumn("part", F.expr(
        "if(component = largest, others + pmod(xxhash64(id), own), pmod(xxhash64(id), others))"))
    meeting = dealt.withColumn("other", F.explode(F.expr("sequence(0L, if(component = largest, others, others + own) - 1)")))
    return (meeting.join(texts.select("id", "signature"), "id")
            .groupBy("bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
            .agg(F.collect_list(F.struct("id", "component", "part", "signature")).alias("members")))


def _with(pairs: DataFrame, texts: DataFrame, column: str) -> DataFrame:
    """Adds `column` of both documents of each pair."""
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs.select("a", "b", f"{column}_a", f"{column}_b")
