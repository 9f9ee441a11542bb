"""BPE encoding and decoding through a table of distinct words.

For tokenizers that never merge across white space. Texts are split at ASCII white space, each
distinct word is encoded once, and its ids return to their positions by a join. Texts themselves
are not shuffled: a block of documents travels as numbers into its own list of words, and the
list travels in parts, one for each hash bucket of words.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tidemark.llm.shingles import text_slices

BLOCK_BYTES = 1 << 26
WORD_BUCKETS = 1024
WORDS_AT_ONCE = 20_000
KNOWN_WORDS = 1_000_000


class _Numbers(dict):
    """Numbers words in the order in which they are first met."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _packed_numbers(numbers: np.ndarray) -> bytes:
    """32-bit numbers, compressed byte place by byte place, as the upper bytes are mostly alike."""
    return zstandard.compress(numbers.astype("<u4").view("u1").reshape(-1, 4).T.tobytes(), 1)


def _unpacked_numbers(packed: bytes) -> np.ndarray:
    places = np.frombuffer(zstandard.decompress(packed), "u1").reshape(4, -1)
    return np.ascontiguousarray(places.T).view("<u4").ravel()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, list[bytes], bool]]:
    """Block number, slice of documents, their texts, and whether the block ends with them.

    A partition that is read again gives the same blocks.
    """
    block, size = TaskContext.get().partitionId() << 32, 0
    for batch in text_slices(batches):
        texts = [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]
        size += sum(map(len, texts))
        ends = size >= BLOCK_BYTES
        yield block, batch, texts, ends
        if ends:
            block, size = block + 1, 0


def _word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of every block with their numbers in it, one row for each bucket of words."""
    def rows(block: int, known: dict[bytes, None]) -> pa.RecordBatch:
        words = list(known)
        bucket = np.fromiter(map(zlib.crc32, words), "u4", len(words)) % WORD_BUCKETS
        order = np.argsort(bucket, kind="stable")
        used, begins = np.unique(bucket[order], return_index=True)
        parts = np.split(order, begins[1:]) if len(used) else []
        return pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array([block] * len(used), pa.int64()),
             pa.array([_packed_numbers(np.diff(part, prepend=0)) for part in parts], pa.binary()),
             pa.array([zstandard.compress(b" ".join(map(words.__getitem__, part.tolist())), 1) for part in parts], pa.binary())],
            ["bucket", "block", "numbers", "words"])

    block, known = 0, {}
    for block, _, texts, ends in _blocks(batches):
        for text in texts:
            known.update(dict.fromkeys(text.split()))
        if ends:
            yield rows(block, known)
            known = {}
    if known:
        yield rows(block, known)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every document as word numbers of its block."""
    known = _Numbers()
    for block, batch, texts, ends in _blocks(batches):
        split = (text.split() for text in texts)
        numbers = [_packed_numbers(np.fromiter(map(known.__getitem__, words), "<u4", len(words))) for words in split]
        yield pa.RecordBatch.from_arrays(
            [pa.array([block] * len(texts), pa.int64()), batch.column("doc_id"), pa.array(numbers, pa.binary())],
            ["block", "doc_id", "numbers"])
        if ends:
            known = _Numbers()


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_word_lists(lists: DataFrame, definition: str) -> DataFrame:
    """Replaces the words of each list by their ids, as decimal text; words are parted by new lines.

    Lists of one bucket meet in one task, one after the other, so a word is encoded once for all
    blocks. Spark splits tasks that would read too much, a single bucket too; each then encodes the
    words of its own lists. A task remembers the words of one bucket; past KNOWN_WORDS it starts
    over, which costs time but changes no result.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, at, known = _tokenizer(definition), None, {}
        for batch in batches:
            found = []
            for bucket, packed in zip(batch.column("bucket").to_pylist(), batch.column("words").to_pylist(), strict=True):
                if bucket != at or len(known) > KNOWN_WORDS:
                    at, known = bucket, {}
                words = zstandard.decompress(packed).split(b" ")
                new = [word for word in words if word not in known]
                for begin in range(0, len(new), WORDS_AT_ONCE):
                    part = new[begin:begin + WORDS_AT_ONCE]
                    encoded = tokenizer.encode_batch_fast([word.decode() for word in part], add_special_tokens=False)
                    known.update(zip(part, (" ".join(map(str, e.ids)) for e in encoded), strict=True))
                found.append(zstandard.compress("\n".join(map(known.__getitem__, words)).encode(), 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("block"), batch.column("numbers"), pa.array(found, pa.binary())], ["block", "numbers", "ids"])

    return (lists.hint("rebalance", "bucket").sortWithinPartitions("bucket")
            .mapInArrow(encode, "block long, numbers binary, ids binary"))


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def encode_and_decode(documents: DataFrame, definition: str, digests: bool = False) -> DataFrame:
    """Token ids of every text, and the text that they decode to.

    `definition` is the JSON text of a tokenizer whose pre-tokenizer drops white space and which
    has no decoder, so that decoding joins pieces by one space. `documents` needs doc_id (long)
    and text and must be a scan of a table, as it is read twice. Returns one row per input row:
    doc_id, n_tokens, ids (decimal, joined by one space) and decoded; with `digests`, ids_sha256
    and decoded_sha256 in place of these two texts. A null or blank text has no tokens and decodes
    to empty text; an empty table gives no rows.
    """
    if json.loads(definition).get("decoder"):
        raise ValueError("the tokenizer has a decoder; its pieces do not join by one space")
    documents = documents.selectExpr("cast(doc_id as long) doc_id", "text")
    lists = documents.mapInArrow(_word_lists, "bucket int, block long, numbers binary, words binary")
    placed = encode_word_lists(lists, definition)
    texts = documents.mapInArrow(_texts, "block long, doc_id long, numbers binary")
    names = ["doc_id", "n_tokens", *(["ids_sha256", "decoded_sha256"] if digests else ["ids", "decoded"])]
    shown_as: Callable[[str], str] = _sha256 if digests else str

    def join(texts: pa.Table, placed: pa.Table) -> pa.Table:
        vocabulary = _tokenizer(definition)
        piece = {str(i): token for token, i in vocabulary.get_vocab(with_added_tokens=True).items()}
        parts = [np.cumsum(_unpacked_numbers(n), dtype=np.int64) for n in placed.column("numbers").to_pylist()]
        ids = np.empty(sum(map(len, parts)), object)
        for part, packed in zip(parts, placed.column("ids").to_pylist(), strict=True):
            ids[part] = zstandard.decompress(packed).decode().split("\n")
        ids = ids.tolist()
        split = [x.split() for x in ids]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        pieces = [" ".join(map(piece.__getitem__, x)) for x in split]
        del split
        columns = [texts.column("doc_id").to_pylist(), [], [], []]
        for packed in texts.column("numbers").to_pylist():
            numbers = _unpacked_numbers(packed)
            numbers = numbers[sizes[numbers] > 0]
            at = numbers.tolist()
            columns[1].append(int(sizes[numbers].sum()))
            columns[2].append(shown_as(" ".join(map(ids.__getitem__, at))))
            columns[3].append(shown_as(" ".join(map(pieces.__getitem__, at))))
        types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    return texts.groupBy("block").cogroup(placed.groupBy("block")).applyInArrow(
        join, f"doc_id long, n_tokens long, {names[2]} string, {names[3]} string")
