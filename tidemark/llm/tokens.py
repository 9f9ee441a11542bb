"""Byte-level BPE token ids of whole texts, and their cut into pieces of bounded length."""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.shingles import text_slices

CACHED_WORDS = 1_000_000
# the split that byte-level BPE makes before merging
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class _WordIds(dict):
    """Little-endian 32-bit ids by word; a word is encoded when first met. Emptied when full."""

    def __init__(self, encode: Callable[[str], list[int]]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = np.array(self.encode(word), "<u4").tobytes()
        return ids


@lru_cache(maxsize=2)
def byte_level_encoder(definition: str) -> Callable[[str], bytes]:
    """A function from text to its ids under the tokenizer of this JSON text, as 32-bit integers.

    The tokenizer must be a byte-level BPE whose merges are ranked by token id. Special tokens in
    a text are taken as such, as the tokenizers library does.
    """
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = json.loads(definition)["model"]
    vocabulary = model["vocab"]
    merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the tokenizer's merges are not in the order of their token ids")
    # byte-level vocabularies write printable bytes as themselves and the others from U+0100 on
    shown = {b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174}
    codes = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in shown)}
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    ranks = {bytes(codes[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    fast = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    known = _WordIds(fast.encode_ordinary)
    spaced = _WordIds(lambda word: fast.encode_ordinary(" " + word))
    # a space before a visible character always starts a word of its own
    split = re.compile(r" (?=\S)").split

    def encode(text: str) -> bytes:
        if any(token in text for token in special):
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        words = split(text)
        return known[words[0]] + b"".join(map(spaced.__getitem__, words[1:]))

    return encode


def token_pieces(documents: DataFrame, definition: str, capacity: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """Encodes each text, ends it with `end_id` and cuts it into pieces of at most `capacity` ids.

    `documents` needs doc_id (long) and text; a null text reads as empty and gives one piece that
    holds `end_id` alone. Only documents longer than `capacity` are cut, into pieces of that
    length of which the first may be shorter. Returns doc_id, piece (from 0), start (ids of the
    document before the piece), length, ids_crc32 (of the little-endian 32-bit ids) and, with
    `with_ids`, the ids themselves. Rows that repeat a document give their pieces again.
    """
    fields = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    names = [field.split()[0] for field in fields.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, last = byte_level_encoder(definition), np.array([end_id], "<u4").tobytes()
        for batch in text_slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = (encode(text) if text else b"") + last
                begin, piece = 0, 0
                end = (len(ids) // 4 - 1) % capacity + 1
                while begin < len(ids) // 4:
                    part = ids[4 * begin:4 * end]
                    rows.append((doc_id, piece, begin, end - begin, zlib.crc32(part),
                                 *[np.frombuffer(part, "<i4")] * with_ids))
                    begin, end, piece = end, end + capacity, piece + 1
            columns = zip(*rows, strict=True)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=False)], names)

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(cut, fields)
