"""Jobs over a folder of tables: each applies one operator to its whole table.

Every job takes the Spark session and a folder that holds `documents`, `pages`, `embeddings` and
`labels` as `<name>.parquet`, and returns a DataFrame. Tokenizer files come from the folder that
the environment variable TOKENIZER_DIR names, unless a job is given another one.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (filter_audit, html, language, licences, minhash, neighbours, packing, passages, quality, tokens, vector_links,
                          whitening, wordtable)
from tidemark.llm import repeated_lines as lines
from tidemark.llm.storage import read_table, written

SEQUENCE_TOKENS = 1024
END_ID = 2


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file, read once by the Spark driver and sent along with the tasks."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def pack_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens, packed into sequences of at most 1024 tokens."""
    return packed(read_table(spark, folder, "documents"), tokenizers)


def packed(documents: DataFrame, tokenizers: str | None = None, with_ids: bool = False) -> DataFrame:
    """Token pieces of `documents` with their places in packed sequences of 1024 tokens."""
    pieces = written(tokens.token_pieces(
        documents, tokenizer_json("byte_bpe_50k.json", tokenizers), SEQUENCE_TOKENS, END_ID, with_ids), "pieces")
    return packing.pack(pieces, SEQUENCE_TOKENS, ["doc_id", "piece", "ids_crc32"])


def encode_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    return wordtable.encode_and_decode(
        read_table(spark, folder, "documents"), tokenizer_json("word_bpe_49k.json", tokenizers), digests=True)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the documents, by id, is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    return language.identify_languages(read_table(spark, folder, "documents"), held_out)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of fifty words or more that an earlier document has as well."""
    return passages.repeated_passages(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, and whether it is good enough to keep."""
    return quality.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return minhash.near_duplicates(read_table(spark, folder, "documents"), part=85)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, by id."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    return vector_links.similar_vectors(read_table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html.extract_text(read_table(spark, folder, "pages"))


def licence_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements of every document, with the licence family that they name."""
    return licences.licence_statements(read_table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading components of every embedding, whitened."""
    return whitening.whitened_vectors(read_table(spark, folder, "embeddings"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of every document an earlier one has, and a digest of the text without them."""
    kept = lines.without_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove in every order of applying them, per source."""
    return filter_audit.filter_interactions(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
