"""Lines that an earlier document has already, found by sorting hashes of lines.

Hashes of all lines are dealt to tasks by range and sorted by hash, document and place, so the first
document with a line comes first and later ones follow it. A line that many documents share can fill
several ranges; the few lines on the borders of ranges get their first document from all of them.
What comes back is not text but one keep bitmap per document, stored as the runs of lines that stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import written

MIN_CHARS = 10
WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What makes two lines the same: white space at both ends and the case of A-Z don't count."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


def _line_hashes(documents: DataFrame, min_chars: int) -> DataFrame:
    """A 128-bit hash (a, b) for every line long enough to count, with its document and place."""
    lines = documents.where("doc_id is not null").select(
        "doc_id", "version", F.posexplode(F.split("text", "\n")).alias("line", "key"))
    lines = lines.withColumn("key", line_key(F.col("key"))).where(F.char_length("key") >= min_chars)
    return lines.select(F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b"), "doc_id", "version", "line")


def _repeats(hashes: DataFrame) -> DataFrame:
    """Lines whose hash a smaller doc_id has as well: doc_id, version and line."""
    ranged = written(hashes.repartitionByRange("a", "b", "doc_id", "line")
                     .withColumn("part", F.spark_partition_id()), "line-hashes")
    # at most two rows per range, whatever the number of lines
    ends = ranged.groupBy("part").agg(F.min(F.struct("a", "b")).alias("low"), F.max(F.struct("a", "b")).alias("high"))
    borders = ends.select(F.inline(F.array("low", "high"))).distinct()
    firsts = ranged.join(F.broadcast(borders), ["a", "b"]).groupBy("a", "b").agg(F.min("doc_id").alias("border_first"))
    in_order = Window.partitionBy("part", "a", "b").orderBy("doc_id", "line")
    found = ranged.withColumn("first", F.first("doc_id").over(in_order)).join(F.broadcast(firsts), ["a", "b"], "left")
    return found.where(F.col("doc_id") > F.least("first", "border_first")).select("doc_id", "version", "line")


def _judged(documents: DataFrame, min_chars: int) -> DataFrame:
    """doc_id, text, n_lines, n_dropped and keep_runs of every row."""
    # two rows with one doc_id and different texts have different lines at one place
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))
    repeats = _repeats(_line_hashes(documents, min_chars))
    # a document's lines are one row of the input, so a list of their places fits a task
    dropped = repeats.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("line")).alias("dropped"))
    found = documents.withColumn("n_lines", F.size(F.split("text", "\n")).cast("long")).join(dropped, ["doc_id", "version"], "left")
    runs = F.expr("""filter(zip_with(concat(array(0), transform(dropped, x -> x + 1)), concat(dropped, array(int(n_lines))),
        (start, end) -> struct(start, end - start as length)), run -> run.length > 0)""")
    whole = F.expr("array(struct(0 as start, int(n_lines) as length))")
    return found.select("doc_id", "text", "n_lines", F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
                        F.when(F.col("dropped").isNull(), whole).otherwise(runs).alias("keep_runs"))


def keep_bitmaps(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Which lines of each document stay, once a line stands only in the first document that has it.

    `documents` needs doc_id (long) and text; other columns are ignored. Lines are parted by \\n and
    equal if their `line_key` is. Those with a key of `min_chars` code points or more are dropped from
    all documents but the one with the smallest doc_id, where all their copies stay.

    Returns doc_id, n_lines, n_dropped and keep_runs, the keep bitmap as its runs of ones: start (from
    0) and length of each run of lines that stay. A null or empty text is one empty line, which stays.
    Rows without a doc_id keep all lines and cost others none. Rows that repeat a doc_id count as one
    document. An empty table gives no rows.
    """
    return _judged(documents, min_chars).drop("text")


def without_repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The texts that `keep_bitmaps` leaves: doc_id, n_lines, n_dropped and text.

    Lines that stay are joined by \\n as they were; a text without any is empty.
    """
    kept = F.expr("array_join(transform(keep_runs, run -> array_join(slice(split(text, '\\n'), run.start + 1, run.length), '\\n')), '\\n')")
    return _judged(documents, min_chars).select(
        "doc_id", "n_lines", "n_dropped", F.when(F.col("n_dropped") == 0, F.col("text")).otherwise(kept).alias("text"))
