"""Repeated lines, filter interactions and whitening against plain Python on whole small tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from tidemark.llm import bidiagonal, filter_audit, jobs, repeated_lines, whitening
from tidemark.llm.storage import read_table

DOCUMENT = "doc_id long, text string, source string, n_lines int, version string"
SPACE = " \t\n\x0b\x0c\r"
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Made up for the tests: shared lines, other case and white space, short lines, odd rows.
TEXTS = [
    (5, "A line that is shared\nown line of five\n\n", "a", 1, "x"),
    (3, "  a LINE that is shared\t\nshort\nshort", "a", 1, "x"),
    (9, "a line that is shared", "b", 1, "x"),
    (8, "short\n\x85a line that is shared\nÉ line that is shared\né line that is shared", None, 1, None),
    (7, "É line that is shared\n\r\n", "", 1, "x"),
    (1, None, "a", None, None),
    (2, "", "b", 2, "x"),
    (4, "own\nown\nA repeated line here\nA repeated line here", "b", 1, "x"),
    (6, "A repeated line here\n" * 3, "b", 1, "x"),
    (10, "ABC $5 " + "word " * 300, "b", 1, "x"),
    (11, "ABC $5 " + "word " * 300, "b", 1, "x"),
    (12, " ".join(f"w{i}" for i in range(200)), "a", 1, "x"),
]


def kept_lines(rows: list[tuple]) -> dict:
    first: dict[str, int] = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            key = line.strip(SPACE).translate(UPPER)
            first[key] = min(first.get(key, doc_id), doc_id)
    out = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        keys = [line.strip(SPACE).translate(UPPER) for line in lines]
        kept = [line for line, key in zip(lines, keys, strict=True) if len(key) < 10 or first[key] == doc_id]
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_lines_of_made_up_rows(spark):
    docs = spark.createDataFrame(TEXTS, DOCUMENT)
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in repeated_lines.without_repeated_lines(docs).collect()}
    assert found == kept_lines([t[:2] for t in TEXTS])
    runs = {r.doc_id: [tuple(x) for x in r.keep_runs] for r in repeated_lines.keep_bitmaps(docs).collect()}
    assert runs[9] == [] and runs[3] == [(0, 3)] and runs[5] == [(1, 3)] and runs[6] == [(3, 1)]


def test_lines_of_one_text_in_very_many_documents_and_odd_rows(spark):
    long_text = "\n".join(f"line number {i} of a long text" for i in range(20_000))
    rows = [(i, "the same line everywhere\nline number 7 of a long text") for i in range(3000)] + [(5000, long_text)]
    docs = spark.createDataFrame([*rows, (None, "the same line everywhere"), (4000, "x"), (4000, "the same line everywhere\ny")],
                                 "doc_id long, text string").repartition(7)
    found = [(r.doc_id, r.n_lines, r.n_dropped, r.text) for r in repeated_lines.without_repeated_lines(docs).collect()]
    assert len(found) == 3004
    by_id = defaultdict(list)
    for doc_id, *rest in found:
        by_id[doc_id].append(tuple(rest))
    assert by_id[0] == [(2, 0, rows[0][1])] and all(by_id[i] == [(2, 2, "")] for i in range(1, 3000))
    assert by_id[5000][0][:2] == (20_000, 1) and by_id[None] == [(1, 0, "the same line everywhere")]
    assert sorted(by_id[4000]) == [(1, 0, "x"), (2, 1, "y")]
    assert repeated_lines.without_repeated_lines(docs.limit(0)).count() == 0


def test_lines_of_a_table(spark, data_dir):
    rows = [(r.doc_id, r.text) for r in read_table(spark, f"{data_dir}/odd", "documents").collect()]
    want = {(i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, (n, d, t) in kept_lines(rows).items()}
    assert {tuple(r) for r in jobs.repeated_lines(spark, f"{data_dir}/odd").collect()} == want


def interactions(rows: list[tuple], labels: dict) -> dict:
    """Applies the filters document by document in every order."""
    first: dict[str, int] = {}
    for doc_id, text, _ in rows:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    fails = []
    for doc_id, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                  "E": first[text] < doc_id}
        fails.append((source or "", {f for f in failed if failed[f]}, *labels.get(doc_id, (False, False))))
    out, removals = {}, Counter()
    for order in permutations("ABCDE"):
        for part, failed, good, toxic in fails:
            gone = False
            for step, name in enumerate(order, 1):
                row = out.setdefault((part, "".join(order), step), Counter())
                row["removed"] += not gone and name in failed
                row["redundant"] += gone and name in failed
                row["unique_fails"] += failed == {name}
                row["good_lost"] += not gone and name in failed and good
                row["toxic_lost"] += not gone and name in failed and toxic
                removals[part, name] += not gone and name in failed
                gone = gone or name in failed
                row["kept"] += not gone
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    return {k: (*(v[n] for n in names), removals[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def as_dict(found) -> dict:
    return {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley)
            for r in found.collect()}


def test_interactions_of_made_up_rows(spark):
    docs = spark.createDataFrame(TEXTS, DOCUMENT)
    labels = spark.createDataFrame([(10, 1, 0), (11, 1, 1), (11, 1, 0), (None, 1, 1), (1, None, None), (12, 0, 1)],
                                   "doc_id long, quality int, toxic int")
    want = interactions([t[:3] for t in TEXTS], {10: (True, False), 11: (True, True), 12: (False, True)})
    assert as_dict(filter_audit.filter_interactions(docs, labels)) == want
    assert filter_audit.filter_interactions(docs.limit(0), labels).count() == 0


def test_interactions_of_a_table(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = [(r.doc_id, r.text, r.source) for r in read_table(spark, folder, "documents").collect()]
    labels = {r.doc_id: (r.quality == 1, r.toxic == 1) for r in read_table(spark, folder, "labels").collect()}
    assert as_dict(jobs.filter_interactions(spark, folder)) == interactions(rows, labels)


def test_the_prepass_clears_most_unique_texts_and_no_repeated_one(spark):
    hashes = spark.range(40_000).selectExpr("xxhash64(if(id < 10000, id % 500, id)) as hash").repartition(5)
    maybe = filter_audit.maybe_repeated(hashes)
    kept = hashes.where(maybe("hash")).count()
    assert 10_000 <= kept < 10_000 + 0.05 * 30_000


@pytest.mark.parametrize("kind", ["random", "equal", "one direction", "zero", "graded"])
def test_directions_match_a_dense_solver(kind):
    draw = np.random.default_rng(4)
    m = {"random": draw.normal(size=(40, 40)), "equal": np.linalg.qr(draw.normal(size=(12, 12)))[0],
         "one direction": np.outer(draw.normal(size=9), draw.normal(size=9)), "zero": np.zeros((5, 5)),
         "graded": draw.normal(size=(30, 30)) * 10.0 ** -np.arange(30)}[kind]
    squares, found = bidiagonal.leading_directions(m, 4)
    norm = max(np.linalg.norm(m, 2) ** 2, 1e-300)
    assert np.allclose(squares / norm, np.linalg.svd(m, compute_uv=False)[:4] ** 2 / norm, atol=1e-13)
    assert np.allclose(found.T @ found, np.eye(4), atol=1e-13)
    assert np.allclose(m.T @ (m @ found) / norm, found * squares / norm, atol=1e-13)


def check_whitened(rows: list, vectors: dict) -> None:
    x = {i: np.floor(256 * np.array(v, float)).astype(int) for i, v in vectors.items()}
    fit = np.array(sorted({tuple(v) for v in x.values()}))
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    count = min(4, fit.shape[1])
    assert len(rows) == count * len(x)
    signs: dict[int, float] = {}
    for r in rows:
        value, axis = values[-r.component], axes[:, -r.component]
        assert r.n == n and r.deviation == sum((n * int(c) - int(s)) ** 2 for c, s in zip(x[r.vec_id], sums, strict=True))
        place = (x[r.vec_id] - sums / n) @ axis / np.sqrt(value)
        if abs(place) > 1e-3:
            assert signs.setdefault(r.component, np.sign(r.whitened * place)) == np.sign(r.whitened * place)
        assert abs(abs(r.whitened) - abs(place)) < 1e-8
        assert abs(r.explained - value / values.sum()) < 1e-10 and r.identity_error < 1e-10


def test_whitening_of_a_table(spark, data_dir):
    stored = read_table(spark, f"{data_dir}/odd", "embeddings").collect()
    vectors = {r.vec_id: r.embedding for r in stored if r.embedding is not None and np.isfinite(np.array(r.embedding, float)).all()}
    check_whitened(jobs.whitened_vectors(spark, f"{data_dir}/odd").collect(), vectors)


def test_whitening_of_odd_vectors(spark):
    draw = np.random.default_rng(5)
    rows = [(i, [float(c) for c in draw.normal(size=3)], "x") for i in range(50)]
    odd = [(60, None, "x"), (61, [1.0, None, 2.0], "x"), (62, [1.0, float("nan"), 2.0], "x"), (63, [1.0], "x"), (64, [], "x"),
           (65, [0.0, 0.0, 0.0], None), *[(70 + i, rows[0][1], "x") for i in range(200)]]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, component string").repartition(40)
    want = {i: v for i, v, _ in [*rows, *odd] if i not in (60, 61, 62, 63, 64)}
    check_whitened(whitening.whitened_vectors(vectors).collect(), want)
    assert whitening.whitened_vectors(vectors.limit(0)).count() == 0
    same = whitening.whitened_vectors(vectors.where("vec_id >= 70")).collect()
    assert len(same) == 600 and {(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in same} == {(1, 0, None, None, None)}
