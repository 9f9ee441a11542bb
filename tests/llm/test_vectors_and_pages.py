"""Vector operators against brute force, and page extraction on made-up pages."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import html, neighbours, vector_links
from tidemark.llm.components import connected_components

SCHEMA = "vec_id long, embedding array<double>"


def vectors(n: int, size: int = 24) -> tuple[np.ndarray, list]:
    """Random vectors with near copies, and rows without a direction."""
    draw = np.random.default_rng(5)
    rows = draw.normal(size=(n, size))
    rows[n // 2:] = rows[draw.integers(0, n // 2, n - n // 2)] + draw.normal(size=(n - n // 2, size)) * draw.choice([0, 0.1, 0.45], (n - n // 2, 1))
    odd = [None, [], [0.0] * size, [None] * size, [float("nan")] * size, [float("inf")] * size, [1.0]]
    return rows, [(i, row.tolist()) for i, row in enumerate(rows)] + [(n + i, row) for i, row in enumerate(odd)]


def test_similar_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "PART_ROWS", 150)  # so that strips are split into parts
    rows, table = vectors(600)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    group = np.arange(len(rows))
    while True:
        new = np.where(near, group, len(rows)).min(axis=1)
        if (new == group).all():
            break
        group = new
    found = {r.vec_id: r for r in vector_links.similar_vectors(spark.createDataFrame(table, SCHEMA)).collect()}
    assert len(found) == len(table)
    for i in range(len(rows)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (near[i].sum() - 1, group[i], group[i] == i)
    assert all(found[i].n_links == 0 and found[i].kept for i in range(len(rows), len(table)))
    assert vector_links.similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_nearest_vectors_reach_nine_tenths(spark):
    rows, table = vectors(3000)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    found: dict[int, list] = {}
    for row in neighbours.nearest(spark.createDataFrame(table, SCHEMA), F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row)
    hits = 0
    for i in range(0, len(rows), 50):
        scores = unit @ unit[i]
        scores[i] = -2
        hits += len({r.vec_id for r in found[i]} & set(np.argsort(-scores, kind="stable")[:5].tolist()))
        assert [r["rank"] for r in found[i]] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in found[i]], scores[[r.vec_id for r in found[i]]])
    assert hits >= 0.9 * 5 * len(found)
    assert neighbours.nearest(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_small_groups_of_copies_get_all_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_ROWS", 3)  # so that most groups have a list of their own
    rows = np.repeat(np.random.default_rng(8).normal(size=(100, 24)), 3, axis=0)
    found = neighbours.nearest(spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], SCHEMA), F.lit(True))
    ranks = {r.query_id: r.ranks for r in found.groupBy("query_id").agg(F.sort_array(F.collect_list("rank")).alias("ranks")).collect()}
    assert ranks == {i: [1, 2, 3, 4, 5] for i in range(len(rows))}
    few = neighbours.nearest(spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows[:3])], SCHEMA), F.lit(True))
    assert few.count() == 6


def test_split_lists_and_queries_give_the_same_neighbours(spark, monkeypatch):
    rows, table = vectors(1200)
    rows = spark.createDataFrame(table + [(2000 + i, rows[0].tolist()) for i in range(600)], SCHEMA)  # a third is one vector
    whole = neighbours.nearest(rows, F.lit(True)).collect()
    monkeypatch.setattr(neighbours, "PART_ROWS", 100)
    split = neighbours.nearest(rows, F.lit(True)).collect()
    assert len(whole) == 5 * 1800 and {r[:3] for r in whole} == {r[:3] for r in split}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 200)] + [(5, 5), (300, 300), (None, 7)]
    found = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 31)} | {i: 100 for i in range(100, 200)}


def test_minimum_cut_is_the_cheapest_labelling():
    draw = np.random.default_rng(6)
    for _ in range(300):
        costs = draw.normal(0, 1, 7)
        ties = {(a, b): float(draw.random() * 2) for a in range(7) for b in range(a + 1, 7) if draw.random() < 0.4}

        def price(labels, costs=costs, ties=ties) -> float:
            return sum(abs(c) for c, x in zip(costs, labels, strict=True) if x != (c > 0)) + sum(w for (a, b), w in ties.items() if labels[a] != labels[b])

        best = min(price([bool(n >> k & 1) for k in range(7)]) for n in range(128))
        assert abs(price(html.minimum_cut(costs.tolist(), ties)) - best) < 1e-6


def test_page_text_goes_on_after_an_open_head_and_an_empty_image(spark):
    article = "<article><p>First paragraph.</p>{}<p>Second paragraph.</p></article>"
    rows = [(1, "u", "<html><head class=header><meta charset=utf-8><title>T</title><style>p {}</style><body>" + article.format("")),
            (2, "u", "<head><title>T</title>" + article.format("")),
            (3, "u", "<body>" + article.format("<svg class='icon' viewBox=\"0 0 1 1\"/>")),
            (4, "u", "<body>" + article.format("<svg><path d='M0 0'/><text>hidden</text></svg>"))]
    found = html.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == dict.fromkeys(range(1, 5), "First paragraph.\nSecond paragraph.")


def test_page_text_leaves_out_what_surrounds_the_article(spark):
    marked = ("<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><article><h1>Title  &amp; more</h1><p>First\n<b>para</b>graph.<p>Of."
              "<div class='ad'>Buy this now, it is very good for you.</div></article><footer>&copy; site</footer>")
    plain = ("<body class='has-sidebar'><div class='top'><a href=1>One</a> <a href=2>Two</a></div><div class='text'><h1>The title of it</h1>"
             "<p>A long paragraph with many words in it, so that it reads as running text.</p><p>Short.</p><p>Another paragraph that goes on for a while and ends here.</p></div>"
             "<div id='comments'><p>I disagree with this article in all ways, and will say so at length.</p></div>"
             "<form><p>Subscribe to our long newsletter, it is good.</p></form><script>if (a < b) x('<p>no</p>')")
    rows = [(1, "u", marked), (2, "u", plain), (3, None, None), (4, "u", ""), (5, "u", "<nav>Only a menu</nav>")]
    found = {r.page_id: r for r in html.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1].text == "Title & more\nFirst paragraph.\nOf."
    assert found[2].text.split("\n") == ["The title of it", "A long paragraph with many words in it, so that it reads as running text.", "Short.",
                                         "Another paragraph that goes on for a while and ends here."]
    assert [found[i].text for i in (3, 4, 5)] == ["", "", ""] and found[1].n_chars == len(found[1].text)


PROSE = "The boats came back to the harbour before noon, and the crews sold what they had caught on the quay."


def test_page_text_looks_past_names_that_do_not_fit(spark):
    menu = "<nav><a href=/>Home</a><a href=/news>News</a></nav>"
    paragraphs = f"<p>{PROSE}</p><p>So it was.</p><p>{PROSE}</p>"
    rows = [(1, "u", f"<body><form action=/><div>{menu}</div><h1>Boats</h1>{paragraphs * 3}<footer>Contact</footer></form>"),
            (2, "u", f"<body>{menu}<article class='content no-sidebar'><h1>Boats</h1>{paragraphs}</article>"),
            (3, "u", f"<body>{menu}<div class=post><header class='entry-header'><h1>Boats</h1></header>{paragraphs}</div>"),
            (4, "u", f"<body>{menu}<div id='promo-layout'><h1>Boats</h1>{paragraphs * 3}</div>"),
            (5, "u", f"<body>{menu}<div class=post><h1>Boats</h1>{paragraphs}<form><label>Your name</label><p>Write to us.</p></form></div>")]
    found = {r.page_id: r.text for r in html.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = [PROSE, "So it was.", PROSE]
    assert {i: t.split("\n") for i, t in found.items()} == {i: ["Boats", *text * (3 if i in (1, 4) else 1)] for i in range(1, 6)}


def test_the_cut_keeps_short_lines_amid_paragraphs():
    found = html.blocks(f"<body><div><p>{PROSE}</p><p>Yes</p><p>{PROSE}</p></div><div><p><a href=1>One</a></p><p><a href=2>Two</a></p></div>")
    alone = [float(np.dot(html._features(b), html.PRIOR)) > 0 for b in found]
    assert alone == [True, False, True, False, False]
    assert html.label_blocks(found, html.PRIOR) == [True, True, True, False, False]


def test_long_pages_and_empty_tables_of_pages(spark):
    sizes = np.random.default_rng(3).choice([1, 2, 4, 8, 30], 8000)
    page = "<body>" + "".join(f"<p>{' '.join(['word'] * n)}{'.' if n > 3 else ''}</p>" for n in sizes)
    schema = "page_id long, url string, html string, text string, name int"
    rows = html.extract_text(spark.createDataFrame([(1, "u", page, "own", 1), (1, "u", page, "own", 1)], schema)).collect()
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0].n_chars > 0.9 * sum(sizes * 5)
    assert html.extract_text(spark.createDataFrame([], schema)).collect() == []


def test_single_precision_vectors_are_exchanged_as_such(spark, monkeypatch):
    rows, _ = vectors(300)
    kept, write = {}, vector_links.written
    monkeypatch.setattr(vector_links, "written", lambda df, name: kept.setdefault(name, write(df, name)))
    single = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<float>")
    found = sorted(vector_links.similar_vectors(single).collect())
    assert kept["vector-classes"].schema["embedding"].dataType.simpleString() == "array<float>"
    kept.clear()
    assert found == sorted(vector_links.similar_vectors(single.withColumn("embedding", F.col("embedding").cast("array<double>"))).collect())
