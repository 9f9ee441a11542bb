"""Document operators against brute force, exact round trips and odd rows. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tidemark.llm import jobs, language, licences, minhash, packing, passages, quality, shingles, tokens, wordtable

SCHEMA = "doc_id long, text string"
PARTS = ["a", "B", " ", "  ", "\n", "'s", "'", "é", "1", "\xa0", " ", "\x1c", "\x85", "!", "<|endoftext|>", "日", "\t", " \n ", "\x0b", "ß", "́", "Σ"]


def odd_texts(n: int) -> list[str]:
    draw = random.Random(1)
    return ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 14))) for _ in range(n)]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def prose(draw: random.Random, n: int) -> list[str]:
    return [f"w{draw.randrange(3000)}" for _ in range(n)]


def test_hashed_words_agree_with_a_plain_split():
    texts = ["Ab c\td  e", "", None, " lead é tail ", "q" * 3_000_000 + " z", *odd_texts(500)]
    hashes, begins, ends, offsets = shingles.hashed_words(pa.array(texts))
    expected = [words_of(t) for t in texts]
    assert np.diff(offsets).tolist() == [len(w) for w in expected]
    assert len(set(hashes.tolist())) == len({w for ws in expected for w in ws})
    cut = [(texts[i] or "").encode()[b:e].decode().lower() for i in range(4) for b, e in
           zip(begins[offsets[i]:offsets[i + 1]], ends[offsets[i]:offsets[i + 1]], strict=True)]
    assert cut == [w for ws in expected[:4] for w in ws]


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(2)
    base = prose(draw, 120)
    texts = [" ".join(base), " ".join(base).upper(), " ".join([*base[:60], "new", *base[61:]]), " ".join(base[:-9]), " ".join(prose(draw, 80)), "one two", "ONE  two", "one", "", None]
    for _ in range(30):
        edited = list(base)
        for _ in range(draw.randrange(6)):
            edited[draw.randrange(120)] = "x"
        texts.append(" ".join(edited))
    sets = []
    for text in texts:
        w = words_of(text)
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "one two", "x")]
    found = minhash.near_duplicates(spark.createDataFrame(rows, f"{SCHEMA}, component_id string"), part=85).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in found if r.doc_id is not None} == {
        i: (group[i], len(sets[i])) for i in range(len(texts))}
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)]
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_duplicates_are_found_among_many_similar_documents(spark, monkeypatch):
    monkeypatch.setattr(minhash, "PART_MEMBERS", 40)  # so that buckets are split into parts
    draw = np.random.default_rng(7)
    slots = draw.integers(0, 2, (500, 44))
    slots[490:] = slots[200:210]
    slots[490:, 0] ^= 1
    texts = [" ".join(f"s{k}x{x} " + " ".join(f"w{k}x{i}" for i in range(17)) for k, x in enumerate(row)) + " end of it all" for row in slots]
    # a slot lies in five shingles, but the first one in one only
    apart = (slots[:, None] != slots) @ np.array([1] + [5] * 43)
    total = 44 * 18 + 4 - 4
    group = np.arange(len(slots))
    for a, b in np.argwhere(100 * (total - apart) >= 90 * (total + apart)):
        group[group == max(group[a], group[b])] = min(group[a], group[b])
    found = minhash.near_duplicates(spark.createDataFrame([*enumerate(texts)], SCHEMA), part=90).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group.tolist()))
    assert (group[490:] < 490).all() and len(set(group.tolist())) > 400


def test_configurations_hold_every_piece_in_few_sequences():
    counts = np.bincount(np.random.default_rng(3).integers(1, 1025, 5000), minlength=1025)
    found = packing.configurations(counts, 1024)
    held = np.zeros(1025, np.int64)
    for content, times in found:
        assert sum(content) <= 1024
        np.add.at(held, list(content), times)
    assert (held == counts).all()
    assert sum(times for _, times in found) <= 1.01 * (counts @ np.arange(1025)) / 1024 + 1


def test_packing_keeps_the_ids_of_pieces_out_of_python(spark, capsys):
    """Pieces made up for the test: places depend on lengths, so the large column of ids stays behind."""
    pieces = spark.range(300).selectExpr("id as doc_id", "id % 9 + 1 as length", "sequence(1, int(id % 9 + 1)) as ids")
    packed = packing.pack(pieces, 10, ["doc_id"])
    packed.explain()
    assert "MapInArrow" not in capsys.readouterr().out
    filled: dict[int, list] = {}
    for r in packed.collect():
        assert r.ids == list(range(1, r.doc_id % 9 + 2))
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in filled.values():
        places.sort()
        assert [offset for offset, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 10
    assert sum(map(len, filled.values())) == 300


def test_packed_pieces_give_back_the_token_ids(spark):
    texts = [None, "", "word " * 3000, *odd_texts(300)]
    rows = [*enumerate(texts), (5, texts[5])]
    tokenizer = Tokenizer.from_str(jobs.tokenizer_json("byte_bpe_50k.json"))
    found = sorted(jobs.packed(spark.createDataFrame(rows, SCHEMA), with_ids=True).collect(), key=lambda r: (r.sequence_id, r.offset))
    pieces, end, sequence = {}, 0, None
    for row in found:
        assert row.offset == (end if row.sequence_id == sequence else 0)
        sequence, end = row.sequence_id, row.offset + row.length
        assert end <= 1024 and row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        pieces.setdefault(row.doc_id, {})[row.piece] = row.ids
    assert len(found) == sum(len(p) for p in pieces.values()) + 1
    for i, text in enumerate(texts):
        assert sum((pieces[i][k] for k in sorted(pieces[i])), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    assert jobs.packed(spark.createDataFrame([], SCHEMA)).count() == 0


def test_word_table_encodes_and_decodes_like_the_tokenizer(spark):
    texts = [None, *odd_texts(2000)]
    definition = jobs.tokenizer_json("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(definition)
    documents = spark.createDataFrame([*enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in wordtable.encode_and_decode(documents, definition).collect()}
    digests = {r.doc_id: r for r in wordtable.encode_and_decode(documents, definition, digests=True).collect()}
    assert len(found) == len(digests) == len(texts)
    for doc_id, row in found.items():
        ids = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids
        expected = " ".join(map(str, ids)), tokenizer.decode(ids, skip_special_tokens=False)
        assert (row.n_tokens, row.ids, row.decoded) == (len(ids), *expected)
        assert (digests[doc_id].ids_sha256, digests[doc_id].decoded_sha256) == tuple(
            hashlib.sha256(x.encode()).hexdigest() for x in expected)
    blank = spark.createDataFrame([(1, " "), (1, None)], SCHEMA)
    assert [tuple(r) for r in wordtable.encode_and_decode(blank, definition).collect()] == [(1, 0, "", "")] * 2
    assert wordtable.encode_and_decode(spark.createDataFrame([], SCHEMA), definition).count() == 0


def test_encoder_refuses_merges_out_of_order():
    definition = '{"version": "1.0", "truncation": null, "padding": null, "added_tokens": [], "normalizer": null, "pre_tokenizer": null, ' \
                 '"post_processor": null, "decoder": null, "model": {"type": "BPE", "vocab": {"a": 0, "b": 1, "ab": 3, "ba": 2}, "merges": ["a b", "b a"]}}'
    with pytest.raises(ValueError, match="order"):
        tokens.byte_level_encoder(definition)


def test_repeated_passages_are_found_and_cut(spark):
    draw = random.Random(4)
    shared, long = prose(draw, 60), prose(draw, 300)
    edited = [*long[:100], "edited", *long[101:]]
    rows = [(1, " ".join(prose(draw, 200) + shared)), (2, " ".join(["é"] + shared + prose(draw, 90))), (3, " ".join(long)), (4, " ".join(edited)),
            (5, "x " * 500), (6, None), (7, ""), (8, " ".join(prose(draw, 30) + shared[:40])), (9, " ".join(prose(draw, 900)))]
    documents = spark.createDataFrame(rows, SCHEMA)
    found = passages.repeated_passages(documents)
    assert {(r.doc_id, r.first_doc_id, r.n_words) for r in found.collect()} == {(2, 1, 60), (4, 3, 300)}
    texts = {r.doc_id: r.text for r in passages.without_passages(documents, found).collect()}
    assert texts[2].split() == ["é", *rows[1][1].split()[61:]] and texts[4] == ""
    assert all(texts[i] == t for i, t in rows if i not in (2, 4))
    assert passages.repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_edited_passages_are_found(spark):
    draw = random.Random(9)
    rows = []
    for i in range(0, 800, 2):
        shared = prose(draw, 50)
        edited = [*shared[:25], "edited", *shared[26:]]  # 41 of 51 shingles stay the same
        rows += [(i + k, " ".join(prose(draw, 60) + part + prose(draw, 60))) for k, part in enumerate((shared, edited))]
    found = passages.repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id, r.first_doc_id) for r in found} == {(i + 1, i) for i in range(0, 800, 2)}


def test_languages_are_told_on_held_out_documents(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    found = jobs.document_languages(spark, f"{data_dir}/odd").join(documents, "doc_id").where("held_out and lang is not null and text is not null")
    right, total = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right >= 0.97 * total > 0
    unlabelled = spark.createDataFrame([(1, "text", None), (2, None, None), (3, "123 !", None)], f"{SCHEMA}, lang string")
    assert {r.lang_pred for r in language.identify_languages(unlabelled, F.lit(False)).collect()} == {"und"}


def test_quality_agrees_with_labels(spark, data_dir):
    found = jobs.document_quality(spark, f"{data_dir}/sf0.01").join(spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet"), "doc_id")
    clean = F.expr("quality = 1 and toxic = 0")
    rates = found.groupBy(clean.alias("clean")).agg(F.avg(F.col("kept").cast("int"))).collect()
    rates = dict(tuple(r) for r in rates)
    assert rates[True] > 0.97 and rates[False] < 0.15
    empty = spark.createDataFrame([(1, "some text", None, None, None), (2, None, None, None, None)], f"{SCHEMA}, source string, lang string, n_chars long")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {(r.doc_id, r.score) for r in quality.score_quality(empty, labels).collect()} == {(1, 1.0), (2, 0.0)}


def test_each_quality_view_learns_from_what_the_other_is_sure_of(spark):
    # made up: only the source tells whether documents without a label are good, and they have words of their own
    rows = [(i, f"{('alpha', 'beta', 'gamma', 'delta')[i % 2 + 2 * (i >= 400)]} word{i % 7}", f"s{i % 2}", "en", 20) for i in range(1200)]
    documents = spark.createDataFrame(rows, f"{SCHEMA}, source string, lang string, n_chars long")
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(400)], "doc_id long, quality int, toxic int")
    model = quality.train(documents, labels)
    good, poor = model.text.margins(*quality._text_features(pa.array(["gamma word1", "delta word1"])))
    assert good > poor + 1


def test_licence_statements_name_their_family(spark):
    rows = [(1, "Some text.\nLicensed under the Apache License, Version 2.0.\nmore"), (2, "RELEASED UNDER THE MIT LICENSE"), (3, "He forgot his driver license at home."),
            (4, "nothing of the kind, mit Worten"), (5, None), (6, "")]
    found = licences.licence_statements(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(1, 1, "apache"), (2, 0, "mit"), (3, 0, "unknown")}


def test_wrapped_licence_notices_name_their_family(spark):
    notices = {
        "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
            of this software and associated documentation files (the "Software"), to deal
            in the Software without restriction""",
        "bsd": """Redistribution and use in source and binary forms, with or
            without modification, are permitted provided that the following conditions are met:""",
        "apache": """Licensed under the Apache License,
            Version 2.0 (the "License"); you may not use this file except in
            compliance with the License.""",
        "gpl": """This program is free software: you can redistribute it and/or modify
            it under the terms of the GNU General Public License as published by
            the Free Software Foundation, either version 3 of the License, or
            (at your option) any later version."""}
    texts = {i: f"A first line.\n\n{text}\n\nThe general public came." for i, text in enumerate(notices.values())}
    texts[4] = "The harbour office issued\nher fishing license in May,\nfree of charge, to the person\nwho had asked for it."
    texts[5] = "Released under the MIT\n\nlicense plate"  # a blank line ends a notice
    texts[6] = "word " * 300_000 + "\nReleased under\nthe MIT License.\n" + "word\n" * 100_000
    found: dict[int, set] = {}
    for row in licences.licence_statements(spark.createDataFrame(list(texts.items()), SCHEMA)).collect():
        found.setdefault(row.doc_id, set()).add(row.family)
    assert {i: names - {"unknown"} for i, names in found.items()} == {i: {name} for i, name in enumerate([*notices])} | {4: set(), 5: set(), 6: {"mit"}}
    assert licences.licence_statements(spark.createDataFrame([], SCHEMA)).collect() == []


def _saved(df) -> str:
    from tidemark.session import new_work_dir

    path = new_work_dir(df.sparkSession, "stage-test")
    df.write.parquet(path)
    return path


def test_a_passage_is_found_beside_documents_that_hold_only_parts_of_it(spark):
    # made-up words: in each group two documents share 60 words, and two earlier ones hold parts of these
    draw = np.random.default_rng(8)
    words = lambda n: " ".join(f"w{x}" for x in draw.integers(0, 10**9, n))
    rows = []
    for group in range(60):
        shared = words(60).split()
        texts = [" ".join(shared[:35]), " ".join(shared[25:]), " ".join(shared), " ".join(shared)]
        rows += [(10 * group + i, f"{words(80)} {t} {words(80)}") for i, t in enumerate(texts)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.first_doc_id) for r in found} == {(10 * g + 3, 10 * g + 2) for g in range(60)}
    assert all(r.n_words == 60 for r in found)


def test_quality_of_documents_with_columns_of_other_names_and_very_long_texts(spark):
    # made-up texts: clean ones say "good words", poor ones are symbols
    rows = [(i, "good words in a row " * (2 + i % 7) if i % 2 else "$$ ## !! " * (3 + i % 5), "s", "en", 50, "x", 1) for i in range(200)]
    rows += [(1000, "good words in a row " * 100_000, "s", "en", 2_000_000, "x", 1), (None, None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, good string, quality int")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(150)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r.kept for r in quality.score_quality(docs, labels).collect()}
    assert len(found) == 202 and found[1000] and not found[None] and all(found[i] == bool(i % 2) for i in range(200))
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, k in found.items() if k}
    assert quality.score_quality(docs.limit(0), labels).count() == 0
