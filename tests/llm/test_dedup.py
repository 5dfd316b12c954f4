"""Exact and near duplicates against plain Python over all pairs."""

import hashlib
import random
from collections import defaultdict

import pytest

from payline.llm import exact_dedup, near_dedup, repeats
from payline.llm.components import connected_components
from tests.llm.conftest import ODD_TEXTS, rows


def by_text(texts):
    groups = defaultdict(list)
    for i, t in texts:
        groups[t or ""].append(i)
    return groups


@pytest.mark.parametrize("keep,best", [("largest", max), ("smallest", min)])
def test_exact_groups(table, odd_docs, keep, best):
    for docs in (table("documents"), odd_docs):
        groups = by_text((r.doc_id, r.text) for r in docs.collect())
        found = rows(exact_dedup.exact_groups(docs, keep=keep))
        assert len(found) == docs.count()
        for text, ids in groups.items():
            for i in ids:
                r = found[i]
                assert (r.keep_id, r.group_size, r.kept) == (best(ids), len(ids), i == best(ids))
                assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
        left = exact_dedup.drop_exact_copies(docs, keep=keep)
        assert left.columns == docs.columns
        assert sorted(r.doc_id for r in left.collect()) == sorted(best(x) for x in groups.values())


def shingles(text, words):
    w = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x1c", "x").encode().split()
    return {tuple(w[i:i + words]) for i in range(max(min(len(w), 1), len(w) - words + 1))}


def true_groups(texts, words, percent):
    sets = {i: shingles(t, words) for i, t in texts}
    group = {i: i for i in sets}

    def top(x):
        while group[x] != x:
            x = group[x]
        return x

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                p, q = sorted((top(a), top(b)))
                group[q] = p
    return {i: (len(sets[i]), top(i)) for i in ids}


def edited_copies(n=120):
    """Made-up copies of two texts with more and more words replaced."""
    draw = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    bases = [[draw.choice(words) for _ in range(150)] for _ in range(2)]
    out = []
    for i in range(n):
        text = list(bases[i % 2])
        for _ in range(draw.choice((0, 1, 2, 3, 5, 8, 20))):
            text[draw.randrange(len(text))] = draw.choice(words)
        out.append((i, " ".join(text)))
    return out


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80), (3, 50)])
def test_near_groups(spark, table, odd_docs, words, percent):
    copies = spark.createDataFrame(edited_copies(), "doc_id long, text string")
    for docs in (table("documents"), odd_docs, copies):
        expected = true_groups([(r.doc_id, r.text) for r in docs.collect()], words, percent)
        found = rows(near_dedup.near_duplicate_groups(docs, words=words, percent=percent))
        assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == expected
        assert all(r.kept == (i == r.component_id) for i, r in found.items())


def test_large_clusters_are_cut_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 7)
    texts = edited_copies()
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = rows(near_dedup.near_duplicate_groups(docs, words=3, percent=85))
    assert {i: r.component_id for i, r in found.items()} == {i: c for i, (_, c) in true_groups(texts, 3, 85).items()}


def test_drop_near_copies_keeps_columns(odd_docs):
    left = near_dedup.drop_near_copies(odd_docs)
    assert left.columns == odd_docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, t in enumerate(ODD_TEXTS)} - {4, 6}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.exact_groups(empty).count() == 0
    assert near_dedup.near_duplicate_groups(empty).count() == 0


def test_components_of_chains_and_stars(spark, scratch):
    links = [(k, k + 1) for k in range(100, 160)] + [(5, k) for k in range(200, 260)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), f"{scratch}/cc").collect()
    assert {r.id: r.component for r in found} == (
        {k: 100 for k in range(100, 161)} | {k: 5 for k in [5, *range(200, 260)]} | {7: 7})


def bytes_repeated(texts, length=200):
    """Covered bytes per text, by counting every string of ``length`` bytes."""
    data = {i: (t or "").encode() for i, t in texts}
    count = defaultdict(int)
    for d in data.values():
        for k in range(len(d) - length + 1):
            count[hash(d[k:k + length])] += 1
    out = {}
    for i, d in data.items():
        kept, stop, spans = bytearray(), 0, 0
        for k in range(len(d)):
            if k + length <= len(d) and count[hash(d[k:k + length])] > 1:
                spans += k > stop or not stop
                stop = k + length
            if k >= stop:
                kept.append(d[k])
        out[i] = (len(d), len(d) - len(kept), spans, bytes(kept))
    return out


def test_repeated_strings_are_cut(spark, table, odd_docs):
    draw = random.Random(1)
    noise = lambda n: "".join(draw.choice("abcdé ") for _ in range(n))
    shared = noise(600)
    # Made-up texts with parts of one passage, just long enough and just too short.
    parts = [noise(50) + shared[a:b] + noise(70) for a, b in ((0, 400), (100, 320), (300, 600), (0, 150), (250, 450), (120, 300))]
    made_up = spark.createDataFrame(list(enumerate([*parts, shared, shared, "ab" * 150, noise(199)])), "doc_id long, text string")
    for docs in (made_up, odd_docs.where("length(text) < 50000 or text is null"), table("documents")):
        expected = bytes_repeated([(r.doc_id, r.text) for r in docs.collect()])
        found = rows(repeats.without_repeats(docs))
        assert {i: (r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for i, r in found.items()} == expected


def test_a_passage_with_many_surroundings_is_not_compared_in_one_task(spark, monkeypatch):
    draw = random.Random(2)
    noise = lambda n: "".join(draw.choice("abcdé ") for _ in range(n))
    # Made-up texts around one passage; some share a little more on one side.
    passage, ends = noise(230), [noise(40) for _ in range(4)]
    texts = [noise(draw.randrange(90)) + draw.choice(ends)[draw.randrange(40):] + passage[draw.choice((0, 0, 25, 45)):]
             + draw.choice(ends)[:draw.randrange(40)] + noise(draw.randrange(90)) for _ in range(80)]
    compared = repeats._compared

    def bounded(rows):
        assert rows.groupby("anchor").size().max() <= 10
        return compared(rows)

    monkeypatch.setattr(repeats, "PACK", 10)
    monkeypatch.setattr(repeats, "_compared", bounded)
    found = rows(repeats.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert {i: (r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for i, r in found.items()} == bytes_repeated(enumerate(texts))


def test_rows_loaded_twice_stay_once(spark):
    # Made-up rows: whole rows repeated, and an id with a second text that another id wins.
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (2, "b"), (3, None), (3, ""), (None, "c"), (None, "c")],
                                 "doc_id long, text string")
    left = exact_dedup.drop_exact_copies(docs).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in left) == [(0, "c"), (1, "a"), (2, "b"), (3, "")]


def test_a_large_group_gives_about_one_candidate_link_per_text(spark, tmp_path):
    bands = [(i, k * 100 + i % (k + 2)) for i in range(200) for k in range(8)]
    links = near_dedup.candidate_links(spark.createDataFrame(bands, "id long, band long")).cache()
    assert links.count() <= 240
    found = connected_components(links, str(tmp_path)).collect()
    assert {r.id for r in found} == set(range(200)) and {r.component for r in found} == {0}
