"""Benchmark passages, licence statements and personal data against plain Python."""

import re
import time

import pytest

from payline.llm import decontamination, licenses, personal_data
from tests.llm.conftest import rows

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def words_of(text):
    return WORD.findall(lower(text))


def leaks(texts, items, window):
    windows = {}
    for item, text in items:
        w = words_of(text)
        for k in range(max(min(len(w), 1), len(w) - window + 1)):
            windows.setdefault(tuple(w[k:k + window]), set()).add(str(item))
    out = {}
    for i, text in texts:
        w, hit, who = words_of(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if found := windows.get(tuple(w[k:k + size])):
                    hit |= set(range(k, k + size))
                    who |= found
        out[i] = (len(w), len(hit), sorted(who))
    return out


@pytest.mark.parametrize("block_words", [200_000, 50])
def test_benchmark_hits(spark, table, odd_docs, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    made_up = spark.createDataFrame([(1, "tie tie"), (2, "One"), (3, None), (4, ""), (5, "b c d e f"), (5, "c d"),
                                     (6, "a b a b a b a b a b a b a b"), (7, "naïve 中文")], "item_id long, text string")
    cases = [(odd_docs, made_up, 10), (odd_docs, made_up, 3)]
    if block_words > 50:
        cases.append((table("documents"), table("benchmark"), 10))
    for docs, items, window in cases:
        expected = leaks([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()], window)
        found = decontamination.benchmark_hits(docs, items, window=window).withColumn("hit", decontamination.hit_words())
        assert {i: (r.n_words, r.hit, r["items"]) for i, r in rows(found).items()} == expected


def test_repeated_and_null_ids_do_not_depend_on_the_number_of_blocks(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b c x"), (1, "a b c x"), (1, "x"), (None, "d e f"), (None, "d e f a b c"), (2, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c"), (2, "d e f"), (3, "x")], "item_id long, text string")
    found = []
    for words in (200_000, 2):
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", words)
        hits = decontamination.benchmark_hits(docs, items, window=3)
        found.append(sorted((str(r.doc_id), r.n_words, str(r.spans), tuple(r["items"])) for r in hits.collect()))
    assert found[0] == found[1] and len(found[0]) == 6


def test_a_long_run_of_one_word_is_learnt_in_linear_time():
    machine = decontamination.PhraseAutomaton(10)
    machine.add("long", [1] * 30_000)
    machine.add("short", [1, 1])
    started = time.process_time()
    machine.finish()
    assert time.process_time() - started < 5
    assert machine.search([1] * 12 + [2, 1, 1]) == ([(0, 12), (13, 15)], {"long", "short"})


def test_short_items_drop_only_documents_they_fill(spark):
    long_item = " ".join("abcdefghijkl")
    docs = spark.createDataFrame([(1, "see " + long_item), (2, "in general this is fine"), (3, "In general"), (4, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, long_item), (2, "in general"), (3, "")], "item_id long, text string")
    assert set(rows(decontamination.without_leaks(docs, items))) == {2, 4}


def test_passages_are_cut_or_their_documents_dropped(spark):
    docs = spark.createDataFrame([(1, "Début a b c fin."), (2, "a b c"), (3, None), (4, "clean")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "A b C")], "item_id long, text string")
    cut = rows(decontamination.decontaminated(docs, items, window=3, max_coverage=0.8))
    assert {i: r.text for i, r in cut.items()} == {1: "Début  fin.", 3: None, 4: "clean"}
    assert set(rows(decontamination.decontaminated(docs, items, window=3, max_coverage=0))) == {3, 4}


def test_license_phrases_and_counts(spark, table, odd_docs):
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    made_up = spark.createDataFrame([
        (1, "CC-BY-NC cc by nc, cc by nc-sa"), (2, "Released under the MIT License. Apache License, Version 2.0"),
        (3, "submit license"), (4, "under the mit licensed"), (5, "xcc by nc")], "doc_id long, text string")
    for docs in (table("documents"), odd_docs, made_up):
        found = rows(licenses.license_scan(docs))
        for r in docs.collect():
            w = words_of(r.text)
            expected = sorted((k, label) for label, p in phrases.items() for k in range(len(w)) if w[k:k + len(p.split())] == p.split())
            own = found[r.doc_id]
            assert own.n_words == len(w)
            assert sorted((d.begin, d.label) for d in own.detections if d.base) == expected


def test_contained_detections_are_dropped(spark):
    docs = spark.createDataFrame([(1, "licensed under the GNU General Public License, version 3."), (2, "Apache License"),
                                  (3, "SPDX-License-Identifier: CC-BY-SA 4.0")], "doc_id long, text string")
    found = {i: [d.label for d in r.detections] for i, r in rows(licenses.license_scan(docs)).items()}
    assert found[1] == ["gpl-3"] and found[2] == ["apache"] and found[3] == ["cc-by-sa-4.0"]
    assert len(licenses.signature_rules()) > 200


def test_statements_across_line_breaks_and_hyphens(spark):
    expected = {"All rights\nreserved": ["all-rights-reserved"], "released into the public\n  domain": ["public-domain"],
                "Creative-Commons Attribution 4.0": ["cc-by-4.0"], "Creative Commons Zero": ["cc0"],
                "creative commons zero v1.0": ["cc0-1"], "free BSD-style": [], "the new\nunlicense": ["unlicense"]}
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    found = rows(licenses.license_scan(docs))
    assert [[d.label for d in found[i].detections] for i in range(len(expected))] == list(expected.values())


def luhn(d):
    return sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(d))) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub("[ -]", "", m)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_personal_data(spark, table, odd_docs):
    # Made-up strings around the edges of each pattern.
    made_up = ["a@b@c.de@f.gh x@a.b@c.d", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.4", "4111 1111 1111 1111-4111111111111111",
               "+1 (212) 555-0100 +12 +1+1234567890123 +1 2", "é@ü.de é.a@b.co..uk", "@ :// + 12 1", "1." * 500,
               "token = \"24be64439e3e49cf46b2d7c90f3602a3\" DE89 3704 0044 0532 0130 00 https://a.b/c?d", "5" * 3000]
    made_up = spark.createDataFrame(list(enumerate(made_up)), "doc_id long, text string")
    for docs in (table("documents"), odd_docs, made_up):
        found = rows(personal_data.personal_data(docs))
        for r in docs.collect():
            expected = [(m.start(), k, kind, m.end()) for k, (kind, (p, good)) in enumerate(PATTERNS.items())
                        for m in re.finditer(p, r.text or "") if good(m[0])]
            spans = [(s.start, personal_data.KINDS.index(s.kind), s.kind, s.end) for s in found[r.doc_id].spans]
            assert spans == sorted(spans)
            assert [s for s in spans if s[1] < 4] == sorted(expected)
    assert {s.kind for s in found[7].spans} == {"secret", "iban", "url"}
