"""The corpus pipeline on a small made-up corpus whose outcome is known."""

import numpy as np

import corpus_pipeline


def test_each_stage_takes_out_what_it_should(spark, scratch):
    draw = np.random.default_rng(9)
    words = ["".join(draw.choice(list("aeioulnrst"), 6)) for _ in range(4000)]

    def text(n=60):
        return " ".join(draw.choice(words, n))

    # Made-up insults in every third of the labelled texts.
    labelled = [(i, f"{text(draw.integers(1, 300))} {'grobnik' if i % 3 == 0 else text(1)} {text(5)}") for i in range(600)]
    item, near = text(20), text(200)
    docs = labelled + [(1000, "same text, twice"), (1001, "same text, twice"), (1001, "same text, twice"),
                       (1010, near), (1011, near + " end"), (1020, f"Quoted: {item} so far."), (1030, None), (1040, ""),
                       (1050, "In general this is a clean text."), (1060, "word " * 50_000)]
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in docs],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(600)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    spark.createDataFrame([("q1", item), ("q2", "in general"), ("q3", None)], "item_id string, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    left = corpus_pipeline.run(spark, scratch).collect()
    kept = sorted(r.doc_id for r in left if r.doc_id >= 1000)
    assert len([i for i in kept if i in (1000, 1001)]) == 1
    assert len([i for i in kept if i in (1030, 1040)]) == 1
    assert [i for i in kept if i not in (1000, 1001, 1030, 1040)] == [1010, 1050, 1060]
    others = {r.doc_id for r in left if r.doc_id < 600}
    assert len([i for i in others if i % 3 == 0]) <= 5 and len([i for i in others if i % 3]) >= 395
    texts = {i: t or "" for i, t in docs}
    assert all(r.decoded == texts[r.doc_id] and r.n_pieces == len(r.piece_ids) and r.lang == "en" for r in left)
