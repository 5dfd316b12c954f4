"""Token files against the tokenizer itself, read whole and document by document."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from payline.llm import token_files
from payline.llm.queries import stored_token_ids
from tests.llm.conftest import ODD_TEXTS

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up texts with what can go wrong at the edges of words.
EDGES = ["Don't STOP, it's O'Neill's... (really?!)", "a\n\nb\tc  d\r\ne\x0bf\x1cg h i", "naïve Ångström J̌ é İstanbul ΟΔΟΣ",
         "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>", "12345 3.14, A1b2", "日本語のテキスト 🙂🙂", " lead", "trail ", ",", "word," * 50,
         "z" * 5000, "Ab cd. " * 30_000]


def plain_ids(text):
    return Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False).ids + [2]


def test_files_hold_the_tokenizers_ids(spark, scratch):
    texts = dict(enumerate([*ODD_TEXTS, *EDGES]))
    docs = spark.createDataFrame([(900 - i, t, "x") for i, t in texts.items()], "doc_id long, text string, start string")
    token_files.write_token_files(docs.repartition(4), f"{scratch}/out", PATH, end_id=2)
    found = sorted(token_files.read_token_files(spark, f"{scratch}/out").collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in found] == sorted(900 - i for i in texts)
    start = 0
    for r in found:
        ids = plain_ids(texts[900 - r.doc_id])
        assert np.frombuffer(r.ids, "<u4").tolist() == ids, texts[900 - r.doc_id]
        assert (r.start, r.n_tokens) == (start, len(ids))
        start += len(ids)
    one = token_files.read_token_files(spark, f"{scratch}/out", only=[900, 899, 5]).collect()
    assert sorted((r.doc_id, bytes(r.ids)) for r in one) == [(r.doc_id, bytes(r.ids)) for r in found if r.doc_id >= 899]


def test_many_files_keep_one_order(spark, scratch, monkeypatch):
    docs = spark.createDataFrame([(i // 2, f"text number {i}") for i in range(600)] + [(None, "no id")], "doc_id long, text string")
    files = token_files.write_token_files(docs.repartition(6), f"{scratch}/out", PATH, end_id=7)
    found = sorted(token_files.read_token_files(spark, f"{scratch}/out").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, *sorted(i // 2 for i in range(600))]
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()
    assert sum(f.n_docs for f in files.collect()) == 601


def test_a_wrong_dictionary_is_refused(spark, scratch):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    files = token_files.write_token_files(docs, f"{scratch}/out", PATH, end_id=2)
    name = files.first().file
    with pytest.raises(ValueError):
        token_files.TokenFile(f"{scratch}/out/data", name, b"another")


def test_query_and_empty_table(spark, table, scratch):
    texts = {r.doc_id: r.text for r in table("documents").collect()}
    table("documents").write.parquet(f"{scratch}/documents.parquet")
    tokenizer, start = Tokenizer.from_file(PATH), 0
    rows = {r.doc_id: r for r in stored_token_ids(spark, scratch).collect()}
    for i in sorted(texts):
        ids = np.array(tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [2], "<u4")
        assert tuple(rows[i]) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    table("documents").limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    assert stored_token_ids(spark, f"{scratch}/none").count() == 0
