import os

import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Reads a table of the smallest test data."""
    return lambda name: spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet"))


#: Made-up texts for the tests: null, empty, blank, repeated, very long, and other scripts.
ODD_TEXTS = [None, "", " \n\t ", "one", "One", "a b c d e f", "a b c d e f", "İstanbul naïve 中文 ▁ x y",
             "tie tie tie tie", "word " * 30_000, "z" * 100_000]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts beside columns whose names operators use themselves."""
    return spark.createDataFrame(
        [(i, t, "x", 1.0, None) for i, t in enumerate(ODD_TEXTS)],
        "doc_id long, text string, id string, score double, spans string")


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}
