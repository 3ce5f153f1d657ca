import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, size int, row int, fp int, length int, copies int, target int, line string"


def documents(spark, texts, sources=None):
    """A document table with further columns whose names the operators use themselves."""
    sources = sources or ["a"] * len(texts)
    rows = [(k, t, "en", s, len(t or ""), "k", 1, 2, 3, 4, 5, 6, "l") for k, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """NULL, blank, very long, repeated and ordinary texts, with and without a source; one row occurs twice."""
    words = " ".join(f"w{k}" for k in range(80))
    texts = [None, "", " \n\t", "one", words, words, words.replace("w7 ", "x "), "long " * 60_000, "é ü ß  x\n\n   y ", "a\n" * 500, "The <|endoftext|> end."]
    docs = documents(spark, texts, [None, "b", "a", None, "a", "b", "b", "c", "a", "b", "a"])
    return docs.union(docs.where("doc_id = 4"))


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])
