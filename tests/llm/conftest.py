import os

import pytest

# Spark's Python workers import the library too.
_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [_ROOT, os.environ.get("PYTHONPATH")]))

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "id long, body string, key long, class string, kept string, x int, score double")

# Made up for the tests.
LONG = " ".join(f"word{i % 977} {i}" for i in range(60_000))
LINE = "This line is found in many documents, word for word."
TEXTS = [
    None, "", " ", "\n\n", "one", "Zwei Wörter", "a  b\tc\r\n d", "naïve ﬁne “quotes” 日本語 テキスト",
    "x<|endoftext|> y", "it's we'll 'tis''s 12 3456 !!! ...", "\U0001f600 \U0001f600\U0001f600", LONG,
    "same text here with some words\n" + LINE, "same text here with some words\n" + LINE,
    *(f"document number {i} says something of its own\n  {LINE.upper()} \nend {i}" for i in range(6)),
]


@pytest.fixture(scope="session")
def texts(spark):
    """Odd documents: nulls, empty and long texts, copies, a row that repeats,
    and columns named like those that the operators use themselves."""
    rows = [(i, t, [None, "en", "de"][i % 3], None if i % 4 == 0 else "web", None if t is None else len(t),
             7, "b", 1, "c", "k", 3, 0.5) for i, t in enumerate(TEXTS)]
    rows.append(rows[5])
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_texts(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def corpus(spark, data_dir):
    return os.path.join(data_dir, "sf0.01")
