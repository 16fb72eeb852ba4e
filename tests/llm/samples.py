"""Synthetic text and edge-case documents for the text operator tests."""

import random
import re
import string

from pyspark.sql.functions import create_map, lit

from pixelweir.tables import create_small_table

SCHEMA = "doc_id long, text string, lang string, source string"
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "doc row key label score size copies position line kept tag spans _salt col a.b".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed, n_words, letters="abdeghiklmnoprstu"):
    """Generate random words, so that texts with different seeds have almost no overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def edited(text, seed, n_edits):
    """Return a near-duplicate of the text with ``n_edits`` words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


LONG_TEXT = "\n".join(random_text(f"long {line}", 50) for line in range(2000))

EDGE_CASE_DOCS = [
    (101, None, "en", "a"),
    (102, "", "en", "a"),
    (103, " \t\r\n\x0b\x0c", None, "b"),
    (104, LONG_TEXT, "en", "b"),
    (105, random_text("repeated", 40), "en", "a"),
    (105, random_text("repeated", 40), "en", "a"),
    (106, random_text("one text", 40), "en", None),
    (106, random_text("another text", 40), "en", None),
    (None, random_text("no id", 40), "en", "a"),
    (None, None, None, None),
    (-107, "😀 Ünï\xa0çödé\u2028İß 漢字 \x00 <|endoftext|>", "xx", "é"),
]


def documents(spark, rows, partitions=3):
    """Create a DataFrame from ``(doc_id, text, lang, source)`` or ``(doc_id, text)`` rows."""
    padded_rows = [(*row, "en", "a")[:4] if len(row) == 2 else row for row in rows]
    return create_small_table(spark, padded_rows, SCHEMA).repartition(partitions)


def with_conflicting_columns(df):
    extra_cols = [
        create_map(lit(name), lit(1)).alias(name) for name in CONFLICTING_COLUMNS
    ]
    return df.select("*", *extra_cols)


def awkward(spark, extra_rows=()):
    return with_conflicting_columns(documents(spark, [*EDGE_CASE_DOCS, *extra_rows]))


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def found(df, *columns):
    return sort_rows(df.select(*columns or ["*"]).collect())
