"""Synthetic documents for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ßo".split()

# Column names that collide with those the operators use internally.
COLLIDING_COLUMNS = (
    "row",
    "key",
    "digest",
    "size",
    "length",
    "rank",
    "label",
    "weight",
    "host",
    "Computed_0",
    "a.b",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate text from synthetic words. Texts with different seeds share no word 5-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's  a   test,\r\n\r\n  isn't it?!  I'LL see: 12,345.6 ",
    "naïve café — “ΟΔΟΣ” İstanbul é ́x",
    "漢字と😀👩‍👩‍👧 mixed　 wide  hard   spaces\u0085 \x1c \x00 end",
    "a<|endoftext|>b  <|endoftext|> <|startoftext|>, <|ENDOFTEXT|>",
    "x" * 5000,
    generate_text(99, 200_000),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def add_colliding_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``COLLIDING_COLUMNS`` and ``extra_columns``, each set to the literal "mine"."""
    return docs.select(
        "*",
        *[F.lit("mine").alias(name) for name in (*COLLIDING_COLUMNS, *extra_columns)],
    )


def assert_colliding_columns_preserved(result: DataFrame) -> None:
    assert {row[name] for row in result.collect() for name in COLLIDING_COLUMNS} == {
        "mine"
    }
