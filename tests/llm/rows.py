"""Small document tables for the tests of the corpus operators."""

import random

COLUMNS = "doc_id long, text string, source string"

# Texts that are made up to be awkward: null, empty, blank, repeated rows, non-Latin, very long.
ODD = [(1, None, "a"), (2, "", None), (3, " \t\n", "a"), (4, "One two three.", "a"), (4, "One two three.", "a"),
       (5, "\nOne  two three.", "b"), (None, "no id here at all", "b"), (6, "é " * 40_000, "b"), (7, "中文 ½ ² <|endoftext|>\x1c!", "c")]


def prose(seed: int, words: int) -> str:
    """Made-up prose of random words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9))) for _ in range(words))


def documents(spark, rows, columns=COLUMNS):
    return spark.createDataFrame(rows, columns)


def clashing(docs):
    """The same rows with extra columns whose names the operators use inside."""
    from pyspark.sql import functions as F

    names = ["body", "line", "row", "slot", "component", "tokens", "part", "good", "mix_uses", "text_hash"]
    return docs.select("*", *[F.lit("x").alias(n) for n in names])
