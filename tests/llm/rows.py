"""Small made-up texts, odd ones among them, shared by the tests of the text operators."""

from __future__ import annotations

import random

WORDS = "the cat sat on a mat while rain fell over grey roofs and no one spoke of it again".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


LONG = prose(1, 3000)
PASSAGE = prose(2, 60)
NEAR = prose(3, 200)
TEXTS = [
    None, "", " \n\t", "one", "four words in here", "five words are in here", "x" * 500, "ab" * 180,
    "x" * 199, "日本語 text\n\n▁mark  two spaces ", LONG, LONG, LONG + " end",
    prose(4, 50) + "\n" + PASSAGE + "\n" + prose(5, 70), prose(6, 80) + PASSAGE + "!",
    NEAR, NEAR.replace("cat", "dog", 1), "start " + NEAR, prose(7, 30) * 3,
    "same line here\nsame line here\nother\nsame line here", "A B! " * 40, "a # b $ c | " * 9,
]


def documents(spark):
    """Rows with null and repeated ids, and a column whose name operators use themselves."""
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, 1) for i, t in enumerate(TEXTS)]
    rows += [rows[13], (None, "a text without an id, but with some words in it", "s0", 2)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, key int"
                                 ).repartition(3)


def no_documents(spark):
    return documents(spark).where("doc_id < 0")
