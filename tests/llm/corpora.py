"""Small corpora that the tests build."""

from __future__ import annotations

import random

ODD_TEXTS = ["", None, " ", "   a  b   ", "a\n \n b", "x\t\t y z", "<|endoftext|>hi <|endoftext|> there", "don't we'll 's", "1234 5 6.7",
             "́a ́", "emoji \U0001F600 \U0001F469‍\U0001F467", "aaaaaaa aaaa", "\x1c a", "▁▁ a▁b", "a" * 3000,
             "\r\n\r\n a", "\x00 z\x85 q", "___ a_", "Naïve STRASSE İ Σς.", "word " * 4000, "word " * 4000]


def prose(seed: int, words: int, letters: str = "abcdefghij", longest: int = 8) -> str:
    """Words of random letters."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(letters) for _ in range(pick.randint(2, longest))) for _ in range(words))


def documents(spark, texts, first_id: int = 0, **columns):
    """A documents table whose other columns bear names that the operators use themselves."""
    rows = [(first_id + n, text, None, 7, "x", *(c[n] for c in columns.values())) for n, text in enumerate(texts)]
    schema = "doc_id long, text string, source string, rank int, label string" + "".join(f", {c} string" for c in columns)
    return spark.createDataFrame(rows, schema)
