"""Rows with the oddities that operators on texts must bear; all of them are made up for the tests."""

from __future__ import annotations

import os

import pytest

from equilake.llm import bpe

ODD_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One",
    "ÉCOLE école",
    "écOLE École",
    "the quick brown fox jumps over the lazy dog near the river bank today",
    "the quick brown fox jumps over the lazy dog near the river bank today",
    "THE quick brown fox jumps over the lazy dog near the river bank today",
    "voilà  deux  espaces 　 et 漢字 🙂 <|endoftext|> fin ",
    "a" * 30_000,
    "word " * 20_000,
    "x@y " * 3_000 + "1" * 20_000 + " 1 1" * 5_000,
    "a" + ".b" * 5_000 + "@c" + ".d" * 5_000,
]
#: Names that the operators use inside.
CLASHING = ("id", "key", "norm", "bits", "row", "mark", "value", "score", "ids", "label", "n")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with odd texts, a repeated row, a missing id and columns whose names clash with internal ones."""
    rows = [(i, t, *["clash"] * len(CLASHING)) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[7], (None, "no id", *[None] * len(CLASHING))]
    return spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{c} string" for c in CLASHING)).repartition(3)


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
