"""Synthetic text generators and other helpers for the corpus operator tests."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support import table

_SYLLABLES = "an ble do er fu ing ka lo mi ne or pa que ri st tu é ß".split()


def generate_text(seed: int | str, num_words: int) -> str:
    """Generate `num_words` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def junk(seed: int | str, num_words: int) -> str:
    """Generate deliberately corrupted test text, with symbols between the words."""
    return generate_text(seed, num_words).replace(
        " ", random.Random(seed).choice(["### ", " | ", "$$$ "])
    )


def replace_words(text: str, replacements: dict[int, str]) -> str:
    """Replace the words at the positions given in `replacements`."""
    return " ".join(replacements.get(i, word) for i, word in enumerate(text.split(" ")))


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return table(spark, "doc_id long, text string", list(enumerate(texts)))


def sort_by_id(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, sorted by `doc_id`."""
    return df.toArrow().sort_by("doc_id").to_pylist()
