"""Small corpora for testing the text operators. All text is synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key _key words blocks spans score kept node label count found ids redacted family toxic _salt".split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wé zü".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate pseudo-words mixed with English stop words, with random punctuation and line breaks."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice("the of and to in is that with".split())
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) + rng.choice(
            [""] * 12 + [",", "."]
        )

    return "".join(
        generate_word() + rng.choice(" " * 30 + "\n") for _ in range(n_words)
    ).strip()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, duplicates, unusual characters, and a very long document and word."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c "),
        (None, generate_prose(901, 90)),
        (None, None),
        (904, generate_prose(902, 90)),
        (904, generate_prose(902, 90)),
        (904, generate_prose(903, 90)),
        (-(2**63), "x"),
        (2**63 - 1, "İK ſ Σ ß \x00 😀😀 ▁ 日本語の文。 é � <s> </s> <unk> <0x41> "),
        (905, generate_prose(904, 40_000)),
        (906, "ab" * 20_000),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame of ``rows``, with extra columns to test for name collisions."""
    docs_df = table(spark, "doc_id long, text string", *rows).repartition(3)
    return docs_df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def lowercase_ascii(text: str | None) -> str:
    """Lowercase only the ASCII letters in ``text``."""
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def tokenize_alphanumeric(text: str | None) -> list[str]:
    """Split ``text`` into tokens of lowercased ASCII letters, digits and non-ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def tokenize_whitespace(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
