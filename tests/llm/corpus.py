"""Small test corpora. All languages, texts and addresses in these tests are synthetic."""

import random
from functools import cache
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession

from tests.comparing import collect_dicts
from tests.samples import make_df

SYLLABLES = {
    "ka": ["ka", "ri", "to", "mu", "se", "na", "lo", "pi"],
    "zu": ["zu", "ör", "ech", "na", "ß", "ung", "se", "wi"],
    "ru": ["да", "но", "ви", "ск", "ол", "ар", "те", "му"],
}


@cache
def _build_lexicon(lang: str) -> tuple[list[str], list[float]]:
    words = [
        "".join(parts)
        for n in (1, 2, 3, 4)
        for parts in product(SYLLABLES[lang], repeat=n)
    ]
    return words, list(accumulate(1 / rank for rank in range(1, len(words) + 1)))


def generate_prose(seed: int, num_words: int = 120, lang: str = "ka") -> str:
    """Generate text with sentences, line breaks and Zipfian word frequencies."""
    rng, (lexicon, cum_weights) = random.Random(seed), _build_lexicon(lang)
    tokens, separator = [], ". "
    for word in rng.choices(lexicon, cum_weights=cum_weights, k=num_words):
        tokens.append(word.capitalize() if "." in separator else word)
        separator = rng.choices([" ", ", ", ". ", ".\n"], [80, 8, 8, 4])[0]
        tokens.append(separator)
    return "".join(tokens).rstrip()


def generate_uniform_text(seed: int, num_words: int) -> str:
    """Generate text from uniformly sampled words, so that n-grams rarely repeat in a corpus."""
    return " ".join(
        f"word{n}" for n in random.Random(seed).choices(range(20_000), k=num_words)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` tuples, with optional ``lang`` and ``source``."""
    padded_rows = [(*row, *("ka", "web")[len(row) - 2 :]) for row in rows]
    return make_df(
        spark, "doc_id long, text string, lang string, source string", padded_rows
    )


def make_numbered_docs(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def make_benchmark_df(spark: SparkSession, *texts: str | None) -> DataFrame:
    return make_df(spark, "item_id long, text string", list(enumerate(texts)))


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    return {row["doc_id"]: row for row in collect_dicts(df)}


def make_edge_case_rows() -> list[tuple]:
    """Return edge cases: nulls in each column, wordless or very long texts, duplicate rows/IDs."""
    return [
        (1, generate_prose(1)),
        (1, generate_prose(1)),
        (1, generate_prose(2)),
        (2, generate_prose(1), None, None),
        (None, generate_prose(3)),
        (None, generate_prose(4), "zu", "books"),
        (None, None, None, None),
        (3, None),
        (4, ""),
        (5, " \t\n\x0b\x0c\r"),
        (6, "12 + 3"),
        (7, "a\x00b\u00a0c\u2028d 😀 İ \u0301"),
        (8, generate_prose(8, 70_000)),
        (9, "x" * 300_000),
        (10, "same line\n" * 20_000),
        (-(2**63), generate_prose(11, lang="ru"), "ru", ""),
    ]
