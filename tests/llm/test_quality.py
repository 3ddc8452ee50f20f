"""Tests for base quality metrics against a Python reference and perplexity bounds on synthetic data."""

import os
import random
import re
from collections import Counter
from contextlib import suppress
from types import SimpleNamespace

import pytest
import xxhash

from swipelake.llm import arrays, cross_scoring, perplexity, words
from swipelake.llm.documents import WORD
from swipelake.llm.quality import drop_low_quality, judge_quality
from swipelake.workspace import SHUFFLE_CLEANUP_KEY, Workspace
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    make_numbered_docs,
    make_edge_case_rows,
    generate_prose,
    generate_uniform_text,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_metrics(text):
    tokens = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def test_base_metrics_match_reference(spark, monkeypatch):
    monkeypatch.setattr(words, "PIECE_BYTES", 2000)
    rng, alphabet = random.Random(0), [
        *"abcé#|😀\u00a0\x1c",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(600))) for _ in range(100)]
    unique_words = [f"w{n}" for n in range(75)]
    texts += [" ".join(unique_words[:size] + unique_words[:25]) for size in (74, 75)]
    texts += [" ".join(unique_words[:size]) for size in (49, 50)] + ["a a a", "a a a a"]
    texts += [row[1] for row in make_edge_case_rows()]
    quality_df = judge_quality(make_numbered_docs(spark, texts))
    expected = [(n, *compute_base_metrics(text or "")) for n, text in enumerate(texts)]
    assert_same_rows(quality_df.select("doc_id", *BASE_METRIC_COLUMNS), expected)
    assert quality_df.filter("base_failed AND kept").isEmpty()


def generate_ordered_text(seed):
    """Generate words in which each is followed by one of the next two in a cyclic vocabulary."""
    rng, index = random.Random(seed), 0
    return [
        f"om{chr(97 + (index := (index + rng.choice([1, 2])) % 26))}" for _ in range(60)
    ]


def test_perplexity_bounds_are_per_language_and_duplicates_are_kept(spark):
    rows = [(n, generate_prose(n, 300), "ka") for n in range(150)]
    rows += [(200 + n, generate_prose(0, 300), "ka") for n in range(80)]
    rows += [(300 + n, " ".join(generate_ordered_text(n)), "om") for n in range(100)]
    table_text = " | ".join(f"item{n}" for n in range(150))
    shuffled_text = " ".join(random.Random(0).sample(generate_ordered_text(0), 60))
    rows += [(900 + n, table_text.replace("item", f"row{n}"), "ka") for n in range(12)]
    rows += [(950, shuffled_text, "om"), (960, table_text, "rare")]
    rows += [(970 + n, generate_prose(1, lang="ru"), "rare") for n in range(25)]
    docs = documents(spark, rows)
    results = collect_by_doc_id(judge_quality(docs))

    reasons = {n: row["reason"] for n, row in results.items() if not row["base_failed"]}
    rejected = {n: reason for n, reason in reasons.items() if reason}
    assert rejected == dict.fromkeys(range(900, 912), "low_perplexity") | {
        950: "high_perplexity"
    }
    assert (
        results[300]["min_perplexity"]
        < results[300]["perplexity"]
        < results[0]["min_perplexity"]
    )
    assert (
        results[300]["max_perplexity"]
        < results[0]["perplexity"]
        < results[0]["max_perplexity"]
    )
    assert (results[960]["kept"], results[960]["min_perplexity"]) == (True, None)
    assert_same_rows(
        drop_low_quality(docs), [r for r in collect_rows(docs) if results[r[0]]["kept"]]
    )


def test_rejects_gibberish_with_normal_sentence_structure(spark):
    texts = [generate_prose(n, 300) for n in range(150)]
    counts = Counter(" ".join(texts).split())
    rng = random.Random(0)

    # Build synthetic gibberish: randomize letters in rare words, preserving case and punctuation.
    def randomize_letters(word):
        return re.sub("[a-z]", lambda _: rng.choice("bcdfghjqvwxyz"), word)

    gibberish = " ".join(
        word if counts[word] > 30 else randomize_letters(word)
        for word in texts[0].split()
    )
    results = collect_by_doc_id(
        judge_quality(make_numbered_docs(spark, [*texts, gibberish]))
    )
    assert {n: row["reason"] for n, row in results.items() if row["reason"]} == {
        150: "high_perplexity"
    }


def test_keeps_memorized_near_duplicates(spark):
    texts = [generate_prose(n, 300) for n in range(150)]
    texts += [" ".join(text.split()[:80]) for text in texts[:15]]
    results = collect_by_doc_id(
        judge_quality(make_numbered_docs(spark, texts))
    ).values()
    assert any(row["perplexity"] < row["min_perplexity"] for row in results)
    assert all(row["kept"] for row in results)


@pytest.mark.parametrize("crowd", ["copies", "short texts"])
def test_junk_in_a_third_of_rows_does_not_widen_perplexity_bounds(spark, crowd):
    table_text = " | ".join(f"item{n}" for n in range(150))
    junk_texts = [
        table_text if crowd == "copies" else f"page{n} | of{n} | all{n}"
        for n in range(78)
    ]
    junk_texts += [table_text.replace("item", f"row{n}") for n in range(5)]
    filtered_df = drop_low_quality(
        make_numbered_docs(
            spark, [generate_prose(n, 300) for n in range(150)] + junk_texts
        )
    )
    assert sorted(collect_by_doc_id(filtered_df)) == list(range(150))


def test_non_broadcast_model_matches_broadcast_result(spark, monkeypatch):
    docs = documents(
        spark, make_edge_case_rows() + [(100 + n, generate_prose(n)) for n in range(30)]
    )
    broadcast_rows = collect_rows(judge_quality(docs))
    monkeypatch.setattr(perplexity, "MAX_BROADCAST_ENTRIES", 0)
    assert_same_rows(judge_quality(docs.repartition(3)), broadcast_rows)


def test_peak_shuffle_disk_usage_is_under_half_of_text_size(
    spark, monkeypatch, configured
):
    texts = [generate_uniform_text(n, 3000) for n in range(500)]
    manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [str(local_dir) for local_dir in manager.localDirs()]
    original_store = Workspace.store
    seen_files = set()
    freed_bytes = [0]
    retained_bytes = []

    def measure_new_shuffle_bytes():
        total = 0
        for parent, _, names in (
            entry for local_dir in local_dirs for entry in os.walk(local_dir)
        ):
            for name in {
                name for name in names if name.startswith("shuffle")
            } - seen_files:
                seen_files.add(name)
                with suppress(FileNotFoundError):
                    total += os.path.getsize(f"{parent}/{name}")
        return total

    def store_and_track_shuffle(workspace, df):
        cleanup_enabled = spark.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
        with configured({SHUFFLE_CLEANUP_KEY: "false"}):
            stored_df = original_store(workspace, df)
        (freed_bytes if cleanup_enabled else retained_bytes).append(
            measure_new_shuffle_bytes()
        )
        return stored_df

    measure_new_shuffle_bytes()
    monkeypatch.setattr(Workspace, "store", store_and_track_shuffle)
    monkeypatch.setattr(cross_scoring, "PASS_GRAMS", 1 << 16)
    monkeypatch.setattr(cross_scoring, "MAX_PASSES", 4)
    assert (
        judge_quality(make_numbered_docs(spark, texts)).filter("perplexity > 1").count()
        == 500
    )
    assert 0 < max(freed_bytes) + sum(retained_bytes) < sum(map(len, texts)) / 2
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"


def test_only_long_words_are_hashed_individually(spark, monkeypatch):
    def checked_digest(word, seed):
        assert len(word) >= 32
        return xxhash.xxh64_intdigest(word, seed)

    monkeypatch.setattr(
        arrays, "xxhash", SimpleNamespace(xxh64_intdigest=checked_digest)
    )
    texts = [f"{generate_prose(n)} {'long' * 8}" for n in range(30)]
    assert (
        judge_quality(make_numbered_docs(spark, texts)).filter("perplexity > 1").count()
        == 30
    )
