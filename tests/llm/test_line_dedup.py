"""Test sliding-window line deduplication against a sequential reference implementation."""

import random

import pytest

from swipelake.llm.line_dedup import remove_repeated_lines
from tests.comparing import assert_same_rows, plan_of
from tests.llm.corpus import collect_by_doc_id, documents, make_numbered_docs


def deduplicate_lines_reference(texts, window_size):
    seen = set()
    for doc_id, text in enumerate(texts):
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [n for n, line in enumerate(lines) if line.strip()]
        for window_indices in zip(
            *(nonblank_indices[offset:] for offset in range(window_size))
        ):
            dedup_key = tuple(lines[n].strip() for n in window_indices)
            if dedup_key in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(dedup_key)
        retained_lines = [
            line for n, line in enumerate(lines) if n not in removed_indices
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(removed_indices)


@pytest.mark.parametrize("window", [1, 3])
def test_deduplication_matches_sequential_reference(spark, window):
    rng = random.Random(window)
    lines = [*"abcdefg", "ab", "", " ", " a\r"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(80)]
    deduped_df = remove_repeated_lines(
        make_numbered_docs(spark, texts).repartition(5), window
    )
    result_df = deduped_df.select("doc_id", "text", "n_lines", "removed_lines")
    assert_same_rows(result_df, deduplicate_lines_reference(texts, window))
    assert "Python" not in plan_of(result_df) and "Arrow" not in plan_of(result_df)


def test_overlapping_windows_merge_into_spans(spark):
    texts = ["a\nb\nc\nd\ne", "x\na\nb\n\nc\nd\ny\nc\nd\ne", "a\nb\nz\nd\ne", "a\nb\nc"]
    actual = collect_by_doc_id(remove_repeated_lines(make_numbered_docs(spark, texts)))
    assert [actual[n]["text"] for n in range(4)] == [texts[0], "x\ny", texts[2], ""]
    assert actual[1]["removed_spans"] == [
        {"first": 1, "last": 5},
        {"first": 7, "last": 9},
    ]


def test_identical_rows_count_as_one_occurrence_and_null_ids_sort_last(spark):
    text = "a\nb\nc"
    deduped_df = remove_repeated_lines(
        documents(spark, [(None, text), (7, text), (7, text)])
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [(None, ""), (7, text), (7, text)]
    )
