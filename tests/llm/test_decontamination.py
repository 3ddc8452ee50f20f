"""Test detection of benchmark copies and slot-value variants, using synthetic questions."""

import pytest

from swipelake.llm import documents as shared
from swipelake.llm.decontamination import drop_contaminated, find_contamination
from tests.comparing import plan_of, collect_rows
from tests.llm.corpus import (
    make_benchmark_df,
    collect_by_doc_id,
    documents,
    make_numbered_docs,
    generate_prose,
)

QUESTION_TEMPLATE = (
    "{a} walks {n} {unit} to the market and then meets {b} at the gate. If {c} has to walk another "
    "{m} {unit} to get back home, how far has {d} walked by the end of the trip?"
)


def make_question(a="Alice", b="Bob", n="3", m="4.5", unit="km", c=None, d=None):
    return QUESTION_TEMPLATE.format(a=a, b=b, c=c or a, d=d or a, n=n, m=m, unit=unit)


CONTAMINATED_TEXTS = {
    "copy": make_question(),
    "upper case": make_question().upper(),
    "lower case without punctuation": make_question()
    .lower()
    .replace(",", "")
    .replace("?", ""),
    "title case": make_question().title(),
    "wrapped": make_question().replace(" ", "\n  "),
    "other values": make_question("Zoë", "Ravi", "twelve", "1,200", "miles"),
    "two variants": make_question("Zoë", n="7")
    + " "
    + make_question("Ravi", "Zoë", n="9"),
    "one word lost": make_question("Zoë").replace("then ", ""),
    "one name mistyped": make_question(c="Alcie"),
    "first half": make_question()[:90],
}
CLEAN_TEXTS = {
    "inconsistent names": make_question(
        "Zoë", "Ravi", "8", "9", "feet", c="Omar", d="Li"
    ),
    "a common phrase": "by the end of the trip",
    "same words in another order": " ".join(reversed(make_question().split())),
}


@pytest.mark.parametrize("broadcast_bytes", [shared.MAX_BROADCAST_BYTES, 0])
def test_flags_only_contaminated_texts(spark, monkeypatch, configured, broadcast_bytes):
    monkeypatch.setattr(shared, "MAX_BROADCAST_BYTES", broadcast_bytes)
    cases = CONTAMINATED_TEXTS | CLEAN_TEXTS
    texts = [
        f"{generate_prose(n)} {passage} {generate_prose(-n)}"
        for n, passage in enumerate(cases.values())
    ]
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = find_contamination(
            make_numbered_docs(spark, texts),
            make_benchmark_df(spark, "other", make_question()),
        )
        actual = dict(
            zip(cases, (row for _, row in sorted(collect_by_doc_id(result_df).items())))
        )
        assert "Python" not in plan_of(result_df) and "Arrow" not in plan_of(result_df)
    assert {name for name in cases if actual[name]["contaminated"]} == set(
        CONTAMINATED_TEXTS
    )
    assert {actual[name]["item_id"] for name in CONTAMINATED_TEXTS} == {1}
    assert (actual["copy"]["coverage"], actual["copy"]["changed_slots"]) == (1.0, 0)
    assert (
        actual["other values"]["coverage"],
        actual["other values"]["changed_slots"],
    ) == (1.0, 8)
    assert actual["two variants"]["slot_consistency"] == 1.0


def test_slots_match_only_values_of_the_same_type(spark):
    template = "{0} buys {1} apples and {0} eats {1} of them so {0} has none"
    docs = make_numbered_docs(
        spark,
        [
            template.format("Li", 9),
            template.format(9, "Li"),
            template.format("Li", "kg"),
        ],
    )
    actual = collect_by_doc_id(
        find_contamination(docs, make_benchmark_df(spark, template.format("Alice", 4)))
    )
    assert [actual[n]["contaminated"] for n in range(3)] == [True, False, False]


def test_matches_question_with_many_mixed_type_slots(spark):
    item = "Alice ran 5 km in 30 minutes. Bob ran 7 km in 45 minutes. Who was faster?"
    variant = (
        "Zoë ran 12 miles in 2 hours. Li ran 20 miles in three hours. Who was faster?"
    )
    actual = collect_by_doc_id(
        find_contamination(
            make_numbered_docs(spark, [variant]), make_benchmark_df(spark, item)
        )
    )[0]
    assert (actual["coverage"], actual["changed_slots"]) == (1.0, 10)


def test_numeric_sequences_require_exact_match(spark):
    series, other_series = (
        " ".join(str(n * step) for n in range(20)) for step in (3, 7)
    )
    actual = collect_by_doc_id(
        find_contamination(
            make_numbered_docs(spark, [series, other_series]),
            make_benchmark_df(spark, series),
        )
    )
    assert [actual[n]["contaminated"] for n in (0, 1)] == [True, False]


def test_items_shorter_than_window_require_exact_token_match(spark):
    benchmark_df = make_benchmark_df(
        spark, "Who wrote Moby Dick?", "What is 7 + 5?", "Zugzwang", "?!"
    )
    copies = [
        f"{generate_prose(0)} WHO WROTE\nMOBY DICK {generate_prose(1)}",
        f"{generate_prose(2)} what is 7+5",
        "zugzwang",
    ]
    non_matches = ["Who wrote Oliver Twist?!", "What is 8 + 5?", "Who wrote Moby"]
    actual = collect_by_doc_id(
        find_contamination(
            make_numbered_docs(spark, copies + non_matches), benchmark_df
        )
    )
    assert [actual[n]["item_id"] for n in range(6)] == [0, 1, 2, None, None, None]
    assert [actual[n]["matched_tokens"] for n in range(3)] == [4, 5, 1]


def test_matches_embedded_items_in_scripts_without_spaces(spark):
    items = [
        "世界上最长的河流是哪一条",
        "いちばん高いタワーはどれですか",
        "แม่น้ำสายใดยาวที่สุด",
        "何为道",
    ]
    texts = [f"{item[-1]}{item}{item[0]}" for item in items] + ["世界上有很多条河流"]
    actual = collect_by_doc_id(
        find_contamination(
            make_numbered_docs(spark, texts), make_benchmark_df(spark, *items)
        )
    )
    assert [actual[n]["item_id"] for n in range(5)] == [0, 1, 2, 3, None]
    assert {actual[n]["coverage"] for n in range(4)} == {1.0}


def test_scattered_fragments_are_not_flagged(spark):
    words = make_question().split()
    fragments = [
        f"{' '.join(words[start : start + 7])} {generate_prose(start)}"
        for start in range(0, 28, 7)
    ]
    result_df = find_contamination(
        make_numbered_docs(spark, [" ".join(fragments)]),
        make_benchmark_df(spark, make_question()),
    )
    assert not collect_by_doc_id(result_df)[0]["contaminated"]


def test_counts_items_at_both_ends_of_long_text(spark):
    items = [
        generate_prose(1, 20, "zu"),
        generate_prose(2, 40, "zu"),
        generate_prose(2, 40, "zu"),
    ]
    docs = make_numbered_docs(
        spark, [f"{items[0]} {generate_prose(3, 50_000)} {items[1].upper()}"]
    )
    actual = collect_by_doc_id(
        find_contamination(docs, make_benchmark_df(spark, *items))
    )[0]
    assert (actual["n_items"], actual["item_id"], actual["matched_tokens"]) == (
        3,
        1,
        40,
    )


def test_rows_with_duplicate_ids_are_filtered_independently(spark):
    rows = [
        (1, make_question()),
        (1, "clean"),
        (None, make_question()),
        (None, "clean"),
        (None, "clean"),
    ]
    docs = documents(spark, rows)
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, make_question()))
    assert collect_rows(clean_df.select("text")) == [("clean",)] * 3
    assert drop_contaminated(docs, make_benchmark_df(spark)).count() == len(rows)
