"""Test that every operator returns one result per edge-case row, regardless of extra columns."""

import pytest
from pyspark.sql.functions import lit

from swipelake.llm.decontamination import find_contamination
from swipelake.llm.language_id import fit_language_model, identify_languages
from swipelake.llm.licenses import scan_licenses
from swipelake.llm.line_dedup import remove_repeated_lines
from swipelake.llm.mixing import assign_cyclic_weights, plan_mix
from swipelake.llm.pseudo_likelihood import score_corpus
from swipelake.llm.quality import judge_quality
from swipelake.llm.sharding import assign_shards
from swipelake.llm.simhash import near_duplicate_groups
from swipelake.llm.url_filter import evaluate_url_rules
from tests.comparing import assert_same_rows, collect_dicts
from tests.llm.corpus import (
    make_benchmark_df,
    documents,
    make_edge_case_rows,
    generate_prose,
)
from tests.samples import make_df

CONFLICTING_COLUMNS = """
    key row count first size hash word words lines spans start model fingerprint component shard
    slot row_number host path verdict kept lang_id source_key score tokens taken `odd.name`
""".split()


def _classify_texts_as_urls(docs):
    rule_rows = [("block", "example.com", "/")]
    rules_df = make_df(
        docs.sparkSession, "verdict string, host string, path string", rule_rows
    )
    return evaluate_url_rules(docs.withColumnRenamed("text", "url"), rules_df)


# Operator name -> (operator, expected column values when the text is null).
OPERATORS = {
    "contamination": (
        lambda docs: find_contamination(
            docs, make_benchmark_df(docs.sparkSession, generate_prose(1, 30), None, "")
        ),
        {"contaminated": False, "n_items": 0, "item_id": None},
    ),
    "licenses": (scan_licenses, {"license": None, "category": "none", "licenses": []}),
    "languages": (
        lambda docs: identify_languages(docs, fit_language_model(docs)),
        {"lang_pred": "und", "score": 0.0},
    ),
    "lines": (remove_repeated_lines, {"text": None, "n_lines": 0, "removed_spans": []}),
    "urls": (
        _classify_texts_as_urls,
        {"host": "", "path": "", "rule": None, "verdict": "allow"},
    ),
    "quality": (judge_quality, {"n_words": 0, "kept": False, "perplexity": None}),
    "shards": (lambda docs: assign_shards(docs, 4), {"text": None, "row_number": 5}),
    "likelihood": (
        score_corpus,
        {"pseudo_log_likelihood": 0.0, "pseudo_perplexity": None},
    ),
    "simhash": (
        near_duplicate_groups,
        {"fingerprint": 0, "component_id": 3, "component_size": 4},
    ),
    "mix": (
        lambda docs: plan_mix(docs, assign_cyclic_weights(docs, [1, 2])).documents.drop(
            "key"
        ),
        {"size": 0, "taken": 0},
    ),
}


def with_conflicting_columns(docs):
    return docs.select(
        "*", *(lit("extra").alias(name.strip("`")) for name in CONFLICTING_COLUMNS)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_handle_edge_case_rows_and_empty_input(spark, name):
    operator, expected_for_null = OPERATORS[name]
    result_df = operator(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    rows = collect_dicts(result_df)
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert_same_rows(
        [(row["doc_id"],) for row in rows], [row[:1] for row in make_edge_case_rows()]
    )
    [null_text_row] = [row for row in rows if row["doc_id"] == 3]
    assert {
        column: null_text_row[column] for column in expected_for_null
    } == expected_for_null
    assert all(
        row.get("key", "extra") == row.get("odd.name", "extra") == "extra"
        for row in rows
    )

    empty_result_df = operator(with_conflicting_columns(documents(spark, [])))
    assert empty_result_df.dtypes == result_df.dtypes
    assert empty_result_df.collect() == []


@pytest.mark.parametrize(
    "name", ["contamination", "licenses", "languages", "lines", "urls"]
)
def test_operators_handle_invalid_utf8(spark, name):
    # These bytes are deliberately not UTF-8.
    invalid_utf8 = lit(b"ka://ri \xff\xfe to \xe2\x82").cast("string")
    docs = documents(spark, [(1, "")]).withColumn("text", invalid_utf8)
    assert len(OPERATORS[name][0](docs).collect()) == 1
