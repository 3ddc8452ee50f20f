"""Tests for the built-in corpus queries, run against the sample corpus."""

import os
import subprocess
import sys
import zlib
from pathlib import Path
from statistics import fmean

import duckdb
import pytest

import swipelake
from swipelake.llm import queries
from swipelake.llm.__main__ import main
from swipelake.sources.archive import feed_path
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import collect_by_doc_id


@pytest.fixture(scope="module")
def docs(spark, sample_archive):
    return collect_by_doc_id(
        queries.read_corpus_table(spark, sample_archive, "documents")
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.deduplicated_lines, queries.DEDUPLICATED_LINES_SQL),
        (queries.page_url_verdicts, queries.PAGE_URL_VERDICTS_SQL),
    ],
    ids=["lines", "urls"],
)
def test_query_matches_reference_sql(spark, sample_archive, query, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(feed_path(sample_archive, table)).create_view(table)
        expected = connection.sql(sql)
        result = query(spark, sample_archive)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def test_flags_all_documents_containing_benchmark_items(spark, sample_archive, docs):
    items = collect_rows(
        queries.read_corpus_table(spark, sample_archive, "benchmark").select("text")
    )
    expected_ids = {
        n for n, doc in docs.items() if any(item in doc["text"] for (item,) in items)
    }
    flagged = collect_by_doc_id(
        queries.benchmark_contamination(spark, sample_archive).filter("contaminated")
    )
    assert (
        expected_ids
        and expected_ids <= flagged.keys()
        and len(flagged) <= 1.1 * len(expected_ids)
    )


def test_language_detection_accuracy_on_held_out_documents(spark, sample_archive, docs):
    predictions = collect_by_doc_id(queries.document_languages(spark, sample_archive))
    held_out_ids = {n for n in docs if zlib.crc32(str(n).encode()) % 5 == 0}
    assert held_out_ids == {n for n, row in predictions.items() if row["held_out"]}
    assert (
        fmean(predictions[n]["lang_pred"] == docs[n]["lang"] for n in held_out_ids)
        > 0.97
    )


def test_quality_filter_agrees_with_labels(spark, sample_archive):
    labels_df = queries.read_corpus_table(spark, sample_archive, "labels")
    quality_df = queries.document_quality(spark, sample_archive).filter(
        "NOT base_failed"
    )
    rows = collect_rows(quality_df.join(labels_df, "doc_id").select("quality", "kept"))
    assert fmean(kept for quality, kept in rows if quality == 1) > 0.99
    assert fmean(kept for quality, kept in rows if quality == 0) < 0.15


def test_cli_writes_query_result(spark, sample_archive, docs, tmp_path):
    main(["document_licenses", sample_archive, str(tmp_path / "out")], spark)
    mit_docs = collect_by_doc_id(
        spark.read.parquet(str(tmp_path / "out")).filter("license = 'MIT'")
    )
    assert (
        mit_docs.keys()
        == {n for n, doc in docs.items() if "MIT License" in doc["text"]}
        != set()
    )


def test_queries_run_without_package_installed_on_workers(sample_archive, tmp_path):
    script = f"""
import sys
sys.path.append({str(Path(swipelake.__file__).parents[1])!r})
from swipelake.llm import queries as q
from swipelake.session import build_session
settings = {{"spark.sql.shuffle.partitions": "2", "spark.checkpoint.dir": {str(tmp_path)!r}}}
spark = build_session(master="local[2]", settings=settings)
for query in (q.document_languages, q.page_url_verdicts, q.document_quality, q.document_shards,
              q.document_pseudo_likelihoods, q.near_duplicate_documents):
    assert query(spark, {sample_archive!r}).collect()
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=environment, check=True
    )
