"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from swipelake.sources.archive import feed_path
from swipelake.workspace import Workspace, get_shared_dir
from tests.comparing import collect_dicts, collect_rows
from tests.llm.corpus import (
    make_benchmark_df,
    documents,
    make_numbered_docs,
    make_edge_case_rows,
    generate_prose,
    generate_uniform_text,
)
from tests.llm.test_odd_rows import with_conflicting_columns

BENCHMARK_ITEM = generate_prose(2, 30)
CLEAN_DOC_IDS = range(100, 160)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rows = [
        (n, generate_prose(n, 300), "ka", "books" if n % 6 else "web")
        for n in CLEAN_DOC_IDS
    ]
    rows += [(200, "too short"), (201, None), (202, "again and again " * 100)]
    rows += [
        (203, generate_prose(100, 300)),
        (204, generate_prose(101, 300).replace(" ", "  ") + " ka"),
    ]
    rows += [(205, f"{generate_prose(205, 300)} {BENCHMARK_ITEM}")]
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, rows).write.parquet(feed_path(corpus_dir, "documents"))
    make_benchmark_df(spark, BENCHMARK_ITEM).write.parquet(
        feed_path(corpus_dir, "benchmark")
    )
    return corpus_dir


def test_pipeline_writes_clean_deduplicated_docs_in_target_proportions(spark, corpus):
    corpus_pipeline.main([corpus, f"{corpus}/shards"], spark)
    rows = collect_dicts(spark.read.parquet(f"{corpus}/shards"))
    assert {row["doc_id"] for row in rows} <= set(CLEAN_DOC_IDS)
    assert all(row["text"] == generate_prose(row["doc_id"], 300) for row in rows)
    assert Counter(row["source"] for row in rows) == {"web": 30, "books": 30}
    assert sorted(row["slot"] * 16 + row["shard"] for row in rows) == list(range(60))


# Expected output row count per stage for the 16 edge-case input rows.
EXPECTED_ROW_COUNTS = {
    "quality_rules": 8,
    "simhash_near_dedup": 11,
    "benchmark_decontamination": 15,
    "sharding": 16,
}


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_handle_edge_case_rows_and_empty_input(spark, corpus, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    result_df = stage(spark, docs, corpus)
    rows = collect_rows(result_df)
    assert result_df.columns == docs.columns
    assert len(rows) == EXPECTED_ROW_COUNTS.get(name, len(rows)) > 0
    if name != "sharding":
        assert set(rows) <= set(collect_rows(docs))
    assert (
        stage(spark, with_conflicting_columns(documents(spark, [])), corpus).collect()
        == []
    )


def test_quality_stage_peak_disk_usage_is_below_input_size(spark, monkeypatch):
    texts = [generate_uniform_text(n, 3000) for n in range(500)]
    shared_dir = Path(get_shared_dir(spark))
    original_store = Workspace.store
    usage_bytes = []

    def record_disk_usage():
        usage_bytes.append(
            sum(file.stat().st_size for file in shared_dir.rglob("*.parquet"))
        )

    def store_and_record_usage(workspace, rows):
        stored_df = original_store(workspace, rows)
        record_disk_usage()
        return stored_df

    record_disk_usage()
    monkeypatch.setattr(Workspace, "store", store_and_record_usage)
    assert (
        corpus_pipeline.filter_by_quality(
            spark, make_numbered_docs(spark, texts), ""
        ).count()
        == 500
    )
    assert max(usage_bytes) - usage_bytes[0] < sum(map(len, texts))
