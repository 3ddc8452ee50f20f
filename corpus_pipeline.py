"""Build training shards from a raw corpus: filter, deduplicate, decontaminate, mix and shuffle.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
All stages except the last preserve the input schema. See the underlying operators for how
nulls, empty text, duplicate rows and empty tables are handled.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from swipelake.llm.decontamination import drop_contaminated
from swipelake.llm.mixing import assign_cyclic_weights, plan_mix
from swipelake.llm.quality import drop_low_quality
from swipelake.llm.queries import SHARDS, SOURCE_WEIGHTS, read_corpus_table
from swipelake.llm.sharding import assign_shards, write_shards
from swipelake.llm.simhash import drop_near_duplicates
from swipelake.session import build_session
from swipelake.workspace import Workspace, step_workspaces


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or outside their language's perplexity range."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents, zero to three times each, to match the source weights."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), shards=SHARDS
    ).apply_to(docs)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row, including duplicates, its own ``row_number``, ``shard`` and ``slot``."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sharded corpus, materializing each stage's output to shared storage."""
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    docs = read_corpus_table(spark, sf_dir, "documents")
    with step_workspaces(spark, "stage") as workspaces:
        for stage in upstream_stages:
            docs = next(workspaces).store(stage(spark, docs, sf_dir))
        return Workspace(spark, "corpus").store(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args(argv)
    write_shards(
        run(spark or build_session("corpus pipeline"), args.corpus), args.output
    )


if __name__ == "__main__":
    main()
