"""Run a built-in corpus query and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from swipelake.llm import queries
from swipelake.session import build_session

QUERIES = (
    queries.benchmark_contamination,
    queries.document_licenses,
    queries.document_languages,
    queries.deduplicated_lines,
    queries.page_url_verdicts,
    queries.document_quality,
    queries.document_shards,
    queries.document_pseudo_likelihoods,
    queries.near_duplicate_documents,
    queries.source_mix,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser("swipelake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.add_argument("corpus", help="folder with the corpus tables")
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = spark or build_session(args.query.__name__)
    args.query(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
