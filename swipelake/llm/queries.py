"""Predefined queries that run each corpus operator on a full table in a corpus directory.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``),
``benchmark.parquet`` (``item_id``, ``text``) and ``pages.parquet`` (``page_id``, ``url``).
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
)

from swipelake.llm.decontamination import find_contamination
from swipelake.llm.language_id import fit_language_model, identify_languages
from swipelake.llm.licenses import scan_licenses
from swipelake.llm.line_dedup import remove_repeated_lines
from swipelake.llm.mixing import assign_cyclic_weights, plan_mix
from swipelake.llm.pseudo_likelihood import score_corpus
from swipelake.llm.quality import judge_quality
from swipelake.llm.sharding import assign_shards
from swipelake.llm.simhash import near_duplicate_groups
from swipelake.llm.url_filter import ALLOW, BLOCK, evaluate_url_rules
from swipelake.sources.archive import feed_path

SHARDS = 16
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, corpus: str, table_name: str) -> DataFrame:
    return spark.read.parquet(feed_path(corpus, table_name))


def benchmark_contamination(spark: SparkSession, corpus: str) -> DataFrame:
    """Find documents containing a benchmark item, verbatim or with changed numbers, names or units."""
    docs, benchmark_df = (
        read_corpus_table(spark, corpus, t) for t in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark_df)


def document_licenses(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's declared licenses and the sentences that identified them."""
    licenses_df = scan_licenses(read_corpus_table(spark, corpus, "documents"))
    array_cols = ("licenses", "sentences", "unmatched")
    return licenses_df.withColumns({name: array_join(name, " ") for name in array_cols})


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language, training on 80% of the labels and holding out the rest."""
    docs = read_corpus_table(spark, corpus, "documents")
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def deduplicated_lines(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove spans of three or more lines that already appeared earlier in the corpus."""
    deduplicated_df = remove_repeated_lines(
        read_corpus_table(spark, corpus, "documents")
    )
    return deduplicated_df.select("doc_id", "text", "n_lines", "removed_lines")


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS n
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
windows AS (
    SELECT doc_id, n AS first, lead(n, 2) OVER own AS last,
           [bare, lead(bare, 1) OVER own, lead(bare, 2) OVER own] AS content
    FROM (SELECT *, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS bare FROM lines)
    WHERE bare <> '' WINDOW own AS (PARTITION BY doc_id ORDER BY n)
),
later AS (
    FROM windows WHERE last IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first) > 1
),
judged AS (
    SELECT *, EXISTS (FROM later w WHERE w.doc_id = l.doc_id AND n BETWEEN first AND last) AS gone
    FROM lines l
)
SELECT doc_id,
       if(count(n) > 0, coalesce(string_agg(line, chr(10) ORDER BY n) FILTER (NOT gone), ''), NULL)
           AS text,
       count(n) AS n_lines, count(*) FILTER (gone) AS removed_lines
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def page_url_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Allow or block each page according to :data:`URL_RULES`. Unmatched pages are allowed."""
    rules_df = spark.createDataFrame(
        URL_RULES, "verdict string, host string, path string"
    )
    verdicts_df = evaluate_url_rules(
        read_corpus_table(spark, corpus, "pages").select("page_id", "url"), rules_df
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


PAGE_URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     '{ascii_uppercase}', '{ascii_lowercase}') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r
  ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY 1 = row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC)
"""


def document_quality(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's length, repetition and perplexity metrics and its ``kept`` flag."""
    quality_df = judge_quality(read_corpus_table(spark, corpus, "documents"))
    return quality_df.select(*quality_df.drop("lang").columns, "lang")


def document_shards(spark: SparkSession, corpus: str) -> DataFrame:
    """Build the manifest of the shuffled shards, with each document's position, size and checksum.

    Shards are balanced by ``rows``. Adding a shard reassigns all rows, so ``grown_shard`` is null.
    """
    docs = read_corpus_table(spark, corpus, "documents").select("doc_id", "text")
    text_bytes = coalesce("text", lit("")).cast("binary")
    return assign_shards(docs, SHARDS).select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def document_pseudo_likelihoods(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked model trained on all documents."""
    return score_corpus(read_corpus_table(spark, corpus, "documents"))


def near_duplicate_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's SimHash and cluster, linking documents within Hamming distance 3."""
    clusters_df = near_duplicate_groups(read_corpus_table(spark, corpus, "documents"))
    return clusters_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the word count sampled per document when source weights cycle through 1, 2 and 3."""
    docs = read_corpus_table(spark, corpus, "documents")
    mix = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), shards=SHARDS)
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
