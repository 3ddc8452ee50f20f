"""Near-duplicate detection using SimHash fingerprints (Charikar, STOC 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, min_by

from swipelake.llm.anchors import find_spanning_edges
from swipelake.llm.arrays import XXHASH_SEED
from swipelake.llm.documents import (
    materialize_lookup,
    document_key,
    packed,
    sanitize_text,
    unpack_row_struct,
)
from swipelake.llm.repeats import row_digest
from swipelake.llm.words import map_text_chunks
from swipelake.operators.rings import connected_components
from swipelake.operators.skew import skew_safe_join
from swipelake.workspace import Workspace

_SHINGLE_BATCH_SIZE = 60_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed SimHash of UTF-8 text: the strict bitwise majority of its shingles' XXH64.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than one shingle is
    treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(XXHASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each row.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``. Each
    connected component is identified by its smallest document id.

    Null and empty texts have fingerprint 0 and are linked like any other. Duplicate rows are each
    returned and count towards the size. ``component_id`` is null only if all ids in the component
    are null. Empty input gives empty output, and other columns are ignored.
    """
    fingerprints_df, clusters_df = _cluster_fingerprints(
        docs, shingle_words, max_distance
    )
    return fingerprints_df.join(clusters_df, "fingerprint").select(
        "key.doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row, with all input columns, per component of :func:`near_duplicate_groups`.

    The row with the smallest id is kept. Ties are broken by the lowest text hash, then by a digest
    of the other columns, and exact duplicates are kept once. All null and empty texts are
    deduplicated to a single row.
    """
    workspace = Workspace(docs.sparkSession, "originals")
    fingerprints_df, clusters_df = _cluster_fingerprints(
        docs, shingle_words, max_distance
    )
    canonical_counts_df = (
        fingerprints_df.join(
            clusters_df.filter(col("component_size") > 1), "fingerprint"
        )
        .groupBy("key")
        .agg(count_if(col("key") == col("first")).alias("staying"))
    )
    # The lookup omits rows that are kept as is. While it is small, those rows avoid a shuffle.
    duplicate_keys_df = materialize_lookup(
        canonical_counts_df.filter(col("staying") != 1), workspace
    )
    deduplicated_df = packed(docs).join(duplicate_keys_df, "key", "left_anti")
    tied_keys_df = duplicate_keys_df.filter(col("staying") > 1)
    if not tied_keys_df.isEmpty():
        tied_rows_df = packed(docs).join(tied_keys_df, "key", "left_semi")
        deduplicated_df = deduplicated_df.union(
            tied_rows_df.groupBy("key").agg(min_by("row", row_digest()))
        )
    return unpack_row_struct(deduplicated_df)


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and the minimum key and size of each fingerprint's component.

    Fingerprints are deduplicated before comparison, so exact duplicates are never compared.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def compute_fingerprints(chunk: pa.RecordBatch) -> dict:
        texts = chunk["text"].cast(pa.large_binary()).to_pylist()
        return {"fingerprint": [fingerprint(text, shingle_words) for text in texts]}

    workspace = Workspace(docs.sparkSession, "simhash")
    texts_df = docs.select(document_key(), sanitize_text())
    fingerprints_df = workspace.store(
        map_text_chunks(texts_df, compute_fingerprints, "fingerprint long", "key")
    )
    with Workspace(docs.sparkSession, "anchors") as scratch:
        grouped = fingerprints_df.groupBy("fingerprint")
        distinct_df = scratch.store(
            grouped.agg(F.min("key").alias("key"), count("*").alias("rows"))
        )
        edges_df = find_spanning_edges(distinct_df, max_distance, scratch)
        components_df = connected_components(edges_df, scratch).toDF(
            "fingerprint", "component"
        )
        labeled_df = distinct_df.join(components_df, "fingerprint", "left").withColumn(
            "component", coalesce("component", "fingerprint")
        )
        summary_df = labeled_df.groupBy("component").agg(
            F.min("key").alias("first"), F.sum("rows").alias("component_size")
        )
        clusters_df = skew_safe_join(
            labeled_df.select("fingerprint", "component"), summary_df, "component"
        )
        return fingerprints_df, workspace.store(clusters_df.drop("component"))
