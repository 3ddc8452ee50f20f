"""Allow or block URLs using host and path rules stored in a memory-mapped sorted digest array.

A rule matches its host and all subdomains when its path is a prefix of the URL's path. The index is
a single file of entries sorted by the XXH64 of their text. Each executor fetches it once, and its
tasks share the mapped pages. Digest matches are checked against the text to rule out collisions.
"""

import uuid
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    left,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    right,
    struct,
    translate,
    xxhash64,
    zeroifnull,
)

from swipelake.llm.arrays import find_all_matches, hash_texts
from swipelake.llm.documents import unpack_row_struct
from swipelake.operators.skew import skew_safe_join
from swipelake.sources.filesystem import Location
from swipelake.workspace import Workspace

ALLOW, BLOCK = "allow", "block"

MAX_INDEX_BYTES = 256 * 1024 * 1024

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_ENTRY_BYTES = 32


@dataclass(frozen=True)
class DigestIndex:
    """A memory-mapped rule index with ``digest``, ``text``, ``verdict`` and ``path_lengths``.

    A rule's text is its host followed by its path. A host's entry lists the path lengths of its
    rules, so only those prefixes of a URL are probed.
    """

    entries: pa.RecordBatch
    longest_host: int

    @classmethod
    def open(cls, path: str, longest_host: int) -> "DigestIndex":
        return cls(pa.ipc.open_file(pa.memory_map(path)).get_batch(0), longest_host)

    def find(self, texts: list[str]) -> tuple[np.ndarray, pa.RecordBatch]:
        """Return the positions in ``texts`` that have a match, and the matching entries."""
        probes = pa.array(texts, pa.string())
        probe_indices, entry_indices = find_all_matches(
            self.entries["digest"].to_numpy(), hash_texts(probes)
        )
        entries = self.entries.take(entry_indices)
        is_match = pc.equal(entries["text"], probes.take(probe_indices))
        return probe_indices[is_match.to_numpy(zero_copy_only=False)], entries.filter(
            is_match
        )

    def best_rules(self, hosts: list[str], paths: list[str]) -> pa.StructArray:
        """Return the longest matching ``rule`` and its ``verdict`` for each URL, or null."""
        domains = [
            (url_idx, suffix)
            for url_idx, host in enumerate(hosts)
            for suffix in self._domains(host)
        ]
        match_indices, entries = self.find([domain for _, domain in domains])
        prefixes = [
            (url_idx, domain + paths[url_idx][:length])
            for domain_idx, lengths in zip(
                match_indices, entries["path_lengths"].to_pylist()
            )
            for url_idx, domain in [domains[domain_idx]]
            for length in lengths
            if length <= len(paths[url_idx])
        ]
        match_indices, entries = self.find([prefix for _, prefix in prefixes])
        best_matches = [None] * len(hosts)
        for prefix_idx, verdict in zip(match_indices, entries["verdict"].to_pylist()):
            url_idx, rule = prefixes[prefix_idx]
            if best_matches[url_idx] is None or len(rule) > len(
                best_matches[url_idx][0]
            ):
                best_matches[url_idx] = (rule, verdict)
        return pa.array(
            best_matches, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    def _domains(self, host: str) -> list[str]:
        """Return the host and its parent domains, longest first, skipping some too long to match."""
        labels = host[-self.longest_host - 1 :].split(".")
        return [".".join(labels[start:]) for start in range(len(labels))]


def evaluate_url_rules(
    pages_df: DataFrame, rules_df: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, its matching ``rule`` and ``verdict``.

    ``rules_df`` has ``host``, ``path`` and ``verdict``. The longest matching rule takes precedence,
    with ties broken by the longer host. A rule listed with both verdicts blocks. Host matching is
    ASCII case-insensitive and path matching is case-sensitive. An index larger than
    :data:`MAX_INDEX_BYTES` is joined instead of memory-mapped.

    A null URL, or one without ``://``, has an empty host and path. If no rule matches, ``rule`` is
    null and the verdict is ``default``. A null rule path is treated as empty, and any other
    malformed rule raises ``ValueError``. Duplicate rows are each returned, empty input gives empty
    output, and existing columns with the four output names are overwritten.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict must be {ALLOW} or {BLOCK}.")
    workspace = Workspace(pages_df.sparkSession, "urls")
    rules_df, metrics = _validate_rules(rules_df, workspace)
    url = make_valid_utf8(coalesce("url", lit("")))
    urls = pages_df.select(
        struct("*").alias("row"),
        _lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    if metrics["size"] <= MAX_INDEX_BYTES:
        evaluated_df = _probe_index(
            urls, _publish_index(rules_df, workspace), metrics["longest_host"]
        )
    else:
        evaluated_df = _join_rules(urls, rules_df, metrics["longest_host"])
    verdict = coalesce("best.verdict", lit(default))
    return unpack_row_struct(
        evaluated_df, "host", "path", rule=col("best.rule"), verdict=verdict
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _validate_rules(
    rules_df: DataFrame, workspace: Workspace
) -> tuple[DataFrame, dict]:
    host = col("host")
    path = coalesce("path", lit(""))
    verdict = col("verdict")
    is_valid = (
        host.rlike(r"\A[^/?#]+\z")
        & path.rlike(r"\A(/|\z)")
        & verdict.isin(ALLOW, BLOCK)
    )
    normalized_df, metrics = workspace.store_and_measure(
        rules_df.select(_lower_ascii(host).alias("host"), path.alias("path"), verdict),
        malformed=count("*") - count_if(is_valid),
        longest_host=zeroifnull(F.max(F.length(host))),
        size=zeroifnull(
            F.sum(2 * (octet_length(host) + _ENTRY_BYTES) + octet_length(path))
        ),
    )
    if metrics["malformed"]:
        raise ValueError(
            f"{metrics['malformed']} rules lack a plain host, a path that is empty or starts with "
            f"a slash, or a verdict of {ALLOW} or {BLOCK}."
        )
    return normalized_df, metrics


def _build_index_entries(rules_df: DataFrame) -> DataFrame:
    rule_entries_df = rules_df.select(concat("host", "path").alias("text"), "verdict")
    host_entries_df = rules_df.select(
        col("host").alias("text"), F.length("path").alias("length")
    )
    return (
        rule_entries_df.unionByName(host_entries_df, allowMissingColumns=True)
        .groupBy("text")
        .agg(
            F.max("verdict").alias("verdict"),
            collect_set("length").alias("path_lengths"),
        )
    )


def _publish_index(rules_df: DataFrame, workspace: Workspace) -> str:
    """Write the index to shared storage for current and future executors; return its file name."""
    table = (
        _build_index_entries(rules_df)
        .withColumn("digest", xxhash64("text"))
        .toArrow()
        .sort_by("digest")
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write(
            pa.record_batch(
                [column.combine_chunks() for column in table.columns], table.schema
            )
        )
    name = f"url-rules-{uuid.uuid4().hex}.arrow"
    location = Location(rules_df.sparkSession, workspace.path(name))
    location.write_bytes(memoryview(sink.getvalue()))
    rules_df.sparkSession.sparkContext.addFile(location.uri())
    return name


def _probe_index(urls: DataFrame, name: str, longest_host: int) -> DataFrame:
    @arrow_udf("rule string, verdict string")
    def find_best_rule(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        index = DigestIndex.open(SparkFiles.get(name), longest_host)
        return index.best_rules(hosts.to_pylist(), paths.to_pylist())

    return urls.withColumn("best", find_best_rule("host", "path"))


def _join_rules(urls: DataFrame, rules_df: DataFrame, longest_host: int) -> DataFrame:
    """Perform the two lookups of :meth:`DigestIndex.best_rules` as joins."""
    entries_df = _build_index_entries(rules_df)
    url_prefix = concat("domain", left("path", "length"))
    host_suffix = concat(lit("."), right("host", lit(longest_host + 1)))
    matches_df = (
        urls.select("host", "path")
        .distinct()
        .withColumn(
            "text", explode(regexp_extract_all(host_suffix, lit(r"(?s)\.(?=(.+))")))
        )
        .join(entries_df.select("text", "path_lengths"), "text")
        .select(
            "*", col("text").alias("domain"), explode("path_lengths").alias("length")
        )
        .filter(col("length") <= F.length("path"))
        .withColumn("text", url_prefix)
        .join(entries_df.select("text", "verdict"), "text")
    )
    best_match = max_by(
        struct(col("text").alias("rule"), "verdict"),
        array(F.length("text"), F.length("domain")),
    )
    best_matches_df = matches_df.groupBy("host", "path").agg(best_match.alias("best"))
    return skew_safe_join(urls, best_matches_df, ["host", "path"], "left")
