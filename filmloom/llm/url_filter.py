"""Apply any number of URL allow and block rules without shuffling the pages.

The rules are compiled once into a sorted digest array in a shared folder. Executors memory-map the array, so
it stays off-heap and does not need to be broadcast.
"""

import json
import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    lit,
    octet_length,
    regexp_extract,
    sort_array,
    translate,
)

from filmloom.llm import storage
from filmloom.llm.digest_array import ABSENT, DigestArray, write_digest_array
from filmloom.llm.tasks import Columns, with_text_columns
from filmloom.llm.texts import Texts, binary_array
from filmloom.sources import files

VERDICTS = ("allow", "block")
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Hosts and paths never contain a question mark, so ``HOST?`` is a safe sentinel key for "this host has rules".
HAS_RULES_MARKER = "?"
MANIFEST_FILENAME = "rules.json"


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_host_and_path(url: Column) -> dict[str, Column]:
    """Extract the ``host`` (lowercased) and ``path`` after the first ``://``. Both are empty if there is no ``://``."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return {"host": _lower_ascii(host), "path": path}


@dataclass(frozen=True)
class RuleIndex:
    """Index of compiled rules. Their host and path lengths limit the lookups needed per URL."""

    entries: DigestArray
    longest_host: int
    path_lengths: Sequence[int]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "RuleIndex":
        """Open the index that ``compile_rules`` wrote to ``folder``."""
        folder = storage.qualify_path(spark, folder)
        with storage.open_file(files.join(folder, MANIFEST_FILENAME)) as file:
            manifest = json.loads(file.read())
        paths = [name and files.join(folder, name) for name in manifest["shards"]]
        storage.distribute_files(spark, filter(None, paths))
        return cls(
            DigestArray(paths, manifest["digest_bits"]),
            manifest["longest_host"],
            manifest["path_lengths"],
        )

    def _domains(self, host: bytes) -> Iterator[bytes]:
        """Yield the host and its parent domains, skipping any longer than the longest rule host."""
        if len(host) <= self.longest_host:
            yield host
        start = max(0, len(host) - self.longest_host - 1)
        while start := host.find(b".", start) + 1:
            yield host[start:]

    def _ruled_domains(self, hosts: list[bytes]) -> dict[bytes, list[bytes]]:
        """Map each distinct host to its domains that have at least one rule."""
        domains_by_host = {host: [] for host in hosts}
        candidates = [
            (host, domain) for host in domains_by_host for domain in self._domains(host)
        ]
        probe_results = self.entries.probe(
            [domain + HAS_RULES_MARKER.encode() for _, domain in candidates]
        )
        for host, domain in (
            candidates[i] for i in np.flatnonzero(probe_results != ABSENT)
        ):
            domains_by_host[host].append(domain)
        return domains_by_host

    def match(self, paths: Texts, hosts: pa.Array) -> Columns:
        """Return the longest matching ``rule`` and its ``verdict`` for each URL. Both are null if no rule matches."""
        hosts, paths = (
            hosts.cast(pa.large_binary()).to_pylist(),
            binary_array(paths.data, paths.bounds).to_pylist(),
        )
        domains_by_host = self._ruled_domains(hosts)
        candidates = [
            (row, domain)
            for row, host in enumerate(hosts)
            for domain in domains_by_host[host]
        ]
        best_matches = [(0, 0, None, None)] * len(hosts)
        for prefix_length in self.path_lengths:
            candidates = [
                (row, domain)
                for row, domain in candidates
                if len(paths[row]) >= prefix_length
            ]
            keys = [domain + paths[row][:prefix_length] for row, domain in candidates]
            verdicts = self.entries.probe(keys)
            for i in np.flatnonzero(verdicts != ABSENT):
                (row, domain), rule = candidates[i], keys[i].decode()
                best_matches[row] = max(
                    best_matches[row],
                    (len(rule), len(domain), rule, VERDICTS[verdicts[i]]),
                )
        return {
            "rule": [rule for *_, rule, _ in best_matches],
            "verdict": [verdict for *_, verdict in best_matches],
        }


def compile_rules(
    rules: DataFrame,
    folder: str,
    *,
    rules_per_shard: int = 1_000_000,
    digest_bits: int = 64,
) -> RuleIndex:
    """Compile rules with ``host``, ``path`` and ``verdict`` columns into an index in a new or empty folder.

    A null path is treated as empty and matches every path. Rules that can never match are dropped: those with
    a missing host, a host containing ``/``, ``?`` or ``#``, or an invalid path. If a rule appears with both
    verdicts, ``block`` takes precedence. Any verdict other than ``allow`` or ``block`` raises ``ValueError``.
    Lowering ``digest_bits`` causes more hash collisions but does not change the result.
    """
    spark = rules.sparkSession
    path = coalesce(col("path").cast("string"), lit(""))
    verdict_id = (
        array_position(
            lit(list(VERDICTS)), coalesce(col("verdict").cast("string"), lit(""))
        )
        - 1
    )
    rules = rules.select(
        _lower_ascii(col("host")).alias("host"),
        path.alias("path"),
        verdict_id.alias("value"),
    )
    rules = rules.filter(
        col("host").rlike(r"\A[^/?#]+\z") & col("path").rlike(r"\A(/[^?#]*)?\z")
    )
    rule_count, invalid_count, longest_host, path_lengths = rules.agg(
        count("*"),
        count_if(col("value") < 0),
        coalesce(F.max(octet_length("host")), lit(0)),
        sort_array(collect_set(octet_length("path"))),
    ).first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} rules have a verdict other than {' or '.join(VERDICTS)}"
        )

    folder = storage.create_folder(spark, folder)
    rule_entries = rules.select(concat("host", "path").alias("string"), "value")
    host_markers = rules.select(
        concat("host", lit(HAS_RULES_MARKER)).alias("string"), "value"
    )
    shards = write_digest_array(
        rule_entries.union(host_markers),
        folder,
        max(1, math.ceil(rule_count / rules_per_shard)),
        digest_bits,
    )
    manifest = {
        "shards": shards,
        "digest_bits": digest_bits,
        "longest_host": longest_host,
        "path_lengths": path_lengths,
    }
    with storage.create(files.join(folder, MANIFEST_FILENAME)) as file:
        file.write(json.dumps(manifest).encode())
    return RuleIndex.open(spark, folder)


def apply_url_rules(
    pages: DataFrame, rules: RuleIndex, *, url: str = "url", default: str = "allow"
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matching ``rule`` and ``verdict`` to ``pages``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest rule
    takes precedence, with ties broken by the longer host. If no rule matches, or the URL is null or has no
    ``://``, ``rule`` is null and the verdict is ``default``. The host is taken as written, including any port.

    Rows are evaluated independently, so duplicates are preserved and empty input yields empty output. The
    four columns overwrite existing columns of the same name.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be {' or '.join(VERDICTS)}")
    parsed = pages.withColumns(parse_host_and_path(col(url)))
    evaluated = with_text_columns(
        parsed, rules.match, "rule string, verdict string", "path", col("host")
    )
    return evaluated.withColumn("verdict", coalesce("verdict", lit(default)))
