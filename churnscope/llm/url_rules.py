"""Allow and block rules for web addresses, looked up in a sorted array of digests.

Each rule's host and path are kept as the 64-bit xxHash of their text.  The digests are
sorted and written to a file that every executor gets once and maps into memory, so its
workers share one copy and a list of many millions of rules costs no heap.  Addresses are
probed by binary search for whole batches; a hit only counts if the rule's text, kept beside
the digests, is the probed one.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, functions as F
from xxhash import xxh64_intdigest

ALLOW, BLOCK = "allow", "block"
#: Whole sites and sections of sites: top-level and organisation-wide rules with their exceptions.
SITE_RULES = (("net/", BLOCK), ("example.net/en/", ALLOW), ("example.com/de/", BLOCK), ("org/fr/", ALLOW))


class RuleIndex:
    """Rules such as ``example.org/news/`` in digest order; the text before the first slash is the host."""

    def __init__(self, folder: str, name: str):
        load = lambda part: np.load(os.path.join(folder, f"{name}.{part}.npy"), mmap_mode="r")
        self.digests, self.starts, self.texts, self.blocked = map(load, ("digests", "starts", "texts", "blocked"))
        self.path_lengths = load("lengths").tolist()

    @staticmethod
    def write(rules: Iterable[tuple[str, str]], folder: str) -> tuple[str, list[str]]:
        """Writes the arrays, named after the folder; returns that name and the files.  Of equal rules the last counts."""
        texts = sorted({(text.partition("/")[0].lower() + "/" + text.partition("/")[2]): verdict for text, verdict in rules}.items(),
                       key=lambda rule: xxh64_intdigest(rule[0].encode()))
        raw = [text.encode() for text, _ in texts]
        arrays = {
            "digests": np.array([xxh64_intdigest(t) for t in raw], np.uint64),
            "starts": np.cumsum([0, *map(len, raw)]).astype(np.int64),
            "texts": np.frombuffer(b"".join(raw) or b"\0", np.uint8),
            "blocked": np.array([verdict == BLOCK for _, verdict in texts], bool),
            # Only these lengths of path have to be probed.
            "lengths": np.unique([len(text) - text.index("/") for text, _ in texts]).astype(np.int64),
        }
        name = os.path.basename(folder)
        files = []
        for part, array in arrays.items():
            files.append(os.path.join(folder, f"{name}.{part}.npy"))
            np.save(files[-1], array)
        return name, files

    def _text(self, i: int) -> str:
        return self.texts[self.starts[i]:self.starts[i + 1]].tobytes().decode()

    def judge(self, hosts: list[str], paths: list[str]) -> list[tuple[str | None, str]]:
        """The longest fitting rule of each address (the longer host, if equal) and its verdict."""
        owners, probes = [], []
        for n, (host, path) in enumerate(zip(hosts, paths)):
            labels = host.split(".")
            for i in range(len(labels)):
                site = ".".join(labels[i:])
                for length in self.path_lengths:
                    if length <= len(path):
                        owners.append(n)
                        probes.append(site + path[:length])
        best: list[tuple[int, int, str | None, str]] = [(0, 0, None, ALLOW)] * len(hosts)
        digests = np.array([xxh64_intdigest(p.encode()) for p in probes], np.uint64)
        at = np.searchsorted(self.digests, digests)
        while len(at):  # rules of equal digests stand together
            hit = at < len(self.digests)
            hit[hit] = self.digests[at[hit]] == digests[hit]
            if not hit.any():
                break
            for k in np.flatnonzero(hit):
                if self._text(at[k]) == probes[k]:
                    found = (len(probes[k]), probes[k].index("/"), probes[k], BLOCK if self.blocked[at[k]] else ALLOW)
                    best[owners[k]] = max(best[owners[k]], found, key=lambda x: x[:2])
            at = np.where(hit, at + 1, len(self.digests))
        return [(rule, verdict) for _, _, rule, verdict in best]


def url_host(url: str | Column) -> Column:
    """What stands between ``://`` and the next slash, question mark or hash, with A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str | Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]] = SITE_RULES, url: str = "url") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    A rule fits its host and all subdomains if the path starts with the rule's.  Addresses
    that no rule fits, null and malformed ones among them, are allowed with a null rule.
    Columns already named like the new ones are replaced.
    """
    name, files = RuleIndex.write(rules, tempfile.mkdtemp(prefix="url-rules-"))
    for file in files:
        pages.sparkSession.sparkContext.addFile(file)

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        index = RuleIndex(SparkFiles.getRootDirectory(), name)
        for hosts, paths in batches:
            judged = index.judge(hosts.to_pylist(), paths.to_pylist())
            yield pa.StructArray.from_arrays([pa.array([x[i] for x in judged], pa.string()) for i in (0, 1)], ["rule", "verdict"])

    return (pages.withColumns({"host": url_host(url), "path": url_path(url)}).withColumn("_judged", run("host", "path"))
            .withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")}).drop("_judged"))
