"""URL rules in a sorted, memory-mapped array of digests."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.session import ship_package


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://`` or for null."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)\z", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    return (F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def write_rules(rules: Iterable[tuple[str, str, str]], folder: str) -> str:
    """Write ``(verdict, host, path)`` rules as one file for memory-mapping; returns its path.

    The file holds the sorted 64-bit digests of host and path, then for each the
    place of its full string and verdict, then the strings. Later rules replace
    earlier ones with the same host and path.
    """
    kept = {(host.lower(), path): verdict for verdict, host, path in rules}
    keys = sorted((xxhash.xxh64_intdigest(_key(h, p)), _key(h, p), v == "allow") for (h, p), v in kept.items())
    digests = np.array([k[0] for k in keys], np.uint64)
    ends = np.cumsum([0] + [len(k[1]) for k in keys], dtype=np.uint64)
    lengths = sorted({len(p.encode()) for _, p in kept})
    out = os.path.join(folder, f"url-rules-{uuid.uuid4().hex}.bin")
    with open(out, "wb") as f:
        for part in (np.array([len(keys), len(lengths)], np.uint64), digests, ends,
                     np.array(lengths, np.uint64)):
            f.write(part.tobytes())
        f.write(bytes(k[2] for k in keys))
        f.write(b"".join(k[1] for k in keys))
    return out


def _key(host: str, path: str) -> bytes:
    return f"{host}\n{path}".encode()


class Rules:
    """A rule file opened by memory-mapping: probes touch only the pages they need."""

    def __init__(self, path: str):
        self.file = np.memmap(path, np.uint8, "r")
        n, m = (int(x) for x in self.file[:16].view(np.uint64))
        at = 16
        self.digests, at = self.file[at:at + 8 * n].view(np.uint64), at + 8 * n
        self.ends, at = self.file[at:at + 8 * (n + 1)].view(np.uint64), at + 8 * (n + 1)
        self.lengths, at = self.file[at:at + 8 * m].view(np.uint64).tolist(), at + 8 * m
        self.allow, self.strings = self.file[at:at + n], self.file[at + n:]

    def find(self, hosts: list[str], paths: list[str]) -> list[tuple[str, bool] | None]:
        """For each url the longest rule that fits, with whether it allows."""
        keys, owner = [], []
        for i, (host, path) in enumerate(zip(hosts, paths)):
            labels, raw = host.split("."), path.encode()
            for cut in range(len(labels)):
                suffix = ".".join(labels[cut:]).encode() + b"\n"
                for n in self.lengths:
                    if n <= len(raw):
                        keys.append(suffix + raw[:n])
                        owner.append(i)
        out: list[tuple[str, bool] | None] = [None] * len(hosts)
        if not keys or not len(self.digests):
            return out
        probes = np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))
        place = np.searchsorted(self.digests, probes)
        hit = np.flatnonzero(self.digests[np.minimum(place, len(self.digests) - 1)] == probes)
        best: dict[int, tuple[int, int]] = {}
        for k in hit.tolist():
            p = int(place[k])
            while p < len(self.digests) and self.digests[p] == probes[k]:  # equal digests lie side by side
                a, b = int(self.ends[p]), int(self.ends[p + 1])
                if b - a == len(keys[k]) and self.strings[a:b].tobytes() == keys[k]:
                    size = (b - a, keys[k].index(b"\n"))
                    if size > best.get(owner[k], (-1, -1)):
                        best[owner[k]] = size
                        out[owner[k]] = (keys[k].replace(b"\n", b"", 1).decode("utf-8", "replace"), bool(self.allow[p]))
                p += 1
        return out


_OPEN: dict[str, Rules] = {}


def _rules(name: str) -> Rules:
    if name not in _OPEN:
        _OPEN[name] = Rules(SparkFiles.get(name))
    return _OPEN[name]


def share_rules(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> str:
    """Write rules once and hand the file to every executor; returns the name workers open it by."""
    ship_package(spark)
    path = write_rules(rules, tempfile.mkdtemp(prefix="gridlens-urls-"))
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def judge(pages: DataFrame, rules: Iterable[tuple[str, str, str]], url_col: str = "url",
          default: str = "allow") -> DataFrame:
    """All columns of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    A rule ``(verdict, host, path)`` fits a url whose host is the rule's or a
    subdomain of it and whose path starts with the rule's. The longest rule wins,
    counted over host and path; of equally long ones the one with the longer
    host. A url that no rule fits gets a null ``rule`` and the verdict
    ``default``. Null urls and those without ``://`` have an empty host and path.
    Columns named like a result are replaced.
    """
    name = share_rules(pages.sparkSession, rules)

    @F.pandas_udf("rule string, verdict string")
    def probe(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in parts:
            found = _rules(name).find(hosts.tolist(), paths.tolist())
            yield pd.DataFrame({"rule": [f and f[0] for f in found],
                                "verdict": [default if f is None else "allow" if f[1] else "block" for f in found]},
                               dtype=object)

    host, path = host_and_path(F.col(url_col))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return (pages.select(*kept, host.alias("host"), path.alias("path"))
            .withColumn("_found", probe("host", "path"))
            .select(*kept, "host", "path", "_found.rule", "_found.verdict"))
