"""URL rules applied by a sorted sweep over reversed host names.

A host written from its last label to its first ("net.example.") begins with the key of every
domain it lies in, so each rule covers one interval of the sorted hosts, and intervals nest.
"""

from __future__ import annotations

from bisect import bisect_right

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.llm.work import stored

# Hosts sampled to place the partition borders. It affects only how evenly the work is dealt.
BORDER_SAMPLE = 20_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LAST = "\U0010ffff"  # sorts after every host that begins like a key
ACTIVE = "array<struct<host: string, path: string, verdict: string>>"


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://``."""
    pattern = r"^[\s\S]*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, pattern, 1), UPPER, LOWER), F.regexp_extract(text, pattern, 2)


def host_key(host: str) -> Column:
    """Labels of a host from last to first, each with a full stop after it."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def active_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each distinct host under a rule's domain, all rules of the domains it lies in."""
    spark = hosts.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample = hosts.select("key").orderBy(F.xxhash64("key")).limit(BORDER_SAMPLE).collect()
    keys = sorted(row.key for row in sample)
    borders = sorted({keys[i * len(keys) // parts] for i in range(1, parts)}) if keys else []

    def deal(frames):
        """Hosts go to their part, rules to every part that their interval touches."""
        for frame in frames:
            first = [bisect_right(borders, k) for k in frame["key"]]
            last = [bisect_right(borders, k + LAST) if p is not None else f
                    for k, p, f in zip(frame["key"], frame["path"], first, strict=True)]
            yield frame.assign(part=[list(range(a, b + 1)) for a, b in zip(first, last, strict=True)]).explode("part")

    def sweep(frames):
        part, stack = None, []
        for frame in frames:
            found = []
            for row in frame.itertuples(index=False):
                if row.part != part:
                    part, stack = row.part, []
                while stack and not row.key.startswith(stack[-1][0]):
                    stack.pop()
                if row.path is not None:
                    stack.append((row.key, {"host": row.host, "path": row.path, "verdict": row.verdict}))
                elif stack:
                    found.append((row.host, [rule for _, rule in stack]))
            yield pd.DataFrame(found, columns=["host", "rules"])

    events = rules.select("host", "path", "verdict", host_key("host").alias("key"), F.lit(0).alias("kind")).unionByName(
        hosts.select("host", F.lit(None).cast("string").alias("path"), F.lit(None).cast("string").alias("verdict"),
                     "key", F.lit(1).alias("kind")))
    return (events.mapInPandas(deal, "host string, path string, verdict string, key string, kind int, part int")
            .repartition("part").sortWithinPartitions("part", "key", "kind")
            .mapInPandas(sweep, f"host string, rules {ACTIVE}"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge each page by the longest rule that fits its URL.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains if the URL's
    path starts with the rule's; of equally long rules the one with the longer
    host wins, then the one with the default verdict. Returns page_id, host, path, rule (host and path, or null) and verdict (``default``
    without a rule). Null URLs and URLs without ``://`` have an empty host and path. Rules with a
    null column are ignored. Repeated rows stay repeated; other columns are ignored.
    """
    host, path = host_and_path()
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    rules = rules.select("host", "path", "verdict").dropna().distinct()
    hosts = stored(parsed.select("host").distinct().select("host", host_key("host").alias("key")), "hosts")
    fitting = F.filter("rules", lambda r: F.col("path").startswith(r["path"]))
    longest = F.array_max(F.transform(fitting, lambda r: F.struct(
        (F.length(r["host"]) + F.length(r["path"])).alias("n"), F.length(r["host"]).alias("h"),
        (r["verdict"] == default).alias("d"), F.concat(r["host"], r["path"]).alias("rule"),
        r["verdict"].alias("verdict"))))
    return parsed.join(active_rules(hosts, rules), "host", "left").select(
        "page_id", "host", "path", longest.alias("best")).select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
