"""URL rules against a plain scan of all rules."""

import re

from custodia.llm.urls import judge_urls


def plain(url, rules):
    found = re.match(r"[\s\S]*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [(len(h) + len(p), len(h), v == "allow", h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=None)
    return host, path, best and best[3], best[4] if best else "allow"


def test_longest_rule_wins_like_in_a_plain_scan(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
             ("a.example.net", "/en/x", "block"), ("a.example.net", "/", "allow"), ("example.net", "/en/", "allow")]
    urls = [None, "", "net/", "http://net", "http://net/", "HTTP://A.Example.NET/en/x?q#f", "http://xnet/", "http://b.a.example.net/",
            "http://example.net./", "http://example.com/de", "http://w.example.com/de/?a", "http://x.org/fr/", "http://x.org/en/",
            "x://y://net/", "http://?net/", "http://example.net/en/1", "http://example.net/en/1", "http://é.example.net/de/"]
    urls += [f"http://h{i}.{d}/{p}/" for i in range(40) for d in ("example.net", "a.example.net", "com", "net") for p in ("en", "fr")]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, rule string, key string")
    table = spark.createDataFrame([*rules, (None, "/", "block")], "host string, path string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages.repartition(3), table).collect()}
    assert got == {i: plain(u, rules) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), table).count() == 0
    assert {r.verdict for r in judge_urls(pages, table.limit(0)).collect()} == {"allow"}
