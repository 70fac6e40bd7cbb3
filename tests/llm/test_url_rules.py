"""URL verdicts against plain string tests."""

import random

from demandtree.llm.url_rules import GlobAutomaton, UrlRule, judge_urls

RULES = (UrlRule("org", "/", "allow"), UrlRule("example.org", "/es/", "block"), UrlRule("example.org", "/en/1", "block"),
         UrlRule("com", "/fr/", "allow"), UrlRule("com", "/de/", "block"), UrlRule("a-very-long-host-name.example.com", "/de/", "allow"))


def expected(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "?#" if c in rest], default=len(rest))
        rest = rest[:end]
        slash = rest.find("/") if "/" in rest else len(rest)
        host, path = rest[:slash].lower(), rest[slash:]
    fits = [r for r in RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.name), default=None)
    return host, path, best and best.name, best.verdict if best else "allow"


def test_random_urls(spark):
    rng = random.Random(6)
    parts = ["http", "://", "Example.org", "example.com", "org", "com", ".", "/", "/es/", "/en/1", "/de/", "/fr/", "?", "#", "x", "\n",
             "a-very-long-host-name."]
    urls = ["".join(rng.choice(parts) for _ in range(rng.randrange(9))) for _ in range(3000)]
    urls += [None, "", "http://x.org/" + "y" * 20_000, "http://example.org/es/*", "http://evil.com/a.org/"]
    frame = spark.createDataFrame([(i, url, 0) for i, url in enumerate(urls)], "page_id long, url string, host int")
    rows = judge_urls(frame, RULES).collect()
    assert len(rows) == len(urls)
    for row in rows:
        assert tuple(row)[1:] == expected(urls[row.page_id]), urls[row.page_id]
    assert judge_urls(frame.limit(0), RULES).collect() == []


def test_globs():
    automaton = GlobAutomaton(["a*c", "a**c", "**/x"])
    assert automaton.first_match(["abbc", "ab/c", "ab/cd", "/x", "q/x", "ac", ""]).tolist() == [0, 1, -1, 2, 2, 0, -1]
