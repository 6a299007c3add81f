"""URL verdicts against a plain loop over the rules."""

import random

from sightline.llm.url_filters import judge_urls

RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"),
    ("com", "/de/", "block"), ("a.b.com", "", "block"), ("b.com", "/d", "allow"), ("b.com", "/d", "block"), ("com", "/é", "block"),
]


def by_hand(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:end], rest[end:]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    path = path[: min([path.find(c) for c in "?#" if c in path], default=len(path))]
    fits = [
        (len(h + p), len(h), verdict, h + p)
        for h, p, verdict in RULES
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    best = max(fits, default=None)
    return (host, path, best[3], best[2]) if best else (host, path, None, "allow")


def test_matches_plain_rules(spark):
    rng = random.Random(6)
    hosts = ["example.org", "www.Example.org", "notexample.org", "org", "x.com", "a.b.com", "z.a.b.com", "É.com", "a..com", "", "org:80",
             "x." * 12_000 + "z.a.b.com"]
    paths = ["", "/", "/es/1", "/en/12?x=/es/", "/en/2", "/fr/", "/de/#a", "/d", "?q=1", "#/de/", "/é/x://y", "/" + "long/" * 3000]
    urls = [f"{rng.choice(['http', 'HTTPS', ''])}://{h}{p}" for h in hosts for p in paths]
    urls += [None, "", "no scheme", "mailto:x@example.org", "http://x.com/de/", "http://x.com/de/", "a\nb://x.com/de/\n1"]
    rows = [(u, i, "extra") for i, u in enumerate(urls)]
    frame = spark.createDataFrame(rows, "url string, page_id long, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r.row.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(frame, rules).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        assert got[i] == by_hand(url), url


def test_empty_tables(spark):
    frame = spark.createDataFrame([("http://x.com/", 1)], "url string, page_id long")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert [(r.rule, r.verdict) for r in judge_urls(frame, rules.limit(0)).collect()] == [(None, "allow")]
    assert judge_urls(frame.limit(0), rules).count() == 0
