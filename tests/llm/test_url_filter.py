"""URL verdicts against a plain scan of the whole list. All URLs and sites are made up."""

import random
import re

import numpy as np

from layerflow.llm import url_filter

SITES = [
    *url_filter.SITES, ("Ads.example", "/", "block"), ("ads.example", "/ok", "allow"), ("ads.example", "", "block"),
    ("a.b.c.example", "/x/y/z.html", "block"), ("c.example", "/x/y/z.html", "allow"), ("twice.example", "/", "allow"),
    ("twice.example", "/", "block"), ("", "", "allow"), ("null.example", None, "block"),
]


def plain_verdict(url, sites):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), match[1]), match[2]) if match else ("", "")
    fitting = []
    for site, start, verdict in sites:
        if start is not None and path.startswith(start) and (host == site.lower() or host.endswith("." + site.lower())):
            fitting.append((len(site + start), len(site), verdict, site.lower() + start))
    best = max(fitting, default=None)
    return (host, path, best and best[3], best[2] if best else "allow")


def test_verdicts_equal_a_scan_of_the_list(spark):
    rng = random.Random(5)
    hosts = ["EXAMPLE.net", "www.example.net", "examples.com", "example.com", "a.example.com", "net", "x.org", "org", "borg",
             "ads.example", "m.ADS.example", "q.a.b.c.example", "c.example", "twice.example", "null.example", "..net", "", "É.net"]
    paths = ["", "/", "/en/1", "/EN/", "/de/", "/de", "/fr/a://b", "/ok", "/okay", "/o", "/x/y/z.html", "/x/y/z.htm", "//"]
    urls = [f"{rng.choice(['http', 'x', ''])}://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '?q=/en/', '#://net/', '/'])}"
            for _ in range(1500)]
    urls += ["http://hot.example.net/en/"] * 500 + [None, "", "no scheme/net/", "://", "http:/net/", "http://" + "a." * 4000 + "net/" + "b" * 9000]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, host string")
    sites = spark.createDataFrame(SITES, "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, sites).collect()}
    assert got == {i: plain_verdict(u, SITES) for i, u in enumerate(urls)}


def test_empty_pages_and_empty_lists(spark):
    pages = spark.createDataFrame([(1, "http://example.net/")] * 2, "page_id long, url string")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert [tuple(r)[2:] for r in url_filter.judge_urls(pages, none).collect()] == [("example.net", "/", None, "allow")] * 2
    assert url_filter.judge_urls(pages.limit(0), none).count() == 0


def test_filter_keeps_every_entry_and_drops_nearly_all_others(spark):
    entries = spark.range(20_000).selectExpr("concat('site', id, '.example/') entry")
    table = url_filter.bloom_filter(entries)
    probes = spark.range(40_000).selectExpr("id", "concat('site', id, '.example/') entry")
    block, bits = url_filter.hashes(probes["entry"])
    hashed = probes.select("id", block.alias("block"), bits.alias("bits")).toArrow()
    found = url_filter.may_hold(table, hashed["block"].to_numpy(), hashed["bits"].to_numpy())
    listed = hashed["id"].to_numpy() < 20_000
    assert found[listed].all() and np.mean(found[~listed]) < 0.01
