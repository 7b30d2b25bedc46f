"""URL parts and rules against plain Python, and the model on hosts it never saw."""

from pyspark.sql import functions as F

from replaylens.llm.url_filter import RULES, fit_labelled_urls, judge_urls

# Made up for the test; the second entry says what should come out.
URLS = {
    "https://cheap-pills.example.org/en/728?x=1": "block", "http://www.spam-farm.example.org/p": "block", "https://m.casino-games.example.org/": "block",
    "http://therin.example.org/en/676": "allow", "https://blog.tiontion.example.com/en/853/": "allow", "http://thther.example.org/en/685#top": "allow",
    "https://m.ththth.Example.NET/en/25#top": "allow", "http://a.example.net/fr/9": "block", "http://net/": "block", "http://inet/": "allow",
    "https://wiki.example.com/de/1": "block", "https://wiki.example.com/DE/1": "allow", "http://www.cheap-pills.example.org/fr/176/": "allow",
    "http://example.net?next=/en/": "allow", "ftp://u@h.net:21/a": "allow", None: "allow", "": "allow", "no-scheme.net/en/": "allow", "a://b.net/c://d.org/fr/": "block",
}


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, rest = rest[:cut], rest[cut:]
    return host.lower(), rest[: min([rest.find(c) for c in "?#" if c in rest], default=len(rest))]


def test_hosts_paths_rules_and_verdicts(spark):
    pages = spark.createDataFrame([(u, i, "x") for i, u in enumerate(URLS)], "url string, page_id int, host string")
    got = {r.row.url: r for r in judge_urls(pages).collect()}
    for url, expected in URLS.items():
        host, path = parts(url)
        fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (got[url].host, got[url].path) == (host, path)
        assert got[url].rule == (max(fits)[1] if fits else None)
        assert got[url].verdict == expected, url


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "url string")).collect() == []


def test_learns_from_a_table_and_finds_urls_set_aside(spark):
    """A table of URLs made up for the test, with hosts that no training row has."""
    bad, good = ["casino", "pills", "jackpot", "xxx"], ["library", "museum", "garden", "school"]
    rows = [(f"https://{w}{i}.example/{w}/{i}", int(w in bad)) for w in bad + good for i in range(60)]
    odd = [(None, 1), ("no host", 1), (rows[0][0], 0), ("https://x.example/" + "a" * 100_000, 0), ("https://y.example/", None)]
    table = spark.createDataFrame(rows + odd, "url string, blocked int")
    aside = F.crc32("url") % 3 == 0
    model = fit_labelled_urls(table.where(~aside | F.col("url").isNull()))
    found = judge_urls(table.where(aside & F.col("blocked").isNotNull()), rules=(), model=model).select("row.blocked", "verdict").collect()
    right = sum((r.verdict == "block") == (r.blocked == 1) for r in found)
    assert len(found) > 100 and right >= 0.97 * len(found)
    assert not fit_labelled_urls(table.where("false")).weight.any()
