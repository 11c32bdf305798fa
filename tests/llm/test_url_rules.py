from seasonflow.llm.url_rules import filter_urls

PAGES = {
    1: ("http://a.net/x", "a.net", "/x", "net/", "block"),
    2: ("https://WWW.Example.NET/en/1?q=/de/", "www.example.net", "/en/1", "example.net/en/", "allow"),
    3: ("http://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
    4: ("http://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
    5: ("ftp://x.org/fr/a#b", "x.org", "/fr/a", "org/fr/", "allow"),
    6: ("http://b.net", "b.net", "", None, "allow"),
    7: ("no scheme /en/", "", "", None, "allow"),
    8: (None, "", "", None, "allow"),
    9: ("", "", "", None, "allow"),
    10: ("http://c.net?u=http://x.org/fr/", "c.net", "", None, "allow"),
    11: ("http://É.net/é", "É.net", "/é", "net/", "block"),
}


def test_listed_rules(spark):
    pages = spark.createDataFrame([(i, p[0], "kept") for i, p in PAGES.items()], "page_id long, url string, tokens string")
    none = spark.createDataFrame([], "page_id long, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, none).collect()}
    assert got == {i: p[1:] for i, p in PAGES.items()}
    assert filter_urls(pages.filter("false"), none).count() == 0


def test_combinations_are_learnt_from_labels(spark):
    # Neither the host nor the section tells a bad page, only both together.
    hosts, sections = ("shop.example", "news.example"), ("win", "help")
    rows = [(i, f"http://{hosts[i % 2]}/{sections[i // 2 % 2]}/{i}") for i in range(200)]
    bad = lambda i: i % 2 == 0 and i // 2 % 2 == 0
    pages = spark.createDataFrame(rows, "page_id long, url string")
    labels = spark.createDataFrame([(i, "block" if bad(i) else "allow") for i in range(100)] + [(None, None)], "page_id long, verdict string")
    got = {r.page_id: r.verdict for r in filter_urls(pages, labels).collect()}
    assert got == {i: "block" if bad(i) else "allow" for i in range(200)}


def test_a_small_host_is_learnt_among_many_pages(spark):
    # 30 of 6,000 labelled pages are on the bad host; the list decides half of the others.
    hosts = ["bad.example"] * 40 + ["listed.net", "good.example"] * 3000
    pages = spark.createDataFrame([(i, f"http://{host}/{i}") for i, host in enumerate(hosts)], "page_id long, url string")
    labels = [(i, "block" if i < 40 else "allow") for i in range(10, 6010)]
    got = filter_urls(pages, spark.createDataFrame(labels, "page_id long, verdict string"))
    assert {r.host: r.verdict for r in got.select("host", "verdict").distinct().collect()} == {
        "bad.example": "block",
        "listed.net": "block",
        "good.example": "allow",
    }


def test_deep_folders_are_mined_as_one(spark):
    folder = "/".join(f"level{i}" for i in range(30))
    rows = [(i, f"http://deep.example/{folder}/{i}" if i < 60 else f"http://flat.example/{i}") for i in range(120)]
    pages = spark.createDataFrame(rows + [(500, "http://other.example/level7/x")], "page_id long, url string")
    labels = spark.createDataFrame([(i, "block" if i < 60 else "allow") for i in range(0, 120, 2)], "page_id long, verdict string")
    got = {r.page_id: r.verdict for r in filter_urls(pages, labels).collect()}
    assert got == {i: "block" if i < 60 or i == 500 else "allow" for i in got} and len(got) == 121
