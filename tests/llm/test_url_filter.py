"""Hosts, paths and rules on odd URLs, and the classifier on hosts it never saw."""

from pyspark.sql import functions as F

from ledgerstack.llm.url_filter import judge, labelled_urls, learn, matching_rule, ordinary_urls

URLS = [
    ("https://Blog.Example.COM/en/1?x#y", "blog.example.com", "/en/1", "example.com/en/", "block"),
    ("http://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
    ("http://example.com/fr/en/", "example.com", "/fr/en/", "com/", "allow"),
    ("http://notexample.com/en/a", "notexample.com", "/en/a", "com/", "allow"),
    ("http://a.net/es/://b.com/", "a.net", "/es/://b.com/", "net/es/", "block"),
    ("x://a.net/fr/\n1", "a.net", "/fr/\n1", "net/fr/", "block"),
    ("http://A.org?b/c", "a.org", "", None, None),
    (None, "", "", None, None), ("", "", "", None, None), ("a.com/en/", "", "", None, None),
    ("http://free-casino-bonus.org/bet/jackpot", "free-casino-bonus.org", "/bet/jackpot", None, "block"),
    ("http://garden-notes.org/paper/history", "garden-notes.org", "/paper/history", None, "allow"),
    ("http://a.com/" + "x" * 20_000, "a.com", "/" + "x" * 20_000, "com/", "allow"),
]


def labelled(spark):
    """Made-up URLs of hosts that do and don't advertise games of chance."""
    rows = [(f"http://{a}-{b}{i}.org/{c}/{i}", label) for i in range(12)
            for label, hosts, paths in (("block", ("casino", "bet", "jackpot"), ("bonus", "bet")),
                                        ("allow", ("garden", "paper", "school"), ("history", "notes")))
            for a in hosts for b in ("free", "my") for c in paths]
    return spark.createDataFrame([*rows, rows[0], (None, "block"), ("http://a.org/", None)], "url string, label string")


def test_urls(spark):
    pages = spark.createDataFrame([(i, row[0], "own") for i, row in enumerate(URLS)],
                                  "page_id long, url string, host string")
    model = learn(labelled(spark))
    assert model.caught > 0.9
    rows = {r.page_id: r for r in judge(pages, model).collect()}
    assert len(rows) == len(URLS)
    for i, (_, host, path, rule, verdict) in enumerate(URLS):
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule)
        assert rows[i].verdict == verdict or verdict is None and rows[i].verdict in ("allow", "block")
        assert rule or rows[i].verdict == ("block" if rows[i].block_chance >= model.block_from else "allow")
    assert judge(pages.limit(0), model).count() == 0


def test_ordinary_urls_are_one_per_host(spark):
    pages = spark.createDataFrame([("http://a.org/2",), ("http://A.org/1",), ("http://b.org/",), (None,), ("x",)], "url string")
    assert sorted(tuple(r) for r in ordinary_urls(pages).collect()) == [
        ("http://A.org/1", "allow"), ("http://b.org/", "allow")]
    assert ordinary_urls(pages, 1).count() == 1


def test_unseen_hosts_among_ordinary_ones(spark):
    """A host with a telling name stands out although it is among the ordinary examples."""
    names = ["rivers", "stones", "birds", "maps", "letters", "bridges", "clouds", "coins", "trains", "seeds"]
    pages = spark.createDataFrame([(i, f"http://{a}-{b}.org/en/{i}") for i, (a, b) in enumerate(
        (a, b) for a in names for b in names)] + [(1000, "http://porn-casino.org/en/5")], "page_id long, url string")
    model = learn(labelled_urls(spark).union(ordinary_urls(pages)))
    rows = judge(pages, model).orderBy(F.desc("block_chance")).collect()
    assert rows[0].page_id == 1000 and rows[0].block_chance > 2 * rows[1].block_chance
    assert sum(r.verdict == "block" for r in rows) <= 5


def test_nothing_to_learn_from(spark):
    pages = spark.createDataFrame([(1, "http://a.org/"), (2, "http://a.net/es/")], "page_id long, url string")
    assert learn(ordinary_urls(pages)) is None  # only one label
    assert learn(ordinary_urls(pages.limit(0))) is None
    assert [(r.page_id, r.verdict, r.block_chance) for r in judge(pages, None).orderBy("page_id").collect()] == [
        (1, "allow", None), (2, "block", None)]


def test_later_of_equal_rules_wins(spark):
    found = matching_rule(F.lit("a.b"), F.lit("/"), [("a.b/", "allow"), ("a.b/", "block")])
    assert spark.range(1).select(found["verdict"]).first()[0] == "block"
