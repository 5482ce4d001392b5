"""Allow or block pages by their URL: listed rules first, a learnt classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and path.  It learns from a small table
of labelled URLs, with the hosts of the pages themselves as ordinary examples, one URL for each.  There are two
models, each fitted to half of the hosts, and a URL is judged by the one that never saw its host.  All of it runs as
DataFrame expressions and Spark's own machine learning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.files import read_table
from .storage import stored

#: Rules in the order host/path: allowed and blocked places.
RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"),
         ("net/fr/", "block")]
#: Made-up names of hosts, and paths, of the kinds that block lists name: gambling, adult content, pills, fraud, piracy, advertising, spam.
BLOCKED_URLS = [
    ("casino-bonus", "play/slots"), ("free-casino-jackpot", "bet/now"),
    ("www.grand-casino", "en/login"), ("best-bets", "odds/today"),
    ("m.sports-bets", "en/live"), ("online-poker-bet", "jackpot"),
    ("win-poker", "de/tables"), ("win-free-phone", "claim/prize"),
    ("adult-dating", "hot/singles"), ("www.adult-videos", "en/1201"),
    ("blog.adult-pics", "fr/88"), ("xxx-cams", "live/adult"),
    ("free-xxx", "videos/3"), ("porn-tube", "videos/99120"), ("hot-porn", "en/7"),
    ("cheap-pills", "buy/online"), ("diet-pills", "order"),
    ("cheap-viagra", "en/buy"), ("viagra-shop", "de/kaufen"),
    ("fast-loans", "apply/no-credit-check"), ("payday-loans", "en/apply"),
    ("replica-watches", "buy/cheap"), ("cheap-replica-bags", "shop"),
    ("crack-keygen", "download/serial.exe"), ("game-crack", "en/download"),
    ("warez-torrents", "download/movies"), ("free-torrents", "top/100"),
    ("ads-network", "click/5512"), ("www.pop-ads", "en/banner"),
    ("track-ads", "pixel/1"), ("link-farm", "page/4011"),
    ("spam-links", "en/992"), ("seo-spam", "fr/12"),
]
#: Made-up ones that resemble these in a word or two but are welcome.
ALLOWED_URLS = [
    ("en.encyclopedia", "wiki/Casino_architecture"), ("docs.library", "manual/install.html"),
    ("www.museum", "exhibitions/2023/"), ("news.daily", "en/politics/article-48211.html"),
    ("university", "research/papers/12"), ("blog.gardener", "de/tomaten-pflanzen"),
    ("recipes.kitchen", "en/bread/7102"), ("weather", "fr/previsions/paris"),
    ("forum.cyclists", "en/thread/5523"), ("parliament", "debates/2021-03-04"),
    ("hospital", "en/advice/sleeping-pills"), ("school", "de/mathematik/aufgaben/17"),
]
#: Endings that the names get in turn, so that none tells the labels apart.
ENDINGS = ["org", "example.org", "net", "example.net", "com", "example.com"]
GRAMS = (3, 4)
FEATURES = 1 << 16
#: Most hosts of the pages that serve as ordinary examples, chosen by their hash.
MOST_ORDINARY = 20_000
#: Share of the allowed examples, each judged as an unseen host, that may reach the chance from which on URLs are blocked.
MOST_WRONG = 0.02

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column | str) -> Column:
    """Lower-cased host after the first ``://``; empty without one."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, _UPPER, _LOWER)


def path_of(url: Column | str) -> Column:
    """Path after the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column | str, path: Column | str, rules: list[tuple[str, str]]) -> Column:
    """The longest rule for the host or a domain above it whose path begins the URL's path, with its verdict.

    Of two fitting rules of equal length the later one in ``rules`` wins.  Without a fitting rule the result is NULL.
    """
    host, path = (F.col(c) if isinstance(c, str) else c for c in (host, path))
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(host: Column | str, path: Column | str) -> Column:
    """Character n-grams of host and path, those of the host marked as such."""
    def of(text: Column, mark: str) -> list[Column]:
        text = F.concat(F.lit("^"), text, F.lit("$"))
        return [F.when(F.length(text) >= n, F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1))),
            lambda i, n=n: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))).otherwise(
            F.array().cast("array<string>")) for n in GRAMS]

    host, path = (F.col(c) if isinstance(c, str) else c for c in (host, path))
    return F.array_distinct(F.concat(*of(host, "h:"), *of(path, "p:")))


def _features(urls: DataFrame) -> DataFrame:
    return HashingTF(inputCol="url_grams", outputCol="url_features", numFeatures=FEATURES, binary=True).transform(
        urls.withColumn("url_grams", _grams("host", "path")))


@dataclass
class UrlModel:
    """Two fitted classifiers, each for the hosts that it never saw.

    ``caught`` is the share of the blocked examples, each judged as an unseen host, that reach ``block_from``.
    """

    fitted: list[LogisticRegressionModel]
    block_from: float
    caught: float

    def chances(self, urls: DataFrame) -> DataFrame:
        """Adds ``block_chance`` to URLs with ``host`` and ``path``."""
        urls = _features(urls)
        for i, model in enumerate(self.fitted):
            urls = model.copy({model.probabilityCol: f"chance_{i}", model.rawPredictionCol: "",
                               model.predictionCol: ""}).transform(urls)
        return urls.withColumn("block_chance", F.when(_half("host") == 0, vector_to_array("chance_0")[1]).otherwise(
            vector_to_array("chance_1")[1]))


def _half(host: Column | str) -> Column:
    return F.crc32(host) % 2


def learn(examples: DataFrame) -> UrlModel | None:
    """Fit on ``url`` and ``label`` (allow or block); both labels weigh the same.

    Rows without either are ignored and repeated URLs count once, as blocked if they have both labels.  There is no
    model unless each half of the hosts has examples of both labels.
    """
    known = stored(examples.filter(F.col("url").isNotNull() & F.col("label").isin("allow", "block"))
                   .select(host_of("url").alias("host"), path_of("url").alias("path"),
                           (F.col("label") == "block").cast("double").alias("blocked"))
                   .groupBy("host", "path").agg(F.max("blocked").alias("blocked")), "labelled-urls")
    sizes = {(r.half, r.blocked): r["count"] for r in known.groupBy(_half("host").alias("half"), "blocked").count().collect()}
    if len(sizes) < 4:
        return None
    fitted = []
    for half in (0, 1):
        weight = F.when(F.col("blocked") == 1, 1 / sizes[1 - half, 1.0]).otherwise(1 / sizes[1 - half, 0.0])
        fitted.append(LogisticRegression(
            featuresCol="url_features", labelCol="blocked", weightCol="url_weight", regParam=0.01, maxIter=50).fit(
            _features(known.filter(_half("host") != half).withColumn("url_weight", weight))))
    judged = stored(UrlModel(fitted, 0.5, 0.0).chances(known).select("blocked", "block_chance"), "url-chances")
    block_from = max(0.5, judged.filter("blocked = 0").agg(F.percentile("block_chance", F.lit(1 - MOST_WRONG))).first()[0])
    caught = judged.filter("blocked = 1").agg(F.avg((F.col("block_chance") >= block_from).cast("int"))).first()[0]
    return UrlModel(fitted, block_from, caught)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The listed examples as a table with ``url`` and ``label``."""
    rows = [F.struct(F.lit(f"https://{name}.{ENDINGS[i % len(ENDINGS)]}/{path}").alias("url"), F.lit(label).alias("label"))
            for label, urls in (("block", BLOCKED_URLS), ("allow", ALLOWED_URLS)) for i, (name, path) in enumerate(urls)]
    return spark.range(1).select(F.inline(F.array(*rows)))


def ordinary_urls(pages: DataFrame, most: int = MOST_ORDINARY) -> DataFrame:
    """One URL of each host in ``pages``, of at most ``most`` hosts, labelled as allowed."""
    host = host_of("url")
    return (pages.select("url", host.alias("host")).filter("host != ''").groupBy("host").agg(F.min("url").alias("url"))
            .orderBy(F.xxhash64("host"), "host").limit(most).select("url", F.lit("allow").alias("label")))


def judge(pages: DataFrame, model: UrlModel | None, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_chance`` of every page.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored.  A NULL or empty URL, or one without
    ``://``, has an empty host and path; like any URL without a rule it is judged by the classifier.  Without a
    model, URLs without a rule are allowed and ``block_chance`` is NULL.  Repeated rows are judged one by one.
    """
    urls = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    found = matching_rule("host", "path", rules)
    if model is None:
        judged = urls.withColumn("block_chance", F.lit(None).cast("double"))
        learnt = F.lit("allow")
    else:
        judged = model.chances(urls)
        learnt = F.when(F.col("block_chance") >= model.block_from, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", found["rule"].alias("rule"),
                         F.coalesce(found["verdict"], learnt).alias("verdict"), "block_chance")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL."""
    pages = read_table(spark, folder, "pages")
    return judge(pages, learn(labelled_urls(spark).union(ordinary_urls(pages))))
