"""URL filter: rules on host and path first, a trained classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host
and path, fitted to the small labelled table below.  Everything runs in
built-in functions and Spark ML, without Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Verdict and rule (host suffix, then the beginning of the path).
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

#: Made-up addresses of the kinds a corpus leaves out: gambling, adult content, spam, fraud and malware.
BLOCKED_URLS = """
https://casino-royal.test/play  https://www.online-casino.test/en/bonus  http://mega-casino-slots.test/  https://win-casino.test/win/big
https://casino.lucky-win.test/free  https://free-spins.test/slots  http://slots-jackpot.test/win  https://best-poker.test/rooms
https://poker-stars-win.test/  https://bet-now.test/odds  https://free-bets.test/football  http://sports-bets.test/en/12  https://bets-online.test/live
https://betting-tips.test/today  https://roulette-win.test/  http://lottery-win.test/claim  https://adult-video.test/watch  http://adult-chat.test/en/
https://www.adult-dating.test/join  https://m.adult-pics.test/7  https://xxx-tube.test/video  http://free-xxx.test/  https://hot-porn.test/clips
https://porn-x.test/new  https://sex-cams.test/live  http://escort-girls.test/city  https://nude-x.test/photos  https://cheap-pills.test/order
http://viagra-shop.test/buy  https://pharma-pills.test/cialis  https://payday-loans.test/apply  http://fast-cash-loan.test/now  https://free-money.test/win
https://get-rich-quick.test/  http://spam-mail.test/list  https://spam-links.test/seo  https://link-farm.test/5  https://content-farm.test/page/77
http://seo-farm.test/buy-links  https://spam-blog.test/en/3  https://fake-watches.test/replica  http://replica-bags.test/sale  https://free-download-crack.test/keygen
https://warez-crack.test/serial  http://torrent-x.test/movies  https://free-iphone-win.test/claim  http://click-win-prize.test/  https://malware-host.test/setup.exe
"""
#: Made-up addresses of ordinary sites.
ALLOWED_URLS = """
https://news.test/world/2024  https://www.daily-news.test/en/politics  http://weather.test/forecast  https://www.library.test/catalogue  https://museum.test/en/visit
https://blog.gardening.test/spring  https://m.recipes.test/soup  https://docs.python.test/tutorial  http://wiki.test/en/history  https://university.test/research
https://www.theatre.test/programme  https://school.test/lessons/3  https://thesis.test/archive  http://other.test/en/825.html  https://northern.test/de/49
https://www.weatherstation.test/fr/12  https://blog.theory.test/en/217  http://m.thunder.test/es/93  https://another.test/en/685  https://eastern.test/page?ref=x
https://hospital.test/departments  https://www.railway.test/timetable  http://city-council.test/services  https://parliament.test/en/bills  https://science-journal.test/articles/8
https://maths.test/proofs  http://history.test/rome  https://www.bookshop.test/new  https://music.test/concerts  https://blog.travel.test/en/paris
http://cooking.test/bread  https://farmers-market.test/  https://winter-sports.test/skiing  https://www.adoption.test/pets  https://freedom.test/essays
https://betterhomes.test/ideas  https://m.photography.test/lenses  https://forum.linux.test/threads/9  http://code.test/projects  https://maps.test/europe
https://thread.test/en/63  https://blog.rental.test/de/251  https://www.thorn.test/en/1  http://another-thing.test/en/948  https://m.station.test/fr/75
https://heather.test/en/100.html  http://edition.test/es/840  https://blog.nation.test/en/77  https://interest.test/en/540/  https://www.handle.test/en/99?page=2
https://tension.test/en/25  https://blog.arrest.test/en/14  http://m.onion.test/en/5  https://hearing.test/en/31  https://www.thin.test/de/62  https://sharing.test/en/
"""

SLOTS = 1 << 14


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of a URL; both empty when it is null or has no ``://``."""
    at = F.coalesce(F.locate("://", url), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> tuple[Column, Column]:
    """Verdict and text of the longest rule that fits, null if none does.

    A rule fits its host and all subdomains where the path begins as the
    rule's does.
    """
    verdict = text = F.lit(None).cast("string")
    for decision, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, begin = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + begin)
        verdict, text = F.when(fits, decision).otherwise(verdict), F.when(fits, rule).otherwise(text)
    return verdict, text


def ngrams(host: Column, path: Column) -> Column:
    """Character n-grams of host (3 to 5) and path (4), told apart by a prefix."""

    def grams(text: Column, n: int, prefix: str) -> Column:
        starts = F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.concat(F.lit(prefix), F.substring(text, i, n)))

    name = F.concat(F.lit("."), F.regexp_replace(host, r"\.[^.]*$", ""), F.lit("."))
    return F.concat(*[grams(name, n, "h") for n in (3, 4, 5)], grams(path, 4, "p"))


def _features(urls: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=SLOTS, binary=True, inputCol="_grams", outputCol="_features").transform(urls)


def train_url_classifier(spark: SparkSession, blocked: str = BLOCKED_URLS, allowed: str = ALLOWED_URLS) -> LogisticRegressionModel:
    """Fit the classifier to two lists of URLs, separated by white space."""
    rows = [(u, 1.0) for u in blocked.split()] + [(u, 0.0) for u in allowed.split()]
    table = spark.createDataFrame(rows, "url string, label double").coalesce(1)
    table = _features(table.select("label", ngrams(*split_url(F.col("url"))).alias("_grams")))
    return LogisticRegression(featuresCol="_features", labelCol="label", regParam=0.02, maxIter=60, standardization=False).fit(table)


def judge_urls(
    pages: DataFrame,
    model: LogisticRegressionModel,
    rules: Sequence[tuple[str, str]] = RULES,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """One row per page: host, path, the rule that decided (else null), verdict and score.

    ``score`` is the classifier's probability that the page should be
    blocked; it decides where no rule fits, null and malformed URLs included.
    """
    host, path = split_url(F.col(url_column))
    urls = pages.select(F.col(id_column).alias("page_id"), host.alias("host"), path.alias("path"))
    scored = model.setFeaturesCol("_features").transform(_features(urls.withColumn("_grams", ngrams(F.col("host"), F.col("path")))))
    score = vector_to_array("probability")[1]
    verdict, rule = matching_rule(F.col("host"), F.col("path"), rules)
    judged = F.coalesce(verdict, F.when(score > 0.5, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", rule.alias("rule"), judged.alias("verdict"), score.alias("score"))
