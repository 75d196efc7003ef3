"""Blocks or allows web pages by their address.

Written rules decide first.  Where none fits, a logistic regression on hashed character
trigrams of host and path decides, trained on a small table of labelled addresses.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# (host, start of the path, verdict)
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

# Invented addresses of the kinds that a text corpus leaves out, and of ordinary ones.
BLOCKED_URLS = """
casino-royal.test/play best-casino.test/bonus onlinecasino.test/slots casino.test/jackpot win-jackpot.test/now
lucky-win.test/prize bet-now.test/football sports-bets.test/odds freebets.test/tips poker-cash.test/join
free-poker.test/chips pills.test/buy diet-pills.test/order cheap-viagra.test/discount cheap-meds.test/cart
pharmacy-online.test/pills adult-videos.test/watch adult.test/hot xxx-tube.test/clips sex-chat.test/cams
porn-free.test/new free-porn.test/hd adult-dating.test/meet hot-singles.test/tonight spam.test/out
spam-links.test/seo link-farm.test/page content-farm.test/top buy-backlinks.test/rank seo-spam.test/keywords
ads.test/click ads-server.test/banner adserver.test/view track-clicks.test/redirect click-track.test/pixel
tracker.test/pixel free-money.test/now payday-loans.test/apply cheap-loans.test/fast crypto-double.test/invest
free-prizes.test/claim warez-crack.test/keygen free-downloads.test/crack cheap-watches.test/replica
""".split()
ALLOWED_URLS = """
news.test/world www.daily-post.test/politics blog.maria.test/travel m.weather.test/today library.test/books
www.university.test/physics docs.guide.test/intro.html city-council.test/services museum.test/exhibitions
www.garden-club.test/roses recipes.test/bread health-institute.test/sleep history.test/articles m.theatre.test/plays
www.river-school.test/pupils forum.cycling.test/threads science-weekly.test/physik blog.thomas.test/voyage
orchestra.test/concerts mountain-huts.test/routes astronomy.test/planets parliament.test/debates
blog.weaving.test/wool www.northern-times.test/local bakery.test/about farmers-market.test/events
chess.test/openings translation.test/words maps.test/region railway.test/timetable www.choir.test/songs
letters.test/1890 m.harbour.test/ships blog.anton.test/notes www.thatcher.test/roofs thirdstreet.test/homes
www.whitman.test/poems m.shannon.test/theory blog.then-and-now.test/photos www.heather.test/hills
""".split()


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty for a null url or one without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _with_features(addresses: DataFrame) -> DataFrame:
    """Add ``features``: which trigrams host and path have, each with its edges marked."""

    def trigrams(kind: str) -> Column:
        marked = F.concat(F.lit("^"), F.col(kind), F.lit("$ "))
        found = F.regexp_extract_all(marked, F.lit("(?s)(?=(...))"), F.lit(1))
        return F.transform(found, lambda gram: F.concat(F.lit(kind), gram))

    grams = addresses.withColumn("_grams", F.concat(trigrams("host"), trigrams("path")))
    hashed = HashingTF(numFeatures=1 << 12, binary=True, inputCol="_grams", outputCol="features")
    return hashed.transform(grams).drop("_grams")


def train_url_model(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit the regression to rows of (host, path, label), label 1.0 for blocked ones.

    An address is blocked where that is three times as likely as not.
    """
    return LogisticRegression(regParam=0.01, maxIter=50, threshold=0.75).fit(_with_features(labelled))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The table of labelled addresses that comes with the library."""
    rows = [
        (host, f"/{path}", label)
        for urls, label in ((BLOCKED_URLS, 1.0), (ALLOWED_URLS, 0.0))
        for host, _, path in (url.partition("/") for url in urls)
    ]
    return spark.createDataFrame(rows, "host string, path string, label double").coalesce(1)


def filter_urls(pages: DataFrame, model: LogisticRegressionModel, rules: tuple = RULES) -> DataFrame:
    """Add host, path, rule and verdict to ``pages``; they replace columns so named.

    A rule fits its host and all subdomains where the path starts with the rule's; the
    longest one wins, and ``rule`` is null where none fits.  An address without a host
    is judged by the regression like any other.  ``rules`` become part of the plan, so
    they should be few.
    """
    host, path = host_and_path(F.col("url"))
    # The page's own columns are out of the way of those that the regression adds.
    parsed = pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path"))
    rule = verdict = F.lit(None).cast("string")
    for name, start, said in sorted(rules, key=lambda rule: len(rule[0] + rule[1])):
        fits = F.col("path").startswith(start) & (
            (F.col("host") == name) | F.col("host").endswith(f".{name}")
        )
        rule = F.when(fits, F.lit(name + start)).otherwise(rule)
        verdict = F.when(fits, F.lit(said)).otherwise(verdict)
    judged = model.setPredictionCol("_blocked").transform(_with_features(parsed))
    learned = F.when(F.col("_blocked") == 1.0, F.lit("block")).otherwise(F.lit("allow"))
    own = [F.col("page")[name].alias(name) for name in pages.columns if name not in ("host", "path", "rule", "verdict")]
    return judged.select(*own, "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"))


def page_verdicts(spark, folder: str) -> DataFrame:
    """Whether each page's address is blocked or allowed, and by which rule."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return filter_urls(pages, train_url_model(labelled_urls(spark))).drop("url")
