"""URL filter: explicit rules first, then logistic regression on character n-grams.

The model reads the host and the path of a URL as hashed runs of three to five
characters and is trained from a small table of labelled URLs. Rules name a
host and the beginning of a path; they hold for all subdomains, and the longest
rule that fits a URL decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylens.llm.words import mix, text_slices

BUCKETS = 1 << 16
SIZES = (3, 4, 5)
# Labelled URLs learned from at most.
SAMPLE = 20_000
# Log odds of a URL that says nothing either way: most sites are ordinary.
ORDINARY = -1.0

# Invented URLs in the style of unwanted and of ordinary sites.
BLOCKED_URLS = """
casino-bonus.example/win free-casino.example/play online-casino.example/slots best-slots.example/jackpot poker-cash.example/bonus
cheap-pills.example/buy buy-pills-now.example/order discount-pharmacy.example/viagra pharma-deals.example/pills cheap-meds.example/offer
spam-farm.example/links link-farm.example/page spam-links.example/seo seo-spam.example/backlinks spamfarm.example/a
free-money.example/claim easy-cash.example/earn get-rich-fast.example/now crypto-giveaway.example/double quick-loans.example/apply
xxx-videos.example/watch adult-cams.example/live hot-singles.example/chat porn-tube.example/free sexy-cams.example/join
replica-watches.example/sale cheap-bags.example/outlet fake-rolex.example/buy cracked-software.example/keygen free-warez.example/download
sports-bets.example/odds live-bets.example/odds ad-tracker.example/pixel ads-server.example/banner click-track.example/ads
account-verify.example/login secure-update.example/password prize-winner.example/claim lottery-win.example/prize click-bait.example/shocking
"""
ALLOWED_URLS = """
news.example/world/2024 www.university.example/research blog.travel.example/italy docs.library.example/guide wiki.history.example/rome
m.weather.example/today www.museum.example/visit recipes.kitchen.example/bread forum.garden.example/roses www.city.example/council
school.example/en/12 www.hospital.example/contact journal.science.example/article/45 blog.reader.example/page shop.books.example/fiction
www.football.example/results music.radio.example/live help.software.example/install data.statistics.example/table www.court.example/rulings
therapist.example/about www.theatre.example/programme blog.thread.example/en/3 www.other.example/fr/7 m.tether.example/de/99.html
example.example/ www.example.example/ m.these.example/en/8 m.thesis.example/en/77 whether.example/fr/6 m.than.example/es/30 cinema.example/en/14 intercity.example/de/52
m.there.example/en/431.html www.thousand.example/en/9 within.example/es/70 m.that.example/de/5 internet.example/en/2 action.example/en/90
www.north.example/es/18 blog.inner.example/en/240 anthem.example/en/5 www.ingest.example/en/61 m.station.example/fr/302
"""

# (verdict, host, beginning of the path)
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), letters, letters.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple = RULES) -> tuple[Column, Column]:
    """(name, verdict) of the longest rule that fits, or nulls."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, its_host, its_path in sorted(rules, key=lambda r: (len(r[1] + r[2]), r)):
        fits = ((host == its_host) | host.endswith("." + its_host)) & path.startswith(its_path)
        name, verdict = F.when(fits, its_host + its_path).otherwise(name), F.when(fits, decision).otherwise(verdict)
    return name, verdict


def _grams(texts: pa.Array, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of all character runs; a text's edges count as characters."""
    rows, buckets = [], []
    for first, last, data, offsets in text_slices(texts):
        at = np.repeat(np.arange(last - first), np.diff(offsets))
        for size in SIZES:
            if len(data) >= size:
                inside = at[size - 1:] == at[: len(at) - size + 1]
                value = np.full(len(data) - size + 1, size + 16 * salt, np.uint64)
                for k in range(size):
                    value = value * np.uint64(257) + data[k: len(data) - size + 1 + k]
                rows.append(first + at[: len(value)][inside])
                buckets.append((mix(value[inside]) % np.uint64(BUCKETS)).astype(np.int64))
    return np.concatenate([*rows, np.zeros(0, np.int64)]), np.concatenate([*buckets, np.zeros(0, np.int64)])


@dataclass(frozen=True)
class UrlModel:
    weight: np.ndarray
    bias: float

    def scores(self, hosts: pa.Array, paths: pa.Array) -> np.ndarray:
        """Chance that each URL is unwanted."""
        row, bucket = (np.concatenate(x) for x in zip(_grams(hosts, 0), _grams(paths, 1), strict=True))
        total = np.bincount(row, self.weight[bucket], len(hosts)) / np.sqrt(np.maximum(np.bincount(row, minlength=len(hosts)), 1))
        return 1 / (1 + np.exp(-(total + self.bias)))


def _train(hosts: pa.Array, paths: pa.Array, labels: np.ndarray, steps: int) -> UrlModel:
    row, bucket = (np.concatenate(x) for x in zip(_grams(hosts, 0), _grams(paths, 1), strict=True))
    scale = 1 / np.sqrt(np.maximum(np.bincount(row, minlength=len(labels)), 1))[row]
    weight, bias = np.zeros(BUCKETS), ORDINARY
    rate = 0.5 * min(1.0, 100 / max(1, len(labels)))  # errors are summed, so more URLs take shorter steps
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(np.bincount(row, weight[bucket] * scale, len(labels)) + bias, -30, 30))) - labels
        weight -= np.bincount(bucket, error[row] * scale, BUCKETS) * rate + 0.001 * weight
    return UrlModel(weight, bias)


def fit_url_model(blocked: str = BLOCKED_URLS, allowed: str = ALLOWED_URLS, steps: int = 300) -> UrlModel:
    """Logistic regression on a few labelled ``host/path`` entries separated by white space."""
    urls = blocked.split() + allowed.split()
    labels = np.array([1.0] * len(blocked.split()) + [0.0] * len(allowed.split()))
    hosts, paths = zip(*((u.split("/", 1)[0], "/" + u.partition("/")[2]) for u in urls), strict=True)
    return _train(pa.array(hosts), pa.array(paths), labels, steps)


def fit_labelled_urls(labels: DataFrame, sample: int = SAMPLE, steps: int = 300) -> UrlModel:
    """Logistic regression on a table of (url, blocked 0 or 1), of which at most ``sample`` URLs in hash order take part.

    URLs without a host and null labels are left out. Equal URLs count once, as blocked if one of them is.
    """
    known = labels.where("blocked in (0, 1)").select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "blocked").where("host != ''")
    rows = known.groupBy("host", "path").agg(F.max("blocked").alias("blocked")).orderBy(F.xxhash64("host", "path"), "host", "path").limit(sample).collect()
    return _train(pa.array([r["host"] for r in rows], pa.string()), pa.array([r["path"] for r in rows], pa.string()), np.array([float(r["blocked"]) for r in rows]), steps)


def judge_urls(pages: DataFrame, url: str = "url", rules: tuple = RULES, model: UrlModel | None = None) -> DataFrame:
    """(row, host, path, rule, score, verdict) for each row of ``pages``.

    A null URL or one without ``://`` has an empty host and path, fits no rule
    and is allowed unless the model thinks otherwise.
    """
    model = model or fit_url_model()

    @F.arrow_udf("double")
    def unwanted(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(model.scores(hosts, paths))

    parts = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row")).select(
        "row", host_of(F.col("row").getField(url)).alias("host"), path_of(F.col("row").getField(url)).alias("path"))
    name, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    return parts.select("row", "host", "path", name.alias("rule"), unwanted("host", "path").alias("score"), verdict.alias("verdict")).withColumn(
        "verdict", F.coalesce("verdict", F.when(F.col("score") >= 0.5, "block").otherwise("allow")))


def url_report(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of each page."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")).select(
        "row.page_id", "host", "path", "rule", "verdict", "score")
