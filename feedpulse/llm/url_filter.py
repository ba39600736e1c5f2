"""Judging URLs by rules and, where none fits, by a trained model.

The model is a logistic regression on hashed character n-grams of host and path,
trained on a small table of labelled URLs when the filter is built.

Null URLs and those without ``://`` have an empty host and path; no rule fits
them and the model sees no n-gram, so they are allowed.  Repeated rows are judged
like any other.

The model knows the subjects of its table.  It catches names that combine their words
anew, not subjects it never saw.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.textblocks import load8, mixed


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

#: Words in the names of unwanted sites.
UNWANTED = (
    "casino", "slots", "roulette", "jackpot", "poker", "betting", "bookmaker", "gambling", "porn", "xxx", "escorts", "camgirls", "hentai",
    "nude", "hookup", "viagra", "cialis", "pills", "steroids", "slimming", "replica", "payday", "quickloan", "forexprofit", "cryptodoubler",
    "warez", "keygen", "cracked", "torrents", "malware", "phishing", "backlinks", "linkfarm", "spam", "giveaway", "prizewinner",
)
#: Words in the names of ordinary sites.
ORDINARY = (
    "news", "weather", "recipes", "library", "museum", "university", "school", "history", "science", "physics", "travel", "hospital", "clinic",
    "pharmacy", "insurance", "bank", "finance", "football", "cycling", "chess", "games", "music", "radio", "theatre", "photos", "gardening",
    "bakery", "fashion", "watches", "books", "shop", "jobs", "maps", "government", "council", "charity", "community", "software", "linux",
    "security", "login", "python", "docs", "blog", "forum", "wiki", "dating", "health", "nutrition", "realestate", "railway", "poetry",
)
#: What both kinds of names are combined with, so that it says nothing itself.
AROUND = ("{}", "best-{}", "free{}", "online-{}", "{}24", "my{}s", "cheap-{}", "{}-bonus", "{}world", "the{}hub", "top{}", "{}-online", "buy-{}", "new{}")
PLACES = ("{}.org/en/12", "www.{}.com/about", "blog.{}.net/fr/3.html", "m.{}.info/", "{}.co.uk/index", "{}.de/450", "{}.io", "{}.com/")
#: Well-known sites of many kinds, and pages on them that name an unwanted subject.
KNOWN = (
    "wikipedia.org", "bbc.co.uk", "cnn.com", "nytimes.com", "theguardian.com", "lemonde.fr", "spiegel.de", "elpais.com", "reuters.com",
    "github.com", "gitlab.com", "stackoverflow.com", "python.org", "apache.org", "mozilla.org", "debian.org", "kernel.org", "w3.org",
    "google.com", "youtube.com", "facebook.com", "twitter.com", "instagram.com", "linkedin.com", "reddit.com", "pinterest.com", "tumblr.com",
    "amazon.com", "ebay.com", "etsy.com", "ikea.com", "apple.com", "microsoft.com", "ibm.com", "oracle.com", "intel.com", "adobe.com",
    "nasa.gov", "nih.gov", "usda.gov", "europa.eu", "un.org", "who.int", "gov.uk", "service-public.fr", "bund.de", "harvard.edu", "mit.edu",
    "ox.ac.uk", "arxiv.org", "nature.com", "springer.com", "jstor.org", "archive.org", "gutenberg.org", "imdb.com", "spotify.com",
    "netflix.com", "medium.com", "wordpress.com", "blogspot.com", "yelp.com", "tripadvisor.com", "booking.com", "espn.com", "fifa.com",
)
ON_KNOWN = ("{}", "www.{}/world", "en.{}/wiki/Main_Page", "{}/user/repo", "{}/wiki/Casino", "www.{}/topics/gambling", "news.{}/2019/05/poker-final", "login.{}")


def labelled() -> tuple[list[str], list[str]]:
    """The training table: unwanted and ordinary URLs, without their scheme."""

    def named(words):
        return [PLACES[(k + j) % len(PLACES)].format(around.format(word)) for k, word in enumerate(words) for j, around in enumerate(AROUND)]

    return named(UNWANTED), named(ORDINARY) + [page.format(site) for site in KNOWN for page in ON_KNOWN]


BUCKETS = 1 << 14
SIZES = (3, 4, 5)


def host_of(url: str = "url") -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str = "url") -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def features(sites: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram, and each site's first n-gram."""
    data = [b"^" + site.encode() + b"$" if site else b"" for site in sites]
    bounds = np.concatenate([[0], np.cumsum([len(d) for d in data])]).astype(np.int64)
    view = load8(np.frombuffer(b"".join(data), np.uint8))[:-1]
    place = np.arange(len(view))
    end = np.repeat(bounds[1:], np.diff(bounds))
    found, at = [], []
    for n in SIZES:
        fits = place + n <= end
        grams = view[fits] & np.uint64((1 << 8 * n) - 1)
        found.append(mixed(grams * np.uint64(0x9E3779B97F4A7C15) + np.uint64(n)) % np.uint64(BUCKETS))
        at.append(place[fits])
    at = np.concatenate(at)
    order = np.argsort(at, kind="stable")
    return np.concatenate(found)[order].astype(np.int64), np.searchsorted(at[order], bounds)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


class UrlModel:
    """Scores ``host + path``; above 0 means unwanted."""

    def __init__(self, blocked: Sequence[str], allowed: Sequence[str], rounds: int = 400, rate: float = 20.0, decay: float = 1e-5):
        grams, bounds = features([*blocked, *allowed])
        wanted = np.repeat([1.0, 0.0], [len(blocked), len(allowed)])
        each = np.repeat(np.arange(len(wanted)), np.diff(bounds))
        scale = 1 / np.sqrt(np.maximum(np.diff(bounds), 1))
        self.weights, self.bias = np.zeros(BUCKETS), 0.0
        for _ in range(rounds):
            error = 1 / (1 + np.exp(-_sums(self.weights[grams], bounds) * scale - self.bias)) - wanted
            step = np.bincount(grams, (error * scale)[each], BUCKETS) / len(wanted)
            self.weights -= rate * (step + decay * self.weights)
            self.bias -= rate * error.mean()

    def scores(self, sites: Sequence[str]) -> np.ndarray:
        grams, bounds = features(sites)
        count = np.diff(bounds)
        return np.where(count > 0, _sums(self.weights[grams], bounds) / np.sqrt(np.maximum(count, 1)) + self.bias, -np.inf)


def fitting_rule(rules: Sequence[Rule] = RULES) -> Column:
    """The index of the longest rule that fits ``host`` and ``path``, or null."""
    order = sorted(range(len(rules)), key=lambda k: -len(rules[k].host + rules[k].path))
    found = F.lit(None).cast("int")
    for k in reversed(order):
        host = (F.col("host") == rules[k].host) | F.col("host").endswith("." + rules[k].host)
        found = F.when(host & F.col("path").startswith(rules[k].path), k).otherwise(found)
    return found


def judge(pages: DataFrame, rules: Sequence[Rule] = RULES, model: UrlModel | None = None) -> DataFrame:
    """page_id, host, path, rule, verdict, and the model's score."""
    model = model or UrlModel(*labelled())

    @F.pandas_udf("double")
    def score(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for host, path in parts:
            yield pd.Series(model.scores((host + path).tolist()))

    def of(field):
        return F.get(F.array(*[F.lit(field(r)) for r in rules]), F.col("k"))

    split = pages.select("page_id", host_of().alias("host"), path_of().alias("path"))
    split = split.withColumn("k", fitting_rule(rules) if rules else F.lit(None).cast("int")).withColumn("score", score("host", "path"))
    by_model = F.when(F.col("score") > 0, "block").otherwise("allow")
    return split.select(
        "page_id", "host", "path",
        (of(lambda r: r.host + r.path) if rules else F.lit(None).cast("string")).alias("rule"),
        (F.coalesce(of(lambda r: r.verdict), by_model) if rules else by_model).alias("verdict"),
        "score",
    )
