"""URL filter by host reputation, estimated with nested beta-binomial priors.

A few labelled pages say little about a host. Hosts of one registered domain resemble
each other, and so do domains of one suffix. Each level's rate of bad pages is therefore
shrunk towards the level above: the parent's posterior mean is the centre of the prior,
and the prior weighs as much as the data say that siblings agree. A host is blocked when
even the lower posterior bound of its bad rate is above a limit. A host without labelled
pages has the prior that its domain or else its suffix gives it. Path rules come first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perpflow.session import shared_root

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class PathRule:
    """Allows or blocks a host with all its subdomains below a path; ``text`` is ``host/path``."""

    verdict: str
    text: str

    @property
    def host(self) -> str:
        return self.text.partition("/")[0]

    @property
    def path(self) -> str:
        return self.text[len(self.host) :]


def url_host(url: Column | str) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column | str) -> Column:
    """The url's path up to its query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def host_levels(host: Column, long_suffixes: tuple[str, ...] = ()) -> tuple[Column, Column]:
    """A host's suffix and registered domain; ``long_suffixes`` lists suffixes of two labels, such as co.uk."""
    labels = F.split(host, r"\.", -1)
    suffix = F.when(F.substring_index(host, ".", -2).isin(*long_suffixes), F.substring_index(host, ".", -2)).otherwise(F.element_at(labels, -1)) if long_suffixes else F.element_at(labels, -1)
    dots = F.size(F.split(suffix, r"\.", -1)) + 1
    return suffix, F.array_join(F.slice(labels, F.greatest(F.size(labels) - dots + 1, F.lit(1)), dots), ".")


def _shrunk(level: DataFrame, least: float, most: float) -> tuple[DataFrame, float]:
    """Adds the posterior ``mean`` and returns the weight of the prior too, for rows of ``bad``, ``n`` and their ``prior`` mean.

    The weight comes from the moments of the siblings' rates: the less they differ
    beyond chance, the more pages the prior counts for, between ``least`` and ``most``.
    """
    p, n = F.col("prior"), F.col("n")
    spread, scale = level.agg(F.sum((F.col("bad") - n * p) ** 2 - n * p * (1 - p)), F.sum(n * (n - 1) * p * (1 - p))).first()
    weight = float(min(max(scale / spread - 1, least), most) if spread and scale and spread > 0 else most)
    return level.withColumn("mean", (F.col("bad") + F.lit(weight) * p) / (n + F.lit(weight))), weight


def _bounded(level: DataFrame, keys: list[str], deviations: float, weight: float, *below: float) -> DataFrame:
    """``keys, pages, bad_rate, lower, upper`` of a level, or of new hosts under it.

    Those differ from the level's mean as much as siblings do on each level in
    between, whose priors weigh ``below``; the bounds are wider by that.
    """
    mean, share = F.col("mean"), 1 / (F.col("n") + F.lit(weight) + 1)
    for w in below:
        share = 1 - (1 - share) * F.lit(w / (w + 1))
    margin = deviations * F.sqrt(mean * (1 - mean) * share)
    return level.select(*keys, F.col("n").cast("bigint").alias("pages"), mean.alias("bad_rate"), F.greatest(mean - margin, F.lit(0.0)).alias("lower"), F.least(mean + margin, F.lit(1.0)).alias("upper"))


@dataclass(frozen=True)
class Reputation:
    """Posterior bad rates of ``hosts``, and what they say about new hosts of known ``domains`` and ``suffixes``."""

    hosts: DataFrame
    domains: DataFrame
    suffixes: DataFrame


def learn_reputation(outcomes: DataFrame, long_suffixes: tuple[str, ...] = (), deviations: float = 2.0, least: float = 2.0, most: float = 200.0) -> Reputation:
    """Posterior bad rates on all levels: ``pages, bad_rate, lower, upper`` by host, by suffix and domain, and by suffix.

    ``outcomes`` has ``host`` and ``bad`` (0 or 1; rows with a null are left out).
    The bounds are ``deviations`` standard deviations of the posterior away.
    """
    shared_root(outcomes.sparkSession)
    suffix, domain = host_levels(F.col("host"), long_suffixes)
    hosts = outcomes.where("host is not null and bad is not null").groupBy("host").agg(F.sum("bad").cast("double").alias("bad"), F.count("*").cast("double").alias("n"))
    hosts = hosts.select("host", suffix.alias("suffix"), domain.alias("domain"), "bad", "n").checkpoint()
    summed = lambda rows, *keys: rows.groupBy(*keys).agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    bad, n = hosts.agg(F.sum("bad"), F.sum("n")).first()
    overall = ((bad or 0.0) + 0.5) / ((n or 0.0) + 1)
    prior = F.col("mean").alias("prior")
    suffixes, suffix_weight = _shrunk(summed(hosts, "suffix").withColumn("prior", F.lit(overall)), least, most)
    domains, domain_weight = _shrunk(summed(hosts, "suffix", "domain").join(suffixes.select("suffix", prior), "suffix"), least, most)
    known, host_weight = _shrunk(hosts.join(domains.select("suffix", "domain", prior), ["suffix", "domain"]), least, most)
    return Reputation(
        _bounded(known, ["host"], deviations, host_weight),
        _bounded(domains, ["suffix", "domain"], deviations, domain_weight, host_weight),
        _bounded(suffixes, ["suffix"], deviations, suffix_weight, domain_weight, host_weight),
    )


def host_reputation(outcomes: DataFrame, long_suffixes: tuple[str, ...] = (), **options) -> DataFrame:
    """Posterior bad rate of the hosts in ``outcomes``: ``host, pages, bad_rate, lower, upper``; see `learn_reputation`."""
    return learn_reputation(outcomes, long_suffixes, **options).hosts


def rate_hosts(hosts: DataFrame, outcomes: DataFrame, long_suffixes: tuple[str, ...] = (), **options) -> DataFrame:
    """``host, bad_rate, lower`` of each ``host``, from the nearest level that has outcomes; null where none has."""
    known = learn_reputation(outcomes, long_suffixes, **options)
    suffix, domain = host_levels(F.col("host"), long_suffixes)
    rated = hosts.select("host", suffix.alias("suffix"), domain.alias("domain"))
    levels = (known.hosts, ["host"]), (known.domains, ["suffix", "domain"]), (known.suffixes, ["suffix"])
    for i, (level, keys) in enumerate(levels):
        rated = rated.join(level.select(*keys, F.struct("bad_rate", "lower").alias(f"_{i}")), keys, "left")
    return rated.select("host", F.coalesce("_0", "_1", "_2").alias("_rate")).select("host", "_rate.*")


def match_rule(host: Column, path: Column, rules: tuple[PathRule, ...]) -> Column:
    """``struct<rule, verdict>`` of the longest rule that fits, or null; rules are a short policy list."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path))
        found = F.when(fits, F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[PathRule, ...] = (), limit: float = 0.2, url_column: str = "url", **options) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict, bad_rate`` (columns of these names are replaced).

    The longest fitting rule decides. Otherwise a page is blocked if its host's lower
    bound is above ``limit``. Hosts without labelled pages are judged by their domain or
    else their suffix, and allowed if those have no labelled pages either. Null urls and
    those without ``://`` have an empty host and path.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "bad_rate")]
    known = rate_hosts(pages.select(url_host(url_column).alias("host")).distinct(), outcomes, **options).withColumnRenamed("host", "_host")
    parts = pages.select(F.struct(*kept).alias("_page"), url_host(url_column).alias("_host"), url_path(url_column).alias("_path")).join(known, "_host", "left")
    ruled = parts.withColumn("_rule", match_rule(F.col("_host"), F.col("_path"), rules))
    verdict = F.coalesce(F.col("_rule.verdict"), F.when(F.col("lower") > limit, F.lit(BLOCK)).otherwise(F.lit(ALLOW)))
    return ruled.select("_page.*", F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_rule.rule").alias("rule"), verdict.alias("verdict"), "bad_rate")
