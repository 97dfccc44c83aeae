"""Host reputation by empirical Bayes, and URL rules.

A host with few labelled pages says little about itself.  Its share of bad pages is
therefore shrunk towards that of its registered domain, which is shrunk towards its
suffix, and that towards all pages.  How strongly is read from the data: the more the
members of a level differ, the less they are shrunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.tables import scratch_path, write_snapshot

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEVELS = ("suffix", "domain", "host")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(_part(url, 1), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``, its leading slash included; else empty."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def url_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (like ``example.com/de/``) that fits, or null.

    A rule fits its host and all subdomains when the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        own, slash, start = rule.partition("/")
        fits = (host == own) | F.endswith(host, F.lit(f".{own}"))
        found = F.when(fits & F.startswith(path, F.lit(slash + start)), F.lit(rule)).otherwise(found)
    return found


def domain_levels(host: Column, long_suffixes: list[str]) -> dict[str, Column]:
    """Suffix, registered domain and host.  ``long_suffixes`` lists suffixes of two labels, like ``co.uk``."""
    last = lambda n: F.substring_index(host, ".", -n)
    long = last(2).isin(long_suffixes)
    return {"suffix": F.when(long, last(2)).otherwise(last(1)), "domain": F.when(long, last(3)).otherwise(last(2)), "host": host}


def host_reputation(outcomes: DataFrame, long_suffixes: list[str] = [], sureness: float = 1.645) -> DataFrame:
    """For each host: labelled pages, bad pages, the posterior share of bad pages and its lower bound.

    ``outcomes`` has columns host and bad (boolean); a null outcome is a page without a
    label, so hosts without any still get the share of their domain.  Each level has a
    beta prior with the mean of the level above; its strength comes from the moments of
    the beta-binomial distribution.  The bound lies ``sureness`` posterior standard
    deviations below the mean.  Null hosts are left out.
    """
    table = outcomes.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("bad").alias("pages"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad_pages")
    )
    table = table.select(*[c.alias(n) for n, c in domain_levels(F.col("host"), long_suffixes).items()], "pages", "bad_pages")
    # Each level is read several times: for the one above, for its strength and for its shares.
    stored = lambda df: write_snapshot(df, scratch_path(outcomes.sparkSession, "host-reputation"))
    levels = {"host": stored(table)}
    for finer, level in (("host", "domain"), ("domain", "suffix")):
        keys = LEVELS[: LEVELS.index(level) + 1]
        levels[level] = levels[finer].groupBy(*keys).agg(F.sum("pages").alias("pages"), F.sum("bad_pages").alias("bad_pages"))
    everything = levels["suffix"].agg(((F.sum("bad_pages") + 0.5) / (F.sum("pages") + 1)).alias("prior"))
    above = None
    for level in LEVELS:
        counts = levels[level]
        if above is None:
            counts = counts.join(F.broadcast(everything))  # one row
        else:
            counts = counts.join(above, list(above.columns[:-1]))
        n, k, m = F.col("pages"), F.col("bad_pages"), F.col("prior")
        spread = m * (1 - m)
        # Var(k) = n m (1 - m) (1 + (n - 1) r), with r = 1 / (strength + 1)
        alike = F.sum((k - n * m) ** 2 - n * spread) / F.sum(n * (n - 1) * spread)
        alike = F.least(F.greatest(F.coalesce(F.when(F.sum(n * (n - 1) * spread) > 0, alike), F.lit(0.1)), F.lit(1e-3)), F.lit(0.5))
        strength = counts.agg((1 / alike - 1).alias("strength"))
        counts = counts.join(F.broadcast(strength))  # one row
        a, total = k + m * F.col("strength"), n + F.col("strength")
        counts = counts.withColumn("share", a / total).withColumn("_sd", F.sqrt(a * (total - a) / (total * total * (total + 1))))
        if level != LEVELS[-1]:
            above = stored(counts.select(*LEVELS[: LEVELS.index(level) + 1], F.col("share").alias("prior")))
    return counts.select("host", "pages", "bad_pages", "share", F.greatest(F.col("share") - sureness * F.col("_sd"), F.lit(0.0)).alias("bound"))


def judge_urls(pages: DataFrame, rules: dict[str, str], limit: float = 0.5, long_suffixes: list[str] = []) -> DataFrame:
    """Add host, path, rule, bad_share, bound and verdict to ``pages`` (url, bad).

    The longest fitting rule decides (``rules`` maps it to ``allow`` or ``block``).  Other
    pages are blocked when their host's lower posterior bound of bad pages exceeds ``limit``.  A
    null url, or one without ``://``, has an empty host, which is judged like any other.
    """
    located = pages.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    known = host_reputation(located.select("host", "bad"), long_suffixes)
    known = known.select(F.col("host").alias("_host"), F.col("share").alias("bad_share"), "bound")
    verdict = F.when(F.col("bound") > limit, F.lit("block")).otherwise(F.lit("allow"))
    for rule, says in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(says)).otherwise(verdict)
    return (
        located.join(known, F.col("host") == F.col("_host"))
        .drop("_host")
        .withColumn("rule", url_rule(F.col("host"), F.col("path"), rules))
        .withColumn("verdict", verdict)
    )
