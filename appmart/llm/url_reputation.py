"""Allow or block pages by their URL: explicit rules first, then the reputation of the host.

A host's reputation is the share of good pages among its labelled ones. Few
labels say little about a host, so shares are shrunk by beta-binomial priors:
a host towards its registered domain, that towards its suffix, and that
towards the share of all pages. How strongly is estimated from how much the
shares of a level differ beyond chance. A page is blocked when even the upper
posterior bound of its host's share stays below a limit, so an unknown host is
not blocked for lack of evidence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appmart.llm.storage import stored, within_reach

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Public suffixes of two labels that are common in web crawls.
TWO_LABEL_SUFFIXES = (
    "ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn", "com.mx",
    "com.tr", "com.tw", "gov.uk", "ne.jp", "net.au", "or.jp", "org.au", "org.uk",
)

# Verdict, host and path prefix.
Rule = tuple[str, str, str]
RULES: tuple[Rule, ...] = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# The limit of the share of good pages, and the width of the posterior bound in standard deviations.
LEAST_GOOD, DEVIATIONS = 0.75, 1.0


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; NULL if none fits.

    A rule fits its host and all subdomains when the path starts with the rule's.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name = F.when(fits, F.lit(rule_host + rule_path)).otherwise(name)
        verdict = F.when(fits, F.lit(kind)).otherwise(verdict)
    return name, verdict


def _suffix(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_LABEL_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def _domain(host: Column) -> Column:
    three, two = F.substring_index(host, ".", -3), F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_LABEL_SUFFIXES), three).otherwise(two)


def _strength(groups: DataFrame) -> DataFrame:
    """One row: how many labelled pages the prior of this level weighs, by the method of moments."""
    totals = groups.agg(
        F.sum("n").alias("n"),
        F.sum("good").alias("good"),
        F.sum(F.col("n") * F.col("n")).alias("squares"),
        F.count("*").alias("k"),
        F.sum(F.col("good") * F.col("good") / F.col("n")).alias("within"),
    )
    p = F.try_divide("good", "n")
    chance = p * (1 - p)
    spread = F.col("within") - F.col("n") * p * p
    alike = F.try_divide(
        spread - chance * (F.col("k") - 1), chance * (F.col("n") - F.try_divide("squares", "n") - (F.col("k") - 1))
    )
    alike = F.least(F.greatest(F.coalesce(alike, F.lit(0.0)), F.lit(0.001)), F.lit(0.5))
    return totals.select(((1 - alike) / alike).alias("strength"), F.coalesce(p, F.lit(1.0)).alias("overall"))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior of the share of good pages for every host, domain and suffix.

    ``outcomes`` has ``host`` and ``good`` (0 or 1; NULL rows are ignored),
    one row per labelled page. Returns ``name``, ``level`` (``host``,
    ``domain`` or ``suffix``), ``share`` (posterior mean) and ``weight`` (the
    labelled pages and prior behind it). Pages are summed by host before
    anything else, so a host with many pages is no burden.
    """
    hosts = stored(
        outcomes.where("host <> '' and good is not null")
        .groupBy("host")
        .agg(F.count("*").alias("n"), F.sum("good").alias("good"))
        .withColumns({"domain": _domain(F.col("host")), "suffix": _suffix(F.col("host"))})
    )
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))

    def shrink(groups: DataFrame, prior: Column) -> DataFrame:
        # The strength is one row.
        weighed = groups.crossJoin(F.broadcast(_strength(groups)))
        weight = F.col("n") + F.col("strength")
        return weighed.withColumns({"share": (F.col("good") + F.col("strength") * prior) / weight, "weight": weight})

    by_suffix = shrink(suffixes, F.col("overall"))
    parent = by_suffix.select("suffix", F.col("share").alias("prior"))
    by_domain = shrink(domains.join(parent, "suffix"), F.col("prior"))
    parent = by_domain.select("domain", F.col("share").alias("prior"))
    by_host = shrink(hosts.join(parent, "domain"), F.col("prior"))
    levels = ((by_host, "host"), (by_domain, "domain"), (by_suffix, "suffix"))
    parts = [df.select(F.col(c).alias("name"), F.lit(c).alias("level"), "share", "weight") for df, c in levels]
    return stored(parts[0].unionByName(parts[1]).unionByName(parts[2]))


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    rules: Sequence[Rule] = RULES,
    least_good: float = LEAST_GOOD,
    deviations: float = DEVIATIONS,
) -> DataFrame:
    """Verdict for every page: ``id_column``, ``host``, ``path``, ``rule``, ``verdict`` and ``good_bound``.

    One row per input row. The longest fitting rule decides; without one, the
    page is blocked if the upper bound of its host's share of good pages
    (``good_bound``) is below ``least_good``. A host without labelled pages is
    judged by its domain, then its suffix, and is allowed if they have none
    either. A NULL URL or one without ``://`` has an empty host and path and is
    allowed. Other columns are not read.
    """
    url = F.col(url_column)
    judged = pages.select(F.col(id_column), url_host(url).alias("host"), url_path(url).alias("path"))
    reputation = host_reputation(outcomes)
    error = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    bound = F.least(F.lit(1.0), F.col("share") + deviations * error)
    for level, name in (("host", F.col("host")), ("domain", _domain(F.col("host"))), ("suffix", _suffix(F.col("host")))):
        known = reputation.where(F.col("level") == level).select(
            F.col("name").alias(f"{level}_name"), bound.alias(f"{level}_bound")
        )
        judged = judged.join(known, name == F.col(f"{level}_name"), "left")
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    good = F.coalesce("host_bound", "domain_bound", "suffix_bound", F.lit(1.0))
    return judged.select(
        id_column,
        "host",
        "path",
        rule.alias("rule"),
        F.coalesce(verdict, F.when(good < least_good, "block").otherwise("allow")).alias("verdict"),
        good.alias("good_bound"),
    )


def _decoded(text: Column) -> Column:
    """A text with its most common character references decoded."""
    for reference, character in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&")):
        text = F.replace(text, F.lit(reference), F.lit(character))
    return text


def outcomes_by_title(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled outcomes of pages whose title is the first line of a labelled document.

    Returns ``host`` and ``good``, one row per page that has an outcome: 1 if
    at least half of the documents with this first line have quality 1. Whole
    titles are compared. Only first lines that are longer than every title
    are cut to the length of the longest one, because the site may have done
    so too.
    """
    title = F.trim(_decoded(F.regexp_extract("html", r"(?is)<title[^>]*>(.*?)</title>", 1)))
    titled = stored(pages.select(url_host(F.col("url")).alias("host"), title.alias("opening")).where("opening <> ''"))
    longest = titled.agg(F.max(F.length("opening"))).first()[0] or 0
    opening = F.trim(F.substring(F.trim(F.substring_index("text", "\n", 1)), 1, longest))
    labelled = stored(
        docs.select("doc_id", opening.alias("opening"))
        .join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
        .groupBy("opening")
        .agg((F.avg("quality") >= 0.5).cast("int").alias("good"))
        .where("opening <> ''")
    )
    return titled.join(within_reach(labelled), "opening").select("host", "good")
