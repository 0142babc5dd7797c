"""URL filter: path rules, and host reputations shrunk towards registered domain and suffix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.components import kept

#: Common suffixes of several labels under which names are registered; any other last label is a suffix.
SUFFIXES = (
    "ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "gov.au", "org.au", "com.br", "com.cn", "gov.cn", "org.cn", "co.id", "co.il", "co.in",
    "ac.jp", "co.jp", "go.jp", "co.kr", "com.mx", "co.nz", "com.pl", "com.sg", "com.tr", "com.tw", "com.ua", "co.za",
)
#: Rules go by (verdict, host, path).
Rule = tuple[str, str, str]


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; without `://`, or NULL, both are empty."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def matching_rule(rules: list[Rule], host: str = "host", path: str = "path") -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; NULL if none fits.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for judged, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col(host) == name) | F.col(host).endswith(f".{name}")) & F.col(path).startswith(start)
        text, verdict = F.when(fits, name + start).otherwise(text), F.when(fits, judged).otherwise(verdict)
    return text, verdict


def domain_and_suffix(suffixes: Sequence[str] = SUFFIXES, host: str = "host") -> tuple[Column, Column]:
    """Registered domain and suffix, without port and user; an address of numbers is its own domain and suffix."""
    name = F.regexp_replace(F.regexp_replace(host, r"^.*@", ""), r":\d*$", "")
    domain, suffix = F.substring_index(name, ".", -2), F.substring_index(name, ".", -1)
    by_size: dict[int, list[str]] = {}
    for known in suffixes:
        by_size.setdefault(known.count(".") + 1, []).append(known)
    for size, known in sorted(by_size.items()):
        end = F.substring_index(name, ".", -size)
        domain = F.when(end.isin(known), F.substring_index(name, ".", -size - 1)).otherwise(domain)
        suffix = F.when(end.isin(known), end).otherwise(suffix)
    number = name.rlike(r"^[\d.]+$|^\[")
    return F.when(number, name).otherwise(domain), F.when(number, name).otherwise(suffix)


def _strength(members: DataFrame, *group: str) -> float:
    """Strength (in pages) of the beta priors that the members' counts `good` of `seen` come from.

    Each group has a mean of its own. By moments: the more the shares of its members vary around that mean
    beyond chance, the weaker the prior.
    """
    sums = members.where("seen > 0").groupBy(*group).agg(
        (F.count("*") - 1).alias("others"), F.sum("seen").alias("n"), F.sum("good").alias("k"),
        F.sum(F.col("seen") * F.col("seen").cast("double")).alias("nn"), F.sum(F.col("good") * F.col("good") / F.col("seen")).alias("kk"),
    ).withColumn("mean", F.expr("(k + 1) / (n + 2)"))
    row = sums.agg(
        F.sum(F.expr("kk - k * k / n - others * mean * (1 - mean)")).alias("spread"),
        F.sum(F.expr("(n - nn / n - others) * mean * (1 - mean)")).alias("room"),
    ).first()
    share = row["spread"] / row["room"] if row["room"] and row["room"] > 1e-9 else 0.0
    return 1 / min(max(share, 1e-3), 0.5) - 1


def reputations(outcomes: DataFrame, z: float = 1.64, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """host, reputation, lowest and highest: posterior mean of a page being good, and its credible bounds.

    `outcomes` has a row for each page: host, and good (1, 0, or NULL if it is not labelled). Each host
    starts from its domain's posterior, the domain from its suffix's, and that from the share over all. How
    far hosts are drawn to their domain depends on how alike the hosts within domains are, and so on.
    Repeated rows count each; without any label all are 0.5. `suffixes` lists those of several labels.
    """
    counted = outcomes.groupBy("host").agg(F.count("good").alias("seen"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
    domain, suffix = domain_and_suffix(suffixes)
    hosts = kept(counted.select("host", domain.alias("domain"), suffix.alias("suffix"), "seen", "good"))
    sums = [F.sum("seen").alias("seen"), F.sum("good").alias("good")]
    domains = kept(hosts.groupBy("suffix", "domain").agg(*sums))
    ends = kept(domains.groupBy("suffix").agg(*sums))
    top, middle, low = _strength(ends), _strength(domains, "suffix"), _strength(hosts, "suffix", "domain")
    total = ends.agg(*sums).first()
    mean = ((total["good"] or 0) + 1) / ((total["seen"] or 0) + 2)
    shrunk = lambda prior, strength: (prior * strength + F.col("good")) / (F.col("seen") + strength)
    level = ends.select("suffix", shrunk(F.lit(mean), top).alias("of_suffix"))
    level = domains.join(level, "suffix").select("suffix", "domain", shrunk(F.col("of_suffix"), middle).alias("of_domain"))
    p, error = F.col("reputation"), F.sqrt(F.col("reputation") * (1 - F.col("reputation")) / (F.col("seen") + low + 1))
    return (
        hosts.join(level, ["suffix", "domain"])
        .withColumn("reputation", shrunk(F.col("of_domain"), low))
        .select("host", "seen", "reputation", F.greatest(F.lit(0.0), p - z * error).alias("lowest"), F.least(F.lit(1.0), p + z * error).alias("highest"))
    )


def judged(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], least: float = 0.5, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """page_id, host, path, rule, verdict and reputation of every page.

    Where no rule fits, a page is blocked if even the highest credible value of its host's reputation is
    under `least`; hosts without any labelled page go by their domain. Adaptive execution splits the
    pages of a hot host in the join. Repeated pages stay, other columns of `pages` don't matter, and no pages
    give no rows.
    """
    host, path = host_and_path()
    rule, verdict = matching_rule(rules)
    known = reputations(outcomes, suffixes=suffixes)
    own = F.when(F.col("highest") < least, "block").otherwise("allow")
    return (
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .join(known, "host", "left")
        .select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, own).alias("verdict"), "reputation", "highest")
    )
