"""URL filtering by manual rules and learned host reputation, using only DataFrame functions.

Bad-page rates follow a hierarchical beta-binomial model. A host's prior is centred on the rate of
the other hosts in its registered domain. That rate takes its prior from the other domains under the
same suffix, which in turn takes its prior from all remaining pages. Each level's prior strength is
estimated from the variance between its members. A host is blocked only if the lower bound of its
posterior exceeds the threshold, so a few bad pages are not enough to block it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelframe.llm.beta import beta_quantile
from pixelframe.llm.columns import url_host, url_path
from pixelframe.llm.joins import join_lookup
from pixelframe.llm.staging import Stage, persist_result, staging

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. Pass the full Public Suffix List if you need full coverage.
PUBLIC_SUFFIXES = tuple(
    "ac.uk blogspot.com co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx "
    "com.tr github.io gov.uk net.au org.au org.uk".split()
)

# Prior strength bounds, as page pseudo-counts. The minimum is also the fallback with no estimate.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 200.0
_LEVELS = ("everything", "suffix", "domain", "site")
_IP_ADDRESS = r"^(\d+(\.\d+){3}|\[.*\])$"


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on a lowercase host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {self.verdict}")

    def __str__(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    public_suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Allow or block each row of ``pages(page_id, url)``, given labelled ``outcomes(url, bad)``.

    Returns ``page_id``, ``host``, ``path``, the longest matching ``rule``, the ``verdict``, and
    the host's posterior ``bad_rate`` with its ``lower_bound``. Block rules win ties on length.
    If no rule matches, a page is blocked when ``lower_bound`` exceeds ``max_bad_rate``.

    A URL that is null or lacks ``://`` gets an empty host and path and is scored from the prior,
    like an unknown host. Duplicate rows and null ids are preserved, other columns are ignored,
    and empty input returns an empty result.
    """
    host = url_host("url").alias("host")
    path = url_path("url").alias("path")
    parsed = pages.select("page_id", host, path)
    reputation = compute_host_reputation(parsed, outcomes, confidence, public_suffixes)
    scores = reputation.select(
        _hash_key("host").alias("key"), "n_rows", "bad_rate", "lower_bound"
    )
    keyed = parsed.withColumn("key", _hash_key("host"))
    rule = _longest_matching_rule(rules, F.col("host"), F.col("path"))
    reputation_verdict = F.when(F.col("lower_bound") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    return join_lookup(keyed, scores, ["key"], salt_by=["page_id", "path"]).select(
        *parsed.columns,
        rule.text.alias("rule"),
        F.coalesce(rule.verdict, reputation_verdict).alias("verdict"),
        "bad_rate",
        "lower_bound",
    )


def compute_host_reputation(
    hosts: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    public_suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Compute and persist ``n_rows``, label counts and the posterior for each distinct ``host``.

    The rate exceeds ``lower_bound`` with posterior probability ``confidence``. Outcomes without a
    label or host are ignored, and duplicates are all counted. Hosts that differ only in user info,
    port or a trailing dot share their label counts. With no outcomes, every rate is 0.5.
    """
    requested = hosts.select("host", F.lit(1).alias("asked"))
    labelled = outcomes.select(
        url_host("url").alias("host"),
        F.col("bad").cast("boolean").cast("int").alias("bad"),
    ).filter(F.col("host") != "")
    counts = requested.unionByName(labelled, allowMissingColumns=True).groupBy("host")
    counts = counts.agg(
        F.count("asked").alias("n_asked"),
        F.count("bad").alias("n_labelled"),
        F.count_if(F.col("bad") == 1).alias("n_bad"),
    )
    with staging(hosts.sparkSession, "host-tallies") as stage:
        names = host_hierarchy(F.col("host"), public_suffixes)
        counts = stage(
            counts.withColumns({level: _hash_key(names[level]) for level in _LEVELS})
        )
        host_stats = stage(_with_level_totals(counts, stage))
        alpha, beta = _posterior(_estimate_prior_strengths(host_stats))
        reputation = host_stats.filter("n_asked > 0").select(
            "host",
            F.col("n_asked").alias("n_rows"),
            F.col("site_n").alias("n_labelled"),
            F.col("site_bad").alias("n_bad"),
            (alpha / (alpha + beta)).alias("bad_rate"),
            beta_quantile(alpha, beta, 1 - confidence).alias("lower_bound"),
        )
        return persist_result(reputation, "host-reputation")


def host_hierarchy(
    host: Column, public_suffixes: Sequence[str] = PUBLIC_SUFFIXES
) -> dict[str, Column]:
    """Return columns for a host's ``site``, registered ``domain`` and public ``suffix``.

    Each IP address is treated as its own domain, and all addresses share the empty suffix.
    """
    site = F.regexp_replace(host, r"^.*@|\.?(:\d*)?$", "")
    n_labels = F.lit(1)
    for n in sorted({suffix.count(".") + 1 for suffix in public_suffixes}):
        is_public_suffix = F.substring_index(site, ".", -n).isin(
            [suffix for suffix in public_suffixes if suffix.count(".") + 1 == n]
        )
        n_labels = F.when(is_public_suffix, n).otherwise(n_labels)

    def get_last_labels(count: Column) -> Column:
        return F.call_function("substring_index", site, F.lit("."), -count)

    return {
        "everything": F.lit(""),
        "suffix": F.when(site.rlike(_IP_ADDRESS), "").otherwise(
            get_last_labels(n_labels)
        ),
        "domain": F.when(site.rlike(_IP_ADDRESS), site).otherwise(
            get_last_labels(n_labels + 1)
        ),
        "site": site,
    }


def _hash_key(name: Column | str) -> Column:
    """Hash a name to a fixed-width join key, so the row count bounds the broadcast size."""
    return F.md5(name)


def _with_level_totals(host_counts: DataFrame, stage: Stage) -> DataFrame:
    """Add the labelled page, bad page and host counts of every hierarchy level to each host."""
    host_stats = host_counts
    for level in _LEVELS:
        totals = host_counts.groupBy(level).agg(
            F.sum("n_labelled").alias(f"{level}_n"),
            F.sum("n_bad").alias(f"{level}_bad"),
            F.count("*").alias(f"{level}_hosts"),
            F.count("*").alias("n_rows"),
        )
        host_stats = join_lookup(host_stats, stage(totals), [level], salt_by=["host"])
    return host_stats


def _estimate_prior_strengths(host_stats: DataFrame) -> dict[str, float]:
    """Estimate each level's beta-binomial prior strength by the method of moments.

    The estimate uses the dispersion of member rates around their parent's rate. A member with
    ``n`` of its parent's ``N`` pages adds about ``(1 - n / N) * (1 + (n - 1) * rho)`` to Pearson's
    statistic, and a prior of strength ``k`` has ``rho = 1 / (k + 1)``. Members are weighted by
    ``1 / n`` so that a single large member does not dominate the estimate.
    """
    correlations = []
    for parent, level in zip(_LEVELS, _LEVELS[1:]):
        n = F.col(f"{level}_n")
        parent_n = F.col(f"{parent}_n")
        bad = F.col(f"{level}_bad")
        parent_bad = F.col(f"{parent}_bad")
        is_informative = (
            (n > 1) & (n < parent_n) & (parent_bad > 0) & (parent_bad < parent_n)
        )
        rate = F.try_divide(parent_bad, parent_n)
        dof = 1 - F.try_divide(n, parent_n)
        pearson = F.try_divide((bad - n * rate) ** 2, n * rate * (1 - rate))
        # A member's totals repeat on each of its host rows, so scale them to count only once.
        weight = F.when(is_informative, F.try_divide(1 / F.col(f"{level}_hosts"), n))
        excess = F.sum(weight * (pearson - dof))
        scale = F.sum(weight * dof * (n - 1))
        correlations.append(F.try_divide(excess, scale).alias(level))
    strengths = {}
    for level, rho in host_stats.agg(*correlations).first().asDict().items():
        estimate = 0.0 if rho is None else 1 / rho - 1 if rho > 0 else _STRONGEST_PRIOR
        strengths[level] = min(max(estimate, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
    return strengths


def _posterior(strengths: dict[str, float]) -> tuple[Column, Column]:
    """Return the posterior's ``(alpha, beta)``, the pseudo-counts of bad and good pages.

    Each page is counted once, at the most specific level it shares with the host. Both parameters
    are computed directly, since taking a complement could round to zero when all pages are bad.
    """

    def compute_pseudo_count(page_count: Callable[[str], Column]) -> Column:
        prior, prior_n = F.lit(1.0), 2.0
        for level, child in zip(_LEVELS, _LEVELS[1:]):
            sibling_n = F.col(f"{level}_n") - F.col(f"{child}_n")
            rate = (prior + (page_count(level) - page_count(child))) / (
                prior_n + sibling_n
            )
            prior = rate * strengths[child]
            prior_n = strengths[child]
        return prior + page_count("site")

    return (
        compute_pseudo_count(lambda level: F.col(f"{level}_bad")),
        compute_pseudo_count(lambda level: F.col(f"{level}_n") - F.col(f"{level}_bad")),
    )


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    candidates = []
    for rule in sorted(rules, key=lambda r: (-len(str(r)), r.verdict != BLOCK, str(r))):
        match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        entry = F.struct(
            F.lit(str(rule)).alias("text"), F.lit(rule.verdict).alias("verdict")
        )
        candidates.append(F.when(match, entry))
    return F.coalesce(
        *candidates, F.lit(None).cast("struct<text: string, verdict: string>")
    )
