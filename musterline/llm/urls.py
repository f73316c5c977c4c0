"""URL filtering using static rules, with host reputation as the fallback.

Few hosts have enough labelled pages for a reliable estimate, so the bad-page rate uses hierarchical
beta priors: a host's prior comes from its registered domain, the domain's from its suffix, and the
suffix's from all pages. The prior strength at each level is estimated from the labels.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.llm.columns import null_to_empty
from musterline.llm.frames import join_lookup, unique_column_name
from musterline.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Second-level public suffixes under country-code TLDs, such as co.uk or com.au.
_COUNTRY_SUFFIX = r"(?:ac|co|com|edu|go|gov|mil|ne|net|or|org)\.[a-z]{2}"
# Bounds on the intraclass correlation of outcomes, equivalent to a prior strength of 1 to 99 pages.
_CORRELATION_RANGE = (0.01, 0.5)
# Upper bound on the effective number of labelled pages that a group contributes to its parent.
_MAX_GROUP_WEIGHT = 20
_MIN_BETA_SHAPE = 0.3
_LEVELS = ("web", "suffix", "domain", "host")


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and all its subdomains, matching on the `path` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, lowercasing ASCII letters."""
    host = F.regexp_extract(null_to_empty(url), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return F.regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    *,
    url: str = "url",
    max_bad_rate: float = 0.4,
    confidence: float = 0.95,
    suffixes: Sequence[str] = (),
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, and the host's `bad_rate` and `bad_rate_bound`.

    `outcomes` holds labelled pages as `url, bad`; a null `bad` means unlabelled. The longest
    matching rule applies, with ties broken by rule order. If no rule matches, a page is blocked
    when its host's bad-page rate exceeds `max_bad_rate` at the given `confidence`. A host without
    labels inherits the reputation of its parent levels. `suffixes` lists additional public
    suffixes, such as `github.io`.

    A null URL, or one without `://`, has an empty host and path, and such pages share a reputation.
    Neither pages nor outcomes are deduplicated. Existing columns with any of the six output names
    are overwritten, and all others pass through.
    """
    if not 0.5 <= confidence < 1:
        raise ValueError("confidence must be at least 0.5 and below 1")
    host, path = F.col("host"), F.col("path")
    parsed_pages = pages.withColumns(
        {"host": url_host(F.col(url)), "path": url_path(F.col(url))}
    )
    page_hosts = parsed_pages.select(
        host, F.lit(1).alias("rows"), F.lit(None).cast("boolean").alias("bad")
    )
    labelled_hosts = outcomes.select(url_host(F.col("url")), F.lit(0), "bad")

    reputation_column = unique_column_name(parsed_pages, "reputation")
    scored_pages = join_lookup(
        parsed_pages,
        _normalize_host(host),
        _compute_host_posteriors(page_hosts.union(labelled_hosts), suffixes),
        reputation_column,
    )
    alpha = F.col(reputation_column)["alpha"]
    beta = F.col(reputation_column)["beta"]
    lower_bound = _beta_lower_bound(alpha, beta, NormalDist().inv_cdf(confidence))

    rule_matches = [
        F.when(rule.fits(host, path), F.lit([rule.name, rule.verdict]))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    reputation_decision = F.array(
        F.lit(None), F.when(lower_bound > max_bad_rate, BLOCK).otherwise(ALLOW)
    )
    decision = F.coalesce(*rule_matches, reputation_decision)
    return scored_pages.withColumns(
        {
            "rule": decision[0],
            "verdict": decision[1],
            "bad_rate": alpha / (alpha + beta),
            "bad_rate_bound": lower_bound,
        }
    ).drop(reputation_column)


def _normalize_host(host: Column) -> Column:
    """Strip the userinfo, port and trailing dot so they cannot be used to evade host reputation."""
    return F.regexp_replace(host, r"(?s)^.*@|\.?(?::\d*)?\z", "")


def _compute_host_posteriors(
    observations: DataFrame, suffixes: Sequence[str]
) -> DataFrame:
    """Return each host as `key`, with its `rows` and the `alpha, beta` of its bad-page rate."""
    suffix_pattern = "|".join([*map(re.escape, suffixes), _COUNTRY_SUFFIX, "[^.]*"])
    host = F.col("host")
    is_ip_address = host.rlike(r"^\[|^[\d.]*\z")
    hosts = materialize(
        observations.groupBy(_normalize_host(host).alias("host"))
        .agg(
            F.sum("rows").alias("rows"),
            F.count("bad").alias("n"),
            F.count_if("bad").alias("n_bad"),
        )
        .withColumns(
            {
                "domain": F.when(is_ip_address, host).otherwise(
                    F.regexp_extract(
                        host, rf"(?<![^.])(?:[^.]*\.)?(?:{suffix_pattern})\z", 0
                    )
                ),
                "suffix": F.when(is_ip_address, "").otherwise(
                    F.regexp_extract(host, rf"(?<![^.])(?:{suffix_pattern})\z", 0)
                ),
                "web": F.lit(""),
            }
        )
    )

    levels = [hosts]
    for depth in range(len(_LEVELS) - 1, 0, -1):
        # Sum as decimals so the result does not depend on summation order.
        weighted_counts = [
            F.sum((_page_weight() * F.col(name)).cast("decimal(38, 12)"))
            .cast("double")
            .alias(name)
            for name in ("n", "n_bad")
        ]
        by_parent = levels[0].groupBy(*_LEVELS[:depth])
        levels.insert(0, by_parent.agg(F.sum("rows").alias("rows"), *weighted_counts))

    posteriors = _update_beta_prior(
        levels[0].withColumn("key", F.col("web")), F.lit(1.0), F.lit(1.0)
    )
    for (parent, level), groups in zip(pairwise(_LEVELS), levels[1:]):
        groups = join_lookup(
            groups.withColumn("key", F.col(level)), F.col(parent), posteriors, "parent"
        )
        posteriors = _shrink_to_parent(materialize(groups))
    return posteriors


def _page_weight() -> Column:
    """Return a labelled page's weight at the parent level, scaled so no single group dominates."""
    return _MAX_GROUP_WEIGHT / (F.col("n") + _MAX_GROUP_WEIGHT)


def _shrink_to_parent(groups: DataFrame) -> DataFrame:
    """Compute each group's posterior from its counts and a leave-one-out prior from `parent`."""
    n, n_bad = F.col("n"), F.col("n_bad")
    # Subtract the group's own pages from the parent to avoid double-counting labels.
    parent_strength = F.col("parent.alpha") + F.col("parent.beta") - _page_weight() * n
    mean = (F.col("parent.alpha") - _page_weight() * n_bad) / parent_strength
    mean = F.greatest(F.lit(0.0), F.least(F.lit(1.0), mean))
    uncertainty = 1 / (parent_strength + 1)

    # Method of moments: a beta-binomial count has variance n p (1 - p) (1 + (n - 1) rho).
    variance = mean * (1 - mean)
    excess_variance = (n_bad - n * mean) ** 2 / n - variance * (
        1 + (n - 1) * uncertainty
    )
    rho_estimate = F.try_divide(
        F.sum(_page_weight() * excess_variance),
        F.sum(_page_weight() * variance * (n - 1) * (1 - uncertainty)),
    )
    min_rho, max_rho = _CORRELATION_RANGE
    rho = min(
        max(groups.filter(n > 1).agg(rho_estimate).first()[0] or 0, min_rho), max_rho
    )

    # Round so that floating-point summation order does not affect the result.
    prior_strength = 1 / (uncertainty + (1 - uncertainty) * round(rho, 6)) - 1
    return _update_beta_prior(
        groups, prior_strength * mean, prior_strength * (1 - mean)
    )


def _update_beta_prior(groups: DataFrame, alpha: Column, beta: Column) -> DataFrame:
    return groups.select(
        "key",
        "rows",
        (alpha + F.col("n_bad")).alias("alpha"),
        (beta + (F.col("n") - F.col("n_bad"))).alias("beta"),
    )


def _beta_lower_bound(alpha: Column, beta: Column, z: float) -> Column:
    """Approximate the lower quantile of a beta distribution at a z-score of `-z`.

    The odds are a ratio of two gamma variables, whose cube roots are approximately normal (Wilson
    and Hilferty, 1931). The approximation fails for very small shape parameters, so `beta` is
    clamped to a minimum, which can only lower the bound.
    """

    def cube_root_moments(shape: Column) -> tuple[Column, Column]:
        shape = F.greatest(shape, F.lit(_MIN_BETA_SHAPE))
        return F.cbrt(shape) * (1 - 1 / (9 * shape)), z * z / (9 * F.cbrt(shape))

    (alpha_mean, alpha_scaled_var), (beta_mean, beta_scaled_var) = cube_root_moments(
        alpha
    ), cube_root_moments(beta)
    numerator = F.greatest(alpha_mean * alpha_mean - alpha_scaled_var, F.lit(0.0))
    odds = (
        numerator
        / (
            alpha_mean * beta_mean
            + F.sqrt(alpha_scaled_var * beta_mean**2 + beta_scaled_var * numerator)
        )
    ) ** 3
    return F.least(odds / (1 + odds), alpha / (alpha + beta))
