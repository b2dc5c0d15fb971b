"""Filter web pages by explicit allow/block rules and host reputation.

A host's share of bad pages is estimated with hierarchical shrinkage: host toward registered domain, domain toward
public suffix, and suffix toward the whole crawl. Each level is a beta-binomial model whose prior strength is estimated
from the data. The prior dominates for hosts with few labelled pages, and the host's own labels for those with many.

Uses only native DataFrame operations. Page counts are pre-aggregated by host before any shuffle.
"""

import string
from collections.abc import Collection, Sequence
from dataclasses import astuple, dataclass
from statistics import NormalDist
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    sqrt,
    substring_index,
    translate,
    try_divide,
    when,
)

from factorloom.llm.frames import salted_join, save
from factorloom.operators.groups import GROUP_ROWS, join_group_stats
from factorloom.operators.ranking import first_per_key
from factorloom.scratch import create_small_df

# Common two-label public suffixes. For any other host, the suffix is the last label.
COMPOUND_SUFFIXES = (
    *(
        "ac.uk",
        "co.uk",
        "gov.uk",
        "org.uk",
        "com.au",
        "net.au",
        "org.au",
        "co.nz",
        "co.za",
        "co.in",
        "co.jp",
    ),
    *(
        "ne.jp",
        "or.jp",
        "co.kr",
        "com.cn",
        "com.tw",
        "com.hk",
        "com.sg",
        "com.br",
        "com.mx",
        "com.ar",
        "com.tr",
    ),
    *("github.io", "blogspot.com", "herokuapp.com"),
)

# Bounds on the prior strength, in equivalent labelled pages, and the fallback used when it can't be estimated.
_STRENGTH_RANGE = (2.0, 1000.0)
_DEFAULT_STRENGTH = 20.0


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, matching paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlFilter:
    """Assigns each page the verdict of its longest matching rule, with ties resolved in favor of ``block``.

    If no rule matches, a page is blocked when its host's share of bad pages exceeds ``max_bad_share`` with the given
    posterior ``confidence``. Rules are applied with joins, so ``rules`` may be a ``(verdict, host, path)`` DataFrame
    of any size. A rule without a host matches nothing, and a rule without a path matches all paths.
    """

    rules: Sequence[UrlRule] | DataFrame = ()
    max_bad_share: float = 0.5
    confidence: float = 0.95
    compound_suffixes: Collection[str] = COMPOUND_SUFFIXES

    def judge(self, pages: DataFrame, bad: Column) -> DataFrame:
        """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and host reputation for each row of ``pages``.

        ``bad`` is the page label, NULL if unknown. The host is parsed after the first ``://`` in ``url``, with ASCII
        letters lowercased. A URL that is NULL or lacks ``://`` gets an empty host and path, and all such pages share
        one reputation. Duplicate rows are counted separately. If no pages are labelled, only rules can block. An empty
        input returns no rows, and extra columns are ignored unless ``bad`` references them.
        """
        url_pattern = r"://([^/?#]*)([^?#]*)"
        url = coalesce("url", lit(""))
        host = _lower_case(regexp_extract(url, url_pattern, 1))
        path = regexp_extract(url, url_pattern, 2)
        row_id = monotonically_increasing_id().alias("serial")
        parsed = save(
            pages.select(
                "page_id",
                host.alias("host"),
                path.alias("path"),
                bad.alias("bad"),
                row_id,
            )
        )
        rules = self._rule_table(pages.sparkSession)
        hosts = save(
            self.reputation(parsed).select(
                "host", "bad_share", "bad_share_bound", _group_rows()
            )
        )
        enriched = _with_longest_matching_rule(
            join_group_stats(parsed, _with_rule_depths(hosts, rules), ["host"]), rules
        )
        verdict = f"coalesce(ruling, if(bad_share_bound > {self.max_bad_share}, 'block', 'allow')) AS verdict"
        return enriched.selectExpr(
            "page_id", "host", "path", "rule", verdict, "bad_share", "bad_share_bound"
        )

    def reputation(self, outcomes: DataFrame) -> DataFrame:
        """Compute each host's posterior mean ``bad_share`` and lower ``bad_share_bound`` from ``(host, bad)`` rows."""
        agg_exprs = (
            "count_if(bad) AS bad",
            "count(bad) AS labelled",
            "count(*) AS members",
        )
        hosts = save(
            outcomes.groupBy("host")
            .agg(*map(expr, agg_exprs))
            .withColumns(self._ancestors())
        )
        lower_bound = _beta_lower_bound(NormalDist().inv_cdf(self.confidence))
        return _with_posteriors(hosts, ["suffix", "domain"]).withColumns(
            {"bad_share": expr("alpha / total"), "bad_share_bound": lower_bound}
        )

    def _ancestors(self) -> dict[str, Column]:
        """Return columns for the public suffix and registered domain of ``host``. An IP address is its own domain."""
        hostname = regexp_replace("host", r"(?s)^.*@|\.?(:\d*)?\z", "")
        is_ip_address = hostname.rlike(r"^(\d+\.){3}\d+\z|^\[")
        has_compound_suffix = substring_index(hostname, ".", -2).isin(
            list(self.compound_suffixes)
        )

        def extract_last_labels(count: int) -> Column:
            simple, compound = (
                substring_index(hostname, ".", -n_labels)
                for n_labels in (count, count + 1)
            )
            return when(has_compound_suffix, compound).otherwise(simple)

        return {
            "suffix": when(is_ip_address, "").otherwise(extract_last_labels(1)),
            "domain": when(is_ip_address, hostname).otherwise(extract_last_labels(2)),
        }

    def _rule_table(self, spark: SparkSession) -> DataFrame:
        """Validate the rules and deduplicate them to one ``ruling`` per ``rule_host`` and ``rule_path``."""
        rules = self.rules
        if not isinstance(rules, DataFrame):
            rules = create_small_df(
                spark, map(astuple, rules), "verdict string, host string, path string"
            )
        error_expr = "raise_error(concat('Expected allow or block, but got ', nvl(verdict, 'NULL')))"
        verdict = expr(
            f"max(if(verdict IN ('allow', 'block'), verdict, {error_expr})) AS ruling"
        )
        keys = _lower_case(col("host")).alias("rule_host"), expr(
            "coalesce(path, '') AS rule_path"
        )
        return save(rules.filter("host IS NOT NULL").groupBy(*keys).agg(verdict))


def _lower_case(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _with_rule_depths(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``depths``: the label count of each rule host that matches the host or one of its parent domains."""
    max_depth = rules.selectExpr(r"max(size(split(rule_host, r'\.')))").first()[0] or 1
    depths = hosts.selectExpr(
        "host",
        rf"explode(sequence(1, least(size(split(host, r'\.')), {max_depth}))) AS depth",
    )
    matches = salted_join(
        _with_rule_host(depths), rules.select("rule_host").distinct(), ["rule_host"]
    )
    return hosts.join(
        matches.groupBy("host").agg(collect_list("depth").alias("depths")),
        "host",
        "left",
    )


def _with_rule_host(df: DataFrame) -> DataFrame:
    return df.withColumn("rule_host", expr("substring_index(host, '.', -depth)"))


def _with_longest_matching_rule(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching ``rule`` and its ``ruling``. Only pages with non-NULL ``depths`` are shuffled.

    Each path is truncated to every distinct rule path length for the host, and the prefix is used as a join key.
    This avoids comparing each page with every rule for that host.
    """
    prefix_lengths = rules.selectExpr(
        "rule_host", "length(rule_path) AS length"
    ).distinct()
    exploded = _with_rule_host(
        pages.withColumn("depth", explode("depths")).drop("depths")
    )
    candidates = salted_join(exploded, prefix_lengths, ["rule_host"]).withColumn(
        "rule_path", left("path", "length")
    )
    matches = salted_join(candidates, rules, ["rule_host", "rule_path"], "left")
    matches = matches.withColumn(
        "rule", expr("if(ruling IS NULL, NULL, concat(rule_host, rule_path))")
    )
    longest_matches = first_per_key(
        matches, ["serial"], [length("rule").desc(), desc("ruling"), "rule"]
    )
    return longest_matches.unionByName(
        pages.filter("depths IS NULL"), allowMissingColumns=True
    )


def _group_rows() -> Column:
    return col("members").alias(GROUP_ROWS)


def _with_posteriors(nodes: DataFrame, ancestor_cols: Sequence[str]) -> DataFrame:
    """Add each node's posterior Beta(``alpha``, ``total - alpha``), given its ``bad`` and ``labelled`` page counts.

    A node's contribution to its parent is capped at roughly the prior strength, regardless of its page count. Its own
    prior is a leave-one-out estimate from the parent, which avoids double-counting its pages.
    """
    strength = _estimate_prior_strength(nodes, ancestor_cols)
    weight = (strength + 1) / (strength + col("labelled"))
    weighted_bad = col("bad") * weight
    weighted_labelled = col("labelled") * weight
    agg_exprs = (
        F.sum(weighted_bad).alias("bad"),
        F.sum(weighted_labelled).alias("labelled"),
        F.count("*").alias("members"),
    )
    parents = nodes.groupBy(*ancestor_cols).agg(*agg_exprs)
    if ancestor_cols:
        parent_posteriors = _with_posteriors(save(parents), ancestor_cols[:-1])
        nodes = join_group_stats(
            nodes,
            parent_posteriors.select(*ancestor_cols, "alpha", "total", _group_rows()),
            ancestor_cols,
        )
    else:
        crawl_totals = parents.fillna(0).first()
        nodes = nodes.withColumns(
            {
                "alpha": lit(crawl_totals.bad + 0.5),
                "total": lit(crawl_totals.labelled + 1.0),
            }
        )
    prior_mean = (col("alpha") - weighted_bad) / (col("total") - weighted_labelled)
    return nodes.withColumns(
        {
            "alpha": strength * prior_mean + col("bad"),
            "total": strength + col("labelled"),
        }
    )


def _estimate_prior_strength(children: DataFrame, parent_cols: Sequence[str]) -> float:
    """Estimate the prior strength, in equivalent pages, from the overdispersion among each parent's children.

    Uses the method-of-moments estimate of the beta-binomial correlation ``1 / (strength + 1)``, pooled over parents.
    """
    agg_exprs = (
        "count(*) AS k",
        "sum(bad) AS bad",
        "sum(labelled) AS n",
        "sum(pow(labelled, 2)) AS n2",
        "sum(pow(bad, 2) / labelled) AS fit",
    )
    parent_stats = (
        children.filter("labelled > 0")
        .groupBy(*parent_cols)
        .agg(*map(expr, agg_exprs))
        .filter("k > 1 AND n > 1")
    )
    with_variance = parent_stats.selectExpr(
        "*", "bad / n * (1 - bad / n) * n / (n - 1) AS variance"
    )
    excess_variance, scale = with_variance.selectExpr(
        "sum(fit - pow(bad, 2) / n - variance * (k - 1))",
        "sum(variance * (n - n2 / n - (k - 1)))",
    ).first()
    if not scale or scale < 1e-9:
        return _DEFAULT_STRENGTH
    min_strength, max_strength = _STRENGTH_RANGE
    return (
        max_strength
        if excess_variance <= 0
        else round(min(max(scale / excess_variance - 1, min_strength), max_strength), 6)
    )


def _beta_lower_bound(z: float) -> Column:
    """Return the quantile of Beta(alpha, total - alpha) at a z-score of ``-z``, using Paulson's approximation."""
    alpha = col("alpha")
    beta = col("total") - col("alpha")
    # The approximation fails for tiny shapes. A tiny alpha gets a bound of 0, and clamping beta only lowers the bound.
    a = 1 / (9 * greatest(alpha, lit(1e-9)))
    b = 1 / (9 * greatest(beta, lit(0.5)))
    spread = sqrt(
        greatest((1 - a) ** 2 * b + (1 - b) ** 2 * a - a * b * z * z, lit(0.0))
    )
    cube_root = try_divide((1 - a) ** 2 - a * z * z, (1 - a) * (1 - b) + z * spread)
    odds = cube_root**3 * b / a
    return when((a < 1) & (cube_root > 0), odds / (1 + odds)).otherwise(0.0)
