"""All URLs and pages in this module are synthetic test data."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from factorloom.llm.page_outcomes import JunkPageDetector
from factorloom.llm.queries import URL_RULES, url_verdicts
from factorloom.llm.url_filter import UrlFilter, UrlRule
from tests.llm.corpus import to_multiset, get_plan, prose, with_conflicting_columns
from tests.tables import column, table

EXPECTED_BY_URL = {
    "http://A.Example.NET/en/x?q=/de/#f": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://example.net?u=http://b.org/fr/": ("example.net", "", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "https://www.example.com/de/\n1": (
        "www.example.com",
        "/de/\n1",
        "example.com/de/",
        "block",
    ),
    "https://example.com/de": ("example.com", "/de", None, "allow"),
    "://É.org/fr/"
    + "x" * 100_000: ("É.org", "/fr/" + "x" * 100_000, "org/fr/", "allow"),
    "http://planet/": ("planet", "/", None, "allow"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def pages(spark, rows):
    return with_conflicting_columns(
        table(spark, "page_id long, url string, bad boolean", *rows)
    )


def make_crawl_rows(counts: dict[str, tuple[int, int]]) -> list[tuple]:
    """Build page rows from each host's ``(bad, good)`` counts, plus one unlabelled page per host."""
    return [
        (0, f"http://{host}/fr/", bad)
        for host, (n, m) in counts.items()
        for bad in [True] * n + [False] * m + [None]
    ]


def test_longest_matching_rule_takes_precedence(spark):
    verdicts = UrlFilter(URL_RULES).judge(
        pages(spark, [(None, url, None) for url in EXPECTED_BY_URL] * 2), col("bad")
    )
    assert to_multiset(
        verdicts.select("host", "path", "rule", "verdict")
    ) == to_multiset(list(EXPECTED_BY_URL.values()) * 2)


def test_hosts_with_few_labels_shrink_toward_hierarchical_prior(spark, any_group_size):
    hosts = {f"h{n}.farm.co.uk": (28, 2) for n in range(6)} | {
        f"h{n}.site{n % 5}.co.uk": (1, 29) for n in range(15)
    }
    edge_cases = {
        "new.farm.co.uk:8080": (0, 0),
        "unlucky.site1.co.uk": (2, 0),
        "fresh.co.uk": (0, 0),
        "10.0.0.1": (60, 1),
        "bad.org": (60, 1),
    }
    verdicts = UrlFilter(URL_RULES).judge(
        pages(spark, make_crawl_rows(hosts | edge_cases)), col("bad")
    )
    blocked_hosts = {row.host for row in verdicts.where("verdict = 'block'").collect()}
    assert blocked_hosts == {host for host in hosts | edge_cases if "farm" in host} | {
        "10.0.0.1"
    }


def test_prior_strength_and_lower_bound_match_simulation(spark):
    rng = np.random.default_rng(0)
    rows = [
        (f"h{n}.example.com", bool(bad))
        for n, bad_rate in enumerate(rng.beta(3, 7, 400))
        for bad in rng.random(20) < bad_rate
    ]
    hosts = (
        UrlFilter()
        .reputation(table(spark, "host string, bad boolean", *rows))
        .collect()
    )
    assert hosts[0].total - 20 == pytest.approx(10, rel=0.25)
    for host in hosts[:20]:
        simulated_bound = np.quantile(
            rng.beta(host.alpha, host.total - host.alpha, 100_000), 0.05
        )
        assert host.bad_share_bound == pytest.approx(simulated_bound, abs=0.005)


def reference_posteriors(
    counts: dict[tuple, tuple[float, float]],
) -> dict[tuple, tuple[float, float]]:
    """Return the posterior ``(alpha, total)`` per ``(suffix, domain, host)`` or prefix from bad and total counts."""
    counts_by_parent = defaultdict(list)
    for path, page_counts in counts.items():
        counts_by_parent[path[:-1]].append(page_counts)
    excess_variance = scale = 0
    for n_bad, n_pages in (
        np.transpose(siblings)
        for siblings in counts_by_parent.values()
        if len(siblings) > 1
    ):
        pooled_rate = n_bad.sum() / n_pages.sum()
        n = n_pages.sum()
        variance = pooled_rate * (1 - pooled_rate) * n / (n - 1)
        excess_variance += n_pages @ (n_bad / n_pages - pooled_rate) ** 2 - variance * (
            len(n_pages) - 1
        )
        scale += variance * (n - n_pages @ n_pages / n - (len(n_pages) - 1))
    strength = (
        np.clip(scale / excess_variance - 1, 2, 1000) if excess_variance > 0 else 1000
    )

    effective_counts = {
        path: np.array(c) * (strength + 1) / (strength + c[1])
        for path, c in counts.items()
    }
    parent_counts = {
        p: sum(c for path, c in effective_counts.items() if path[:-1] == p)
        for p in counts_by_parent
    }
    parent_params = (
        {(): parent_counts[()] + (0.5, 1)}
        if () in parent_counts
        else reference_posteriors(parent_counts)
    )
    priors = {
        path: np.divide(*(parent_params[path[:-1]] - c))
        for path, c in effective_counts.items()
    }
    return {
        path: (strength * priors[path] + n_bad, strength + n_pages)
        for path, (n_bad, n_pages) in counts.items()
    }


def test_posteriors_match_three_level_reference_model(spark):
    rng, counts = np.random.default_rng(1), {}
    for suffix, suffix_alpha in (("com", 1), ("net", 4), ("co.uk", 9)):
        for domain, bad_rate in enumerate(rng.beta(suffix_alpha, 6, 8)):
            for host, n_pages in enumerate(rng.integers(1, 40, 5)):
                n_bad = rng.binomial(
                    n_pages, rng.beta(8 * bad_rate, 8 * (1 - bad_rate))
                )
                counts[suffix, f"d{domain}", f"h{host}"] = n_bad, n_pages
    rows = [
        (".".join(path[::-1]), bool(i < n_bad))
        for path, (n_bad, n) in counts.items()
        for i in range(n)
    ]
    hosts = UrlFilter().reputation(table(spark, "host string, bad boolean", *rows))
    expected = {
        ".".join(path[::-1]): alpha / total
        for path, (alpha, total) in reference_posteriors(counts).items()
    }
    assert dict(hosts.select("host", "bad_share").collect()) == pytest.approx(
        expected, abs=1e-6
    )


def test_rule_length_ties_prefer_block_then_name_order(spark):
    rules = [
        ("allow", "a.com", "/x"),
        ("block", "a.com", "/x"),
        ("allow", "b.com", "/"),
        ("block", "com", "/yy"),
    ]
    url_filter = UrlFilter(
        [UrlRule(*rule) for rule in [*rules, ("allow", "com", "/zz")]]
    )
    pages_df = pages(
        spark,
        [
            (n, f"http://{url}", None)
            for n, url in enumerate(["a.com/x", "b.com/yy", "b.com/zz"])
        ],
    )
    expected = [(0, "a.com/x", "block"), (1, "com/yy", "block"), (2, "b.com/", "allow")]
    assert to_multiset(
        url_filter.judge(pages_df, col("bad")).select("page_id", "rule", "verdict")
    ) == to_multiset(expected)


def test_rule_join_handles_100k_rules_with_skewed_host(spark, large_groups):
    rules = spark.range(100_000).selectExpr(
        "'block' AS verdict",
        "if(id < 50000, concat('Site', id, '.com'), 'videos.org') AS host",
        "if(id < 50000, NULL, concat('/watch/', id, '/')) AS path",
    )
    cases = {
        f"http://www.site{n}.com/a": f"site{n}.com" if n < 50_000 else None
        for n in range(0, 100_000, 7000)
    }
    for n in range(0, 100_000, 999):
        cases[f"http://videos.org/watch/{n}/1"] = (
            f"videos.org/watch/{n}/" if n >= 50_000 else None
        )
    verdicts = UrlFilter(rules).judge(
        pages(spark, [(n, url, None) for n, url in enumerate(cases)]), col("bad")
    )
    assert column(verdicts, "rule", "page_id") == list(cases.values())


def make_html_page(body: str) -> str:
    boilerplate = "<title>$$$ ### !!!</title><script>var a = {'</p>': [1, 2, 3]};</script><nav><a href=/>HOME</a></nav>"
    return (
        f"<html>{boilerplate * 20}<!-- {'@' * 500} --><body><p>{body}</p></body></html>"
    )


def test_pages_are_labelled_by_their_visible_text(spark):
    expected = {
        make_html_page(prose(1, 60)): False,
        make_html_page(prose(2, 30_000)): False,
        make_html_page("今天天气很好，我们一起去公园散步。" * 3): False,
        make_html_page(prose(1, 60).replace(" ", "&nbsp;")): False,
        make_html_page(prose(1, 60).replace(" ", " | ")): True,
        make_html_page(prose(1, 60).upper()): True,
        make_html_page("cheap deals now " * 50): True,
        make_html_page(" ".join(map(str, range(100)))): True,
        make_html_page(
            "".join(f"<A href='/{word}'>{word}</A> " for word in prose(1, 60).split())
        ): True,
        make_html_page("Too short."): None,
        "<script>" + "never closed " * 50_000: None,
        "": None,
        None: None,
    }
    pages_df = table(spark, "n int, html string", *enumerate(expected))
    assert column(
        pages_df.withColumn("bad", JunkPageDetector().outcome()), "bad", "n"
    ) == list(expected.values())


def test_query_blocks_hosts_by_page_content_not_hostname(spark, tmp_path):
    hosts = {"library.example.com": True, "casino-pills.example.com": False}
    hosts |= {f"h{n}.example.com": False for n in range(6)}
    rows = [
        (
            n,
            f"http://{host}/en/{n}",
            make_html_page(prose(n, 60).replace(" ", " $$ " if is_junk else " ")),
        )
        for host, is_junk in hosts.items()
        for n in range(20)
    ]
    pages_df = with_conflicting_columns(
        table(spark, "page_id long, url string, html string", *rows)
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    verdicts = url_verdicts(spark, str(tmp_path))
    expected = {
        (host, "block" if is_junk else "allow"): 20 for host, is_junk in hosts.items()
    }
    assert to_multiset(verdicts.select("host", "verdict")) == expected
    labels = spark.read.parquet(f"{tmp_path}/pages.parquet").select(
        JunkPageDetector().outcome()
    )
    assert not any(
        keyword in get_plan(df)
        for df in (verdicts, labels)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_empty_table(spark):
    assert UrlFilter().judge(pages(spark, []), col("bad")).collect() == []
