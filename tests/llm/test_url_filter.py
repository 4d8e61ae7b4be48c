"""Test URL rules against fixed cases and score propagation against the exact linear solution. All pages are synthetic."""

from random import Random

import numpy as np
import pytest

from policyloom.llm.queries import URL_RULES
from policyloom.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls, host_scores
from tests.llm.corpora import with_conflicting_columns
from tests.support import to_multiset

URL_CASES = {
    "https://A.Example.NET/en/X?q=/de/": (
        "a.example.net",
        "/en/X",
        "example.net/en/",
        ALLOW,
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
    "http://planet/#top": ("planet", "/", None, ALLOW),
    "ftp://org/fr/": ("org", "/fr/", "org/fr/", ALLOW),
    "http://bare.net?to=http://x/": ("bare.net", "", None, ALLOW),
    "http://port.net:80/": ("port.net:80", "/", None, ALLOW),
    "://É.org/fr": ("É.org", "/fr", None, ALLOW),
    "example.com/de/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")
    )


def test_longest_matching_rule_applies_to_each_row(spark):
    rows = [(None, url, None) for url in URL_CASES] * 2
    actual = to_multiset(
        filter_urls(make_pages_df(spark, rows), URL_RULES),
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert actual == to_multiset([*URL_CASES.values()] * 2)


def test_host_linking_to_blocked_hosts_is_blocked_unless_linked_from_trusted_hosts(
    spark,
):
    def make_links(*hosts):
        return "".join(
            f"<p><A class=x HREF='https://{host.upper()}/page'>link</A>"
            for host in hosts
        )

    html_by_host = {
        "bad": make_links("victim"),
        "worse": "",
        "good": make_links("critic"),
        "critic": make_links("worse"),
        "farm": "<a " * 100_000 + make_links("bad", "farm") * 3,
        "feeder": make_links("farm"),
        "victim": '<a href="/bad">',
        "commenter": f"<!-- {make_links('bad')} -->",
    }
    verdicts = [(ALLOW, "bad"), (BLOCK, "bad"), (BLOCK, "worse"), (ALLOW, "good")]
    rules = [UrlRule(verdict, host, "/") for verdict, host in verdicts]
    results = filter_urls(
        make_pages_df(
            spark, [(1, f"http://{host}/", body) for host, body in html_by_host.items()]
        ),
        rules,
    ).collect()
    assert {row.host for row in results if row.verdict == BLOCK} == {
        "bad",
        "worse",
        "farm",
        "feeder",
    }
    assert [row.distrust for row in results if row.host == "feeder"] == pytest.approx(
        [0.85**2]
    )


def test_host_scores_match_exact_pagerank_on_cyclic_graph(spark, workspace):
    rng, num_hosts = Random(2), 12
    edges = {
        (a, b)
        for a, b in (
            (rng.randrange(num_hosts), rng.randrange(num_hosts)) for _ in range(35)
        )
        if a != b
    }
    seeds_df = spark.createDataFrame(
        [("0", 1.0, 0.0), ("1", 0.5, 0.25)],
        "host string, trust double, distrust double",
    )
    edges_df = spark.createDataFrame(
        [(str(a), str(b)) for a, b in edges], "source string, target string"
    )
    actual = np.zeros((num_hosts, 2))
    for host, *scores in host_scores(
        edges_df, seeds_df, 0.4, 1e-4, workspace
    ).collect():
        actual[int(host)] = scores

    adjacency = np.array(
        [[(a, b) in edges for b in range(num_hosts)] for a in range(num_hosts)], float
    )
    for column, (matrix, seed_scores) in enumerate(
        [(adjacency, [1, 0.5]), (adjacency.T, [0, 0.25])]
    ):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - 0.4 * transition_matrix.T,
            np.pad(seed_scores, (0, num_hosts - 2)),
        )
        assert actual[:, column] == pytest.approx(expected, abs=3e-4)


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(make_pages_df(spark, []), []).collect() == []
