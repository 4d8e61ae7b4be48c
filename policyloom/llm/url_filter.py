"""Allowing or blocking URLs by rules, and by what the link graph says of hosts that no rule covers.

Trust flows along links from hosts with allowed pages (Gyöngyi and others, "Combating web spam with TrustRank",
2004). Distrust flows against them from hosts with blocked pages, since a host answers for what it links to
(Krishnan and Raj, "Web spam detection with anti-trust rank", 2006). Everything runs in built-in functions.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyloom.llm.corpus import staging
from policyloom.llm.expressions import ascii_lower
from policyloom.operators.joins import skew_join, union_all
from policyloom.sources.scratch import Workspace

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# The host of an anchor's absolute link. Comments are matched too, so that the links inside them are skipped.
_LINKED_HOST_PATTERN = r"""(?is)<!--.*?(?:-->|\z)|<a(?=\s)[^<>]*?\shref\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s<>]+)"""


class UrlRule(NamedTuple):
    """A verdict for the paths that start with `path`, on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    *,
    threshold: float = 0.4,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Judge every row of page_id, url and html. Returns page_id, host, path, rule, verdict, trust and distrust.

    The longest rule that fits a URL decides, and of two equally long ones the blocking one. Other URLs are
    blocked if their host's distrust exceeds its trust by `threshold` or more. A host is a seed of trust with the
    share of its pages that rules allow, and of distrust with the share that they block.

    A null URL, or one without "://", has an empty host and path, takes no part in the graph and is allowed. Null
    HTML has no links. A link counts once however many pages repeat it. Repeated rows are all returned, an
    empty table gives no rows, and other columns are ignored.
    """
    url = F.coalesce("url", F.lit(""))
    located = pages.select(
        "page_id",
        ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        F.array_distinct(
            F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN), 1)
        ).alias("linked"),
    )
    with staging(pages.sparkSession) as space:
        ruled = space.stage(located.withColumn("ruling", _match_rule(rules)))
        hosted = ruled.filter("host <> ''")
        links = hosted.select("host", F.explode("linked").alias("linked")).filter(
            "linked <> ''"
        )
        edges = links.select(
            F.col("host").alias("source"), ascii_lower(F.col("linked")).alias("target")
        )
        seeds = hosted.groupBy("host").agg(
            F.avg(F.col("ruling.verdict").eqNullSafe(ALLOW).cast("int")).alias("trust"),
            F.avg(F.col("ruling.verdict").eqNullSafe(BLOCK).cast("int")).alias(
                "distrust"
            ),
        )
        scores = host_scores(edges, seeds, damping, tolerance, space)
        by_graph = F.when(
            F.col("distrust") - F.col("trust") >= threshold, BLOCK
        ).otherwise(ALLOW)
        verdict = F.coalesce("ruling.verdict", by_graph).alias("verdict")
        scored = skew_join(ruled, scores, "host").fillna(0.0, ["trust", "distrust"])
        return space.result(
            scored.select(
                "page_id", "host", "path", "ruling.rule", verdict, "trust", "distrust"
            )
        )


def host_scores(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float,
    tolerance: float,
    space: Workspace,
) -> DataFrame:
    """Personalised PageRank of the seeds' `trust` along edges from source to target, and of `distrust` against them.

    Scores solve score = seed + damping * (what flows in), so they are in units of one seed whatever the size of
    the graph. Each pass moves on only what arrived in the last one, until no host receives `tolerance` or more.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must be in [0, 1) and tolerance above 0")
    both_ways = "stack(2, 'trust', source, target, 'distrust', target, source) AS (signal, host, receiver)"
    routes = edges.filter("source <> target").distinct().selectExpr(both_ways)
    degrees = routes.groupBy("signal", "host").agg(F.count("*").alias("degree"))
    routes = space.stage(skew_join(routes, degrees, ["signal", "host"], "inner"))
    seeded = seeds.selectExpr(
        "host", "stack(2, 'trust', trust, 'distrust', distrust) AS (signal, mass)"
    )
    waves = [space.stage(seeded.filter("mass > 0"))]
    while not waves[-1].filter(F.col("mass") >= tolerance).isEmpty():
        sent = skew_join(routes, waves[-1], ["signal", "host"], "inner")
        received = F.sum(damping * F.col("mass") / F.col("degree")).alias("mass")
        waves.append(
            space.stage(
                sent.groupBy(F.col("receiver").alias("host"), "signal").agg(received)
            )
        )
    totals = (
        F.expr(f"round(sum(if(signal = '{name}', mass, 0)), 9) AS {name}")
        for name in ("trust", "distrust")
    )
    return union_all(waves).groupBy("host").agg(*totals)


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    """The `rule` and `verdict` that apply to a row's host and path, or null."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    host, path = F.col("host"), F.col("path")
    rulings = (
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    )
    return F.coalesce(
        *rulings, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
