"""Graph analytics for transitive relationships among policies and among agents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyloom.operators.components import connected_components, build_star_edges
from policyloom.operators.cycles import strongly_connected_components
from policyloom.operators.joins import (
    semi_join,
    skew_join,
    lookup,
    union_all,
    filter_not_null,
)
from policyloom.plans.applications import get_policy_application_links
from policyloom.plans.headers import get_distinct_headers
from policyloom.sources.catalog import Sources
from policyloom.sources.scratch import Workspace, materialise


def policy_cases(sources: Sources) -> DataFrame:
    """Assign each policy to a sales case: a connected component of policies linked by shared application numbers.

    A case with multiple policies is a proposal that was rewritten or whose payment was transferred.
    """
    policies = filter_not_null(get_distinct_headers(sources), "chdrnum")
    with Workspace(sources.spark) as workspace:
        links = workspace.stage(
            semi_join(
                filter_not_null(
                    get_policy_application_links(sources), "application_no"
                ).distinct(),
                policies,
            )
        )
        cases = connected_components(
            build_star_edges(links, "application_no", "chdrnum"), workspace
        )
        return materialise(
            _compute_case_totals(policies, links, cases.toDF("chdrnum", "component"))
        )


def _compute_case_totals(
    policies: DataFrame, links: DataFrame, cases: DataFrame
) -> DataFrame:
    # Assign each application number to its lowest policy number so that it is counted once per case.
    application_policies = links.groupBy("application_no").agg(
        F.min("chdrnum").alias("chdrnum")
    )
    combined = filter_not_null(union_all([policies, application_policies]), "chdrnum")
    application_counts = combined.groupBy("chdrnum").agg(
        F.count("application_no").alias("own_numbers")
    )
    members = application_counts.join(cases, "chdrnum", "left")
    totals = members.groupBy("component").agg(
        F.min("chdrnum").alias("lowest"),
        F.count("*").alias("policies"),
        F.sum("own_numbers").alias("numbers"),
    )
    return skew_join(members, totals, "component").selectExpr(
        "chdrnum",
        "coalesce(lowest, chdrnum) AS case_id",
        "coalesce(policies, 1) AS policy_count",
        "coalesce(numbers, own_numbers) AS application_count",
    )


def selling_rings(sources: Sources) -> DataFrame:
    """Find rings of agents who sell policies to each other's commission payees, directly or transitively."""
    sales = sources["policies"].selectExpr("agntnum AS source", "cownnum AS payclt")
    payees = sources["payee"].selectExpr("agntnum AS target", "payclt")
    return strongly_connected_components(lookup(sales, payees, "payclt", "inner")).toDF(
        "agntnum", "ring_id", "ring_size"
    )
