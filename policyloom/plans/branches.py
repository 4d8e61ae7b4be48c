"""Look up the partner branch of each policy's representative. This is the report's only use of attribution."""

from pyspark.sql import DataFrame

from policyloom.operators.joins import left_join_all, deduplicate_codes, lookup
from policyloom.plans.attribution import policy_attribution, get_representatives
from policyloom.plans.headers import get_distinct_headers, select_distinct_policy_rows
from policyloom.sources.catalog import Sources


def get_branch_statuses(sources: Sources, attribution: DataFrame) -> DataFrame:
    """Return each `chdrnum` with the branch `status` of each representative, or null if no branch matches."""
    statuses = sources["partner_branches"].selectExpr(
        "lg_code AS repnum", "branch_status AS status"
    )
    return deduplicate_codes(
        lookup(attribution, statuses, "repnum").select("chdrnum", "status"), "chdrnum"
    )


def partner_branch_status(sources: Sources) -> DataFrame:
    """Return every policy with its partner branch status, or null if the policy is not attributed."""
    statuses = get_branch_statuses(sources, get_representatives(sources))
    return select_distinct_policy_rows(
        left_join_all(get_distinct_headers(sources), "chdrnum", statuses), "status"
    )


def policy_branch_details(sources: Sources) -> DataFrame:
    """Return every policy with its distributor's referrer code and all partner branch attributes except status."""
    branches = (
        sources["partner_branches"]
        .drop("branch_status")
        .withColumnRenamed("lg_code", "repnum")
    )
    policy_representatives = left_join_all(
        get_distinct_headers(sources),
        "chdrnum",
        policy_attribution(sources).select("chdrnum", "lg_cd", "repnum"),
    )
    return select_distinct_policy_rows(
        lookup(policy_representatives, branches, "repnum"),
        "lg_cd",
        *branches.drop("repnum").columns
    )
