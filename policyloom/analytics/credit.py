"""Multi-touch credit allocation across all referrers of a policy. Attribution, by contrast, uses only first leads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyloom.analytics.facts import with_sum_assured
from policyloom.functions.columns import POLICY_AMOUNT_TYPE
from policyloom.operators.joins import semi_join, skew_join, lookup, union_all
from policyloom.plans.attribution import get_attributed_policies, policy_application
from policyloom.plans.leads import filter_eligible_leads, get_candidate_leads
from policyloom.sources.catalog import Sources
from policyloom.sources.scratch import Workspace, materialise


def shared_lead_credit(sources: Sources) -> DataFrame:
    """Allocate each attributed policy's in-force sum assured to referrers in proportion to their eligible leads.

    A lead counts once, whether it references the policy, its application or both. Shares are truncated to whole
    cents, and the remainder goes to the referrer with the lowest lead id, so a policy's credits add up exactly.
    """
    attributed = get_attributed_policies(sources)
    offers = policy_application(sources, attributed).selectExpr(
        "chdrnum", "pos_application_no AS offer_num"
    )
    direct_leads = filter_eligible_leads(
        get_candidate_leads(sources, "x_proposal_num"), sources
    )
    offer_leads = filter_eligible_leads(
        get_candidate_leads(sources, "offer_num"), sources
    )
    matched_leads = [
        semi_join(
            direct_leads.selectExpr("x_proposal_num AS chdrnum", "lg_code", "row_id"),
            attributed.select("chdrnum"),
        ),
        lookup(
            offer_leads.select("offer_num", "lg_code", "row_id").distinct(),
            offers,
            "offer_num",
            "inner",
        ),
    ]
    lead_aggs = (
        F.count_distinct("row_id").alias("lead_count"),
        F.min("row_id").alias("first_lead"),
    )
    with Workspace(sources.spark) as workspace:
        referrers = workspace.stage(
            union_all(matched_leads).groupBy("chdrnum", "lg_code").agg(*lead_aggs)
        )
        return materialise(_allocate_credit(referrers, sources))


def _allocate_credit(referrers: DataFrame, sources: Sources) -> DataFrame:
    totals = referrers.groupBy("chdrnum").agg(
        F.sum("lead_count").alias("leads"),
        F.expr("min(struct(first_lead, lg_code)).lg_code AS earliest"),
    )
    policies = with_sum_assured(totals, sources).selectExpr(
        "*", "CAST(nvl(sumins, 0) * 100 AS decimal(28)) AS cents"
    )
    share = F.expr(
        "CAST((cents * lead_count - cents * lead_count % leads) / leads AS decimal(28))"
    )
    shares = skew_join(referrers, policies, "chdrnum").withColumn("share", share)
    remainders = shares.groupBy("chdrnum").agg(
        F.expr("CAST(max(cents) - sum(share) AS bigint) AS rest")
    )
    credit_expr = f"CAST((share + if(lg_code = earliest, rest, 0)) * 0.01 AS {POLICY_AMOUNT_TYPE}) AS credit"
    return skew_join(shares, remainders, "chdrnum").selectExpr(
        "chdrnum", "lg_code", "lead_count", credit_expr
    )
