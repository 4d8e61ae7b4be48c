"""Second chain: the application, lead and representative that each individual policy is credited to.

Every step takes the `scope` of policies to attribute, from `policy_scope` or `period_scope`. Leads compete
only within that scope. Scopes, `policy_application` and `policy_attribution` are counted rows.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyloom import rules
from policyloom.functions.dates import parse_ymd
from policyloom.operators.counted import (
    COUNT_COLUMN,
    to_counted_rows,
    collect_counted_set,
    join_counted,
    lookup_counted,
    explode_counted_sets,
)
from policyloom.operators.joins import left_join_all, semi_join, skew_join
from policyloom.plans import agency
from policyloom.plans.applications import resolve_application_numbers
from policyloom.plans.leads import (
    LEAD_COLUMNS,
    first_leads,
    get_candidate_leads,
    with_fulfilment,
)
from policyloom.sources.catalog import Sources

CREDIT_COLUMNS = ("lg_code", "branch_code", "x_channel_partner")
ATTRIBUTION_COLUMNS = (
    "chdrnum",
    "pos_application_no",
    *CREDIT_COLUMNS,
    "repnum",
    "lg_cd",
    "channel",
    "sub_channel",
)


def policy_scope(sources: Sources) -> DataFrame:
    """The policy number of each proposal that is attributed, once per header; null for every other proposal."""
    proposals = sources["proposal"].select(
        F.when(_is_attributed_proposal(), F.col("chdrnum")).alias("chdrnum")
    )
    headers = _attributed_headers(sources).selectExpr("*", "chdrnum AS found")
    return to_counted_rows(
        join_counted(to_counted_rows(proposals), headers, "chdrnum").selectExpr(
            "found AS chdrnum", COUNT_COLUMN
        )
    )


def get_attributed_policies(sources: Sources, *conditions: Column) -> DataFrame:
    """`policy_scope` without its null rows, for the proposals that meet `conditions`."""
    proposals = sources.matching(
        "proposal", _is_attributed_proposal(), *conditions
    ).select("chdrnum")
    return join_counted(
        to_counted_rows(proposals), _attributed_headers(sources), "chdrnum", "inner"
    )


def period_scope(sources: Sources, first_day: date, last_day: date) -> DataFrame:
    """The `attributed_policies` that were proposed from `first_day` to `last_day`."""
    return get_attributed_policies(
        sources, parse_ymd("hpropdte").between(first_day, last_day)
    )


def policy_application(sources: Sources, scope: DataFrame) -> DataFrame:
    """Each policy of the scope with its newest application number, else the newest one quoted on a receipt."""
    numbers = resolve_application_numbers(sources, skip_blank_receipts=True)
    return join_counted(
        scope,
        numbers.withColumnRenamed("application_no", "pos_application_no"),
        "chdrnum",
    )


def first_lead_by_application(sources: Sources, scope: DataFrame) -> DataFrame:
    """The first acceptable lead of each application in the scope, with its fulfiller, campaign and payee."""
    numbers = policy_application(sources, scope).select("pos_application_no")
    return with_fulfilment(
        semi_join(_get_application_leads(sources, LEAD_COLUMNS), numbers), sources
    )


def first_lead_by_policy(sources: Sources, scope: DataFrame) -> DataFrame:
    """The first acceptable leads among those that name a policy of the scope, with the same details."""
    return with_fulfilment(_get_policy_leads(sources, scope, LEAD_COLUMNS), sources)


def lead_attribution(sources: Sources, scope: DataFrame) -> DataFrame:
    """Each policy's referrer, branch and partner.

    They come from the lead that names the policy if it is no newer than the application's lead. In every
    other case they come from the application's lead, so a policy that has only its own lead gets nulls.
    """
    columns = ("created", *CREDIT_COLUMNS)
    lead = F.struct(*columns)
    by_application = _get_application_leads(sources, columns).select(
        "pos_application_no", lead.alias("application_lead")
    )
    by_policy = _keep_oldest_and_newest(
        _get_policy_leads(sources, scope, columns)
    ).select("chdrnum", lead.alias("policy_lead"))
    rows = skew_join(
        policy_application(sources, scope).drop(COUNT_COLUMN),
        by_application,
        "pos_application_no",
    )
    credited = F.expr(
        "if(policy_lead.created <= application_lead.created, policy_lead, application_lead)"
    )
    return (
        left_join_all(rows, "chdrnum", by_policy)
        .select(
            "chdrnum",
            "pos_application_no",
            *(credited[column].alias(column) for column in CREDIT_COLUMNS),
        )
        .distinct()
    )


def policy_attribution(
    sources: Sources,
    scope: DataFrame | None = None,
    agency_codes: DataFrame | None = None,
) -> DataFrame:
    """`ATTRIBUTION_COLUMNS` for each policy, and the `rule_no` of the rule that chose its representative.

    By default the whole book is attributed and the agency codes are worked out along the way.
    """
    scope = policy_scope(sources) if scope is None else scope
    agency_tables = (
        agency.build_agency_code_tables(sources)
        if agency_codes is None
        else [agency_codes]
    )
    rows = lead_attribution(sources, scope).withColumn(COUNT_COLUMN, F.lit(1))
    rows = join_counted(rows, _get_selling_agents(sources), "chdrnum")
    rows = lookup_counted(
        rows, _get_application_codes(sources, agency_tables), "pos_application_no"
    )
    decision = _representative_waterfall()
    decided = rows.withColumns(
        {"repnum": decision["repnum"], "rule_no": decision["rule_no"]}
    )
    return decided.select(*ATTRIBUTION_COLUMNS, "rule_no", COUNT_COLUMN)


def get_representatives(sources: Sources, *more: str) -> DataFrame:
    """The `chdrnum`, `repnum` and `more` of `policy_attribution`, without the joins that only count their copies."""
    resolved_codes, _ = agency.build_agency_code_tables(sources)
    return policy_attribution(
        sources, get_attributed_policies(sources), resolved_codes
    ).select("chdrnum", "repnum", *more)


def _representative_waterfall() -> Column:
    """The number and the answer of the first rule that applies. A rule's answer is final even if it is null."""
    through_agency = F.col("sub_channel").isin(*rules.AGENCY_SUB_CHANNELS) | F.col(
        "channel"
    ).startswith(rules.AGENCY_CHANNEL_PREFIX)
    waterfall = (
        (F.isnotnull("repnum"), F.col("repnum")),
        (F.col("maps_referrer"), F.coalesce("lg_cd", "lg_code")),
        (F.col("maps_branch"), F.col("branch_code")),
        (through_agency, F.col("fls_agency_cd")),
        (F.lit(True), F.col("lg_cd")),
    )
    return F.coalesce(
        *(
            F.when(
                applies,
                F.struct(F.lit(number).alias("rule_no"), answer.alias("repnum")),
            )
            for number, (applies, answer) in enumerate(waterfall, start=1)
        )
    )


def _is_attributed_proposal() -> Column:
    return (F.col("chdrcoy") == rules.LIFE_COMPANY) & ~F.substring(
        "chdrnum", 1, 1
    ).isin(*rules.UNATTRIBUTED_POLICY_PREFIXES)


def _attributed_headers(sources: Sources) -> DataFrame:
    return to_counted_rows(
        sources["policies"]
        .filter(F.col("cnttype") != rules.UNATTRIBUTED_PRODUCT)
        .select("chdrnum")
    )


def _get_application_leads(sources: Sources, columns: tuple[str, ...]) -> DataFrame:
    """Ranking comes before any join on the offer number, so a catch-all offer has shrunk to its winner by then."""
    winners = first_leads(
        get_candidate_leads(sources, "offer_num"), sources, ("offer_num", *columns)
    )
    return winners.withColumnRenamed("offer_num", "pos_application_no")


def _get_policy_leads(
    sources: Sources, scope: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    """These leads compete per offer, not per policy, so the scope must narrow them before they are ranked."""
    named = get_candidate_leads(sources, "x_proposal_num").withColumnRenamed(
        "x_proposal_num", "chdrnum"
    )
    return first_leads(
        semi_join(named, scope.select("chdrnum")), sources, ("chdrnum", *columns)
    )


def _keep_oldest_and_newest(leads: DataFrame) -> DataFrame:
    """Of leads that differ only in `created`, keep the oldest, and the newest or an undated one.

    Between them these two give every outcome of a comparison with another time, so a policy that a flood of
    leads names shrinks to its distinct referrers before it is joined.
    """
    extremes = F.expr(
        "array(min(created), if(count(created) = count(*), max(created), NULL))"
    )
    return (
        leads.groupBy(*leads.drop("created").columns)
        .agg(extremes.alias("created"))
        .withColumn("created", F.explode(F.array_distinct("created")))
    )


def _get_application_codes(
    sources: Sources, agency_tables: list[DataFrame]
) -> DataFrame:
    """Per application number: the distributor's referrer code and the resolved agency code."""
    rows = to_counted_rows(
        sources.keyed("applications").select(
            agency.APPLICATION_KEY, "pos_application_no"
        )
    )
    for table in (
        to_counted_rows(
            sources.keyed("distributor").select(agency.APPLICATION_KEY, "lg_cd")
        ),
        *agency_tables,
    ):
        rows = join_counted(rows, table, agency.APPLICATION_KEY)
    return rows.drop(agency.APPLICATION_KEY)


def _get_selling_agents(sources: Sources) -> DataFrame:
    """Per policy: its own representative, and its agent's mapping rule and channel."""
    values = {
        "mapping_rule": ("maps_referrer", "maps_branch"),
        "agent_channel": ("channel", "sub_channel"),
    }
    records = sources.stacked("seller_records", *values).select(
        "agntnum",
        "kind",
        *values["agent_channel"],
        (F.col("lg_to_be_mapped_to") == rules.MAPS_TO_REPRESENTATIVE).alias(
            "maps_referrer"
        ),
        (F.col("brnch_cd_to_be_mapped_to") == rules.MAPS_TO_REPRESENTATIVE).alias(
            "maps_branch"
        ),
    )
    sets = (
        collect_counted_set(F.col("kind") == kind, *columns).alias(kind)
        for kind, columns in values.items()
    )
    agents = to_counted_rows(records).groupBy("agntnum").agg(*sets)
    policies = to_counted_rows(
        sources["policies"].select("chdrnum", "repnum", "agntnum")
    )
    return explode_counted_sets(skew_join(policies, agents, "agntnum"), *values).drop(
        "agntnum"
    )
