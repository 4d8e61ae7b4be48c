"""Policy dates, product, billing, terms and amounts.

Each topic defines its lookup tables and column expressions, which the report and the single-topic views
share. Group policies take several of their values from the group sources.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyloom import rules
from policyloom.functions.columns import POLICY_AMOUNT_TYPE
from policyloom.functions.dates import format_display_date, parse_short_ymd, parse_ymd
from policyloom.operators.joins import (
    left_join_all,
    deduplicate_codes,
    explode_sets,
    lookup,
    collect_set_if,
    filter_not_null,
)
from policyloom.operators.ranking import get_latest_values
from policyloom.plans.covers import STATES, get_base_covers, cover_totals
from policyloom.plans.headers import (
    get_distinct_headers,
    is_group_policy,
    select_distinct_policy_rows,
)
from policyloom.sources.catalog import Sources

CESSATION_DATES = ("prem_cess_date", "risk_cess_date")
_COVER_TERMS = ("prem_cess_term", "risk_cess_term")


def aggregate_record_facts(sources: Sources, *kinds: str) -> DataFrame:
    """Return every combination of values per `chdrnum` from the given record kinds (all kinds by default).

    The kinds share one scan and one shuffle. Partial aggregation reduces a large group scheme to its distinct
    dates before the shuffle.
    """
    specs = {
        kind: spec
        for kind, spec in _record_fact_specs().items()
        if kind in kinds or not kinds
    }
    set_aggs = (
        collect_set_if((F.col("kind") == kind) & condition, *columns).alias(kind)
        for kind, (condition, *columns) in specs.items()
    )
    records = filter_not_null(sources.stacked("policy_records", *specs), "chdrnum")
    return explode_sets(records.groupBy("chdrnum").agg(*set_aggs), *specs)


def select_record_values(sources: Sources, kind: str) -> DataFrame:
    """Select `chdrnum` and the unaggregated values that `aggregate_record_facts` uses for one record kind."""
    condition, *columns = _record_fact_specs()[kind]
    return sources[kind].filter(condition).select("chdrnum", *columns)


def _record_fact_specs() -> dict[str, list[Column]]:
    """Map each record kind to its filter condition followed by its value columns."""
    is_issue = (F.col("tranno") == rules.GROUP_ISSUE_TRANSACTION_NO) & (
        F.col("batctrcde") == rules.GROUP_ISSUE_TRANSACTION_CODE
    )
    is_principal_member = is_group_policy() & (
        F.col("dpntno") == rules.PRINCIPAL_MEMBER
    )
    issue_dates = [
        parse_ymd("hoissdte").alias("first_issued_on"),
        parse_ymd("hissdte").alias("last_issued_on"),
    ]
    return {
        "proposal": [F.lit(True), *issue_dates],
        "group_txn": [
            is_issue,
            parse_short_ymd("transaction_date").alias("transacted_on"),
        ],
        "override": [
            F.lit(True),
            *(
                F.col(name).alias(f"override_{name}")
                for name in ("channel", "sub_channel")
            ),
        ],
        "group_term": [is_group_policy(), F.col("zppterm"), F.col("zpolterm")],
        "group_member": [
            is_principal_member,
            parse_ymd("ptdate").alias("member_paid_to"),
        ],
    }


def aggregate_cover_facts(sources: Sources, *extra_cols: str) -> DataFrame:
    """Aggregate cover totals per `chdrnum`, collecting each base cover's terms and `extra_cols` in the same pass."""
    values = {
        term: F.when(~is_group_policy(), F.col(term)) for term in _COVER_TERMS
    } | {c: F.col(c) for c in extra_cols}
    set_aggs = {
        state: collect_set_if(
            (F.col("kind") == state) & (F.col("rider") == rules.BASE_COVER),
            *(value.alias(f"{state}_{name}") for name, value in values.items()),
        )
        for state in STATES
    }
    totals = cover_totals(sources.stacked("covers"), **set_aggs).drop(
        "inforce_rows", "pending_rows"
    )
    return explode_sets(totals, *STATES)


def issue_columns() -> list[Column]:
    return [
        format_display_date(F.coalesce("first_issued_on", "transacted_on")).alias(
            "conversion_dt"
        ),
        format_display_date("last_issued_on").alias("policy_issue_dt"),
    ]


def paid_to_column() -> Column:
    paid_to = F.when(is_group_policy(), F.col("member_paid_to")).otherwise(
        parse_ymd("ptdate")
    )
    return format_display_date(paid_to).alias("paid_to_dt")


def policy_dates(sources: Sources) -> DataFrame:
    """Return each policy's conversion, issue and paid-to dates, formatted as DD/MM/YYYY."""
    facts = aggregate_record_facts(sources, "proposal", "group_txn", "group_member")
    df = left_join_all(get_distinct_headers(sources, "ptdate"), "chdrnum", facts)
    return select_distinct_policy_rows(df, *issue_columns(), paid_to_column())


def get_group_billing(sources: Sources) -> DataFrame:
    """Return the group header's billing frequency and payment channel, keyed by `chdrnum` and `tranno`."""
    billing = sources["group_header"].toDF(
        "chdrnum", "tranno", "group_billfreq", "group_billchnl"
    )
    return deduplicate_codes(billing, "chdrnum", "tranno")


def product_billing_columns() -> list[Column]:
    return [
        F.expr(sql_expr)
        for sql_expr in (
            "cnttype AS product_cd",
            "product_name",
            "statcode AS policy_status",
            "pips_classification AS pips",
            "par_npar_ul AS p_np_ul",
            "lob",
            "coalesce(billfreq, group_billfreq) AS frequency",
            "coalesce(billchnl, group_billchnl) AS payment_channel",
        )
    ]


def product_billing(sources: Sources) -> DataFrame:
    """Return each policy's product attributes and billing details."""
    policies = get_distinct_headers(
        sources, "tranno", "cnttype", "statcode", "billfreq", "billchnl"
    )
    df = left_join_all(policies, ["chdrnum", "tranno"], get_group_billing(sources))
    return select_distinct_policy_rows(
        lookup(df, sources["product"], "cnttype"), *product_billing_columns()
    )


def build_term_tables(sources: Sources) -> list[DataFrame]:
    """Build the term lookups for individual policies' base covers and for group policies, keyed by `chdrnum`."""
    covers = (
        cover.filter(~is_group_policy())
        for cover in get_base_covers(sources, *_COVER_TERMS)
    )
    return [*covers, sources["group_term"].filter(is_group_policy()).distinct()]


def term_columns() -> list[Column]:
    """Return the term columns. Pending covers take precedence over in-force covers, the reverse of amounts."""
    return [
        F.expr(
            "coalesce(zppterm, pending_prem_cess_term, inforce_prem_cess_term) AS premium_paying_term"
        ),
        F.expr(
            "coalesce(zpolterm, pending_risk_cess_term, inforce_risk_cess_term) AS policy_term"
        ),
    ]


def policy_terms(sources: Sources) -> DataFrame:
    """Return each policy's premium-paying term and policy term, in years."""
    return select_distinct_policy_rows(
        left_join_all(
            get_distinct_headers(sources), "chdrnum", *build_term_tables(sources)
        ),
        *term_columns(),
    )


def cessation_columns() -> list[Column]:
    """Return the cessation date columns, preferring the pending cover.

    The raw strings are coalesced before parsing, so a pending "no date" sentinel masks a valid in-force date.
    """
    raw_dates = {
        name: F.coalesce(f"pending_{name}", f"inforce_{name}")
        for name in CESSATION_DATES
    }
    return [
        format_display_date(parse_ymd(raw_date)).alias(name)
        for name, raw_date in raw_dates.items()
    ]


def cessation_dates(sources: Sources) -> DataFrame:
    """Return each policy's premium and risk cessation dates."""
    df = left_join_all(
        get_distinct_headers(sources),
        "chdrnum",
        *get_base_covers(sources, *CESSATION_DATES),
    )
    return select_distinct_policy_rows(df, *cessation_columns())


def get_highest_plan_sums(sources: Sources) -> DataFrame:
    """Return the sum assured of each group policy's highest-numbered plan, keyed by `chdrnum`."""
    return get_latest_values(
        sources["group_plan"].filter(is_group_policy()), "chdrnum", "planno", "fixsi"
    )


def build_amount_tables(sources: Sources) -> list[DataFrame]:
    return [cover_totals(sources.stacked("covers")), get_highest_plan_sums(sources)]


def amount_columns() -> list[Column]:
    """Return the premium and sum assured columns.

    The policy header's billing frequency determines the premium, even when the report shows the group header's.
    """
    is_single_premium = F.col("billfreq") == rules.SINGLE_PREMIUM
    premium = F.when(is_single_premium, F.col("singp_total")).otherwise(
        F.col("instprem_total")
    )
    plan_sum = F.when(
        ~F.col("cnttype").isin(*rules.PRODUCTS_WITHOUT_PLAN_SUM),
        F.col("fixsi").cast(POLICY_AMOUNT_TYPE),
    )
    sum_assured = F.when(is_group_policy(), plan_sum).otherwise(F.col("sumins_total"))
    return [premium.alias("premium_amt"), sum_assured.alias("sum_assured")]


def premium_sum_assured(sources: Sources) -> DataFrame:
    """Return each policy's premium and sum assured."""
    df = left_join_all(
        get_distinct_headers(sources, "billfreq", "cnttype"),
        "chdrnum",
        *build_amount_tables(sources),
    )
    return select_distinct_policy_rows(df, *amount_columns())
