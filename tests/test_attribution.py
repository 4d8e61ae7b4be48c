"""Test the attribution pipeline on hand-written policies."""

from datetime import date

from policyloom.audits.conflicts import application_link_conflicts
from policyloom.audits.outcomes import lost_lead_credit
from policyloom.operators.counted import expand_counted_rows
from policyloom.plans import attribution
from tests.support import to_multiset, table

EARLY = "2020-01-01T00:00"
LATE = "2020-02-01T00:00"
USERS = table(
    "par_row_id login", ("app", "APP"), ("pol", "POL"), ("system", "EAIADMIN")
)


def make_in_scope_sources(*policy_numbers):
    rows = [(number,) for number in policy_numbers]
    return {
        "policies": table("chdrnum", *rows, cnttype="E"),
        "proposal": table("chdrnum", *rows, chdrcoy=2),
    }


def make_applications(*policy_numbers):
    """Build one application per policy, using the policy number prefixed with "A" as the application number."""
    return table(
        "pos_application_rk policy_no pos_application_no",
        *((n, n, f"A{n}") for n in policy_numbers),
    )


def get_attributed_lg_codes(sources, scope_df=None):
    scope_df = attribution.policy_scope(sources) if scope_df is None else scope_df
    return to_multiset(
        attribution.lead_attribution(sources, scope_df), "chdrnum", "lg_code"
    )


def test_out_of_scope_proposals_produce_null_rows(sources_of):
    headers = [
        ("11", "E"),
        ("11", "T"),
        ("71", "E"),
        ("12", "E"),
        ("13", "SPG"),
        ("14", ""),
    ]
    sources = sources_of(
        proposal=table(
            "chdrnum chdrcoy",
            ("11", 2),
            ("71", 2),
            ("12", 1),
            ("13", 2),
            ("14", 2),
            ("15", 2),
        ),
        policies=table("chdrnum cnttype", *headers),
    )
    assert to_multiset(
        expand_counted_rows(attribution.policy_scope(sources))
    ) == to_multiset([("11",)] * 2 + [(None,)] * 5)


def test_undated_application_ranks_latest_and_unnumbered_receipts_count_only_in_report(
    sources_of,
):
    sources = sources_of(
        **make_in_scope_sources("11", "12"),
        applications=table(
            "pos_application_rk pos_application_no record_created_dt",
            (1, "A", LATE),
            (2, "B", None),
            policy_no="11",
        ),
        receipt=table("ttmprcno datime", ("R", EARLY), (None, LATE), chdrnum="12"),
    )
    links_df = attribution.policy_application(
        sources, attribution.policy_scope(sources)
    )
    assert to_multiset(expand_counted_rows(links_df)) == to_multiset(
        [("11", "B"), ("12", "R")]
    )
    assert application_link_conflicts(sources).collect() == [("12", "R", 0)]


def test_policy_lead_is_used_only_when_application_lead_exists_and_is_not_older(
    sources_of,
):
    policy_numbers = ("11", "12", "13", "14", "15", "16")
    application_leads = [
        ("A11", LATE),
        ("A12", EARLY),
        ("A13", EARLY),
        ("A14", EARLY),
        ("A16", None),
    ]
    policy_leads = [
        (n, f"P{n}", LATE if n == "13" else EARLY)
        for n in ("11", "12", "13", "15", "16")
    ]
    sources = sources_of(
        **make_in_scope_sources(*policy_numbers),
        applications=make_applications(*policy_numbers),
        lead_user=USERS,
        leads=table(
            "offer_num created",
            *application_leads,
            x_lg_id="app",
            row_id="1",
            status_cd="Open",
        )
        + table(
            "x_proposal_num offer_num created",
            *policy_leads,
            x_lg_id="pol",
            row_id="2",
            status_cd="Open",
        ),
    )
    expected = [
        ("11", "POL"),
        ("12", "POL"),
        ("13", "APP"),
        ("14", "APP"),
        ("15", None),
        ("16", "APP"),
    ]
    assert get_attributed_lg_codes(sources) == to_multiset(expected)


def test_selects_first_eligible_lead_in_lexicographic_order(sources_of):
    leads = [
        ("1", "Invalid", "pol"),
        ("2", "System Positive Closure", "pol"),
        ("3", None, "pol"),
        ("4", "Open", "nobody"),
        ("5", "Open", "system"),
        ("60", "Open", "app"),
        ("7", "Open", "pol"),
    ]
    sources = sources_of(
        **make_in_scope_sources("11"),
        applications=make_applications("11"),
        lead_user=USERS,
        leads=table("row_id status_cd x_lg_id", *leads, offer_num="A11"),
    )
    assert get_attributed_lg_codes(sources) == to_multiset([("11", "APP")])


def test_leads_with_null_offer_number_are_ranked_as_one_group_within_scope(sources_of):
    sources = sources_of(
        policies=make_in_scope_sources("11", "12")["policies"],
        proposal=table(
            "chdrnum hpropdte", ("11", "20191130"), ("12", "20191231"), chdrcoy=2
        ),
        applications=make_applications("11", "12"),
        lead_user=USERS,
        leads=table(
            "offer_num",
            ("A11",),
            ("A12",),
            row_id="0",
            x_lg_id="app",
            created=LATE,
            status_cd="Open",
        )
        + table(
            "row_id x_proposal_num",
            ("1", "11"),
            ("2", "12"),
            x_lg_id="pol",
            created=EARLY,
            status_cd="Open",
        ),
    )
    december_scope_df = attribution.period_scope(
        sources, date(2019, 12, 1), date(2019, 12, 31)
    )
    assert get_attributed_lg_codes(sources) == to_multiset(
        [("11", "POL"), ("12", "APP")]
    )
    assert get_attributed_lg_codes(sources, december_scope_df) == to_multiset(
        [("12", "POL")]
    )


def test_first_matching_rule_sets_representative_even_when_null(sources_of):
    # Each policy's agent matches the rule under test and all lower-priority rules.
    policies = {
        "11": ("all", "OWN"),
        "12": ("all", None),
        "13": ("all", None),
        "14": ("branch", None),
        "15": ("branch", None),
        "16": ("broker", None),
        "17": ("bcss", None),
        "18": ("plain", None),
    }
    channels = [
        ("all", "Brokers", None),
        ("branch", "Brokers", None),
        ("broker", "Brokers East", None),
    ]
    channels += [("bcss", None, "BCSS"), ("plain", "brokers", None)]
    sources = sources_of(
        policies=table(
            "chdrnum agntnum repnum",
            *((number, *fields) for number, fields in policies.items()),
            cnttype="E",
        ),
        proposal=make_in_scope_sources(*policies)["proposal"],
        applications=make_applications(*policies),
        distributor=table(
            "pos_application_rk lg_cd",
            *((n, None if n == "13" else "DIST") for n in policies),
            fls_agency_cd="AGENCY",
        ),
        mapping_rule=table(
            "agntnum lg_to_be_mapped_to",
            ("all", "REPNUM"),
            ("branch", None),
            brnch_cd_to_be_mapped_to="REPNUM",
        ),
        agent_channel=table("agntnum channel sub_channel", *channels),
        lead_user=USERS,
        leads=table(
            "offer_num",
            ("A13",),
            ("A14",),
            row_id="1",
            x_lg_id="app",
            x_branch_code="BR",
            status_cd="Open",
        )
        + table(
            "x_proposal_num",
            *((number,) for number in policies),
            row_id="2",
            x_lg_id="pol",
            status_cd="Open",
        ),
    )
    attributed_rows = (
        attribution.policy_attribution(sources).orderBy("chdrnum").collect()
    )
    assert [row.rule_no for row in attributed_rows] == [1, 2, 2, 3, 3, 4, 4, 5]
    assert [row.repnum for row in attributed_rows] == [
        "OWN",
        "DIST",
        "APP",
        "BR",
        None,
        "AGENCY",
        "AGENCY",
        "DIST",
    ]
    assert lost_lead_credit(sources).collect() == [("15", "POL", 1, None)]
