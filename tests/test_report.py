"""Test the policy report using one hand-written policy per scenario."""

import pytest
from policyloom.audits.report import report_exclusions
from policyloom.plans.report import REPORT_COLUMNS, policy_report
from policyloom.plans.wide import wide_report
from policyloom.sources.schemas import SOURCES
from tests.support import to_multiset, table

DEFAULT_HEADER = {
    "statcode": "IF",
    "agntnum": "agent",
    "cnttype": "E",
    "billfreq": "12",
    "tranno": 1,
}

# Per-policy overrides of DEFAULT_HEADER. Each policy number describes the scenario it tests.
HEADER_OVERRIDES = {
    "1 both covers": {},
    "1 single": {"billfreq": "00"},
    "1 single on group header": {"billfreq": None},
    "1 other transaction": {"billfreq": None},
    "9 plans": {"ptdate": "20200101"},
    "9 health": {"cnttype": "HRI"},
    "9 no product": {"cnttype": None},
    "1 income given": {"cownnum": "given"},
    "1 income zero": {"cownnum": "zero"},
    "1 income negative": {"cownnum": "negative"},
    "1 income null": {"cownnum": "null"},
    "1 two proposers": {},
    "1 aggregator": {},
    "1 mapped": {},
    "1 mapped to null": {},
    "1 override": {},
    "1 attributed": {"repnum": "rep"},
    "7 pension": {"repnum": "rep"},
    "8 number": {},
    "1 hidden sub-channel": {"agntnum": "hidden"},
    "1 no sub-channel": {"agntnum": None},
    "1 quote": {"statcode": "QR"},
    "8 no status": {"statcode": ""},
    "1 not converted": {},
}
POLICIES_WITH_COVERS = ("1 both covers", "1 single", "1 single on group header")
POLICIES_WITH_INCOME = ("1 income given", "1 income zero", "1 income null")


@pytest.fixture(scope="module")
def sources(sources_of):
    cover_columns = "chdrnum rider risk_cess_term sumins instprem singp"
    application_numbers = (
        "two proposers",
        "aggregator",
        "mapped",
        "mapped to null",
        "not converted",
    )
    receipts = [(number, "one") for number in POLICIES_WITH_INCOME] + [
        (f"1 {number}", number) for number in application_numbers
    ]
    group_headers = [
        ("1 single on group header", 1, "00"),
        ("1 other transaction", 2, "04"),
    ]
    plans = [
        ("9 plans", 9, 500),
        ("9 plans", 10, 300),
        ("9 health", 1, 1),
        ("9 no product", 1, 1),
    ]
    members = [("00", "20210131"), ("00", "20210131"), ("01", "20220101")]
    channel_mappings = [
        ("aggregator", "Aggregators"),
        ("mapped", "QROPS"),
        ("mapped to null", None),
    ]
    return sources_of(
        policies=[
            {"chdrnum": number, **DEFAULT_HEADER, **overrides}
            for number, overrides in HEADER_OVERRIDES.items()
        ],
        hierarchy=table(
            "agntnum channel sub_channel",
            ("agent", "H", "S"),
            ("hidden", "H", "XYZ Upsell"),
        ),
        inforce=table(
            cover_columns,
            *((number, "00", 10, 100, 10, 700) for number in POLICIES_WITH_COVERS),
        )
        + table(cover_columns, ("1 both covers", "01", 5, None, 5, None)),
        pending=table(cover_columns, ("1 both covers", "00", 20, 200, 99, 99)),
        group_header=table("chdrnum tranno billfreq", *group_headers),
        group_plan=table("chdrnum planno fixsi", *plans),
        group_member=table("dpntno ptdate", *members, chdrnum="9 plans"),
        group_txn=table(
            "tranno transaction_date",
            (1, "990315"),
            (2, "200101"),
            chdrnum="9 plans",
            batctrcde="T903",
        ),
        income=table(
            "clntnum zyearinc01",
            ("given", 50),
            ("zero", 0),
            ("negative", -1),
            ("null", None),
        ),
        receipt=table("chdrnum ttmprcno", *receipts),
        applications=table(
            "pos_application_rk pos_application_no application_status_rk",
            (1, "one", None),
            (2, "two proposers", None),
            (3, "not converted", 7),
        ),
        party_role=table(
            "pos_application_rk party_rk",
            (1, 1),
            (2, 1),
            (2, 2),
            (2, None),
            party_role_rk=27578,
        ),
        party=table("party_rk yearly_income", (1, 11), (2, 22)),
        party_detail=table("party_rk annual_income", (1, 70)),
        app_channel=table("app_no channel", *channel_mappings),
        override=table(
            "chdrnum channel", ("1 override", "P"), ("1 mapped to null", "P")
        ),
        proposal=table(
            "chdrnum",
            ("1 attributed",),
            ("7 pension",),
            chdrcoy=2,
            hoissdte="20210305",
            hissdte="0",
        ),
        partner_branches=table("lg_code branch_status", ("rep", "Active")),
    )


@pytest.fixture(scope="module")
def report(sources):
    return policy_report(sources).collect()


@pytest.mark.parametrize(
    ("number", "columns", "expected"),
    [
        ("1 both covers", "policy_term sum_assured premium_amt", [(20, 100, 15)]),
        ("1 single", "frequency premium_amt", [("00", 700)]),
        ("1 single on group header", "frequency premium_amt", [("00", 10)]),
        ("1 other transaction", "frequency conversion_dt", [(None, None)]),
        (
            "9 plans",
            "sum_assured paid_to_dt conversion_dt",
            [(300, "31/01/2021", "15/03/2099")],
        ),
        ("9 health", "sum_assured", [(None,)]),
        ("9 no product", "sum_assured", [(None,)]),
        ("1 income given", "income01 income02", [(50, 11)]),
        ("1 income zero", "income01", [(70,)]),
        ("1 income negative", "income01 income02", [(0, 0)]),
        ("1 income null", "income01", [(None,)]),
        ("1 two proposers", "income02", [(11,), (22,), (0,)]),
        ("1 aggregator", "channel sub_channel", [("Strategic Alliances", "Others")]),
        ("1 mapped", "channel sub_channel", [("TEMP_SCHEMA_1", "QROPS")]),
        ("1 mapped to null", "channel sub_channel", [("TEMP_SCHEMA_1", "Others")]),
        ("1 override", "channel sub_channel", [("P", "S")]),
        (
            "1 attributed",
            "status conversion_dt policy_issue_dt",
            [("Active", "05/03/2021", None)],
        ),
        ("7 pension", "status", [(None,)]),
    ],
)
def test_report_values(report, number, columns, expected):
    assert to_multiset(
        [row[c] for c in columns.split()] for row in report if row.policy_no == number
    ) == to_multiset(expected)


def test_every_policy_is_reported_or_has_exclusion_reason(sources, report):
    exclusions = report_exclusions(sources).collect()
    assert sorted(exclusions) == [
        ("1 hidden sub-channel", "sub_channel"),
        ("1 no sub-channel", "sub_channel"),
        ("1 not converted", "not_converted"),
        ("1 quote", "status"),
        ("8 no status", "number"),
        ("8 no status", "status"),
        ("8 number", "number"),
    ]
    assert {row.policy_no for row in report} == set(HEADER_OVERRIDES) - {
        row.policy_no for row in exclusions
    }


def test_duplicate_source_rows_do_not_cause_join_fanout(sources_of):
    codes = {
        "chdrcoy": 2,
        "agntcoy": "2",
        "subty": "0050",
        "rider": "00",
        "party_role_rk": 27578,
    }
    datetime_columns = "begda endda datime created proposal_dt proposal_received_dt record_created_dt record_updated_dt"
    values = codes | dict.fromkeys(datetime_columns.split(), "2020-01-01")
    values |= {"agntnum": "00000001", "fls_agency_cd": None, "hoissdte": "20200101"}
    duplicated_rows = {
        name: [{c: values.get(c, 1) for c in source.columns}] * 500
        for name, source in SOURCES.items()
    }
    (row,) = policy_report(sources_of(**duplicated_rows)).collect()
    assert tuple(row.asDict()) == REPORT_COLUMNS
    assert (row.sum_assured, row.status) == (500, "1")


def test_wide_report_keeps_optional_columns_aligned_with_source_rows(sources_of):
    sources = sources_of(
        policies=table("chdrnum repnum cownnum", ("1", "R", "C"), **DEFAULT_HEADER),
        proposal=table("chdrnum chdrcoy", ("1", 2)),
        hierarchy=table("agntnum sub_channel", ("agent", "S")),
        payee=table("agntnum payclt", ("agent", "P")),
        applications=table(
            "pos_application_rk pos_application_no policy_no proposal_dt",
            (7, "A", "1", "2020-01-02"),
        ),
        quote=table("pos_application_rk status_rk lead_id", (7, 28286, "L")),
        inforce=table(
            "risk_cess_term risk_cess_date",
            (10, "20300101"),
            (20, "20400101"),
            chdrnum="1",
            rider="00",
        ),
        partner_branches=table(
            "branch_status branch_name",
            ("Active", "North"),
            ("Closed", "South"),
            lg_code="R",
        ),
        client=table("cltsex cltpcode", ("F", "100"), ("M", "200"), clntnum="C"),
    )
    rows = wide_report(sources).collect()
    assert len(rows) == 8
    assert {(row.risk_cess_date, row.policy_term) for row in rows} == {
        ("01/01/2030", 10),
        ("01/01/2040", 20),
    }
    assert {(row.branch_name, row.status) for row in rows} == {
        ("North", "Active"),
        ("South", "Closed"),
    }
    assert {(row.cltpcode, row.cltsex) for row in rows} == {("100", "F"), ("200", "M")}
    assert {(r.application_no, r.login_dt, r.lead_id, r.payclt) for r in rows} == {
        ("A", "02/01/2020", "L", "P")
    }
