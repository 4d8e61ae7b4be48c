"""Test boundary conditions of the analytics queries against hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from policyloom import queries
from policyloom.audits.report import report_completeness
from tests.support import to_multiset, table, write_sources

BOOK_DECIMAL_TYPE = "decimal(38,2)"


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a query on the given sources and checks its column types and rows."""

    def assert_query_result(query, expected_types, expected_rows, **sources):
        result_df = query(spark, write_sources(tmp_path, sources))
        assert (
            " ".join(data_type for _, data_type in result_df.dtypes) == expected_types
        )
        assert to_multiset(result_df) == to_multiset(expected_rows)

    return assert_query_result


def make_issued_policies(*policies):
    return table("chdrnum hoissdte", *policies, chdrcoy=2)


def test_premiums_are_due_from_paid_to_month_until_month_before_cessation(expect):
    headers = [
        ("1", "IF", "04", "20210815"),
        ("1", "IF", "12", "20210101"),
        ("2", "IF", "01", "20220930"),
    ]
    covers = [
        ("1", 10, "20220531"),
        ("1", 1, "99999999"),
        ("1", None, None),
        ("2", 7, "0"),
        ("3", 9, None),
    ]
    premiums_due = [
        (date(2021, 11, 1), 11),
        (date(2022, 2, 1), 11),
        (date(2022, 5, 1), 1),
        (date(2022, 8, 1), 1),
    ]
    expect(
        queries.premium_due_schedule,
        f"string date bigint {BOOK_DECIMAL_TYPE}",
        [
            ("E", month, 1, amount)
            for month, amount in [*premiums_due, (date(2022, 9, 1), 7)]
        ],
        policies=table(
            "chdrnum statcode billfreq ptdate",
            *headers,
            ("3", "LA", "12", "20211001"),
            cnttype="E",
        ),
        inforce=table("chdrnum instprem prem_cess_date", *covers),
    )


def test_paid_book_includes_issue_date_and_excludes_paid_to_date(expect):
    expect(
        queries.paid_book_by_month,
        f"string date bigint {BOOK_DECIMAL_TYPE}",
        [("E", date(2020, 1, 31), 1, 200), ("E", date(2020, 2, 29), 2, 200)],
        policies=table(
            "chdrnum ptdate",
            ("1", "20200331"),
            ("2", "20200301"),
            ("3", "99999999"),
            cnttype="E",
        ),
        proposal=make_issued_policies(
            ("1", "20200131"), ("2", "20200201"), ("3", "20200101")
        ),
        inforce=table("chdrnum sumins", ("1", 100), ("1", 100)),
    )


def test_persistency_counts_only_elapsed_calendar_months(expect):
    headers = [
        ("1", "12", "20210901"),
        ("2", "12", "20210831"),
        ("3", "00", "20300101"),
    ]
    expect(
        queries.persistency_cohorts,
        "date int bigint bigint double",
        [(date(2020, 8, 1), 13, 2, 1, 0.5)],
        policies=table("chdrnum billfreq ptdate", *headers, ("4", "12", "20300101")),
        proposal=make_issued_policies(
            ("1", "20200831"), ("2", "20200801"), ("3", "20200815"), ("4", "20200901")
        ),
    )


def test_sessions_span_midnight_and_split_on_gaps_over_thirty_minutes(expect):
    start = "2020-01-01T23:45"
    at_timeout = "2020-01-02T00:15"
    after_timeout = "2020-01-02T00:45:00.000001"
    leads = [
        ("1", start, "New"),
        ("1", start, "Invalid"),
        ("2", at_timeout, "New"),
        ("3", after_timeout, None),
        ("4", None, None),
    ]
    start, at_timeout, after_timeout = map(
        datetime.fromisoformat, (start, at_timeout, after_timeout)
    )
    expect(
        queries.lead_entry_sessions,
        "string timestamp_ntz timestamp_ntz bigint bigint",
        [("R", start, at_timeout, 2, 1), ("R", after_timeout, after_timeout, 1, 0)],
        leads=table("row_id created status_cd", *leads, x_lg_id="R"),
    )


def test_campaign_funnel_counts_distinct_leads_and_policies(expect):
    leads = [
        ("1", None),
        ("2", "unknown"),
        ("3", "open"),
        ("4", "won"),
        ("4", "won"),
        ("5", "won"),
    ]
    expect(
        queries.campaign_funnel,
        "string string bigint bigint bigint bigint bigint",
        [("C", "A", 5, 4, 3, 2, 1), (None, None, 1, 0, 0, 0, 0)],
        leads=table("row_id offer_num", *leads, src_id="C") + table("row_id", ("6",)),
        campaign=table("src_num", ("B",), ("A",), (None,), row_id="C"),
        applications=table(
            "pos_application_rk pos_application_no policy_no",
            (1, "open", "1"),
            (2, "won", "2"),
        )
        * 2,
        proposal=make_issued_policies(("1", "0"), ("2", "20200101")),
    )


def test_new_business_counts_duplicated_policy_once_in_earliest_month(expect):
    month = "2019-12"
    expect(
        queries.new_business_rollup,
        f"int string string string bigint {BOOK_DECIMAL_TYPE} {BOOK_DECIMAL_TYPE}",
        [
            (0, None, None, None, 2, 5, 50),
            (1, month, None, None, 2, 5, 50),
            *((level, month, "Agency", None, 1, 5, 50) for level in (2, 3)),
            *((level, month, None, None, 1, 0, 0) for level in (2, 3)),
        ],
        policies=table("chdrnum", ("1",), ("2",), ("3",), statcode="IF"),
        override=table(
            "chdrnum channel",
            ("1", "Bank"),
            ("1", "Agency"),
            ("2", None),
            ("3", "Bank"),
            sub_channel="S",
        ),
        proposal=make_issued_policies(
            ("1", "20200101"), ("1", "20191231"), ("2", "20191201"), ("3", "0")
        ),
        inforce=table("chdrnum instprem sumins", ("1", 5, 50)),
    )


def test_multi_branch_policy_counts_in_each_branch_but_once_in_rollup_totals(expect):
    rollup_keys = [
        (0, None, None),
        (1, "Z", None),
        (2, "Z", None),
        (3, "Z", "A"),
        (3, "Z", "B"),
    ]
    expect(
        queries.branch_production_rollup,
        f"int string string string bigint bigint {BOOK_DECIMAL_TYPE}",
        [(level, zone, None, branch, 1, 1, 50) for level, zone, branch in rollup_keys],
        policies=table("chdrnum repnum", ("1", "R"), ("2", "no branch"), cnttype="E"),
        proposal=make_issued_policies(("1", None), ("2", None)),
        partner_branches=table(
            "branch_code", ("A",), ("B",), lg_code="R", branch_zone="Z"
        ),
        inforce=table("chdrnum sumins", ("1", 50), ("2", 70)),
    )


def test_completeness_is_measured_per_month_with_unconverted_rows_grouped_separately(
    spark,
):
    report_df = spark.sql(
        "VALUES ('31/01/2021', 'Y'), ('01/01/2021', NULL), (NULL, 'N') AS report(conversion_dt, nri)"
    )
    completeness_df = report_completeness(report_df)
    assert [data_type for _, data_type in completeness_df.dtypes] == [
        "string",
        "string",
        "bigint",
        "bigint",
        "double",
    ]
    january_rows = [
        ("2021-01", "conversion_dt", 2, 0, 0),
        ("2021-01", "nri", 2, 1, 0.5),
    ]
    assert to_multiset(completeness_df) == to_multiset(
        [*january_rows, (None, "conversion_dt", 1, 1, 1), (None, "nri", 1, 0, 0)]
    )


def test_quantiles_preserve_eighteen_digit_decimal_precision(expect):
    amount = Decimal("1234567890123456.78")
    expect(
        queries.approx_cover_quantiles,
        "string int bigint decimal(28,2)",
        [("E", percentile, 1, amount) for percentile in (25, 50, 75, 90, 99)],
        policies=table("chdrnum cnttype", ("1", "E")),
        inforce=table("chdrnum sumins", ("1", amount)),
    )


def test_shared_credit_truncates_toward_zero_and_assigns_remainder_to_earliest_lead(
    expect,
):
    leads = [("10", "1", "A", "b"), ("2", None, "A", "a"), ("3", "1", None, "a")]
    leads += [("4", "2", None, "b"), ("5", "2", None, "a")]
    expected_credits = [
        ("1", "A", 2, "66.66"),
        ("1", "B", 1, "33.34"),
        ("2", "A", 1, "-0.01"),
        ("2", "B", 1, "-0.02"),
    ]
    expect(
        queries.shared_lead_credit,
        "string string bigint decimal(28,2)",
        [(*row, Decimal(credit)) for *row, credit in expected_credits],
        policies=table("chdrnum", ("1",), ("2",), cnttype="E"),
        proposal=make_issued_policies(("1", None), ("2", None)),
        applications=table(
            "pos_application_rk pos_application_no policy_no", (1, "A", "1")
        ),
        leads=table(
            "row_id x_proposal_num offer_num x_lg_id", *leads, status_cd="Open"
        ),
        lead_user=table("par_row_id login", ("a", "A"), ("b", "B")),
        inforce=table("chdrnum sumins", ("1", 100), ("2", "-0.03")),
    )


def test_replacements_match_policies_lapsed_within_previous_365_days(expect):
    lapsed_policies = [
        ("1", "20190101", "G"),
        ("2", "20190102", "G"),
        ("3", "20200102", "G"),
        ("4", "20200102", "H"),
    ]
    expect(
        queries.policy_replacements,
        "string string date bigint string int boolean",
        [
            ("5", "C", date(2020, 1, 2), 3, "3", 0, True),
            ("6", "C", date(2021, 1, 1), 2, "3", 365, False),
        ],
        policies=table(
            "chdrnum ptdate agntnum",
            *lapsed_policies,
            ("5", "20200102", "G"),
            statcode="LA",
            cownnum="C",
        )
        + table("chdrnum agntnum", ("6", "H"), ("7", "G"), cownnum="C"),
        proposal=make_issued_policies(
            *((n, "20180101") for n in "1234"),
            ("5", "20200102"),
            ("6", "20210101"),
            ("7", "20210102"),
        ),
    )
