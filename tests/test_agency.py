"""Test agency code resolution with one hand-written application per case, all received on 15 June 2020."""

import pytest

from policyloom.audits.outcomes import agency_code_disagreements, agency_code_gaps
from policyloom.operators.counted import expand_counted_rows
from policyloom.plans import agency
from tests.support import to_multiset, expect_job_failure, table

X, Y, UNKNOWN = "00000011", "00000012", "00000013"
YEAR_2020 = ("2020-01-01", "2020-12-31")
OPEN_FROM_2021 = ("2021-01-01", "9999-12-31")

# Each case holds the employee's assignments and the expected agency codes.
CASES = {
    "the one valid assignment wins": (
        [("11", *YEAR_2020), ("12", *OPEN_FROM_2021)],
        [X],
    ),
    "the last day counts whatever the time": (
        [("11", "2020-01-01", "2020-06-15")],
        [X],
    ),
    "with none valid the open one wins": (
        [("11", "2018-01-01", "2018-12-31"), ("12", *OPEN_FROM_2021)],
        [Y],
    ),
    "with several valid the open one wins": (
        [("11", *YEAR_2020), ("12", "2019-01-01", "2099-12-31")],
        [Y],
    ),
    "several valid and none open give nothing": (
        [("11", *YEAR_2020), ("12", *YEAR_2020)],
        [None],
    ),
    "a valid assignment delivered twice is several": ([("11", *YEAR_2020)] * 2, [None]),
    "the latest start wins": (
        [("11", "2018-01-01", "9999-12-31"), ("12", "2019-01-01", "9999-12-31")],
        [Y],
    ),
    "a missing start is the latest": (
        [("11", None, "9999-12-31"), ("12", *OPEN_FROM_2021)],
        [X],
    ),
    "ties all stay": (
        [("11", *OPEN_FROM_2021), ("12", *OPEN_FROM_2021), ("12", *OPEN_FROM_2021)],
        [X, Y, Y],
    ),
    "an unknown valid agent has no fallback": (
        [(UNKNOWN, *YEAR_2020), ("12", *OPEN_FROM_2021)],
        [None],
    ),
    "a junk agent number is unknown": ([("A11", *YEAR_2020)], [None]),
    "no assignment gives nothing": ([], [None]),
}
AGENTS = table("agntnum agntcoy", (X, "2"), (Y, "2"), (UNKNOWN, "1"), agtype="T")


def make_applications(keys):
    return table(
        "pos_application_rk",
        *((key,) for key in keys),
        proposal_received_dt="2020-06-15T14:00",
    )


@pytest.fixture(scope="module")
def cases(sources_of):
    keys = range(len(CASES))
    assignment_rows = [
        (key, *assignment)
        for key, (assignments, _) in enumerate(CASES.values())
        for assignment in assignments
    ]
    return sources_of(
        applications=make_applications(keys),
        distributor=table("pos_application_rk fls_cd", *((key, key) for key in keys)),
        assignments=table("pernr usrid begda endda", *assignment_rows, subty="0050"),
        agent=AGENTS,
    )


@pytest.fixture(scope="module")
def resolved(cases):
    return expand_counted_rows(agency.resolve_agency_codes(cases)).collect()


@pytest.mark.parametrize("case", CASES)
def test_resolves_agency_code(resolved, case):
    assert (
        sorted(code for key, code in resolved if key == list(CASES).index(case))
        == CASES[case][1]
    )


def test_agency_code_gaps_report_failure_reason(cases):
    assert {
        list(CASES)[key]: (reason, row_count)
        for key, reason, row_count in agency_code_gaps(cases).collect()
    } == {
        "several valid and none open give nothing": ("none_selected", 2),
        "a valid assignment delivered twice is several": ("none_selected", 2),
        "an unknown valid agent has no fallback": ("none_selected", 2),
        "a junk agent number is unknown": ("no_known_agent", 1),
        "no assignment gives nothing": ("no_assignment", 0),
    }


def test_keeps_entered_codes_skips_padded_employee_ids_and_collapses_null_keys(
    sources_of,
):
    distributors = [
        (1, "4711", "Z"),
        (2, "00004711", None),
        (3, "4711", ""),
        (None, "4711", None),
        (None, "1", "Z"),
    ]
    sources = sources_of(
        applications=make_applications([1, 2, 3, 4]),
        distributor=table("pos_application_rk fls_cd fls_agency_cd", *distributors),
        assignments=table(
            "pernr usrid begda endda", (4711, "11", *YEAR_2020), subty="0050"
        ),
        agent=AGENTS,
    )
    assert to_multiset(
        expand_counted_rows(agency.resolve_agency_codes(sources))
    ) == to_multiset([(1, "Z"), (2, None), (3, X), (4, None), (None, None)])


def test_entered_code_disagrees_only_when_valid_assignments_exist_and_none_match(
    sources_of,
):
    distributors = [
        (1, "7", X),
        (2, "7", "12"),
        (3, "7", "Z"),
        (3, "7", "Z"),
        (4, "7", UNKNOWN),
        (5, "7", None),
    ]
    distributors += [(6, "8", "Z"), (7, "9", "Z")]
    assignment_rows = [
        (7, "11", *YEAR_2020),
        (7, "12", *YEAR_2020),
        (7, "13", *OPEN_FROM_2021),
        (8, "11", *OPEN_FROM_2021),
    ]
    sources = sources_of(
        applications=make_applications(range(1, 8)),
        distributor=table("pos_application_rk fls_cd fls_agency_cd", *distributors),
        assignments=table("pernr usrid begda endda", *assignment_rows, subty="0050"),
        agent=AGENTS,
    )
    assert to_multiset(agency_code_disagreements(sources)) == to_multiset(
        [(3, "Z", X), (4, UNKNOWN, X)]
    )


def make_sources_with_duplicates(num_copies):
    return {
        "applications": make_applications([1] * num_copies),
        "distributor": table("pos_application_rk fls_cd", (1, "7")) * num_copies,
        "assignments": table(
            "pernr usrid begda endda",
            (7, "11", "2020-01-01", "9999-12-31"),
            subty="0050",
        )
        * num_copies,
        "agent": AGENTS,
    }


def test_joins_multiply_duplicate_counts_without_row_explosion(sources_of):
    (selected,) = agency.selected_assignments(
        sources_of(**make_sources_with_duplicates(2000))
    ).collect()
    assert selected.valid_sum == selected.copies == 2000**4


def test_count_overflow_still_resolves_code_but_fails_when_materialized(sources_of):
    sources = sources_of(**make_sources_with_duplicates(60_000))
    assert agency.resolve_agency_codes(sources).select("fls_agency_cd").collect() == [
        (X,)
    ]
    for df in (
        agency.selected_assignments(sources),
        expand_counted_rows(agency.resolve_agency_codes(sources)),
    ):
        with expect_job_failure("exceeds 64 bits"):
            df.collect()
