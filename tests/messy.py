"""Generate small extracts with frequent nulls, empty strings, ties, duplicates, orphaned keys and malformed values.

All names, numbers and addresses are synthetic, and the malformed values are intentional.
"""

from random import Random

from policyloom.sources.schemas import (
    EXTRACTS,
    KIND_COLUMN,
    KINDS,
    SOURCES,
    column_type,
)

_POLICIES = [f"{prefix}{number:02d}" for number, prefix in enumerate("1123231789" * 9)]
_APPLICATION_NUMBERS = [f"A{number}" for number in range(70)] + ["100"]
_CLIENTS = [f"C{number:02d}" for number in range(60)]
_AGENTS = [f"{number:08d}" for number in range(1, 19)] + ["AB123456"]
_USERS = [f"U{number}" for number in range(10)]
_REFERRERS = ["L1", "L2", "L3", "L4", "l1", "EAIADMIN"]
_BRANCHES = ["B1", "B2", "B3"]
_CHANNELS = [
    "Bank",
    "bank ",
    "Brokers",
    "Brokers East",
    "Aggregators",
    "QROPS",
    "Self Sourced",
    "Éire",
    "😀",
    "￮",
]
_CODES = ["R1", "R2", "O1", "O2"]
_YMD_DATES = [
    *[
        "20170131",
        "20180228",
        "20191201",
        "20191215",
        "20191231",
        "20200229",
        "20210701",
        "20211130",
        "20220315",
    ]
    * 3,
    *["0", "99999999", "20210230", "2020061", "00000101", "15000229", "10660101"],
    *["20200101\n", " 20200101", "２0200101"],
]
_TIMESTAMPS = [
    *[
        "2019-12-01T00:00:00",
        "2019-12-01T00:30:00",
        "2019-12-01T01:00:00.000001",
        "2019-12-15T23:59:59.999999",
    ],
    *[
        "2019-12-16T00:10:00.5",
        "2019-12-31T00:00:00",
        "2019-12-31T00:00:00.000001",
        "2021-06-30T23:59:59",
    ],
    *[
        "2021-07-01T00:00:00",
        "2021-03-14T02:30:00",
        "1969-12-31T23:50:00",
        "1970-01-01T00:10:00",
    ],
]
_ISO_DATES = [
    "2018-01-01",
    "2019-12-01",
    "2019-12-15",
    "2019-12-16",
    "2019-12-31",
    "2020-01-02",
    "2021-07-01",
]
_PHONES = [
    "+1 (202) 555-0143",
    "n/a",
    "12-345",
    "５550100",
    *(f"0202555{number:04d}" for number in range(100, 160)),
]

_VALUES_BY_COLUMN_GROUP = {
    "chdrnum policy_no x_proposal_num": _POLICIES,
    "pos_application_no ttmprcno offer_num app_no": _APPLICATION_NUMBERS,
    "pos_application_rk party_rk": range(70),
    "clntnum cownnum payclt": _CLIENTS,
    "agntnum x_agency_code": _AGENTS,
    "fls_agency_cd": _AGENTS + [None] * 40,
    "usrid": [str(number) for number in range(1, 21)]
    + ["AB123456", "A12", " 7", "0000003", "123456789"],
    "pernr": range(1, 13),
    "fls_cd": [str(number) for number in range(1, 14)] + ["0003", "x", "0" * 19 + "3"],
    "subty": ["0050"] * 8 + ["50", "0010"],
    "begda": _ISO_DATES,
    "endda": _ISO_DATES + ["9999-12-31"] * 3 + ["2099-12-31"] * 2 + ["1999-12-31"],
    "chdrcoy": [2] * 6 + [1],
    "agntcoy": ["2"] * 6 + ["02", "1"],
    "cnttype": ["E1", "E1", "E1", "T1", "T1", "é", "SPG", "HRI", "HRN"],
    "statcode": ["IF"] * 4 + ["LA", "LA", "QR", "if"],
    "billfreq": ["00", "01", "02", "04", "12", "12", "12", "1"],
    "ptdate hpropdte hoissdte hissdte risk_cess_date prem_cess_date": _YMD_DATES,
    "cltdob": ["19700101"] * 4 + ["19800229", "19800229", "0", "99999999", "19810229"],
    "transaction_date": ["191215", "990315", "0", "210230", "20191215", "50101"],
    "tranno": [1, 1, 2],
    "batctrcde": ["T903", "T903", "T600"],
    "rider dpntno": ["00", "00", "00", "01", "0", "000"],
    "channel": _CHANNELS,
    "sub_channel": ["Branch"] * 5
    + ["BCSS", "BCSS", "XYZ", "XYZ Upsell", "OL-XYZ", "xyz"],
    "lg_to_be_mapped_to brnch_cd_to_be_mapped_to": ["REPNUM", "OTHER", "repnum"],
    "repnum": _REFERRERS + [None] * 20,
    "login lg_cd": _REFERRERS,
    "lg_code": _REFERRERS + _BRANCHES + _AGENTS[:8],
    "x_branch_code branch_code": _BRANCHES,
    "x_lg_id par_row_id created_by": _USERS,
    "row_id": [f"1-{number}" for number in range(300)],
    "src_id x_fulfiller_id": [f"1-{number}" for number in range(8)],
    "status_cd": ["Open"] * 6 + ["Invalid", "System Positive Closure", "invalid"],
    "status_rk": [28286, 29231, 1],
    "party_role_rk": [27578, 27578, 1],
    "question_rk": [216, 214, 220, 1],
    "register_cd occpcode descitem itemitem": _CODES,
    "descpfx itempfx": ["IT"] * 5 + ["HE"],
    "desctabl itemtabl": ["T5696", "T3644"],
    "desccoy": ["2", "9"],
    "desclang": ["E", "E", "E", "F"],
    "validflag": ["1", "1", "2"],
    "lgivname": ["Ann", " ann ", "Anne", "Añn", "A😀n", "Nan", " ", " Ann"],
    "lsurname": ["Lee", "Lee", "LEE ", "Le", "Løe", " "],
    "cltphone01 cltphone02 rmblphone": _PHONES,
    "rinternet": ["none", " ", *(f"Zoé {number}@mail.example" for number in range(80))],
    "zpanno": ["--", "é/ø", *(f"zq-{number}" for number in range(80))],
    "cltaddr04 cltaddr05 answer_text": [
        'a "b", c\nd',
        " x ",
        "null",
        "\\N",
        "long " * 400,
    ],
}
_VALUES_BY_COLUMN = {
    column: list(values)
    for columns, values in _VALUES_BY_COLUMN_GROUP.items()
    for column in columns.split()
}
_VALUES_BY_TYPE = {
    "string": ["a", "b", "B "],
    "int": [1, 5, 20],
    "bigint": [1, 2, 3],
    "decimal(18,2)": [
        "-5.50",
        "0",
        "10.01",
        "11",
        "12",
        "12",
        "13.25",
        "14",
        "15.10",
        "90000.99",
    ],
    "timestamp_ntz": _TIMESTAMPS,
}
_ROW_COUNTS_BY_SOURCE = dict(
    policies=150,
    applications=130,
    leads=500,
    proposal=130,
    receipt=250,
    inforce=220,
    income=160,
    party_role=200,
)
_ROW_COUNTS_BY_EXTRACT = {
    "seller_records": 24,
    "code_records": 16,
    "partner_branches": 24,
    "assignments": 60,
}
_NON_NULL_KEY_EXTRACTS = (
    "policies",
    "applications",
    "party_records",
    "client_records",
    "leads",
    "assignments",
)


def generate_messy_sources(seed: int) -> dict[str, list[dict]]:
    """Generate random rows for all forty sources. Any column may be null except the keys the extracts guarantee."""
    rng = Random(seed)

    def generate_value(source_name: str, column: str) -> object:
        is_non_null_key = (
            column == SOURCES[source_name].key
            and SOURCES[source_name].extract in _NON_NULL_KEY_EXTRACTS
        )
        if not is_non_null_key and rng.random() < 0.1:
            return rng.choice([None, ""]) if column_type(column) == "string" else None
        lookup_column = (
            "src_id" if column == "row_id" and source_name != "leads" else column
        )
        return rng.choice(
            _VALUES_BY_COLUMN.get(lookup_column) or _VALUES_BY_TYPE[column_type(column)]
        )

    sources = {}
    for name, source in SOURCES.items():
        row_count = _ROW_COUNTS_BY_SOURCE.get(name) or _ROW_COUNTS_BY_EXTRACT.get(
            source.extract, 70
        )
        rows = [
            {column: generate_value(name, column) for column in source.columns}
            for _ in range(row_count)
        ]
        sources[name] = rows + rng.sample(rows, row_count // 12)
    for extract in KINDS:
        sources[extract] = [{EXTRACTS[extract][0]: "100", KIND_COLUMN: "unheard of"}]

    # Too rare to occur randomly: an attributed policy whose only application link is masked by an unnumbered receipt.
    sources["policies"].append({"chdrnum": "199", "cnttype": "E1"})
    sources["proposal"].append({"chdrnum": "199", "chdrcoy": 2})
    sources["receipt"] += [
        {"chdrnum": "199"},
        {"chdrnum": "199", "ttmprcno": "A1", "datime": _TIMESTAMPS[0]},
    ]
    return sources
