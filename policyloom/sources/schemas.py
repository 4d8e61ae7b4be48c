"""Declared schemas for the twelve extracts and the forty sources they contain.

Seven extracts are stacked: they combine several sources, with `kind` as the discriminator column. A source's
`key` is only a lookup key and guarantees neither uniqueness nor referential integrity.
"""

from dataclasses import dataclass

KIND_COLUMN = "kind"

_MONEY_TYPE = "decimal(18,2)"
_TIMESTAMP_TYPE = "timestamp_ntz"

# A column has the same type in every extract. Unlisted columns are strings, to preserve leading zeros.
_COLUMNS_BY_TYPE = {
    "int": "chdrcoy zppterm zpolterm planno risk_cess_term prem_cess_term",
    "bigint": """tranno pos_application_rk application_status_rk quote_rk status_rk party_rk party_role_rk
        education_qualification_rk occupation_type_rk question_rk pernr reference_rk""",
    _MONEY_TYPE: "fixsi sumins instprem singp yearly_income annual_income zyearinc01",
    "date": "begda endda",
    _TIMESTAMP_TYPE: "datime proposal_dt proposal_received_dt record_created_dt record_updated_dt created",
}
_TYPE_BY_COLUMN = {
    column: data_type
    for data_type, columns in _COLUMNS_BY_TYPE.items()
    for column in columns.split()
}


def column_type(column: str) -> str:
    """Return the Spark data type of an extract column."""
    return _TYPE_BY_COLUMN.get(column, "string")


def build_schema_ddl(columns: tuple[str, ...]) -> str:
    """Build a DDL schema string for the given columns."""
    return ", ".join(f"{column} {column_type(column)}" for column in columns)


_EXTRACT_COLUMNS = {
    "policies": "chdrnum chdrcoy cnttype statcode ptdate billfreq billchnl cownnum tranno agntnum register_cd repnum",
    "policy_records": """chdrnum kind chdrcoy hpropdte hoissdte hissdte ttmprcno nriflag datime channel sub_channel
        tranno billfreq billchnl zppterm zpolterm dpntno ptdate planno fixsi batctrcde transaction_date""",
    "covers": "chdrnum kind rider risk_cess_date prem_cess_date risk_cess_term prem_cess_term sumins instprem singp",
    "applications": """pos_application_rk pos_application_no policy_no proposal_dt proposal_received_dt
        record_created_dt application_status_rk""",
    "application_records": """pos_application_rk kind fls_cd fls_agency_cd lg_cd quote_rk status_rk lead_id
        record_created_dt party_rk party_role_rk record_updated_dt app_no channel""",
    "party_records": """party_rk kind yearly_income education_qualification_rk annual_income occupation_type_rk
        question_rk answer_text""",
    "client_records": """clntnum kind lgivname lsurname marryd cltsex cltdob occpcode cltpcode cltaddr04 cltaddr05
        cltphone01 cltphone02 rmblphone rinternet zpanno datime zqlfctn zyearinc01""",
    "leads": """row_id offer_num x_proposal_num lead_num created status_cd created_by x_channel_partner
        x_fulfiller_id src_id x_lg_id x_branch_code""",
    "assignments": "pernr subty usrid begda endda",
    "seller_records": """agntnum kind agntcoy agtype payclt lg_to_be_mapped_to brnch_cd_to_be_mapped_to channel
        sub_channel par_row_id login row_id x_agency_code""",
    "partner_branches": """lg_code branch_status branch_code branch_name branch_zone branch_region branch_segment
        segment1 lg_type rbi_cat bm_name bm_emp_code bm_email_id ch_email_id cms_code cms_name tm_code tm_name rpm
        sr_rpm rm zm cluster_head circle_head regional_head regional_head_tpp zonal_head bbh_head""",
    "code_records": """cnttype kind product_name pips_classification par_npar_ul lob row_id src_num reference_rk
        reference_desc descpfx desccoy desctabl descitem desclang longdesc itempfx itemtabl itemitem validflag""",
}
EXTRACTS = {name: tuple(columns.split()) for name, columns in _EXTRACT_COLUMNS.items()}

_COVER_COLUMNS = "chdrnum rider risk_cess_date prem_cess_date risk_cess_term prem_cess_term sumins instprem singp"

# Columns that apply to each kind in a stacked extract, with the lookup key first.
_KIND_COLUMNS = {
    "policy_records": {
        "proposal": "chdrnum chdrcoy hpropdte hoissdte hissdte",
        "receipt": "chdrnum ttmprcno datime",
        "residency": "chdrnum nriflag datime",
        "override": "chdrnum channel sub_channel",
        "group_header": "chdrnum tranno billfreq billchnl",
        "group_extra": "chdrnum",
        "group_term": "chdrnum zppterm zpolterm",
        "group_member": "chdrnum dpntno ptdate",
        "group_plan": "chdrnum planno fixsi",
        "group_txn": "chdrnum tranno batctrcde transaction_date",
    },
    "covers": {"inforce": _COVER_COLUMNS, "pending": _COVER_COLUMNS},
    "application_records": {
        "distributor": "pos_application_rk fls_cd fls_agency_cd lg_cd",
        "quote": "pos_application_rk quote_rk status_rk lead_id record_created_dt",
        "party_role": "pos_application_rk party_rk party_role_rk record_updated_dt",
        "app_channel": "app_no channel",
    },
    "party_records": {
        "party": "party_rk yearly_income education_qualification_rk",
        "party_detail": "party_rk annual_income occupation_type_rk",
        "answer": "party_rk question_rk answer_text",
    },
    "client_records": {
        "client": """clntnum lgivname lsurname marryd cltsex cltdob occpcode cltpcode cltaddr04 cltaddr05
            cltphone01 cltphone02""",
        "contact": "clntnum rmblphone rinternet",
        "tax_id": "clntnum zpanno",
        "income": "clntnum datime occpcode zqlfctn zyearinc01",
    },
    "seller_records": {
        "agent": "agntnum agntcoy agtype",
        "payee": "agntnum payclt",
        "mapping_rule": "agntnum lg_to_be_mapped_to brnch_cd_to_be_mapped_to",
        "agent_channel": "agntnum channel sub_channel",
        "hierarchy": "agntnum channel sub_channel",
        "lead_user": "par_row_id login",
        "lead_employee": "row_id x_agency_code",
    },
    "code_records": {
        "product": "cnttype product_name pips_classification par_npar_ul lob",
        "campaign": "row_id src_num",
        "reference": "reference_rk reference_desc",
        "description": "descitem descpfx desccoy desctabl desclang longdesc",
        "code_item": "itemitem itempfx itemtabl validflag",
    },
}
KINDS = {extract: tuple(kinds) for extract, kinds in _KIND_COLUMNS.items()}


@dataclass(frozen=True)
class Source:
    """A source table: either a whole extract or the rows of one kind in a stacked extract."""

    name: str
    extract: str
    columns: tuple[str, ...]

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def is_stacked(self) -> bool:
        return self.extract in KINDS


SOURCES = {
    name: Source(name, extract, tuple(columns.split()))
    for extract, all_columns in _EXTRACT_COLUMNS.items()
    for name, columns in _KIND_COLUMNS.get(extract, {extract: all_columns}).items()
}


def sources_keyed_by(key: str) -> tuple[str, ...]:
    """Return the names of the sources whose lookup key is `key`."""
    return tuple(name for name, source in SOURCES.items() if source.key == key)
