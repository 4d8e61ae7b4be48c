"""Clean client attributes and join policies to their owners' details."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyloom import rules
from policyloom.functions.dates import format_display_date, parse_ymd
from policyloom.functions.text import clean_email, clean_phone, clean_tax_id, full_name
from policyloom.operators.joins import (
    left_join_all,
    semi_join,
    skew_join,
    lookup,
    lookup_all,
)
from policyloom.operators.ranking import get_latest_values
from policyloom.plans.applications import reported_numbers, with_proposer_incomes
from policyloom.plans.headers import get_distinct_headers, select_distinct_policy_rows
from policyloom.sources.catalog import Sources

PROFILE_COLUMNS = (
    "marryd",
    "cltsex",
    "cltdob",
    "occupation_code",
    "rmblphone_clean",
    "zpanno_clean",
)
ADDRESS_COLUMNS = ("cltpcode", "cltaddr04", "cltaddr05")

_OWNER_KEY_EXPR = "clntnum AS cownnum"


def get_client_numbers(sources: Sources) -> DataFrame:
    """Return the distinct `clntnum` values across all client record types."""
    return sources.stacked("client_records").select("clntnum").distinct()


def build_profile_tables(
    sources: Sources,
    extra_client_columns: Sequence[Column] = (),
    extra_contact_columns: Sequence[Column] = (),
) -> list[DataFrame]:
    """Build `cownnum` lookup tables of `PROFILE_COLUMNS` and any extras, cleaned once per client instead of per policy."""
    owner_key = F.expr(_OWNER_KEY_EXPR)
    occupation = F.expr("occpcode AS occupation_code")
    birth_date = format_display_date(parse_ymd("cltdob")).alias("cltdob")
    tables = (
        sources.keyed("client").select(
            owner_key, "marryd", "cltsex", birth_date, occupation, *extra_client_columns
        ),
        sources.keyed("contact").select(
            owner_key,
            clean_phone("rmblphone").alias("rmblphone_clean"),
            *extra_contact_columns,
        ),
        sources.keyed("tax_id").select(
            owner_key, clean_tax_id("zpanno").alias("zpanno_clean")
        ),
    )
    return [table.distinct() for table in tables]


def owner_profile(sources: Sources) -> DataFrame:
    """Return every policy with its owner's demographics, cleaned mobile number and cleaned tax ID."""
    joined = lookup_all(
        get_distinct_headers(sources, "cownnum"),
        "cownnum",
        *build_profile_tables(sources),
    )
    return joined.toDF("policy_no", "client_no", *PROFILE_COLUMNS)


def declared_incomes(sources: Sources) -> DataFrame:
    """Return the latest declared incomes (`zyearinc01`), keyed by `cownnum`."""
    return get_latest_values(
        sources["income"], "clntnum", "datime", "zyearinc01"
    ).selectExpr(_OWNER_KEY_EXPR, "zyearinc01")


def income_columns() -> list[Column]:
    """Build the income columns. A declared income of 0 or less means "not given" and uses the proposer's; null stays null."""
    return [
        F.expr("if(zyearinc01 <= 0, nvl(annual_income, 0), zyearinc01) AS income01"),
        F.expr("nvl(yearly_income, 0) AS income02"),
    ]


def owner_income(sources: Sources) -> DataFrame:
    """Return every policy with its owner's declared income and the income on its application."""
    proposer_incomes = lookup(
        reported_numbers(sources), with_proposer_incomes(sources), "application_no"
    )
    joined = skew_join(
        get_distinct_headers(sources, "cownnum"), declared_incomes(sources), "cownnum"
    )
    return select_distinct_policy_rows(
        left_join_all(joined, "chdrnum", proposer_incomes.drop("application_no")),
        *income_columns(),
    )


def policy_mailing_details(sources: Sources) -> DataFrame:
    """Return every policy with its owner's address and its agent's commission payee."""
    addresses = sources["client"].selectExpr(_OWNER_KEY_EXPR, *ADDRESS_COLUMNS)
    joined = lookup(
        sources["policies"].select("chdrnum", "cownnum", "agntnum"),
        sources["payee"],
        "agntnum",
    )
    return select_distinct_policy_rows(
        lookup(joined, addresses, "cownnum"), *ADDRESS_COLUMNS, "payclt"
    )


def get_code_labels(
    sources: Sources, code_list: Mapping[str, str], code_col: str, label_col: str
) -> DataFrame:
    """Return the currently valid codes in `code_list` and their labels, as the columns `code_col` and `label_col`."""
    valid_items = sources.matching("code_item", validflag=rules.VALID_CODE)
    valid_keys = valid_items.selectExpr(
        "itempfx AS descpfx", "itemtabl AS desctabl", "itemitem AS descitem"
    )
    descriptions = sources.matching("description", **code_list)
    return (
        semi_join(descriptions, valid_keys)
        .select("descitem", "longdesc")
        .toDF(code_col, label_col)
    )


def decode_descriptions(sources: Sources) -> DataFrame:
    """Return every policy with its office name and its owner's occupation description."""
    offices = get_code_labels(
        sources, rules.OFFICE_CODE_LIST, "register_cd", "office_name"
    )
    occupations = get_code_labels(
        sources, rules.OCCUPATION_CODE_LIST, "occupation_code", "occupation"
    )
    owners = sources["client"].selectExpr(
        _OWNER_KEY_EXPR, "occpcode AS occupation_code"
    )
    joined = lookup(
        sources["policies"].select("chdrnum", "cownnum", "register_cd"),
        owners,
        "cownnum",
    )
    codes = select_distinct_policy_rows(joined, "register_cd", "occupation_code")
    decoded = lookup(
        lookup(codes, offices, "register_cd"), occupations, "occupation_code"
    )
    return decoded.select(
        "policy_no", "register_cd", "office_name", "occupation_code", "occupation"
    )


def name_and_phone_columns() -> list[Column]:
    phone_columns = (
        clean_phone(column).alias(f"{column}_clean")
        for column in ("cltphone01", "cltphone02")
    )
    return [full_name("lgivname", "lsurname").alias("client_name"), *phone_columns]


def email_column() -> Column:
    return clean_email("rinternet").alias("rinternet_clean")


def client_cleansing(sources: Sources) -> DataFrame:
    """Return every client with their normalized name, phone numbers, email and tax ID."""
    names = sources["client"].select("clntnum", *name_and_phone_columns())
    contacts = sources["contact"].select(
        "clntnum", clean_phone("rmblphone").alias("rmblphone_clean"), email_column()
    )
    tax_ids = sources["tax_id"].select(
        "clntnum", clean_tax_id("zpanno").alias("zpanno_clean")
    )
    return left_join_all(
        get_client_numbers(sources),
        "clntnum",
        names.distinct(),
        contacts.distinct(),
        tax_ids.distinct(),
    )
