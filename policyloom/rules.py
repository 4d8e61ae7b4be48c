"""Business rule constants for attribution, classification and reporting."""

from datetime import date

# Company code of the life company, whose policies are attributed and whose agents are treated as known.
LIFE_COMPANY = 2

# Employee identifier subtype for agent numbers, and the width they are padded to.
AGENT_NUMBER_SUBTYPE = "0050"
AGENT_NUMBER_WIDTH = 8

# Policy number prefixes: 7 is a pension, 8 is never reported, 9 is a group policy.
UNATTRIBUTED_POLICY_PREFIXES = ("7", "8", "9")
UNREPORTED_POLICY_PREFIX = "8"
GROUP_POLICY_PREFIX = "9"

# The product excluded from attribution, and the group products whose plans have no sum assured.
UNATTRIBUTED_PRODUCT = "SPG"
PRODUCTS_WITHOUT_PLAN_SUM = ("HRI", "HRN")

# Leads with these statuses, or originating from the system account, are ineligible for credit.
INVALID_LEAD_STATUS = "Invalid"
REJECTED_LEAD_STATUSES = ("System Positive Closure", "Invalid")
SYSTEM_LOGIN = "EAIADMIN"

# Agent mapping rule value that selects the referrer or the branch as the representative.
MAPS_TO_REPRESENTATIVE = "REPNUM"

# Channels that use the application's agency code as the representative.
AGENCY_SUB_CHANNELS = ("BCSS",)
AGENCY_CHANNEL_PREFIX = "Brokers"

# Cover, group member and group transaction codes.
BASE_COVER = "00"
PRINCIPAL_MEMBER = "00"
GROUP_ISSUE_TRANSACTION_NO = 1
GROUP_ISSUE_TRANSACTION_CODE = "T903"

# Billing frequencies, in instalments per year.
SINGLE_PREMIUM = "00"
REGULAR_FREQUENCIES = ("01", "02", "04", "12")

# Policy status codes.
IN_FORCE = "IF"
LAPSED = "LA"
QUOTE = "QR"

# Point-of-sale codes: the proposer role, accepted quote statuses and the underwriting questions to output.
PROPOSER_ROLE = 27578
ACCEPTED_QUOTE_STATUSES = (28286, 29231)
UNDERWRITING_QUESTIONS = (216, 214, 220)

# Classification values for applications that have their own channel mapping.
AGGREGATOR_MAPPING = "Aggregators"
AGGREGATOR_CHANNEL = "Strategic Alliances"
MAPPED_CHANNEL = "TEMP_SCHEMA_1"
MAPPED_SUB_CHANNELS = ("Omni Channel", "Self Sourced", "Telemarketing CVM", "QROPS")
OTHER_SUB_CHANNEL = "Others"

# Sub-channels excluded from the report.
UNREPORTED_SUB_CHANNELS = ("XYZ", "XYZ Upsell", "OL-XYZ")

# Filters for the office and occupation description lookups, and the flag that marks a code as valid.
OFFICE_CODE_LIST = {
    "descpfx": "IT",
    "desctabl": "T5696",
    "desclang": "E",
    "desccoy": "2",
}
OCCUPATION_CODE_LIST = {"desctabl": "T3644", "desccoy": "9"}
VALID_CODE = "1"

# A mobile number, tax ID or email shared by more than this many clients is treated as a placeholder.
MAX_CLIENTS_PER_IDENTIFIER = 20

# Default first and last months of the policy book. Jobs can override them.
FIRST_MONTH = date(2017, 1, 1)
LAST_MONTH = date(2021, 9, 1)
