"""Impact analysis for the report: find the policies that new rows affect and the source rows a policy depends on.

Both directions may return a superset but never omit a dependency, which makes an incremental rebuild exact.
"""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame

from policyloom.operators.joins import (
    semi_join,
    skew_join,
    union_all,
    filter_not_null,
    null_safe_semi_join,
)
from policyloom.plans.applications import get_policy_application_links
from policyloom.plans.headers import get_distinct_headers
from policyloom.sources.catalog import Sources
from policyloom.sources.schemas import SOURCES, sources_keyed_by

# Sources that grow with the number of policies and can be traced to individual policies by key.
_BOOK_KEYS = ("chdrnum", "clntnum", "pos_application_rk", "party_rk")
TRACEABLE_SOURCES = (
    *(name for key in _BOOK_KEYS for name in sources_keyed_by(key)),
    "app_channel",
    "leads",
)


def find_affected_policies(
    sources: Sources, late_rows: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the distinct `chdrnum` values whose report rows may be changed by the `late_rows` of `sources`.

    Late-arriving master data, such as a product or an agent, can affect many policies, so it marks all as affected.
    """
    late_sources = Sources.from_frames(sources.spark, late_rows)
    if not set(late_rows) <= set(TRACEABLE_SOURCES):
        return get_distinct_headers(sources)

    def get_changed_keys(key: str) -> DataFrame:
        return union_all(
            late_sources[name].select(key) for name in sources_keyed_by(key)
        )

    affected_by_owner = semi_join(
        sources["policies"], get_changed_keys("clntnum").toDF("cownnum")
    )
    party_application_keys = semi_join(
        sources["party_role"], get_changed_keys("party_rk")
    ).select("pos_application_rk")
    changed_applications = semi_join(
        sources["applications"],
        get_changed_keys("pos_application_rk").union(party_application_keys),
    )
    application_numbers = changed_applications.selectExpr(
        "pos_application_no AS application_no"
    )
    application_numbers = application_numbers.union(
        late_sources["leads"].select("offer_num")
    ).union(late_sources["app_channel"].select("app_no"))
    affected_by_application = semi_join(
        get_policy_application_links(sources), application_numbers
    )

    # A new lead, or an existing one whose policy has just entered the scope, can outrank another policy's lead.
    newly_in_scope = (
        late_sources["policies"]
        .select("chdrnum")
        .union(late_sources["proposal"].select("chdrnum"))
    )
    new_offer_links = semi_join(_get_policy_offer_links(sources), newly_in_scope).union(
        _get_policy_offer_links(late_sources)
    )
    affected_by_offer = null_safe_semi_join(
        _get_policy_offer_links(sources), new_offer_links.select("offer_num")
    )

    referenced_policies = late_sources["applications"].selectExpr(
        "policy_no AS chdrnum"
    )
    affected_keys = (
        df.select("chdrnum")
        for df in (
            get_changed_keys("chdrnum"),
            referenced_policies,
            affected_by_owner,
            affected_by_application,
            affected_by_offer,
        )
    )
    return filter_not_null(union_all(affected_keys), "chdrnum").distinct()


def include_competing_policies(sources: Sources, policies: DataFrame) -> DataFrame:
    """Return `policies` plus any policy whose leads share an offer with theirs, as those leads must be ranked together."""
    offer_numbers = semi_join(_get_policy_offer_links(sources), policies).select(
        "offer_num"
    )
    return (
        null_safe_semi_join(_get_policy_offer_links(sources), offer_numbers)
        .select("chdrnum")
        .union(policies)
        .distinct()
    )


def filter_sources_by_policies(
    sources: Sources, policies: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> Sources:
    """Filter the large sources to the rows that the pipelines may need for `policies` (`chdrnum`).

    `materialize` stores each key set on first use. Spark then knows its size and can filter the scans with a
    broadcast join if it is small, so rows for other policies are never shuffled.
    """

    @cache
    def get_required_keys(key: str) -> DataFrame:
        if key == "chdrnum":
            return policies
        if key == "clntnum":
            required_keys = filter_source("policies").select("cownnum")
        elif key == "party_rk":
            required_keys = filter_source("party_role").select(key)
        elif key == "pos_application_no":
            required_keys = semi_join(
                get_policy_application_links(sources), policies
            ).select("application_no")
        else:
            direct_applications = semi_join(
                sources["applications"], policies.toDF("policy_no")
            )
            required_keys = direct_applications.union(
                semi_join(
                    sources["applications"], get_required_keys("pos_application_no")
                )
            ).select(key)
        return materialize(required_keys.toDF(key).distinct())

    def filter_source(name: str) -> DataFrame:
        if name == "leads":
            offer_leads = semi_join(
                sources[name], get_required_keys("pos_application_no").toDF("offer_num")
            )
            return offer_leads.union(
                semi_join(sources[name], policies.toDF("x_proposal_num"))
            )
        key = SOURCES[name].key
        return (
            skew_join(sources[name], get_required_keys(key), key, "left_semi")
            if key in _BOOK_KEYS
            else sources[name]
        )

    return Sources(sources.spark, filter_source, clean=True)


def _get_policy_offer_links(sources: Sources) -> DataFrame:
    return filter_not_null(sources["leads"], "x_proposal_num").selectExpr(
        "x_proposal_num AS chdrnum", "offer_num"
    )
