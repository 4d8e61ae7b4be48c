"""Deduplicate clients using probabilistic record linkage (Fellegi and Sunter, 1969).

Agreement weights are adjusted for value frequency, so a placeholder such as 0000000000 carries almost no weight
and needs no special handling. Disagreeing fields count against a match, and null fields are ignored. Regardless of
their score, two records are not linked if they share no identifier and conflict on at least one.

Pairwise scoring would be quadratic for common names, so records are blocked on every subset of fields on which
they could agree. This produces the same connected components as scoring all pairs.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyloom.analytics.identity import client_identifiers
from policyloom.functions.dates import parse_ymd
from policyloom.functions.text import comparable_name
from policyloom.models.match_weights import (
    FIELD_BITS,
    FIELDS,
    BLOCKING_KEYS,
    IDENTIFIERS,
    MatchWeights,
    explode_blocking_keys,
    fit_match_weights,
)
from policyloom.operators.components import connected_components
from policyloom.operators.joins import skew_join, union_all, filter_not_null
from policyloom.operators.similarity import find_single_edit_pairs
from policyloom.plans.owners import get_client_numbers
from policyloom.sources.catalog import Sources
from policyloom.sources.scratch import Workspace, materialise
from policyloom.sources.tables import Table


def match_clients(
    sources: Sources, model_dir: str, threshold: float = 0.99
) -> DataFrame:
    """Fit and store the match weights, then map each client number to its master record.

    The default match probability threshold is high because a false merge costs more than a missed duplicate.
    """
    model_table = Table(sources.spark, model_dir)
    with Workspace(sources.spark) as workspace:
        originals = client_records(sources, workspace)
        records = with_value_frequencies(
            union_all([originals, workspace.stage(spelling_variants(originals))]),
            workspace,
        )
        fit_match_weights(records.filter("role = 'main'")).store(model_table)
        components = connected_components(
            match_links(records, MatchWeights.load(model_table), threshold, workspace),
            workspace,
        )
        return materialise(
            master_records(records.filter("role <> 'respelt'"), components)
        )


def client_records(sources: Sources, workspace: Workspace) -> DataFrame:
    """Return `clntnum`, the `FIELDS` as normalised strings, and each record's `role`.

    Every client has a "main" record. A client with conflicting source rows also gets a "further" record per row,
    with nulls filled from the main record, so the record count grows linearly rather than as a Cartesian product.
    """
    identifiers = client_identifiers(sources).selectExpr(
        "clntnum",
        *(
            f"if(identifier.type = '{name}', identifier.value, NULL) AS {name}"
            for name in IDENTIFIERS
        ),
    )
    address = F.concat_ws(
        " ", *map(comparable_name, ("cltpcode", "cltaddr04", "cltaddr05"))
    )
    demographics = sources["client"].select(
        "clntnum",
        comparable_name("lgivname").alias("given_name"),
        comparable_name("lsurname").alias("surname"),
        parse_ymd("cltdob").cast("string").alias("born_on"),
        F.when(F.isnotnull("cltpcode"), address).alias("address"),
    )
    attributes = union_all([demographics, identifiers])
    has_conflict = F.expr(
        " OR ".join(f"min({field}) < max({field})" for field in FIELDS)
    ).alias("disagrees")
    main_record = F.struct(*(F.max(field).alias(field) for field in FIELDS)).alias(
        "main"
    )
    clients = workspace.stage(
        union_all([attributes, get_client_numbers(sources)])
        .groupBy("clntnum")
        .agg(main_record, has_conflict)
    )
    alternates = skew_join(
        attributes, clients.filter("disagrees"), "clntnum", "inner"
    ).selectExpr(
        "clntnum",
        *(f"coalesce({field}, main.{field}) AS {field}" for field in FIELDS),
        "'further' AS role",
    )
    return union_all(
        [
            clients.selectExpr("clntnum", "main.*", "'main' AS role"),
            workspace.stage(alternates.distinct()),
        ]
    )


def spelling_variants(records: DataFrame) -> DataFrame:
    """For name pairs with the same birth date and edit distance 1, return one name's records with the other spelling."""
    with_name = filter_not_null(
        records.withColumn("name", F.expr(r"given_name || '\t' || surname")),
        "born_on",
        "name",
    )
    name_pairs = find_single_edit_pairs(
        with_name.select("born_on", "name").distinct(), "born_on", "name"
    )
    variants = skew_join(
        with_name,
        name_pairs.withColumnRenamed("text_b", "name"),
        ["born_on", "name"],
        "inner",
    )
    name_parts = {
        field: F.expr(rf"split_part(text_a, '\t', {part})")
        for part, field in enumerate(FIELDS[:2], start=1)
    }
    return variants.withColumns({**name_parts, "role": F.lit("respelt")}).select(
        *records.columns
    )


def with_value_frequencies(records: DataFrame, workspace: Workspace) -> DataFrame:
    """Add a `<field>_holders` column per field, counting the distinct clients with the record's value."""
    values = filter_not_null(
        records.unpivot("clntnum", list(FIELDS), "field", "value"), "value"
    )
    frequencies = (
        values.groupBy("field", "value")
        .agg(F.count_distinct("clntnum").alias("holders"))
        .filter("holders > 1")
    )
    frequencies = workspace.stage(frequencies, partition_by="field")
    for field in FIELDS:
        lookup = (
            frequencies.filter(F.col("field") == field)
            .select("value", "holders")
            .toDF(field, f"{field}_holders")
        )
        records = skew_join(records, lookup, field)
    return workspace.stage(records.fillna(1))


def match_links(
    records: DataFrame,
    weights: MatchWeights,
    threshold: float,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Return edges connecting all clients whose records have a match probability of at least `threshold`.

    Within a block, the lower bound on a pair's score depends only on which other fields are non-null in both records.
    Each record is therefore linked to one representative client (`hub`) per null pattern whose bound meets the threshold.
    If a `workspace` is given, the candidate records are staged to avoid computing them twice.
    """
    agreement_terms, disagreement_terms = [], []
    for (field, bit), m, u, record_count in zip(
        FIELD_BITS.items(), weights.m, weights.u, weights.records
    ):
        agreement_terms.append(
            f"if(agreeing & {bit} > 0, greatest(ln({m * record_count}D / {field}_holders), 0), 0)"
        )
        disagreement_terms.append(
            f"if(present & sort.present & ~agreeing & {bit} > 0, {math.log((1 - m) / (1 - u))}D, 0)"
        )
    min_weight = math.log(
        threshold / (1 - threshold) * (1 - weights.prior) / weights.prior
    )
    identifier_mask = sum(FIELD_BITS[field] for field in IDENTIFIERS)
    candidates = (
        explode_blocking_keys(records)
        .withColumn("gain", F.expr(" + ".join(agreement_terms)))
        .filter(F.col("gain") >= min_weight)
    )
    # Nearly all blocks are singletons, so filter those out before choosing representatives.
    duplicate_hashes = (
        candidates.groupBy("high_hash").count().filter("count > 1").select("high_hash")
    )
    candidates = skew_join(
        candidates, duplicate_hashes.hint("merge"), "high_hash", "left_semi"
    )
    if workspace:
        candidates = workspace.stage(
            candidates.select(*BLOCKING_KEYS, "present", "clntnum", "gain")
        )
    blocks = (
        candidates.groupBy(*BLOCKING_KEYS, "present")
        .agg(F.min("clntnum").alias("hub"), F.count("*").alias("size"))
        .groupBy(*BLOCKING_KEYS)
        .agg(
            F.collect_list(F.struct("present", "hub")).alias("sorts"),
            F.sum("size").alias("size"),
        )
    )
    return (
        skew_join(candidates, blocks.filter("size > 1"), BLOCKING_KEYS, "inner")
        .withColumn("sort", F.explode("sorts"))
        .filter(F.expr(" + ".join(["gain", *disagreement_terms])) >= min_weight)
        .filter(
            f"agreeing & {identifier_mask} > 0 OR present & sort.present & {identifier_mask} = 0"
        )
        .selectExpr("clntnum AS source", "sort.hub AS target")
    )


def master_records(records: DataFrame, components: DataFrame) -> DataFrame:
    """Return each `clntnum` with its cluster's lowest client number, client count and surviving field values.

    The non-null value from the newest client number survives, except that less frequent identifiers take priority.
    """

    def build_survivorship_sql(field: str) -> str:
        priority = f"-{field}_holders" if field in IDENTIFIERS else "0"
        return f"max(nvl2({field}, struct({priority}, clntnum, {field}), NULL)).{field} AS {field}"

    client_components = components.toDF("clntnum", "component")
    clustered = skew_join(records, client_components, "clntnum").withColumn(
        "person", F.coalesce("component", "clntnum")
    )
    masters = clustered.groupBy("person").agg(
        F.min("clntnum").alias("master_clntnum"),
        F.count_distinct("clntnum").alias("client_numbers"),
        *(F.expr(build_survivorship_sql(field)) for field in FIELDS),
    )
    return skew_join(
        clustered.select("clntnum", "person").distinct(), masters, "person"
    ).drop("person")
