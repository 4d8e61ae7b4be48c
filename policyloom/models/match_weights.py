"""Unsupervised estimation of field agreement and disagreement weights for record linkage.

Each field has two agreement probabilities, over pairs where it is non-null in both records: `m` for records of the
same person, and `u` for any two records. A null field provides no evidence either way. Both are estimated from all
record pairs, which are counted from group sizes and never materialised.

Sets of fields are encoded as bitmasks. Each `<field>_holders` column is the number of clients with the record's value.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyloom.sources.tables import Table

IDENTIFIERS = ("mobile", "email", "tax_id")
FIELDS = ("given_name", "surname", "born_on", "address", *IDENTIFIERS)
FIELD_BITS = {field: 1 << index for index, field in enumerate(FIELDS)}

# Columns that identify a block of records: a field bitmask and a 96-bit hash of those fields' values.
BLOCKING_KEYS = ["agreeing", "high_hash", "low_hash"]

# Estimation has converged when no parameter's relative change exceeds this.
TOLERANCE = 1e-6


@dataclass(frozen=True)
class MatchWeights:
    """Per-field `m` and `u` probabilities and non-null counts (`records`), plus the `prior` match probability."""

    m: np.ndarray
    u: np.ndarray
    records: np.ndarray
    prior: float

    def store(self, table: Table) -> None:
        values_sql = ", ".join(
            f"('{field}', {m}D, {u}D, {record_count}D, {self.prior}D)"
            for field, m, u, record_count in zip(FIELDS, self.m, self.u, self.records)
        )
        rates = table.spark.sql(
            f"VALUES {values_sql} AS rates(field, m, u, records, prior)"
        )
        weight_exprs = (
            "log2(m / u) AS agreement_weight",
            "log2((1 - m) / (1 - u)) AS disagreement_weight",
        )
        table.publish(rates.selectExpr("*", *weight_exprs), replace=True)

    @classmethod
    def load(cls, table: Table) -> "MatchWeights":
        rates = {row.field: row for row in table.read().collect()}
        m, u, record_counts = np.array(
            [(rates[field].m, rates[field].u, rates[field].records) for field in FIELDS]
        ).T
        return cls(m, u, record_counts, rates[FIELDS[0]].prior)


def explode_blocking_keys(records: DataFrame) -> DataFrame:
    """Explode each record into one row per subset of fields (`agreeing`) on which it could agree with another.

    Records that agree on a subset share the same `BLOCKING_KEYS`. `present` is the bitmask of non-null fields.
    """

    def build_mask_sql(condition: str) -> str:
        return " + ".join(
            f"if({condition.format(field)}, {bit}, 0)"
            for field, bit in FIELD_BITS.items()
        )

    hash_inputs = ", ".join(
        f"if(agreeing & {bit} > 0, {field}, NULL)" for field, bit in FIELD_BITS.items()
    )
    return (
        records.selectExpr(
            "*",
            f"{build_mask_sql('{} IS NOT NULL')} AS present",
            f"{build_mask_sql('{}_holders > 1')} AS shared",
        )
        .withColumn("agreeing", F.explode(F.sequence(F.lit(0), "shared")))
        .filter("agreeing & shared = agreeing")
        .selectExpr(
            "*",
            f"xxhash64({hash_inputs}) AS high_hash",
            f"hash({hash_inputs}) AS low_hash",
        )
    )


def count_agreement_patterns(records: DataFrame) -> np.ndarray:
    """Return `counts[present_mask, agree_mask]`: the number of pairs with exactly these non-null and agreeing fields."""
    subgroups = (
        explode_blocking_keys(records)
        .groupBy(*BLOCKING_KEYS, "present")
        .agg(F.count("*").alias("size"))
    )
    # A block has at most one subgroup per null pattern, so this self-join pairs subgroups rather than records.
    # Force a sort-merge join: Spark estimates exploded data at its input size and would broadcast far too much.
    pair_counts = (
        subgroups.alias("a")
        .hint("merge")
        .join(subgroups.alias("b"), BLOCKING_KEYS)
        .filter("a.size > 1 OR a.present <> b.present")
        .groupBy(F.expr("a.present & b.present"), "agreeing")
        .agg(
            F.expr(
                "sum(CAST(a.size AS decimal(18)) * (b.size - int(a.present = b.present)))"
            )
        )
    )
    counts = np.zeros((1 << len(FIELDS),) * 2, object)
    for present_mask, agree_mask, num_ordered_pairs in pair_counts.collect():
        counts[present_mask, agree_mask] = int(num_ordered_pairs) // 2
    # These counts cover pairs that agree on at least the given fields. Apply inclusion-exclusion to get exact patterns.
    for bit in FIELD_BITS.values():
        masks_without_bit = np.flatnonzero(np.arange(len(counts)) & bit == 0)
        counts[:, masks_without_bit] -= counts[:, masks_without_bit | bit]
    return counts.astype(float)


def fit_match_weights(records: DataFrame) -> MatchWeights:
    """Compute `u` over all pairs of `records`, then estimate `m` and the prior by expectation-maximisation."""
    count_matrix = count_agreement_patterns(records)
    counts = count_matrix[count_matrix > 0]
    present, agrees = (
        masks[:, None] & list(FIELD_BITS.values()) > 0
        for masks in np.nonzero(count_matrix)
    )
    u = (counts @ agrees + 1) / (counts @ present + 2)

    def compute_likelihood(rates: np.ndarray) -> np.ndarray:
        return np.where(agrees, rates, 1 - rates).prod(axis=1, where=present)

    def infer_record_count(num_pairs: np.ndarray) -> np.ndarray:
        return (1 + np.sqrt(1 + 8 * num_pairs)) / 2

    m = np.full(len(FIELDS), 0.9)
    prior = 0.1 / infer_record_count(counts.sum())
    while True:
        joint_match_prob = prior * compute_likelihood(m)
        matches = (
            counts
            * joint_match_prob
            / (joint_match_prob + (1 - prior) * compute_likelihood(u))
        )
        prev_params = [*m, prior]
        m = (matches @ agrees + 1) / (matches @ present + 2)
        prior = (matches.sum() + 1) / (counts.sum() + 2)
        if np.allclose([*m, prior], prev_params, rtol=TOLERANCE, atol=0):
            return MatchWeights(
                np.maximum(m, u), u, infer_record_count(counts @ present), float(prior)
            )
