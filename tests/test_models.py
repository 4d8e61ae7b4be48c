"""Test model accuracy on held-out data. All client records are synthetic."""

from collections import Counter
from datetime import date, timedelta
from itertools import combinations
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest

from policyloom import Sources, queries
from policyloom.models import matching, segments
from policyloom.models.match_weights import (
    FIELD_BITS,
    FIELDS,
    MatchWeights,
    count_agreement_patterns,
)
from policyloom.models.scorecard import Scorecard
from policyloom.models.segments import assign_segments, fit_segments
from policyloom.sources.tables import Table
from policyloom.statements import render_statement
from tests.support import to_multiset, data_dir, fetch_rows, table

# Reference SQL for each model query's output columns, excluding the prediction.
LABEL_QUERIES = {
    "lead_conversion_model": """
        SELECT row_id, max((x_proposal_num IN (SELECT chdrnum FROM policies)) IS TRUE)::INT,
            (min(created) < '2021-01-01') IS NOT TRUE
        FROM leads GROUP BY row_id""",
    "lapse_risk_model": f"""
        SELECT chdrnum, max(statcode IS NOT DISTINCT FROM 'LA')::INT, issue_date >= '2020-01-01'
        FROM policies JOIN ({render_statement("issue_dates")}) USING (chdrnum) GROUP BY ALL""",
    "income_imputation_model": f"""
        SELECT clntnum, max(zyearinc01) FILTER (zyearinc01 > 0) AS declared,
            CASE WHEN declared IS NULL THEN 'impute' WHEN max(datime) < '2021-01-01' THEN 'train' ELSE 'test' END
        FROM ({render_statement("newest_incomes")}) GROUP BY clntnum""",
    "owner_segments": f"""
        SELECT cownnum, count(*), coalesce(sum(sumins), 0), coalesce(sum(instprem), 0) + coalesce(sum(singp), 0)
        FROM (SELECT DISTINCT chdrnum, cownnum FROM policies WHERE cownnum <> '')
        LEFT JOIN ({render_statement("inforce_totals")}) USING (chdrnum) GROUP BY cownnum""",
}


def compute_roc_auc(scored_pdf, label_col):
    positives = scored_pdf[label_col].sum()
    negatives = (1 - scored_pdf[label_col]).sum()
    return (
        scored_pdf.score.rank() @ scored_pdf[label_col]
        - positives * (positives + 1) / 2
    ) / (positives * negatives)


@pytest.mark.parametrize("name", LABEL_QUERIES)
def test_labels_and_scores_every_row_of_messy_input(spark, messy_dir, name):
    rows = getattr(queries, name)(spark, messy_dir).collect()
    assert to_multiset(row[:-1] for row in rows) == to_multiset(
        fetch_rows(messy_dir, LABEL_QUERIES[name])
    )
    assert all(0 <= row[-1] < float("inf") for row in rows)


def test_lead_conversion_holdout_auc_meets_threshold(spark):
    scored_pdf = (
        queries.lead_conversion_model(spark, data_dir("sf0.01"))
        .where("held_out")
        .toPandas()
    )
    assert len(scored_pdf) >= 1000
    assert compute_roc_auc(scored_pdf, "converted") >= 0.65


def test_lapse_risk_holdout_auc_meets_threshold(spark):
    scored_pdf = (
        queries.lapse_risk_model(spark, data_dir("sf0.01")).where("held_out").toPandas()
    )
    assert len(scored_pdf) >= 1000
    assert compute_roc_auc(scored_pdf, "lapsed") >= 0.75


def test_income_imputation_beats_mean_baseline_on_holdout(spark):
    clients_pdf = queries.income_imputation_model(spark, data_dir("sf0.01")).toPandas()
    clients_pdf["log_income"] = np.log(clients_pdf.declared.astype(float))
    train, test = (
        clients_pdf[clients_pdf.split_name == split] for split in ("train", "test")
    )
    assert len(test) >= 300
    error = np.linalg.norm(test.log_income - np.log(test.estimate))
    assert error <= 0.75 * np.linalg.norm(test.log_income - train.log_income.mean())


def test_scorecard_learns_signal_ignores_ids_and_is_independent_of_partitioning(
    spark, tmp_path
):
    train_df = spark.range(4000).selectExpr(
        "id",
        "nullif(id % 2, 0) AS kind",
        "int(pmod(hash(id), 10) < if(id % 2 = 0, 2, 7)) AS outcome",
    )
    test_df = spark.sql("VALUES (-1, NULL), (-2, 1), (-3, 5) AS t(id, kind)")
    scores = []
    for num_partitions in (1, 7):
        model = Scorecard(
            Table(spark, f"{tmp_path}/{num_partitions}"),
            ("id", "kind"),
            "outcome",
            is_binary=True,
        )
        model.fit(train_df.repartition(num_partitions))
        scores.append(
            [row.score for row in sorted(model.score(test_df).collect(), reverse=True)]
        )
    assert scores[0] == pytest.approx([0.2, 0.7, 0.45], abs=0.03)
    assert scores[1] == pytest.approx(scores[0], rel=1e-9)


@pytest.mark.parametrize("row_count", [0, 1, 50])
def test_scorecard_handles_empty_and_small_training_sets(spark, tmp_path, row_count):
    df = spark.range(50).selectExpr("id % 2 AS kind", "0 AS outcome")
    model = Scorecard(Table(spark, str(tmp_path)), ("kind",), "outcome", is_binary=True)
    model.fit(df.limit(row_count))
    assert all(0 <= row.score <= 0.5 for row in model.score(df).collect())


def test_segments_have_low_inertia_and_are_independent_of_partitioning(spark, tmp_path):
    segmented_df = queries.owner_segments(spark, data_dir("sf0.01"))
    owners_pdf = segmented_df.toPandas()
    features = np.log1p(
        owners_pdf[["policy_count", "sum_assured", "premium"]]
        .astype(float)
        .clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(owners_pdf.segment_no).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == owners_pdf.segment_no).mean() >= 0.97
    assert (
        squared_distances[owners_pdf.index, owners_pdf.segment_no].sum()
        <= 0.3 * (features**2).to_numpy().sum()
    )

    repartitioned_df = segmented_df.drop("segment_no").repartition(5)
    model = Table(spark, str(tmp_path))
    fit_segments(repartitioned_df, model, segments=5)
    assert to_multiset(assign_segments(repartitioned_df, model)) == to_multiset(
        segmented_df
    )


@pytest.mark.parametrize("owner_count", [0, 2])
def test_identical_owners_share_a_segment(spark, tmp_path, owner_count):
    owners_df = spark.range(owner_count).selectExpr(
        "1 AS policy_count", "-5 AS sum_assured", "0 AS premium"
    )
    model = Table(spark, str(tmp_path))
    fit_segments(owners_df, model, segments=5)
    assert [row.segment_no for row in assign_segments(owners_df, model).collect()] == [
        0
    ] * owner_count


def test_fit_segments_reseeds_empty_clusters_and_raises_if_not_converged(
    spark, tmp_path, monkeypatch
):
    # Two outliers widen the feature range so that all other owners fall in one cell of the initialisation grid.
    amount_expr = "CASE id WHEN 0 THEN 1e15 WHEN 1 THEN 0 ELSE 1000000 + id % 3 * 10000 END AS sum_assured"
    owners_df = spark.range(60).selectExpr(
        "1 AS policy_count", amount_expr, "0 AS premium"
    )
    model = Table(spark, str(tmp_path))
    fit_segments(owners_df, model, segments=5)
    assert len(to_multiset(assign_segments(owners_df, model), "segment_no")) == 5
    monkeypatch.setattr(segments, "MAX_PASSES", 1)
    with pytest.raises(segments.ConvergenceError):
        fit_segments(owners_df, model, segments=5)


def test_merges_duplicates_but_not_household_members_or_same_name_clients(
    sources_of, tmp_path
):
    rng = Random(7)

    def make_random_name():
        return "".join(rng.choices(ascii_lowercase, k=7))

    given_names = [make_random_name() for _ in range(150)]
    surnames = [make_random_name() for _ in range(150)]
    clients = []
    contacts = []
    for person_id in range(1500):
        birth_date = date(1950, 1, 1) + timedelta(days=rng.randrange(15_000))
        name = (rng.choice(given_names), rng.choice(surnames))
        postcode = f"{rng.randrange(300)}"
        # Every 20th person shares the previous person's mobile number, and every 10th has a placeholder.
        mobile = (
            "0000000000"
            if person_id % 10 == 5
            else f"202555{person_id - (person_id % 20 == 1):04d}"
        )
        for duplicate_idx in range(1 + (person_id % 3 == 0) + (person_id % 9 == 0)):
            surname = (
                name[1][:-1]
                if duplicate_idx and rng.random() < 0.3
                else name[1].upper()
            )
            dob_str = (
                "0" if duplicate_idx and rng.random() < 0.1 else f"{birth_date:%Y%m%d}"
            )
            clients.append(
                (
                    f"{person_id}/{duplicate_idx}",
                    name[0],
                    surname,
                    dob_str,
                    postcode if rng.random() < 0.7 else None,
                )
            )
            contacts.append(
                (
                    f"{person_id}/{duplicate_idx}",
                    f"+1 {mobile}" if rng.random() < 0.8 else None,
                )
            )
    for same_name_id in ("9001", "9002"):
        clients.append(
            (
                f"{same_name_id}/0",
                given_names[0],
                surnames[0],
                "19700101",
                f"{same_name_id}",
            )
        )
        contacts.append((f"{same_name_id}/0", f"+1 202555{same_name_id}"))
    sources = sources_of(
        tax_id=table(
            "clntnum zpanno",
            *((n, f"T{n.split('/')[0]}") for n, *_ in clients if len(n) == 6),
        ),
        client=table(
            "clntnum lgivname lsurname cltdob cltpcode", *clients, cltaddr04="Town"
        ),
        contact=table("clntnum rmblphone", *contacts),
    )
    masters_pdf = matching.match_clients(sources, str(tmp_path)).toPandas()

    def get_pairs_within_groups(group_keys):
        return {
            pair
            for _, client_numbers in masters_pdf.clntnum.groupby(group_keys)
            for pair in combinations(sorted(client_numbers), 2)
        }

    predicted_pairs = get_pairs_within_groups(masters_pdf.master_clntnum)
    true_pairs = get_pairs_within_groups(masters_pdf.clntnum.str.split("/").str[0])
    assert sorted(masters_pdf.clntnum) == sorted(client[0] for client in clients)
    assert len(predicted_pairs & true_pairs) >= 0.99 * len(predicted_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.9 * len(true_pairs)
    assert (
        len(masters_pdf.drop(columns="clntnum").drop_duplicates())
        == masters_pdf.master_clntnum.nunique()
    )
    assert ("9001/0", "9002/0") not in predicted_pairs


def test_same_name_clients_are_not_merged_even_if_true_duplicates_often_change_identifiers(
    spark, sources_of, tmp_path
):
    base_sources = Sources.from_extracts(spark, data_dir("sf0.01"))
    extra_sources = sources_of(
        client=table(
            "clntnum", *zip("ABC"), lgivname="Made", lsurname="Up", cltdob="19700101"
        ),
        contact=table(
            "clntnum rmblphone",
            ("A", "2025550101"),
            ("B", "2025550102"),
            ("C", "2025550101"),
        ),
        tax_id=table("clntnum zpanno", ("A", "T1"), ("B", "T2")),
    )
    combined_sources = base_sources.replacing(
        {
            name: base_sources[name].union(extra_sources[name])
            for name in ("client", "contact", "tax_id")
        }
    )
    masters_df = matching.match_clients(combined_sources, str(tmp_path)).where(
        "clntnum IN ('A', 'B', 'C')"
    )
    assert to_multiset(masters_df, "master_clntnum", "tax_id") == to_multiset(
        [("A", "T1"), ("A", "T1"), ("B", "T2")]
    )


def test_pattern_counts_and_components_match_all_pairs_comparison(spark, workspace):
    rng = Random(9)
    cardinalities = (4, 6, 10, 10, 30, 30, 30)
    values = (
        [f"{rng.randrange(k)}" if rng.random() < 0.7 else None for k in cardinalities]
        for _ in range(150)
    )
    rows = [(f"{i:03d}", *fields) for i, fields in enumerate(values)]
    records_df = matching.with_value_frequencies(
        spark.createDataFrame(rows, ["clntnum", *FIELDS]), workspace
    )
    weights = MatchWeights(
        np.full(7, 0.8), 1 / np.array(cardinalities), np.full(7, 105.0), prior=0.01
    )
    value_counts = [Counter(column) for column in zip(*rows)][1:]

    pattern_counts, matches = np.zeros((128, 128)), []
    for (left_id, *left_values), (right_id, *right_values) in combinations(rows, 2):
        both_present = np.array(
            [None not in pair for pair in zip(left_values, right_values)]
        )
        agrees = both_present & np.equal(
            np.array(left_values, object), np.array(right_values, object)
        )
        pattern_counts[
            both_present @ list(FIELD_BITS.values()), agrees @ list(FIELD_BITS.values())
        ] += 1
        agreement_bayes_factors = (
            weights.m
            * weights.records
            / [counts[value] for counts, value in zip(value_counts, left_values)]
        )
        identifiers_conflict = both_present[-3:].any() and not agrees[-3:].any()
        if (
            np.where(
                agrees, agreement_bayes_factors, (1 - weights.m) / (1 - weights.u)
            ).prod(where=both_present)
            >= 99
            and not identifiers_conflict
        ):
            matches.append((left_id, right_id))

    def find_components(edges):
        components = {row[0]: frozenset(row[:1]) for row in rows}
        for source, target in edges:
            components.update(
                dict.fromkeys(merged := components[source] | components[target], merged)
            )
        return set(components.values())

    assert (count_agreement_patterns(records_df) == pattern_counts).all()
    assert (
        find_components(matching.match_links(records_df, weights, 0.5).collect())
        == find_components(matches)
        != find_components([])
    )


def test_master_record_prefers_unique_mobile_over_placeholder(spark, workspace):
    rows = [
        (client_number, *[None] * 4, mobile, None, None)
        for client_number, mobile in zip("123", ("own", "0000", "0000"))
    ]
    records_df = spark.createDataFrame(
        rows, ", ".join(f"{column} string" for column in ("clntnum", *FIELDS))
    )
    components_df = spark.sql("VALUES ('1', '2'), ('2', '2')")
    masters_df = matching.master_records(
        matching.with_value_frequencies(records_df, workspace), components_df
    )
    assert to_multiset(masters_df, "clntnum", "mobile") == to_multiset(
        [("1", "own"), ("2", "own"), ("3", "0000")]
    )


def test_singleton_groups_are_dropped_before_hub_selection(spark, workspace):
    names = [
        ("1", "A", "X"),
        ("2", "A", "X"),
        ("3", "A", "Y"),
        ("4", "B", "Y"),
        ("5", "B", "X"),
    ]
    rows = [(*name, *[None] * 5) for name in names]
    records_df = spark.createDataFrame(
        rows, ", ".join(f"{column} string" for column in ("clntnum", *FIELDS))
    )
    records_df = matching.with_value_frequencies(records_df, workspace)
    weights = MatchWeights(
        *(np.full(len(FIELDS), rate) for rate in (0.9, 0.01, 100.0)), 0.01
    )
    tables_before = set(workspace.names())
    assert to_multiset(
        matching.match_links(records_df, weights, 0.5, workspace)
    ) == to_multiset([("1", "1"), ("2", "1")])
    (members_table,) = set(workspace.names()) - tables_before
    assert to_multiset(
        spark.read.parquet(f"{workspace.path}/{members_table}"), "clntnum"
    ) == to_multiset("12")
