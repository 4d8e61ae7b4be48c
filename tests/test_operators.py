"""Test the DataFrame operators against brute-force results."""

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import functions as F

from policyloom.operators import joins
from policyloom.operators.counted import (
    to_counted_rows,
    expand_counted_rows,
    join_counted,
)
from policyloom.operators.intervals import (
    as_of_join,
    merge_intervals,
    find_overlapping_pairs,
)
from policyloom.operators.quantiles import lower_median
from policyloom.operators.ranking import (
    desc_nulls_first,
    asc_nulls_last,
    keep_top_ranked,
)
from policyloom.operators.sequences import assign_blocks, with_sequence_columns
from policyloom.operators.similarity import find_single_edit_pairs
from tests.support import to_multiset

INTERVAL_SCHEMA = "key string, begins date, ends date"


def date_from_epoch_days(days):
    return date(1970, 1, 1) + timedelta(days=days)


def test_null_keys_match_only_in_null_safe_joins(spark):
    df = spark.sql("VALUES ('a'), (''), ('b'), (NULL) AS t(key)")
    lookup_df = spark.sql(
        "VALUES ('a', 1), ('a', 1), ('a', 2), (NULL, 3) AS t(key, value)"
    )
    assert to_multiset(joins.lookup(df, lookup_df, "key")) == to_multiset(
        [("a", 1), ("a", 2), ("", None), ("b", None), (None, None)]
    )
    assert to_multiset(joins.semi_join(df, lookup_df.select("key"))) == to_multiset(
        [("a",)]
    )
    assert to_multiset(
        joins.null_safe_semi_join(df, lookup_df.select("key"))
    ) == to_multiset([("a",), (None,)])
    assert to_multiset(
        joins.null_safe_anti_join(df, lookup_df.select("key"))
    ) == to_multiset([("",), ("b",)])


def test_ranking_keeps_ties_and_treats_null_as_highest(spark):
    df = spark.sql(
        "VALUES ('a', 1), ('a', 1), ('a', NULL), (NULL, 2), (NULL, 3) AS t(key, value)"
    )
    assert to_multiset(
        keep_top_ranked(df, "key", desc_nulls_first("value"))
    ) == to_multiset([("a", None), (None, 3)])
    assert to_multiset(
        keep_top_ranked(df, "key", asc_nulls_last("value"))
    ) == to_multiset([("a", 1), ("a", 1), (None, 2)])


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_expanded_counted_join_matches_plain_join(spark, how):
    left_df = spark.range(40).selectExpr("nullif(id % 5, 0) AS key", "id % 2 AS x")
    right_df = spark.range(30).selectExpr("nullif(id % 4 + 2, 2) AS key", "id % 3 AS y")
    joined_df = expand_counted_rows(
        join_counted(to_counted_rows(left_df), to_counted_rows(right_df), "key", how),
        copies_per_task=5,
    )
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key", how))


def test_high_count_row_is_expanded_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    expanded_df = expand_counted_rows(
        spark.sql("SELECT 'a' AS value, 1000000L AS copies"), copies_per_task=1000
    )
    partition_sizes = [
        row["count"]
        for row in expanded_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1_000_000
    assert max(partition_sizes) < 200_000


def test_sequence_columns_continue_across_block_boundaries(spark):
    rng = Random(1)
    keys = ["hot"] * 180 + [f"k{i}" for i in range(90)]
    rows = [(rng.choice(keys), rng.randrange(3), n, n % 7 or None) for n in range(900)]
    rows_by_key = defaultdict(list)
    for key, *rest in sorted(rows):
        rows_by_key[key].append(tuple(rest))
    expected = [
        (key, row[1], position, len(members), previous, following)
        for key, members in rows_by_key.items()
        for position, (previous, row, following) in enumerate(
            zip([None, *members], members, [*members[1:], None]), 1
        )
    ]
    blocked_df = assign_blocks(
        spark.createDataFrame(rows, "key string, time int, id int, value int"),
        "key",
        ["time", "id"],
    )
    sequenced_df = with_sequence_columns(blocked_df, "key", ["time", "id"], ["value"])
    assert to_multiset(
        sequenced_df, "key", "id", "position", "length", "previous", "following"
    ) == to_multiset(expected)


def test_hot_key_is_split_into_blocks_even_with_identical_timestamps(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "0 AS time", "id"
    )
    block_sizes_df = (
        assign_blocks(skewed_df, "key", ["time", "id"]).groupBy("key", "block").count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] < 60_000 / 8


def test_lower_median_is_exact(spark):
    rng = Random(2)
    groups = {
        "one": [5],
        "two": [900, -1],
        "equal": [0] * 10,
        "within one band": [10**9 + rng.randrange(500) for _ in range(300)],
        "far apart": [
            rng.choice([-1, 1]) * int(10 ** rng.uniform(0, 20)) for _ in range(301)
        ],
    }
    groups = {
        key: [Decimal(cents) / 100 for cents in values]
        for key, values in groups.items()
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    medians_df = lower_median(
        spark.createDataFrame(rows, "key string, value decimal(28,2)"),
        ["key"],
        "value",
        "median",
    )
    assert dict(medians_df.collect()) == {
        key: sorted(values)[(len(values) - 1) // 2] for key, values in groups.items()
    }


@pytest.fixture(scope="module")
def intervals():
    rng = Random(3)
    starts = [(rng.choice("aab"), rng.randrange(-9000, 9000)) for _ in range(250)]
    rows = {
        (
            key,
            date_from_epoch_days(start),
            date_from_epoch_days(start + rng.choice([0, 1, 31, 32, 100, 511, 512])),
        )
        for key, start in starts
    }
    boundary_cases = {
        ("c", date_from_epoch_days(1), date_from_epoch_days(2)),
        ("c", date_from_epoch_days(3), date_from_epoch_days(3)),
        ("c", date_from_epoch_days(5), date_from_epoch_days(9)),
        ("c", date_from_epoch_days(5), date_from_epoch_days(6)),
    }
    return sorted(rows | boundary_cases)


def test_finds_each_overlapping_pair_exactly_once(spark, intervals):
    rows = [
        *intervals,
        ("a", date.min, date.max),
        ("b", date_from_epoch_days(0), date.max),
        ("b", date_from_epoch_days(-8191), date_from_epoch_days(0)),
    ]
    pairs_df = find_overlapping_pairs(
        spark.createDataFrame(rows, INTERVAL_SCHEMA), "key", "begins", "ends"
    )
    expected = [
        (a, b) for a, b in product(rows, rows) if a[0] == b[0] and a[1] <= b[1] <= a[2]
    ]
    assert to_multiset(pairs_df, "earlier", "later") == to_multiset(expected)


def test_intervals_with_equal_values_are_never_paired(spark):
    same_value_df = spark.range(200_000).selectExpr(
        "'a' key", "date_from_unix_date(id) begins", "DATE '9999-12-31' ends"
    )
    other_value_df = spark.createDataFrame(
        [("a", date_from_epoch_days(1), date_from_epoch_days(2))], INTERVAL_SCHEMA
    )
    intervals_df = same_value_df.selectExpr("*", "1 AS value").union(
        other_value_df.selectExpr("*", "2 AS value")
    )
    pairs_df = find_overlapping_pairs(
        intervals_df, "key", "begins", "ends", differing="value"
    )
    assert to_multiset(pairs_df, "earlier.value", "later.value") == to_multiset(
        [(1, 2), (2, 1)] * 2
    )


def test_merged_intervals_preserve_coverage_without_overlap_or_adjacency(
    spark, intervals
):
    def get_covered_days(rows):
        return {
            (key, n)
            for key, start, end, *_ in rows
            for n in range(start.toordinal(), end.toordinal() + 1)
        }

    intervals_df = spark.createDataFrame(intervals, INTERVAL_SCHEMA)
    merged = merge_intervals(intervals_df, ["key"], "begins", "ends").collect()
    covered_days = get_covered_days(intervals)
    assert get_covered_days(merged) == covered_days
    assert len(merged) == sum(
        (key, day - 1) not in covered_days for key, day in covered_days
    )
    assert sum(interval.interval_count for interval in merged) == len(intervals)


def test_as_of_join_returns_latest_version_on_or_before_day(spark):
    events_df = spark.sql(
        "VALUES ('a', 1), ('a', 2), ('a', 2), ('a', 9), ('b', 5) AS t(key, day)"
    )
    versions_df = spark.sql(
        "VALUES ('a', 2, 70), ('a', 2, 80), ('a', 4, 10), ('a', 10, 99) AS t(key, day, value)"
    )
    expected = [
        ("a", 1, None),
        ("a", 2, 80),
        ("a", 2, 80),
        ("a", 9, 10),
        ("b", 5, None),
    ]
    assert to_multiset(
        as_of_join(events_df, versions_df, "key", "day", "value")
    ) == to_multiset(expected)


def test_finds_all_pairs_at_edit_distance_one(spark):
    def levenshtein(a, b):
        if not a or not b:
            return len(a + b)
        return min(
            levenshtein(a[1:], b[1:]) + (a[0] != b[0]),
            levenshtein(a[1:], b) + 1,
            levenshtein(a, b[1:]) + 1,
        )

    texts = sorted(
        "".join(letters)
        for length in range(4)
        for letters in product("aø😀", repeat=length)
    )
    df = spark.createDataFrame(
        [(1, text) for text in texts] + [(2, "aa")], "key int, text string"
    )
    expected = [(1, a, b) for a, b in combinations(texts, 2) if levenshtein(a, b) == 1]
    assert to_multiset(find_single_edit_pairs(df, "key", "text")) == to_multiset(
        expected
    )
