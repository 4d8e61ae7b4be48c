"""Test the approximate queries against exact counts."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from policyloom import queries
from policyloom.sources.tables import Table
from tests.support import fetch_rows


def test_owner_reach_is_within_five_percent_at_every_level(spark, input_dir, tmp_path):
    exact_rows = fetch_rows(
        input_dir,
        """SELECT register_cd, cnttype, count(*), count(DISTINCT cownnum) FROM policies
        WHERE cownnum <> '' AND register_cd <> '' AND cnttype <> '' GROUP BY CUBE (register_cd, cnttype)""",
    )
    actual = queries.approx_owner_reach(spark, input_dir, str(tmp_path)).collect()
    estimates = {tuple(row[:3]): row.owner_estimate for row in actual}
    assert len(actual) == len(exact_rows)
    assert all(
        abs(estimates[tuple(group)] - owner_count) <= max(2, 0.05 * owner_count)
        for *group, owner_count in exact_rows
    )
    assert Table(spark, str(tmp_path)).read().count() == sum(
        None not in row for row in exact_rows
    )


def test_cover_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, input_dir
):
    totals_by_product = defaultdict(list)
    for product, total in fetch_rows(
        input_dir,
        """SELECT cnttype, sum(sumins) AS total
        FROM (SELECT DISTINCT chdrnum, cnttype FROM policies WHERE cnttype <> '') JOIN covers USING (chdrnum)
        WHERE kind = 'inforce' AND sumins IS NOT NULL GROUP BY chdrnum, cnttype ORDER BY total""",
    ):
        totals_by_product[product].append(total)
    actual = sorted(queries.approx_cover_quantiles(spark, input_dir).collect())
    expected = [
        (product, pct, len(totals_by_product[product]))
        for product in sorted(totals_by_product)
        for pct in (25, 50, 75, 90, 99)
    ]
    assert [row[:3] for row in actual] == expected
    assert actual == sorted(actual, key=lambda row: (row.cnttype, row.sum_assured))
    for product, pct, count, value in actual:
        min_rank = bisect_left(totals_by_product[product], value) + 1
        max_rank = bisect_right(totals_by_product[product], value)
        assert min_rank <= max_rank
        assert (
            min_rank - 1 - 0.005 * count
            <= count * pct / 100
            <= max_rank + 1 + 0.005 * count
        )


def test_dominant_keys_include_all_heavy_hitters_and_exclude_rare_keys(
    spark, input_dir
):
    actual = queries.approx_dominant_keys(spark, input_dir).collect()
    for column in (
        "leads.offer_num",
        "leads.x_lg_id",
        "policies.agntnum",
        "policies.cownnum",
        "policy_records.chdrnum",
    ):
        counts = Counter(
            value
            for (value,) in fetch_rows(
                input_dir, f"SELECT {column} FROM {column.split('.')[0]}"
            )
            if value
        )
        total = counts.total()
        reported_rows = [row for row in actual if row.column_name == column]
        dominant_keys = {
            value for value, count in counts.items() if count >= 0.01 * total
        }
        assert {row.key_value for row in reported_rows} >= dominant_keys
        for _, value, estimate, total_rows in reported_rows:
            assert total_rows == total
            assert abs(estimate - counts[value]) <= 0.005 * total <= counts[value]
