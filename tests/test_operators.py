"""Tests comparing the generic operators with brute-force results on random data with nulls, ties and a hot key."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, groupby, pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.functions.geo import EARTH_RADIUS_KM
from starmart.operators import joins, ordered
from starmart.operators.components import connected_components
from starmart.operators.diff import multiset_diff
from starmart.operators.geometric_median import MedianConvergenceError, geometric_median
from starmart.operators.history import as_of_lookup, build_scd2_versions
from starmart.operators.pairs import find_frequent_pairs
from starmart.operators.spatial import find_nearest_site, find_sites_within_radius
from starmart.operators.subtotals import cube_with_distinct_counts
from starmart.storage.scratch import materialize
from tests.support import to_multiset, settings, table

START = datetime(2024, 3, 1)


@pytest.fixture
def random() -> Random:
    return Random(7)


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


class TestJoins:
    @pytest.fixture
    def rows(self, spark):
        return table(
            spark,
            "id string, n int",
            [("once", 1), ("twice", 2), ("unknown", 3), (None, 4)],
        )

    @pytest.fixture
    def members(self, spark):
        return table(
            spark,
            "id string, key int",
            [("once", 10), ("twice", 20), ("twice", 21), (None, 30), (None, 31)],
        )

    def test_lookup_returns_row_per_match_and_nulls_when_unmatched(self, rows, members):
        expected = [
            (1, "once", 10),
            (2, "twice", 20),
            (2, "twice", 21),
            (3, None, None),
            (4, None, None),
        ]
        assert to_multiset(joins.lookup_dimension(rows, members, "id")) == to_multiset(
            expected
        )
        assert to_multiset(joins.repeat_per_match(rows, members, "id")) == to_multiset(
            row[:1] for row in expected
        )

    def test_null_join_keys_never_match(self, rows, members):
        assert to_multiset(joins.semi_join(rows, members, "id")) == to_multiset(
            [("once", 1), ("twice", 2)]
        )
        assert to_multiset(joins.anti_join(rows, members, "id")) == to_multiset(
            [("unknown", 3), (None, 4)]
        )
        assert to_multiset(
            joins.count_orphans(rows.union(rows), "id", members, "id")
        ) == to_multiset([("unknown", 2), (None, 2)])

    def test_prefilter_keeps_all_matches_with_few_false_positives(self, spark):
        df = spark.range(20_000).selectExpr("nullif(id, 0) AS id", "id % 3 AS part")
        keys_df = df.filter("id IS NULL OR id % 10 = 0")
        candidates, excluded = (
            to_multiset(prefilter(df, keys_df, "id", "part"))
            for prefilter in (joins.may_match, joins.cannot_match)
        )
        assert (
            to_multiset(keys_df) <= candidates
            and len(candidates) < 2010
            and candidates + excluded == to_multiset(df)
        )

    def test_flag_orphans_does_not_duplicate_rows(self, rows, members):
        orphans_df = joins.count_orphans(rows, "id", members, "id")
        flagged_df = joins.flag_orphans(rows, "id", orphans_df, "orphan").select(
            "n", "orphan"
        )
        assert to_multiset(flagged_df) == to_multiset(
            [(1, False), (2, False), (3, True), (4, True)]
        )


class TestOrder:
    @pytest.fixture
    def values(self, random) -> list[tuple]:
        groups = random.choices(["hot", "a", "b", None], [9, 1, 1, 1], k=300) + [
            "single"
        ]
        numbers = [
            None,
            0.0,
            -1e300,
            *(round(random.gauss(0, 50), 1) for _ in range(60)),
        ]
        return [
            (group, n, random.choice(numbers)) for n, group in enumerate(groups)
        ] + [("empty", 301, None)]

    @pytest.fixture
    def rows(self, spark, values):
        return table(spark, "group string, n int, x double", values)

    def test_median_is_exact(self, rows, values):
        groups = group_by_key((group, x) for group, _, x in values if x is not None)
        expected = [
            (group, statistics.median(numbers)) for group, numbers in groups.items()
        ]
        assert to_multiset(
            ordered.exact_median(rows, ["group"], "x", "median")
        ) == to_multiset(expected)

    def test_running_sums_match_window_function(self, rows):
        window = Window.partitionBy("group")
        preceding_sum = F.sum("n").over(
            window.orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
        )
        expected_df = rows.select(
            "*", F.zeroifnull(preceding_sum), F.sum("n").over(window)
        )
        bucket = F.floor(F.col("n") / 20)
        assert to_multiset(
            ordered.with_running_sums(
                rows, ["group"], ["n"], bucket, {"a": "n"}, {"b": "n"}
            )
        ) == to_multiset(expected_df)

    def test_next_value_matches_lead_across_buckets(self, rows):
        expected_df = rows.select(
            "*", F.lead("n").over(Window.partitionBy("group").orderBy("n"))
        )
        assert to_multiset(
            ordered.with_next_value(
                rows, ["group"], ["n"], F.floor(F.col("n") / 20), "n", "next"
            )
        ) == to_multiset(expected_df)

    def test_max_row_per_key_treats_nulls_as_lowest(self, spark):
        df = table(
            spark,
            "id string, a int, b int",
            [("x", None, 9), ("x", 1, None), ("x", 1, 0), (None, None, 1)],
        )
        assert to_multiset(
            ordered.max_row_per_key(df, ["id"], ["a", "b"])
        ) == to_multiset([("x", 1, 0), (None, None, 1)])


class TestHistory:
    @pytest.fixture(
        params=[timedelta(seconds=40), timedelta(hours=1)], ids=["burst", "months"]
    )
    def tick(self, request) -> timedelta:
        return request.param

    @pytest.fixture
    def states(self, random, tick) -> list[tuple]:
        return [
            (key, START + ticks * tick, random.choices(["a", "b", None], [5, 1, 1])[0])
            for key, count in {"hot": 400, "cold": 12, "single": 1}.items()
            for ticks in sorted(random.sample(range(2000), count))
        ]

    @pytest.fixture
    def expected(self, states) -> list[tuple]:
        versions = []
        for key, timeline in group_by_key(
            (key, (time, state)) for key, time, state in states
        ).items():
            run_starts = [
                next(run) for _, run in groupby(timeline, lambda event: event[1])
            ]
            for version_no, ((start, state), (end, _)) in enumerate(
                pairwise([*run_starts, (None, None)]), 1
            ):
                versions.append((key, version_no, state, start, end, end is None))
        return versions

    @pytest.fixture
    def versions(self, spark, states):
        states_df = table(spark, "id string, time timestamp_ntz, state string", states)
        return materialize(build_scd2_versions(states_df, "id", "time", ["state"]))

    def test_consecutive_equal_states_collapse_into_one_version(
        self, versions, expected
    ):
        assert to_multiset(versions) == to_multiset(expected)

    def test_as_of_lookup_returns_version_valid_at_timestamp(
        self, spark, versions, expected, tick
    ):
        def get_version_at(key, time):
            started_versions = [
                version_no
                for entity_id, version_no, _, start, *_ in expected
                if entity_id == key and time and start <= time
            ]
            return max(started_versions, default=None)

        times = [None, *(START + ticks * tick for ticks in range(-20, 2100, 7))]
        lookups = list(product(["hot", "cold", "single", "unknown", None], times))
        actual_df = as_of_lookup(
            table(spark, "id string, at timestamp_ntz", lookups),
            versions,
            "id",
            "at",
            ["version_no"],
        )
        assert to_multiset(actual_df) == to_multiset(
            (key, time, get_version_at(key, time)) for key, time in lookups
        )


def test_early_rows_get_time_invariant_columns_when_first_versions_share_a_second(
    spark,
):
    times = [
        START,
        START + timedelta(milliseconds=500),
        *(START + timedelta(days=day) for day in range(1, 39)),
    ]
    states_df = table(
        spark,
        "id string, time timestamp_ntz, state int",
        [("p", time, n) for n, time in enumerate(times)],
    )
    versions_df = materialize(
        build_scd2_versions(states_df, "id", "time", ["state"]).withColumn(
            "now", F.lit(39)
        )
    )
    lookups_df = table(
        spark,
        "id string, at timestamp_ntz",
        [("p", None), ("p", START - timedelta(days=1))],
    )
    assert to_multiset(
        as_of_lookup(lookups_df, versions_df, "id", "at", ["state"], ["now"]).drop("at")
    ) == {("p", None, 39): 2}


@pytest.mark.parametrize("fan_out", [5, 32, 1000])
def test_as_of_lookup_handles_burst_of_changes(spark, fan_out):
    burst = [START + timedelta(microseconds=2 * step) for step in range(124)]
    times = [START - timedelta(days=900), *burst, START + timedelta(days=900)]
    states_df = table(
        spark,
        "id string, time timestamp_ntz, state int",
        [("p", time, n) for n, time in enumerate(times)],
    )
    versions_df = materialize(build_scd2_versions(states_df, "id", "time", ["state"]))
    lookups = [
        ("p", time + timedelta(microseconds=offset))
        for time in times
        for offset in (-1, 0, 1)
    ]
    lookups_df = table(spark, "id string, at timestamp_ntz", lookups)
    actual_df = as_of_lookup(
        lookups_df, versions_df, "id", "at", ["version_no"], fan_out=fan_out
    )
    assert to_multiset(actual_df) == to_multiset(
        (key, as_of, sum(time <= as_of for time in times) or None)
        for key, as_of in lookups
    )


class TestComponents:
    def test_long_chain_and_star_graph_across_many_partitions(self, spark, random):
        chain = random.sample(range(600), 600)
        spokes = range(1001, 1300)
        edges = [
            *pairwise(chain),
            *((1000, spoke) for spoke in spokes),
            (2000, 2001),
            (2001, 2000),
            (3000, 3000),
        ]
        components = [chain, [1000, *spokes], [2000, 2001], [3000]]
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            actual = to_multiset(
                connected_components(table(spark, "a int, b int", edges))
            )
        assert actual == to_multiset(
            (node, min(component), len(component))
            for component in components
            for node in component
        )

    def test_ids_differing_after_nul_character_remain_distinct(self, spark):
        actual_df = connected_components(
            table(spark, "a string, b string", [("a\0x", "b"), ("a\0y", "d")])
        )
        assert to_multiset(actual_df) == to_multiset(
            [
                ("a\0x", "a\0x", 2),
                ("b", "a\0x", 2),
                ("a\0y", "a\0y", 2),
                ("d", "a\0y", 2),
            ]
        )

    def test_empty_edge_list_yields_no_components(self, spark):
        assert connected_components(table(spark, "a string, b string", [])).isEmpty()


@pytest.mark.parametrize("items_per_block", [7, 500])
def test_frequent_pairs_are_exact_for_any_basket_size(spark, random, items_per_block):
    baskets = [
        sorted(random.sample(range(120), size))
        for size in [80, 40, 40, *random.choices(range(1, 6), k=250)]
    ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    item_counts = Counter(item for _, item in basket_items)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b], len(baskets))
        for (a, b), count in pair_counts.items()
        if count > 1
    ]
    df = table(
        spark, "basket int, item int", basket_items + random.sample(basket_items, 100)
    )
    assert to_multiset(find_frequent_pairs(df, items_per_block)) == to_multiset(
        expected
    )


class TestSpatial:
    @staticmethod
    def km(point, site) -> float:
        a, b = (
            (
                math.cos(lat) * math.cos(lng),
                math.cos(lat) * math.sin(lng),
                math.sin(lat),
            )
            for lat, lng in (
                map(math.radians, location[1:]) for location in (point, site)
            )
        )
        return 2 * EARTH_RADIUS_KM * math.asin(math.dist(a, b) / 2)

    @pytest.fixture
    def places(self, random) -> tuple[list, list]:
        cluster = [(random.gauss(-23, 1), random.gauss(-46, 1)) for _ in range(120)]
        points = [
            *cluster[:70],
            (90.0, 0.0),
            (-90.0, 0.0),
            (0.0, 179.9),
            (23.0, 134.0),
            (200.0, -400.0),
        ]
        sites = [*cluster[60:], cluster[60], (89.9, 100.0), (0.0, -179.9)]
        return [(n, *coords) for n, coords in enumerate(points)], [
            (n, *coords) for n, coords in enumerate(sites)
        ]

    @pytest.fixture
    def tables(self, spark, places):
        schemas = (
            "point int, latitude double, longitude double",
            "id int, site_latitude double, site_longitude double",
        )
        return [table(spark, schema, rows) for schema, rows in zip(schemas, places)]

    def test_radius_join_handles_poles_and_antimeridian(self, places, tables):
        expected = [
            (point[0], site[0])
            for point, site in product(*places)
            if self.km(point, site) <= 100
        ]
        assert to_multiset(
            find_sites_within_radius(*tables, 100).select("point", "id")
        ) == to_multiset(expected)

    def test_finds_nearest_site_at_any_distance(self, places, tables):
        points, sites = places
        expected = [
            (point[0], min((self.km(point, site), site[0]) for site in sites)[1])
            for point in points
        ]
        assert to_multiset(
            find_nearest_site(tables[0], "point", tables[1], "id", 50).select(
                "point", "id"
            )
        ) == to_multiset(expected)


def test_cube_matches_builtin_cube(spark, random):
    rows = [
        [*random.choices([1, 2, None], k=3), *random.choices([*range(12), None], k=2)]
        for _ in range(200)
    ]
    df = table(spark, "a int, b int, c int, x int, y int", rows)
    count_exprs = [
        F.count("*").alias("n"),
        F.count_distinct("x").alias("xs"),
        F.count_distinct("y").alias("ys"),
    ]
    expected_df = df.cube(*"abc").agg(F.grouping_id().alias("rolled_up"), *count_exprs)
    actual_df = cube_with_distinct_counts(
        df, list("abc"), {"xs": "x", "ys": "y"}, {"n": F.lit(1)}
    )
    assert to_multiset(actual_df) == to_multiset(expected_df.select(*actual_df.columns))


def min_total_distance(points: np.ndarray) -> float:
    centre = points.mean()
    offsets = np.linspace(-1, 1, 21)
    for search_radius in 400 * 0.6 ** np.arange(45):
        grid = centre + search_radius * (offsets[:, None] + 1j * offsets).ravel()
        centre = grid[np.abs(grid[:, None] - points).sum(axis=1).argmin()]
    return np.abs(points - centre).sum()


def test_geometric_median_is_within_tolerance(spark, random):
    groups = {
        "single": [(1.0, 2.0)],
        "equal": [(3.0, 3.0)] * 5,
        "on a point": [(0.0, 0.0)] * 101 + [(80.0, 170.0)] * 100,
        "mean on a point": [(0.0, 0.0), (-30.0, 0.0), *[(10.0, 0.0)] * 3],
        "on a line": [(float(n * n), 0.0) for n in range(9)],
        "strays": [
            (random.gauss(-23, 0.01), random.gauss(-46, 0.01)) for _ in range(500)
        ]
        + [(23.0, 46.0)] * 40,
    }
    df = table(
        spark,
        "name string, x double, y double",
        [(name, *coords) for name in groups for coords in groups[name]],
    )
    medians = geometric_median(df, "name", "x", "y").collect()
    assert {median.name: median.point_count for median in medians} == {
        name: len(groups[name]) for name in groups
    }
    for name, count, x, y, total_distance in medians:
        points = np.array([complex(*coords) for coords in groups[name]])
        assert total_distance == pytest.approx(np.abs(points - complex(x, y)).sum())
        assert total_distance <= min_total_distance(points) * 1.001 + 1e-4 * count


def test_geometric_median_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("starmart.operators.geometric_median.MAX_PASSES", 1)
    df = table(
        spark,
        "name string, x double, y double",
        [("a", 0.0, 0.0)] * 3 + [("a", 90.0, 0.0)],
    )
    with pytest.raises(MedianConvergenceError, match="name a"):
        geometric_median(df, "name", "x", "y")


def test_diff_counts_duplicates_and_treats_nulls_as_equal(spark):
    old_df, new_df = (
        table(spark, "x int", [[x] for x in values])
        for values in ([1, 1, 2, None], [1, 3, None])
    )
    assert to_multiset(multiset_diff(old_df, new_df, ["x"])) == to_multiset(
        [(1, 2, 1), (2, 1, 0), (3, 0, 1)]
    )
