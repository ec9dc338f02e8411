"""Tests for surrogate key generation, including hash collisions."""

import pytest

from starmart.operators import keys
from tests.support import to_multiset, table

GRAIN = ["a", "b"]
MEMBERS = [(a, b) for a in (None, "", "x", "y", "z") for b in (None, "", "x", "y")]


@pytest.fixture(params=[keys.BLOCK_MASK, 0x300], ids=["full hash", "four blocks"])
def members(request, spark, monkeypatch):
    monkeypatch.setattr(keys, "BLOCK_MASK", request.param)
    return table(spark, "a string, b string", MEMBERS)


def assert_unique_keys(keyed_rows):
    assert len({key for *_, key in keyed_rows} - {None}) == len(MEMBERS)


def test_keys_are_unique_and_independent_of_order_and_partitioning(members):
    keyed_rows = to_multiset(keys.with_surrogate_key(members, "key"))
    assert_unique_keys(keyed_rows)
    assert (
        to_multiset(
            keys.with_surrogate_key(
                members.orderBy(members.b.desc()).repartition(3), "key"
            )
        )
        == keyed_rows
    )


def test_existing_keys_are_preserved_and_new_members_get_unused_keys(members):
    existing_df = keys.with_surrogate_key(members.filter("a >= 'y'"), "key")
    keyed_rows = to_multiset(keys.with_stable_key(members, "key", GRAIN, existing_df))
    assert_unique_keys(keyed_rows)
    assert to_multiset(existing_df) <= keyed_rows


def test_derived_foreign_keys_match_dimension_keys(members):
    dim_df = keys.with_surrogate_key(members, "key")
    assert to_multiset(
        keys.with_dimension_key(members.union(members), dim_df, "key")
    ) == to_multiset(dim_df.union(dim_df))


def test_integer_keys_do_not_collide(spark):
    codes = [-(2**31), -1, 0, 2**31 - 1]
    codes_df = table(spark, "a int", [[code] for code in [*codes, None]])
    pairs_df = table(spark, "a int, b int", [(a, b) for a in codes for b in codes])
    assert len(to_multiset(codes_df.select(keys.integer_key("a")).dropna())) == 5
    assert len(to_multiset(pairs_df.select(keys.integer_pair_key("a", "b")))) == 16
