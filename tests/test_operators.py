"""Tests comparing skew-safe operators with brute force on random rows with hot and null keys."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan, rows, settings, values
from trastienda.operators import joins
from trastienda.operators.components import connected_components
from trastienda.operators.dedup import (
    deduplicate_by_id,
    first_per_key,
    flag_duplicates,
    last_per_key,
)
from trastienda.operators.frames import create_small_df, union_by_name
from trastienda.operators.numbering import add_row_numbers, assign_unique_numbers
from trastienda.operators.ordered import exact_quantiles, last_preceding, sum_preceding
from trastienda.operators.similarity import find_similar_text_pairs

pytestmark = pytest.mark.usefixtures("as_if_large")

_rng = random.Random(7)
EVENTS = [
    (
        seq,
        _rng.choice(["hot", None, f"k{_rng.randrange(300)}"]),
        _rng.choice([None, *range(9)]),
    )
    for seq in range(-500, 8500, 3)
]


@pytest.fixture
def events(spark):
    return create_small_df(spark, reversed(EVENTS), "seq bigint, key string, value int")


def create_keys_df(spark, *keys):
    return create_small_df(spark, [[key] for key in keys], "key string")


def max_partition_share(df) -> float:
    sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


def test_first_and_last_per_key_treat_null_as_one_key(events):
    expected_first = {key: seq for seq, key, _ in reversed(EVENTS)}
    expected_last = {key: seq for seq, key, _ in EVENTS}
    assert (
        dict(rows(first_per_key(events, ["key"], ["seq"]), "key", "seq"))
        == expected_first
    )
    assert (
        dict(rows(last_per_key(events, ["key"], ["seq"]), "key", "seq"))
        == expected_last
    )


def simulate_unique_index(existing_keys: set) -> list[int]:
    inserted_seqs = []
    for seq, key, _ in EVENTS:
        if key is None or key not in existing_keys:
            inserted_seqs.append(seq)
            existing_keys.add(key)
    return inserted_seqs


def test_deduplicate_by_id_keeps_first_row_per_new_id_and_all_null_ids(spark, events):
    deduped_df = deduplicate_by_id(
        events, "key", "seq", taken=create_keys_df(spark, "k1", "k1", "gone", None)
    )
    assert values(deduped_df, "seq") == simulate_unique_index({"k1"})
    assert max_partition_share(deduped_df) < 0.2


@pytest.mark.parametrize("hot", [True, False])
@pytest.mark.parametrize("taken", [(), ("hot", "k2", None)])
def test_flag_duplicates_keeps_every_row(spark, events, hot, taken):
    flagged_df = flag_duplicates(
        events, F.col("key"), "seq", create_keys_df(spark, *taken), hot
    )
    inserted_seqs = set(simulate_unique_index(set(taken)))
    assert rows(flagged_df) == [
        (*event, event[0] not in inserted_seqs) for event in EVENTS
    ]


def test_flag_duplicates_spreads_hot_key_across_partitions(events):
    duplicates_df = flag_duplicates(events, F.col("key"), "seq").filter("is_repeat")
    assert max_partition_share(duplicates_df) < 0.2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, events, how):
    labels = [("hot", 1), ("hot", 2), ("k3", 3), (None, 4), ("unused", 5)]
    lookup_df = create_small_df(spark, labels, "key string, label int")
    salted_df = joins.lookup_join(events, lookup_df, ["key"], how, spread_by="seq")
    assert rows(salted_df) == rows(events.join(lookup_df, "key", how))


def test_lookup_join_spreads_hot_and_null_keys_across_partitions(spark, events):
    lookup_df = create_keys_df(spark, "hot", "k3")
    assert max_partition_share(events.join(lookup_df, "key", "left")) > 0.3
    assert (
        max_partition_share(
            joins.lookup_join(events, lookup_df, ["key"], "left", "seq")
        )
        < 0.25
    )


def test_many_to_many_join_handles_right_side_skew(spark, events):
    uniform_rows = [("hot", 0), *((f"k{n}", n) for n in range(900))]
    left_df = create_small_df(spark, uniform_rows, "key string, n int")
    joined_df = joins.many_to_many_join(
        left_df, events, ["key"], spread_by=("n", "seq")
    )
    assert rows(joined_df) == rows(left_df.join(events, "key"))
    assert max_partition_share(joined_df) < 0.25


def test_many_to_many_join_emits_each_pair_once_when_both_sides_are_skewed(events):
    right_df = events.filter("seq < 0").selectExpr("key", "seq AS other")
    joined_df = joins.many_to_many_join(
        events, right_df, ["key"], spread_by=("seq", "other")
    )
    assert rows(joined_df) == rows(events.join(right_df, "key"))
    assert max_partition_share(joined_df) < 0.2


def test_prefilter_applies_only_when_keys_fit_broadcast_threshold(spark, events):
    keys_df = create_keys_df(spark, "k3", None)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        filtered_df, unfiltered_df = (
            joins.prefilter_by_keys(events, keys_df, bound) for bound in (128, 129)
        )
    assert rows(filtered_df) == [event for event in EVENTS if event[1] in ("k3", None)]
    assert "Broadcast" not in get_physical_plan(unfiltered_df)
    assert rows(unfiltered_df) == EVENTS


@pytest.mark.parametrize(
    ("others", "expected"), [(["a"], ["b"]), (["a", None], []), ([], [None, "a", "b"])]
)
def test_not_in_follows_sql_null_semantics(spark, others, expected):
    left_df = create_keys_df(spark, "a", "b", None)
    right_df = create_keys_df(spark, *others)
    assert (
        values(joins.not_in(left_df, right_df, "key", spread_by="key"), "key")
        == expected
    )


def test_union_by_name_aligns_columns_and_keeps_duplicates(spark):
    first_df = create_small_df(spark, [(1, "x"), (1, "x")], "a int, b string")
    second_df = create_small_df(spark, [(True, 2)], "c boolean, a int")
    assert rows(union_by_name([first_df, second_df])) == [
        (1, "x", None),
        (1, "x", None),
        (2, None, True),
    ]


def test_rows_are_numbered_in_order_without_gaps(events):
    numbered_df = add_row_numbers(events, "seq", "number", start=10)
    assert rows(numbered_df) == [
        (*event, number) for number, event in enumerate(EVENTS, start=10)
    ]
    assert max_partition_share(numbered_df.filter("number > 0")) < 0.3


@pytest.mark.parametrize("order", [[], [5], [-(2**63), -1, 2**63 - 2, 2**63 - 1]])
def test_add_row_numbers_handles_edge_cases(spark, order):
    df = create_small_df(spark, [[value] for value in order], "seq bigint")
    assert rows(add_row_numbers(df, "seq", "n"), "n", "seq") == list(
        enumerate(order, start=1)
    )


def test_assigned_numbers_are_unique_and_independent_of_partitioning(events):
    def get_numbered_rows(num_partitions: int) -> list[tuple]:
        return rows(
            assign_unique_numbers(events.repartition(num_partitions), "seq", "n", 50),
            "n",
            "seq",
        )

    numbers = [number for number, _ in get_numbered_rows(1)]
    assert len(set(numbers)) == len(EVENTS)
    assert 50 <= min(numbers) and max(numbers) < 50 + 1.5 * len(EVENTS)
    assert get_numbered_rows(5) == get_numbered_rows(1)


def test_sum_and_last_preceding_cross_bucket_boundaries(events):
    totals = defaultdict(int)
    latest = {}
    expected_totals = []
    expected_latest = []
    for seq, key, value in EVENTS:
        expected_totals.append((seq, totals[key]))
        expected_latest.append((seq, latest.get(key)))
        totals[key] += value or 0
        if seq < 0 and value is not None:
            latest[key] = value

    summed_df = sum_preceding(events, ["key"], ["seq"], "value", "found")
    early_values_df = events.withColumn("value", F.expr("IF(seq < 0, value, NULL)"))
    forward_filled_df = last_preceding(
        early_values_df, ["key"], ["seq"], "value", "found"
    )
    assert rows(summed_df, "seq", "found") == expected_totals
    assert rows(forward_filled_df, "seq", "found") == expected_latest


def test_exact_quantiles_interpolate_linearly(events):
    groups = defaultdict(list)
    for seq, key, value in EVENTS:
        if value is not None:
            groups[key].append(value * (seq % 50))
    input_df = events.withColumn("value", F.expr("value * pmod(seq, 50)"))
    result_df = exact_quantiles(
        input_df, ["key"], "value", {"low": 0.0, "mid": 0.5, "high": 0.9}
    )
    assert {key: quantiles for key, *quantiles in rows(result_df)} == {
        key: pytest.approx(list(np.quantile(group, [0, 0.5, 0.9])))
        for key, group in groups.items()
    }


def test_connected_components_handles_long_chains_and_stars(spark):
    chain = random.Random(1).sample(range(100), 100)
    star = [(500, leaf) for leaf in range(501, 800)]
    edges = [*pairwise(chain), *star, (900, 901), (901, 900), (950, 950), (960, None)]
    members = defaultdict(list)
    for node, component in rows(
        connected_components(create_small_df(spark, edges, "a int, b int"))
    ):
        members[component].append(node)
    assert list(members.values()) == [
        list(range(100)),
        list(range(500, 800)),
        [900, 901],
    ]


def test_graph_without_edges_has_no_components(spark):
    assert connected_components(create_small_df(spark, [], "a int, b int")).isEmpty()


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for source_char in source:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, target_char in enumerate(target):
            substitution_cost = prev_costs[i] + (source_char != target_char)
            costs.append(min(substitution_cost, prev_costs[i + 1] + 1, costs[i] + 1))
    return costs[-1]


@pytest.mark.parametrize("comparisons_per_text", [1, 10_000])
def test_find_similar_text_pairs_returns_exactly_pairs_within_two_edits(
    spark, comparisons_per_text
):
    rng = random.Random(3)

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "a", "é", "🙂"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    base_texts = ["", "ab", "aaaaaaa", "maria de la paz", "maria de la luz y el mar"]
    texts = sorted(
        {(rng.randrange(2), add_typos(rng.choice(base_texts))) for _ in range(400)}
    )
    expected = [
        (left_group, left, right, distance)
        for (left_group, left), (right_group, right) in combinations(texts, 2)
        if left_group == right_group and (distance := edit_distance(left, right)) <= 2
    ]
    df = create_small_df(spark, [*texts, texts[0], (0, None)], "group int, name string")
    assert (
        rows(find_similar_text_pairs(df, ["group"], "name", comparisons_per_text))
        == expected
    )


def test_many_to_many_join_of_small_tables_spreads_output_across_partitions(spark):
    numbers_df = spark.range(300, numPartitions=1)
    left_df, right_df = (
        numbers_df.selectExpr("0 * id AS key", f"id AS {name}") for name in "ab"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        pairs_df = joins.many_to_many_join(left_df, right_df, ["key"], ("a", "b"))
        assert pairs_df.count() == 90_000 and max_partition_share(pairs_df) < 0.3


def test_add_row_numbers_attaches_notes_without_extra_shuffle(spark):
    input_df = spark.range(-50, 850, 3).toDF("seq")
    notes_df = input_df.filter("seq % 2 = 0").selectExpr(
        "seq", "nullif(seq, 4) AS note", "1 AS seen"
    )
    numbered_df = add_row_numbers(input_df, "seq", "key", start=7, notes=notes_df)
    assert get_physical_plan(numbered_df).count(") Exchange") == 1
    assert rows(numbered_df, "key", "seq", "note", "seen") == [
        (key, seq, *((None, None) if seq % 2 else (None if seq == 4 else seq, 1)))
        for key, seq in enumerate(range(-50, 850, 3), start=7)
    ]
