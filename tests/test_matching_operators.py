"""Test the similarity joins and graph operators against brute-force implementations."""

import random
from itertools import product
from math import dist

import pytest

from stayweave.operators import assignment, components
from stayweave.operators.assignment import greedy_assignment
from stayweave.operators.edit_join import edit_distance_join
from stayweave.operators.neighbours import find_nearest_neighbours
from stayweave.plans.matching.choice import match_one_to_one
from stayweave.sources.raw import Sources
from stayweave.sources.scratch import materialize_all
from tests.support import query, collect_sorted_rows


def levenshtein(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    costs[j] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


def random_texts(seed):
    """Generate random (area, text) rows.

    A small alphabet and a common prefix produce many similar pairs and oversized blocks.
    """
    rng = random.Random(seed)
    suffixes = ("".join(rng.choices("abé🏖", k=rng.randrange(8))) for _ in range(160))
    return sorted(
        {
            (rng.randrange(2), rng.choice(["", "mini hotel "]) + suffix)
            for suffix in suffixes
        }
    )


@pytest.mark.parametrize("max_distance, crowd", [(2, 1000), (2, 3), (1, 6), (3, 1000)])
def test_edit_distance_join_matches_brute_force(spark, max_distance, crowd):
    left, right = random_texts(1), random_texts(2)
    dfs = (
        spark.createDataFrame(rows * 2, "area int, text string")
        for rows in (left, right)
    )
    pairs = (
        (a, x, y, levenshtein(x, y))
        for (a, x), (b, y) in product(left, right)
        if a == b
    )
    expected = sorted(pair for pair in pairs if pair[3] <= max_distance)
    assert (
        collect_sorted_rows(edit_distance_join(*dfs, ["area"], max_distance, crowd))
        == expected
    )


def random_sets(seed):
    rng = random.Random(seed)
    sets = (
        "".join(sorted(rng.sample("abcdefghijkl", rng.randrange(11))))
        for _ in range(150)
    )
    return [(rng.randrange(2), text, list(text)) for text in sorted(set(sets))]


def test_connected_components_converges_quickly_on_chain_and_star_graphs(
    spark, monkeypatch
):
    calls = []
    original_contract = components._contract
    monkeypatch.setattr(
        components,
        "_contract",
        lambda *args: calls.append(1) or original_contract(*args),
    )
    chain = [(n, n + 1) for n in range(1000)]
    star = [(2000, n) for n in range(2001, 2300)]
    edges = spark.createDataFrame(
        [*chain, *star, *star, (5000, 5000)], "source int, target int"
    )
    members = {}
    for node, component in collect_sorted_rows(components.connected_components(edges)):
        members.setdefault(component, []).append(node)
    assert sorted(members.values()) == [
        list(range(1001)),
        list(range(2000, 2300)),
        [5000],
    ]
    assert len(calls) < 20


def run_greedy_assignment(spark, left, right, edges, small_unit):
    dfs = [
        spark.createDataFrame(rows, f"unit int, {side}_class int, {side}_member int")
        for side, rows in (("left", left), ("right", right))
    ]
    dfs.append(
        spark.createDataFrame(
            edges, "unit int, left_class int, right_class int, cost int"
        )
    )
    return collect_sorted_rows(greedy_assignment(*materialize_all(*dfs), small_unit))


@pytest.mark.parametrize("small_unit", [0, 12, 10_000])
def test_greedy_assignment_matches_sequential_algorithm(spark, small_unit):
    rng, units = random.Random(5), range(40)
    left, right = (
        [(u, rng.randrange(3), n) for u in units for n in range(7)] for _ in range(2)
    )
    class_pairs = product(units, range(3), range(3))
    costs = {pair: rng.randrange(3) for pair in class_pairs if rng.random() < 0.7}
    candidates = (
        (u, costs[u, a, b], x, y)
        for (u, a, x), (v, b, y) in product(left, right)
        if u == v and (u, a, b) in costs
    )
    expected, assigned = [], set()
    for unit, cost, x, y in sorted(candidates):
        endpoints = {(unit, "left", x), (unit, "right", y)}
        if not endpoints & assigned:
            assigned |= endpoints
            expected.append((unit, x, y, cost))
    edges = [(*pair, cost) for pair, cost in costs.items()]
    assert run_greedy_assignment(spark, left, right, edges, small_unit) == sorted(
        expected
    )


def test_greedy_assignment_handles_large_class_without_enumerating_pairs(spark):
    size = 20_000
    left = [(0, 0, n) for n in range(size)]
    right = [(0, n % 50, n) for n in range(size)]
    pairs = run_greedy_assignment(
        spark, left, right, [(0, 0, n, 1) for n in range(50)], small_unit=0
    )
    assert pairs == [(0, n, n, 1) for n in range(size)]


def test_greedy_assignment_skips_sequential_pass_for_uncontested_classes(
    spark, monkeypatch
):
    captured_dfs = []
    original = assignment._pair_by_pair
    monkeypatch.setattr(
        assignment,
        "_pair_by_pair",
        lambda pairs: captured_dfs.append(pairs) or original(pairs),
    )
    left = [(0, 0, 1), (0, 0, 2), (0, 1, 3), (0, 2, 4)]
    right = [(0, 0, 5), (0, 0, 6), (0, 0, 7), (0, 1, 8)]
    pairs = run_greedy_assignment(
        spark, left, right, [(0, 0, 0, 0), (0, 1, 1, 2), (0, 2, 1, 1)], small_unit=100
    )
    assert pairs == [(0, 1, 5, 0), (0, 2, 6, 0), (0, 4, 8, 1)]
    assert collect_sorted_rows(*captured_dfs, "left_member", "right_member") == [
        (3, 8),
        (4, 8),
    ]


def test_one_to_one_links_match_spec_with_small_component_path_disabled(spark, odd_dir):
    links = match_one_to_one(Sources.from_files(spark, odd_dir), small_unit=0)
    assert collect_sorted_rows(links) == sorted(
        query(odd_dir, "FROM ${assign_one_to_one}")
    )


def test_nearest_neighbours_match_brute_force_with_ties_and_duplicate_points(
    spark, as_if_huge
):
    rng = random.Random(6)
    z_values = [0, 1e-7, 0.5, 900]
    points = [
        [rng.randrange(3), rng.random() ** 8, rng.choice(z_values)] for _ in range(400)
    ]
    points = [[float(value) for value in point] for point in points + [[1, 1, 1]] * 200]
    rows = [
        (n, int(n < 4), min(rng.randrange(30), 9), point)
        for n, point in enumerate(points)
    ]
    expected = []
    for point_id, area, group_id, point in rows:
        candidates = (
            (dist(point, row[3]), row[0])
            for row in rows
            if row[1] == area and row[2] != group_id
        )
        nearest = sorted(
            candidates, key=lambda candidate: (round(candidate[0], 6), candidate[1])
        )[:3]
        expected += [
            (point_id, position, n) for position, (_, n) in enumerate(nearest, 1)
        ]
    (df,) = materialize_all(
        spark.createDataFrame(rows, "id int, area int, kin int, point array<double>")
    )
    assert (
        collect_sorted_rows(
            find_nearest_neighbours(df, 3, 1000), "id", "position", "neighbour"
        )
        == expected
    )
