from __future__ import annotations

import itertools
import random

import pytest

from rosterlake.functions.columns import fold_text
from rosterlake.operators import identity
from rosterlake.operators.components import connected_components
from tests.support import (
    to_multiset,
    employee,
    evaluate_expression,
    create_df,
    get_physical_plan,
    settings,
)


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[column] + (source_char != target_char),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def reference_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def test_fold_text_normalizes_only_spaces_and_case():
    expected = {"  ÉVA   Ñ ": "éva ñ", "\tA  B\n": "\ta  b\n", "ΟΔΟΣ": "οδος", " ": ""}

    assert evaluate_expression(fold_text, expected) == expected


def test_near_duplicates_match_brute_force_comparison():
    rng = random.Random(2)
    names = ["".join(rng.choices("ab😀", k=rng.randint(1, 7))) for _ in range(250)]
    rows = [
        employee(rng.randrange(200), name, department_id=rng.choice([1, 2]))
        for name in names
    ]
    expected: dict[tuple, int] = {}
    for left, right in itertools.permutations(rows, 2):
        if left[0] < right[0] and left[3] == right[3]:
            if (distance := edit_distance(left[1], right[1])) <= 1:
                pair = left[0], right[0]
                expected[pair] = min(distance, expected.get(pair, 1))

    duplicates_df = identity.find_near_duplicates(create_df("hired_employees", rows))

    assert to_multiset(duplicates_df) == to_multiset(
        (*pair, distance) for pair, distance in expected.items()
    )


def test_detects_single_edit_anywhere_in_long_string():
    text = "".join(random.Random(3).choices("abcdef", k=5000))
    names = [text, "x" + text, text[:2500] + "y" + text[2501:], text[:-1]]

    duplicates_df = identity.find_near_duplicates(
        create_df("hired_employees", map(employee, range(4), names))
    )

    assert to_multiset(duplicates_df) == to_multiset([(0, 1, 1), (0, 2, 1), (0, 3, 1)])


@pytest.mark.parametrize("prefix", ["", "temporary worker "])
def test_one_edit_matches_equal_levenshtein_cross_join(prefix):
    rng = random.Random(5)
    left_df, right_df = (
        create_df(
            "name string",
            {
                (prefix + "".join(rng.choices("ab😀", k=rng.randint(1, 7))),)
                for _ in range(900)
            },
        )
        for _ in range(2)
    )
    pairs_df = left_df.crossJoin(right_df.toDF("other_name"))

    matches_df = identity.one_edit_matches(left_df, right_df)

    assert to_multiset(matches_df) == to_multiset(
        pairs_df.filter("levenshtein(name, other_name) = 1")
    )


def test_matching_does_not_shuffle_name_variants():
    left_df, right_df = (
        create_df("name string", [(name,)]) for name in ("ada byron", "ada biron")
    )

    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matches_df = identity.one_edit_matches(left_df, right_df)
        plan = get_physical_plan(matches_df)

    assert to_multiset(matches_df) == to_multiset([("ada byron", "ada biron")])
    assert (
        "hashpartitioning(mask" not in plan
        and plan.count("hashpartitioning(bucket") == 1
    )


def test_near_duplicates_include_all_pairs_for_skewed_names():
    rows = [
        employee(employee_id, "tbd" if employee_id < 600 else "tba")
        for employee_id in range(900)
    ]

    counts_df = (
        identity.find_near_duplicates(create_df("hired_employees", rows))
        .groupBy("distance")
        .count()
    )

    assert dict(counts_df.collect()) == {0: (600 * 599 + 300 * 299) // 2, 1: 600 * 300}


@pytest.mark.parametrize("edges_per_task", [100, 10_000])
def test_connected_components_resolve_long_chains_across_tasks(edges_per_task):
    rng = random.Random(4)
    chain = rng.sample(range(-150, 150), 300)
    node_pairs = [
        *itertools.pairwise(chain),
        *((2**62, leaf) for leaf in range(1000, 1200)),
    ]
    node_pairs += [rng.sample(range(2000, 2200), 2) for _ in range(100)]
    edges = [(max(pair), min(pair)) for pair in node_pairs]

    roots_df = connected_components(
        create_df("child bigint, parent bigint", edges), edges_per_task
    )

    assert to_multiset(roots_df) == to_multiset(
        reference_connected_components(edges).items()
    )
