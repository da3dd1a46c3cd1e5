"""Tests for graph algorithms against independently computed results."""

import random

import numpy as np

from leadhouse.models.queries import status_win_probability
from leadhouse.operators.graphs import (
    connected_components,
    page_rank,
    absorption_probability,
)
from leadhouse.operators.shaping import literal_rows
from tests.comparing import run_sql, assert_same_rows


def test_connected_components_of_long_chain_star_and_ring(spark):
    chain = range(300)
    star = range(1000, 1100)
    ring = range(-9, 0)
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(ring, [*ring[1:], ring[0]]),
    ]
    members = {}
    for node, component in connected_components(
        literal_rows(spark, edges * 2, "a bigint, b bigint")
    ).collect():
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == [
        list(ring),
        list(chain),
        list(star),
    ]


def test_page_rank_with_dangling_and_isolated_nodes(spark):
    rng, num_nodes = random.Random(0), 12
    weights = np.zeros((num_nodes, num_nodes))
    for _ in range(25):
        weights[rng.randrange(8), rng.randrange(num_nodes - 1)] += 1
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / num_nodes
    )
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(7):
        expected = 0.15 / num_nodes + 0.85 * expected @ transition_matrix

    edges = [(int(a), int(b), int(weights[a, b])) for a, b in zip(*weights.nonzero())]
    graph = literal_rows(spark, edges, "source bigint, target bigint, weight bigint")
    assert_same_rows(
        page_rank(spark.range(num_nodes).toDF("node"), graph, 7, 0.85),
        enumerate(expected.tolist()),
    )


def test_absorption_probability_with_slow_convergence_and_closed_cycles(spark):
    slow_chain = [
        (1, "a", "b", 1),
        (1, "b", "a", 2000),
        (1, "b", "goal", 1),
        (1, "b", "end", 3),
    ]
    closed_cycle_chain = [
        (2, "a", "goal", 1),
        (2, "a", "x", 1),
        (2, "x", "y", 1),
        (2, "y", "x", 1),
    ]
    edges = literal_rows(
        spark,
        slow_chain + closed_cycle_chain,
        "chain int, source string, target string, weight bigint",
    )
    assert_same_rows(
        absorption_probability(edges, "chain", "goal"),
        [(1, "a", 0.25), (1, "b", 0.25), (2, "a", 0.5)],
    )


def test_win_probabilities_match_high_power_of_transition_matrix(
    spark, awkward_dir, sample_dir
):
    for data_dir in (awkward_dir, sample_dir("sf0.001")):
        transitions = run_sql(
            data_dir,
            """WITH ${timeline}
            SELECT coalesce(lead_type_id, 1), status_name,
                lead(status_name) OVER (PARTITION BY id ORDER BY changed_at) AS next_status
            FROM timeline WHERE status_name IS NOT NULL QUALIFY status_name != next_status""",
        )
        expected = []
        for lead_type in {transition[0] for transition in transitions}:
            type_transitions = [
                transition[1:]
                for transition in transitions
                if transition[0] == lead_type
            ]
            statuses = {
                status for transition in type_transitions for status in transition
            }
            index = {
                status: i
                for i, status in enumerate(
                    ["Won", "Lost", *(statuses - {"Won", "Lost"})]
                )
            }
            counts = np.zeros((len(index), len(index)))
            for source, target in type_transitions:
                counts[index[source], index[target]] += 1
            transition_matrix = counts / np.maximum(
                counts.sum(axis=1, keepdims=True), 1
            )
            transition_matrix[:2] = np.eye(len(index))[:2]
            win_probs = np.linalg.matrix_power(transition_matrix, 2**16)[:, 0]
            expected += [
                (lead_type, s, int(counts[index[s]].sum()), float(win_probs[index[s]]))
                for s in statuses
            ]
        assert_same_rows(status_win_probability(spark, data_dir), expected)
