"""Test ordered scans over split groups against standard window functions."""

import random

import pytest
from pyspark.sql import functions as F

from leadhouse.operators import ordered
from leadhouse.operators.ordered import OrderedGroups
from leadhouse.operators.shaping import literal_rows
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def rows(spark):
    """Build skewed data with two hot keys (one null). `at` is null in half the rows, and `rare` in entire pieces."""
    rng = random.Random(0)
    data = [
        (
            rng.choice([7, None, rng.randrange(200)]),
            rng.choice([None, rng.randrange(50)]),
            row_id,
            rng.choice([None, rng.randrange(-9, 99)]),
            row_id if rng.random() < 0.004 else None,
        )
        for row_id in range(3000)
    ]
    return literal_rows(spark, data, "key int, at int, id int, amount int, rare int")


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("piece_rows", [1, 64, 10**6])
def test_scans_match_window_functions(rows, monkeypatch, piece_rows, keys):
    monkeypatch.setattr(ordered, "PIECE_ROWS", piece_rows)
    groups = OrderedGroups.of(rows, keys, ["at", "id"])
    assert groups.is_cut == (piece_rows < 3000)
    actual = groups.where("id % 5 != 0").with_scans(
        a=ordered.row_number(),
        b=ordered.running_sum("amount", inclusive=False),
        c=ordered.running_sum("amount", backward=True),
        d=ordered.max_before("amount"),
        e=ordered.forward_fill("rare"),
        f=ordered.backward_fill("rare"),
        g=ordered.lag_row("amount"),
        h=ordered.lead_row("amount"),
    )
    window = f"PARTITION BY {', '.join(keys) or 'true'} ORDER BY at, id"
    preceding = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    following = "ROWS BETWEEN 0 FOLLOWING AND 3000 FOLLOWING"
    expected = rows.where("id % 5 != 0").selectExpr(
        "*",
        f"row_number() OVER ({window})",
        f"coalesce(sum(amount) OVER ({window} {preceding}), 0)",
        f"coalesce(sum(amount) OVER ({window} {following}), 0)",
        f"max(amount) OVER ({window} {preceding})",
        f"last(rare, true) OVER ({window})",
        f"first(rare, true) OVER ({window} {following})",
        f"lag(struct(amount)) OVER ({window})",
        f"lead(struct(amount)) OVER ({window})",
    )
    assert_same_rows(actual.rows, expected)


def test_piece_size_stays_below_twice_the_target(rows, monkeypatch):
    monkeypatch.setattr(ordered, "PIECE_ROWS", 64)
    piece_sizes = (
        OrderedGroups.of(rows, ["key"], ["at", "id"])
        .pieces.groupBy("key", "_piece")
        .count()
    )
    assert piece_sizes.agg(F.max("count")).first()[0] < 2 * 64


def test_piece_count_is_bounded_by_max_cuts(rows, monkeypatch):
    monkeypatch.setattr(ordered, "PIECE_ROWS", 1)
    monkeypatch.setattr(ordered, "MAX_CUTS", 10)
    groups = OrderedGroups.of(rows, [], ["id"])
    assert 1 < groups.pieces.select("_piece").distinct().count() <= 11
    assert (
        groups.with_scans(place=ordered.row_number())
        .rows.where("place = id + 1")
        .count()
        == 3000
    )
