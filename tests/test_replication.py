"""Mixes of indexes: a known mix is found again, and no other mix comes closer."""

import itertools

import numpy as np
import pytest

from gridlake.operators.replication import best_mix, index_replication

COLUMNS = "source string, snapshot_date date, code string, row_pos int, weight_pct double"


def table(spark, indexes):
    return spark.createDataFrame([(source, None, code, i, weight) for source, held in indexes.items()
                                  for i, (code, weight) in enumerate(held)], COLUMNS)


def test_known_mix_is_found(spark):
    indexes = {"A": [("X", 50.0), ("Y", 50.0)], "B": [("Y", 20.0), ("Z", 80.0), ("Y", 900.0)], "C": [("W", 3.0)],
               # A quarter of A and three quarters of B, on another scale.
               "MIX": [("X", 1.25), ("Y", 2.75), ("Z", 6.0), ("V", None), ("U", -4.0), (None, 7.0)],
               "EMPTY": [("X", 0.0), ("Y", float("inf"))]}
    found = index_replication(table(spark, indexes)).collect()
    assert {(r.source, r.component) for r in found} == set(itertools.permutations(["A", "B", "C", "MIX"], 2))
    mix = {r.component: r for r in found if r.source == "MIX"}
    assert [mix[c].share for c in "ABC"] == pytest.approx([0.25, 0.75, 0], abs=1e-3)
    assert all(r.distance <= 1e-4 for r in mix.values())


def test_lone_and_missing_indexes_have_no_mix(spark):
    assert index_replication(table(spark, {"A": [("X", 1.0)]})).count() == 0
    assert index_replication(table(spark, {})).count() == 0


def test_no_mix_on_a_grid_comes_closer():
    random = np.random.default_rng(5)
    grid = [np.array([a, b, 20 - a - b]) / 20 for a in range(21) for b in range(21 - a)]
    for _ in range(30):
        held = random.dirichlet(np.full(12, 0.4), 4)
        held[3] = held[random.integers(1, 4)]  # sometimes two equal indexes
        shares, distance = best_mix(held[1:] @ held[1:].T, held[1:] @ held[0], held[0] @ held[0])
        assert shares.min() >= 0 and shares.sum() == pytest.approx(1)
        assert distance == pytest.approx(np.linalg.norm(held[0] - shares @ held[1:]), abs=1e-6)
        least = min(np.linalg.norm(held[0] - mix @ held[1:]) for mix in grid)
        assert distance <= max(least * 1.01, least + 1e-4)
