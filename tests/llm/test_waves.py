"""Tests for iterative score propagation over a graph and extrapolation of its residuals."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pullscribe.llm.waves import Spread, link_lists, smallest_mix
from pullscribe.sources.scratch import cached
from tests.support import create_df


def make_decaying_waves(decay_rates: list[float]) -> np.ndarray:
    return np.array(decay_rates) ** np.arange(6)[:, None]


@pytest.mark.parametrize("scale", [1e-100, 1.0, 1e100])
def test_extrapolation_cancels_residuals_with_different_decay_rates(scale):
    waves = make_decaying_waves([0.85, -0.85, 0.6]) * scale
    weights = smallest_mix(waves @ waves.T)
    assert (
        weights.sum() == pytest.approx(1)
        and np.abs(weights @ waves).max() < 1e-9 * scale
    )


@pytest.mark.parametrize("waves", [make_decaying_waves([0.0]), np.zeros((6, 1))])
def test_skips_extrapolation_when_last_residual_is_zero(waves):
    assert smallest_mix(waves @ waves.T).tolist() == [0, 0, 0, 0, 0, 1]


def test_converges_in_one_extrapolated_pass_on_cycles_of_different_lengths(spark):
    cycles = [[0, 2], [4, 6, 8, 10, 12], [1, 3, 5, 7, 9, 11, 13]]
    edges = [pair for cycle in cycles for pair in zip(cycle, [*cycle[1:], cycle[0]])]
    seeds_df = create_df(
        spark, "node long, wave double", [(cycle[0], 1.0) for cycle in cycles]
    )
    with cached(
        link_lists(create_df(spark, "node long, target long", edges), 0.85)
    ) as adjacency_df:
        state = Spread.start(seeds_df, adjacency_df, 0.85).advance()
    scores = dict(state.arrived().groupBy("node").agg(F.sum("value")).collect())
    expected = {
        node: 0.85**n / (1 - 0.85 ** len(cycle))
        for cycle in cycles
        for n, node in enumerate(cycle)
    }
    assert (
        scores == pytest.approx(expected)
        and max(state.to_come) < 1e-9
        and state.is_closed
    )
