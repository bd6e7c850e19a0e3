"""Shifts, dependencies and file profiles against plain recounts."""

import math
import random

import numpy as np
import pytest
from ticketlake.operators.regimes import cheapest_cut


def _every_cut(n, least):
    yield []
    for first in range(least, n - least + 1):
        for more in _every_cut(n - first, least):
            yield [first, *[first + m for m in more]]


def test_cut_is_the_cheapest_of_all():
    rng = random.Random(4)
    for _ in range(150):
        counts = np.array([rng.choice((0, 1, 5, 40, 300)) for _ in range(rng.randint(6, 13))])
        if rng.random() < 0.4:
            counts = np.repeat(counts[:4], 3)
        x = np.log1p(counts)

        def cost(cut):
            runs = np.split(x, cut)
            return sum(((r - r.mean()) ** 2).sum() + 1 for r in runs)

        cuts = list(_every_cut(len(counts), 3))
        least = min(map(cost, cuts))
        assert cheapest_cut(counts) == min((len(c), c) for c in cuts if cost(c) <= least + 1e-9)[1]
    assert cheapest_cut(np.full(36, 80)) == []
    assert cheapest_cut(np.array([10] * 20 + [100] * 16)) == [20]
