import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratelake.llm.hard_negatives import Windows, mine_negatives
from ratelake.llm.hilbert import hilbert_keys

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def slow_negatives(rows, every, w):
    """The same search by scoring all pairs."""
    usable = [
        (i, [math.floor(256 * x) for x in v], c)
        for i, v, c, _ in rows
        if None not in (i, v, c) and all(x is not None and math.isfinite(x) for x in v)
    ]
    dot = lambda a, b: sum(x * y for x, y in itertools.zip_longest(a, b, fillvalue=0))
    result = set()
    for anchor, vector, label in usable:
        if anchor % every:
            continue
        others = [(-dot(vector, v), i, c) for i, v, c in usable if i != anchor]
        positives = sorted((s, i) for s, i, c in others if c == label)[: w.positives]
        for score, positive in positives:
            inside = sorted(
                (s, i) for s, i, c in others
                if c != label and -w.low * score <= -100 * s <= -w.high * score
            )
            for rank, (s, i) in enumerate(inside[: w.negatives], 1):
                result.add((anchor, positive, rank, i, -score, -s))
    return result


def vectors(n, width, seed):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(5)]
    rows = []
    for i in rng.sample(range(10 * n), n):
        centre = rng.choice(centres)
        vector = [float(np.float32(c + rng.gauss(0, 0.5))) for c in centre]
        rows.append((i, vector, rng.choice([0, 0, 1, 2]), "extra"))
    return rows


@pytest.mark.parametrize("width, block_rows, seed", [(3, 16, 1), (8, 50, 2), (20, 1000, 3)])
def test_equals_scoring_all_pairs(spark, width, block_rows, seed):
    rows = vectors(400, width, seed)
    ids = iter(range(10_000, 20_000))
    same = rows[0][1]
    rows += [(next(ids), same, i % 2, None) for i in range(60)]  # ties
    rows += [
        (next(ids), None, 1, None),
        (next(ids), same, None, None),
        (next(ids), [None, *same[1:]], 1, None),
        (next(ids), [float("nan"), *same[1:]], 1, None),
        (next(ids), [float("-inf"), *same[1:]], 1, None),
        (next(ids), same[:2], 1, None),
        (next(ids), [], 1, None),
        (None, same, 1, None),
    ]
    windows = Windows()
    got = mine_negatives(
        spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("vec_id") % 20 == 0, block_rows=block_rows
    )
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got))
    assert set(got) == slow_negatives(rows, 20, windows)


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 1, None)], [(0, [1.0], 1, None)], [(0, None, 1, None)]])
def test_nothing_to_find(spark, rows):
    assert mine_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 2 == 0).count() == 0


def test_repeated_ids(spark):
    rows = [(0, [1.0, 0.0], 1, None), (0, [1.0, 0.0], 1, None), (1, [1.0, 0.1], 1, None), (2, [0.8, 0.0], 2, None)]
    got = mine_negatives(spark.createDataFrame(rows + rows[3:], SCHEMA), F.col("vec_id") == 0).collect()
    assert [(r["positive_id"], r["rank"], r["negative_id"]) for r in sorted(got)] == [(1, 1, 2), (1, 2, 2)]


@pytest.mark.parametrize("axes, bits", [(2, 3), (3, 2), (4, 1), (1, 4)])
def test_the_curve_passes_each_cell_once_and_never_jumps(axes, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys.tolist()) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
