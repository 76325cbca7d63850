"""Scores from subset sums, and the mined rows, against plain versions."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from geostrata.llm import hard_negatives


def test_scores_are_exact():
    draw = np.random.default_rng(1)
    a, b = draw.integers(-300, 300, (5, 16)), draw.integers(-300, 300, (9, 16))
    planes = hard_negatives.bit_planes(b, 10)
    assert (hard_negatives.whole_numbers(planes) == b).all()
    assert (hard_negatives.scores(hard_negatives.subset_sums(a, np.int64), planes) == b @ a.T).all()


def test_mined_rows_match_all_pairs(spark):
    draw = random.Random(2)
    rows = [(i, [draw.gauss(0.3, 0.4) for _ in range(10)], draw.choice([0, 1, 2, None])) for i in range(300)]
    rows += [(i, rows[i % 7][1], i % 2) for i in range(300, 340)]
    rows += [(340, None, 1), (341, [math.nan] * 10, 1), (342, [None] * 10, 1), (343, [math.inf] * 10, 0), (344, [1.0, 2.0], 1), (345, [], 1)]
    table = spark.createDataFrame([(*r, "aside") for r in rows], "vec_id long, embedding array<float>, label int, score string")
    found = hard_negatives.mine(table.repartition(6), F.col("vec_id") % 10 == 0).collect()

    usable = {k: ([math.floor(256 * float(np.float32(x))) for x in v], y) for k, v, y in rows
              if y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for a, (va, ya) in usable.items():
        if a % 10:
            continue
        score = {k: sum(x * y for x, y in zip(va, v)) for k, (v, _) in usable.items() if k != a}
        order = sorted(score, key=lambda k: (-score[k], k))
        for p in [k for k in order if usable[k][1] == ya][:5]:
            near = [k for k in order if usable[k][1] != ya and 50 * score[p] <= 100 * score[k] <= 95 * score[p]][:3]
            expected += [(a, p, i + 1, k, score[p], score[k]) for i, k in enumerate(near)]
    assert len(expected) > 100 and sorted(map(tuple, found)) == sorted(expected)


def test_nothing_to_mine(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine(empty, F.col("vec_id") % 10 == 0).count() == 0
