"""Hard negatives against a full sort of all scores, over made-up vectors."""

import math
import random

import pytest
from pyspark.sql import functions as F

from candela.llm import negatives


def expected(rows, anchors, n_positives=5, n_negatives=3):
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows}
    out = set()
    for a in anchors & set(rows):
        label, vector = rows[a]
        score = {i: sum(x * y for x, y in zip(vector, v)) for i, (_, v) in rows.items()}
        order = sorted(rows, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and rows[i][0] == label][:n_positives]:
            fits = [i for i in order if rows[i][0] != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(fits[:n_negatives])}
    return out


@pytest.mark.parametrize("components", [negatives.BLOCK_COMPONENTS, 40])
def test_equals_full_sort(spark, monkeypatch, components):
    monkeypatch.setattr(negatives, "BLOCK_COMPONENTS", components)
    choose = random.Random(5)
    rows = [(i, choose.choice([0, 1, 1, 2]), [choose.choice([-0.1, 0.2, 0.25, 0.5, 0.3]) for _ in range(4)]) for i in range(70)]
    rows += [(100, 7, [0.5] * 4), (101, 8, [9.0, 0.1]), (102, 8, []), (103, 0, [-1.0, -1.0, -1.0, -1.0]), (104, 1, [0.2] * 4), (105, 1, [0.2] * 4)]
    unfit = [(200, None, [0.5] * 4), (201, 1, None), (202, 1, [0.5, None]), (203, 1, [float("nan")] * 4), (204, 0, [float("inf"), 0.0]), (None, 1, [0.3] * 4)]
    again = [(104, 1, [0.2] * 4), (0, 3, [0.9] * 4)]  # the same row, and one that shares an id with a lesser label
    table = spark.createDataFrame([(i, c, v, "x", 1) for i, c, v in rows + unfit + again], "vec_id bigint, label int, vector array<float>, score string, slot int")
    anchors = {i for i, _, _ in rows if i % 5 == 0 or i > 100}
    found = negatives.mine_hard_negatives(table.repartition(3), F.col("vec_id").isin(list(anchors)))
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) > 50
    assert set(got) == expected([(i, c, [float(x) for x in v]) for i, c, v in rows], anchors)


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id bigint, label int, vector array<float>")
    assert negatives.mine_hard_negatives(table, F.col("vec_id") % 2 == 0).collect() == []
