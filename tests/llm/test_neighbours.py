"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from retailcycle.llm.neighbours import near_duplicate_vectors, recall


def test_equals_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(2)
    rows: list[tuple] = []
    for size in [1] * 150 + [2] * 40 + [5] * 10 + [60]:
        centre = rng.standard_normal(32)
        for _ in range(size):
            rows.append((len(rows), [float(x) for x in centre + rng.normal(0, 0.12, 32)], int(size) % 3))
    rows += [(len(rows) + k, rows[3][1], rows[3][2]) for k in range(4)]
    usable = len(rows)
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31]
    rows += [(usable + k, vector, 1) for k, vector in enumerate(odd)]
    rows += [(len(rows), rows[3][1], None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)
    found = near_duplicate_vectors(frame, size=8)

    unit = np.array([row[1] for row in rows[:usable]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([row[2] for row in rows[:usable]])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    component = np.arange(usable)
    for _ in range(usable):
        component = np.array([component[linked[i]].min() for i in range(usable)])
    expected = {i: (int(linked[i].sum()) - 1, int(component[i]), bool(component[i] == i)) for i in range(usable)}
    expected |= {i: (0, i, True) for i in range(usable, len(rows))}
    assert {row.vec_id: (row.n_links, row.component_id, row.kept) for row in found.collect()} == expected
    assert recall(frame, found, every=3) == 1.0


def test_versions_with_more_copies_than_a_list_holds_are_linked(spark):
    rng = np.random.default_rng(5)
    centre = rng.standard_normal(64)
    versions = [centre + rng.normal(0, 0.09, 64) for _ in range(20)]
    vectors = np.array([version + rng.normal(0, 0.001, 64) for version in versions for _ in range(12)])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    assert (unit @ unit.T).min() >= 0.98
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = near_duplicate_vectors(frame, size=8).collect()
    assert {(row.n_links, row.component_id) for row in found} == {(239, 0)}
    assert [row.vec_id for row in found if row.kept] == [0]


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
