"""Test curriculum targets against reference water-filling, and positions against the schedules."""

from collections import Counter
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import size

from broadsheet.llm.curriculum import Curriculum, Schedule
from tests.helpers import assert_same_rows, get_executed_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, words_of

DOCUMENT_WITH_SOURCE_SCHEMA = "doc_id bigint, text string, source string"


def compute_target_sizes(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets, budget = (
        dict(zip(names, cycle([5, 2, 1]))),
        {},
        1.5 * sum(sizes.values()),
    )
    while True:
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [name for name in shares if shares[name] > 2 * sizes[name]]
        if not capped_sources:
            return targets | shares
        for name in capped_sources:
            targets[name], budget = 2 * sizes[name], budget - 2 * sizes[name]
            del weights[name]


def test_sampled_size_per_source_is_within_half_a_document_of_target(frame):
    counts = {
        "hot": 600,
        "": 3,
        "B": 40,
        "a": 200,
        "ø": 90,
        "😀": 5,
        "\uffee": 60,
        None: 120,
    }
    rows = [
        (doc_id, generate_text(doc_id % 30, doc_id), source)
        for source, count in counts.items()
        for doc_id in range(count)
    ]
    rows += (
        [(None, text, "odd") for text in EDGE_CASE_TEXTS[:-1]]
        + [(1, None, "wordless")]
        + rows[:50]
    )
    docs = frame(DOCUMENT_WITH_SOURCE_SCHEMA, rows)
    result = Curriculum(docs).plan()
    plan_rows = result.collect()

    source_sizes, sampled_sizes = Counter(), Counter()
    for row in plan_rows:
        source_sizes[row.source] += len(words_of(row.text))
        sampled_sizes[row.source] += row.taken
    targets = compute_target_sizes(source_sizes)
    assert_same_rows([row[:3] for row in plan_rows], rows)
    for row in plan_rows:
        assert (row.size, row.source_size) == (
            len(words_of(row.text)),
            source_sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        assert abs(sampled_sizes[row.source] - row.target) <= 20
    assert_same_rows(Curriculum(docs.repartition(7)).plan(), plan_rows)
    assert "Python" not in get_executed_plan(
        result
    ) and "SinglePartition" not in get_executed_plan(result)


def test_training_order_follows_schedules(frame):
    rows = [
        (doc_id, generate_text(10, doc_id), source)
        for source in "xyz"
        for doc_id in range(400)
    ]
    source_schedules = {
        "x": Schedule((0, 2), (1, 0)),
        "z": Schedule((0, 0), (0.75, 0), (0.75, 4), (1, 4)),
    }
    result = Curriculum(
        frame(DOCUMENT_WITH_SOURCE_SCHEMA, rows),
        [Schedule((0, 0), (1, 2))],
        source_schedules,
    ).training_order()
    samples = result.collect()
    assert [row.position for row in samples] == sorted(row.position for row in samples)
    assert "rangepartitioning" in get_executed_plan(result)

    cdfs = {"x": lambda t: 2 * t - t**2, "y": lambda t: t**2, "z": lambda t: 4 * t - 3}
    for source, cdf in cdfs.items():
        source_rows = [row for row in samples if row.source == source]
        cdf_values = [cdf(row.position) for row in source_rows]
        np.testing.assert_allclose(cdf_values, (np.arange(600) + 0.5) / 600)
        assert [row.epoch for row in source_rows] == [0] * 400 + [1] * 200
        assert len({row.doc_id for row in source_rows[:400]}) == 400


def test_excess_budget_is_capped_at_max_epochs(frame):
    docs = frame(
        DOCUMENT_WITH_SOURCE_SCHEMA, [(1, "a b", "x"), (2, "c", "y"), (3, "d", "off")]
    )
    plan = Curriculum(
        docs, named={"off": Schedule((0, 0), (1, 0))}, budget=9, max_epochs=3
    ).plan()
    assert_same_rows(
        plan.select("doc_id", "taken", size("positions")),
        [(1, 6, 3), (2, 3, 3), (3, 0, 0)],
    )


@pytest.mark.parametrize(
    "knots", [[(0, 1), (0.5, 1)], [(0, 1), (1, -1)], [(0, 1), (2, 1), (1, 1)]]
)
def test_rejects_invalid_schedules(knots):
    with pytest.raises(ValueError):
        Schedule(*knots)
