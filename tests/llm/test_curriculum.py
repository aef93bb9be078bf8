import math
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.expected import assert_same_rows
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, table
from tractmark.llm import queries
from tractmark.llm.curriculum import Curriculum
from tractmark.llm.tables import document_key

SCHEMA = "doc_id long, text string, source string"


def reference_mix(queues: dict[str, list], schedules: dict[str, tuple]) -> list[tuple]:
    """Return each draw's (doc_id, size) in training order, using per-source queues and a fine time grid."""
    times = np.linspace(0, 1, 200_001)
    rates = {
        name: np.interp(times, np.linspace(0, 1, len(knots)), knots)
        for name, knots in schedules.items()
    }
    cum_demand = {
        name: np.append(0, np.cumsum(rate[1:] + rate[:-1]))
        for name, rate in rates.items()
    }
    sizes, capped = {
        name: sum(size for _, size in queue) for name, queue in queues.items()
    }, {}
    while True:
        weights = {name: cum_demand[name][-1] for name in sizes.keys() - capped}
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(weights.values())
        if not (
            over_cap := [
                name for name in weights if scale * weights[name] > 3 * sizes[name]
            ]
        ):
            break
        capped |= {name: 3 * sizes[name] for name in over_cap}
    draws = []
    for name, queue in queues.items():
        target = capped.get(name) or scale * weights[name]
        offset = 0
        for doc_id, size in queue * 3:
            if (fraction := (offset + size / 2) / target) < 1:
                draws.append(
                    (
                        np.interp(
                            fraction * cum_demand[name][-1], cum_demand[name], times
                        ),
                        doc_id,
                        size,
                    )
                )
            offset += size
    return [draw[1:] for draw in sorted(draws)]


def test_source_mix_matches_reference(spark):
    rng = random.Random(0)
    sources = rng.choices("abcde", [1, 9, 20, 8, 12], k=300)
    rows = [
        (doc_id, "x " * rng.randint(1, 400), source)
        for doc_id, source in enumerate(sources)
    ]
    documents = table(spark, SCHEMA, rows)
    queues = {source: [] for source in "abcde"}
    for row in documents.orderBy(F.xxhash64(document_key(), F.lit(0))).collect():
        queues[row.source].append((row.doc_id, len(row.text.split())))
    expected = reference_mix(queues, dict(zip("abcde", queries.SOURCE_SCHEDULES * 2)))
    positions = accumulate((size for _, size in expected), initial=0)
    draws = queries.source_curriculum(documents).draws().orderBy("position")
    assert draws.select("doc_id", "position").collect() == [
        (draw[0], pos) for draw, pos in zip(expected, positions)
    ]


def test_source_targets_match_reference_sql_and_are_met(spark, data_dir, duck):
    usage = queries.source_mix(spark, data_dir)
    targets = usage.select("source", "source_size", "target").distinct().toArrow()
    assert_same_rows(targets, pa.table(duck.sql(queries.SOURCE_TARGETS_SQL)))
    for _, group in usage.toPandas().groupby("source"):
        assert abs(group.taken.sum() - group.target.iloc[0]) <= group["size"].max() / 2


def test_capped_sources_redistribute_excess_and_draws_are_deterministic(spark):
    rows = [
        (0, "x " * 10, "B"),
        (1, "x\ty\n" * 700, "a"),
        (2, None, "b"),
        (3, " ", "b"),
        (4, "", None),
    ]
    rows += [(5, "x " * 300_000, "é"), *[(6, "x y", None)] * 2, (None, "x " * 96, None)]
    documents = table(spark, SCHEMA, rows)
    curriculum = queries.source_curriculum(documents)
    usage = curriculum.usage().collect()
    assert len(usage) == len(rows)
    targets = {row.source: row.target for row in usage}
    assert targets == {"B": 30, "a": 4_200, "b": 0, "é": 296_980, None: 300}
    assert all(row.taken == (1 if row.source == "é" else 3) * row.size for row in usage)

    draws = curriculum.draws().orderBy("position").collect()
    assert (
        draws
        == queries.source_curriculum(documents.repartition(5))
        .draws()
        .orderBy("position")
        .collect()
    )
    ordered = curriculum.in_training_order()
    assert ordered.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMN_NAMES]
    assert [row.doc_id for row in ordered.collect()] == [draw.doc_id for draw in draws]


def test_draw_times_follow_cumulative_schedule_weights(spark):
    sources = ["rising", "late", "steady", "unscheduled"]
    rows = [(doc_id, "ten words " * 5, sources[doc_id % 4]) for doc_id in range(400)]
    weights = [("rising", [0.0, 4.0]), ("late", [None, -1.0, 4.0]), ("steady", [1.0])]
    schedules = spark.createDataFrame(weights, "source string, weights array<double>")
    draws = (
        Curriculum(table(spark, SCHEMA, rows), schedules)
        .draws()
        .orderBy("position")
        .collect()
    )

    counts = Counter(draw.source for draw in draws)
    assert counts == {"rising": 200, "late": 100, "steady": 100}
    assert [draw.position for draw in draws] == list(accumulate([10] * 399, initial=0))
    inverse_cdfs = {
        "rising": math.sqrt,
        "late": lambda q: (1 + math.sqrt(q)) / 2,
        "steady": float,
    }
    for source, count in counts.items():
        source_draws = [draw for draw in draws if draw.source == source]
        expected_times = [
            inverse_cdfs[source]((index + 0.5) / count) for index in range(count)
        ]
        assert [draw.time for draw in source_draws] == pytest.approx(expected_times)
        assert len({draw.doc_id for draw in source_draws[:100]}) == 100
