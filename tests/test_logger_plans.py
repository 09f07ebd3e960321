"""Comparisons between loggers, and between exports and stored points, against DuckDB SQL and plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest

from heatwatch.plans import logger_clocks, sensor_drift
from tests.compare import assert_same, duck, spark_rows


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_clock_shifts_match_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert_same(logger_clocks.logger_clock_shift(spark, folder), duck(folder), logger_clocks.LOGGER_CLOCK_SHIFT_SQL)


def cost(offsets, starts):
    ends = [*starts[1:], len(offsets)]
    return sum(((offsets[a:b] - offsets[a:b].mean()) ** 2).sum() + sensor_drift.SEGMENT_COST for a, b in zip(starts, ends, strict=True))


def test_segments_are_the_cheapest_split():
    rng = random.Random(2)
    for _ in range(60):
        x = np.array([rng.choice([0, 0, 2.5, -2]) + rng.random() for _ in range(rng.randrange(1, 10))])
        splits = [[0, *(i for i in range(1, len(x)) if mask >> i & 1)] for mask in range(0, 1 << len(x), 2)]
        found = sensor_drift.segment_starts(x)
        assert cost(x, found) == pytest.approx(min(cost(x, s) for s in splits))
        assert sensor_drift.segment_starts(x + 1000) == found


def test_offsets_match_sql_and_segments_cover_them(spark, data_root):
    folder = f"{data_root}/sf0.01"
    offsets = sensor_drift.daily_offsets(sensor_drift.finite_readings(spark, folder))
    assert_same(offsets, duck(folder), sensor_drift.DAILY_OFFSETS_SQL)
    days, last = {}, {}
    for record, _, date, offset in spark_rows(offsets):
        days.setdefault(record, {})[date] = offset
    for r in sorted(sensor_drift.logger_offset_changes(spark, folder).collect(), key=lambda r: (r.record_name, r.start_date)):
        inside = [x for d, x in days[r.record_name].items() if str(r.start_date) <= d <= str(r.end_date)]
        assert (r.days, r.mean_offset) == (len(inside), pytest.approx(np.mean(inside), abs=1e-5))
        assert r.change == (pytest.approx(r.mean_offset - last[r.record_name]) if r.record_name in last else None)
        last[r.record_name] = r.mean_offset
    assert last.keys() == days.keys()
