"""Hotspot zones against recursive SQL; clusters and forecasts against brute force."""

import numpy as np
import pytest

from roadlens import queries
from roadlens.operators import forecast


def test_forecast_recovers_trend_and_season(spark):
    # Made-up monthly counts: 10 + 2 t plus a +5 bump every January, for 36 months.
    rows = []
    for t in range(36):
        y, mo = 2020 + t // 12, t % 12 + 1
        n = 10 + 2 * t + (5 if mo == 1 else 0)
        rows += [("A", y, mo)] * n
    inc = spark.createDataFrame(rows, "area_name string, year int, month int")
    got = forecast.forecast_counts(inc, horizon=3).collect()
    assert [(r.year, r.month) for r in got] == [(2023, 1), (2023, 2), (2023, 3)]
    t = np.arange(36)
    y = 10 + 2 * t + 5 * (t % 12 == 0)
    b, a = np.polyfit(t, y, 1)
    resid = y - (a + b * t)
    season = [resid[t % 12 == k].mean() for k in range(12)]
    for r, tt in zip(got, (36, 37, 38)):
        assert r.forecast == pytest.approx(a + b * tt + season[tt % 12], abs=1e-6)
        assert r.history_months == 36


def test_forecast_matches_numpy_per_area(spark, small_dir):
    inc = queries.incidents(spark, small_dir)
    series = forecast.area_month_series(inc).toPandas()
    got = queries.collision_forecast(spark, small_dir).toPandas()
    last = series.m.max()
    for area, grp in series.groupby("area_name"):
        grp = grp.sort_values("m")
        t = (grp.m - grp.m.min()).to_numpy(dtype=float)
        y = grp.incident_count.to_numpy(dtype=float)
        b, a = np.polyfit(t, y, 1) if len(t) > 1 else (0.0, y.mean())
        resid = y - (a + b * t)
        moy = grp.m.to_numpy() % 12
        rows = got[got.area_name == area].sort_values(["year", "month"])
        for h, r in enumerate(rows.itertuples(), start=1):
            m = last + h
            s = resid[moy == m % 12].mean() if (moy == m % 12).any() else 0.0
            assert r.forecast == pytest.approx(max(0.0, a + b * (m - grp.m.min()) + s), abs=1e-6)
