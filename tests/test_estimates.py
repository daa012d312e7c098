"""Jobs without an exact SQL statement, checked against brute force or their error bounds."""

import os

import numpy as np
import pandas as pd
import pytest

from fleetlake.plans import jobs
from fleetlake.plans.expected_sql import BRONZE_CTE, SILVER_CTE, SPACES
from tests.compare import duckdb_result
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_dir(), "sf0.01")


def _speeds(folder):
    return duckdb_result(folder, f"WITH {SILVER_CTE} SELECT velocity FROM silver WHERE velocity IS NOT NULL")[
        "velocity"
    ].to_numpy(dtype=float)


def _cont(v, q):
    return float(np.quantile(v, q, method="linear"))


def test_robust_threshold_brute_force(spark, folder):
    v = _speeds(folder)
    k, current = 0, v
    while True:
        t = 2 * _cont(current, 0.95)
        k += 1
        nxt = current[current <= t]
        if len(nxt) == len(current):
            break
        current = nxt
    got = jobs.robust_velocity_threshold(spark, folder).first()
    assert got.threshold == pytest.approx(t)
    assert (got.iterations, got.kept, got.removed) == (k, len(current), len(v) - len(current))


def test_approx_threshold_within_rank_error(spark, folder):
    v = _speeds(folder)
    got = jobs.approx_velocity_threshold(spark, folder).first()
    assert got.velocities == len(v)
    assert 2 * _cont(v, 0.94) <= got.threshold <= 2 * _cont(v, 0.96)


def test_approx_distinct_within_bound(spark, folder):
    exact = duckdb_result(
        folder, f'WITH {SILVER_CTE} SELECT "date", "hour", count(DISTINCT vin) AS n FROM silver GROUP BY ALL'
    )
    def key(x):
        return None if x is None or x is pd.NA or (isinstance(x, float) and x != x) else x

    exact = {(key(r.date), None if key(r.hour) is None else int(r.hour)): r.n for r in exact.astype(object).itertuples()}
    got = jobs.approx_distinct_vehicles_per_hour(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        n = exact[(r.date.isoformat() if r.date else None, r.hour)]
        assert abs(r.vehicles_estimate - n) <= (2 if n < 40 else 0.05 * n)


def test_heavy_hitters_bounds(spark, folder):
    counts = duckdb_result(folder, "SELECT vin, count(*) AS n FROM vehicle_messages GROUP BY vin")
    total = int(counts["n"].sum())
    got = {r.vin: r for r in jobs.approx_heavy_hitters(spark, folder).collect()}
    exact = {r.vin if isinstance(r.vin, str) else None: int(r.n) for r in counts.itertuples()}
    for vin, n in exact.items():
        if n > 0.01 * total:
            assert vin in got
        if n < 0.005 * total:
            assert vin not in got
    for vin, r in got.items():
        assert r.total == total and abs(r.messages_estimate - exact[vin]) <= 0.005 * total


def test_manufacturer_quantiles_within_rank_error(spark, folder):
    df = duckdb_result(folder, f"WITH {SILVER_CTE} SELECT manufacturer, velocity FROM silver WHERE velocity IS NOT NULL")
    groups = {k: g["velocity"].to_numpy(dtype=float) for k, g in df.groupby("manufacturer", dropna=False)}
    got = jobs.approx_manufacturer_quantiles(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        v = groups[r.manufacturer] if r.manufacturer is not None else next(
            g for k, g in groups.items() if not isinstance(k, str))
        assert r.velocities == len(v)
        for q, est in ((0.5, r.p50_estimate), (0.95, r.p95_estimate)):
            assert _cont(v, max(0.0, q - 0.01)) <= est <= _cont(v, min(1.0, q + 0.01))


def test_classifier_auc_on_held_out(spark):
    # The smaller scales hold no 'confirmed' verdict, so the bound is measured on sf0.1.
    folder = os.path.join(data_dir(), "sf0.1")
    scores = {r.vin: r.score for r in jobs.anomaly_classifier(spark, folder).collect()}
    assert all(0.0 <= s <= 1.0 for s in scores.values())
    reviews = duckdb_result(
        folder,
        f"""WITH k AS (SELECT upper(trim(vin, {SPACES})) AS key, reviewed_at, review_id,
                 lower(trim(trim(verdict), {SPACES})) AS v FROM anomaly_reviews)
           SELECT key, arg_max(v, (reviewed_at, review_id)) AS v, min(reviewed_at) AS first FROM k GROUP BY key""",
    )
    labelled = reviews[reviews["v"].isin(["confirmed", "dismissed"]) & reviews["key"].isin(list(scores))]
    held = labelled[labelled["first"] >= 1774396800 * 1_000_000]
    pool = held if min((held["v"] == "confirmed").sum(), (held["v"] == "dismissed").sum()) >= 20 else labelled
    pos = [scores[k] for k in pool[pool["v"] == "confirmed"]["key"]]
    neg = [scores[k] for k in pool[pool["v"] == "dismissed"]["key"]]
    auc = np.mean([1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg])
    assert auc >= 0.75


def test_stop_clusters_brute_force(spark, folder):
    df = duckdb_result(
        folder,
        f"""WITH {SILVER_CTE} SELECT vin, "timestamp", latitude, longitude FROM silver
            WHERE velocity = 0 AND "timestamp" IS NOT NULL AND latitude BETWEEN -90 AND 90
              AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)""",
    )
    df["cell"] = list(zip(np.floor(df.latitude / 0.001).astype(int), np.floor(df.longitude / 0.001).astype(int)))
    df["day"] = df["timestamp"] // 86_400_000
    stats = df.groupby("cell").agg(vehicles=("vin", "nunique"), days=("day", "nunique"), stops=("vin", "size"))
    want = {c: int(r.stops) for c, r in stats.iterrows() if r.vehicles >= 2 or r.days >= 2}
    got = {(r.cell_lat, r.cell_lon): r.stops for r in jobs.stop_location_clusters(spark, folder).collect()}
    assert got == want


def test_partition_counts_cover_bronze(spark, folder):
    bronze = duckdb_result(folder, f"WITH {BRONZE_CTE} SELECT count(*) AS n FROM bronze")["n"][0]
    got = jobs.partition_counts(spark, folder).agg({"bronze_rows": "sum"}).first()[0]
    assert got == bronze
