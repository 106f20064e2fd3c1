"""Road network jobs against plain searches on small networks and on the given one."""

from __future__ import annotations

import heapq
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse import jobs
from roadpulse.operators import graph
from roadpulse.operators.graph import detours, least_costs, rank_nodes
from roadpulse.workspace import materialize
from tests.compare import duckdb_result

LINKS = "link_id long, from_node long, to_node long, length_m double, speed_limit int, frc string, point string"


def dijkstra(links, start):
    """Least cost of every node that ``links`` (a, b, cost) reach from ``start``."""
    onward = {}
    for a, b, cost in links:
        onward.setdefault(a, []).append((b, cost))
    best, heap = {}, [(0.0, start)]
    while heap:
        cost, node = heapq.heappop(heap)
        if node not in best:
            best[node] = cost
            for b, step in onward.get(node, ()):
                heapq.heappush(heap, (cost + step, b))
    return best


def same(found, expected):
    assert found.keys() == expected.keys()
    assert all(math.isclose(found[k], expected[k], rel_tol=1e-9, abs_tol=1e-9) for k in expected)


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_least_costs_equal_dijkstra(spark, size):
    pick = random.Random(size)
    links = [(pick.randrange(60), pick.randrange(60), pick.choice([0.0, 1.5, 4.0]), pick.random()) for _ in range(110)]
    links += [(5, i, 1.0, 1.0) for i in range(60, 90)] + [(200, 5, 1.0, 1.0)]  # a busy node; one without way to it
    found = least_costs(spark.createDataFrame(links, "a long, b long, x double, y double"), 5, ["x", "y"], size).collect()
    same({r.node: r.x for r in found}, dijkstra([(a, b, x) for a, b, x, _ in links], 5))
    same({r.node: r.y for r in found}, dijkstra([(a, b, y) for a, b, _, y in links], 5))


@pytest.mark.parametrize("seed", [3, 4])
def test_detours_equal_searches_without_the_links(spark, seed):
    pick = random.Random(seed)
    links = [(pick.randrange(40), pick.randrange(40), pick.choice([0.0, 0.0, 1.5, 4.0]), pick.choice("pqr") if pick.random() < 0.5 else None) for _ in range(90)]
    links += [(0, 50, 1.0, "s"), (50, 51, 1.0, None), (51, 50, 0.0, None), (0, 60, 2.0, "p"), (0, 60, 2.0, "q")]  # a bridge; two equal ways
    before = dijkstra([x[:3] for x in links], 0)
    found = {(r.owner, r.node): (r.before, r.after) for r in detours(spark.createDataFrame(links, "a long, b long, cost double, owner string"), 0).collect()}
    assert found["s", 51] == (2.0, None)
    for owner in "pqrs":
        after = dijkstra([x[:3] for x in links if x[3] != owner], 0)
        for node, cost in before.items():
            was, now = found.get((owner, node), (cost, cost))
            assert math.isclose(was, cost) and (now is None) == (node not in after)
            assert now is None or math.isclose(now, after[node])


def test_closures_on_the_given_network(spark, sf001):
    found = {r.point: r[1:] for r in jobs.closure_impact(spark, sf001).collect()}
    assert found.keys() == {r.point for r in jobs.closure_episodes(spark, sf001).select("point").distinct().collect()}
    sql = """SELECT DISTINCT link_id, from_node, to_node, length_m / (speed_limit * 0.44704) AS s, trim(point, ' ') AS point,
             length_m >= 0 AND speed_limit > 0 AS usable FROM road_links"""
    links = list(duckdb_result(sf001, sql).itertuples(index=False))
    starts = [link.from_node for link in links]
    start = max(sorted(set(starts)), key=starts.count)
    links = [x for x in links if x.usable is True or x.usable == 1]
    before = dijkstra([(x.from_node, x.to_node, x.s) for x in links], start)
    for point, (cut_off, delayed, extra) in found.items():
        after = dijkstra([(x.from_node, x.to_node, x.s) for x in links if x.point != point], start)
        grown = [after[n] - cost for n, cost in before.items() if n in after and after[n] - cost > 1]
        assert (cut_off, delayed) == (len(before) - len(after), len(grown))
        assert math.isclose(extra, sum(grown), rel_tol=1e-9, abs_tol=1e-6)
    assert any(row[0] for row in found.values()) and any(row[1] for row in found.values())


def test_areas_add_up_to_the_timeline(spark, sf001):
    areas = jobs.congestion_areas(spark, sf001).groupBy("window_start").agg(F.sum("points").alias("points"))
    timeline = jobs.network_congestion_timeline(spark, sf001)
    congested = timeline.select("window_start", (F.col("points_congested") + F.col("points_closed")).alias("points"))
    assert sorted(areas.collect()) == sorted(congested.where("points > 0").collect())


def test_ranks_equal_those_of_a_dense_matrix(spark):
    pick = random.Random(9)
    links = [(pick.randrange(12), pick.randrange(15), pick.choice([0.5, 1.0, 3.0])) for _ in range(40)]  # 12 to 14 lead nowhere
    found = {r.node: r.rank for r in rank_nodes(spark.createDataFrame(links, "a long, b long, weight double"), rounds=6).collect()}
    nodes = sorted({x for link in links for x in link[:2]})
    step = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in links:
        step[nodes.index(b), nodes.index(a)] += weight
    onward = step.sum(axis=0)
    step = np.where(onward > 0, step / np.where(onward > 0, onward, 1), 1 / len(nodes))
    rank = np.full(len(nodes), 1 / len(nodes))
    for _ in range(6):
        rank = 0.85 * step @ rank + 0.15 / len(nodes)
    assert any(onward == 0)
    same(found, dict(zip(nodes, rank.tolist(), strict=True)))


def test_network_analysis_covers_all_junctions(spark, sf001):
    found = jobs.road_network_analysis(spark, sf001).collect()
    assert math.isclose(sum(r.traffic_share for r in found), 1)
    sizes = {}
    for r in found:
        assert r.network <= r.junction and r.links_in + r.links_out > 0
        sizes[r.network] = sizes.get(r.network, 0) + 1
    assert len(sizes) > 1 and max(sizes.values()) > len(found) / 2


def _broadcasts(monkeypatch, work) -> int:
    """How many of the tables that ``work`` writes are joined by a broadcast."""
    plans = []

    def noted(spark, df, name):
        written = materialize(spark, df, name)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return written

    monkeypatch.setattr(graph, "materialize", noted)
    plans.append(work()._jdf.queryExecution().executedPlan().toString())
    return sum("Broadcast" in plan for plan in plans)


def test_ranks_pass_no_table_through_the_driver(spark, monkeypatch):
    links = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 1, 2.0)], "a long, b long, weight double")
    assert _broadcasts(monkeypatch, lambda: rank_nodes(links, rounds=2)) == 0


def test_detours_pass_no_table_through_the_driver(spark, monkeypatch):
    links = [(1, 2, 1.0, "p"), (2, 3, 1.0, None), (1, 3, 5.0, None)]
    links = spark.createDataFrame(links, "a long, b long, cost double, owner string")
    assert _broadcasts(monkeypatch, lambda: detours(links, 1)) == 0
