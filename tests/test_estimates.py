"""Estimates and identity groups against exact answers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from policyflow.operators import graph
from policyflow.plans import catalog


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_clients_within_bound(spark, folder):
    est = {r[0]: (r[1], r[2]) for r in catalog.approx_distinct_clients_by_insurer(spark, folder).collect()}
    exact = {r[0]: r[1] for r in catalog.clean_advanced_profile(spark, folder).groupBy("Nombre_Aseguradora")
             .agg(F.count_distinct("Nombre_Cliente")).collect()}
    for k, (rows, approx) in est.items():
        n = exact[k]
        assert approx <= rows
        assert abs(approx - n) <= (1 if n < 20 else 0.05 * n), k


def test_quantile_ranks_within_one_percent(spark, folder):
    got = catalog.amount_quantiles_by_insurer(spark, folder).collect()
    values = {}
    for r in catalog.clean_advanced_profile(spark, folder).select("Nombre_Aseguradora", "Monto_Poliza").collect():
        m = r["Monto_Poliza"]
        if m is not None and math.isfinite(m):
            values.setdefault(r["Nombre_Aseguradora"], []).append(m)
    for r in got:
        vals = sorted(values[r["Nombre_Aseguradora"]])
        assert r["Valores"] == len(vals)
        assert r["P50"] <= r["P90"] <= r["P99"]
        for q, v in [(0.5, r["P50"]), (0.9, r["P90"]), (0.99, r["P99"])]:
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(vals))


def _union_find(pairs, names):
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_policy = {}
    for p, n in pairs:
        by_policy.setdefault(p, []).append(n)
    for members in by_policy.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in names}


def test_identity_groups_long_chain(spark):
    # A made-up chain of 40 names linked pairwise by policies, plus a lone name.
    names = [f"N{i:03d}" for i in range(40)] + ["Z"]
    pairs = [(f"P{i}", names[i]) for i in range(39)] + [(f"P{i}", names[i + 1]) for i in range(39)]
    p = spark.createDataFrame(pairs, "policy string, name string")
    n = spark.createDataFrame([(x,) for x in names], "name string")
    got = {r["name"]: r["label"] for r in graph.name_groups(p, n).collect()}
    assert got == _union_find(pairs, names)


def test_identity_clusters_match_union_find(spark, folder):
    adv = catalog.clean_advanced_profile(spark, folder).select("Numero_Poliza", "Nombre_Cliente").collect()
    names = {r[1] for r in adv if r[1] is not None}
    pairs = {(r[0], r[1]) for r in adv if r[0] is not None and r[1] is not None}
    want = _union_find(sorted(pairs), names)
    got = {r[0]: (r[1], r[2]) for r in catalog.client_identity_clusters(spark, folder).collect()}
    assert set(got) == names
    sizes = {}
    for v in want.values():
        sizes[v] = sizes.get(v, 0) + 1
    for name, (group, size) in got.items():
        assert group == want[name] and size == sizes[group]


def test_components_of_a_long_chain_in_the_hard_order(spark):
    """The least name stands at one end and names descend from there."""
    names = ["0", *(f"n{i:04d}" for i in range(1200, 0, -1))]
    pairs = [(i, name) for i in range(len(names) - 1) for name in names[i:i + 2]] + [(-1, "alone")]
    links = spark.createDataFrame(pairs, "policy long, name string")
    got = {r["name"]: r["label"] for r in graph.name_groups(links, links.select("name").distinct()).collect()}
    assert got == {**dict.fromkeys(names, "0"), "alone": "alone"}


def test_components_leave_out_nulls_and_loops(spark):
    edges = spark.createDataFrame([(3, 1), (1, 3), (3, 5), (7, 7), (None, 1), (9, 8), (9, 8)], "x long, y long")
    assert sorted(map(tuple, graph.connected_components(edges).collect())) == [(1, 1), (3, 1), (5, 1), (8, 8), (9, 8)]
    assert graph.connected_components(edges.where("x is null")).count() == 0
