"""Iterative graph steps against brute-force answers on small made-up graphs."""

from __future__ import annotations

import random

from starloom.operators.graph import group_components, walk_up


def _brute_components(members):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = {}
    for n, g in members:
        parent.setdefault(n, n)
        by_group.setdefault(g, []).append(n)
    for nodes in by_group.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {}
    for n in parent:
        comp.setdefault(find(n), []).append(n)
    return {n: min(ns) for ns in comp.values() for n in ns}


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    members = [(rnd.randint(1, 60), f"g{rnd.randint(1, 40)}") for _ in range(90)]
    df = spark.createDataFrame(members, "node bigint, grp string")
    got = {r["node"]: r["component"] for r in group_components(df, "node", "grp").collect()}
    assert got == _brute_components(members)


def _brute_walk(parents):
    out = set()
    for start in parents:
        seen, at, depth = {start}, parents[start], 1
        while at is not None and at not in seen:
            out.add((start, at, depth))
            seen.add(at)
            at, depth = parents.get(at), depth + 1
    return out


def test_walk_up_with_cycle_and_unknown_manager(spark):
    parents = {1: None, 2: 1, 3: 2, 4: 3, 5: 99, 6: 7, 7: 8, 8: 6, 9: 9}
    rows = [(k, v) for k, v in parents.items()]
    df = spark.createDataFrame(rows, "node bigint, parent bigint")
    got = {tuple(r) for r in walk_up(df, "node", "parent").collect()}
    assert got == _brute_walk(parents)


def test_long_chain_is_one_component(spark):
    links = [(i + d, i) for i in range(300) for d in (0, 1)]
    got = group_components(spark.createDataFrame(links, "node long, grp long"), "node", "grp").collect()
    assert len(got) == 301 and {r["component"] for r in got} == {0}
