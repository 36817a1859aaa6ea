"""Sessionization and connected components against brute-force versions."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from vendalake.operators.graph import connected_components
from vendalake.operators.sessions import assign_sessions


def brute_sessions(events, gap):
    out = {}
    by_user = {}
    for u, t in events:
        by_user.setdefault(u, []).append(t)
    for u, ts in by_user.items():
        ts = sorted(ts)
        start = ts[0]
        prev = ts[0]
        for t in ts:
            if t - prev > gap:
                start = t
            out.setdefault((u, t), set()).add(start)
            prev = t
    return out


def check_sessions(spark, events, gap=1800, chunk=3600):
    df = spark.createDataFrame(events, "user_id long, t long")
    got = {}
    for r in assign_sessions(df, gap_seconds=gap, chunk_seconds=chunk).collect():
        got.setdefault((r["user_id"], r["t"]), set()).add(r["session_start"])
    assert got == brute_sessions(events, gap)


def test_sessions_cross_chunk_boundaries(spark):
    # Events every 20 minutes for six hours: one session spanning many chunks,
    # then a gap of exactly 30 minutes (same session) and one of 30 min + 1 s (new one).
    chain = [(1, 3000 + 1200 * i) for i in range(18)]
    last = chain[-1][1]
    tail = [(1, last + 1800), (1, last + 1800 + 1801), (1, last + 1800 + 1801)]
    check_sessions(spark, chain + tail + [(2, 10), (2, 10), (2, 5000)])


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 30000)), min_size=1, max_size=40),
       st.sampled_from([600, 3600, 7200]))
def test_sessions_match_brute_force(spark, events, chunk):
    check_sessions(spark, events, gap=1800, chunk=chunk)


def brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_value = {}
    for e, v in edges:
        find(e)
        by_value.setdefault(v, []).append(e)
    for ids in by_value.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for e in parent:
        comps.setdefault(find(e), []).append(e)
    return {e: (min(m), len(m)) for m in comps.values() for e in m}


def test_components_long_chain_and_hub(spark):
    rnd = random.Random(5)
    chain = [(i, f"v{i}") for i in range(30)] + [(i + 1, f"v{i}") for i in range(29)]
    hub = [(100 + i, "shared") for i in range(25)]
    noise = [(rnd.randint(200, 260), f"w{rnd.randint(0, 40)}") for _ in range(80)]
    edges = chain + hub + noise
    df = spark.createDataFrame(edges, "id long, value string")
    got = {r["id"]: (r["component"], r["size"]) for r in connected_components(df).collect()}
    assert got == brute_components(edges)


def test_identity_clusters_match_union_find(spark, data_root):
    import os

    from vendalake.plans.analytics import identity_clusters
    from vendalake.sources.landing import Landing
    customers = Landing(spark, os.path.join(data_root, "sf0.01")).table("customers")
    edges = []
    for r in customers.select("id", "email").collect():
        e = r["email"]
        if e is None:
            continue
        e = e.strip().lower()
        if e and "@" in e:
            edges.append((r["id"], e))
    want = {k: v for k, v in brute_components(edges).items() if v[1] >= 2}
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in identity_clusters(customers).collect()}
    assert got == want
