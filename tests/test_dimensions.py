"""Issuer groups and the ticker dimension against brute-force versions."""

import datetime as dt
import re

from pyspark.sql import functions as F

from gridlake.operators import dimensions as D
from gridlake.plans import jobs

SNAP = "source string, snapshot_date date, code string, name string, share_type string"


def brute_groups(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    def link(a, b):
        parent[find(a)] = find(b)

    for code, name in rows:
        if code is None:
            continue
        find(("c", code))
        link(("c", code), ("r", re.sub(r"[0-9]+$", "", code)))
        if name is not None:
            link(("c", code), ("n", name.lower()))
    codes = [n for n in parent if n[0] == "c"]
    comp = {}
    for c in codes:
        comp.setdefault(find(c), []).append(c[1])
    return {c: (min(m), len(m)) for m in comp.values() for c in m}


def test_issuer_groups_follow_long_chains(spark):
    d = dt.date(2026, 1, 5)
    # A chain linked alternately by root and by name: A1-A2 (root A), A2~B1 (name),
    # B1-B2 (root B), B2~C1 (name, other case), C1-C3 (root C); D9 stands alone.
    rows = [("S", d, "A1", "Alpha", "ON"), ("S", d, "A2", "Beta", "PN"),
            ("T", d, "B1", "beta", "ON"), ("S", d, "B2", "Gamma", "ON"),
            ("T", d, "C1", "GAMMA", "PN"), ("S", d, "C3", "Delta", "ON"),
            ("S", d, "D9", "Omega", "ON"), ("S", d, None, "Alpha", "ON"),
            ("S", d, "E1", None, "ON")]
    snaps = spark.createDataFrame(rows, SNAP)
    got = {r.code: (r.group_code, r.group_size) for r in D.issuer_groups(snaps).collect()}
    assert got == brute_groups([(r[2], r[3]) for r in rows])
    assert got["C3"] == ("A1", 6)


def test_issuer_groups_on_tables(spark, small_dir):
    snaps = jobs.snapshots(spark, small_dir)
    rows = [(r.code, r.name) for r in snaps.select("code", "name").collect()]
    got = {r.code: (r.group_code, r.group_size)
           for r in jobs.issuer_groups(spark, small_dir).collect()}
    assert got == brute_groups(rows)


def test_scd2_merge_day_by_day_equals_batch(spark):
    d = [dt.date(2026, 1, 5) + dt.timedelta(days=i) for i in range(5)]
    rows = [("S", d[0], "A1", "Alpha", "ON"), ("S", d[1], "A1", "Alpha", "ON"),
            ("S", d[2], "A1", "Alpha SA", "ON"), ("S", d[4], "A1", "Alpha", "ON"),
            ("S", d[0], "B1", "Beta", "PN"), ("T", d[0], "B1", "Beta", "ON"),
            ("S", d[3], "B1", "Beta", "PN"), ("S", d[1], None, "X", "ON")]
    snaps = spark.createDataFrame(rows, SNAP)
    batch = D.ticker_dimension_scd2(snaps)
    dim = spark.createDataFrame([], batch.schema)
    # The last two days come late and in the wrong order.
    known = []
    for day in (d[0], d[1], d[4], d[2], d[3]):
        known.append(day)
        so_far = snaps.filter(F.col("snapshot_date").isin(known))
        for _ in range(2):
            # Each merged table is materialised, as a stored dimension table would be.
            dim = spark.createDataFrame(D.merge_days(dim, so_far, day).collect(), batch.schema)
            assert sorted(dim.collect()) == sorted(D.ticker_dimension_scd2(so_far).collect())
    a1 = sorted((r.valid_from, r.valid_to, r.name, r.is_current)
                for r in batch.filter("code = 'A1'").collect())
    assert a1 == [(d[0], d[1], "Alpha", False), (d[2], d[3], "Alpha SA", False),
                  (d[4], None, "Alpha", True)]


def test_source_overlap_brute_force(spark, small_dir):
    from itertools import combinations
    snaps = jobs.snapshots(spark, small_dir)
    sets = {}
    for r in snaps.filter("code is not null").select("source", "snapshot_date", "code").collect():
        sets.setdefault((r.snapshot_date, r.source), set()).add(r.code)
    expected = set()
    days = {d for d, _ in sets}
    for d in days:
        srcs = sorted(s for dd, s in sets if dd == d)
        for a, b in combinations(srcs, 2):
            sh = len(sets[(d, a)] & sets[(d, b)])
            if sh:
                un = len(sets[(d, a)] | sets[(d, b)])
                expected.add((d, a, b, sh, un, round(sh / un, 9)))
    got = {(r.snapshot_date, r.source_a, r.source_b, r.shared, r.union_size, round(r.jaccard, 9))
           for r in jobs.source_overlap(spark, small_dir).collect()}
    assert got == expected
