"""Connected components against union-find, idempotent merges, and a restarted stream."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from skein.operators.graph import connected_components, star_edges
from skein.plans import merges
from skein.sources.activity import ACTIVITY_SCHEMA, avro_scan, write_avro
from skein.sources.mail import mail_scan
from skein.sources.merge_table import MergeTable


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: min(y for y in parent if find(y) == find(x)) for x in parent}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(150)] + [(500 + i, 501 + i) for i in range(40)]
    df = spark.createDataFrame([e for e in edges if e[0] != e[1]], "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    want = _union_find([e for e in edges if e[0] != e[1]])
    assert got == want


def test_star_edges_never_emit_pairs(spark):
    members = spark.createDataFrame([("s", u) for u in range(50)] + [("t", 3), ("t", 99)], "g string, u long")
    edges = star_edges(members, "g", "u")
    assert edges.count() == 50
    assert {r.node: r.component for r in connected_components(edges).collect()} == {u: 0 for u in [*range(50), 99]}


def test_merge_table_is_idempotent_and_split_free(spark, scratch):
    rows = [(d % 3, 1) for d in range(30)]
    whole = MergeTable(spark, f"{scratch}/whole")
    split = MergeTable(spark, f"{scratch}/split")

    def combine(u):
        return u.groupBy("k").agg(F.sum("n").alias("n"))

    whole.merge("all", spark.createDataFrame(rows, "k int, n long"), combine)
    for i in range(3):
        split.merge(f"b{i}", spark.createDataFrame(rows[i * 10:(i + 1) * 10], "k int, n long"), combine)
    assert not split.merge("b1", spark.createDataFrame(rows[10:20], "k int, n long"), combine)
    assert sorted(map(tuple, whole.current().collect())) == sorted(map(tuple, split.current().collect()))


def _batch(spark, path, rows):
    spark.createDataFrame(rows, ACTIVITY_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_daily_merge_with_late_rows(spark, scratch):
    a = [(1, 1, "s", "view", "01-Jan-2024 10:00", None), (2, 1, "s", "view", "bad", None)]
    b = [(3, 2, "t", "view", "01-Jan-2024 11:00", None), (None, 2, "t", "view", "02-Jan-2024 11:00", None)]
    _batch(spark, f"{scratch}/b1", a)
    _batch(spark, f"{scratch}/b2", b)
    out = merges.merge_daily_activity(spark, [f"{scratch}/b1", f"{scratch}/b2", f"{scratch}/b1"], f"{scratch}/t")
    assert [(str(r.date), r.total_events) for r in out.collect()] == [("None", 1), ("2024-01-01", 2), ("2024-01-02", 0)]


def test_avro_round_trip_and_pushdown(spark, sf0001, scratch):
    raw = spark.read.parquet(f"{sf0001}/activity_log.parquet")
    write_avro(raw.repartition(3), f"{scratch}/avro")
    back = avro_scan(spark, f"{scratch}/avro")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, raw.collect()))
    plan = back.where(F.col("event_type") == "purchase")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(event_type,purchase)" in plan


def test_mail_scan_round_trip(spark, scratch):
    import os
    import urllib.parse

    # Made-up messages in an archive laid out by account and escaped folder name.
    messages = {(7, "[Box]/Spam me+you", 3): b"Subject: a\r\n\r\nx", (7, "INBOX", 10): b"\xff\x00raw"}
    root = scratch.removeprefix("file:") + "/archive"
    for (a, f, m), raw in messages.items():
        d = os.path.join(root, f"account_id={a}", "folder=" + urllib.parse.quote(f, safe=""))
        os.makedirs(d, exist_ok=True)
        open(os.path.join(d, f"{m}.eml"), "wb").write(raw)
        open(os.path.join(d, f"{m}.txt"), "wb").write(b"ignored")
    got = {(r.account_id, r.folder, r.message_id): bytes(r.raw) for r in mail_scan(spark, root).collect()}
    assert got == messages
