"""Hot keys: a third of all rows on one key (or on NULL) still give exact results,
and the joins that see them are ones AQE can split."""

from __future__ import annotations

import collections
import random

from pyspark.sql import functions as F

from sightline.operators.lookup import full_outer_reconcile, left_enrich
from sightline.operators.merge import merge_versions
from sightline.operators import quality as q


def _rows(n, hot, seed):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        k = hot if i % 3 == 0 else rnd.randrange(50)
        out.append((k, rnd.randrange(1000), f"v{i}"))
    return out


def test_merge_with_hot_and_null_keys_matches_brute_force(spark):
    old, new = _rows(3000, 7, 1), _rows(3000, None, 2)
    schema = "k long, ver long, payload string"
    got = {r.k: (r.ver, r.payload) for r in merge_versions(
        spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), ["k"], "ver").collect()}
    best = {}
    for src, rows in ((0, old), (1, new)):
        for k, ver, payload in rows:
            cand = (ver, src, payload)
            # latest version, then the new batch, then the smallest payload
            if k not in best or (cand[0], cand[1], [-ord(c) for c in cand[2]]) > (
                    best[k][0], best[k][1], [-ord(c) for c in best[k][2]]):
                best[k] = cand
    assert got == {k: (v[0], v[2]) for k, v in best.items()}


def test_reconcile_with_a_hot_key_matches_brute_force(spark):
    left, right = _rows(600, 3, 3), _rows(300, 3, 4) + [(None, 1, "nr")]
    left.append((None, 2, "nl"))
    ldf = spark.createDataFrame(left, "k long, a long, la string")
    rdf = spark.createDataFrame(right, "rk long, b long, rb string")
    got = collections.Counter(tuple(r) for r in full_outer_reconcile(ldf, rdf, "k", "rk").collect())
    want = collections.Counter()
    rk = collections.defaultdict(list)
    for r in right:
        rk[r[0]].append(r)
    lkeys = {r[0] for r in left if r[0] is not None}
    for l in left:
        matches = rk.get(l[0], []) if l[0] is not None else []
        for r in matches:
            want[l + r] += 1
        if not matches:
            want[l + (None, None, None)] += 1
    for r in right:
        if r[0] is None or r[0] not in lkeys:
            want[(None, None, None) + r] += 1
    assert got == want


def test_checks_with_a_hot_value(spark):
    df = spark.createDataFrame(_rows(3000, 7, 5), "k long, ver long, payload string")
    got = {r.check_name: r.failures for r in q.run_checks(df, "t", [q.unique("k"), q.not_null("k")]).collect()}
    counts = collections.Counter(k for k, _, _ in _rows(3000, 7, 5))
    assert got == {"unique": sum(1 for c in counts.values() if c > 1), "not_null": 0}


def test_aqe_splits_the_hot_partition_of_the_enrichment_join(spark):
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    saved = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        left = spark.range(60000).select(
            F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 500).cast("string")).alias("cell"),
            F.col("id").alias("n"))
        lookup = spark.range(500).select(F.col("id").cast("string").alias("cell"), F.lit(1.5).alias("w")).unionByName(
            spark.createDataFrame([("hot", 2.5)], "cell string, w double"))
        out = left_enrich(left, lookup, ["cell"], matched_as="matched")
        assert len(out.collect()) == 60000
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "isFinalPlan=true" in plan
        assert "skew=true" in plan
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
