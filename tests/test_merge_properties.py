"""Property checks of the versioned merge against a brute-force model."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sightline.operators.merge import merge_versions

SCHEMA = "k long, v long, p string"
rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.one_of(st.none(), st.integers(0, 3)),
              st.sampled_from(["a", "b", "", None])),
    max_size=12,
)


def model(old, new, keep):
    """The expected winner per key, computed row by row."""
    best = {}
    for src, batch in ((0, old), (1, new)):
        for k, v, p in batch:
            if v is None:
                rank_v = (0, 0)
            else:
                rank_v = (1, v if keep == "latest" else -v)
            src_rank = src if keep == "latest" else -src
            # Remaining ties: the smallest payload wins, NULL first.
            cand = (rank_v, src_rank, (0, "") if p is None else (1, p))
            if k not in best or (cand[0], cand[1]) > (best[k][0][0], best[k][0][1]) or (
                (cand[0], cand[1]) == (best[k][0][0], best[k][0][1]) and cand[2] < best[k][0][2]
            ):
                best[k] = (cand, (k, v, p))
    return sorted((row for _, row in best.values()), key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(old=rows, new=rows, keep=st.sampled_from(["latest", "earliest"]))
def test_merge_matches_the_model_loses_no_key_and_is_idempotent(spark, old, new, keep):
    o = spark.createDataFrame(old, SCHEMA)
    n = spark.createDataFrame(new, SCHEMA)
    merged = merge_versions(o, n, ["k"], "v", keep=keep)
    got = sorted((tuple(r) for r in merged.collect()), key=repr)
    assert got == model(old, new, keep)
    assert {r[0] for r in got} == {r[0] for r in old + new}
    again = sorted((tuple(r) for r in merge_versions(merged, n, ["k"], "v", keep=keep).collect()), key=repr)
    assert again == got
