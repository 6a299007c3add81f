"""Data checks pass on good data and fail on planted faults."""

from __future__ import annotations

from sightline.operators import quality as q


def results(df, checks):
    return {(r.check_name, r.column_name): (r.failures, r.observed, r.passed)
            for r in q.run_checks(df, "t", checks).collect()}


def test_every_kind_passes_on_good_data_and_at_the_bounds(spark):
    df = spark.createDataFrame([(1, "A", 0.0, None), (2, "B", 100.0, 1.0), (3, None, 50.0, 2.0), (4, "A", None, 3.0)],
                               "id long, cls string, pct double, x double")
    got = results(df, [
        q.not_null("id"), q.unique("id"), q.unique_combination("id", "cls"),
        q.accepted_values("cls", ["A", "B"]), q.accepted_range("pct", 0, 100),
        q.not_null_proportion("x", 0.75), q.accepted_range("x", 0, None),
    ])
    assert all(passed for _, _, passed in got.values()), got
    assert got[("not_null_proportion", "x")] == (0, 0.75, True)


def test_every_kind_fails_on_planted_faults(spark):
    df = spark.createDataFrame(
        [(1, "A", -1.0, None), (1, "a", 101.0, None), (None, "Z", 5.0, 1.0), (None, "Z", 5.0, None)],
        "id long, cls string, pct double, x double")
    got = results(df, [
        q.not_null("id"), q.unique("id"), q.unique_combination("id", "cls"),
        q.accepted_values("cls", ["A", "B"]), q.accepted_range("pct", 0, 100),
        q.not_null_proportion("x", 0.5),
    ])
    assert got[("not_null", "id")] == (2, None, False)
    assert got[("unique", "id")] == (1, None, False)                 # NULLs never count
    assert got[("unique_combination", "id,cls")] == (1, None, False)  # (NULL, Z) twice
    assert got[("accepted_values", "cls")] == (2, None, False)        # 'a' and 'Z', distinct
    assert got[("accepted_range", "pct")] == (2, None, False)
    assert got[("not_null_proportion", "x")] == (1, 0.25, False)


def test_empty_table_passes_everything(spark):
    df = spark.createDataFrame([], "id long, x double")
    got = results(df, [q.not_null("id"), q.unique("id"), q.not_null_proportion("x", 0.9), q.accepted_range("x", 0, 1)])
    assert got[("not_null_proportion", "x")] == (0, None, True)
    assert all(p for _, _, p in got.values())


def test_failing_values_name_the_offenders(spark):
    df = spark.createDataFrame([(1, "A"), (1, "B"), (None, "C")], "id long, cls string")
    got = sorted(tuple(r) for r in q.failing_values(df, "t", [
        q.not_null("id"), q.unique("id"), q.accepted_values("cls", ["A", "B"])]).collect())
    assert got == [("t", "accepted_values", "cls", "C", 1), ("t", "not_null", "id", None, 1),
                   ("t", "unique", "id", "1", 2)]


def test_offending_numbers_render_as_plain_decimals(spark):
    df = spark.createDataFrame([(46.5,), (46.5,), (100.0,), (100.0,), (1e-7,), (1e-7,)], "x double")
    got = sorted(r.value for r in q.failing_values(df, "t", [q.unique("x")]).collect())
    assert got == ["0.0000001", "100", "46.5"]
