"""Keyed writes: insert-if-absent, upsert, replace, last-wins merge, key checks."""

import pytest

from tidepool.operators import writes

TARGET = [(1, "a", "x"), (2, "b", "y")]
STAGING = [(1, 2, None), (2, 3, "c")]


def frames(spark):
    t = spark.createDataFrame(TARGET, "k int, v string, note string")
    s = spark.createDataFrame(STAGING, "row_id int, k int, v string")
    return t, s


@pytest.mark.parametrize("mode,expected", [
    ("append", {(1, "a", "x"), (2, "b", "y"), (3, "c", None)}),
    ("upsert", {(1, "a", "x"), (2, None, "y"), (3, "c", None)}),
    ("replace", {(2, None, None), (3, "c", None)}),
])
def test_write_modes(spark, mode, expected):
    t, s = frames(spark)
    res = writes.write_by_mode(t, s, mode, "k", ["v"], ["row_id"])
    assert {tuple(r) for r in res.table.collect()} == expected
    assert res.quarantined.count() == 0


def test_unknown_mode_is_refused(spark):
    t, s = frames(spark)
    with pytest.raises(ValueError):
        writes.write_by_mode(t, s, "merge", "k", ["v"], ["row_id"])


def test_null_keys_are_quarantined_and_repeats_ordered(spark):
    t = spark.createDataFrame([(1, "a", "x")], "k int, v string, note string")
    s = spark.createDataFrame([(1, None, "n"), (2, 5, "first"), (3, 5, "last"), (4, 1, None)],
                              "row_id int, k int, v string")
    up = writes.write_upsert(t, s, "k", ["v"], ["row_id"])
    assert {tuple(r) for r in up.table.collect()} == {(1, None, "x"), (5, "last", None)}
    assert [r.row_id for r in up.quarantined.collect()] == [1]
    ap = writes.write_append(t, s, "k", ["v"], ["row_id"])
    assert {tuple(r) for r in ap.table.collect()} == {(1, "a", "x"), (5, "first", None)}


def test_key_check_lists_every_offending_row(spark):
    s = spark.createDataFrame([(1, "a"), (2, None), (3, "a"), (4, "b"), (5, "A")], "row_id long, event_id string")
    got = {tuple(r) for r in writes.key_check(s, "event_id", "row_id").collect()}
    assert got == {(1, "a", "duplicate_key"), (3, "a", "duplicate_key"), (2, None, "null_key")}


def test_merge_last_wins_replaces_whole_rows(spark):
    t = spark.createDataFrame([("e1", "old", "keep"), ("e2", "x", "y")], "event_id string, a string, b string")
    rows = spark.createDataFrame([("e1", None, None, 2), ("e1", "mid", "z", 1), ("e3", "n", None, 0)],
                                 "event_id string, a string, b string, o int")
    table, _ = writes.merge_last_wins(t, rows, "event_id", ["o"])
    assert {tuple(r) for r in table.collect()} == {("e1", None, None), ("e2", "x", "y"), ("e3", "n", None)}


def test_pick_per_key_puts_nulls_first(spark):
    from tidepool.operators.dedup import pick_per_key
    df = spark.createDataFrame([("k", None, "a"), ("k", 1, "b"), ("j", None, "c")], "k string, o int, v string")
    last = {r.k: r.v for r in pick_per_key(df, "k", ["o"], last=True).collect()}
    first = {r.k: r.v for r in pick_per_key(df, "k", ["o"], last=False).collect()}
    assert last == {"k": "b", "j": "c"} and first == {"k": "a", "j": "c"}


def test_sink_schema_types_key_and_nulls(spark):
    import datetime as dt
    df = spark.createDataFrame([("a", True, dt.date(2026, 1, 1), None), (None, None, None, "20:00:00")],
                               "k string, b boolean, d date, t string")
    got = {r.column_name: (r.position, r.data_type, r.sink_type, r.is_key, r.nulls)
           for r in writes.sink_schema(df, "k", {"t": "time_of_day"}).collect()}
    assert got == {"k": (0, "string", "TEXT", True, 1), "b": (1, "boolean", "BOOLEAN", False, 1),
                   "d": (2, "date", "DATE", False, 1), "t": (3, "string", "TIME", False, 1)}


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti", "inner"])
def test_sized_joins_agree_with_and_without_broadcast(spark, how):
    from tidepool.operators.joins import join_sized, lookup_sized
    big = spark.createDataFrame([(i % 7, f"v{i}") for i in range(50)], "k int, v string")
    small = spark.createDataFrame([(k, f"s{k}") for k in (1, 3, 3, 9)], "k int, s string")
    plain = sorted(map(tuple, big.join(small, "k", how).collect()))
    key, found = "spark.sql.autoBroadcastJoinThreshold", []
    usual = spark.conf.get(key)
    for size in (usual, "-1"):
        spark.conf.set(key, size)
        try:
            assert sorted(map(tuple, join_sized(big, small, "k", how).collect())) == plain
            found.append(sorted(map(tuple, lookup_sized(small, big, "k").collect()), key=str))
        finally:
            spark.conf.set(key, usual)
    assert found[0] == found[1] and len([r for r in found[0] if r[0] == 9]) == 1


def test_an_upsert_of_few_rows_does_not_shuffle_the_table(spark, tmp_path):
    spark.range(1000).selectExpr("cast(id as string) AS id", "id AS n", "'kept' AS note").write.parquet(str(tmp_path / "target"))
    target = spark.read.parquet(str(tmp_path / "target"))
    staged = spark.createDataFrame([("5", None, 1), ("new", 7, 1), ("new", 8, 2)], "id string, n long, row_id int")
    table = writes.write_upsert(target, staged, "id", ("n",), ("row_id",)).table
    got = {r.id: (r.n, r.note) for r in table.collect()}
    assert len(got) == 1001 and got["5"] == (None, "kept") and got["new"] == (8, None) and got["6"] == (6, "kept")
    assert "Exchange hashpartitioning" not in table._jdf.queryExecution().executedPlan().toString()
