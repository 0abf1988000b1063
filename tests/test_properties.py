"""Properties: results do not depend on partitioning, Spark expressions agree
with their Python statement, replaying failed work equals a clean run, and
the flattening plan stays on the JVM without shuffling."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import rows_of
from tidepool.functions.naming import snake_case, snake_case_col
from tidepool.functions.temporal import parse_local_date, parse_local_time
from tidepool.operators.dedup import pick_per_key
from tidepool.operators.writes import write_upsert

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.sampled_from(["a", "b", "c", "hot"])
rows = st.lists(st.tuples(keys, st.one_of(st.none(), st.integers(0, 5)), st.integers(0, 10**6)),
                min_size=1, max_size=40)


@SETTINGS
@given(data=rows, parts=st.integers(1, 7))
def test_pick_per_key_matches_python_and_ignores_partitioning(spark, data, parts):
    df = spark.createDataFrame(data, "k string, o int, v long").repartition(parts)
    got = {r.k: r.v for r in pick_per_key(df, "k", ["o", "v"], last=True).collect()}
    expected = {}
    for k, o, v in sorted(data, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        expected[k] = v
    assert got == expected


@SETTINGS
@given(target=st.dictionaries(keys, st.one_of(st.none(), st.text(max_size=3)), max_size=4),
       staged=st.lists(st.tuples(st.one_of(st.none(), keys), st.one_of(st.none(), st.text(max_size=3))),
                       max_size=8), parts=st.integers(1, 5))
def test_upsert_matches_a_dictionary_model(spark, target, staged, parts):
    t = spark.createDataFrame([(k, v, f"note-{k}") for k, v in target.items()], "k string, v string, note string")
    s = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(staged)],
                              "row_id int, k string, v string").repartition(parts)
    model = {k: (v, f"note-{k}") for k, v in target.items()}
    for _, k, v in sorted((i, k, v) for i, (k, v) in enumerate(staged)):
        if k is not None:
            model[k] = (v, model.get(k, (None, None))[1])
    got = {r.k: (r.v, r.note) for r in write_upsert(t, s, "k", ["v"], ["row_id"]).table.collect()}
    assert got == model


@SETTINGS
@given(names=st.lists(st.text(alphabet="aBc1_ -#éZ", max_size=8), min_size=1, max_size=10))
def test_snake_case_spark_equals_python(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r[0] for r in df.select(snake_case_col("n")).collect()] == [snake_case(n) for n in names]


def python_time(s):
    m = re.fullmatch(r"([01]\d|2[0-3]):([0-5]\d)(:([0-5]\d))?", s)
    return f"{m.group(1)}:{m.group(2)}:{m.group(4) or '00'}" if m else None


def python_date(s):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


@SETTINGS
@given(values=st.lists(st.from_regex(r"\A[0-9]{1,4}[-:][0-9]{1,2}([-:][0-9]{1,2})?\Z"), min_size=1, max_size=10))
def test_date_and_time_parsing_equal_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [(r[0], r[1]) for r in df.select(parse_local_date("v"), parse_local_time("v")).collect()]
    assert got == [(python_date(v), python_time(v)) for v in values]


def test_fail_requeue_and_replay_equals_a_clean_run(spark):
    from tests.test_silver import NOW, tables
    from tidepool.operators.ledger import requeue_endpoint, without_flag
    from tidepool.plans.silver import silver_load
    ledger, objects, table = tables(spark)
    clean = silver_load(ledger, objects, table, NOW)
    failed = ledger.withColumn("silver_status", F.when(F.col("ingestion_id").isin("good-2", "null-created"),
                                                       F.lit("failed")).otherwise(F.col("silver_status")))
    first = silver_load(failed, objects, table, NOW)
    requeued = without_flag(requeue_endpoint(first.ledger, "silver", "events"))
    replay = silver_load(requeued, objects, first.silver, NOW)
    assert rows_of(replay.silver.collect()) == rows_of(clean.silver.collect())
    statuses = {r.ingestion_id: r.silver_status for r in replay.ledger.collect()}
    assert statuses == {r.ingestion_id: r.silver_status for r in clean.ledger.collect()}


def test_flattening_plan_has_no_python_and_no_hash_shuffle(spark, sf001):
    from tidepool import jobs
    plan = jobs.silver_events(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for python_node in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "hashpartitioning" not in plan
    load = jobs.silver_load(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in load and "MapInPandas" not in load


BAD = ["truncated", "no-embedded", "null-id", "missing"]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(bad=st.sets(st.sampled_from(BAD)))
def test_bad_payloads_never_change_the_good_result(spark, bad):
    from tests.test_silver import NOW, tables
    from tidepool.plans.silver import silver_load
    ledger, objects, table = tables(spark)
    good_only = ledger.where(~F.col("ingestion_id").isin(BAD))
    with_bad = ledger.where(~F.col("ingestion_id").isin(sorted(set(BAD) - bad)))
    a = silver_load(good_only, objects, table, NOW)
    b = silver_load(with_bad, objects, table, NOW)
    assert rows_of(a.silver.collect()) == rows_of(b.silver.collect())
    failed = {r.ingestion_id for r in b.ledger.collect() if r.silver_status == "failed"}
    assert failed == bad
