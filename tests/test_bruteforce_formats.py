"""CSV, field-name, drift and approximate jobs against plain-Python versions."""

import csv
import io

import duckdb
import pytest

from tests.compare import rows_of
from tests.test_bruteforce import clock, day, parse
from tidepool import jobs
from tidepool.functions.naming import snake_case

FIELDS = ("eventId", "eventName", "venueId", "localDate", "localTime", "statusCode", "priceCode")
FOLDERS = ["sf001", "odd"]


def csv_objects(tables_dir):
    con = duckdb.connect()
    return con.sql(f"select file_path, content from '{tables_dir}/landed_objects.parquet' "
                   f"where content_type = 'text/csv'").fetchall()


def records(content):
    rows = list(csv.reader(io.StringIO(bytes(content).decode("utf-8"), newline="")))
    header, data = rows[0], [r for r in rows[1:] if r]
    for n, r in enumerate(data, start=1):
        rec = dict(zip(header, r))
        yield n, [rec.get(f) or None for f in FIELDS]


@pytest.mark.parametrize("folder", FOLDERS)
def test_scan_csv_and_apply_schema(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    raw, typed = [], []
    for path, content in csv_objects(tables_dir):
        for n, vals in records(content):
            raw.append((path, n, *vals))
            e, name, venue, d, t, status, price = vals
            typed.append((path, n, e, name, venue, day(d), clock(t), status, price))
    assert rows_of(jobs.scan_csv(spark, tables_dir).collect()) == rows_of(raw)
    assert rows_of(jobs.apply_schema(spark, tables_dir).collect()) == rows_of(typed)


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_by_type(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    con = duckdb.connect()
    expected = {}
    for aid, ft, content in con.sql(f"select arrival_id, file_type, content from '{tables_dir}/arrivals.parquet'").fetchall():
        if content is None:
            r = (False, None)
        elif ft == "json":
            ok = parse(content) is not None
            r = (ok, 1 if ok else None)
        elif ft == "csv":
            try:
                r = (True, sum(1 for _ in records(content)))
            except (UnicodeDecodeError, csv.Error, IndexError):
                r = (False, None)
        else:
            r = (False, None)
        expected[aid] = (ft,) + r
    got = {r.arrival_id: (r.file_type, r.ok, r.records) for r in jobs.load_by_type(spark, tables_dir).collect()}
    assert got == expected


def walk_keys(v, prefix, names, paths):
    if isinstance(v, dict):
        for k, x in v.items():
            names.add(k)
            p = f"{prefix}.{k}" if prefix else k
            paths.add(p)
            walk_keys(x, p, names, paths)
    elif isinstance(v, list):
        for x in v:
            walk_keys(x, prefix + "[]", names, paths)


@pytest.mark.parametrize("folder", FOLDERS)
def test_field_names_and_drift(spark, request, folder):
    from tidepool.plans.drift import declared_paths
    tables_dir = request.getfixturevalue(folder)
    con = duckdb.connect()
    names, drift = set(), {}
    for ctype, content in con.sql(f"select content_type, content from '{tables_dir}/landed_objects.parquet'").fetchall():
        if ctype == "text/csv":
            names.update(next(csv.reader(io.StringIO(bytes(content).decode("utf-8"), newline=""))))
        elif ctype == "application/json":
            doc = parse(content)
            if doc is None:
                continue
            walk_keys(doc, "", names, set())
            events = doc.get("_embedded", {}).get("events") if isinstance(doc, dict) and isinstance(
                doc.get("_embedded"), dict) else None
            if isinstance(events, list):
                for e in events:
                    paths = set()
                    walk_keys(e, "", set(), paths)
                    for p in paths - declared_paths():
                        drift[p] = drift.get(p, 0) + 1
    snakes = [snake_case(n) for n in names]
    expected = {(n, s, s == "" or snakes.count(s) > 1) for n, s in zip(names, snakes)}
    assert {tuple(r) for r in jobs.snake_case_columns(spark, tables_dir).collect()} == expected
    assert {tuple(r) for r in jobs.schema_drift(spark, tables_dir).collect()} == set(drift.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_and_approx_distinct_within_bounds(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    con = duckdb.connect()
    samples = {}
    for ep, bs, ss, bd, sd in con.sql(
            f"select endpoint, bronze_status, silver_status, bronze_run_duration_seconds, "
            f"silver_run_duration_seconds from '{tables_dir}/ingest_ledger.parquet'").fetchall():
        if bs == "completed" and bd is not None:
            samples.setdefault((ep, "bronze"), []).append(bd)
        if ss == "completed" and sd is not None:
            samples.setdefault((ep, "silver"), []).append(sd)
    got = {(r.endpoint, r.stage): r for r in jobs.stage_duration_quantiles(spark, tables_dir).collect()}
    assert set(got) == set(samples)
    for key, values in samples.items():
        values.sort()
        r = got[key]
        assert r.jobs == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * len(values)) for k in ranks) <= max(1, 0.01 * len(values)), (key, q)
    from pyspark.sql import functions as F
    exact = {r.source_system: r.n for r in jobs._job_events(spark, tables_dir, ("source_system",))
             .groupBy("source_system").agg(F.countDistinct("event_id").alias("n")).collect()}
    approx = {r.source_system: r.events for r in jobs.approx_distinct_events(spark, tables_dir).collect()}
    assert set(approx) == set(exact)
    for s, n in exact.items():
        assert abs(approx[s] - n) <= 0.02 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_csv_payload_load(spark, request, folder):
    import datetime as dt
    tables_dir = request.getfixturevalue(folder)
    con = duckdb.connect()
    table = {r[0]: list(r) for r in con.sql(f"select * from '{tables_dir}/silver_event_state.parquet'").fetchall()}
    cols = [c[0] for c in con.sql(f"describe select * from '{tables_dir}/silver_event_state.parquet'").fetchall()]
    objects = dict(con.sql(f"select file_path, content from '{tables_dir}/landed_objects.parquet'").fetchall())
    staged = []
    for created, bid, path in con.sql(
            f"select created_at, batch_id, file_path from '{tables_dir}/ingest_ledger.parquet' "
            f"where file_type = 'csv' and bronze_status = 'completed' and silver_status = 'pending'").fetchall():
        if objects.get(path) is None:
            continue
        for n, (e, name, venue, d, t, status, _) in records(objects[path]):
            if e is not None:
                key = (created is not None, created or dt.datetime.min.replace(tzinfo=dt.timezone.utc), bid, n)
                staged.append((key, e, {"event_name": name, "venue_id": venue, "local_date": day(d),
                                        "local_time": clock(t), "status_code": status}))
    for _, e, vals in sorted(staged, key=lambda x: x[0]):
        row = table.get(e) or [e] + [None] * (len(cols) - 1)
        for c, v in vals.items():
            row[cols.index(c)] = v
        table[e] = row
    assert rows_of(jobs.csv_payload_load(spark, tables_dir).collect()) == rows_of(table.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_payload_size_profile(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    con = duckdb.connect()
    sizes = {}
    for (src, ep, _aid, n) in con.sql(
            f"select distinct source_system, endpoint, arrival_id, octet_length(content) "
            f"from '{tables_dir}/arrivals.parquet' where content is not null").fetchall():
        sizes.setdefault((src, ep), []).append(n)
    got = {(r.source_system, r.endpoint): r for r in jobs.payload_size_profile(spark, tables_dir).collect()}
    assert set(got) == set(sizes)
    for key, values in sizes.items():
        values.sort()
        r = got[key]
        assert (r.deliveries, r.bytes, r.largest) == (len(values), sum(values), values[-1])
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * len(values)) for k in ranks) <= max(1, 0.01 * len(values))
