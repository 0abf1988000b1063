"""Jobs over the given tables against plain-Python versions of the same rules."""

import datetime as dt
import hashlib
import json
import re

import duckdb
import pytest

from tests.compare import rows_of
from tidepool import jobs

UTC = dt.timezone.utc


def g(o, *path):
    for p in path:
        if isinstance(p, int):
            if not isinstance(o, list) or len(o) <= p:
                return None
        elif not isinstance(o, dict) or p not in o:
            return None
        o = o[p]
    return o


def txt(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def boolean(v):
    return v if isinstance(v, bool) else None


def day(s):
    if s is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def clock(s):
    m = s and re.fullmatch(r"([01]\d|2[0-3]):([0-5]\d)(:([0-5]\d))?", s)
    return f"{m.group(1)}:{m.group(2)}:{m.group(4) or '00'}" if m else None


def instant(s):
    if s is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})", s):
        return None
    try:
        return dt.datetime.fromisoformat(s.replace("Z", "+00:00")).astimezone(UTC)
    except ValueError:
        return None


def silver_row(e):
    tz = txt(g(e, "dates", "start", "timezone"))
    return (txt(g(e, "id")), txt(g(e, "name")), txt(g(e, "type")), txt(g(e, "url")), txt(g(e, "locale")),
            txt(g(e, "_embedded", "venues", 0, "id")), txt(g(e, "_embedded", "attractions", 0, "id")),
            txt(g(e, "promoter", "id")),
            *[txt(g(e, "classifications", 0, k, "id")) for k in ("segment", "genre", "subGenre", "type", "subType")],
            day(txt(g(e, "dates", "start", "localDate"))), clock(txt(g(e, "dates", "start", "localTime"))),
            instant(txt(g(e, "dates", "start", "dateTime"))),
            tz if tz is not None else txt(g(e, "dates", "timezone")),
            *[boolean(g(e, "dates", "start", k)) for k in ("dateTBD", "dateTBA", "timeTBA", "noSpecificTime")],
            txt(g(e, "dates", "status", "code")), boolean(g(e, "dates", "spanMultipleDays")))


def parse(b):
    try:
        return json.loads(bytes(b).decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None


def expected_silver_load(tables_dir):
    con = duckdb.connect()
    led = con.sql(f"select batch_id, file_path, created_at, file_type, endpoint, bronze_status, silver_status "
                  f"from '{tables_dir}/ingest_ledger.parquet'").fetchall()
    objs = dict(con.sql(f"select file_path, content from '{tables_dir}/landed_objects.parquet'").fetchall())
    table = {r[0]: r for r in con.sql(f"select * from '{tables_dir}/silver_event_state.parquet'").fetchall()}
    rows = []
    for bid, fp, created, ft, ep, bs, ss in led:
        if (bs, ss, ep, ft) != ("completed", "pending", "events", "json") or objs.get(fp) is None:
            continue
        events = g(parse(objs[fp]), "_embedded", "events")
        if not isinstance(events, list) or any(g(e, "id") is None for e in events):
            continue
        for pos, e in enumerate(events):
            rows.append(((created is not None, created or dt.datetime.min.replace(tzinfo=UTC), bid, pos),
                         silver_row(e)))
    for _, r in sorted(rows, key=lambda x: x[0]):
        table[r[0]] = r
    return list(table.values())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_silver_load_matches_python(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = rows_of(jobs.silver_load(spark, tables_dir).collect())
    assert got == rows_of(expected_silver_load(tables_dir))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_payload_validation_matches_python(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    con = duckdb.connect()
    expected = {}
    for aid, ft, content in con.sql(f"select arrival_id, file_type, content from '{tables_dir}/arrivals.parquet'").fetchall():
        if content is None:
            r = ("missing_bytes", None)
        elif ft != "json":
            r = ("unsupported_type", None)
        else:
            doc = parse(content)
            ev = g(doc, "_embedded", "events")
            if doc is None:
                r = ("bad_json", None)
            elif not isinstance(ev, list):
                r = ("no_events", None)
            elif any(g(e, "id") is None for e in ev):
                r = ("null_id", None)
            else:
                r = (None, len(ev))
        expected[aid] = r
    got = {r.arrival_id: (r.reason, r.events) for r in jobs.payload_validation(spark, tables_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_api_fetch_matches_python(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    con = duckdb.connect()
    replies = {}
    for rid, att, status, body, err in con.sql(
            f"select request_id, attempt, http_status, body, transport_error "
            f"from '{tables_dir}/fetch_replies.parquet'").fetchall():
        replies[(rid, att)] = (status, None if body is None else bytes(body), err)
    expected = {}
    for (rid,) in con.sql(f"select request_id from '{tables_dir}/fetch_requests.parquet'").fetchall():
        content, made = None, 3
        for attempt in (1, 2, 3):
            status, body, err = replies.get((rid, attempt), (None, None, "no reply"))
            if err is None and status is not None and 200 <= status < 300:
                made = attempt
                try:
                    content = json.dumps(json.loads(body)).encode()
                except (ValueError, TypeError):
                    content = None
                break
        waited = sum(2 ** n - 1 for n in range(1, made))
        expected[rid] = (content, made, waited, content is None)
    got = {r.request_id: (None if r.content is None else bytes(r.content), r.attempts, r.waited_seconds,
                          r.error is not None)
           for r in jobs.api_fetch(spark, tables_dir).collect()}
    assert got == expected


def expected_ingest_run(tables_dir):
    """The ingest run in plain Python: retry, fetch, register, triage, silver."""
    con = duckdb.connect()
    cols = [c[0] for c in con.sql(f"describe select * from '{tables_dir}/ingest_ledger.parquet'").fetchall()]
    ledger = [dict(zip(cols, r)) for r in con.sql(f"select * from '{tables_dir}/ingest_ledger.parquet'").fetchall()]
    objects = {p: bytes(c) for p, c in con.sql(
        f"select file_path, content from '{tables_dir}/landed_objects.parquet'").fetchall()}
    delivered = {hashlib.sha256(bytes(c)).hexdigest(): bytes(c) for (c,) in con.sql(
        f"select content from '{tables_dir}/arrivals.parquet' where content is not null").fetchall()}
    # Bronze retry: failed events jobs back to pending, claim jobs pending in both stages.
    for j in ledger:
        if j["bronze_status"] == "failed" and j["endpoint"] == "events":
            j["bronze_status"] = "pending"
        if j["bronze_status"] == "pending" and j["silver_status"] == "pending":
            if j["content_hash"] in delivered:
                objects.setdefault(j["file_path"], delivered[j["content_hash"]])
            j["bronze_status"] = "completed" if j["file_path"] in objects else "failed"
    # Fetch: first 2xx reply within three attempts, canonical JSON.
    replies = {}
    for rid, att, status, body, err in con.sql(
            f"select request_id, attempt, http_status, body, transport_error "
            f"from '{tables_dir}/fetch_replies.parquet'").fetchall():
        replies[(rid, att)] = (status, body, err)
    pages = []
    for rid, src, ep, at in con.sql(f"select request_id, source_system, endpoint, requested_at "
                                    f"from '{tables_dir}/fetch_requests.parquet'").fetchall():
        for attempt in (1, 2, 3):
            status, body, err = replies.get((rid, attempt), (None, None, "no reply"))
            if err is None and status is not None and 200 <= status < 300:
                try:
                    pages.append(((at, rid), src, ep, json.dumps(json.loads(bytes(body))).encode()))
                except ValueError:
                    pass
                break
    known = {j["content_hash"]: j for j in ledger}
    fresh = {}
    for order, src, ep, content in sorted(pages, key=lambda p: p[0]):
        h = hashlib.sha256(content).hexdigest()
        if h in known:
            if known[h]["silver_status"] == "failed":
                known[h]["silver_status"] = "pending"
        elif h not in fresh:
            fresh[h] = (src, ep, content)
    now = dt.datetime(2026, 7, 1, tzinfo=UTC)
    for h, (src, ep, content) in fresh.items():
        path = f"{src}/{ep}/raw/{src}_{ep}_2026-07-01_{h}.json"
        objects.setdefault(path, content)
        ledger.append({"batch_id": f"{src}_{ep}_2026-07-01_{h}.json", "file_path": path, "created_at": now,
                       "file_type": "json", "endpoint": ep, "bronze_status": "completed",
                       "silver_status": "pending"})
    table = {r[0]: r for r in con.sql(f"select * from '{tables_dir}/silver_event_state.parquet'").fetchall()}
    rows = []
    for j in ledger:
        if (j["bronze_status"], j["silver_status"], j["endpoint"], j["file_type"]) != (
                "completed", "pending", "events", "json") or objects.get(j["file_path"]) is None:
            continue
        events = g(parse(objects[j["file_path"]]), "_embedded", "events")
        if not isinstance(events, list) or any(g(e, "id") is None for e in events):
            continue
        created = j["created_at"]
        for pos, e in enumerate(events):
            key = (created is not None, created or dt.datetime.min.replace(tzinfo=UTC), j["batch_id"], pos)
            rows.append((key, silver_row(e)))
    for _, r in sorted(rows, key=lambda x: x[0]):
        table[r[0]] = r
    return list(table.values())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ingest_run_matches_python(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = rows_of(jobs.ingest_run(spark, tables_dir).collect())
    assert got == rows_of(expected_ingest_run(tables_dir))


def expected_bronze_ledger(tables_dir):
    """The ledger after the bronze stage, in plain Python (without ingestion ids)."""
    con = duckdb.connect()
    cols = [c[0] for c in con.sql(f"describe select * from '{tables_dir}/ingest_ledger.parquet'").fetchall()]
    ledger = [dict(zip(cols, r)) for r in con.sql(f"select * from '{tables_dir}/ingest_ledger.parquet'").fetchall()]
    objects = {p for (p,) in con.sql(f"select file_path from '{tables_dir}/landed_objects.parquet'").fetchall()}
    delivered = {hashlib.sha256(bytes(c)).hexdigest() for (c,) in con.sql(
        f"select content from '{tables_dir}/arrivals.parquet' where content is not null").fetchall()}
    now = dt.datetime(2026, 7, 1, tzinfo=UTC)
    for j in ledger:
        if j["bronze_status"] == "failed" and j["endpoint"] == "events":
            j.update(bronze_status="pending", error_msg=None, bronze_started_at=None,
                     bronze_finished_at=None, bronze_run_duration_seconds=None)
        if j["bronze_status"] == "pending" and j["silver_status"] == "pending":
            found = j["file_path"] in objects or j["content_hash"] in delivered
            j.update(bronze_status="completed" if found else "failed", bronze_started_at=now,
                     bronze_finished_at=now if found else None,
                     bronze_run_duration_seconds=0 if found else None,
                     error_msg=None if found else "set")  # any message; compared as "set"
    replies = {}
    for rid, att, status, body, err in con.sql(
            f"select request_id, attempt, http_status, body, transport_error "
            f"from '{tables_dir}/fetch_replies.parquet'").fetchall():
        replies[(rid, att)] = (status, body, err)
    pages = []
    for rid, src, ep, at in con.sql(f"select request_id, source_system, endpoint, requested_at "
                                    f"from '{tables_dir}/fetch_requests.parquet'").fetchall():
        for attempt in (1, 2, 3):
            status, body, err = replies.get((rid, attempt), (None, None, "no reply"))
            if err is None and status is not None and 200 <= status < 300:
                try:
                    pages.append(((at, rid), src, ep, json.dumps(json.loads(bytes(body))).encode()))
                except ValueError:
                    pass
                break
    known = {j["content_hash"]: j for j in ledger}
    seen = set()
    for _, src, ep, content in sorted(pages, key=lambda p: p[0]):
        h = hashlib.sha256(content).hexdigest()
        if h in known:
            if h not in seen and known[h]["silver_status"] == "failed":
                known[h].update(silver_status="pending", error_msg=None, silver_started_at=None,
                                silver_finished_at=None, silver_run_duration_seconds=None)
            seen.add(h)
            continue
        batch = f"{src}_{ep}_2026-07-01_{h}.json"
        row = {c: None for c in cols}
        row.update(source_system=src, file_type="json", endpoint=ep, bytes_size=len(content),
                   source_url=f"https://api.{src}.example.net/v1/listings/{ep}", content_hash=h,
                   batch_id=batch, file_path=f"{src}/{ep}/raw/{batch}", created_at=now,
                   bronze_status="completed", silver_status="pending", bronze_started_at=now,
                   bronze_finished_at=now, bronze_run_duration_seconds=0)
        known[h] = row
        ledger.append(row)
        seen.add(h)
    out = []
    for j in known.values():
        j = dict(j)
        j.pop("ingestion_id", None)
        out.append(tuple(j[c] for c in cols if c != "ingestion_id"))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_bronze_ingest_matches_python(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got_rows = jobs.bronze_ingest(spark, tables_dir).drop("ingestion_id").collect()
    got = []
    for r in got_rows:
        d = r.asDict()
        if d["bronze_status"] == "failed" and d["error_msg"] is not None and d["bronze_started_at"] is not None \
                and d["bronze_started_at"].astimezone(UTC) == dt.datetime(2026, 7, 1, tzinfo=UTC):
            d["error_msg"] = "set"
        got.append(tuple(d.values()))
    assert rows_of(got) == rows_of(expected_bronze_ledger(tables_dir))


def test_second_ingest_run_adds_nothing(spark, sf001):
    from tidepool.plans.pipeline import LEDGER, OBJECTS
    store = jobs.store_for(spark, sf001, "twice")
    first = rows_of(jobs.ingest_run(spark, sf001, store=store).collect())
    ledger = rows_of(store.read(LEDGER).collect())
    objects = store.read(OBJECTS).count()
    second = rows_of(jobs.ingest_run(spark, sf001, store=store).collect())
    assert second == first
    assert store.read(OBJECTS).count() == objects
    assert rows_of(store.read(LEDGER).collect()) == ledger


def test_triage_starts_the_silver_load(spark, sf001):
    from tidepool.plans.pipeline import LEDGER
    store = jobs.store_for(spark, sf001, "triage")
    decisions = jobs.duplicate_triage(spark, sf001, store=store).collect()
    after = {r.ingestion_id: r for r in store.read(LEDGER).collect()}
    loaded = [d for d in decisions if d.run_silver and after[d.ingestion_id].endpoint == "events"]
    assert loaded
    assert all(after[d.ingestion_id].silver_status in ("completed", "failed") for d in loaded)
