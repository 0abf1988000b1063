"""Fetching API pages with retries.

A request is tried at most three times, in order. An attempt fails on a
transport error or a status outside 2xx; after failed attempt n the client
waits 2^n - 1 seconds, except after its last attempt. A 2xx body that is not
JSON fails the request at once. A fetched page is parsed and written back in
one canonical form (keys in received order, ``", "`` and ``": "`` separators,
non-ASCII as lowercase ``\\uXXXX`` escapes, UTF-8), so that the same page
always hashes the same whatever white space the remote side used.

The remote side is a table of replies per ``(request_id, attempt)``: either
recorded answers or the output of ``fetch_live``, which calls an injected
transport from the executors. The retry policy itself is a join and an
aggregation over those replies.
"""

from __future__ import annotations

import json
import math
import re
import sys
from collections.abc import Callable, Iterator
from decimal import Decimal
from urllib.parse import quote, quote_plus

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.session import new_run_dir

MAX_ATTEMPTS = 3

_SECRET = r"(?i)((?:api[_-]?key|apikey|token|secret|password)=)[^&\s]*"


def wait_after(attempt: int) -> int:
    """Seconds waited after failed attempt ``attempt``."""
    return 2 ** attempt - 1


def waited_before(attempts: Column) -> Column:
    """Total wait before the last of ``attempts`` attempts: 2^a - a - 1."""
    return (F.pow(F.lit(2), attempts) - attempts - 1).cast("long")


def redact(message: Column) -> Column:
    """Remove key, token and password values from a message."""
    return F.regexp_replace(message, _SECRET, "$1***")


def _refused(name: str):
    raise ValueError(f"{name} is not JSON")


def _number(text: str) -> float | int:
    """A number with a fraction or exponent. One too large for a double is kept
    as a whole number, up to 4000 digits; beyond that the page is refused."""
    value = float(text)
    if math.isinf(value):
        exact = Decimal(text)
        if exact.adjusted() >= 4000:
            raise ValueError("a number is too large")
        return int(exact)
    return value


def canonical_json_bytes(body: bytes | None) -> bytes | None:
    """The JSON document in ``body`` written back canonically, or None."""
    if body is None:
        return None
    sys.set_int_max_str_digits(0)  # whole numbers may be of any length
    try:
        return json.dumps(json.loads(body, parse_constant=_refused, parse_float=_number)).encode("utf-8")
    except (ValueError, UnicodeDecodeError, RecursionError):
        return None


@F.pandas_udf(T.BinaryType())
def canonical_json(bodies: pd.Series) -> pd.Series:
    return bodies.map(canonical_json_bytes)


def fetch_from_replies(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Apply the retry policy to recorded replies.

    Returns one row per request: request_id, content (canonical page bytes,
    null on failure), attempts (1 to 3), waited_seconds and error (null on
    success, else a message without secrets).
    """
    r = replies.where(F.col("attempt").between(1, MAX_ATTEMPTS))
    answered = F.col("transport_error").isNull() & F.col("http_status").between(200, 299)
    r = r.withColumn("_answered", F.coalesce(answered, F.lit(False)))
    # Only the first answered attempt matters: it ends the request either way.
    first = (r.where("_answered").groupBy("request_id")
             .agg(F.min_by(F.struct("attempt", "body"), F.col("attempt")).alias("_a"))
             .select("request_id", F.col("_a.attempt").alias("_stop"),
                     canonical_json(F.col("_a.body")).alias("content")))
    failures = (r.where(~F.col("_answered"))
                .select("request_id", "attempt",
                        F.when(F.col("transport_error").isNotNull(),
                               F.concat(F.lit("transport error: "), F.col("transport_error")))
                        .otherwise(F.concat(F.lit("HTTP status "),
                                            F.coalesce(F.col("http_status").cast("string"), F.lit("none"))))
                        .alias("_why")))
    last_failure = failures.groupBy("request_id").agg(
        F.max_by("_why", "attempt").alias("_why"), F.max("attempt").alias("_last_failed"))
    out = (requests.select("request_id")
           .join(first, "request_id", "left")
           .join(last_failure, "request_id", "left"))
    attempts = F.coalesce(F.col("_stop"), F.lit(MAX_ATTEMPTS)).cast("int")
    error = (F.when(F.col("content").isNotNull(), F.lit(None).cast("string"))
             .when(F.col("_stop").isNotNull(),
                   F.concat(F.lit("attempt "), F.col("_stop").cast("string"),
                            F.lit(": 2xx reply whose body is not JSON")))
             .when(F.col("_last_failed") == MAX_ATTEMPTS,
                   F.concat(F.lit(f"gave up after {MAX_ATTEMPTS} attempts; last: "), F.col("_why")))
             .otherwise(F.lit(f"gave up after {MAX_ATTEMPTS} attempts; no reply to the last")))
    return out.select("request_id", "content", attempts.alias("attempts"),
                      waited_before(attempts).alias("waited_seconds"),
                      redact(error).alias("error"))


REPLY_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("attempt", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("body", T.BinaryType()),
    T.StructField("transport_error", T.StringType()),
])

Transport = Callable[[str, dict], tuple[int | None, bytes | None, str | None]]


def fetch_live(requests: DataFrame, url_for: Callable[[dict], str], transport: Transport,
               sleep: Callable[[float], None], api_key: str | None = None, key_param: str = "apikey") -> DataFrame:
    """Call ``transport(url, params)`` from the executors for each request,
    following the retry policy, and return the replies it produced in the
    recorded-reply layout (feed them to ``fetch_from_replies``).

    ``transport`` returns (status, body, transport_error) and must not raise;
    ``sleep`` is injected so tests need not wait. The number of partitions of
    ``requests`` bounds how many requests run at once. ``api_key`` is sent as
    the parameter ``key_param`` and taken out of the errors that come back.
    """
    secrets = [] if api_key is None else [api_key, quote(api_key, safe=""), quote_plus(api_key)]

    def without_secrets(error: str | None) -> str | None:
        if error is None:
            return None
        for secret in filter(None, secrets):
            error = error.replace(secret, "***")
        return re.sub(_SECRET, r"\1***", error)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                params = dict(rec.get("params") or {})
                if api_key is not None:
                    params[key_param] = api_key
                url = url_for(rec)
                for attempt in range(1, MAX_ATTEMPTS + 1):
                    status, body, err = transport(url, params)
                    rows.append((rec["request_id"], attempt, status, body, without_secrets(err)))
                    ok = err is None and status is not None and 200 <= status < 300
                    if ok:
                        break
                    if attempt < MAX_ATTEMPTS:
                        sleep(wait_after(attempt))
            yield pd.DataFrame(rows, columns=REPLY_SCHEMA.fieldNames())
    # Every use of the replies would send the requests again, so they are kept.
    path = new_run_dir(requests.sparkSession, "fetch-replies")
    requests.mapInPandas(run, REPLY_SCHEMA).write.parquet(path)
    return requests.sparkSession.read.schema(REPLY_SCHEMA).parquet(path)


def api_url(source_system, endpoint) -> Column:
    """Listing URL of a source's endpoint, without any key."""
    def c(x):
        return F.col(x) if isinstance(x, str) else x
    return F.concat(F.lit("https://api."), c(source_system), F.lit(".example.net/v1/listings/"),
                    c(endpoint))


def http_transport(api_key: str | None = None, key_param: str = "apikey",
                   timeout_seconds: float = 30.0) -> Transport:
    """A transport over the standard library's HTTP client for ``fetch_live``.

    The key is sent as a query parameter and never appears in a returned
    error: transport errors are reported by exception type only."""
    import urllib.error
    import urllib.parse
    import urllib.request

    def call(url: str, params: dict) -> tuple[int | None, bytes | None, str | None]:
        query = dict(params)
        if api_key is not None:
            query[key_param] = api_key
        full = f"{url}?{urllib.parse.urlencode(query)}" if query else url
        try:
            with urllib.request.urlopen(full, timeout=timeout_seconds) as resp:
                return resp.status, resp.read(), None
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read(), None
        except (urllib.error.URLError, TimeoutError, OSError) as exc:
            return None, None, type(exc).__name__
    return call
