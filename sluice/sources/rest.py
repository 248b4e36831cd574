"""REST endpoints as Spark sources.

``RestDataSource`` (format ``sluice_rest``) issues a list of requests, one
input partition per request, so requests run in parallel on executors and the
partition count bounds the load on the API.  Each request becomes one row in
the same layout as the stored response tables (``response_id, request_url,
fetched_at, http_status, body``), so the users and localities jobs take its
output unchanged.  A failed request is a row with its status (or 0 and an
``error``), never a lost request.

``lookup`` makes one request per row of a DataFrame (the cities of each state)
with ``mapInPandas``, again on executors.

Spark may run a task twice; store raw responses once (``replace_table``)
before validating them, so every later step reads the same answers.

The transport is a function ``(method, url, body, timeout, options) ->
(status, text)`` named by an importable ``"module:function"`` path, so
executors can load it; ``options`` is a dict passed through from the caller.
``urllib_transport`` calls the network; ``replay_transport`` answers from a
folder of recorded responses.
"""

from __future__ import annotations

import hashlib
import importlib
import json
import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

RESPONSE_SCHEMA = ("response_id bigint, request_url string, fetched_at timestamp, http_status int, "
                   "body string, error string")
DEFAULT_TIMEOUT = 30.0


def urllib_transport(method: str, url: str, body: str | None, timeout: float,
                     options: dict | None = None) -> tuple[int, str]:
    """HTTP call with the standard library; non-2xx statuses are returned."""
    import urllib.error
    import urllib.request
    data = body.encode("utf-8") if body is not None else None
    req = urllib.request.Request(url, data=data, method=method,
                                 headers={"Content-Type": "application/json"} if data else {})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")


def request_key(method: str, url: str, body: str | None) -> str:
    """File name of a recorded response."""
    return hashlib.sha1(json.dumps([method.upper(), url, body]).encode()).hexdigest()


def replay_transport(method: str, url: str, body: str | None, timeout: float,
                     options: dict | None = None) -> tuple[int, str]:
    """Answer from recorded responses in ``options["replay_dir"]/<key>.json``
    (``{"status": int, "body": str}``); an unknown request is a 404."""
    path = os.path.join((options or {})["replay_dir"], request_key(method, url, body) + ".json")
    if not os.path.exists(path):
        return 404, ""
    with open(path, encoding="utf-8") as fh:
        rec = json.load(fh)
    return int(rec["status"]), rec.get("body")


def record_response(folder: str, method: str, url: str, body: str | None, status: int, text: str | None) -> None:
    """Store one recorded response for :func:`replay_transport`."""
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, request_key(method, url, body) + ".json"), "w", encoding="utf-8") as fh:
        json.dump({"status": status, "body": text}, fh)


def load_transport(path: str):
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)


def _call(transport, method, url, body, timeout, options):
    import datetime
    fetched = datetime.datetime.now(datetime.timezone.utc)
    try:
        status, text = transport(method, url, body, timeout, options)
        return fetched, int(status), text, None
    except Exception as exc:
        return fetched, 0, None, f"{type(exc).__name__}: {exc}"


class _Request(InputPartition):
    def __init__(self, request_id: int, method: str, url: str, body: str | None):
        super().__init__(request_id)
        self.request_id, self.method, self.url, self.body = request_id, method, url, body


class _RestReader(DataSourceReader):
    def __init__(self, options: dict):
        self.requests = json.loads(options["requests"])
        self.transport = options.get("transport", "sluice.sources.rest:urllib_transport")
        self.timeout = float(options.get("timeout", DEFAULT_TIMEOUT))
        self.transport_options = json.loads(options.get("transport_options", "{}"))

    def partitions(self):
        return [_Request(int(r.get("id", i)), r.get("method", "GET"), r["url"], r.get("body"))
                for i, r in enumerate(self.requests)]

    def read(self, partition: _Request) -> Iterator[tuple]:
        transport = load_transport(self.transport)
        fetched, status, text, error = _call(transport, partition.method, partition.url, partition.body,
                                             self.timeout, self.transport_options)
        yield (partition.request_id, partition.url, fetched, status, text, error)


class RestDataSource(DataSource):
    """``spark.read.format("sluice_rest").option("requests", json_list)``.

    Options: ``requests`` (JSON list of ``{"id", "method", "url", "body"}``),
    ``transport`` (``"module:function"``), ``transport_options`` (JSON
    object handed to the transport), ``timeout`` (seconds).
    """

    @classmethod
    def name(cls) -> str:
        return "sluice_rest"

    def schema(self) -> str:
        return RESPONSE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _RestReader(self.options)


def read_rest(spark: SparkSession, requests: list[dict], transport: str | None = None,
              timeout: float = DEFAULT_TIMEOUT, transport_options: dict | None = None) -> DataFrame:
    """Issue ``requests`` (dicts with ``url`` and optional ``id``, ``method``,
    ``body``) in parallel and return one response row per request."""
    spark.dataSource.register(RestDataSource)
    reader = spark.read.format("sluice_rest").option("requests", json.dumps(requests)) \
        .option("timeout", str(timeout)).option("transport_options", json.dumps(transport_options or {}))
    if transport:
        reader = reader.option("transport", transport)
    return reader.load()


def lookup(parents: DataFrame, url_col: str, body_col: str | None = None, method: str = "POST",
           transport: str = "sluice.sources.rest:urllib_transport", timeout: float = DEFAULT_TIMEOUT,
           partitions: int | None = None, transport_options: dict | None = None) -> DataFrame:
    """One request per parent row, made on executors.

    Adds ``fetched_at, http_status, body, error`` to each parent row.
    ``partitions`` caps how many requests run at once.
    """
    out_schema = ", ".join(f"`{c}` {t}" for c, t in parents.dtypes) + \
        ", fetched_at timestamp, http_status int, body string, error string"
    cols = parents.columns
    opts = dict(transport_options or {})

    def fetch(batches):
        import pandas as pd
        fn = load_transport(transport)
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                payload = rec.get(body_col) if body_col else None
                fetched, status, text, error = _call(fn, method, rec[url_col], payload, timeout, opts)
                rows.append({**rec, "fetched_at": fetched, "http_status": status, "body": text, "error": error})
            yield pd.DataFrame(rows, columns=[*cols, "fetched_at", "http_status", "body", "error"])

    source = parents.repartition(partitions) if partitions else parents
    return source.mapInPandas(fetch, out_schema)
