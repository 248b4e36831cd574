"""REST source and per-row lookup, answered from recorded responses (no network)."""

import os
import tempfile

from pyspark.sql import functions as F

from compare import diff
from sluice.plans import localities as L
from sluice.plans import users as U
from sluice.sources import rest
from sluice.sources.tables import locality_responses, user_pages

REPLAY = "sluice.sources.rest:replay_transport"


def test_rest_source_feeds_users_load(spark, sf0001):
    pages = user_pages(spark, sf0001).collect()
    folder = tempfile.mkdtemp(prefix="replay-")
    requests = []
    for p in pages:
        # One recorded answer per distinct URL (a re-fetched page keeps its last answer).
        rest.record_response(folder, "GET", p.request_url, None, p.http_status, p.body)
    urls = sorted({p.request_url for p in pages})
    for i, url in enumerate(urls):
        requests.append({"id": i, "url": url})
    got = rest.read_rest(spark, requests, transport=REPLAY, transport_options={"replay_dir": folder})
    rows = got.collect()
    assert len(rows) == len(urls)
    assert {r.request_url for r in rows} == set(urls)
    assert all(r.error is None for r in rows)
    # The response rows have the stored layout, so the users job takes them as they are.
    users = U.build_users(got.drop("error"))
    assert users.where(F.col("id").isNull()).count() == 0
    assert users.count() > 0


def test_unknown_request_is_a_row_not_a_loss(spark):
    folder = tempfile.mkdtemp(prefix="replay-")
    got = rest.read_rest(spark, [{"id": 7, "url": "https://api.example.test/none"}], transport=REPLAY,
                         transport_options={"replay_dir": folder}).collect()
    assert [(r.response_id, r.http_status) for r in got] == [(7, 404)]


def test_failing_transport_reports_error(spark):
    got = rest.read_rest(spark, [{"id": 1, "url": "https://api.example.test/x"}],
                         transport="sluice.sources.rest:replay_transport", transport_options={}).collect()
    assert got[0].http_status == 0 and "KeyError" in got[0].error


def test_lookup_per_state_matches_recorded_cities(spark, sf001):
    recorded = locality_responses(spark, sf001).where(F.col("endpoint").endswith("/countries/state/cities"))
    folder = tempfile.mkdtemp(prefix="replay-")
    for r in recorded.collect():
        body = '{"country": "%s", "state": "%s"}' % (r.country, r.state)
        rest.record_response(folder, "POST", r.endpoint, body, r.http_status, r.body)
    parents = recorded.select("request_id", "endpoint", "country", "state", "requested_at",
                              F.format_string('{"country": "%s", "state": "%s"}', "country", "state").alias("req"))
    fetched = rest.lookup(parents, "endpoint", "req", transport=REPLAY, partitions=4,
                          transport_options={"replay_dir": folder})
    responses = fetched.select("request_id", "endpoint", "country", "state", "requested_at", "http_status", "body")
    assert diff([tuple(r) for r in L.city_lists(responses).collect()],
                [tuple(r) for r in L.city_lists(locality_responses(spark, sf001)).collect()]) == ([], [])
