"""Localities: strict load, de-duplication and dense ids."""

import datetime
import json

import pytest

from sluice.operators.constraints import ConstraintViolation
from sluice.plans import localities as L

SCHEMA = ("request_id bigint, endpoint string, country string, state string, requested_at timestamp, "
          "http_status int, body string")
STATES = "https://geo.example.test/api/v0.1/countries/states"
CITIES = "https://geo.example.test/api/v0.1/countries/state/cities"
T0 = datetime.datetime(2024, 1, 1)


def responses(spark):
    # Made-up states and cities responses.
    states = {"error": False, "data": {"states": [
        {"name": "Alpha", "state_code": "AA"}, {"name": "", "state_code": "XX"}, {"name": None, "state_code": "YY"},
        {"name": "Beta", "state_code": None}, {"name": "Alpha", "state_code": "AA"}, {"name": "Gamma", "state_code": "GG"}]}}
    rows = [(1, STATES, "United States", None, T0, 200, json.dumps(states)),
            (2, CITIES, "United States", "Alpha", T0, 200, json.dumps({"error": False, "data": ["Rome", "Paris", None]})),
            (3, CITIES, "United States", "Beta", T0, 200, json.dumps({"error": False, "data": ["Rome"]})),
            (4, CITIES, "United States", "Gamma", T0, 200, json.dumps({"error": False, "data": ["Paris", "Oslo"]})),
            (5, CITIES, "United States", "Delta", T0, 500, None),
            (6, CITIES, "United States", "Gamma", T0, 200, json.dumps({"msg": "no flag", "data": ["Lima"]}))]
    return spark.createDataFrame(rows, SCHEMA)


def test_state_list_keep_flags(spark):
    got = [(r.position, r.name, r.keep) for r in L.state_list(responses(spark)).orderBy("position").collect()]
    assert got == [(0, "Alpha", True), (1, "", False), (2, None, False), (3, "Beta", True), (4, "Alpha", True),
                   (5, "Gamma", True)]


def test_ids_are_dense_in_response_order(spark):
    got = [(r.id, r.nome_cidade, r.nome_estado, r.state_position) for r in
           L.locality_ids(responses(spark)).orderBy("id").collect()]
    assert [g[0] for g in got] == list(range(1, len(got) + 1))
    assert [g[1] for g in got] == ["Rome", "Paris", "Rome", "Rome", "Paris", "Paris", "Oslo"]


def test_strict_load_rejects_and_dedupe_keeps_first(spark):
    with pytest.raises(ConstraintViolation):
        L.localities(responses(spark), dedupe=False).collect()
    got = [(r.id, r.nome_cidade, r.codigo_estado) for r in
           L.localities(responses(spark)).orderBy("id").collect()]
    assert got == [(1, "Rome", "AA"), (2, "Paris", "AA"), (3, "Paris", "GG"), (4, "Oslo", "GG")]


def test_failed_requests(spark):
    got = {r.request_id: r.reason for r in L.locality_failed_requests(responses(spark)).collect()}
    assert got == {5: "http_error", 6: "no_error_flag"}


def test_consistency_labels(spark):
    table = L.localities(responses(spark))
    users = spark.createDataFrame([(1, "Rome", "AA"), (2, "Rome", "ZZ"), (3, "Paris", "ZZ"), (4, "Nowhere", "AA"),
                                   (5, None, "AA")], "id bigint, cidade string, UF string")
    got = {r.id: (r.status, r.suggested_uf) for r in L.city_state_consistency(users, table).collect()}
    assert got == {1: ("valid", None), 2: ("repairable", "AA"), 3: ("ambiguous", None), 4: ("unknown", None),
                   5: ("incomplete", None)}
