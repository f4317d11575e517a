from datetime import date

import pytest

from jobweave.plans.mediator import Filter, Order, Request, execute_request
from jobweave.plans.scoring import SearchThresholds
from jobweave.plans.views import VIEWS
from jobweave.queries.offers import mediator_cross_search
from jobweave.sources.tables import make_table_reader
from tests.tables import make_offer, get_physical_plan, write_tables

RUN_DATE = date(2025, 6, 1)
# Synthetic SQL injection attempt.
SQL_INJECTION_PAYLOAD = "x' OR '1'='1"


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    titles = {
        "1": "Éditeur",
        "2": "100% Cariste",
        "3": None,
        "4": SQL_INJECTION_PAYLOAD,
    }
    common_fields = {
        "secteur": "Formation",
        "lieu_travail_libelle": "Ys",
        "entreprise_nom": "Sud",
    }
    data_dir = write_tables(
        tmp_path_factory.mktemp("mediator"),
        offres=[
            make_offer(offer_id, intitule=title, **common_fields)
            for offer_id, title in titles.items()
        ],
        networking=[
            {"id": day, "nom": "sud", "categorie": "formation", "date_debut": day}
            for day in ("2025-05-20", "2025-07-01")
        ],
        transports=[
            {"station": f"S{n}", "trafic": n, "ville": "ys"} for n in (9, 100, None)
        ],
    )
    return lambda request: execute_request(
        request, make_table_reader(spark, data_dir), RUN_DATE
    )


@pytest.mark.parametrize(
    "test, value, ids",
    [
        ("equals", "éDITEUR", "1"),
        ("equals", SQL_INJECTION_PAYLOAD, "4"),
        ("equals", None, ""),
        ("differs", "éditeur", "24"),
        ("contains", "%", "2"),
        ("contains", "_", ""),
        ("starts_with", 100, "2"),
        ("one_of", ["ÉDITEUR", "100% cariste"], "12"),
        ("one_of", [], ""),
        ("is_null", None, "3"),
        ("is_not_null", None, "124"),
    ],
)
def test_text_filters_ignore_case_and_treat_values_as_literals(ask, test, value, ids):
    df = ask(
        Request("offres_view", [Filter("intitule", test, value)], ["id"], [Order("id")])
    )
    assert "".join(row.id for row in df.collect()) == ids


def test_json_request_filters_by_date_and_ranks_results(ask):
    request = {
        "view": "offres_networking_view",
        "filters": [
            {"column": "date_debut", "test": "at_least", "value": "2025-06-01"}
        ],
        "columns": ["id", "date_debut"],
        "order": [{"column": "intitule", "descending": True}],
        "limit": 2,
    }
    df = ask(Request.from_mapping(request))
    assert df.columns == ["rank", "id", "date_debut"]
    assert df.collect() == [(1, "1", date(2025, 7, 1)), (2, "4", date(2025, 7, 1))]
    assert "TakeOrderedAndProject" in get_physical_plan(df)


@pytest.mark.parametrize("limit", [20_000, 10**12])
def test_large_limit_preserves_rank(ask, limit):
    def collect_top(count):
        request = {
            "view": "offres_view",
            "order": [{"column": "id", "descending": True}],
        }
        return ask(Request.from_mapping(request | {"limit": count})).collect()

    assert collect_top(limit) == collect_top(1000)


def test_defaults_to_view_sort_order(ask):
    df = ask(
        Request("offres_transport_view", [Filter("id", "equals", "1")], ["trafic"])
    )
    assert [row.trafic for row in df.collect()] == [100, 9, None]


def test_numeric_filters_are_pushed_down(ask, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    df = ask(
        Request("offres_transport_view", [Filter("trafic", "at_most", 10)], ["station"])
    )
    assert {row.station for row in df.collect()} == {"S9"}
    assert "LessThanOrEqual(trafic,10)" in get_physical_plan(df)


@pytest.mark.parametrize("view", VIEWS)
def test_every_view_is_queryable(ask, view):
    assert ask(Request(view, limit=1)).count() == 1


@pytest.mark.parametrize(
    "request_fields",
    [
        {"view": "offres"},
        {"view": "offres_view", "columns": ["*"]},
        {"view": "offres_view", "order": [{"column": "length(id)"}]},
        {"view": "offres_view", "filters": [{"column": "trafic", "test": "is_null"}]},
        {
            "view": "offres_view",
            "filters": [{"column": "id", "test": "like", "value": "%"}],
        },
        {
            "view": "offres_view",
            "filters": [{"column": "id", "test": "one_of", "value": "12"}],
        },
        {
            "view": "offres_view",
            "filters": [{"column": "id", "test": "equals", "value": {}}],
        },
        {"view": "offres_view", "limit": -1},
        {"view": "offres_view", "limit": 2.5},
    ],
)
def test_rejects_malformed_requests(ask, request_fields):
    with pytest.raises(ValueError):
        ask(Request.from_mapping(request_fields))


def test_stricter_search_thresholds_return_subset_of_offers(spark, medium_dir):
    def search_offer_ids(**thresholds):
        df = mediator_cross_search(spark, medium_dir, SearchThresholds(**thresholds))
        return {row.id for row in df.collect()}

    baseline_ids = search_offer_ids()
    assert search_offer_ids(min_traffic=10_000_000) < baseline_ids
    assert search_offer_ids(min_yearly_pay=45_000) < baseline_ids
    assert search_offer_ids(max_event_age_days=-60) < baseline_ids
