"""Test that every deterministic query returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from jobweave.queries import changes, companies, loading, offers, seekers
from tests.query_sql import QUERY_SQL
from tests.tables import (
    to_multiset,
    make_offer,
    get_physical_plan,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def runs(spark, request):
    """Run the selected queries four at a time, as single-threaded planning dominates on small data."""

    def run_query(query, data_dir):
        result = query(spark, data_dir)
        return result, to_multiset(result)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    calls = [(case["query"], request.getfixturevalue(case["folder"])) for case in cases]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {call: pool.submit(run_query, *call) for call in calls}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize("query", QUERY_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(runs, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    columns, expected = run_sql(data_dir, QUERY_SQL[query])

    result, rows = runs[query, data_dir].result()

    assert result.columns == columns
    assert rows == expected
    plan = get_physical_plan(result)
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_edge_case_data_produces_rows_for_every_query(awkward_dir):
    empty_queries = [
        q.__name__ for q, sql in QUERY_SQL.items() if not run_sql(awkward_dir, sql)[1]
    ]
    assert empty_queries == []


@pytest.mark.parametrize(
    "query",
    [
        loading.integrate_sources,
        loading.source_completeness,
        changes.apply_changes_and_refresh,
        companies.company_identity_groups,
        offers.offer_line_changes,
        offers.offer_scorecard,
        seekers.keyword_offer_search,
    ],
)
def test_query_matches_reference_sql_on_empty_tables(spark, tmp_path, query):
    data_dir = write_tables(tmp_path)
    assert to_multiset(query(spark, data_dir)) == run_sql(data_dir, QUERY_SQL[query])[1]


@pytest.fixture(scope="module")
def long_terms_dir(awkward, tmp_path_factory):
    """Write the edge-case tables with an added 5,000-character keyword, event name and town."""
    term = " ".join(f"mot{n:06}" for n in range(500))
    extra_rows = {
        "offres": make_offer(
            "long", description=term, lieu_travail_libelle=term, entreprise_nom=term
        ),
        "networking": {"id": "long", "nom": term, "date_debut": "2025-07-01"},
        "transports": {
            "station": "long",
            "trafic": 1,
            "correspondance1": "Z",
            "ville": term,
        },
        "seekers": {"seeker_id": 10**9, "mots_cles": [term], "candidatures": ["long"]},
    }
    extended_tables = {name: [*awkward[name], row] for name, row in extra_rows.items()}
    return write_tables(tmp_path_factory.mktemp("long"), **awkward | extended_tables)


@pytest.mark.parametrize("folder", ["long_terms_dir"])
@pytest.mark.parametrize(
    "query",
    [
        seekers.keyword_offer_search,
        seekers.recommend_events,
        companies.company_profile,
        offers.offer_transport_access,
        offers.offer_town_resolution,
        offers.offer_busiest_stations,
        offers.offers_per_line,
    ],
)
def test_query_matches_reference_sql_on_very_long_terms(runs, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    assert runs[query, data_dir].result()[1] == run_sql(data_dir, QUERY_SQL[query])[1]
