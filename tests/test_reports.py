"""Test report tie-breaking and boundary conditions, using handcrafted rows for each rule."""

import json
from datetime import date

from jobweave.plans import loading, scoring
from jobweave.plans.companies import build_company_profiles, resolve_company_entities
from jobweave.plans.economy import with_living_cost
from jobweave.plans.linkage import infer_code_mappings, group_duplicate_offers
from jobweave.sources.offer_files import parse_offer_records
from tests.tables import to_multiset, files, make_df, make_offer

RUN_DATE = date(2025, 6, 1)


def make_job_offer(offer_id, location, salary=None, **fields):
    salary_label = None if salary is None else f"{salary} € par an"
    return make_offer(
        offer_id, lieu_travail_libelle=location, salaire_libelle=salary_label, **fields
    )


def make_living_costs_df(spark, *pairs):
    return make_df(
        spark,
        "living_costs",
        [{"ville": town, "indice": index} for town, index in pairs],
    )


def stations(spark, **traffic_by_town):
    rows = [
        {"station": town, "ville": town, "trafic": n}
        for town, n in traffic_by_town.items()
    ]
    return make_df(spark, "transports", rows)


def test_living_cost_prefers_longest_town_name_then_highest_index_then_alphabetical(
    spark,
):
    towns = [
        ("Kerl", 90),
        ("KERL", 110),
        ("Lurn", 120),
        ("Olve", 120),
        ("Bourg", 70),
        ("Nulle", 0),
    ]
    labels = ["Kerl", "Kerl / Lurn", "Olve / Lurn", "Lurn / Bourg", "Nulle"]
    offers = make_df(
        spark, "offres", [make_job_offer(label, label, 1000) for label in labels]
    )

    result = with_living_cost(offers, make_living_costs_df(spark, *towns))

    assert {
        row.id: (row.ville, row.indice, row.real_pay) for row in result.collect()
    } == {
        "Kerl": ("kerl", 110, 909),
        "Kerl / Lurn": ("lurn", 120, 833),
        "Olve / Lurn": ("lurn", 120, 833),
        "Lurn / Bourg": ("bourg", 70, 1428),
        "Nulle": (None, None, None),
    }


def test_search_thresholds_are_inclusive(spark):
    offers = [
        make_job_offer("on the limits", "busy", 30000, secteur="recent"),
        make_job_offer("too quiet", "quiet", 30000, secteur="recent"),
        make_job_offer("too low", "busy", 29999, secteur="recent"),
        make_job_offer("too late", "busy", 30000, secteur="past"),
    ]
    start_dates = {"recent": "2025-05-02", "past": "2025-05-01"}
    events = [
        {"id": name, "categorie": name, "date_debut": day}
        for name, day in start_dates.items()
    ]

    result = scoring.filter_offers_by_thresholds(
        make_df(spark, "offres", offers),
        stations(spark, busy=1_000_000, quiet=999_999),
        make_df(spark, "networking", events),
        RUN_DATE,
        scoring.SearchThresholds(),
    )

    assert [row.id for row in result.collect()] == ["on the limits"]


def test_pareto_front_keeps_equal_offers_and_drops_dominated_partial_ties(spark):
    offer_specs = {
        "a": ("hub", 10),
        "a2": ("hub", 10),
        "b": ("hub", 9),
        "c": ("far", 10),
    }
    offer_specs |= {"d": ("nowhere", 11), "e": ("hub", None)}
    offers = [
        make_job_offer(offer_id, *spec, secteur="Bois")
        for offer_id, spec in offer_specs.items()
    ]

    pareto_front = scoring.find_pareto_optimal_offers(
        make_df(spark, "offres", offers),
        stations(spark, hub=2**45, far=5),
        make_living_costs_df(spark, ("", 100)),
    )

    assert sorted(row.id for row in pareto_front.collect()) == ["a", "a2", "d"]


def test_entity_resolution_links_urls_and_name_variants_ignoring_empty_urls_and_null_names(
    spark,
):
    rows = [("C", "x"), ("B", "x"), (" b", "y"), ("D", "y"), ("D", ""), ("E", "")]
    rows += [("F", "z"), (None, "z"), (None, "x"), ("F", None), ("E", None)]
    companies = make_df(
        spark, "entreprise", [{"nom": name, "url": url} for name, url in rows]
    )
    employers = ["C", "D", "D", "c"]
    offers = [
        make_offer(str(n), entreprise_nom=name) for n, name in enumerate(employers)
    ]

    entities = resolve_company_entities(companies, make_df(spark, "offres", offers))

    linked = [(name, " b", 4, 3) for name in (" b", "B", "C", "D")]
    assert to_multiset(entities) == to_multiset(
        [*linked, ("E", "E", 1, 0), ("F", "F", 1, 0)]
    )


def test_profile_breaks_sector_ties_alphabetically_and_treats_run_date_as_upcoming(
    spark,
):
    sectors = ["Vin", "VIN", "Bois", "bois", "Art", None, None, None]
    offers = [
        make_offer(str(n), entreprise_nom="Sud", secteur=name)
        for n, name in enumerate(sectors)
    ]
    start_dates = ["2025-05-31", "2025-06-01", "2025-06-02", None]
    events = [{"id": str(day), "nom": "SUD", "date_debut": day} for day in start_dates]
    tables = {"offres": offers, "entreprise": [], "networking": events}

    profiles = build_company_profiles(
        *(make_df(spark, *table) for table in tables.items()), RUN_DATE
    )

    assert profiles.collect() == [("Sud", None, 8, "bois", 4, RUN_DATE)]


def test_duplicate_grouping_requires_title_company_and_town(spark):
    titles = {"9": "Scieur", "10": " SCIEUR ", "3": " ", "4": ""}
    offers = [
        make_job_offer(i, f"{i} - Ys", intitule=t, entreprise_nom="Sud")
        for i, t in titles.items()
    ]
    offers += [
        make_job_offer(i, "ailleurs", intitule="Scieur", entreprise_nom="Sud")
        for i in "56"
    ]

    groups = group_duplicate_offers(
        make_df(spark, "offres", offers), make_living_costs_df(spark, ("Ys", 100))
    )

    assert to_multiset(groups) == to_multiset(
        [("9", "10", 2), ("10", "10", 2), *((i, i, 1) for i in "3456")]
    )


def test_same_file_id_in_different_sources_counts_as_distinct_files(spark):
    records = parse_offer_records(
        make_df(
            spark,
            "board_files",
            files('[{"id": 7}, {"id": "7", "companyUrl": "unused"}]'),
        ),
        make_df(
            spark, "agency_files", files('{"resultats": [{"id": "7", "intitule": ""}]}')
        ),
    )
    assert loading.summarize_duplicate_keys(records, loading.OFFERS).collect() == [
        ("offres", "7", 3, 2, 2)
    ]


def test_code_mappings_use_only_jobs_unambiguous_in_both_sources(spark):
    levels = [
        ("a", "Senior"),
        ("a", "Senior"),
        ("b", "Senior"),
        ("c", "Senior"),
        ("d", "Confirmé"),
    ]
    levels += [("unclear", "Senior"), ("unclear", "Débutant")]
    board = [
        {
            "title": title,
            "companyName": "Sud",
            "location": "Ys",
            "experienceLevel": level,
        }
        for title, level in levels
    ]
    common_fields = {
        "entreprise": {"nom": "SUD"},
        "lieuTravail": {"libelle": "29 - YS"},
    }
    agency = [
        {"intitule": title, "experienceExige": "E", **common_fields}
        for title, _ in levels
    ]
    records = parse_offer_records(
        make_df(spark, "board_files", files(json.dumps(board))),
        make_df(spark, "agency_files", files(json.dumps({"resultats": agency}))),
    )

    mappings = infer_code_mappings(records, make_living_costs_df(spark, ("Ys", 100)))

    assert to_multiset(mappings.drop("column_name")) == to_multiset(
        [("E", "Senior", 3, 0.75), ("E", "Confirmé", 1, 0.25)]
    )
