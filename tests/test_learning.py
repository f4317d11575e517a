"""Evaluate the models on holdout data and test them on edge cases."""

import math
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from jobweave.jobs.learn import publish_predictions
from jobweave.learning.applications import recommend_from_applications
from jobweave.learning.pay import estimate_pay
from jobweave.learning.sectors import predict_sectors
from jobweave.learning.vocabulary import align_sectors
from jobweave.queries import learning
from jobweave.queries.offers import YEARLY_PAY_SQL
from jobweave.sources.tables import read_table
from tests.tables import (
    to_multiset,
    measure_shuffle_bytes,
    make_df,
    make_offer,
    run_sql,
)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def mask_holdout_labels(offers, labels, column):
    """Return a random 10% of the labels by offer id, and the offers with `column` null for those ids."""
    holdout = dict(random.Random(1).sample(sorted(labels.items()), len(labels) // 10))
    return holdout, [
        offer | {column: None} if offer["id"] in holdout else offer for offer in offers
    ]


def read_stated_salaries(data_dir):
    return {
        offer_id: pay
        for offer_id, _, pay in run_sql(data_dir, YEARLY_PAY_SQL)[1]
        if pay
    }


def validate_and_get_recommended_ids(recommendations, seekers, offer_ids):
    """Return offer ids per seeker, asserting each has ten ranked new offers (or all that remain)."""
    rows_by_seeker = defaultdict(list)
    for row in recommendations.orderBy("rank").collect():
        rows_by_seeker[row.seeker_id].append(row)
    for seeker in seekers:
        rows, eligible_ids = rows_by_seeker[seeker["seeker_id"]], offer_ids - set(
            seeker["candidatures"] or []
        )
        scores = [row.score for row in rows]
        assert [row.rank for row in rows] == list(
            range(1, min(10, len(eligible_ids)) + 1)
        )
        assert len({row.offre_id for row in rows} & eligible_ids) == len(rows)
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
    return {
        seeker_id: {row.offre_id for row in rows}
        for seeker_id, rows in rows_by_seeker.items()
    }


def test_predicts_most_holdout_sectors_correctly(spark, medium_dir, empty_store):
    offers = read_rows(medium_dir, "offres")
    labels = {
        offer["id"]: offer["secteur"].lower() for offer in offers if offer["secteur"]
    }
    holdout, offers = mask_holdout_labels(offers, labels, "secteur")

    result = predict_sectors(make_df(spark, "offres", offers))
    predictions = publish_predictions(empty_store, "out", result)

    rows = [
        row for row in predictions.orderBy("confidence").collect() if row.id in holdout
    ]
    correct = [row.predicted_secteur == holdout[row.id] for row in rows]
    accuracy = sum(correct) / len(holdout)
    midpoint = len(correct) // 2
    assert accuracy > 0.65
    assert sum(correct[midpoint:]) > sum(correct[:midpoint])
    assert empty_store.read("out_report").first().accuracy == pytest.approx(
        accuracy, abs=0.07
    )


def test_every_unlabelled_offer_gets_a_known_sector(spark, awkward, awkward_dir):
    rows = learning.predict_missing_sector(spark, awkward_dir).collect()
    labels = {
        offer["secteur"].lower() for offer in awkward["offres"] if offer["secteur"]
    }
    unlabelled_ids = [
        offer["id"] for offer in awkward["offres"] if not offer["secteur"]
    ]
    assert sorted(row.id for row in rows) == sorted(unlabelled_ids)
    assert all(
        row.predicted_secteur in labels and 0 <= row.confidence <= 1 for row in rows
    )


@pytest.mark.parametrize(
    "stated, predicted", [([], None), (["Bois", "BOIS", "Vin"], "bois")]
)
def test_blank_offer_falls_back_to_most_frequent_sector_if_any(
    spark, stated, predicted
):
    offers = [
        make_offer(str(n), intitule="Scieur", secteur=name)
        for n, name in enumerate(stated)
    ]
    result = predict_sectors(make_df(spark, "offres", [make_offer("blank"), *offers]))
    assert to_multiset(result.predictions.drop("confidence")) == to_multiset(
        [("blank", predicted)]
    )


def test_estimates_most_holdout_salaries_within_ten_percent(spark, medium_dir):
    salaries = read_stated_salaries(medium_dir)
    holdout, offers = mask_holdout_labels(
        read_rows(medium_dir, "offres"), salaries, "salaire_libelle"
    )

    living_costs = read_table(spark, medium_dir, "living_costs")
    result = estimate_pay(make_df(spark, "offres", offers), living_costs)

    estimates = dict(result.predictions.collect())
    share_in_tolerance = sum(
        abs(estimates[i] - pay) <= 0.1 * pay for i, pay in holdout.items()
    ) / len(holdout)
    assert share_in_tolerance > 0.7
    assert result.report.first().share_within_10_percent == pytest.approx(
        share_in_tolerance, abs=0.1
    )


def test_every_offer_without_pay_gets_a_positive_estimate(spark, awkward, awkward_dir):
    rows = learning.estimate_missing_pay(spark, awkward_dir).collect()
    missing_pay_ids = {
        offer["id"] for offer in awkward["offres"]
    } - read_stated_salaries(awkward_dir).keys()
    assert sorted(row.id for row in rows) == sorted(missing_pay_ids)
    assert all(0 < row.estimated_pay < math.inf for row in rows)


@pytest.mark.parametrize(
    "amounts, estimate",
    [
        ([], None),
        ([30000], 30000),
        ([20000, 45000], 30000),
        ([29000, 31000] * 9 + [3], 29983),
    ],
)
def test_estimate_pay_handles_small_samples_and_ignores_outliers(
    spark, amounts, estimate
):
    offers = [
        make_offer(str(n), salaire_libelle=f"{pay} € par an")
        for n, pay in enumerate(amounts)
    ]
    offers = make_df(spark, "offres", [make_offer("blank"), *offers])
    result = estimate_pay(offers, make_df(spark, "living_costs", []))
    rounded_df = result.predictions.selectExpr("id", "rint(estimated_pay)")
    assert rounded_df.collect() == [("blank", estimate)]


def test_recommender_hit_rate_beats_popularity_baseline(spark, medium_dir):
    offer_ids = {offer["id"] for offer in read_rows(medium_dir, "offres")}
    seekers = read_rows(medium_dir, "seekers")
    holdout = {}
    for seeker in seekers:
        applied_ids = [
            i for i in dict.fromkeys(seeker["candidatures"] or []) if i in offer_ids
        ]
        if len(applied_ids) >= 3:
            holdout[seeker["seeker_id"]] = applied_ids.pop()
        seeker["candidatures"] = applied_ids
    popular_ids = [
        i
        for i, _ in Counter(i for s in seekers for i in s["candidatures"]).most_common()
    ]
    baseline_hits = sum(
        holdout.get(s["seeker_id"])
        in [i for i in popular_ids if i not in s["candidatures"]][:10]
        for s in seekers
    )

    offers = read_table(spark, medium_dir, "offres")
    result = recommend_from_applications(make_df(spark, "seekers", seekers), offers)

    recommended_ids = validate_and_get_recommended_ids(
        result.predictions, seekers, offer_ids
    )
    model_hits = sum(
        offer_id in recommended_ids[seeker_id]
        for seeker_id, offer_id in holdout.items()
    )
    assert model_hits > max(5 * baseline_hits, 0.12 * len(holdout))
    report = result.report.first()
    assert report.hit_rate > 3 * report.popularity_hit_rate


def test_edge_case_seekers_get_ten_new_offers_or_all_remaining(
    spark, awkward, awkward_dir
):
    recommendations = learning.learned_offer_recommendations(spark, awkward_dir)
    offer_ids = {offer["id"] for offer in awkward["offres"]}
    recommended_ids = validate_and_get_recommended_ids(
        recommendations, awkward["seekers"], offer_ids
    )
    assert min(map(len, recommended_ids.values())) < 10


def test_aligns_sectors_by_name_stems_and_offer_text(spark):
    descriptions_by_sector = {
        "Droit des affaires": "Plaidoirie et arbitrage en équipe",
        "Formation des adultes": "Animer des cours en équipe",
        "Gros œuvre – filière béton": "Coffrage en équipe",
        "Chimie fine": "Synthèse en équipe",
        " - ": None,
        None: "Concerts",
    }
    offers = [
        make_offer(f"{sector}{n}", secteur=sector, description=text)
        for sector, text in descriptions_by_sector.items()
        for n in range(4)
    ]
    categories = [
        "Concours de plaidoiries",
        "ADULTE : formations",
        "Formation continue",
        None,
        "",
    ]
    categories += [
        "Gros oeuvre",
        "Transformation numérique",
        "Sports d'équipe",
        "Concerts",
    ]
    events = [{"id": str(n), "categorie": name} for n, name in enumerate(categories)]

    result = align_sectors(
        make_df(spark, "offres", offers), make_df(spark, "networking", events)
    )

    rows = result.predictions.collect()
    assert to_multiset([row[:3] for row in rows]) == to_multiset(
        [
            ("droit des affaires", 1, "concours de plaidoiries"),
            ("formation des adultes", 1, "adulte : formations"),
            ("formation des adultes", 2, "formation continue"),
            ("gros œuvre – filière béton", 1, "gros oeuvre"),
        ]
    )
    assert all(0 < row.similarity <= 1 for row in rows)


def test_niche_sectors_align_within_parent_sector(spark, medium_dir):
    def get_parent_sector(name):
        return name.split(" – ")[0].strip()

    top_matches = (
        learning.align_sectors_with_categories(spark, medium_dir)
        .filter("rank = 1")
        .collect()
    )

    categories = {
        (event["categorie"] or "").lower()
        for event in read_rows(medium_dir, "networking")
    }
    sectors = {
        (offer["secteur"] or "").lower() for offer in read_rows(medium_dir, "offres")
    } - {""}
    alignable = {
        name
        for name in sectors
        if get_parent_sector(name) in set(map(get_parent_sector, categories))
    }
    correct = {
        row.secteur
        for row in top_matches
        if get_parent_sector(row.secteur) == get_parent_sector(row.categorie)
    }
    assert len(correct) >= 0.95 * len(alignable) > len(sectors & categories)


def test_alignment_handles_short_and_common_words(spark):
    sectors = ["RH", "IT", "Vente", "販売", *(f"Vente – rayon{n}x" for n in range(30))]
    offers = [make_offer(str(n), secteur=name) for n, name in enumerate(sectors)]
    categories = ["Forum RH", "it", "Ventes", "販売", "Rayon7x"]
    events = [{"id": str(n), "categorie": name} for n, name in enumerate(categories)]

    result = align_sectors(
        make_df(spark, "offres", offers), make_df(spark, "networking", events)
    )

    top_matches = dict(
        result.predictions.filter("rank = 1").select("secteur", "categorie").collect()
    )
    assert len(top_matches) == len(sectors)
    expected = {"rh": "forum rh", "it": "it", "vente": "ventes", "販売": "販売"}
    assert top_matches.items() >= (expected | {"vente – rayon7x": "rayon7x"}).items()


def test_alignment_matches_brute_force(spark):
    # Synthetic names built from numbered words, each of which is its own stem.
    rng = random.Random(2)
    words = [f"w{n}" for n in range(16)]
    names = [" ".join(rng.sample(words, size)) for size in (1, 2, 3, 5, 8, 9, 11, 14)]
    names += ["k1 k2 k3", " ".join(f"v{n}" for n in range(10))]
    # Include each name twice so that no word is unique to a single sector.
    sectors = {
        name + suffix: set(name.split()) for name in names for suffix in ("", " !")
    }
    categories = Counter(
        " ".join(rng.sample(words, rng.randint(1, 12))) for _ in range(150)
    )
    categories.update(
        ["k1 k2", "v9", *(f"k1 k2 k3 p1 p2 p3 p4 p5 p6 q{n}" for n in range(3))]
    )
    offers = [
        make_offer(str(n), secteur=s, intitule="", description="")
        for n, s in enumerate(sectors)
    ]
    events = [
        {"id": str(n), "categorie": name}
        for n, name in enumerate(categories.elements())
    ]
    doc_freq = Counter(stem for stems in sectors.values() for stem in stems)

    def sum_idf(stems):
        return sum(math.log1p(len(sectors) / doc_freq[stem]) for stem in stems)

    def compute_similarity(stems, category):
        shared = stems.intersection(category.split())
        return math.sqrt(
            sum_idf(shared) / sum_idf(stems) * len(shared) / len(category.split())
        )

    result = align_sectors(
        make_df(spark, "offres", offers), make_df(spark, "networking", events)
    )

    rows = result.predictions.orderBy("rank").collect()
    for sector, stems in sectors.items():
        scores = {name: compute_similarity(stems, name) for name in categories}
        expected = pytest.approx(
            sorted(filter(None, scores.values()), reverse=True)[:3]
        )
        actual = {
            row.categorie: row.similarity for row in rows if row.secteur == sector
        }
        assert (
            list(actual.values()) == expected
            and [scores[name] for name in actual] == expected
        )


def test_learned_vocabulary_generalizes_to_holdout_offers(spark, medium_dir):
    tables = (read_table(spark, medium_dir, name) for name in ("offres", "networking"))
    report = align_sectors(*tables).report.first()
    assert report.n_understood > 100 and report.accuracy > 0.6


def test_pay_model_fits_when_interquartile_range_is_zero(spark):
    def make_offers(prefix, count, title, pay):
        return [
            make_offer(f"{prefix}{n}", intitule=title, salaire_libelle=pay)
            for n in range(count)
        ]

    offers = make_offers("a", 90, "Cariste", "20000 € par an") + make_offers(
        "b", 10, "Pilote", "80000 € par an"
    )
    offers += [
        make_offer("low", intitule="Cariste"),
        make_offer("high", intitule="Pilote"),
    ]

    result = estimate_pay(
        make_df(spark, "offres", offers), make_df(spark, "living_costs", [])
    )

    assert dict(result.predictions.collect()) == pytest.approx(
        {"low": 2e4, "high": 8e4}, rel=0.02
    )


def test_skew_handling_preserves_recommendations_for_seeker_with_many_applications(
    spark, monkeypatch
):
    offers = [make_offer(f"{n:05}", secteur=f"métier{n % 3}x") for n in range(6000)]
    seekers = [
        {"seeker_id": 0, "candidatures": [offer["id"] for offer in offers[:5000]]}
    ]
    seekers += [
        {"seeker_id": n, "candidatures": [f"{5990 + n:05}"]} for n in range(1, 6)
    ]
    inputs = make_df(spark, "seekers", seekers), make_df(spark, "offres", offers)

    with_skew_handling = to_multiset(
        recommend_from_applications(*inputs).predictions.drop("score")
    )
    monkeypatch.setattr("jobweave.learning.applications._SHALLOW_CHART", 10**6)
    monkeypatch.setattr("jobweave.operators.ranking.LARGEST_EARLY_LIMIT", 10**6)

    assert with_skew_handling.total() == 60
    assert with_skew_handling == to_multiset(
        recommend_from_applications(*inputs).predictions.drop("score")
    )


def test_prunes_candidate_lists_that_cannot_reach_top_k(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    segments = [(f"trade{n % 4}", f"town{n // 4 % 4}") for n in range(1600)]
    offers = [
        make_offer(f"{n:04}", secteur=sector, lieu_travail_libelle=town)
        for n, (sector, town) in enumerate(segments)
    ]
    seekers = [
        {"seeker_id": n, "secteur": sector, "ville": town, "candidatures": [f"{n:04}"]}
        for n, (sector, town) in enumerate(segments)
    ]
    inputs = (make_df(spark, "seekers", seekers), make_df(spark, "offres", offers))
    actual = []

    def collect_recommendations():
        actual.extend(
            recommend_from_applications(*inputs, 50).predictions.drop("score").collect()
        )

    shuffle_bytes = measure_shuffle_bytes(spark, collect_recommendations)

    # Every offer has one application, so the lowest ids in the seeker's sector and town rank first.
    candidates = {
        n: [k for k in range(n % 16, 1600, 16) if k != n] for n in range(1600)
    }
    expected = [
        (n, rank, f"{k:04}")
        for n in candidates
        for rank, k in enumerate(candidates[n][:50], 1)
    ]
    assert to_multiset(actual) == to_multiset(expected)
    assert 0 < shuffle_bytes < 65 * len(actual)
