import pytest

from jobweave.plans.transport import compute_min_transfers, resolve_towns
from tests.tables import make_df, make_offer


@pytest.fixture
def network(spark):
    """Build offers and stations: ten chained by shared lines, one on an isolated line, one with no line."""
    connected = [(f"S{n}", n, f"L{n}", f"L{n + 1}") for n in range(10)]
    isolated = [("APART", None, "X", "X"), ("SHUT", 0, None, None)]
    stations = [
        {
            "station": name,
            "trafic": traffic,
            "correspondance1": first_line,
            "correspondance4": second_line,
            "ville": f"<{name}>",
        }
        for name, traffic, first_line, second_line in connected + isolated
    ]
    offers = [
        make_offer(row["station"], lieu_travail_libelle=row["ville"])
        for row in stations
    ]
    return make_df(spark, "offres", offers), make_df(spark, "transports", stations)


@pytest.mark.parametrize(
    "start, reachable",
    [
        (None, {f"S{n}": max(8 - n, 0) for n in range(10)}),
        ("S2", {f"S{n}": max(abs(n - 2) - 1, 0) for n in range(10)}),
        ("SHUT", {"SHUT": 0}),
        ("UNKNOWN", {}),
    ],
)
def test_computes_min_transfers_from_start_station(network, start, reachable):
    transfers = dict(compute_min_transfers(*network, start).collect())
    assert len(transfers) == 12
    assert {
        name: count for name, count in transfers.items() if count is not None
    } == reachable


def test_resolve_towns_prefers_longest_whole_word_match(spark):
    towns = ["Ys", "Saint-Ys", "SAINT YS", "Œstrézac", " - ", None]
    labels = [
        "29 - saint‑ÿs",
        "Pays d'Olvane",
        "OESTRE\N{COMBINING ACUTE ACCENT}ZAC / Ys",
        None,
    ]
    offers = [
        make_offer(str(n), lieu_travail_libelle=label) for n, label in enumerate(labels)
    ]
    stations = [{"station": str(n), "ville": town} for n, town in enumerate(towns)]
    resolved = resolve_towns(
        make_df(spark, "offres", offers), make_df(spark, "transports", stations)
    )
    assert resolved.orderBy("id").collect() == [
        ("0", "saint ys", 2),
        ("1", None, 0),
        ("2", "oestrezac", 1),
        ("3", None, 0),
    ]
