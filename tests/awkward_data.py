"""Generate a small dataset with a high density of edge cases.

All content is synthetic, including the malformed files. Values are sampled from short lists so
that nulls, empty strings, ties, duplicates, wildcards and overlapping names occur in combination.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta

from jobweave.schemas import LINE_COLUMNS
from jobweave.sources.delimited_files import EVENTS, STATIONS
from jobweave.sources.offer_files import AGENCY, BOARD
from tests.tables import files

TOWNS = [
    None,
    "",
    " ",
    "Valdorée",
    "VALDORÉE",
    "Valdoree",
    "Val",
    "Ys",
    "Œstrézac",
    "oestrezac",
]
TOWNS += [
    "Saint-Ys",
    "Saint Ys",
    "Ys / Val",
    "Kerl",
    "Lurn",
    "50%",
    "a_b",
    "a\\b",
    "🎯",
]
LABELS = [
    None,
    "",
    "10 - VALDORÉE 09",
    "Valdorée",
    "Pays d'Olvane",
    "Saint-Ys, Ys",
    "axb",
]
LABELS += [
    "Kerl / Lurn",
    "ŒSTRÉZAC",
    "parc a_b 50% 🎯",
    "a\\b",
    "Valdorée\nVal",
    "Partout",
]
COMPANIES = [
    None,
    "",
    " ",
    "Orzavel",
    "ORZAVEL ",
    "Orzavel Intérim",
    "L'Atelier-Sud SAS",
    "Été",
]
COMPANIES += [
    "Ateliers Sud",
    "100% Bio",
    "100 x Bio",
    "Cible 🎯 Sud",
    "Nord\nSud",
    "a\\b (c)",
    "Z",
]
EVENT_NAMES = [
    None,
    "",
    "orzavel",
    "Orzavel",
    "Atelier Sud",
    "SUD",
    "100%bio",
    "100% Bio",
    "%",
]
EVENT_NAMES += [
    "___",
    "nord_sud",
    "🎯%sud",
    "e _ s",
    "a\\b",
    "(c)",
    "ÉTÉ",
    " - ",
    "o%a%l%m",
    "z.*",
]
SECTORS = [
    None,
    "",
    "Édition",
    "ÉDITION",
    "édition ",
    "Edition",
    "Formation",
    "Transformation",
]
CONTRACTS = [None, "", "CDI", "cdi", "CDD"]
TITLES = [None, "", " ", "Cariste", " CARISTE ", "Chef de quai", "Éditeur"]
PAY_LABELS = [
    None,
    "",
    "À négocier",
    "2 100 € par mois",
    "0 € par an",
    "30000 € par an",
]
PAY_LABELS += [
    "30000 € par an\n",
    "12,35 € par heure",
    "2400 à 2100 € par mois",
    "12,5 € par an",
]
PAY_LABELS += [
    "999999,99 € par heure",
    "0,01 à 0,02 € par an",
    "1234567 € par an",
    "٣ € par an",
]
DATES = [None, "", "2025-05-01", "2025-05-02", "2025-05-31", "2025-06-01", "2025-06-31"]
DATES += [
    "2025-07-14",
    "2025-7-14",
    "2025-07-14 ",
    "2025-07-14\n",
    "14/07/2025",
    "2025",
    "à venir",
]
WORDS = [
    "cariste",
    "quai",
    "chef de",
    "Été",
    "stock",
    "STOCKS",
    "nuit",
    "🎯",
    "a_b",
    "50%",
    "e",
]
WORDS += ["paie", "froid", "x", "ste\nqu"]
LINES = [None, None, None, "", "1", "2", "3", "3bis", "4", "5", "6", "7", "A", "a"]
TRAFFIC = [None, 0, -5, 996_587, 1_000_000, 1_000_000, 26_904_975, 10**15]
ACTIONS = [
    "INSERT",
    "INSERT",
    "UPDATE",
    "UPDATE",
    "UPDATE",
    "DELETE",
    "update",
    "MERGE",
]
BROKEN_JSON = [
    None,
    "",
    "null",
    "<html>Indisponible</html>",
    '{"message": "quota"}',
    "[1, 2]",
]
BROKEN_JSON += [
    '[{"id": "cut"}, {"id"',
    '[{"id": "tail"}] x',
    '[null, {"id": "gap"}]',
    "[]",
]
BROKEN_JSON += ['{"resultats": {"id": "lone"}}', '{"resultats": [{"id": "mixed"}, 3]}']
BROKEN_JSON += [
    '{"resultats": []}',
    '{"resultats": [{"id": "open"}]',
    '[{"resultats": [{}]}]',
]


def generate_edge_case_tables(seed):
    """Generate rows for all twelve tables, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice
    ids = [str(n) for n in range(70)] + ["", " 7", "é", "Z", "🎯", "～"]
    candidate_ids = ids + [f"new{n}" for n in range(12)]

    def make_row_image():
        return {
            "intitule": pick(TITLES),
            "description": pick([None, " ".join(rng.sample(WORDS, rng.randrange(12)))]),
            "lieu_travail_libelle": pick(LABELS),
            "entreprise_nom": pick(COMPANIES),
            "type_contrat": pick(CONTRACTS),
            "experience_exige": pick([None, "D", "Senior"]),
            "salaire_libelle": pick(PAY_LABELS),
            "secteur": pick(SECTORS),
        }

    def make_event(event_id):
        return {
            "id": event_id,
            "nom": pick(EVENT_NAMES),
            "timezone": pick([None, "Europe/Paris", 'a,"b"\r\n\r\nc']),
            "url": pick([None, "https://billets.example/1"]),
            "date_debut": pick(DATES),
            "categorie": pick(SECTORS + ["soirées"]),
        }

    def make_station(name):
        lines = {column: pick(LINES) for column in rng.sample(LINE_COLUMNS, 2)}
        return {"station": name, "trafic": pick(TRAFFIC), "ville": pick(TOWNS), **lines}

    def sample_url():
        return pick([None, None, "", *(f"https://{n}.example/" for n in range(14))])

    def sample_timestamp():
        # Span the spring DST transition, which skips an hour in much of Europe.
        return datetime(2025, 3, 29, 23) + timedelta(minutes=rng.randrange(0, 300, 20))

    def sample_sparse_ids(count):
        return sorted(
            {rng.randrange(-(2**bits), 2**bits) for bits in (8, 23, 44, 62) * count}
        )

    def sample_nullable_array(values, max_length):
        length = pick([None, 0, 2, 4, 6, max_length])
        return None if length is None else rng.choices([None, *values], k=length)

    def make_source_offers():
        return [
            {
                "id": pick([None, 7, *candidate_ids[-50:]]),
                "entreprise_url": sample_url(),
                **pick(row_images),
            }
            for _ in range(rng.randrange(20))
        ]

    row_images = [make_row_image() for _ in range(60)]
    offers = [{"id": offer_id, **pick(row_images)} for offer_id in ids]
    change_feed = [
        {
            "change_id": change_id,
            "offre_id": pick([pick(candidate_ids), pick(candidate_ids), "7"]),
            "action": pick(ACTIONS),
            "changed_at": sample_timestamp(),
            "old_row": pick([None, pick(row_images), *row_images[:3]]),
            "new_row": pick(
                [None, pick(row_images), pick(row_images), *row_images[:3]]
            ),
        }
        for change_id in sample_sparse_ids(25)
    ]
    change_feed += rng.choices(change_feed, k=25)
    rng.shuffle(change_feed)

    event_files = [
        _serialize_delimited(
            rng,
            EVENTS,
            [make_event(pick([None, *ids[:25]])) for _ in range(rng.randrange(9))],
        )
        for _ in range(9)
    ]
    station_files = [
        _serialize_delimited(
            rng,
            STATIONS,
            [make_station(pick([None, 'A;"B"', *ids[:12]])) for _ in range(9)],
        )
        for _ in range(3)
    ]
    return {
        "offres": offers,
        "entreprise": [
            {"nom": pick(COMPANIES + ["Fermée"]), "url": sample_url()}
            for _ in range(25)
        ],
        "networking": [make_event(f"e{n}") for n in range(45)],
        "transports": [make_station(f"S{n}") for n in range(22)],
        "trigger_log": [
            {
                "id": entry_id,
                "table_name": pick(
                    ["offres", "offres", "OFFRES", "offres ", "entreprise"]
                ),
                "action": pick(ACTIONS),
                "trigger_time": sample_timestamp(),
            }
            for entry_id in sample_sparse_ids(8)
        ],
        "offre_changes": change_feed,
        "board_files": files(
            *BROKEN_JSON,
            *(_serialize_json(rng, BOARD, make_source_offers()) for _ in range(9)),
        ),
        "agency_files": files(
            *(_serialize_json(rng, AGENCY, make_source_offers()) for _ in range(9)),
            *BROKEN_JSON,
        ),
        "event_files": files(
            None, "", "Service indisponible\n", *event_files, station_files[0]
        ),
        "station_files": files(*station_files, None, event_files[0]),
        "living_costs": [
            {"ville": pick(TOWNS), "indice": pick([None, 0, -3, 1, 80, 100, 142])}
            for _ in range(25)
        ],
        "seekers": [
            {
                "seeker_id": seeker_id,
                "ville": pick(TOWNS + [None] * 4),
                "secteur": pick(SECTORS + ["inconnu"]),
                "type_contrat": pick(CONTRACTS + [None]),
                "salaire_min": pick([None, None, -(2**31), 0, 22477, 30000, 2**31 - 1]),
                "mots_cles": sample_nullable_array(["", *WORDS], 25),
                "candidatures": sample_nullable_array(candidate_ids, 300),
            }
            for seeker_id in sample_sparse_ids(12)
        ],
    }


def _serialize_json(rng, source, rows):
    records = []
    for row in rows:
        record = {"unused": [1, {"id": "inner"}]}
        for column, path in rng.sample(sorted(source.paths.items()), len(source.paths)):
            key, _, leaf = path.partition(".")
            if row[column] is not None:
                record[key] = {leaf: row[column]} if leaf else row[column]
            elif rng.random() < 0.7:
                record[key] = rng.choice([None, {}, {leaf: None}]) if leaf else None
        records.append(record)
    document = (
        {"total": len(records), source.envelope: records}
        if source.envelope
        else records
    )
    return json.dumps(
        document, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 2])
    )


def _serialize_delimited(rng, source, rows):
    columns = rng.sample([*source.headers, "unused"], len(source.headers) + 1)
    newline = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO()
    buffer.write(rng.choice(["", "\N{BYTE ORDER MARK}"]))
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    writer = csv.writer(
        buffer, delimiter=source.separator, lineterminator=newline, quoting=quoting
    )
    writer.writerow(source.headers.get(column, column) for column in columns)
    for row in rows:
        writer.writerow(row.get(column) for column in columns)
        buffer.write(rng.choice(["", "", newline]))
    return buffer.getvalue() + rng.choice(["", "Export limité à dix lignes"])
