"""Test raw file ingestion using handwritten synthetic files with a distinct value in each field."""

import json
from datetime import date

import pytest

from jobweave.jobs import load
from jobweave.schemas import INTEGRATED_TABLES
from jobweave.sources.delivery import SourceFileReader, Layout
from jobweave.sources.real_files import read_lines
from tests.tables import to_multiset

BOARD_OBJECT = (
    '{"id": "b1", "title": "b2", "description": "b3", "location": "b4", "companyName": "b5",'
    ' "contractType": "b6", "experienceLevel": "b7", "salary": "b8", "sector": "b9",'
    ' "companyUrl": "b10", "url": "decoy", "pay": "decoy"}'
)
AGENCY_PAGE = (
    '{"resultats": [{"id": "a1", "intitule": "a2", "description": "a3",'
    ' "lieuTravail": {"libelle": "a4"}, "entreprise": {"nom": "a5", "url": "decoy"},'
    ' "typeContrat": "a6", "experienceExige": "a7", "secteurActiviteLibelle": "a9",'
    ' "salaire": {"commentaire": "a8", "libelle": "decoy"}, "contrat": "decoy"}]}'
)
EVENT_LINES = (
    "events.results.url,suggested_categories[0].name,events.results.id,events.results.name,"
    "events.results.timezone,events.results.tickets_url,events.results.start_date\r\n"
    'decoy,e6,e1,"e2, ""quoted""",e3,e4,2025-05-05\r\n'
)
STATION_LINES = (
    "﻿Rang;Réseau;Station;Trafic;Correspondance_1;Correspondance_2;Correspondance_3;"
    "Correspondance_4;Correspondance_5;Ville;Arrondissement\n"
    "99;decoy;s1;2;s3;s4;s5;s6;s7;s8;98\n"
)


@pytest.fixture
def deliver(spark, tmp_path):
    def write_source_files(layout, **bodies_by_folder):
        for folder, bodies in bodies_by_folder.items():
            (tmp_path / "in put" / folder).mkdir(parents=True)
            for name, body in bodies.items():
                (tmp_path / "in put" / folder / name).write_bytes(body.encode())
        return SourceFileReader(spark, str(tmp_path / "in put"), layout)

    return write_source_files


@pytest.mark.parametrize("layout", [Layout.FILES, Layout.LINES])
def test_maps_json_keys_and_csv_headers_to_columns(deliver, empty_store, layout):
    reader = deliver(
        layout,
        board_files={
            "b.json": BOARD_OBJECT if layout == Layout.LINES else f"[{BOARD_OBJECT}]"
        },
        agency_files={"a.json": AGENCY_PAGE},
        event_files={"e.csv": EVENT_LINES},
        station_files={"s.csv": STATION_LINES},
    )

    load.load_tables(reader, empty_store, INTEGRATED_TABLES)

    assert {
        name: sorted(empty_store.read(name).collect()) for name in INTEGRATED_TABLES
    } == {
        "offres": [
            ("a1", "a2", "a3", "a4", "a5", "a6", "a7", "a8", "a9"),
            ("b1", "b2", "b3", "b4", "b5", "b6", "b7", "b8", "b9"),
        ],
        "entreprise": [("a5", None), ("b5", "b10")],
        "networking": [("e1", 'e2, "quoted"', "e3", "e4", date(2025, 5, 5), "e6")],
        "transports": [("s1", 2, "s3", "s4", "s5", "s6", "s7", "s8")],
    }


@pytest.mark.parametrize("layout", [Layout.FILES, Layout.LINES])
def test_quarantines_files_skipped_by_spark(deliver, empty_store, layout):
    board = {"empty.json": "", "_late.json": f"[{BOARD_OBJECT}]", "_SUCCESS": ""}
    reader = deliver(layout, board_files=board, agency_files={"a.json": AGENCY_PAGE})

    load.load_tables(reader, empty_store, ["offres"])

    quarantined = empty_store.read("offres_quarantine").collect()
    assert sorted(
        (row.reason, row.content.rpartition("/")[2]) for row in quarantined
    ) == [
        ("unreadable", "_late.json"),
        ("unreadable", "empty.json"),
    ]
    assert empty_store.read("offres").count() == 1


def test_reads_large_file_in_splits_with_correct_line_numbers(
    spark, configure, tmp_path
):
    lines = [
        json.dumps({"id": n, "title": "é" * (n % 50)}) if n % 7 else ""
        for n in range(3000)
    ]
    (tmp_path / "export.jsonl").write_text("\r\n".join(lines))
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "20k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )

    lines_df = read_lines(spark, str(tmp_path / "export.jsonl")).select(
        "file_id", "body"
    )

    assert len(lines_df.inputFiles()) > 10
    assert dict(lines_df.collect()) == {
        n: line for n, line in enumerate(lines, 1) if line
    }


def test_malformed_line_does_not_affect_other_lines(deliver):
    board = [
        '{"id": 1}',
        '{"id": 2',
        "",
        '[{"id": 3}]',
        '{"id": 4},{"id": 5}',
        "null",
        '{"id": 6}',
    ]
    events = EVENT_LINES + 'x,y,e2,"cut off\n\nx,y,e3,5" nails\nvendor notice\n'
    reader = deliver(
        Layout.LINES,
        board_files={"b.jsonl": "\n".join(board)},
        event_files={"1.csv": events, "2.csv": "other,header\n1,2\n"},
    )

    def read_records(source):
        return to_multiset(reader.records(source).select("file_id", "record_no", "id"))

    def make_malformed_rows(*line_numbers):
        return [(line_number, None, None) for line_number in line_numbers]

    assert read_records("board") == to_multiset(
        [(1, 1, "1"), (7, 1, "6"), *make_malformed_rows(2, 4, 5, 6)]
    )
    assert read_records("events") == to_multiset(
        [(2, 1, "e1"), (5, 1, "e3"), (6, 1, None), *make_malformed_rows(3, 7, 8)]
    )
