"""Compare the file readers with Python's standard library parsers. Malformed files are synthetic."""

import csv
import io
import json
import os
import random
from datetime import date

import pytest

from jobweave.sources.delimited_files import (
    EVENTS,
    STATIONS,
    DelimitedSource,
    delimited_records,
    event_records,
    station_records,
)
from jobweave.sources.offer_files import AGENCY, BOARD, json_records
from jobweave.sources.real_files import read_loose_files
from jobweave.sources.tables import read_table
from tests.tables import to_multiset, files, make_df

UNREADABLE = None


def parse_json(body, source):
    try:
        objects = json.loads(body)
        objects = objects[source.envelope] if source.envelope else objects
    except (TypeError, ValueError, KeyError):
        return UNREADABLE
    if not isinstance(objects, list) or not all(
        isinstance(obj, dict) for obj in objects
    ):
        return UNREADABLE

    def get_nested_value(value, path):
        for key in path.split("."):
            value = value.get(key) if isinstance(value, dict) else None
        return None if value is None else str(value)

    return [
        [get_nested_value(obj, path) for path in source.paths.values()]
        for obj in objects
    ]


def parse_delimited(body, source):
    buffer = io.StringIO((body or "").removeprefix("\N{BYTE ORDER MARK}"), newline="")
    header, *rows = [
        row for row in csv.reader(buffer, delimiter=source.separator) if row
    ] or [[]]
    if not set(source.headers.values()) <= set(header):
        return UNREADABLE
    records = [dict(zip(header, row)) for row in rows]
    return [
        [record.get(name) or None for name in source.headers.values()]
        for record in records
    ]


def assert_matches_python_parser(source_files, source):
    if isinstance(source, DelimitedSource):
        spark_parser = delimited_records
        python_parser = parse_delimited
        columns = source.headers
    else:
        spark_parser = json_records
        python_parser = parse_json
        columns = source.paths
    records = spark_parser(source_files, source)
    expected = []
    for file_id, body in source_files.select("file_id", "body").collect():
        parsed = python_parser(body, source)
        if parsed is UNREADABLE:
            expected.append((file_id, None, body, *[None] * len(columns)))
        else:
            expected += [
                (file_id, record_no, None, *values)
                for record_no, values in enumerate(parsed, 1)
            ]
    assert to_multiset(
        records.select("file_id", "record_no", "unreadable_body", *columns)
    ) == to_multiset(expected)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
@pytest.mark.parametrize(
    "table, source",
    [
        ("board_files", BOARD),
        ("agency_files", AGENCY),
        ("event_files", EVENTS),
        ("station_files", STATIONS),
    ],
)
def test_source_file_parsing_matches_python_parser(
    spark, request, folder, table, source
):
    assert_matches_python_parser(
        read_table(spark, request.getfixturevalue(folder), table), source
    )


@pytest.mark.parametrize("source", [BOARD, AGENCY], ids=lambda source: source.name)
def test_corrupted_json_parsing_matches_python_parser(spark, source):
    objects = [
        {"id": "a", "salaire": {"commentaire": "b"}, "x": [{}, True]},
        {"entreprise": None},
    ]
    body = json.dumps(
        {"resultats": objects, "total": 2} if source.envelope else objects
    )
    offsets = range(len(body) + 1)
    truncations = [body[:n] for n in offsets]
    deletions = [body[:n] + body[n + 1 :] for n in offsets]
    insertions = [
        body[:n] + char + body[n:] for n in offsets for char in "]}[{,:\"'x\n"
    ]
    trailing = [
        body + suffix for suffix in (body, f",{body}", ",null]", ",null", "]", " \r\n")
    ]
    corrupted_files = make_df(
        spark, "board_files", files(*truncations, *deletions, *insertions, *trailing)
    )
    assert_matches_python_parser(corrupted_files, source)


def test_json_numbers_parse_as_strings_and_missing_keys_as_nulls(spark):
    body = '[{"id": 7}, {"id": 123456789012345678901234567890, "title": ""}]'
    records = json_records(make_df(spark, "board_files", files(body)), BOARD)
    assert to_multiset(records.select("id", "intitule", "secteur")) == to_multiset(
        [("7", None, None), ("123456789012345678901234567890", "", None)]
    )


def test_random_fields_round_trip_through_csv(spark):
    rng = random.Random(2)
    source = DelimitedSource("events", "|", {"first": "a.b[0]", "second": 'c"|d'})
    bodies = []
    for quoting in (csv.QUOTE_ALL, csv.QUOTE_MINIMAL):
        for line_ending in ("\n", "\r\n"):
            fields = (
                "".join(rng.choices('a ""|\r\n\\é', k=rng.randrange(5)))
                for _ in range(900)
            )
            buffer = io.StringIO()
            writer = csv.writer(
                buffer, delimiter="|", quoting=quoting, lineterminator=line_ending
            )
            writer.writerows(
                [('c"|d', "unused", "a.b[0]"), *zip(fields, fields, fields)]
            )
            bodies.append(buffer.getvalue())
    assert_matches_python_parser(make_df(spark, "event_files", files(*bodies)), source)


def test_large_field_with_escaped_quotes_is_not_truncated(spark):
    name = 'x"\n' * 100_000
    escaped = name.replace('"', '""')
    body = (
        ",".join(EVENTS.headers.values())
        + f'\n1,"{escaped}",,,2025-06-01'
        + "," * 20_000
    )
    record = event_records(make_df(spark, "event_files", files(body))).first()
    assert (record.nom == name, record.date_debut) == (True, date(2025, 6, 1))


def test_station_traffic_accepts_only_digits_and_transit_lines_remain_strings(spark):
    header = "\N{BYTE ORDER MARK}" + ";".join(STATIONS.headers.values())
    traffic_values = ["007", "1 200", "-5", "12.0", " 3", "9" * 18, "9" * 19, ""]
    body = "\r\n".join([header, *(f"S;{value};9;7bis" for value in traffic_values)])

    records = station_records(make_df(spark, "station_files", files(body))).collect()

    assert [r.trafic for r in records] == [
        7,
        None,
        None,
        None,
        None,
        int("9" * 18),
        None,
        None,
    ]
    other_fields = {(r.correspondance1, r.correspondance2, r.ville) for r in records}
    assert other_fields == {("9", "7bis", None)}


def test_loose_files_are_ordered_by_modification_time_then_path(spark, tmp_path):
    for name, content, mtime in [
        ("c", b"old", 1),
        ("b", "é".encode(), 9),
        ("a", b"\xff", 9),
    ]:
        (tmp_path / name).write_bytes(content)
        os.utime(tmp_path / name, (mtime, mtime))
    source_files = read_loose_files(spark, str(tmp_path)).orderBy("file_id")
    assert [row.body for row in source_files.collect()] == [
        "old",
        "\N{REPLACEMENT CHARACTER}",
        "é",
    ]
