"""Parsers for the two JSON offer sources: a job board and an employment agency."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    forall,
    from_json,
    get,
    isnotnull,
    json_array_length,
    size,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from jobweave.sources.records import explode_records

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class JsonSource:
    """A source whose files contain an array of objects, at the top level or under `envelope`.

    `paths` maps each column to the dotted path of its key within an object.
    """

    name: str
    paths: Mapping[str, str]
    envelope: str | None = None


BOARD = JsonSource(
    "board",
    {
        "id": "id",
        "intitule": "title",
        "description": "description",
        "lieu_travail_libelle": "location",
        "entreprise_nom": "companyName",
        "type_contrat": "contractType",
        "experience_exige": "experienceLevel",
        "salaire_libelle": "salary",
        "secteur": "sector",
        "entreprise_url": "companyUrl",
    },
)

AGENCY = JsonSource(
    "agency",
    {
        "id": "id",
        "intitule": "intitule",
        "description": "description",
        "lieu_travail_libelle": "lieuTravail.libelle",
        "entreprise_nom": "entreprise.nom",
        "type_contrat": "typeContrat",
        "experience_exige": "experienceExige",
        "salaire_libelle": "salaire.commentaire",
        "secteur": "secteurActiviteLibelle",
    },
    envelope="resultats",
)


def parse_offer_records(board_files: DataFrame, agency_files: DataFrame) -> DataFrame:
    """Parse both sources into the common schema. Only the job board provides company URLs."""
    board = json_records(board_files, BOARD)
    agency = json_records(agency_files, AGENCY)
    return board.unionByName(agency, allowMissingColumns=True)


def json_records(
    files: DataFrame, source: JsonSource, by_line: bool = False
) -> DataFrame:
    """Parse JSON files into records with string columns. Also supports streaming input.

    Parsing is all-or-nothing: a file that is truncated, has trailing text or has an unexpected
    structure is marked unreadable. Missing keys and missing parent objects yield null.
    """
    records = explode_records(parse_json_records(files, source, by_line), source.name)
    columns = {column: col(f"record.{path}") for column, path in source.paths.items()}
    return records.withColumns(columns).drop("record")


def parse_json_records(
    files: DataFrame, source: JsonSource, by_line: bool = False
) -> DataFrame:
    """Add a `records` column with each file's parsed objects, or null if the file is unreadable.

    With `by_line`, a source without an envelope is expected to have one JSON object per line.
    """
    is_single_object = by_line and not source.envelope
    record_schema = _build_nested_schema(source.paths.values())
    document_schema: DataType = (
        record_schema if is_single_object else ArrayType(record_schema)
    )
    if source.envelope:
        document_schema = StructType([StructField(source.envelope, document_schema)])

    # from_json ignores trailing text, accepts a single object as an array and recovers from some
    # syntax errors. Only a single well-formed value gives [body,null] and [null,body] length 2.
    body_then_null = expr("concat('[', body, ',null]')")
    null_then_body = expr("concat('[null,', body, ']')")
    parsed = files.withColumn(
        "pair",
        from_json(body_then_null, ArrayType(document_schema), _STRICT_JSON_OPTIONS),
    )
    objects = get("pair", 0)[source.envelope] if source.envelope else get("pair", 0)
    objects = array(objects) if is_single_object else objects
    is_single_value = (size("pair") == 2) & (json_array_length(null_then_body) == 2)
    is_valid = is_single_value & forall(objects, isnotnull)
    return parsed.withColumn("records", when(is_valid, objects)).drop("pair")


def _build_nested_schema(paths: Iterable[str]) -> StructType:
    """Build a nested schema with a string field at each dotted path."""
    subpaths_by_key: dict[str, list[str]] = {}
    for path in paths:
        key, _, subpath = path.partition(".")
        subpaths_by_key.setdefault(key, []).append(subpath)
    return StructType(
        [
            StructField(
                key, _build_nested_schema(subpaths) if all(subpaths) else StringType()
            )
            for key, subpaths in subpaths_by_key.items()
        ]
    )
