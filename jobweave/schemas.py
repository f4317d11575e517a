"""Explicit schemas for the tables that the library reads. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

OFFER_FIELDS = (
    "intitule",
    "description",
    "lieu_travail_libelle",
    "entreprise_nom",
    "type_contrat",
    "experience_exige",
    "salaire_libelle",
    "secteur",
)
OFFER_COLUMNS = ("id", *OFFER_FIELDS)
EVENT_COLUMNS = ("id", "nom", "timezone", "url", "date_debut", "categorie")
LINE_COLUMNS = tuple(f"correspondance{n}" for n in range(1, 6))
STATION_COLUMNS = ("station", "trafic", *LINE_COLUMNS, "ville")


def _build_schema(*columns: str, **types: DataType) -> StructType:
    """Build a schema whose columns default to StringType unless overridden in `types`."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in columns]
    )


DELIVERED_FILE_SCHEMA = _build_schema(
    "file_id", "fetched_at", "body", file_id=LongType(), fetched_at=TimestampNTZType()
)

TABLE_SCHEMAS = {
    "offres": _build_schema(*OFFER_COLUMNS),
    "entreprise": _build_schema("nom", "url"),
    "networking": _build_schema(*EVENT_COLUMNS),
    "transports": _build_schema(*STATION_COLUMNS, trafic=LongType()),
    # change_id links an entry to the change feed. It is null in logs written without the column.
    "trigger_log": _build_schema(
        "change_id",
        "id",
        "table_name",
        "action",
        "trigger_time",
        change_id=LongType(),
        id=LongType(),
        trigger_time=TimestampNTZType(),
    ),
    "offre_changes": _build_schema(
        "change_id",
        "offre_id",
        "action",
        "changed_at",
        "old_row",
        "new_row",
        change_id=LongType(),
        changed_at=TimestampNTZType(),
        old_row=_build_schema(*OFFER_FIELDS),
        new_row=_build_schema(*OFFER_FIELDS),
    ),
    "board_files": DELIVERED_FILE_SCHEMA,
    "agency_files": DELIVERED_FILE_SCHEMA,
    "event_files": DELIVERED_FILE_SCHEMA,
    "station_files": DELIVERED_FILE_SCHEMA,
    "living_costs": _build_schema("ville", "indice", indice=IntegerType()),
    "seekers": _build_schema(
        "seeker_id",
        "ville",
        "secteur",
        "type_contrat",
        "salaire_min",
        "mots_cles",
        "candidatures",
        seeker_id=LongType(),
        salaire_min=IntegerType(),
        mots_cles=ArrayType(StringType()),
        candidatures=ArrayType(StringType()),
    ),
}

INTEGRATED_TABLES = ("offres", "entreprise", "networking", "transports")
STORED_TABLES = (*INTEGRATED_TABLES, "trigger_log")

# Tombstone flag: marks source rows whose key is deleted from the target table during a merge.
DELETED_COLUMN = "_deleted"
