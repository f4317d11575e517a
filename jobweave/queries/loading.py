"""Queries that parse, validate and load the source files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from jobweave.jobs import load, merge
from jobweave.operators.frames import row_counts, union_all
from jobweave.operators.joins import lookup_sparse
from jobweave.plans import linkage, loading
from jobweave.queries.common import OFFER_LIST, RUN_DATE, row_image_sql
from jobweave.queries.offers import DUPLICATE_OFFER_GROUPS_SQL
from jobweave.queries.views import RECENT_SECTOR_EVENTS_SQL, VIEW_SIZES_SQL
from jobweave.schemas import (
    EVENT_COLUMNS,
    INTEGRATED_TABLES,
    OFFER_COLUMNS,
    STATION_COLUMNS,
)
from jobweave.sources.delimited_files import EVENTS, STATIONS, DelimitedSource
from jobweave.sources.delivery import SourceFileReader
from jobweave.sources.fields import build_field_inventory
from jobweave.sources.offer_files import AGENCY, BOARD, JsonSource, json_records
from jobweave.sources.records import is_record
from jobweave.sources.tables import read_table
from jobweave.store import Store


def _json_files_sql(table: str, source: JsonSource) -> str:
    path = f"$.{source.envelope}" if source.envelope else "$"
    return f"""
        SELECT file_id, json_extract(document, '{path}[*]') AS records
        FROM (SELECT file_id, CASE WHEN json_valid(body) THEN body END AS document FROM {table})
        WHERE json_type(document, '{path}') = 'ARRAY'
          AND len(list_filter(json_type(document, '{path}[*]'), lambda t: t <> 'OBJECT')) = 0"""


def _json_records_sql(table: str, source: JsonSource) -> str:
    columns = ", ".join(
        f"record ->> '$.{path}' AS {name}" for name, path in source.paths.items()
    )
    return f"SELECT file_id, record_no, {columns} FROM {_unnest_records_sql(_json_files_sql(table, source))}"


def _cells_sql(line: str, separator: str) -> str:
    return f"""list_transform(
        regexp_extract_all({line} || '{separator}',
                           '("(?:[^"]|"")*"|[^{separator}]*){separator}', 1),
        lambda c: nullif(CASE WHEN c LIKE '"%' THEN replace(c[2:-2], '""', '"') ELSE c END, ''))"""


def _delimited_files_sql(table: str, source: DelimitedSource) -> str:
    return rf"""
        SELECT file_id, {_cells_sql("lines[1]", source.separator)} AS header, lines[2:] AS records
        FROM (SELECT file_id,
                     regexp_extract_all(ltrim(body, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS lines
              FROM {table})
        WHERE list_has_all(header, {list(source.headers.values())})"""


def _delimited_records_sql(table: str, source: DelimitedSource) -> str:
    columns = ", ".join(
        f"cells[list_position(header, '{header}')] AS {name}"
        for name, header in source.headers.items()
    )
    return f"""
        SELECT file_id, record_no, {columns}
        FROM (SELECT *, {_cells_sql("record", source.separator)} AS cells
              FROM {_unnest_records_sql(_delimited_files_sql(table, source))})"""


def _unnest_records_sql(files_sql: str) -> str:
    return f"""(
        SELECT * EXCLUDE (records), unnest(records) AS record,
               generate_subscripts(records, 1) AS record_no
        FROM ({files_sql}))"""


BOARD_RECORDS_SQL = _json_records_sql("board_files", BOARD)


def read_board_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse job board records into the common offer schema, with file ID and record number."""
    return _parse_source_records(
        SourceFileReader(spark, data_dir).files("board"), BOARD
    )


AGENCY_RECORDS_SQL = _json_records_sql("agency_files", AGENCY)


def read_agency_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten agency records into the common offer schema, with file ID and record number."""
    return _parse_source_records(
        SourceFileReader(spark, data_dir).files("agency"), AGENCY
    )


OFFER_RECORDS = f"""(
    SELECT 'board' AS source, * FROM ({BOARD_RECORDS_SQL})
    UNION ALL SELECT 'agency', *, NULL FROM ({AGENCY_RECORDS_SQL}))"""

_EVENT_RECORDS = f"""(
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(date_debut, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              AND date_debut >= '0001'
             THEN TRY_CAST(date_debut AS DATE) END AS date_debut)
    FROM ({_delimited_records_sql("event_files", EVENTS)}))"""

_STATION_RECORDS = f"""(
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(trafic, '[0-9]{{1,18}}') THEN trafic::BIGINT END AS trafic)
    FROM ({_delimited_records_sql("station_files", STATIONS)}))"""

LOADED_OFFERS_SQL = f"""
SELECT {OFFER_LIST} FROM {OFFER_RECORDS} WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY source = 'agency', file_id, record_no) = 1"""


def load_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both offer sources into one table, deduplicated by ID."""
    return _load_and_read_table(spark, data_dir, "offres")


LOADED_COMPANIES_SQL = f"""
SELECT entreprise_nom AS nom, max(entreprise_url) AS url
FROM {OFFER_RECORDS} WHERE entreprise_nom IS NOT NULL GROUP BY ALL"""


def load_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the company table from both offer sources: one row per name, with a URL if known."""
    return _load_and_read_table(spark, data_dir, "entreprise")


LOADED_EVENTS_SQL = f"""
SELECT {", ".join(EVENT_COLUMNS)} FROM {_EVENT_RECORDS} WHERE id IS NOT NULL AND nom IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id, record_no) = 1"""


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load six columns from the wide event exports, dropping vendor notices and duplicate IDs."""
    return _load_and_read_table(spark, data_dir, "networking")


LOADED_STATIONS_SQL = f"""
SELECT {", ".join(STATION_COLUMNS)} FROM {_STATION_RECORDS} WHERE station IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station ORDER BY file_id, record_no) = 1"""


def load_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the station files, casting traffic to an integer and keeping line names as strings."""
    return _load_and_read_table(spark, data_dir, "transports")


_LOADED_TABLES = f"""
WITH offres AS ({LOADED_OFFERS_SQL}), entreprise AS ({LOADED_COMPANIES_SQL}),
     networking AS ({LOADED_EVENTS_SQL}), transports AS ({LOADED_STATIONS_SQL})"""

INTEGRATED_SIZES_SQL = f"""{_LOADED_TABLES}
SELECT name, 'view' AS kind, n_rows FROM ({VIEW_SIZES_SQL})
UNION ALL SELECT 'offres', 'table', count(*) FROM offres
UNION ALL SELECT 'entreprise', 'table', count(*) FROM entreprise
UNION ALL SELECT 'networking', 'table', count(*) FROM networking
UNION ALL SELECT 'transports', 'table', count(*) FROM transports"""


def integrate_sources(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the full load, then read back each table and view and return its row count."""
    store = Store.temporary(spark)
    views = load.integrate_sources(SourceFileReader(spark, data_dir), store, run_date)
    snapshot = store.snapshot()
    counts = row_counts(
        {name: snapshot.read(name) for name in INTEGRATED_TABLES} | views
    )
    kind = when(col("name").isin(*views), "view").otherwise("table")
    return counts.select("name", kind.alias("kind"), "n_rows")


DIRECT_RECENT_EVENTS_SQL = f"{_LOADED_TABLES} {RECENT_SECTOR_EVENTS_SQL}"


def query_sources_directly(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Define all views over the source files without a load and return the recent events view."""
    return load.query_sources_directly(SourceFileReader(spark, data_dir), run_date)


COMPANY_URL_PAIRS_SQL = f"""
SELECT DISTINCT entreprise_nom AS nom, entreprise_url AS url FROM {OFFER_RECORDS}"""


def company_url_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (company name, URL) pairs across both offer sources."""
    return loading.extract_company_mentions(
        SourceFileReader(spark, data_dir).offers()
    ).distinct()


_ALL_RECORDS = f"""(
    SELECT 'offres' AS target, source, file_id, record_no, id AS key_value, true AS named,
           [{OFFER_LIST}] AS content
    FROM {OFFER_RECORDS}
    UNION ALL SELECT 'networking', 'events', file_id, record_no, id, nom IS NOT NULL,
                     [{", ".join(f"{name}::VARCHAR" for name in EVENT_COLUMNS)}]
    FROM {_EVENT_RECORDS}
    UNION ALL SELECT 'transports', 'stations', file_id, record_no, station, true,
                     [{", ".join(f"{name}::VARCHAR" for name in STATION_COLUMNS)}]
    FROM {_STATION_RECORDS})"""

DUPLICATE_KEYS_SQL = f"""
SELECT target, key_value, count(*) AS n_records, count(DISTINCT (source, file_id)) AS n_files,
       count(DISTINCT content) AS n_versions
FROM {_ALL_RECORDS} WHERE key_value IS NOT NULL AND named
GROUP BY ALL HAVING n_records > 1"""


def duplicate_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offer, event and station keys that appear in more than one source record."""
    return load.find_duplicate_keys(SourceFileReader(spark, data_dir))


QUARANTINE_SQL = f"""
SELECT source, file_id, record_no, key_value,
       CASE WHEN key_value IS NULL THEN 'no_key'
            WHEN NOT named THEN 'no_name'
            WHEN row_number() OVER (PARTITION BY target, key_value, named
                                    ORDER BY source = 'agency', file_id, record_no) > 1
            THEN 'duplicate' END AS reason
FROM {_ALL_RECORDS} QUALIFY reason IS NOT NULL
UNION ALL SELECT source, file_id, NULL, NULL, 'unreadable' FROM (
    SELECT 'board' AS source, file_id FROM board_files
    ANTI JOIN ({_json_files_sql("board_files", BOARD)}) USING (file_id)
    UNION ALL SELECT 'agency', file_id FROM agency_files
    ANTI JOIN ({_json_files_sql("agency_files", AGENCY)}) USING (file_id)
    UNION ALL SELECT 'events', file_id FROM event_files
    ANTI JOIN ({_delimited_files_sql("event_files", EVENTS)}) USING (file_id)
    UNION ALL SELECT 'stations', file_id FROM station_files
    ANTI JOIN ({_delimited_files_sql("station_files", STATIONS)}) USING (file_id))"""


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table and return each entry's origin and rejection reason."""
    quarantine = load.quarantine_delivery(
        SourceFileReader(spark, data_dir), Store.temporary(spark)
    )
    return quarantine.drop("content")


COMPLETENESS_SQL = f"""
SELECT source, column_name, count(file_id) AS n_records, count(file_id) - count(value) AS n_null,
       count(*) FILTER (value = '') AS n_empty, count(DISTINCT value) AS n_distinct
FROM (SELECT source, file_id, unnest({list(OFFER_COLUMNS)}) AS column_name,
             unnest([{OFFER_LIST}]) AS value
      FROM (VALUES ('board'), ('agency')) sources(source) LEFT JOIN {OFFER_RECORDS} USING (source))
GROUP BY ALL"""


def source_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each column in the common schema, per offer source."""
    return loading.compute_source_completeness(
        SourceFileReader(spark, data_dir).offers()
    )


def _fields_sql(table: str, source: JsonSource) -> str:
    return f"""
        WITH RECURSIVE fields(file_id, record_no, path, value) AS (
            SELECT file_id, record_no, NULL::VARCHAR, record
            FROM {_unnest_records_sql(_json_files_sql(table, source))}
            UNION ALL
            SELECT file_id, record_no, concat_ws('.', fields.path, member.key), member.value
            FROM fields, json_each(fields.value) member WHERE json_type(fields.value) = 'OBJECT')
        SELECT '{source.name}' AS source, path,
               CASE coalesce(json_type(value), 'NULL')
                    WHEN 'NULL' THEN 'null'
                    WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                    WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END
               AS json_type,
               count(DISTINCT (file_id, record_no)) AS n_records,
               count(DISTINCT file_id) AS n_files,
               min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
               path IN {tuple(source.paths.values())} AS mapped
        FROM fields JOIN {table} USING (file_id) WHERE path IS NOT NULL GROUP BY 1, 2, 3"""


FIELD_INVENTORY_SQL = f"""
({_fields_sql("board_files", BOARD)}) UNION ALL ({_fields_sql("agency_files", AGENCY)})"""


def source_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields in the JSON sources to detect schema drift and unmapped fields."""
    reader = SourceFileReader(spark, data_dir)
    return union_all(
        build_field_inventory(reader.files(source.name), source)
        for source in (BOARD, AGENCY)
    )


_DAYS_WITH_FILES = f"""
SELECT source, fetched_at::DATE AS fetch_day, count(DISTINCT file_id) AS n_files,
       count(reason) AS n_unreadable, count(*) - count(record_no) - count(reason) AS n_empty,
       count(record_no) AS n_records,
       count(record_no) FILTER (key_value IS NULL OR NOT named) AS n_defective
FROM (SELECT 'board' AS source, * FROM board_files UNION ALL SELECT 'agency', * FROM agency_files
      UNION ALL SELECT 'events', * FROM event_files
      UNION ALL SELECT 'stations', * FROM station_files)
LEFT JOIN {_ALL_RECORDS} USING (source, file_id)
LEFT JOIN (SELECT source, file_id, reason FROM ({QUARANTINE_SQL}) WHERE reason = 'unreadable')
USING (source, file_id)
GROUP BY 1, 2"""

DAILY_DELIVERIES_SQL = f"""
WITH busy AS ({_DAYS_WITH_FILES}),
     days AS (SELECT unnest(generate_series(min(fetch_day), max(fetch_day), INTERVAL 1 DAY))::DATE
                     AS fetch_day FROM busy)
SELECT source, fetch_day, coalesce(COLUMNS('^n_'), 0)
FROM (SELECT unnest(['board', 'agency', 'events', 'stations']) AS source, fetch_day FROM days)
LEFT JOIN busy USING (source, fetch_day)"""


def delivery_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files (total, unreadable and empty) and records per source and day.

    Days with no files are included with zero counts.
    """
    return load.report_deliveries(SourceFileReader(spark, data_dir))


CODE_CORRESPONDENCES_SQL = f"""
WITH offres AS (SELECT * REPLACE (concat_ws('/', source, file_id, record_no) AS id)
                FROM {OFFER_RECORDS}),
sides AS (
    SELECT job_id, column_name, source, min(value) AS value
    FROM (SELECT id, source, unnest(['type_contrat', 'experience_exige']) AS column_name,
                 unnest([type_contrat, experience_exige]) AS value FROM offres)
    JOIN ({DUPLICATE_OFFER_GROUPS_SQL}) USING (id)
    WHERE value <> '' GROUP BY 1, 2, 3 HAVING count(DISTINCT value) = 1)
SELECT column_name, agency.value AS agency_value, board.value AS board_value, count(*) AS n_jobs,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name, agency.value) AS share
FROM sides agency JOIN sides board USING (job_id, column_name)
WHERE agency.source = 'agency' AND board.source = 'board' GROUP BY 1, 2, 3"""


def source_code_correspondences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer mappings from agency codes to job board labels using jobs found in both sources."""
    living_costs = read_table(spark, data_dir, "living_costs")
    return linkage.infer_code_mappings(
        SourceFileReader(spark, data_dir).offers(), living_costs
    )


MERGED_OFFERS_SQL = f"""
WITH delivered AS ({LOADED_OFFERS_SQL})
SELECT delivered.*,
       CASE WHEN offres.id IS NULL THEN 'inserted'
            WHEN {row_image_sql("offres")} IS DISTINCT FROM {row_image_sql("delivered")} THEN 'updated'
            ELSE 'unchanged' END AS status
FROM delivered LEFT JOIN offres ON delivered.id = offres.id
UNION ALL SELECT *, 'kept' FROM offres ANTI JOIN delivered USING (id)"""


def upsert_delivered_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming offers into the offer table and return each row with its merge status."""
    store = Store.temporary(spark, data_dir, "offres")
    merge.upsert_offers(SourceFileReader(spark, data_dir), store)
    merged = lookup_sparse(store.read("offres"), store.read(merge.MERGE_REPORT), "id")
    return merged.fillna("kept", "status")


SNAPSHOT_DIFFERENCES_SQL = f"""
SELECT coalesce(was.id, now.id) AS id,
       CASE WHEN was.id IS NULL THEN 'INSERT' WHEN now.id IS NULL THEN 'DELETE'
            ELSE 'UPDATE' END AS action,
       CASE WHEN action = 'UPDATE' THEN len(list_filter(
           list_zip({row_image_sql("was")}, {row_image_sql("now")}), lambda p: p[1] IS DISTINCT FROM p[2]
       ))::INTEGER END AS n_changed,
       was.entreprise_nom AS old_entreprise_nom, now.entreprise_nom AS new_entreprise_nom
FROM offres was FULL JOIN ({LOADED_OFFERS_SQL}) now ON was.id = now.id
WHERE n_changed IS DISTINCT FROM 0"""


def capture_offer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inserts, updates and deletes that a full reload would make to the offers."""
    store = Store.temporary(spark, data_dir)
    return load.capture_offer_changes(
        SourceFileReader(spark, data_dir), store
    ).selectExpr(
        "offre_id AS id",
        "action",
        "n_changed",
        "old_row.entreprise_nom AS old_entreprise_nom",
        "new_row.entreprise_nom AS new_entreprise_nom",
    )


def _parse_source_records(files: DataFrame, source: JsonSource) -> DataFrame:
    records = json_records(files, source).filter(is_record())
    return records.select("file_id", "record_no", *source.paths)


def _load_and_read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    store = Store.temporary(spark)
    load.load_tables(SourceFileReader(spark, data_dir), store, [table])
    return store.read(table)
