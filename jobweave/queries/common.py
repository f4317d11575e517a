"""Default run date and SQL fragments shared across queries."""

from datetime import date

from jobweave.schemas import OFFER_COLUMNS, OFFER_FIELDS

RUN_DATE = date(2025, 6, 1)

OFFER_LIST = ", ".join(OFFER_COLUMNS)
FIELD_LIST = ", ".join(OFFER_FIELDS)

EVENTS = """(
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(date_debut::VARCHAR, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND date_debut::VARCHAR >= '0001'
             THEN TRY_CAST(date_debut AS DATE) END AS date_debut)
    FROM networking)"""

RECENT_EVENTS = f"(SELECT * FROM {EVENTS} WHERE date_debut >= DATE '{RUN_DATE}' - 30)"

PAID_OFFERS = """(
    SELECT * EXCLUDE (parts), nullif(parts.unit, '') AS unit,
           ((TRY_CAST(replace(parts.low, ',', '.') AS DECIMAL(18, 2))
             + TRY_CAST(replace(coalesce(nullif(parts.high, ''), parts.low), ',', '.')
                        AS DECIMAL(18, 2))) * 100)::BIGINT
           * CASE parts.unit WHEN 'an' THEN 1 WHEN 'mois' THEN 12 WHEN 'heure' THEN 1820 END
           // 200 AS yearly_pay
    FROM (SELECT *, regexp_extract(
              salaire_libelle,
              '^([0-9]{1,6}(?:,[0-9]{2})?)(?: à ([0-9]{1,6}(?:,[0-9]{2})?))?'
              || ' € par (an|mois|heure)$',
              ['low', 'high', 'unit']) AS parts
          FROM offres))"""

CHANGES = "(SELECT DISTINCT * FROM offre_changes WHERE action IN ('INSERT', 'UPDATE', 'DELETE'))"


def contains_sql(text: str, substring: str) -> str:
    """Build a SQL predicate for a case-insensitive substring match."""
    return f"contains(lower({text}), lower({substring}))"


def row_image_sql(row: str) -> str:
    """Build a SQL list of the eight offer fields of a table alias or struct, for row comparison."""
    return "[" + ", ".join(f"{row}.{field}" for field in OFFER_FIELDS) + "]"
