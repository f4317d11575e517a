"""Social criterion: professional events matched to sectors and companies."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, contains, count, lit, lower, size
from pyspark.sql.types import DateType

from jobweave.functions.dates import parse_iso_date
from jobweave.functions.text import pad_with_spaces, normalize_words
from jobweave.operators.containment import (
    containment_join,
    pattern_join,
    with_contained_terms,
)
from jobweave.operators.joins import lookup

RECENT_DAYS = 30


def parse_event_dates(events: DataFrame) -> DataFrame:
    """Parse `date_debut` as a date. Older stores hold it as a string that may be malformed."""
    if events.schema["date_debut"].dataType == DateType():
        return events
    return events.withColumn("date_debut", parse_iso_date(col("date_debut")))


def starts_on_or_after(min_date: date) -> Column:
    """Return a predicate for events whose parsed start date is on or after `min_date`."""
    return col("date_debut") >= lit(min_date.isoformat()).cast("date")


def filter_recent_events(
    events: DataFrame, run_date: date, lookback_days: int = RECENT_DAYS
) -> DataFrame:
    """Keep upcoming events and those that started at most `lookback_days` before `run_date`."""
    return parse_event_dates(events).filter(
        starts_on_or_after(run_date - timedelta(days=lookback_days))
    )


def with_sector_event_count(df: DataFrame, events: DataFrame) -> DataFrame:
    """Add `n_events`: the number of events whose category matches `secteur`, ignoring case."""
    event_counts = events.groupBy(lower("categorie").alias("_sector")).agg(
        count("*").alias("n_events")
    )
    joined = lookup(df.withColumn("_sector", lower("secteur")), event_counts, "_sector")
    return joined.drop("_sector").fillna(0, "n_events")


def with_company_event_flag(df: DataFrame, events: DataFrame) -> DataFrame:
    """Add `has_company_event`: whether `entreprise_nom` contains the name of any event."""
    event_names = events.select(lower("nom").alias("term")).distinct()
    with_matches = with_contained_terms(
        df, lower("entreprise_nom"), event_names, "has_company_event"
    )
    return with_matches.withColumn("has_company_event", size("has_company_event") > 0)


def offers_per_company(offers: DataFrame) -> DataFrame:
    """Return (`entreprise_nom`, `n_offres`), so matching runs per company instead of per offer."""
    named = offers.filter(col("entreprise_nom").isNotNull())
    return named.groupBy("entreprise_nom").agg(count("*").alias("n_offres"))


def match_events_by_words(offers: DataFrame, events: DataFrame) -> DataFrame:
    """Match events to companies whose name contains the event name as whole, adjacent words."""
    named_events = _select_event_names(events).filter(
        normalize_words("event_name") != ""
    )
    pairs = containment_join(
        offers_per_company(offers),
        pad_with_spaces(normalize_words("entreprise_nom")),
        named_events,
        pad_with_spaces(normalize_words("event_name")),
    )
    return pairs.select("entreprise_nom", "event_id", "event_name", "n_offres")


def match_events_by_pattern(offers: DataFrame, events: DataFrame) -> DataFrame:
    """Match event names against substrings of company names, treating % and _ as wildcards.

    `is_plain` marks pairs that also match as a literal substring.
    """
    company_name = lower("entreprise_nom")
    event_name = lower("event_name")
    pairs = pattern_join(
        offers_per_company(offers),
        company_name,
        _select_event_names(events),
        event_name,
    )
    is_literal_match = contains(company_name, event_name).alias("is_plain")
    return pairs.select(
        "entreprise_nom", "event_id", "event_name", "n_offres", is_literal_match
    )


def _select_event_names(events: DataFrame) -> DataFrame:
    return events.select(col("id").alias("event_id"), col("nom").alias("event_name"))
