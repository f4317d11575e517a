"""Definitions of the eight views over the integrated sources.

Sector, city and event name matching is case-insensitive, but sensitive to accents and whitespace.
The functions return unsorted rows. Three views define a display order, applied separately by
`View.ordered` so that writing or counting a view never triggers a sort.

Six views need offer counts per company or per sector, either as output or to plan a join. Callers
building several views can pass precomputed `counts`; otherwise each view computes its own.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, desc_nulls_last, lower

from jobweave.operators.containment import containment_join
from jobweave.operators.joins import lookup_wide
from jobweave.plans.companies import get_company_urls
from jobweave.plans.events import (
    parse_event_dates,
    offers_per_company,
    filter_recent_events,
    with_sector_event_count,
)

TRAINING_CATEGORY_PART = "formation"


def offers_per_sector(offers: DataFrame) -> DataFrame:
    """Count offers per raw sector value, including null, as (`secteur`, `count`)."""
    return offers.groupBy("secteur").count()


def offers_with_site(
    offers: DataFrame, companies: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Add the company URL to each offer, without fanning out on duplicate company rows."""
    company_urls = get_company_urls(companies.filter("url IS NOT NULL"))
    company_urls = company_urls.toDF("entreprise_nom", "entreprise_url")
    return lookup_wide(offers, company_urls, "entreprise_nom", counts=counts).select(
        "id",
        "intitule",
        "description",
        "lieu_travail_libelle",
        "entreprise_nom",
        "entreprise_url",
        "type_contrat",
        "experience_exige",
        "salaire_libelle",
        "secteur",
    )


def offers_with_sector_events(
    offers: DataFrame,
    events: DataFrame,
    counts: DataFrame | None = None,
    *,
    with_url: bool = True,
) -> DataFrame:
    """Join offers to events whose category matches the offer's sector."""
    event_lookup = parse_event_dates(events).selectExpr(
        "lower(categorie) AS _sector",
        "nom AS event_name",
        "url AS event_url",
        "date_debut",
    )
    event_lookup = event_lookup if with_url else event_lookup.drop("event_url")
    sector = lower("secteur")
    counts = None if counts is None else counts.select(sector, "count")
    joined = lookup_wide(
        offers.withColumn("_sector", sector), event_lookup, "_sector", "inner", counts
    )
    return joined.select(
        "id", "intitule", "secteur", *event_lookup.drop("_sector").columns
    )


def offers_with_recent_events(
    offers: DataFrame,
    events: DataFrame,
    run_date: date,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join offers to recent or upcoming events whose category matches the offer's sector."""
    return offers_with_sector_events(
        offers, filter_recent_events(events, run_date), counts, with_url=False
    )


def offers_with_stations(
    offers: DataFrame, stations: DataFrame, *carried: str
) -> DataFrame:
    """Join offers to stations whose city is a substring of the offer's location label."""
    joined = containment_join(
        offers, lower("lieu_travail_libelle"), stations, lower("ville")
    )
    return joined.select(
        "id", "intitule", "lieu_travail_libelle", "station", "trafic", *carried
    )


def offers_with_training_events(
    offers: DataFrame, events: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Join offers to training events whose name is a substring of the company name."""
    training_events = parse_event_dates(events).filter(
        lower("categorie").contains(TRAINING_CATEGORY_PART)
    )
    event_lookup = training_events.selectExpr("nom AS event_name", "date_debut", "url")
    company_name = lower("entreprise_nom")
    event_name = lower("event_name")
    joined = containment_join(
        offers, company_name, event_lookup, event_name, summary=counts
    )
    return joined.select(
        "id", "intitule", "entreprise_nom", "event_name", "date_debut", "url"
    )


def hiring_by_company_event(
    offers: DataFrame, events: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Count offer-event pairs per company and event where the company name contains the event name.

    Pre-aggregates both sides and multiplies the counts to avoid materializing individual pairs.
    """
    counts = offers_per_company(offers) if counts is None else counts
    event_counts = (
        parse_event_dates(events)
        .groupBy(col("nom").alias("event_name"), "date_debut")
        .count()
    )
    company_name = lower("entreprise_nom")
    event_name = lower("event_name")
    matches = containment_join(
        counts, company_name, event_counts, event_name, texts_repeat=False
    )
    return matches.selectExpr(
        "entreprise_nom",
        "n_offres * count AS nombres_offres",
        "event_name",
        "date_debut",
    )


def compute_sector_counts(
    offers: DataFrame, events: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Count the offers and the events in the matching category for each raw sector value."""
    counts = offers_per_sector(offers) if counts is None else counts
    sector_counts = with_sector_event_count(counts, events)
    return sector_counts.selectExpr(
        "secteur", "count AS nombre_offres", "n_events AS nombre_evenements"
    )


def sector_pair_counts(
    offers: DataFrame, events: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Return per-sector counts equivalent to aggregating a left join of offers to events.

    The counts include join fan-out: with 2 offers and 3 events, both counts are 6.
    """
    return compute_sector_counts(offers, events, counts).selectExpr(
        "secteur",
        "nombre_offres * greatest(nombre_evenements, 1) AS nombre_offres",
        "nombre_offres * nombre_evenements AS nombre_evenements",
    )


def company_reach(offers: DataFrame) -> DataFrame:
    """Count the distinct location labels and sectors in each company's offers."""
    return offers.groupBy("entreprise_nom").agg(
        count_distinct("lieu_travail_libelle").alias("nombre_villes"),
        count_distinct("secteur").alias("nombre_secteurs"),
    )


@dataclass(frozen=True)
class View:
    """A view definition: its query plan, input tables and display order.

    Rows for a given `key` value depend only on offers with that value, which allows incremental
    updates. `counter` aggregates the offers into the `counts` argument of `plan`.

    Rows are sorted by `largest_first` descending, then by `tie_break`. The tiebreaker makes the
    order deterministic and lets Spark split tied rows across multiple sort partitions.
    """

    plan: Callable[..., DataFrame]
    tables: tuple[str, ...]
    key: str = "id"
    takes_run_date: bool = False
    counter: Callable[[DataFrame], DataFrame] | None = None
    largest_first: tuple[str, ...] = ()
    tie_break: tuple[str, ...] = ()

    def build(
        self,
        read: Callable[[str], DataFrame],
        run_date: date,
        counts: DataFrame | None = None,
    ) -> DataFrame:
        """Build the view, using `read` to load each input table by name."""
        inputs = [read(table) for table in self.tables]
        plan = self.plan if counts is None else partial(self.plan, counts=counts)
        return plan(*inputs, run_date) if self.takes_run_date else plan(*inputs)

    def order(self) -> list[Column | str]:
        """Return the display sort keys, or an empty list if the view is unordered."""
        return [*map(desc_nulls_last, self.largest_first), *self.tie_break]

    def ordered(self, df: DataFrame) -> DataFrame:
        """Apply the display order, if any, to the view's computed or stored rows."""
        return df.orderBy(*self.order()) if self.largest_first else df


VIEWS = {
    "offres_view": View(
        offers_with_site, ("offres", "entreprise"), counter=offers_per_company
    ),
    "offres_networking_view": View(
        offers_with_sector_events, ("offres", "networking"), counter=offers_per_sector
    ),
    "offres_transport_view": View(
        offers_with_stations,
        ("offres", "transports"),
        largest_first=("trafic",),
        tie_break=("station", "id"),
    ),
    "recrutement_networking_view": View(
        hiring_by_company_event,
        ("offres", "networking"),
        key="entreprise_nom",
        counter=offers_per_company,
    ),
    "sector_networking_view": View(
        sector_pair_counts,
        ("offres", "networking"),
        key="secteur",
        counter=offers_per_sector,
        largest_first=("nombre_offres", "nombre_evenements"),
        tie_break=("secteur",),
    ),
    "recent_networking_offres_view": View(
        offers_with_recent_events,
        ("offres", "networking"),
        takes_run_date=True,
        counter=offers_per_sector,
    ),
    "company_sector_city_view": View(
        company_reach,
        ("offres",),
        key="entreprise_nom",
        largest_first=("nombre_villes", "nombre_secteurs"),
        tie_break=("entreprise_nom",),
    ),
    "formation_events_view": View(
        offers_with_training_events,
        ("offres", "networking"),
        counter=offers_per_company,
    ),
}


def get_view(name: str) -> View:
    """Look up a view by name, raising ValueError if it is unknown."""
    if name not in VIEWS:
        raise ValueError(f"unknown view {name!r}; the views are {', '.join(VIEWS)}")
    return VIEWS[name]
