"""Company table maintenance from offer changes, integrity checks and entity resolution.

Names are compared exactly unless documented otherwise. The table has no primary key: a name may
appear in several rows with different URLs.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    lit,
    lower,
    nullif,
    struct,
    when,
)

from jobweave.functions.arrays import array_sum
from jobweave.functions.text import trimmed_lower
from jobweave.operators.containment import with_contained_terms
from jobweave.operators.graphs import connected_components, resolve_chains
from jobweave.operators.joins import lookup, lookup_small_batch
from jobweave.operators.running import agg_following, with_running_aggregates
from jobweave.plans.events import (
    starts_on_or_after,
    parse_event_dates,
    offers_per_company,
)
from jobweave.schemas import DELETED_COLUMN
from jobweave.scratch import materialize


def get_company_urls(companies: DataFrame) -> DataFrame:
    """Return one (`nom`, `url`) row per company name, keeping the maximum URL."""
    named = companies.filter(col("nom").isNotNull())
    return named.groupBy("nom").agg(F.max("url").alias("url"))


def find_missing_companies(companies: DataFrame, changes: DataFrame) -> DataFrame:
    """Return new rows for companies referenced by inserted offers but absent from `companies`."""
    inserts = changes.filter(col("action") == "INSERT")
    names = (
        inserts.select(col("new_row.entreprise_nom").alias("nom")).dropna().distinct()
    )
    missing_names = names.join(companies.select("nom").distinct(), "nom", "anti")
    return missing_names.withColumn("url", lit(None).cast("string"))


def with_prune_flags(companies: DataFrame, offers: DataFrame) -> DataFrame:
    """Add `unused` (no offer references the row) and `strict` (also unused under SQL NOT IN).

    NOT IN treats nulls as unknown: an offer with a null company could belong to any company,
    and a company with a null name could match any offer.
    """
    names = materialize(offers.select(col("entreprise_nom").alias("nom")).distinct())
    no_offers, no_null_names = names.agg(
        count("*") == 0, count("*") == count("nom")
    ).first()
    flagged = lookup(companies, names.withColumn("used", lit(True)), "nom")
    is_unused = col("used").isNull()
    is_unambiguous = lit(no_offers) | (lit(no_null_names) & col("nom").isNotNull())
    return flagged.select(
        "nom",
        "url",
        is_unused.alias("unused"),
        (is_unused & is_unambiguous).alias("strict"),
    )


def extract_company_renames(changes: DataFrame) -> DataFrame:
    """Return (`change_id`, `old_nom`, `new_nom`) for updates that change a company's name."""
    updates = changes.filter(col("action") == "UPDATE").selectExpr(
        "change_id",
        "old_row.entreprise_nom AS old_nom",
        "new_row.entreprise_nom AS new_nom",
    )
    return updates.filter("old_nom IS NOT NULL AND NOT old_nom <=> new_nom").distinct()


def apply_renames(companies: DataFrame, renames: DataFrame) -> DataFrame:
    """Apply renames in `change_id` order and return (`old_nom`, `nom`, `url`) per company row.

    Each rename affects all rows that have its old name at that point, including rows renamed
    earlier. Renames therefore form chains, which are resolved in parallel rather than replayed
    sequentially.
    """
    resolved = resolve_chains(_build_rename_links(renames))
    final_names = resolved.groupBy("old_nom").agg(
        F.min(struct("node", "value")).alias("first")
    )
    joined = lookup(
        companies.withColumnRenamed("nom", "old_nom"), final_names, "old_nom"
    )
    name = when(col("first").isNull(), col("old_nom")).otherwise(col("first.value"))
    return joined.select("old_nom", name.alias("nom"), "url")


def get_urls_after_renames(companies: DataFrame, renames: DataFrame) -> DataFrame:
    """Return the URL, or null, of each old and new name in `renames` after applying them all."""
    names = renames.select(explode(array("old_nom", "new_nom")).alias("nom"))
    affected = lookup(
        companies.filter("url IS NOT NULL"), names.distinct(), "nom", "semi"
    )
    renamed = apply_renames(affected, renames).drop("old_nom")
    return get_company_urls(renamed.unionByName(names, allowMissingColumns=True))


def apply_url_overrides(companies: DataFrame, overrides: DataFrame) -> DataFrame:
    """Upsert `overrides` into `companies` by name and return the (`nom`, `url`) rows."""
    unchanged = lookup(companies, overrides.select("nom"), "nom", "anti")
    return unchanged.select("nom", "url").union(overrides.select("nom", "url"))


def build_company_patch(
    stored: DataFrame,
    changes: DataFrame,
    company_urls: DataFrame,
    url_changes: DataFrame,
) -> DataFrame:
    """Return the changed rows of `get_hiring_companies`, with their `stored_url` from `stored`.

    Offer counts are adjusted incrementally from `old_row` and `new_row` in `changes`. Only those
    companies and the names in `url_changes` are looked up in `stored` and the new `company_urls`.
    """
    deltas = changes.selectExpr(
        "stack(2, old_row.entreprise_nom, -1, new_row.entreprise_nom, 1) AS (nom, gain)"
    )
    deltas = deltas.union(url_changes.select("nom", lit(0))).filter("nom IS NOT NULL")
    net_deltas = materialize(deltas.groupBy("nom").agg(F.sum("gain").alias("gain")))
    new_urls = get_company_urls(
        lookup(company_urls, net_deltas.select("nom"), "nom", "semi")
    )
    patch = lookup_small_batch(
        net_deltas, stored.withColumnRenamed("url", "stored_url"), "nom"
    )
    patch = patch.join(new_urls, "nom", "left").filter(
        "gain <> 0 OR (n_offres IS NOT NULL AND NOT url <=> stored_url)"
    )
    offer_count = coalesce("n_offres", lit(0)) + col("gain")
    return patch.withColumns(
        {"n_offres": offer_count, DELETED_COLUMN: offer_count == 0}
    ).drop("gain")


def get_hiring_companies(companies: DataFrame, offers: DataFrame) -> DataFrame:
    """Return (`nom`, `url`, `n_offres`) per company in `offers`, even if not in `companies`."""
    urls = get_company_urls(companies.filter("url IS NOT NULL"))
    return (
        _count_offers_by_name(offers)
        .join(urls, "nom", "left")
        .select("nom", "url", "n_offres")
    )


def check_company_integrity(offers: DataFrame, companies: DataFrame) -> DataFrame:
    """Return offer, row and URL counts and the first failed check per name in either table."""
    company_stats = (
        companies.filter(col("nom").isNotNull())
        .groupBy("nom")
        .agg(count("*").alias("n_rows"), count_distinct("url").alias("n_urls"))
    )
    status = (
        when(col("n_rows") == 0, "missing")
        .when(col("n_offres") == 0, "unused")
        .when(col("n_urls") > 1, "conflict")
        .when(col("n_rows") > 1, "repeated")
        .otherwise("ok")
    )
    return (
        _count_offers_by_name(offers)
        .join(company_stats, "nom", "full")
        .fillna(0)
        .withColumn("status", status)
    )


def join_offers_to_companies(offers: DataFrame, companies: DataFrame) -> DataFrame:
    """Left join offers to all company rows with the same name, adding a `matched` flag."""
    company_rows = companies.selectExpr(
        "nom AS entreprise_nom", "url AS entreprise_url", "true AS matched"
    )
    joined = offers.join(company_rows, "entreprise_nom", "left").fillna(
        False, "matched"
    )
    return joined.select(
        "id", "intitule", "entreprise_nom", "entreprise_url", "matched"
    )


def build_company_profiles(
    offers: DataFrame, companies: DataFrame, events: DataFrame, run_date: date
) -> DataFrame:
    """Summarize each hiring company's URL, offer count, main sector and matching events.

    An event matches if its name is a substring of the company name, ignoring case.
    """
    named = offers.filter(col("entreprise_nom").isNotNull())
    sector_counts = named.groupBy(
        "entreprise_nom", lower("secteur").alias("sector")
    ).count()
    sector_sort_key = when(col("sector").isNotNull(), struct(-col("count"), "sector"))
    offer_stats = sector_counts.groupBy("entreprise_nom").agg(
        F.sum("count").alias("n_offres"),
        F.min(sector_sort_key)["sector"].alias("main_secteur"),
    )
    urls = get_company_urls(companies).toDF("entreprise_nom", "url")

    events_by_name = parse_event_dates(events).groupBy(lower("nom").alias("term"))
    event_stats = events_by_name.agg(
        count("*").alias("n_events"),
        F.min(when(starts_on_or_after(run_date), col("date_debut"))).alias("next_date"),
    )
    profiles = with_contained_terms(
        offer_stats.join(urls, "entreprise_nom", "left"),
        lower("entreprise_nom"),
        event_stats,
        "events",
    )
    return profiles.select(
        "entreprise_nom",
        "url",
        "n_offres",
        "main_secteur",
        array_sum("events.n_events").alias("n_events"),
        array_min("events.next_date").alias("next_event_date"),
    )


def resolve_company_entities(companies: DataFrame, offers: DataFrame) -> DataFrame:
    """Group company names that are transitively linked by a shared URL or normalized name."""
    named = companies.filter(col("nom").isNotNull())
    match_keys = create_map(
        lit("spelling"), trimmed_lower("nom"), lit("site"), nullif("url", lit(""))
    )
    keyed_names = named.select(
        "nom", explode(match_keys).alias("kind", "clue")
    ).dropna()
    # Linking each name to the minimum name per match key gives the same components as all pairs.
    representatives = keyed_names.groupBy("kind", "clue").agg(
        F.min("nom").alias("b"), F.max("nom").alias("last")
    )
    edges = lookup(
        keyed_names, representatives.filter("b <> last"), ["kind", "clue"], "inner"
    )
    components = connected_components(edges.selectExpr("nom AS a", "b")).toDF(
        "nom", "component"
    )

    members = materialize(
        named.select("nom")
        .distinct()
        .join(_count_offers_by_name(offers), "nom", "left")
        .join(components, "nom", "left")
        .withColumn("component", coalesce("component", "nom"))
    )
    groups = members.groupBy("component").agg(
        F.min("nom").alias("group_nom"),
        count("*").alias("n_names"),
        coalesce(F.sum("n_offres"), lit(0)).alias("n_offres"),
    )
    return lookup(members.drop("n_offres"), groups, "component").drop("component")


def _count_offers_by_name(offers: DataFrame) -> DataFrame:
    return offers_per_company(offers).toDF("nom", "n_offres")


def _build_rename_links(renames: DataFrame) -> DataFrame:
    """Link each rename (`node`) to the `next` rename of its new name (`value`)."""
    endpoints = renames.selectExpr(
        "change_id AS node",
        "old_nom",
        "stack(2, old_nom, true, new_nom, false) AS (value, leaves)",
    )
    next_rename = agg_following(F.min, when(col("leaves"), col("node")))
    linked = with_running_aggregates(
        endpoints, ["value"], "node", {"next": next_rename}
    )
    return linked.filter(~col("leaves")).drop("leaves")
