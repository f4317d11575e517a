"""Mapping from each query to the reference SQL that defines its expected result."""

from jobweave.queries import (
    changes,
    companies,
    loading,
    offers,
    operations,
    seekers,
    streams,
    views,
)

QUERY_SQL = {
    loading.read_board_offers: loading.BOARD_RECORDS_SQL,
    loading.read_agency_offers: loading.AGENCY_RECORDS_SQL,
    loading.load_offers: loading.LOADED_OFFERS_SQL,
    loading.load_companies: loading.LOADED_COMPANIES_SQL,
    loading.load_events: loading.LOADED_EVENTS_SQL,
    loading.load_stations: loading.LOADED_STATIONS_SQL,
    loading.integrate_sources: loading.INTEGRATED_SIZES_SQL,
    loading.query_sources_directly: loading.DIRECT_RECENT_EVENTS_SQL,
    loading.company_url_pairs: loading.COMPANY_URL_PAIRS_SQL,
    loading.duplicate_source_keys: loading.DUPLICATE_KEYS_SQL,
    loading.rejected_records: loading.QUARANTINE_SQL,
    loading.source_completeness: loading.COMPLETENESS_SQL,
    loading.delivery_daily_report: loading.DAILY_DELIVERIES_SQL,
    loading.source_code_correspondences: loading.CODE_CORRESPONDENCES_SQL,
    loading.upsert_delivered_offers: loading.MERGED_OFFERS_SQL,
    loading.capture_offer_changes: loading.SNAPSHOT_DIFFERENCES_SQL,
    loading.source_field_inventory: loading.FIELD_INVENTORY_SQL,
    operations.merge_delivery_and_refresh: operations.MERGED_SIZES_SQL,
    operations.operate_kept_store: operations.STAGE_FIGURES_SQL,
    changes.open_offers_over_time: changes.OPEN_OFFERS_SQL,
    offers.harmonized_offers: offers.HARMONIZED_OFFERS_SQL,
    offers.publish_job_catalog: offers.JOB_CATALOG_SQL,
    views.offres_view: views.OFFERS_WITH_SITE_SQL,
    views.offres_networking_view: views.SECTOR_EVENTS_SQL,
    views.offres_transport_view: views.OFFER_STATIONS_SQL,
    views.recrutement_networking_view: views.HIRING_BY_EVENT_SQL,
    views.sector_networking_view: views.SECTOR_PAIR_COUNTS_SQL,
    views.recent_networking_offres_view: views.RECENT_SECTOR_EVENTS_SQL,
    views.company_sector_city_view: views.COMPANY_REACH_SQL,
    views.formation_events_view: views.TRAINING_EVENTS_SQL,
    views.sector_distinct_counts: views.SECTOR_COUNTS_SQL,
    views.refresh_all_views: views.VIEW_SIZES_SQL,
    views.check_and_refresh: views.TWO_CHECKS_SQL,
    views.mediator_query: views.PERMANENT_JOBS_SQL,
    changes.replay_offer_changes: changes.REPLAYED_OFFERS_SQL,
    changes.company_insert_missing: changes.MISSING_COMPANIES_SQL,
    changes.company_prune: changes.UNUSED_COMPANIES_SQL,
    changes.company_rename: changes.RENAMED_COMPANIES_SQL,
    changes.company_upkeep: changes.MAINTAINED_COMPANIES_SQL,
    changes.append_change_log: changes.NEW_LOG_ENTRIES_SQL,
    changes.change_log_daily_counts: changes.DAILY_COUNTS_SQL,
    changes.change_feed_conflicts: changes.FEED_CONFLICTS_SQL,
    changes.offer_version_history: changes.VERSION_HISTORY_SQL,
    changes.transport_view_delta: changes.TRANSPORT_DELTA_SQL,
    changes.apply_changes_and_refresh: changes.SIZES_BEFORE_AND_AFTER_SQL,
    companies.company_integrity: companies.INTEGRITY_SQL,
    companies.offer_company_links: companies.COMPANY_LINKS_SQL,
    companies.company_event_pattern_matches: companies.PATTERN_MATCHES_SQL,
    companies.company_event_word_matches: companies.WORD_MATCHES_SQL,
    companies.company_profile: companies.PROFILES_SQL,
    companies.company_identity_groups: companies.IDENTITY_GROUPS_SQL,
    offers.offer_town_resolution: offers.RESOLVED_TOWNS_SQL,
    offers.offer_busiest_stations: offers.BUSIEST_STATIONS_SQL,
    offers.offer_transport_access: offers.TRANSPORT_ACCESS_SQL,
    offers.offers_per_line: offers.OFFERS_PER_LINE_SQL,
    offers.offer_line_changes: offers.MIN_TRANSFERS_SQL,
    offers.town_job_market: offers.TOWN_MARKET_SQL,
    offers.offer_yearly_pay: offers.YEARLY_PAY_SQL,
    offers.offer_living_cost: offers.LIVING_COST_SQL,
    offers.mediator_cross_search: offers.CROSS_SEARCH_SQL,
    offers.offer_scorecard: offers.SCORECARD_SQL,
    offers.best_offers_per_sector: offers.BEST_PER_SECTOR_SQL,
    offers.best_tradeoff_offers: offers.PARETO_OPTIMAL_OFFERS_SQL,
    offers.match_coverage: offers.MATCH_COVERAGE_SQL,
    offers.same_job_across_ids: offers.DUPLICATE_OFFER_GROUPS_SQL,
    seekers.recommend_offers: seekers.RECOMMENDED_OFFERS_SQL,
    seekers.recommend_events: seekers.RECOMMENDED_EVENTS_SQL,
    seekers.saved_search_counts: seekers.SAVED_SEARCH_COUNTS_SQL,
    seekers.keyword_offer_search: seekers.KEYWORD_SEARCH_SQL,
    streams.stream_load_offers: loading.LOADED_OFFERS_SQL,
    streams.stream_load_events: loading.LOADED_EVENTS_SQL,
    streams.stream_offres_networking: views.SECTOR_EVENTS_SQL,
    streams.stream_offres_transport: views.OFFER_STATIONS_SQL,
    streams.stream_formation_events: views.TRAINING_EVENTS_SQL,
    streams.stream_recent_networking: views.RECENT_SECTOR_EVENTS_SQL,
    streams.stream_change_counts: streams.CHANGE_COUNTS_SQL,
    streams.stream_hourly_changes: streams.HOURLY_CHANGES_SQL,
    streams.stream_apply_changes: changes.REPLAYED_OFFERS_SQL,
    streams.stream_company_upkeep: changes.MAINTAINED_COMPANIES_SQL,
    streams.stream_refresh_on_change: streams.FINAL_VIEW_SIZES_SQL,
    streams.stream_seeker_alerts: streams.SEEKER_ALERTS_SQL,
}
