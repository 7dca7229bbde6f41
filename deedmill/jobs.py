"""Registry of jobs by name, used by the CLI and schedulers."""

from deedmill.plans import (
    checkpoints,
    collect,
    combine,
    duplicates,
    estimates,
    export,
    models,
    pages,
    prices,
    properties,
    quality,
    rows,
    runs,
    sales,
    store,
)
from deedmill.streaming import deals as deal_streams
from deedmill.streaming import exports as export_streams
from deedmill.streaming import pages as page_streams

JOBS = {
    job.__name__: job
    for job in (
        collect.collect_by_id,
        collect.collect_by_search,
        collect.collection_summary,
        collect.search_collection_summary,
        collect.resume_collection,
        combine.combine_city_csvs,
        combine.combine_folder,
        combine.combine_collected_folder,
        combine.combine_report,
        combine.refresh_city_datasets,
        combine.merge_split_exports,
        combine.csv_column_types,
        export.export_neighborhood_csvs,
        export.export_checkpoints,
        pages.extract_page_rows,
        pages.accepted_pages,
        pages.match_capture_requests,
        pages.recollection_worklist,
        rows.validate_listing_rows,
        rows.deals_with_history,
        rows.deals_with_history_pairs,
        rows.history_rule_gap,
        rows.row_loss_report,
        rows.stalled_pages,
        duplicates.dedup_first_wins,
        duplicates.dedup_exact_fields,
        duplicates.key_collisions,
        duplicates.citywide_unique_deals,
        duplicates.near_duplicate_deals,
        duplicates.overlapping_neighborhoods,
        runs.run_metrics,
        runs.run_to_run_changes,
        runs.deal_revisions,
        runs.delisted_deals,
        runs.revisit_page_yield,
        store.merge_new_deals,
        store.upsert_corrected_deals,
        store.reconcile_csvs_with_checkpoints,
        store.consolidate_deal_sources,
        checkpoints.latest_checkpoints,
        checkpoints.restore_checkpoint_records,
        checkpoints.restore_seen_keys,
        checkpoints.checkpoint_audit,
        checkpoints.salvage_checkpoint_records,
        checkpoints.repair_checkpoints,
        checkpoints.checkpoint_retention_plan,
        sales.publish_clean_sales,
        sales.listing_completeness,
        quality.typed_deals,
        quality.field_quality_profile,
        quality.page_cap_coverage,
        prices.yearly_price_stats,
        prices.monthly_price_trend,
        prices.price_outliers,
        prices.street_price_ranking,
        properties.repeat_sales,
        properties.repeat_sales_index,
        properties.property_register,
        properties.comparable_sales,
        properties.building_clusters,
        estimates.approx_distinct_deals,
        estimates.approx_price_bands,
        estimates.approx_seen_filter,
        models.price_model,
        models.fill_property_types,
        models.neighborhood_segments,
        page_streams.stream_collect_pages,
        page_streams.stream_capture_health,
        deal_streams.stream_new_deals,
        deal_streams.stream_run_metrics,
        deal_streams.stream_resume_and_replay,
        export_streams.stream_combine_csvs,
    )
}
