"""Registry of jobs that can be run by name. Each takes a session and the location of the input tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from selfsame.plans.clusters import families, identity, reviewed
from selfsame.plans.history import cohorts, logins, snapshots
from selfsame.plans.learning import matcher, names, queue, resolution, rules, weights
from selfsame.plans.linking import addresses, households, near_duplicates, spellings
from selfsame.plans.linking import customers as customer_links
from selfsame.plans.matching import customers, groups, stages
from selfsame.plans.publishing import backfill, export, rehearsals
from selfsame.plans.quality import (
    accuracy,
    deliveries,
    exclusions,
    fields,
    published,
    records,
    resends,
)
from selfsame.plans.sketches import estimates
from selfsame.streaming import matching, monitoring

Job = Callable[..., DataFrame]

JOBS_BY_CATEGORY: dict[str, list[Job]] = {
    "matching": [
        stages.location_match,
        stages.name_exact_match,
        stages.name_phonetic_match,
        stages.email_match,
        stages.reconciled_records,
        stages.stage_row_counts,
        customers.unique_customers,
        customers.match_details,
        customers.ordered_customer_ids,
        customers.resolve_with_options,
        customers.identity_key_collisions,
        customers.phonetic_customers,
        groups.address_group_sizes,
        groups.name_group_sizes,
        groups.phonetic_group_sizes,
        groups.email_group_sizes,
        groups.location_groups,
        groups.name_groups,
        groups.phonetic_name_groups,
        groups.email_groups,
    ],
    "publishing": [
        rehearsals.daily_customer_run,
        rehearsals.resume_stopped_run,
        rehearsals.publish_customers,
        rehearsals.publish_match_details,
        rehearsals.stable_id_upsert,
        rehearsals.incremental_file_update,
        rehearsals.purge_excluded_emails,
        rehearsals.erase_requested_customers,
        backfill.backfill_month_ends,
        export.pseudonymised_customer_export,
    ],
    "quality": [
        fields.column_profile,
        fields.email_quality_by_source,
        fields.feed_quality_drift,
        deliveries.file_load_reconciliation,
        deliveries.missing_line_ranges,
        deliveries.resent_record_conflicts,
        resends.supersede_resent_records,
        records.quarantine_rejected_rows,
        records.record_coverage,
        records.record_fanout,
        exclusions.exclusion_list_hits,
        exclusions.exclusion_candidates,
        published.published_integrity_audit,
        published.review_sample,
        accuracy.customer_accuracy,
    ],
    "history": [
        snapshots.snapshot_changes,
        snapshots.identity_validity_periods,
        snapshots.customer_id_crosswalk,
        logins.user_address_history,
        logins.user_customer_crosswalk,
        cohorts.customer_cohort_retention,
    ],
    "linking": [
        customer_links.link_to_published_customers,
        customer_links.attach_email_only_customers,
        customer_links.customer_phones,
        customer_links.source_overlap,
        households.households,
        near_duplicates.similar_name_pairs,
        near_duplicates.similar_address_pairs,
        near_duplicates.approx_similar_customers,
        near_duplicates.sorted_neighbourhood_pairs,
        spellings.match_rating_comparison,
        spellings.email_domain_typos,
        spellings.canonical_surnames,
        addresses.address_component_parsing,
        addresses.recovered_post_codes,
    ],
    "clusters": [
        identity.identity_clusters,
        identity.golden_records,
        identity.cluster_link_paths,
        identity.cluster_weak_links,
        families.persistent_customer_ids,
        reviewed.review_constrained_clusters,
    ],
    "sketches": [
        estimates.approx_distinct_emails,
        estimates.approx_hot_match_keys,
        estimates.approx_group_size_quantiles,
        estimates.approx_known_email_screen,
    ],
    "learning": [
        rules.record_profiles,
        rules.match_rule_evaluation,
        rules.learned_blocking_rules,
        matcher.learned_pair_classifier,
        resolution.learned_customer_resolution,
        queue.active_review_queue,
        weights.unsupervised_match_weights,
        names.swapped_name_detection,
        names.first_name_variants,
    ],
    "streaming": [
        matching.stream_email_match,
        matching.stream_name_address_match,
        matching.stream_customer_register,
        matching.stream_current_address,
        monitoring.stream_feed_quality,
        monitoring.stream_shared_email_bursts,
    ],
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs
}
STREAMING_JOBS: dict[str, Job] = {
    job.__name__: job for job in JOBS_BY_CATEGORY["streaming"]
}
