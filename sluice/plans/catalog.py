"""Named batch jobs, for the command line and for tests.

Each entry takes ``(spark, data_dir)`` where ``data_dir`` holds the raw
tables as ``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

from sluice.plans import (indicators, localities, migration_repair, payment_files, payment_history, payments,
                          reconciliation, user_coverage, users)

QUERIES = {
    "users_load": users.run_users_load,
    "users_upsert": users.run_users_upsert,
    "user_history_scd2": users.run_user_history,
    "user_response_triage": users.q_user_response_triage,
    "user_records_flat": users.q_user_records_flat,
    "user_key_violations": users.q_user_key_violations,
    "user_field_type_errors": users.q_user_field_type_errors,
    "user_dimension_shares": users.q_user_dimension_shares,
    "user_age_profile": users.q_user_age_profile,
    "user_changes": users.q_user_changes,
    "user_identity_clusters": users.q_user_identity_clusters,
    "indicator_report": indicators.run_indicator_report,
    "indicator_refresh": indicators.run_indicator_refresh,
    "state_list": localities.q_state_list,
    "city_lists": localities.q_city_lists,
    "locality_failed_requests": localities.q_locality_failed_requests,
    "locality_ids": localities.q_locality_ids,
    "locality_key_violations": localities.q_locality_key_violations,
    "localities_load": localities.run_localities_load,
    "cities_in_many_states": localities.q_cities_in_many_states,
    "city_state_consistency": localities.q_city_state_consistency,
    "payment_csv_scan": payments.q_payment_csv_scan,
    "payment_header_map": payments.q_payment_header_map,
    "schema_drift_by_drop": payments.q_schema_drift_by_drop,
    "payment_drop_triage": payments.q_payment_drop_triage,
    "payment_quarantine": payments.q_payment_quarantine,
    "payment_route_plan": payments.q_payment_route_plan,
    "payments_load": payments.run_payments_load,
    "payment_archive_write": payments.run_payment_archive_write,
    "duplicate_payment_lines": payments.q_duplicate_payment_lines,
    "payments_resend_diff": payments.q_payments_resend_diff,
    "payments_current": payments.q_payments_current,
    "payments_upsert": payments.run_payments_upsert,
    "customer_open_balance": payments.q_customer_open_balance,
    "payment_aging_buckets": payments.q_payment_aging_buckets,
    "collection_stage_counts": payments.q_collection_stage_counts,
    "top_debtors": payments.q_top_debtors,
    "payment_status_daily": payments.q_payment_status_daily,
    "payments_late_rows": payments.q_payments_late_rows,
    "approx_distinct_customers": payments.q_approx_distinct_customers,
    "approx_amount_quantiles": payments.q_approx_amount_quantiles,
    "heavy_hitter_customers": payments.q_heavy_hitter_customers,
    "amount_anomalies": payments.q_amount_anomalies,
    "payment_channel_shares": payments.q_payment_channel_shares,
    "reconciliation_report": reconciliation.q_reconciliation_report,
    "reconciliation_findings": reconciliation.q_reconciliation_findings,
    "recon_missing_rows": reconciliation.q_recon_missing_rows,
    "recon_scale_factor": reconciliation.q_recon_scale_factor,
    "recon_category_mismatch": reconciliation.q_recon_category_mismatch,
    "recon_sign_flip": reconciliation.q_recon_sign_flip,
    "recon_null_count": reconciliation.q_recon_null_count,
    "recon_target_only_rows": reconciliation.q_recon_target_only_rows,
    "recon_duplicate_ids": reconciliation.q_recon_duplicate_ids,
    "recon_key_coverage": reconciliation.q_recon_key_coverage,
    "recon_column_diffs": reconciliation.q_recon_column_diffs,
    "recon_category_counts": reconciliation.q_recon_category_counts,
    "recon_ratio_distribution": reconciliation.q_recon_ratio_distribution,
    "recoded_value_compare": reconciliation.q_recoded_value_compare,
    "recon_missing_by_category": reconciliation.q_recon_missing_by_category,
    "table_profile": reconciliation.q_table_profile,
    "recon_sampled_mismatch_rate": reconciliation.q_recon_sampled_mismatch_rate,
    "user_fetch_gaps": user_coverage.q_user_fetch_gaps,
    "localities_strict_load": localities.run_strict_load,
    "payments_typed_load": payment_files.run_typed_load,
    "payment_archive_readback": payment_files.run_archive_readback,
    "payment_delivery_gaps": payment_files.q_delivery_gaps,
    "open_balance_history": payment_history.q_open_balance_history,
    "payment_status_transitions": payment_history.q_status_transitions,
    "payment_recovery_curve": payment_history.q_recovery_curve,
    "user_city_repair": localities.run_state_repair,
    "migration_lost_ids": migration_repair.q_lost_ids,
    "migration_fault_rules": migration_repair.q_fault_rules,
    "migration_repair": migration_repair.run_migration_repair,
    "education_imputation": reconciliation.q_education_imputation,
}
