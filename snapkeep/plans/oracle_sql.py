"""Reference SQL for the jobs whose result plain SQL can state.

Each ``.sql`` file beside this module is a DuckDB query over the
deployment's tables registered as views under their own names.  The tests
run them and compare their rows with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

# Job name -> SQL file computing the same rows.
SQL_FILES = {
    "file_manifest": "current_manifest.sql",
    "match_files": "landing_exports.sql",
    "latest_file": "newest_landing_export.sql",
    "expired_files": "files_past_retention.sql",
    "purge_expired_archive": "archive_files_past_retention.sql",
    "archive_previous_drops": "landing_archive_moves.sql",
    "ready_folders": "landing_folder_readiness.sql",
    "unsettled_files": "unsettled_landing_files.sql",
    "storage_inventory": "feed_storage_summary.sql",
    "stale_snapshots": "snapshots_behind_exports.sql",
    "replay_ingest_runs": "ingest_run_replay.sql",
    "load_audit": "csv_data_row_counts.sql",
    "empty_exports": "exports_without_rows.sql",
    "header_catalog": "csv_header_names.sql",
    "ragged_records": "rows_with_wrong_width.sql",
    "column_lineage": "column_years.sql",
    "scan_export": "csv_cells.sql",
    "period_consistency": "period_cells_matching_names.sql",
    "ingest_rejections": "load_outcomes.sql",
    "unexpected_columns": "columns_outside_contract.sql",
    "history_drift_report": "history_names_against_snapshot.sql",
    "schema_change_report": "snapshot_names_added_removed.sql",
    "repeated_rows": "repeated_data_rows.sql",
    "rename_request_check": "rename_pair_status.sql",
    "cumulative_rename_map": "contract_names_after_renames.sql",
    "describe_schema": "snapshot_schema_documents.sql",
    "union_exports": "feed_exports_by_name.sql",
    "history_rewrite_audit": "align_run_audit.sql",
}


def read_sql(file_name: str) -> str:
    return resources.files(__package__).joinpath(file_name).read_text(encoding="utf-8")


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL text."""
    return {name: read_sql(file) for name, file in SQL_FILES.items()}
