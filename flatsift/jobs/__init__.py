"""Batch jobs that write tables to a target location."""

from flatsift.jobs.build import (
    build_base_listings,
    build_inflation_table,
    build_salary_table,
    clean_listings,
    default_missing_price,
    rebuild_all_tables,
)
from flatsift.jobs.currencies import convert_currencies
from flatsift.jobs.deliveries import load_export_deliveries, load_export_files
from flatsift.jobs.incremental import (
    backfill_listing_year,
    diff_clean_listings,
    merge_listing_changes,
    refresh_clean_listings,
)
from flatsift.jobs.ingest import (
    add_czech_lookups,
    ingest_export_lines,
    load_csv_dump,
    validate_raw_listings,
)
from flatsift.jobs.maintenance import add_unit_price_column, delete_reposts_by_id
from flatsift.jobs.publish import export_dashboard_folders, publish_review_reports
from flatsift.jobs.staged import clean_in_stages, resume_stopped_cleaning

__all__ = [
    "clean_listings",
    "build_base_listings",
    "build_salary_table",
    "build_inflation_table",
    "rebuild_all_tables",
    "default_missing_price",
    "convert_currencies",
    "clean_in_stages",
    "resume_stopped_cleaning",
    "ingest_export_lines",
    "load_export_files",
    "load_export_deliveries",
    "load_csv_dump",
    "add_czech_lookups",
    "validate_raw_listings",
    "merge_listing_changes",
    "refresh_clean_listings",
    "backfill_listing_year",
    "diff_clean_listings",
    "delete_reposts_by_id",
    "add_unit_price_column",
    "publish_review_reports",
    "export_dashboard_folders",
]
