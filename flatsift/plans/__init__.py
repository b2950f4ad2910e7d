"""Pipelines that apply the operators to a delivery, providing the input for all jobs, reports and analyses."""

from flatsift.plans.market import query_tables
from flatsift.plans.steps import (
    assign_region,
    dedupe_listings,
    extract_text_areas,
    fill_missing_area,
    repair_apartment_area,
    standardize_listings,
)

__all__ = [
    "standardize_listings",
    "assign_region",
    "dedupe_listings",
    "extract_text_areas",
    "fill_missing_area",
    "repair_apartment_area",
    "query_tables",
]
