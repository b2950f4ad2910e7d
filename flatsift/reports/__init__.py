"""Reports on the data quality of a delivery and the impact of the cleaning rules."""

from flatsift.reports.audit import (
    explain_listing_outcomes,
    portal_quality_scorecard,
    report_stage_counts,
    review_sample,
)
from flatsift.reports.delivery_quality import (
    approx_distinct_offers,
    approx_frequent_addresses,
    portal_scrape_gaps,
    profile_raw_columns,
)
from flatsift.reports.locations import (
    misplaced_coordinates,
    region_rule_conflicts,
    unrecognized_locations,
)
from flatsift.reports.review import (
    report_duplicates,
    report_huge_apartments,
    report_layout_mismatch,
    report_listings_on_date,
    report_missing_area,
    report_overpriced_rents,
    report_overpriced_sales,
    report_oversized_area,
    report_tiny_area,
    report_undersized_area,
    report_unit_prices,
    report_unresolved_area,
)
from flatsift.reports.rule_effects import (
    area_extraction_accuracy,
    audit_repair_exemptions,
    eligibility_rule_overlap,
    price_floor_sensitivity,
    residual_duplicates,
    room_filter_impact,
)

__all__ = [
    "report_duplicates",
    "report_missing_area",
    "report_unresolved_area",
    "report_oversized_area",
    "report_undersized_area",
    "report_layout_mismatch",
    "report_tiny_area",
    "report_huge_apartments",
    "report_unit_prices",
    "report_overpriced_sales",
    "report_overpriced_rents",
    "report_listings_on_date",
    "report_stage_counts",
    "explain_listing_outcomes",
    "portal_quality_scorecard",
    "review_sample",
    "profile_raw_columns",
    "portal_scrape_gaps",
    "approx_frequent_addresses",
    "approx_distinct_offers",
    "eligibility_rule_overlap",
    "audit_repair_exemptions",
    "room_filter_impact",
    "area_extraction_accuracy",
    "price_floor_sensitivity",
    "residual_duplicates",
    "region_rule_conflicts",
    "unrecognized_locations",
    "misplaced_coordinates",
]
