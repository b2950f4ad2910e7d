"""Housing market analytics, computed from a delivery or from the output tables of a previous rebuild."""

from flatsift.analytics.affordability import (
    enrich_wages_and_inflation,
    price_and_wage_growth,
    purchase_affordability,
    rent_burden,
)
from flatsift.analytics.comparables import nearest_comparables
from flatsift.analytics.indexes import (
    mix_adjusted_price_index,
    repeat_listing_price_index,
)
from flatsift.analytics.inventory import monthly_market_inventory
from flatsift.analytics.maps import price_map_grid, supply_hotspots
from flatsift.analytics.price_history import (
    listing_price_history,
    price_cut_summary,
    time_on_market,
)
from flatsift.analytics.prices import (
    gross_rental_yield,
    layout_price_matrix,
    market_summary_cube,
    regional_monthly_prices,
    rolling_unit_price,
)
from flatsift.analytics.rankings import (
    approx_unit_price_quantiles,
    cheapest_listings_per_district,
    unit_price_percentile_ranks,
)
from flatsift.analytics.same_home import cluster_same_property, cross_portal_matches
from flatsift.analytics.trimming import trim_unit_price_outliers

__all__ = [
    "enrich_wages_and_inflation",
    "purchase_affordability",
    "rent_burden",
    "price_and_wage_growth",
    "regional_monthly_prices",
    "gross_rental_yield",
    "layout_price_matrix",
    "market_summary_cube",
    "rolling_unit_price",
    "mix_adjusted_price_index",
    "repeat_listing_price_index",
    "unit_price_percentile_ranks",
    "cheapest_listings_per_district",
    "approx_unit_price_quantiles",
    "price_map_grid",
    "supply_hotspots",
    "nearest_comparables",
    "cross_portal_matches",
    "cluster_same_property",
    "trim_unit_price_outliers",
    "listing_price_history",
    "price_cut_summary",
    "time_on_market",
    "monthly_market_inventory",
]
