"""Models trained on listing data to complement the rule-based pipeline."""

from flatsift.models.area_imputation import impute_living_area
from flatsift.models.places import canonicalize_addresses
from flatsift.models.region_map import infer_region_from_coordinates
from flatsift.models.room_rentals import classify_room_rentals
from flatsift.models.segments import segment_apartment_market
from flatsift.models.trends import fit_price_trends, forecast_regional_prices
from flatsift.models.valuation import predict_asking_price

__all__ = [
    "predict_asking_price",
    "fit_price_trends",
    "forecast_regional_prices",
    "impute_living_area",
    "classify_room_rentals",
    "infer_region_from_coordinates",
    "segment_apartment_market",
    "canonicalize_addresses",
]
