"""Thresholds and keywords for the cleaning rules. The defaults target the Czech market, in CZK and m²."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from typing import Any, Self


@dataclass(frozen=True)
class PriceCeiling:
    """Maximum apartment price: `spacious` for areas of at least `spacious_from` m², otherwise `ordinary`."""

    ordinary: int
    spacious: int
    spacious_from: int = 120


@dataclass(frozen=True)
class Settings:
    """Configuration for the cleaning pipeline."""

    # Paths of tables that override those in the delivery, e.g. to test extended rules.
    region_rules: str | None = None
    repair_exemptions: str | None = None

    # Eligibility criteria.
    posted_since: date = date(2019, 1, 1)
    min_rent: int = 4_000
    min_sale_price: int = 2_000_000
    excluded_types: tuple[str, ...] = ("commercial", "land", "other")
    room_keywords: tuple[str, ...] = ("pokoj",)

    # Thresholds for replacing an apartment's area with the one extracted from its description.
    oversized_above: int = 350
    undersized_at_most: int = 15
    layout_above: int = 200
    large_layout_min_area: int = 70
    # Title substrings that indicate four or more rooms, or an atypical layout.
    large_layouts: tuple[str, ...] = (
        "4+kk",
        "5+kk",
        "6+kk",
        "4+1",
        "5+1",
        "6+1",
        "6 pokojů",
        "atypick",
    )
    # Fail the job on an unparsable area such as "(1 250 m²" instead of treating it as missing.
    strict_areas: bool = False

    # Thresholds for dropping outliers.
    min_area: int = 9
    max_apartment_area: int = 370
    sale_ceiling: PriceCeiling = PriceCeiling(ordinary=40_000_000, spacious=85_000_000)
    rent_ceiling: PriceCeiling = PriceCeiling(ordinary=150_000, spacious=250_000)

    def lenient(self) -> Self:
        """Return a copy with `strict_areas` disabled, for inspecting listings whose area cleaning never parses."""
        return replace(self, strict_areas=False)

    @classmethod
    def from_mapping(cls, overrides: Mapping[str, Any]) -> Self:
        """Build settings from parsed JSON. Missing keys use their defaults; unknown keys raise an error."""

        def convert(name: str, value: Any) -> Any:
            match getattr(cls, name, None):
                case date():
                    return date.fromisoformat(value)
                case PriceCeiling():
                    return PriceCeiling(**value)
                case tuple():
                    return (value,) if isinstance(value, str) else tuple(value)
                case _:
                    return value

        return cls(**{name: convert(name, value) for name, value in overrides.items()})


DEFAULT_SETTINGS = Settings()
