"""The listing cleaning pipeline. The order of its stages affects the result.

Reposts are identified before text and areas are repaired. Listings that become identical only after repair are
therefore both kept, and rejecting the latest listing of an offer does not restore an older one.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flatsift.distributed.columns import with_columns_once
from flatsift.operators.areas import fill_missing_areas, repair_areas, normalize_spaces
from flatsift.operators.eligibility import (
    may_share_apartment_fingerprint,
    get_eligible_listings,
    ineligibility_reason,
    posted_in,
)
from flatsift.operators.outliers import flag_outliers
from flatsift.operators.regions import RegionRules
from flatsift.operators.reposts import (
    deduplicate,
    keep_latest_per_fingerprint,
    with_fingerprint,
)
from flatsift.operators.standardize import standardize
from flatsift.schemas import CLEAN_COLUMNS
from flatsift.settings import DEFAULT_SETTINGS, Settings
from flatsift.sources.delivery import read_input

CLEANING_INPUTS = ("raw_listings", "region_rules", "repair_exemptions")


def clean(
    raw: DataFrame,
    region_rules: DataFrame,
    exemptions: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the full cleaning pipeline on DataFrames, for input from a catalog or any source other than a delivery."""
    eligible = get_eligible_listings(raw, RegionRules(region_rules), settings)
    return select_accepted_listings(
        flag_outliers(
            repair_areas(
                _fill_and_deduplicate(eligible, settings), exemptions, settings
            ),
            settings,
        )
    )


def select_accepted_listings(assessed: DataFrame) -> DataFrame:
    """Drop rejected listings, normalize spaces and select the output columns."""
    return normalize_spaces(assessed.filter(col("rejection").isNull())).select(
        *CLEAN_COLUMNS
    )


def _fill_and_deduplicate(eligible: DataFrame, settings: Settings) -> DataFrame:
    """Fill missing areas and deduplicate, computing the fingerprint before any area is filled.

    Filling before deduplication avoids shuffling descriptions, which are most of the data, unless the job returns them.
    Strict mode deduplicates first, so that a discarded repost cannot cause a parse error.
    """
    if settings.strict_areas:
        return fill_missing_areas(deduplicate(eligible), settings)
    return keep_latest_per_fingerprint(
        fill_missing_areas(with_fingerprint(eligible), settings)
    )


class Cleaning:
    """Cleaning pipeline for one delivery, exposing each stage as a lazy DataFrame.

    The full pipeline scans and shuffles the listings once. Input tables are read only when a stage needs them.
    Jobs that reuse stages can pass `keep=scratch_table` to materialize those that follow a scan, shuffle or
    join, so that they are computed only once.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings = DEFAULT_SETTINGS,
        keep: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self._keep = keep

    @cached_property
    def rules(self) -> RegionRules:
        return RegionRules(
            read_input(self.spark, self.folder, "region_rules", self.settings)
        )

    @cached_property
    def exemptions(self) -> DataFrame:
        return read_input(self.spark, self.folder, "repair_exemptions", self.settings)

    @cached_property
    def raw(self) -> DataFrame:
        return read_input(self.spark, self.folder, "raw_listings")

    @cached_property
    def placed(self) -> DataFrame:
        """All raw rows, standardized and assigned a `Region`."""
        return self.rules.with_region(standardize(self.raw))

    @cached_property
    def base(self) -> DataFrame:
        """The eligible rows, including duplicates and reposts."""
        return self._keep(self.select_eligible(self.raw))

    @cached_property
    def deduplicated(self) -> DataFrame:
        """The latest listing for each offer, with its fingerprint."""
        return deduplicate(self.base)

    @cached_property
    def filled(self) -> DataFrame:
        """The deduplicated listings with missing areas filled from text, or null if none is found."""
        return self._keep(_fill_and_deduplicate(self.base, self.settings))

    @cached_property
    def assessed(self) -> DataFrame:
        """The deduplicated listings with their repaired area, repair audit columns, unit price and `rejection`."""
        return self._keep(self.repair_and_assess(self.filled))

    @cached_property
    def cleaned(self) -> DataFrame:
        """The final table of cleaned listings."""
        return select_accepted_listings(self.assessed)

    def of(self, raw: DataFrame) -> "Cleaning":
        """Return a pipeline with the same configuration and `raw` as its input."""
        pipeline = Cleaning(self.spark, self.folder, self.settings, self._keep)
        pipeline.rules, pipeline.raw = self.rules, raw
        return pipeline

    def of_apartments(self, offer_type: str | None = None) -> "Cleaning":
        """Return a pipeline prefiltered to apartments, and to `offer_type` if given. A few other rows may remain."""
        return self.of(self.raw.filter(may_share_apartment_fingerprint(offer_type)))

    def select_eligible(self, raw: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
        """Apply the rules that precede deduplication to `raw`, passing the `carried` columns through."""
        return get_eligible_listings(raw, self.rules, self.settings, carried)

    def screen(self, raw: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
        """Like `select_eligible`, but keep all rows and record the first failed check, if any, in `failed`."""
        listings = self.rules.with_region(standardize(raw, carried=carried))
        return with_columns_once(
            listings, {"failed": ineligibility_reason(self.settings)}
        )

    def clean_year(self, raw: DataFrame, year: int) -> DataFrame:
        """Clean only the raw rows posted in `year`. Years are independent because the fingerprint includes the year."""
        return self.finish(
            deduplicate(self.select_eligible(raw.filter(posted_in([year]))))
        )

    def repair_and_assess(self, filled: DataFrame) -> DataFrame:
        """Repair areas and flag outliers in the `filled` listings without dropping rows."""
        return flag_outliers(
            repair_areas(filled, self.exemptions, self.settings), self.settings
        )

    def finish(self, deduplicated: DataFrame) -> DataFrame:
        """Apply the rules that follow deduplication to the given listings."""
        return select_accepted_listings(
            self.repair_and_assess(fill_missing_areas(deduplicated, self.settings))
        )
