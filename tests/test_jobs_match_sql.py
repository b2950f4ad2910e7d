"""Verify that every job with a plain SQL equivalent returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from flatsift import jobs
from flatsift.cli import JOBS
from flatsift.plain_sql import build_sql, statements
from tests.comparing import assert_matches_sql

JOBS_WITH_SQL = [name for name in JOBS if name in statements()]
SORTED_JOBS = {
    "build_inflation_table",
    "report_duplicates",
    "report_unresolved_area",
    "report_oversized_area",
    "report_undersized_area",
    "report_layout_mismatch",
    "report_huge_apartments",
    "report_unit_prices",
    "report_overpriced_sales",
    "report_overpriced_rents",
}
# Jobs with custom handling of duplicates, ties or nulls.
EDGE_CASE_JOBS = [
    "clean_listings",
    "repair_apartment_area",
    "report_duplicates",
    "report_unresolved_area",
    "report_stage_counts",
    "explain_listing_outcomes",
    "audit_repair_exemptions",
    "validate_raw_listings",
    "merge_listing_changes",
    "diff_clean_listings",
    "listing_price_history",
    "unit_price_percentile_ranks",
    "market_summary_cube",
    "rent_burden",
    "refresh_clean_listings",
    "monthly_market_inventory",
]


def check(spark, folder, name):
    assert_matches_sql(
        JOBS[name](spark, folder), folder, build_sql(name), ordered=name in SORTED_JOBS
    )


@pytest.fixture(scope="module")
def sample_checks(request, spark, sample):
    """Return a completed check future per selected job. Checks run concurrently, as small jobs mostly wait on Spark."""
    selected_tests = [
        item for item in request.session.items if "sample_checks" in item.fixturenames
    ]
    job_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(check, spark, sample("sf0.01"), name)
            for name in job_names
        }


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_data(sample_checks, name):
    sample_checks[name].result()


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", EDGE_CASE_JOBS)
def test_job_matches_sql_on_messy_data_without_broadcasts(spark, messy, name):
    check(spark, messy, name)


def test_analysis_job_runs_on_materialized_tables(spark, sample, target):
    folder = sample("sf0.001")
    name = "enrich_wages_and_inflation"
    jobs.rebuild_all_tables(spark, folder, target=target)
    assert_matches_sql(JOBS[name](spark, target), folder, build_sql(name))
