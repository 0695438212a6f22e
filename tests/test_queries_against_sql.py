"""Compare each query's result with that of its reference SQL, run in DuckDB."""

from pathlib import Path

import duckdb
import pytest

from tests.support.tables import assert_same_rows
from vacancylens.queries import (
    cells,
    demand,
    employers,
    merging,
    pay,
    quality,
    selection,
    streams,
    terms,
)
from vacancylens.schemas import TABLE_SCHEMAS

SQL_BY_QUERY = {
    cells.clean_text_fields: cells.CLEAN_TEXT_FIELDS_SQL,
    cells.derive_date_and_year: cells.DERIVE_DATE_AND_YEAR_SQL,
    cells.normalise_salary_text: cells.NORMALISE_SALARY_TEXT_SQL,
    cells.salary_amounts: cells.SALARY_AMOUNTS_SQL,
    cells.salary_in_currency: cells.SALARY_IN_CURRENCY_SQL,
    cells.salary_gbp: cells.SALARY_GBP_SQL,
    cells.salary_gbp_legacy: cells.SALARY_GBP_LEGACY_SQL,
    cells.unparsed_salary_patterns: cells.UNPARSED_SALARY_PATTERNS_SQL,
    cells.salary_currency_mix: cells.SALARY_CURRENCY_MIX_SQL,
    quality.is_advert_file: quality.IS_ADVERT_FILE_SQL,
    quality.validate_jobs: quality.INVALID_JOBS_SQL,
    quality.field_coverage_by_year: quality.FIELD_COVERAGE_BY_YEAR_SQL,
    merging.new_jobs: merging.NEW_JOBS_SQL,
    merging.merge_snapshots: merging.MERGED_JOBS_SQL,
    merging.merge_job_snapshots: merging.MERGED_JOBS_SQL,
    merging.merge_without_duplicates: merging.MERGE_WITHOUT_DUPLICATES_SQL,
    merging.upsert_jobs_table: merging.UPSERT_JOBS_TABLE_SQL,
    merging.key_differences: merging.KEY_DIFFERENCES_SQL,
    merging.diff_counts: merging.DIFF_COUNTS_SQL,
    merging.year_range: merging.YEAR_RANGE_SQL,
    merging.diff_by_year: merging.DIFF_BY_YEAR_SQL,
    merging.merge_field_conflicts: merging.MERGE_FIELD_CONFLICTS_SQL,
    selection.drop_untitled: selection.TITLED_JOBS_SQL,
    selection.drop_incomplete: selection.COMPLETE_JOBS_SQL,
    selection.parse_mixed_date: selection.PARSE_MIXED_DATE_SQL,
    selection.flag_title_terms: selection.FLAG_TITLE_TERMS_SQL,
    selection.flag_any_term: selection.FLAG_ANY_TERM_SQL,
    selection.identify_jobs: selection.IDENTIFY_JOBS_SQL,
    demand.yearly_share: demand.YEARLY_SHARE_SQL,
    demand.analyse_jobs: demand.YEARLY_SHARE_SQL,
    demand.publish_yearly_indicators: demand.PUBLISHED_INDICATORS_SQL,
    demand.fill_year_gaps: demand.GAP_FILLED_YEARLY_COUNTS_SQL,
    demand.jobs_per_year: demand.JOBS_PER_YEAR_SQL,
    demand.analysis_funnel: demand.ANALYSIS_FUNNEL_SQL,
    demand.date_span: demand.DATE_SPAN_SQL,
    demand.date_histogram: demand.DATE_HISTOGRAM_SQL,
    demand.weekly_job_counts: demand.WEEKLY_JOB_COUNTS_SQL,
    demand.role_location_breakdown: demand.ROLE_LOCATION_BREAKDOWN_SQL,
    demand.readvertised_jobs: demand.READVERTISED_JOBS_SQL,
    pay.salaried_jobs_in_years: pay.SALARIED_JOBS_IN_YEARS_SQL,
    pay.salary_stats: pay.SALARY_STATS_SQL,
    pay.salary_quartiles: pay.SALARY_QUARTILES_SQL,
    pay.salary_clipped_mean: pay.SALARY_CLIPPED_MEAN_SQL,
    pay.compare_salaries: pay.COMPARE_SALARIES_SQL,
    pay.salary_quartile_bands: pay.SALARY_QUARTILE_BANDS_SQL,
    pay.salary_extreme_jobs: pay.SALARY_EXTREME_JOBS_SQL,
    pay.salary_premium_within_employer: pay.SALARY_PREMIUM_WITHIN_EMPLOYER_SQL,
    terms.term_trends: terms.TERM_TRENDS_SQL,
    terms.topic_yearly_share: terms.TOPIC_YEARLY_SHARE_SQL,
    terms.topic_overlap: terms.TOPIC_OVERLAP_SQL,
    terms.exclusion_impact: terms.EXCLUSION_IMPACT_SQL,
    terms.candidate_title_phrases: terms.CANDIDATE_TITLE_PHRASES_SQL,
    terms.term_rule_accuracy: terms.TERM_RULE_ACCURACY_SQL,
    employers.organisations_per_year: employers.ORGANISATIONS_PER_YEAR_SQL,
    employers.top_employers_per_year: employers.TOP_EMPLOYERS_PER_YEAR_SQL,
    employers.employer_turnover: employers.EMPLOYER_TURNOVER_SQL,
    streams.stream_yearly_indicators: demand.YEARLY_INDICATORS_SQL,
    streams.stream_merge_first_wins: streams.ARCHIVE_WITH_ARRIVALS_SQL,
    streams.stream_collector_gaps: streams.COLLECTOR_GAPS_SQL,
}

# Queries that salt keys, split groups into slices or check a broadcast size threshold.
SIZE_DEPENDENT_QUERIES = [
    quality.validate_jobs,
    merging.new_jobs,
    merging.upsert_jobs_table,
    merging.merge_field_conflicts,
    demand.readvertised_jobs,
    pay.compare_salaries,
    pay.salary_quartile_bands,
    pay.salary_extreme_jobs,
    pay.salary_premium_within_employer,
    terms.topic_yearly_share,
    terms.exclusion_impact,
    employers.top_employers_per_year,
    streams.stream_merge_first_wins,
]


def assert_matches_sql(spark, folder, query):
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        expected = conn.sql(SQL_BY_QUERY[query])
        actual = query(spark, folder)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, folder, query):
    assert_matches_sql(spark, folder, query)


@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES)
def test_large_table_code_paths_match_reference_sql(
    spark, odd_folder, as_if_large, query
):
    assert_matches_sql(spark, odd_folder, query)
