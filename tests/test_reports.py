import os

import pytest

from cinerank.plans import reports
from tests.conftest import data_root
from tests.helpers import DATASETS, check_against_sql, duck

CASES = [
    (reports.enrich_ratings, reports.ENRICH_RATINGS_SQL),
    (reports.rating_summary, reports.RATING_SUMMARY_SQL),
    (reports.movie_rating_stats, reports.MOVIE_RATING_STATS_SQL),
    (reports.customer_activity_stats, reports.CUSTOMER_ACTIVITY_STATS_SQL),
    (reports.rating_file_profile, reports.RATING_FILE_PROFILE_SQL),
    (reports.weekday_rating_counts, reports.WEEKDAY_RATING_COUNTS_SQL),
    (reports.monthly_rating_counts, reports.MONTHLY_RATING_COUNTS_SQL),
    (reports.ratings_per_year_month, reports.RATINGS_PER_YEAR_MONTH_SQL),
    (reports.ratings_by_release_decade, reports.RATINGS_BY_RELEASE_DECADE_SQL),
    (reports.star_mix_by_weekday, reports.STAR_MIX_BY_WEEKDAY_SQL),
    (reports.most_rated_titles, reports.MOST_RATED_TITLES_SQL),
    (reports.most_rated_movie_ids, reports.MOST_RATED_MOVIE_IDS_SQL),
    (reports.top_titles_per_star, reports.TOP_TITLES_PER_STAR_SQL),
    (reports.top_title_star_breakdown, reports.TOP_TITLE_STAR_BREAKDOWN_SQL),
    (reports.top_titles_per_month, reports.TOP_TITLES_PER_MONTH_SQL),
    (reports.top_titles_by_mean_rating, reports.TOP_TITLES_BY_MEAN_RATING_SQL),
    (reports.star_rating_shares, reports.STAR_RATING_SHARES_SQL),
    (reports.popularity_concentration, reports.POPULARITY_CONCENTRATION_SQL),
    (reports.customer_history_lengths, reports.CUSTOMER_HISTORY_LENGTHS_SQL),
    (reports.cold_start_customers, reports.COLD_START_CUSTOMERS_SQL),
    (reports.distinct_rated_movies, reports.DISTINCT_RATED_MOVIES_SQL),
    (reports.ratings_with_calendar_names, reports.RATINGS_WITH_CALENDAR_NAMES_SQL),
    (reports.title_star_count, reports.TITLE_STAR_COUNT_SQL),
    (reports.shared_title_groups, reports.SHARED_TITLE_GROUPS_SQL),
]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, dataset, job, sql):
    base = os.path.join(data_root(), dataset)
    check_against_sql(job(spark, base), duck(base), sql)
