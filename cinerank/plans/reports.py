"""Popularity, calendar, distribution and profile reports over a data set folder.

Each job reads the tables with explicit schemas, joins ratings to the
catalog once (broadcast of the checked-size catalog) and runs one
aggregation. Next to each job is a reference query in SQL that states the
same result over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import approx, rows
from cinerank.operators import popularity as pop
from cinerank.operators import profile as prof
from cinerank.plans.common import JOINED_SQL, first_file_joined, joined_ratings
from cinerank.sources import tables

_J = f"WITH j AS ({JOINED_SQL})"
_J1 = f"WITH j AS (SELECT * FROM ({JOINED_SQL}) WHERE source_file = 'ratings_1.txt')"
_VALID = "rating BETWEEN 1 AND 5"


def enrich_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rating row with its catalog year and title; unknown movies drop."""
    return joined_ratings(spark, base_dir)


ENRICH_RATINGS_SQL = f"{_J} SELECT * FROM j"


def rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of the star over joined rows."""
    return prof.rating_summary(joined_ratings(spark, base_dir))


RATING_SUMMARY_SQL = f"""{_J}
SELECT count(rating) AS n, avg(rating) AS mean, stddev_samp(rating) AS stddev,
       min(rating) AS min, max(rating) AS max FROM j"""


def movie_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-movie volume, in-range mean and spread, raters and active period."""
    return prof.movie_rating_stats(joined_ratings(spark, base_dir))


MOVIE_RATING_STATS_SQL = f"""{_J}
SELECT movie_id, any_value(title) AS title, count(*) AS n_rows,
       count(CASE WHEN {_VALID} THEN rating END) AS n,
       avg(CASE WHEN {_VALID} THEN rating END) AS mean,
       stddev_samp(CASE WHEN {_VALID} THEN rating END) AS stddev,
       count(DISTINCT customer_id) AS n_customers, min(rated_on) AS first_on, max(rated_on) AS last_on
FROM j GROUP BY movie_id"""


def customer_activity_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-customer rows, distinct movies, in-range mean, period and files."""
    return prof.customer_activity_stats(joined_ratings(spark, base_dir))


CUSTOMER_ACTIVITY_STATS_SQL = f"""{_J}
SELECT customer_id, count(*) AS n_rows, count(DISTINCT movie_id) AS n_movies,
       avg(CASE WHEN {_VALID} THEN rating END) AS mean_rating,
       min(rated_on) AS first_on, max(rated_on) AS last_on, count(DISTINCT source_file) AS n_files
FROM j WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def rating_file_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume, customers, movies, mean, spread and dates of each rating file."""
    return prof.rating_file_profile(joined_ratings(spark, base_dir))


RATING_FILE_PROFILE_SQL = f"""{_J}
SELECT source_file, count(*) AS n, count(DISTINCT customer_id) AS n_customers,
       count(DISTINCT movie_id) AS n_movies,
       avg(CASE WHEN {_VALID} THEN rating END) AS mean_rating,
       stddev_samp(CASE WHEN {_VALID} THEN rating END) AS stddev,
       min(rated_on) AS first_on, max(rated_on) AS last_on
FROM j GROUP BY source_file"""


def weekday_rating_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per weekday of the first file, Monday first (null dates in their own row)."""
    return pop.by_weekday(first_file_joined(spark, base_dir))


WEEKDAY_RATING_COUNTS_SQL = f"""{_J1}
SELECT CAST(isodow(rated_on) AS INTEGER) AS day_no, strftime(rated_on, '%a') AS weekday, count(*) AS n
FROM j GROUP BY 1, 2"""


def monthly_rating_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per calendar month of the first file, all years pooled."""
    return pop.by_month(first_file_joined(spark, base_dir))


MONTHLY_RATING_COUNTS_SQL = f"""{_J1}
SELECT CAST(month(rated_on) AS INTEGER) AS month_no, strftime(rated_on, '%B') AS month, count(*) AS n
FROM j GROUP BY 1, 2"""


def ratings_per_year_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly series of rows, in-range rows and mean star over all files."""
    return pop.by_year_month(joined_ratings(spark, base_dir))


RATINGS_PER_YEAR_MONTH_SQL = f"""{_J}
SELECT CAST(year(rated_on) AS INTEGER) AS year, CAST(month(rated_on) AS INTEGER) AS month,
       count(*) AS n, count(CASE WHEN {_VALID} THEN 1 END) AS n_valid,
       avg(CASE WHEN {_VALID} THEN rating END) AS mean_rating
FROM j WHERE rated_on IS NOT NULL GROUP BY 1, 2"""


def ratings_by_release_decade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movies, rows and mean star by release decade of the rated movie."""
    return pop.ratings_by_release_decade(joined_ratings(spark, base_dir))


RATINGS_BY_RELEASE_DECADE_SQL = f"""{_J}
SELECT CAST(floor(release_year / 10) * 10 AS INTEGER) AS decade, count(DISTINCT movie_id) AS n_movies,
       count(*) AS n, avg(CASE WHEN {_VALID} THEN rating END) AS mean_rating
FROM j GROUP BY 1"""


def star_mix_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """All 35 (weekday, star) cells over all files with the weekday share."""
    return pop.star_mix_by_weekday(joined_ratings(spark, base_dir))


STAR_MIX_BY_WEEKDAY_SQL = f"""{_J},
c AS (SELECT CAST(isodow(rated_on) AS INTEGER) AS day_no, rating, count(*) AS n
      FROM j WHERE rated_on IS NOT NULL AND {_VALID} GROUP BY 1, 2),
g AS (SELECT CAST(d AS INTEGER) AS day_no, CAST(r AS INTEGER) AS rating FROM range(1, 8) a(d), range(1, 6) b(r)),
m AS (SELECT g.day_no, g.rating, coalesce(c.n, 0) AS n FROM g LEFT JOIN c USING (day_no, rating))
SELECT day_no, rating, n,
       CASE WHEN sum(n) OVER (PARTITION BY day_no) > 0 THEN n / sum(n) OVER (PARTITION BY day_no) END AS share
FROM m"""


def most_rated_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten titles with the most joined rows over all files."""
    return pop.most_rated_titles(joined_ratings(spark, base_dir))


MOST_RATED_TITLES_SQL = f"""{_J},
c AS (SELECT title, count(*) AS n FROM j GROUP BY title),
r AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, title ASC NULLS FIRST) AS INTEGER) AS rank, title, n FROM c)
SELECT * FROM r WHERE rank <= 10"""


def most_rated_movie_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten movie ids with the most joined rows, ids sharing a title apart."""
    return pop.most_rated_movie_ids(joined_ratings(spark, base_dir))


MOST_RATED_MOVIE_IDS_SQL = f"""{_J},
c AS (SELECT movie_id, any_value(title) AS title, count(*) AS n FROM j GROUP BY movie_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, movie_id) AS INTEGER) AS rank, movie_id, title, n FROM c)
SELECT * FROM r WHERE rank <= 10"""


def top_titles_per_star(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each star 1..5 the fifty titles with the most rows of that star."""
    return pop.top_titles_per_star(joined_ratings(spark, base_dir))


TOP_TITLES_PER_STAR_SQL = f"""{_J},
c AS (SELECT rating, title, count(*) AS n FROM j WHERE {_VALID} GROUP BY rating, title),
r AS (SELECT rating, CAST(row_number() OVER (PARTITION BY rating ORDER BY n DESC, title ASC NULLS FIRST) AS INTEGER) AS rank,
             title, n FROM c)
SELECT * FROM r WHERE rank <= 50"""


def top_title_star_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Star-by-star counts of the ten most-rated titles."""
    return pop.top_title_star_breakdown(joined_ratings(spark, base_dir))


TOP_TITLE_STAR_BREAKDOWN_SQL = f"""{_J},
c AS (SELECT title, count(*) AS total,
             count_if(rating = 1) AS rating_1, count_if(rating = 2) AS rating_2, count_if(rating = 3) AS rating_3,
             count_if(rating = 4) AS rating_4, count_if(rating = 5) AS rating_5
      FROM j GROUP BY title),
r AS (SELECT CAST(row_number() OVER (ORDER BY total DESC, title ASC NULLS FIRST) AS INTEGER) AS rank, * FROM c)
SELECT rank, title, total, rating_1, rating_2, rating_3, rating_4, rating_5 FROM r WHERE rank <= 10"""


def top_titles_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most-rated titles of every calendar month of the history."""
    return pop.top_titles_per_month(joined_ratings(spark, base_dir))


TOP_TITLES_PER_MONTH_SQL = f"""{_J},
c AS (SELECT CAST(year(rated_on) AS INTEGER) AS year, CAST(month(rated_on) AS INTEGER) AS month, title, count(*) AS n
      FROM j WHERE rated_on IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT year, month,
             CAST(row_number() OVER (PARTITION BY year, month ORDER BY n DESC, title ASC NULLS FIRST) AS INTEGER) AS rank,
             title, n FROM c)
SELECT * FROM r WHERE rank <= 10"""


def top_titles_by_mean_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten titles with the highest mean star among those with 100+ in-range rows."""
    return pop.top_titles_by_mean_rating(joined_ratings(spark, base_dir))


TOP_TITLES_BY_MEAN_RATING_SQL = f"""{_J},
c AS (SELECT title, count(*) AS n, avg(rating) AS mean FROM j WHERE {_VALID} AND title IS NOT NULL
      GROUP BY title HAVING count(*) >= 100),
r AS (SELECT CAST(row_number() OVER (ORDER BY mean DESC, n DESC, title) AS INTEGER) AS rank, title, n, mean FROM c)
SELECT * FROM r WHERE rank <= 10"""


def star_rating_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per star value (any value, null included) and its percentage."""
    return pop.star_rating_shares(joined_ratings(spark, base_dir))


STAR_RATING_SHARES_SQL = f"""{_J},
c AS (SELECT rating, count(*) AS n FROM j GROUP BY rating)
SELECT rating, n, 100.0 * n / sum(n) OVER () AS pct FROM c"""


def popularity_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of all joined rows held by the top 1, 10, 100 and 1000 movies."""
    return pop.popularity_concentration(joined_ratings(spark, base_dir))


POPULARITY_CONCENTRATION_SQL = f"""{_J},
c AS (SELECT movie_id, count(*) AS n FROM j GROUP BY movie_id),
r AS (SELECT n, row_number() OVER (ORDER BY n DESC) AS pos FROM c),
k AS (SELECT CAST(k AS INTEGER) AS k FROM (VALUES (1), (10), (100), (1000)) v(k))
SELECT k.k, CAST(coalesce(sum(r.n) FILTER (WHERE r.pos <= k.k), 0) AS BIGINT) AS n_top,
       coalesce(sum(r.n) FILTER (WHERE r.pos <= k.k), 0) / sum(r.n) AS share
FROM k, r GROUP BY k.k"""


def customer_history_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per power-of-two bucket of their joined-row count."""
    return prof.customer_history_lengths(joined_ratings(spark, base_dir))


CUSTOMER_HISTORY_LENGTHS_SQL = f"""{_J},
c AS (SELECT customer_id, count(*) AS c FROM j WHERE customer_id IS NOT NULL GROUP BY customer_id),
b AS (SELECT CAST(1 AS BIGINT) << (length(bin(c)) - 1) AS lo, c FROM c)
SELECT lo, 2 * lo - 1 AS hi, count(*) AS n_customers, CAST(sum(c) AS BIGINT) AS n_rows FROM b GROUP BY lo"""


def cold_start_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with fewer than five joined rows."""
    return prof.cold_start_customers(joined_ratings(spark, base_dir))


COLD_START_CUSTOMERS_SQL = f"""{_J}
SELECT customer_id, count(*) AS n_ratings, min(rated_on) AS first_on, max(rated_on) AS last_on
FROM j WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) < 5"""


def distinct_rated_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movies with at least one joined row and their row counts."""
    return prof.distinct_rated_movies(joined_ratings(spark, base_dir))


DISTINCT_RATED_MOVIES_SQL = f"{_J} SELECT movie_id, count(*) AS n_ratings FROM j GROUP BY movie_id"


def ratings_with_calendar_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-file joined rows with the weekday and month names of their date."""
    cols = ["movie_id", "customer_id", "rating", "rated_on", "release_year", "title", "weekday", "month"]
    return pop.with_calendar_names(first_file_joined(spark, base_dir)).select(*cols)


RATINGS_WITH_CALENDAR_NAMES_SQL = f"""{_J1}
SELECT movie_id, customer_id, rating, rated_on, release_year, title,
       strftime(rated_on, '%a') AS weekday, strftime(rated_on, '%B') AS month FROM j"""


def title_star_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joined rows per (catalog title, star 1..5) question, matched exactly."""
    questions = pop.title_star_questions(tables.movie_titles(spark, base_dir))
    return pop.title_star_count(joined_ratings(spark, base_dir), questions)


TITLE_STAR_COUNT_SQL = f"""{_J},
q AS (SELECT DISTINCT title, CAST(s AS INTEGER) AS star FROM movie_titles, range(1, 6) t(s) WHERE title IS NOT NULL),
c AS (SELECT title, rating AS star, count(*) AS n FROM j GROUP BY 1, 2)
SELECT q.title, q.star, coalesce(c.n, 0) AS n FROM q LEFT JOIN c USING (title, star)"""


def shared_title_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles held by two or more catalog ids, with ids and rating rows."""
    return pop.shared_title_groups(tables.movie_titles(spark, base_dir), tables.movie_ratings(spark, base_dir))


SHARED_TITLE_GROUPS_SQL = """
WITH g AS (SELECT title, list_sort(list(movie_id)) AS movie_ids, CAST(count(*) AS INTEGER) AS n_ids
           FROM movie_titles WHERE title IS NOT NULL GROUP BY title HAVING count(*) >= 2),
m AS (SELECT title, unnest(movie_ids) AS movie_id FROM g),
c AS (SELECT m.title, CAST(count(r.movie_id) AS BIGINT) AS n_ratings
      FROM m LEFT JOIN movie_ratings r ON r.movie_id = m.movie_id GROUP BY m.title)
SELECT g.title, g.movie_ids, g.n_ids, c.n_ratings FROM g JOIN c USING (title)"""


def approx_distinct_raters_per_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per title: exact rows and a HyperLogLog estimate of distinct customers."""
    return approx.approx_distinct_raters_per_title(joined_ratings(spark, base_dir))


def approx_customer_activity_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of ratings per customer."""
    return approx.approx_activity_percentiles(joined_ratings(spark, base_dir))


def approx_most_rated_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate ten most-rated titles from a frequent-items sketch."""
    return approx.approx_most_rated_titles(joined_ratings(spark, base_dir))


def row_numbered_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All history rows numbered 1..N in (movie, customer, date, star, file) order."""
    order = [F.col(c).asc_nulls_first() for c in ["movie_id", "customer_id", "rated_on", "rating", "source_file"]]
    numbered = rows.with_row_index(tables.movie_ratings(spark, base_dir), order)
    return numbered.select("row_no", "movie_id", "customer_id", "rating", "rated_on", "source_file")


ROW_NUMBERED_RATINGS_SQL = """
SELECT row_number() OVER (ORDER BY movie_id NULLS FIRST, customer_id NULLS FIRST, rated_on NULLS FIRST,
                                   rating NULLS FIRST, source_file NULLS FIRST) AS row_no,
       movie_id, customer_id, rating, rated_on, source_file
FROM movie_ratings"""


def top_title_yearly_trend(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Rows and in-range mean star per rating year for each of the ``k`` most-rated titles."""
    joined = joined_ratings(spark, base_dir)
    return pop.yearly_trend(joined, pop.most_rated_titles(joined, k))


TOP_TITLE_YEARLY_TREND_SQL = f"""{_J},
c AS (SELECT title, count(*) AS n FROM j GROUP BY title),
r AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, title ASC NULLS FIRST) AS INTEGER) AS rank, title FROM c),
t AS (SELECT * FROM r WHERE rank <= 10)
SELECT t.rank, t.title, CAST(year(j.rated_on) AS INTEGER) AS year, count(*) AS n,
       avg(CASE WHEN {_VALID} THEN j.rating END) AS mean_rating
FROM j JOIN t ON j.title IS NOT DISTINCT FROM t.title WHERE j.rated_on IS NOT NULL GROUP BY 1, 2, 3"""
