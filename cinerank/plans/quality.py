"""Quality jobs over the rating history and the catalog, and table exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import quality as q
from cinerank.operators.joins import enrich
from cinerank.plans.common import JOINED_SQL
from cinerank.plans.ingest import decoded_title_updates
from cinerank.schemas import FLAT_RATINGS
from cinerank.sources import csv_io, tables
from cinerank.sources import titles as tl
from cinerank.sources.store import TableStore, work_root


def _store(spark, out_root, job):
    return TableStore(spark, out_root or work_root(spark, job))


def validate_rating_history(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Every history row with its first defect (null when valid).

    Writes each row once, either to the clean table or to the quarantine
    (rows with a reason), and returns both.
    """
    store = _store(spark, out_root, "validate_rating_history")
    labelled = q.validate_ratings(tables.movie_ratings(spark, base_dir), tables.movie_titles(spark, base_dir))
    store.write(labelled.where(F.col("reason").isNull()).drop("reason"), "clean_ratings")
    store.write(labelled.where(F.col("reason").isNotNull()), "quarantined_ratings")
    clean = store.read("clean_ratings").withColumn("reason", F.lit(None).cast("string"))
    return clean.unionByName(store.read("quarantined_ratings"))


VALIDATE_RATING_HISTORY_SQL = """
SELECT r.*, CASE
  WHEN r.movie_id IS NULL OR r.customer_id IS NULL OR r.rating IS NULL OR r.rated_on IS NULL THEN 'null_field'
  WHEN r.rating NOT BETWEEN 1 AND 5 THEN 'rating_range'
  WHEN r.rated_on < DATE '1999-11-11' OR r.rated_on > DATE '2005-12-31' THEN 'date_range'
  WHEN r.movie_id NOT IN (SELECT movie_id FROM movie_titles WHERE movie_id IS NOT NULL) THEN 'unknown_movie'
  END AS reason
FROM movie_ratings r"""


def drop_incomplete_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows in which every column is present."""
    return q.drop_incomplete(tables.movie_ratings(spark, base_dir))


DROP_INCOMPLETE_RATINGS_SQL = """
SELECT * FROM movie_ratings WHERE movie_id IS NOT NULL AND customer_id IS NOT NULL AND rating IS NOT NULL
  AND rated_on IS NOT NULL AND source_file IS NOT NULL"""


def exact_duplicate_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows occurring more than once with identical values everywhere."""
    return q.exact_duplicates(tables.movie_ratings(spark, base_dir))


EXACT_DUPLICATE_RATINGS_SQL = """
SELECT movie_id, customer_id, rating, rated_on, source_file, count(*) AS copies
FROM movie_ratings GROUP BY ALL HAVING count(*) >= 2"""


def latest_rating_per_pair(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """One current rating per (movie, customer), written as a de-duplicated table."""
    store = _store(spark, out_root, "latest_rating_per_pair")
    store.write(q.latest_rating_per_pair(tables.movie_ratings(spark, base_dir)), "latest_ratings")
    return store.read("latest_ratings")


LATEST_RATING_PER_PAIR_SQL = """
WITH ok AS (SELECT * FROM movie_ratings WHERE movie_id IS NOT NULL AND customer_id IS NOT NULL
            AND rated_on IS NOT NULL AND rating BETWEEN 1 AND 5)
SELECT movie_id, customer_id, arg_max(rating, (rated_on, rating)) AS rating, max(rated_on) AS rated_on,
       count(*) AS n_rows
FROM ok GROUP BY movie_id, customer_id"""


def rating_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every defect kind counted per source file."""
    return q.rating_quality_report(tables.movie_ratings(spark, base_dir), tables.movie_titles(spark, base_dir))


RATING_QUALITY_REPORT_SQL = """
WITH f AS (SELECT source_file,
    count(*) AS "rows", count_if(movie_id IS NULL) AS null_movie, count_if(customer_id IS NULL) AS null_customer,
    count_if(rating IS NULL) AS null_rating, count_if(rated_on IS NULL) AS null_date,
    count_if(rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5) AS rating_range,
    count_if(rated_on IS NOT NULL AND (rated_on < DATE '1999-11-11' OR rated_on > DATE '2005-12-31')) AS date_range,
    count_if(movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movie_titles WHERE movie_id IS NOT NULL))
      AS unknown_movie
  FROM movie_ratings GROUP BY source_file),
d AS (SELECT source_file, count(*) AS n FROM (SELECT DISTINCT * FROM movie_ratings) GROUP BY source_file),
p AS (SELECT source_file, count(*) AS n_pairs_rows, count(DISTINCT (movie_id, customer_id)) AS n_pairs
      FROM movie_ratings WHERE movie_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY source_file),
w AS (SELECT f.*, f."rows" - d.n AS repeat_rows, coalesce(p.n_pairs_rows - p.n_pairs, 0) AS repeat_pairs
      FROM f JOIN d USING (source_file) LEFT JOIN p USING (source_file))
SELECT source_file, "check", CAST(n AS BIGINT) AS n FROM w
UNPIVOT (n FOR "check" IN ("rows", null_movie, null_customer, null_rating, null_date, rating_range, date_range,
                           unknown_movie, repeat_rows, repeat_pairs))"""


def per_file_join_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, joined rows and dropped rows per source file and for all files."""
    return q.per_file_join_counts(tables.movie_ratings(spark, base_dir), tables.movie_titles(spark, base_dir))


PER_FILE_JOIN_COUNTS_SQL = """
WITH k AS (SELECT r.source_file, r.movie_id IN (SELECT movie_id FROM movie_titles WHERE movie_id IS NOT NULL) AS hit
           FROM movie_ratings r),
f AS (SELECT source_file, count(*) AS n_rows, count_if(coalesce(hit, false)) AS n_joined FROM k GROUP BY source_file),
a AS (SELECT 'all' AS source_file, CAST(sum(n_rows) AS BIGINT) AS n_rows, CAST(sum(n_joined) AS BIGINT) AS n_joined FROM f)
SELECT source_file, n_rows, n_joined, n_rows - n_joined AS n_dropped FROM (SELECT * FROM f UNION ALL SELECT * FROM a)"""


def orphan_movie_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings of movies missing from the catalog, per id, and whether updates supply it."""
    updates = tl.accepted_titles(decoded_title_updates(spark, base_dir))
    return q.orphan_movie_ratings(tables.movie_ratings(spark, base_dir), tables.movie_titles(spark, base_dir), updates)


ORPHAN_MOVIE_RATINGS_SQL = r"""
WITH u AS (SELECT DISTINCT TRY_CAST(regexp_extract(CAST(line AS VARCHAR), '^([0-9]+),[^,]*,', 1) AS BIGINT) AS movie_id
           FROM title_lines WHERE regexp_matches(CAST(line AS VARCHAR), '^[0-9]+,[^,]*,')),
o AS (SELECT movie_id, count(*) AS n, min(rated_on) AS first_on, max(rated_on) AS last_on FROM movie_ratings
      WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movie_titles WHERE movie_id IS NOT NULL)
      GROUP BY movie_id)
SELECT o.*, coalesce(o.movie_id IN (SELECT movie_id FROM u WHERE movie_id IS NOT NULL), false) AS in_updates FROM o"""


def catalog_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row profile of the catalog's defects."""
    return q.catalog_quality_report(tables.movie_titles(spark, base_dir))


CATALOG_QUALITY_REPORT_SQL = r"""
SELECT count(*) AS n_titles, count_if(release_year IS NULL) AS null_year, count_if(title IS NULL) AS null_title,
       count_if(regexp_matches(title, '^\s|\s$')) AS padded_title,
       count_if(regexp_matches(title, '[^\x00-\x7F]')) AS non_ascii_title,
       (SELECT count(*) FROM (SELECT title FROM movie_titles WHERE title IS NOT NULL GROUP BY title
                              HAVING count(*) >= 2)) AS shared_titles,
       (SELECT count(*) FROM (SELECT lower(title) FROM movie_titles WHERE title IS NOT NULL GROUP BY lower(title)
                              HAVING count(DISTINCT title) >= 2)) AS case_variants,
       min(release_year) AS min_year, max(release_year) AS max_year
FROM movie_titles"""


def export_ratings_csv(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the history as headerless four-column CSV and read it back typed.

    Each run writes a new version of the CSV table, so the folder read back
    holds exactly this run's files.
    """
    store = _store(spark, out_root, "export_ratings_csv")
    path = csv_io.write_ratings_csv(store, tables.movie_ratings(spark, base_dir))
    return csv_io.read_ratings_csv(spark, path, FLAT_RATINGS)


EXPORT_RATINGS_CSV_SQL = "SELECT movie_id, customer_id, rating, rated_on FROM movie_ratings"


def export_enriched_partitioned(
    spark: SparkSession, base_dir: str, out_root: str | None = None, rows_per_file: int = 5_000_000
) -> DataFrame:
    """Write the joined rows partitioned by source file and rating year; read them back.

    Rows are range-partitioned on (source_file, rated_year, a random key)
    before the write: each task then holds one or two partition values and
    writes about ``rows_per_file`` rows, and a value holding a large share
    of the rows is split over many tasks instead of one. A filter on
    ``source_file`` or ``rated_year`` over the result prunes partitions at
    the scan.
    """
    store = _store(spark, out_root, "export_enriched_partitioned")
    ratings = tables.movie_ratings(spark, base_dir)
    joined = enrich(ratings, tables.movie_titles(spark, base_dir))
    out = joined.withColumn("rated_year", F.year("rated_on").cast("int"))
    # The row count comes from the Parquet footers, so sizing the write costs no scan.
    tasks = max(spark.sparkContext.defaultParallelism, -(-ratings.count() // rows_per_file))
    spread = out.withColumn("_spread", F.rand(7)).repartitionByRange(tasks, "source_file", "rated_year", "_spread")
    path = store.write(spread.drop("_spread"), "enriched_ratings", partition_by=["source_file", "rated_year"])
    cols = ["movie_id", "customer_id", "rating", "rated_on", "release_year", "title", "source_file", "rated_year"]
    back = spark.read.schema(out.schema).option("basePath", path).parquet(path)
    return back.select(*cols)


EXPORT_ENRICHED_PARTITIONED_SQL = f"""
SELECT *, CAST(year(rated_on) AS INTEGER) AS rated_year FROM ({JOINED_SQL})"""
