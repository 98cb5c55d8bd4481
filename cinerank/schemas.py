"""Explicit schemas and domain constants shared by the whole library."""

import datetime as _dt

from pyspark.sql import types as T

# Whole-star rating scale.
STAR_MIN = 1
STAR_MAX = 5
STARS = list(range(STAR_MIN, STAR_MAX + 1))

# Span of the rating history; dates outside it are defects.
HISTORY_FIRST_DAY = _dt.date(1999, 11, 11)
HISTORY_LAST_DAY = _dt.date(2005, 12, 31)

# Span of the quarter delivered as raw block files.
QUARTER_FIRST_DAY = _dt.date(2006, 1, 1)
QUARTER_LAST_DAY = _dt.date(2006, 3, 31)

# Name of the first rating file, used by the single-file reports and models.
FIRST_FILE = "ratings_1.txt"

MOVIE_RATINGS = T.StructType(
    [
        T.StructField("movie_id", T.IntegerType()),
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("rated_on", T.DateType()),
        T.StructField("source_file", T.StringType()),
    ]
)

MOVIE_TITLES = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("release_year", T.IntegerType()),
        T.StructField("title", T.StringType()),
    ]
)

TITLE_LINES = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.BinaryType()),
    ]
)

RATING_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

REC_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("top_n", T.IntegerType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

# Flat four-column rating rows as written to headerless CSV.
FLAT_RATINGS = T.StructType(MOVIE_RATINGS.fields[:4])

TABLE_SCHEMAS = {
    "movie_ratings": MOVIE_RATINGS,
    "movie_titles": MOVIE_TITLES,
    "title_lines": TITLE_LINES,
    "rating_lines": RATING_LINES,
    "rec_requests": REC_REQUESTS,
}
