"""Deterministic, partitioning-independent train/test bucket of a rating pair.

``randomSplit`` draws per row and its membership changes with partitioning.
Hashing the pair instead gives the same side on every run and cluster, and
puts every repeat of a (customer, movie) pair on the same side.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 12345
BUCKETS = 10000


def pair_hash(customer_id: Column, movie_id: Column, seed: int = DEFAULT_SEED) -> Column:
    """A number below 2^32 from the MD5 of ``'<seed>:<customer>:<movie>'``.

    A null id is written as empty text. The first eight hex digits are read
    as an unsigned 32-bit integer.
    """
    text = F.concat(
        F.lit(f"{seed}:"),
        F.coalesce(customer_id.cast("string"), F.lit("")),
        F.lit(":"),
        F.coalesce(movie_id.cast("string"), F.lit("")),
    )
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def pair_bucket(customer_id: Column, movie_id: Column, seed: int = DEFAULT_SEED) -> Column:
    """Bucket 0..9999 of a pair."""
    return (pair_hash(customer_id, movie_id, seed) % F.lit(BUCKETS)).cast("int")


def side(customer_id: Column, movie_id: Column, train_share: float = 0.8, seed: int = DEFAULT_SEED) -> Column:
    """'train' when the pair's bucket is below ``train_share`` of the buckets, else 'test'."""
    cut = int(round(train_share * BUCKETS))
    return F.when(pair_bucket(customer_id, movie_id, seed) < F.lit(cut), F.lit("train")).otherwise(F.lit("test"))
