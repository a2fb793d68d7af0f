"""Bloom filter joins between a large table and a sparse table that matches few of its rows.

Both sides grow with the corpus, so neither can be broadcast. Instead, a Bloom filter of the sparse side's join keys is
broadcast (at most `FILTER_WORDS` rows of two numbers), and only rows that pass it are shuffled. Above about ten keys
per word the false positive rate becomes high, which hurts performance but not correctness.

The sparse side is scanned twice, so it should be materialized.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermowatch.llm.columns import temp_column_name

FILTER_WORDS = 2**20
FILTER_WORDS_SETTING = "spark.thermowatch.bloomFilterWords"


def prepare_for_skew_join(agg_df: DataFrame, key: str) -> DataFrame:
    """Prepare an aggregate to be joined back to rows with a skewed join key.

    Spark only splits a skewed partition if both sides are shuffled for the join. An aggregate is already partitioned
    by its key and would skip that shuffle. Passing the key through a generator hides the partitioning from the planner.
    """
    return agg_df.withColumn(key, F.explode(F.array(key)))


def _bloom_word_and_mask(key: str, n_words: int) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and the mask of the three bits it sets in that word."""
    key_hash = F.xxhash64(key)
    bit1, bit2, bit3 = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (40, 46, 52)
    )
    return F.pmod(key_hash, F.lit(n_words)), bit1.bitwiseOR(bit2).bitwiseOR(bit3)


def _split_by_bloom_filter(
    df: DataFrame, sparse_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match `sparse_df` and rows that definitely do not."""
    word_index, mask = _bloom_word_and_mask(
        key, int(df.sparkSession.conf.get(FILTER_WORDS_SETTING, str(FILTER_WORDS)))
    )
    index_col = temp_column_name()
    bits_col = temp_column_name()
    bloom_df = sparse_df.groupBy(word_index.alias(index_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    probed_df = df.join(F.broadcast(bloom_df), word_index == F.col(index_col), "left")
    may_match = F.zeroifnull(bits_col).bitwiseAND(mask) == mask
    return probed_df.filter(may_match).drop(index_col, bits_col), probed_df.filter(
        ~may_match
    ).drop(index_col, bits_col)


def sparse_inner_join(df: DataFrame, sparse_df: DataFrame, key: str) -> DataFrame:
    return _split_by_bloom_filter(df, sparse_df, key)[0].join(sparse_df, key)


def sparse_left_join(df: DataFrame, sparse_df: DataFrame, key: str) -> DataFrame:
    """Left join `df` to `sparse_df`, scanning `df` twice to avoid shuffling all of it."""
    candidates_df, unmatched_df = _split_by_bloom_filter(df, sparse_df, key)
    return candidates_df.join(sparse_df, key, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )
