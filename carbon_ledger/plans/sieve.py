"""A Bloom filter on join keys. It rules out most unmatched rows without shuffling them, using two bytes per key."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr, xxhash64

from carbon_ledger.plans import limits
from carbon_ledger.plans.scratch import materialize

# Each key sets four bits in one 64-bit word. At this many keys per word, the false positive rate is about 1 in 200.
_KEYS_PER_WORD = 4
_KEY_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {6 * bit}) & 63))" for bit in range(4)
)
_BROADCAST_BYTES_PER_WORD = 32


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter over the key columns `on`, stored in `words` as at most `count` 64-bit words."""

    words: DataFrame
    count: int
    on: Sequence[str]

    @classmethod
    def of(cls, keys_df: DataFrame, on: Sequence[str]) -> "Sieve":
        """Build a Bloom filter from `keys_df`, which is read twice.

        The filter size is capped at the broadcast limit, beyond which the false positive rate increases.
        """
        max_words = (
            limits.get_max_broadcast_bytes(keys_df.sparkSession)
            // _BROADCAST_BYTES_PER_WORD
        )
        num_words = max(min(math.ceil(keys_df.count() / _KEYS_PER_WORD), max_words), 1)
        words_df = (
            _with_bloom_bits(keys_df, on, num_words)
            .groupBy("_word")
            .agg(bit_or("_key_bits").alias("_set_bits"))
        )
        return cls(materialize(words_df), num_words, on)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches. Rows with the same key stay together."""
        joined_df = _with_bloom_bits(df, self.on, self.count).join(
            broadcast(self.words), "_word", "left"
        )
        might_match = expr("(coalesce(_set_bits, 0) & _key_bits) = _key_bits")
        temp_cols = ("_word", "_key_bits", "_set_bits")
        return joined_df.filter(might_match).drop(*temp_cols), joined_df.filter(
            ~might_match
        ).drop(*temp_cols)


def _with_bloom_bits(df: DataFrame, on: Sequence[str], num_words: int) -> DataFrame:
    word_index_sql = f"pmod(shiftright(_hash, 24), {num_words}) AS _word"
    return (
        df.withColumn("_hash", xxhash64(*on))
        .selectExpr("*", word_index_sql, f"{_KEY_MASK_SQL} AS _key_bits")
        .drop("_hash")
    )
