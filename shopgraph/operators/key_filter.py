"""A size-bounded Bloom filter that lets most rows of a large table bypass a shuffle.

The filter only routes rows. Possible matches still go through an exact join or aggregation, so false positives affect
performance but not correctness.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgraph.operators.frames import quoted
from shopgraph.sources.scratch import MaterializedFrame

# This load gives a false positive rate of about 0.1%. The rate rises once the filter reaches its 16 MB size limit.
KEYS_PER_BLOCK = 32
MAX_BLOCKS = 2**18

# Each key sets one bit in each of its block's eight 64-bit words.
_BIT_OF_WORD = {
    f"_word_{word_index}": f"int(shiftright(_hash, {16 + 6 * word_index}) & 63)"
    for word_index in range(8)
}


def fingerprint(keys: Sequence[str]) -> Column:
    """Return a 40-bit hash of the key columns. Equal keys of the same types, including nulls, hash equally."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 24)


@dataclass(frozen=True)
class BloomFilter:
    """An approximate set of keys that allows false positives. If ``blocks`` is ``None``, it matches every key."""

    blocks: DataFrame | None = None
    block_count: int = 0

    @classmethod
    def of(cls, keys: DataFrame, row_count: int) -> BloomFilter:
        """Build a filter keyed on all columns of ``keys``. ``row_count`` is only used for sizing."""
        return cls.of_fingerprints(
            keys.select(fingerprint(keys.columns).alias("fingerprint")), row_count
        )

    @classmethod
    def of_fingerprints(cls, fingerprints_df: DataFrame, row_count: int) -> BloomFilter:
        """Build a filter from a DataFrame with a precomputed ``fingerprint`` column."""
        block_count = min(row_count // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
        word_aggs = [
            F.expr(f"bit_or(shiftleft(1L, {bit})) AS {word}")
            for word, bit in _BIT_OF_WORD.items()
        ]
        hashes_df = fingerprints_df.select(F.xxhash64("fingerprint").alias("_hash"))
        return cls(
            hashes_df.groupBy(F.expr(f"pmod(_hash, {block_count}) AS _block")).agg(
                *word_aggs
            ),
            block_count,
        )

    def kept_by(
        self, materialize: Callable[[DataFrame], MaterializedFrame]
    ) -> BloomFilter:
        """Return a copy of the filter with its blocks materialized for reuse."""
        return replace(self, blocks=materialize(self.blocks).rows)

    def flagged(self, df: DataFrame, keys: Sequence[str], flag_col: str) -> DataFrame:
        """Add ``flag_col``, true if the filter may contain the row's key. No rows are added, dropped or shuffled."""
        if self.blocks is None:
            return df.withColumn(flag_col, F.lit(True))
        hashed_df = df.withColumn("_hash", F.xxhash64(fingerprint(keys)))
        joined_df = hashed_df.join(
            F.broadcast(self.blocks),
            F.expr(f"pmod(_hash, {self.block_count}) = _block"),
            "left",
        )
        might_contain = " AND ".join(
            f"getbit({word}, {bit}) <=> 1Y" for word, bit in _BIT_OF_WORD.items()
        )
        return joined_df.selectExpr(
            *map(quoted, df.columns), f"{might_contain} AS {flag_col}"
        )

    def matching(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return all rows whose key is in the set, plus any false positives."""
        return (
            df
            if self.blocks is None
            else self.flagged(df, keys, "_is_held").filter("_is_held").drop("_is_held")
        )

    def others(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the complement of ``matching``: rows whose key is definitely not in the set."""
        return (
            self.flagged(df, keys, "_is_held").filter("NOT _is_held").drop("_is_held")
        )


MATCH_ALL_FILTER = BloomFilter()
