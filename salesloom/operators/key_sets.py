"""Integer key sets stored as bitmaps, with 64 consecutive keys per `BLOCK`, `BITS` row.

Booking numbers are dense, so their bitmap has 1/64 as many rows as the source table.
Sparse keys also work, but their bitmap is no smaller than the key column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, broadcast, expr, pmod, zeroifnull
from pyspark.sql.types import IntegralType

from salesloom.functions.names import quoted
from salesloom.runtime.scratch import materialize

BLOCK, BITS = "_block", "_bits"
KEY_SET_SCHEMA = f"{BLOCK} long, {BITS} long"

# Maximum rows in a `KeyFilter` (32 MB). A prime modulus distributes keys of any stride evenly.
SCREEN_BLOCKS = 2_097_143


def is_integer_key(df: DataFrame, key: str | None) -> bool:
    """Return whether `df` has a column `key` of an integral type, as key sets require."""
    return key in df.columns and isinstance(df.schema[key].dataType, IntegralType)


def _block_and_offset(key: str) -> tuple[str, str]:
    """Return SQL for a key's block index and bit offset. Null keys are treated as 0."""
    key_sql = f"coalesce(bigint({quoted(key)}), 0)"
    return f"shiftright({key_sql}, 6)", f"int({key_sql} & 63)"


def _block_and_bit(key: str) -> tuple[str, str]:
    block, offset = _block_and_offset(key)
    return block, f"shiftleft(1L, {offset})"


def _sum_bit_positions(bits: str) -> str:
    """Return SQL that sums the offsets of the set bits, using one popcount per offset bit."""
    terms = []
    for bit_weight in (1, 2, 4, 8, 16, 32):
        exclude_mask = sum(
            1 << offset for offset in range(64) if not offset & bit_weight
        )
        terms.append(f"{bit_weight} * bit_count({bits} & ~{exclude_mask}L)")
    return f"({' + '.join(terms)})"


def build_key_set(df: DataFrame, key: str) -> DataFrame:
    """Build a bitmap of the distinct keys in `df`."""
    block, bit = _block_and_bit(key)
    return merge_sets(df.selectExpr(f"{block} AS {BLOCK}", f"{bit} AS {BITS}"))


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return a key set containing every duplicate key, possibly with false positives.

    A block's row count shows whether keys occurring twice account for all its duplicates. If two
    rows remain, they share a key, which is recovered from the sum of the bit offsets. If more
    remain, all keys in the block are included.
    """
    (block, bit), (_, offset) = _block_and_bit(key), _block_and_offset(key)
    block_stats = df.groupBy(expr(f"{block} AS {BLOCK}")).agg(
        expr(f"bit_or({bit}) AS seen"),
        expr(f"bit_or({bit}) ^ bit_xor({bit}) AS even"),
        expr(f"count(*) - bit_count(bit_or({bit})) AS n_repeats"),
        expr(f"sum({offset}) AS places"),
    )
    remaining_offset = f"int((places - {_sum_bit_positions('seen')} - {_sum_bit_positions('even')}) DIV 2)"
    duplicate_bits = f"""CASE n_repeats - bit_count(even)
        WHEN 0 THEN even WHEN 2 THEN even | shiftleft(1L, {remaining_offset}) ELSE seen END AS {BITS}"""
    return block_stats.filter("n_repeats > 0").selectExpr(BLOCK, duplicate_bits)


def merge_sets(stacked: DataFrame) -> DataFrame:
    """Merge concatenated key sets into their union, with one row per block."""
    return stacked.groupBy(BLOCK).agg(bit_or(BITS).alias(BITS))


def intersect_key_sets(stacked: DataFrame, other: DataFrame) -> DataFrame:
    """Intersect the key set `other` with the union of the key sets in `stacked`."""
    joined = stacked.join(other.withColumnRenamed(BITS, "_other"), BLOCK)
    return merge_sets(
        joined.selectExpr(BLOCK, f"{BITS} & _other AS {BITS}").filter(f"{BITS} != 0")
    )


def count_distinct_keys(df: DataFrame, key: str) -> int:
    """Return the exact distinct key count, shuffling only the bitmap."""
    return build_key_set(df, key).agg(zeroifnull(F.sum(bit_count(BITS)))).first()[0]


def is_member(key: str) -> Column:
    """Return a join condition that matches rows whose key is in the key set."""
    block, bit = _block_and_bit(key)
    return expr(f"{block} = {BLOCK} AND ({bit} & {BITS}) != 0")


@dataclass(frozen=True)
class KeyFilter:
    """A bounded-size bitmap, always safe to broadcast, for pre-filtering rows before a shuffle.

    Like a Bloom filter, it has no false negatives, but false positives increase with the size of
    the key set. Use it only to select candidates for an exact step, never to replace that step.
    """

    folded: DataFrame

    @classmethod
    def of(cls, key_set: DataFrame) -> KeyFilter:
        return cls(
            materialize(
                merge_sets(key_set.withColumn(BLOCK, pmod(BLOCK, SCREEN_BLOCKS)))
            )
        )

    def caught(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key may be in the set."""
        return self._join(df, key, "left_semi")

    def passed(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows that do not match the filter. Their key is definitely not in the set."""
        return self._join(df, key, "left_anti")

    def _join(self, df: DataFrame, key: str, how: str) -> DataFrame:
        block, bit = _block_and_bit(key)
        condition = expr(
            f"pmod({block}, {SCREEN_BLOCKS}) = {BLOCK} AND ({bit} & {BITS}) != 0"
        )
        return df.join(broadcast(self.folded), condition, how)
