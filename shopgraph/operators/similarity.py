"""Exact set similarity join using prefix filtering (Xiao et al., WWW 2008)."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.operators.ordered import OrderedGroups
from shopgraph.operators.skew import skew_safe_join, grid_join
from shopgraph.sources.scratch import Scratch

# Sets up to this size use item pairs as signatures. Larger sets would generate too many pairs.
MAX_PAIRED_SIZE = 40


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all pairs of owners whose sets have a Jaccard similarity of at least ``threshold``.

    ``members`` holds distinct ``(owner, item)`` rows. The result has ``owner_a`` < ``owner_b``, ``shared`` and
    ``similarity``. Identical sets are deduplicated before comparison, and no set is ever collected into an array.
    """
    scratch = Scratch(members.sparkSession)
    members = scratch.save(members).rows
    # A set is identified by its size and an order-independent 128-bit hash of its items.
    set_id_sql = "concat_ws(':', count(*), hex(bit_xor(xxhash64(1, item))), hex(bit_xor(xxhash64(2, item))))"
    owners = members.groupBy("owner").agg(
        F.expr(f"{set_id_sql} AS set_id"), F.expr("count(*) AS size")
    )
    owners = owners.filter(F.col("size") >= min_size)
    items = (
        skew_safe_join(members, owners, "owner")
        .select("set_id", "size", "item")
        .distinct()
    )
    frequencies = items.groupBy("item").agg(F.expr("count(*) AS frequency"))
    items = scratch.save(skew_safe_join(items, frequencies, "item"))

    ranked = OrderedGroups(
        items.rows, "set_id", ["frequency", "item"], items.row_count
    ).with_position("position")
    overlaps = _count_shared_items(
        candidate_pairs(scratch.save(ranked).rows, threshold), items.rows
    )
    overlaps = overlaps.filter(
        _min_ratio_sql("shared", threshold, "both_sizes - shared")
    )
    dupes = owners.groupBy("set_id", "size").count().filter("count > 1")
    dupes = dupes.selectExpr(
        "set_id AS set_a", "set_id AS set_b", "2 * size AS both_sizes", "size AS shared"
    )

    matches = skew_safe_join(
        overlaps.unionByName(dupes),
        owners.selectExpr("set_id AS set_a", "owner AS a"),
        "set_a",
    )
    pairs = grid_join(
        scratch.save(matches).rows,
        owners.selectExpr("set_id AS set_b", "owner AS b"),
        ["set_b"],
    )
    return pairs.filter("set_a <> set_b OR a < b").selectExpr(
        "least(a, b) AS owner_a",
        "greatest(a, b) AS owner_b",
        "shared",
        "shared / (both_sizes - shared) AS similarity",
    )


def _min_ratio_sql(amount: str | int, ratio: Fraction, total: str) -> str:
    """Build SQL for ``amount >= ratio * total`` in integer arithmetic, so a pair exactly at the threshold is kept."""
    return f"({amount}) * {ratio.denominator} >= {ratio.numerator} * ({total})"


def candidate_pairs(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs of sets that pass the prefix and positional filters and so could reach ``threshold``.

    Items are ranked rarest first, and the overlap is bounded by the number of items from the first shared one onward.
    A very frequent item ranks last and therefore generates no candidates. Small sets may contain only frequent items,
    so they must share two prefix items (Wang, Li and Feng, SIGMOD 2012), which yields far fewer false positives.
    """
    min_overlap = threshold / (1 + threshold)
    shared_items = ranked.filter("frequency > 1").selectExpr(
        "set_id", "size", "item", "size - position + 1 AS rest"
    )
    item_sigs = shared_items.selectExpr(
        "xxhash64(item) AS signature", "size", "set_id", "rest", "false AS is_pair"
    )
    can_match_small = _min_ratio_sql(MAX_PAIRED_SIZE, threshold, "size")
    prefixes = shared_items.filter(can_match_small).filter(
        _min_ratio_sql("rest + 1", threshold, "size")
    )
    pair_sigs = (
        prefixes.join(
            prefixes.selectExpr("set_id", "item AS earlier", "rest AS earlier_rest"),
            "set_id",
        )
        .filter("earlier_rest > rest")
        .selectExpr("xxhash64(earlier, item)", "size", "set_id", "rest + 1", "true")
    )
    signatures = item_sigs.union(pair_sigs)
    uses_pairs = f"size <= {MAX_PAIRED_SIZE} AND NOT {_min_ratio_sql(1, 2 * min_overlap, 'size')}"
    smaller = signatures.filter(
        f"is_pair = ({uses_pairs}) AND {_min_ratio_sql('rest', 2 * min_overlap, 'size')}"
    )
    larger = signatures.filter(_min_ratio_sql("rest", threshold, "size"))
    set_struct = "struct(size, set_id, rest)"
    sides = smaller.selectExpr("signature", f"{set_struct} AS a"), larger.selectExpr(
        "signature", f"{set_struct} AS b"
    )
    return (
        grid_join(*sides, ["signature"])
        .filter(
            f"a < b AND {_min_ratio_sql('least(a.rest, b.rest)', min_overlap, 'a.size + b.size')}"
        )
        .selectExpr(
            "a.set_id AS set_a", "b.set_id AS set_b", "a.size + b.size AS both_sizes"
        )
        .distinct()
    )


def _count_shared_items(candidates: DataFrame, items: DataFrame) -> DataFrame:
    items_a = skew_safe_join(
        candidates, items.selectExpr("set_id AS set_a", "item"), "set_a"
    )
    shared_items = items_a.join(
        items.selectExpr("set_id AS set_b", "item"), ["set_b", "item"], "left_semi"
    )
    return shared_items.groupBy("set_a", "set_b", "both_sizes").agg(
        F.expr("count(*) AS shared")
    )
