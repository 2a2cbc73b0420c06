"""Cluster palettes into families by direct or transitive color overlap.

Two palettes match if the Jaccard similarity of their colors meets a threshold. The algorithm
compares few pairs, but never misses a match that would merge two families:

1. Exact duplicates are collapsed, as are near-duplicates that differ only in colors unique to them.
2. Colors are sorted by ascending frequency. Matching palettes must share one of their first few
   colors, so palettes are compared only within the buckets of those colors (prefix filtering).
3. Each iteration compares a bucket's palettes with a few leaders, then removes the leaders. This
   finishes a small bucket in one iteration and merges many near-duplicates in linear time.
4. A bucket is pruned as soon as no match within it could merge two families.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tilegrid.operators.graphs import connected_components, relabel
from tilegrid.operators.joins import count_rows_per_key, lookup
from tilegrid.operators.ordering import materialize_if_large, with_position
from tilegrid.operators.palettes import COLOR_SET_KEY
from tilegrid.sources.scratch import materialize

# The first iteration samples this many leaders per bucket, or enough for this many comparisons,
# whichever is greater. Both grow by a factor of four per iteration.
FIRST_LEADERS = 4
FIRST_COMPARISONS = 4096

# Comparisons are distributed across tasks in tiles of about this many palettes by this many leaders.
TILE_SIDE = 2_000


def find_palette_families(
    color_sets: DataFrame, members: DataFrame, min_overlap: Fraction
) -> DataFrame:
    """Return ``n_colors``, ``family_id`` and ``family_size`` per ``color_set_id`` in ``color_sets``.

    Args:
        members: ``color_set_id`` and ``color`` pairs. Duplicates are ignored.
        min_overlap: Minimum Jaccard similarity for two palettes to match.
    """
    color_sets = color_sets.select(*COLOR_SET_KEY)
    members = materialize_if_large(
        lookup(members.distinct(), color_sets, COLOR_SET_KEY, "semi")
    )
    color_counts = count_rows_per_key(members, ["color"])
    members = lookup(members, color_counts, ["color"], sizes=color_counts)
    members = materialize(members.withColumnRenamed("n_rows", "n_sets"))
    signatures = materialize(_build_signatures(members, min_overlap))
    buckets = _build_prefix_buckets(
        members, signatures.filter("color_set_id = family"), min_overlap
    )
    for iteration in count():
        buckets = materialize(
            _filter_active_buckets(materialize_if_large(buckets), iteration)
        )
        if buckets.isEmpty():
            break
        matches = _filter_by_overlap(
            _generate_candidate_pairs(buckets), members, min_overlap
        )
        components = materialize(
            connected_components(matches.selectExpr("a.family", "b.family"))
        )
        signatures = relabel(signatures, "family", components)
        buckets = relabel(
            buckets.filter("NOT leads").drop("leads", "tiles"), "family", components
        )

    labeled = lookup(color_sets, signatures, COLOR_SET_KEY).selectExpr(
        "color_set_id",
        "int(coalesce(n_colors, 0)) AS n_colors",
        "coalesce(family, color_set_id) AS family",
    )
    families = labeled.groupBy("family").agg(
        expr("min(color_set_id) AS family_id"), expr("count(*) AS family_size")
    )
    return lookup(labeled, families, ["family"]).drop("family")


def _overlap_condition(n_shared: str, size_sum: str, min_overlap: Fraction) -> str:
    """Build the Jaccard threshold SQL predicate from the intersection size and summed set sizes."""
    numerator, denominator = min_overlap.as_integer_ratio()
    return f"({n_shared}) * {numerator + denominator} >= ({size_sum}) * {numerator}"


def _build_signatures(members: DataFrame, min_overlap: Fraction) -> DataFrame:
    """Compute each set's ``n_colors``, 64-bit color bitmap ``bits`` and initial ``family``.

    The initial family is the lowest id among equivalent sets. Sets are equivalent if they match,
    have the same size and differ only in colors unique to them, so any other set matches all of
    them or none. They are identified by a 128-bit fingerprint of their non-unique colors, which
    avoids collecting a set into a single row.
    """
    hash_sums = [
        f"sum(CAST(xxhash64({seed}, color) AS DECIMAL(28, 0))) FILTER (WHERE n_sets > 1)"
        for seed in (1, 2)
    ]
    can_deduplicate = _overlap_condition(
        "count_if(n_sets > 1)", "2 * count(*)", min_overlap
    )
    discriminator = f"IF({can_deduplicate}, NULL, color_set_id)"
    signatures = members.groupBy(*COLOR_SET_KEY).agg(
        expr("count(*) AS n_colors"),
        expr("bit_or(1L << pmod(hash(color), 64)) AS bits"),
        expr(
            f"struct(count(*), {', '.join(hash_sums)}, {discriminator}) AS fingerprint"
        ),
    )
    canonical_ids = signatures.groupBy("fingerprint").agg(
        expr("min(color_set_id) AS family")
    )
    return lookup(signatures, canonical_ids, ["fingerprint"]).drop("fingerprint")


def _build_prefix_buckets(
    members: DataFrame, signatures: DataFrame, min_overlap: Fraction
) -> DataFrame:
    """Bucket each palette by every color that could be the rarest shared color in a match.

    ``n_left`` counts the palette's colors from that color onward, an upper bound on the
    intersection size. The palette is an ``anchor`` if this bound allows a match with a palette of
    the same size. Every matching pair includes an anchor.
    """
    colors = materialize_if_large(lookup(members, signatures, COLOR_SET_KEY, "inner"))
    return (
        with_position(colors, [-col("n_sets"), "color"], COLOR_SET_KEY, "n_left")
        .filter(
            f"n_sets > 1 AND {_overlap_condition('n_left', 'n_colors + n_left', min_overlap)}"
        )
        .withColumn(
            "anchor", expr(_overlap_condition("n_left", "2 * n_colors", min_overlap))
        )
        .drop("n_sets")
    )


def _filter_active_buckets(buckets: DataFrame, iteration: int) -> DataFrame:
    """Keep buckets that may still yield a new match, and flag this iteration's leaders in ``leads``.

    A new match needs both an anchor and a palette outside the bucket's largest family. Leaders
    are sampled from the smaller of these two groups until it is exhausted.
    """
    target_leaders = (
        f"greatest({FIRST_LEADERS}, {FIRST_COMPARISONS} div n_rows) * {4**iteration}L"
    )
    bucket_stats = (
        buckets.groupBy("color", "family")
        .agg(expr("count(*) AS n"), expr("count_if(anchor) AS n_anchors"))
        .groupBy("color")
        .agg(
            expr("sum(n) AS n_rows"),
            expr("max(struct(n, family)).family AS largest"),
            expr("sum(n_anchors) < sum(n) - max(n) AS few_anchors"),
            expr("least(sum(n_anchors), sum(n) - max(n)) AS n_eligible"),
        )
        .filter("n_eligible > 0")
        .withColumn("n_leaders", expr(f"least(n_eligible, {target_leaders})"))
    )
    is_sampled = (
        f"pmod(xxhash64({iteration}, color, color_set_id), n_eligible) < n_leaders"
    )
    return lookup(buckets, bucket_stats, ["color"], "inner").selectExpr(
        *buckets.columns,
        f"IF(few_anchors, anchor, family <> largest) AND {is_sampled} AS leads",
        f"array(n_rows div {TILE_SIDE} + 1, n_leaders div {TILE_SIDE} + 1) AS tiles",
    )


def _generate_candidate_pairs(buckets: DataFrame) -> DataFrame:
    """Pair each palette ``a`` with every leader ``b`` from a different family in the same bucket."""
    palette_struct = expr("struct(color_set_id AS id, family, n_colors, bits)")
    palettes = buckets.select(
        "color",
        expr("pmod(hash(color_set_id), tiles[0]) AS across"),
        expr("explode(sequence(0, tiles[1] - 1)) AS down"),
        palette_struct.alias("a"),
        expr("n_left AS a_left"),
        "leads",
    )
    leaders = buckets.filter("leads").select(
        "color",
        expr("explode(sequence(0, tiles[0] - 1)) AS across"),
        expr("pmod(hash(color_set_id), tiles[1]) AS down"),
        palette_struct.alias("b"),
        expr("n_left AS b_left"),
    )
    # Force a sort-merge join: a broadcast join would keep all of a bucket's tiles in the task that reads it.
    pairs = palettes.join(leaders.hint("merge"), ["color", "across", "down"])
    return pairs.filter("a.family <> b.family AND (NOT leads OR a.id > b.id)")


def _filter_by_overlap(
    pairs: DataFrame, members: DataFrame, min_overlap: Fraction
) -> DataFrame:
    """Keep the palette pairs ``(a, b)`` whose Jaccard similarity is at least ``min_overlap``."""
    size_sum = "a.n_colors + b.n_colors"
    # Each differing bit implies at least one color in the symmetric difference.
    max_shared = (
        f"least(a_left, b_left, ({size_sum} - bit_count(a.bits ^ b.bits)) div 2)"
    )
    candidates = (
        pairs.filter(_overlap_condition(max_shared, size_sum, min_overlap))
        .select("a", "b")
        .distinct()
    )
    a_colors = candidates.withColumn("color_set_id", col("a.id")).join(
        members, "color_set_id"
    )
    shared_colors = lookup(
        a_colors.withColumn("color_set_id", col("b.id")),
        members,
        ["color_set_id", "color"],
        "semi",
    )
    return count_rows_per_key(shared_colors, ["a", "b"]).filter(
        _overlap_condition("n_rows", size_sum, min_overlap)
    )
