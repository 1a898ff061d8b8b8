"""Identity resolution: find people recorded under more than one id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    pmod,
    posexplode,
    sequence,
    substring,
    trim,
    when,
    xxhash64,
)

from rosterlake.functions.columns import fold_text
from rosterlake.operators.components import connected_components
from rosterlake.operators.joins import lookup, mark_hot_keys
from rosterlake.runtime import materialize, shuffle_partitions

# Ids with the same name are paired in tiles of this size to spread a large group across tasks.
_IDS_PER_TILE = 256
_SEGMENTS = 4
# Limit the names per task so that it can sort all of their variants in memory.
_NAMES_PER_TASK = 100_000
_BUCKETS_PER_TASK = 64
# Up to this block size, comparing names directly is cheaper than sorting their variants.
_SMALL_BLOCK_NAMES = 32


def cluster_identities(employees: DataFrame) -> DataFrame:
    """Return each id with its `cluster_id` (the cluster's minimum id) and `cluster_size`.

    Ids with the same normalized name and hire time are linked, and clusters are the connected
    components. Linking each id only to its group's minimum id avoids generating all pairs.
    """
    match_keys = ["name", "datetime"]
    records = _with_normalized_names(employees).select("id", *match_keys).dropna()
    edges = lookup(
        records, _duplicate_key_groups(records, match_keys), match_keys, "inner"
    )
    edges = edges.selectExpr("id AS child", "smallest_id AS parent")
    components = connected_components(edges.filter(col("child") > col("parent")))

    members = components.selectExpr("child AS id", "parent AS cluster_id")
    cluster_sizes = members.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    clustered = lookup(members, cluster_sizes, "cluster_id").unionByName(
        cluster_sizes.withColumn("id", col("cluster_id"))
    )
    ids = employees.select("id").dropna().distinct()
    return ids.join(clustered, "id", "left").selectExpr(
        "id",
        "coalesce(cluster_id, id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def find_near_duplicates(employees: DataFrame) -> DataFrame:
    """Return all id pairs with the same hire time and department and names within edit distance 1.

    Cost scales with the number of input rows and matching pairs, rather than quadratically with
    the number of rows that share a hire time.
    """
    block_keys = ["datetime", "department_id"]
    name_keys = [*block_keys, "name"]
    non_null = employees.select("id", *name_keys).dropna()
    candidates = lookup(
        non_null, _duplicate_key_groups(non_null, block_keys), block_keys, "left_semi"
    )
    records = materialize(_with_normalized_names(candidates).distinct())
    name_groups = materialize(
        records.groupBy(*name_keys).agg(ceil(count("*") / _IDS_PER_TILE).alias("tiles"))
    )

    exact_matches = name_groups.select(*name_keys, col("name").alias("other_name"))
    fuzzy_matches = one_edit_pairs(name_groups.select(*name_keys), block_keys)
    name_pairs = exact_matches.unionByName(fuzzy_matches).join(
        name_groups.withColumnRenamed("name", "other_name"), [*block_keys, "other_name"]
    )
    # For identical names, probe only the id's own and later tiles so each pair is generated once.
    own_tile = pmod(xxhash64("id"), "tiles")
    first_tile = when(col("name") == col("other_name"), own_tile).otherwise(0)
    left = lookup(records, name_pairs, name_keys, "inner").select(
        *block_keys,
        "other_name",
        "id",
        (col("name") != col("other_name")).cast("int").alias("distance"),
        posexplode(sequence(first_tile, col("tiles") - 1)).alias("tiles_ahead", "tile"),
    )
    right = lookup(records, name_groups, name_keys, "inner").select(
        *block_keys,
        col("name").alias("other_name"),
        col("id").alias("other_id"),
        own_tile.alias("tile"),
    )
    return (
        left.join(right, [*block_keys, "other_name", "tile"])
        .filter("if(distance + tiles_ahead = 0, id < other_id, id != other_id)")
        .groupBy(
            least("id", "other_id").alias("id_a"),
            greatest("id", "other_id").alias("id_b"),
        )
        .agg(F.min("distance").alias("distance"))
    )


def one_edit_pairs(names: DataFrame, block_keys: Sequence[str] = ()) -> DataFrame:
    """Return each unordered pair of distinct non-empty `name`s in a block at edit distance 1.

    Two such names are equal once the span containing the edit is masked in both. Each name is first
    masked one quarter at a time, and only the few quarters whose mask matches another name's are
    then searched character by character. That final equi-join yields only true matches. Names are
    shuffled as hashes throughout, because a long string has thousands of variants.
    """
    candidates = materialize(_candidate_segments(names, block_keys))
    substitution_masks = _mask_variants(
        candidates.filter("surplus = 0 AND shorter > 1"), width=1
    )
    insertion_masks = _mask_variants(
        candidates.filter("surplus = 0 AND longer > 0"), width=0
    )
    deletion_masks = _mask_variants(candidates.filter("surplus = 1"), width=0)

    def join_on_mask(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right.withColumnRenamed("key", "other_key"), "mask").drop(
            "mask"
        )

    substitutions = join_on_mask(substitution_masks, substitution_masks).filter(
        "key < other_key"
    )
    pairs = substitutions.union(
        join_on_mask(insertion_masks, deletion_masks).distinct()
    )
    keyed_names = names.withColumn("key", xxhash64(*block_keys, "name"))
    return (
        pairs.join(keyed_names, "key")
        .join(
            keyed_names.selectExpr("key AS other_key", "name AS other_name"),
            "other_key",
        )
        .filter(levenshtein("name", "other_name", 1) == 1)
        .select(*block_keys, "name", "other_name")
    )


def one_edit_matches(names: DataFrame, other_names: DataFrame) -> DataFrame:
    """Like `one_edit_pairs`, but match across two sets of distinct names, never within a set.

    Names are shuffled only by their half-masked form, so all names that may differ in that half
    reach the same task. The task then masks quarters and, for large blocks, single characters.
    Halves with a hot mask are split into characters before the shuffle to avoid skew.
    Additional columns from both inputs are preserved.
    """
    left, right = (
        df.select("name", lit(side).alias("side"))
        for side, df in enumerate([names, other_names])
    )
    all_names = left.union(right)
    num_tasks = max(
        shuffle_partitions(all_names.sparkSession), all_names.count() // _NAMES_PER_TASK
    )
    start = col("start")
    end = col("end")
    width = col("width")
    derived_columns = {"block": lit(0), "size": F.length("name") - col("surplus")}

    full_spans = (
        all_names.withColumn("surplus", explode(lit([0, 1])))
        .withColumns(derived_columns)
        .withColumns({"start": lit(0), "end": col("size")})
    )
    (halves,) = mark_hot_keys("mask", _split_segments(full_spans, lit(2)))
    bucket = pmod("mask", lit(num_tasks * _BUCKETS_PER_TASK)).alias("bucket")
    partitioned = (
        _split_segments(halves, when(col("is_hot"), end - start).otherwise(1))
        .select("side", "surplus", "start", "end", "name", bucket)
        .repartition(num_tasks, "bucket")
        .withColumns(derived_columns)
    )

    mask_window = Window.partitionBy("mask", "bucket")
    name_hash = xxhash64("name")
    mask_flags = {
        "is_shared": (F.min("side").over(mask_window) < F.max("side").over(mask_window))
        & (F.min(name_hash).over(mask_window) < F.max(name_hash).over(mask_window))
        & (F.min("surplus").over(mask_window) == 0),
        "is_crowded": F.sum("side").over(mask_window) > _SMALL_BLOCK_NAMES,
    }
    candidates = (
        _split_segments(partitioned, lit(2)).withColumns(mask_flags).filter("is_shared")
    )
    # Encode a substitution as 2, and an insertion as the side (0 or 1) with the shorter name.
    edit_type = when(width == 1, 2).otherwise(F.abs(col("side") - col("surplus")))
    position = col("position")
    is_large_block = col("is_crowded")
    variant_bounds = {
        "start": position,
        "end": when(is_large_block, position + width).otherwise(end),
    }
    # Names sharing a mask differ only in the masked span, so variants need not copy the full name.
    masked_span = substring("name", start + 1, end - start + col("surplus"))
    variants = (
        candidates.withColumn("key", name_hash)
        .withColumn(
            "width", expr("explode(sequence(0, if(is_crowded, 1 - surplus, 0)))")
        )
        .withColumn(
            "position", expr("explode(sequence(start, if(is_crowded, end, start)))")
        )
        .filter(position + width <= end)
        .withColumns(variant_bounds)
        .withColumn("hidden", masked_span)
        .withColumn(
            "mask",
            xxhash64(_masked_name_hash(start, end), when(is_large_block, edit_type)),
        )
    )
    right_variant = expr(
        "if(side = 1, struct(key AS other_key, hidden AS other_hidden), NULL)"
    )
    pairs = (
        variants.withColumn("partners", collect_list(right_variant).over(mask_window))
        .filter("side = 0")
        .select("key", "hidden", inline("partners"))
        .filter(levenshtein("hidden", "other_hidden", 1) == 1)
        .select("key", "other_key")
        .distinct()
    )
    other_names = other_names.withColumn("other_key", name_hash).withColumnRenamed(
        "name", "other_name"
    )
    return (
        pairs.join(names.withColumn("key", name_hash), "key")
        .join(other_names, "other_key")
        .filter(levenshtein("name", "other_name", 1) == 1)
        .drop("key", "other_key")
    )


def _split_segments(segments: DataFrame, max_parts: Column) -> DataFrame:
    """Split each segment into up to `max_parts` parts with their own `start`, `end` and `mask`."""
    bounds = {
        "start": expr("int(start + bigint(end - start) * piece DIV pieces)"),
        "end": expr("int(start + bigint(end - start) * (piece + 1) DIV pieces)"),
    }
    return (
        segments.withColumn(
            "pieces", greatest(least(max_parts, expr("end - start")), lit(1))
        )
        .withColumn("piece", explode(sequence(lit(0), col("pieces") - 1)))
        .withColumns(bounds)
        .withColumn("mask", _masked_name_hash(col("start"), col("end")))
        .drop("piece", "pieces")
    )


def _build_segments(names: DataFrame, block_keys: Sequence[str]) -> DataFrame:
    """Split names into segments (`start` to `end`), each with a `mask` hash of the remaining text.

    `size` is the length of the shorter name in a pair, so each name is emitted twice: as the
    shorter name (`surplus` 0) and as the longer one (`surplus` 1).
    """
    length = F.length("name")
    return (
        names.select(
            "name",
            xxhash64(*block_keys, "name").alias("key"),
            xxhash64(lit(0), *block_keys).alias("block"),
            posexplode(array(length, length - 1)).alias("surplus", "size"),
        )
        .withColumn("segment", explode(lit(list(range(_SEGMENTS)))))
        .withColumn("start", expr(f"int(size * segment / {_SEGMENTS})"))
        .withColumn("end", expr(f"int(size * (segment + 1) / {_SEGMENTS})"))
        .withColumn("mask", _masked_name_hash(col("start"), col("end")))
    )


def _candidate_segments(names: DataFrame, block_keys: Sequence[str]) -> DataFrame:
    """Return segments whose mask multiple names share, with `shorter` and `longer` name counts."""
    segments = _build_segments(names, block_keys)
    shared_masks = (
        segments.groupBy("mask")
        .agg(
            F.sum(1 - col("surplus")).alias("shorter"), F.sum("surplus").alias("longer")
        )
        .filter("shorter > 0 AND shorter + longer > 1")
    )
    return lookup(segments, materialize(shared_masks), "mask", "inner").drop("mask")


def _mask_variants(segments: DataFrame, width: int) -> DataFrame:
    """Generate a `mask` for each `width`-character span of the shorter name within a segment."""
    position, end = col("position"), col("end")
    return (
        segments.withColumn("position", explode(sequence("start", end)))
        .filter(position + width <= end)
        .select("key", _masked_name_hash(position, position + width).alias("mask"))
    )


def _masked_name_hash(start: Column, end: Column) -> Column:
    """Hash a name excluding a span, which is one character wider in the longer name of a pair."""
    unmasked_parts = [F.left("name", start), F.right("name", col("size") - end)]
    return xxhash64("block", "size", start, end, *unmasked_parts)


def _with_normalized_names(employees: DataFrame) -> DataFrame:
    """Drop rows with a null or blank name and normalize the remaining names."""
    return employees.filter(trim("name") != "").withColumn(
        "name", fold_text(col("name"))
    )


def _duplicate_key_groups(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys shared by multiple ids, with the `smallest_id` for each."""
    return (
        df.groupBy(*key)
        .agg(F.min("id").alias("smallest_id"), F.max("id").alias("largest_id"))
        .filter("smallest_id < largest_id")
        .drop("largest_id")
    )
