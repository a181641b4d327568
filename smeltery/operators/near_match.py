"""Fuzzy name matching within edit distance 1, without pairwise comparisons.

Two different names are one edit apart if and only if deleting a character from one gives the other,
or deleting the character at the same position from both gives the same string. Reference names are
therefore counted per deletion variant, and each query name looks up its own variants. Lookups
return counts rather than names, so common names and large blocks do not cause a join explosion.

A single edit leaves either the first or the last half of a name unchanged. Names are therefore
partitioned by each half, and the deletion variants of the other half are generated and matched
within the partition.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.session import materialize, get_shuffle_partitions

# Halves are hashed into buckets. A bucket is skewed above CROWDED_SHARE of the mean rows per task.
BUCKETS_PER_TASK = 64
CROWDED_SHARE = 0.25
# Building every deletion variant as a string is quadratic in length, so limit it to short halves.
SHORT_HALF = 64

_HALF = ["half_a", "half_b"]
_TEXT = ["text_a", "text_b"]
_NAME = ["name_a", "name_b"]


def match_within_one_edit(query_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Match distinct ``(block, name)`` query rows against ``(block, name, id)`` reference rows.

    Returns each query row with ``candidates``, the number of reference rows in its block within one
    edit, and the ``id`` and ``distance`` of the best match. Exact matches take precedence, then the
    smallest id. The distinct names are eagerly materialized to scratch space.
    """
    names_df = materialize(_distinct_names(query_df, reference_df), "names")
    query_names_df = names_df.where("is_sought").withColumns(
        _digest(_NAME, "block", "name")
    )
    exact_count = F.greatest("rows", "equal_rows")
    near_count = F.zeroifnull("near_rows")
    # Force a sort-merge join: the matches grow with the input, so they must not be broadcast.
    return query_names_df.join(
        _find_neighbours(names_df).hint("merge"), _NAME, "left"
    ).select(
        "block",
        "name",
        F.when(F.isnotnull("name"), exact_count + near_count).alias("candidates"),
        F.coalesce("equal_id", "id", "near_id").alias("id"),
        F.when(exact_count > 0, 0).when(near_count > 0, 1).alias("distance"),
    )


def _distinct_names(query_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return each block and name with ``is_sought``, reference count ``rows`` and minimum ``id``."""
    query_df = query_df.select("block", "name", F.lit(True).alias("is_sought"))
    reference_df = reference_df.select(
        "block", "name", F.lit(False).alias("is_sought"), "id"
    )
    return (
        reference_df.unionByName(query_df, allowMissingColumns=True)
        .groupBy("block", "name")
        .agg(
            F.bool_or("is_sought").alias("is_sought"),
            F.count_if(~F.col("is_sought")).alias("rows"),
            F.min("id").alias("id"),
        )
    )


def _find_neighbours(names_df: DataFrame) -> DataFrame:
    """Aggregate each query name's matches with other reference names, keyed by its digest."""
    halves_df = _split_into_halves(names_df)
    num_partitions = get_shuffle_partitions(names_df.sparkSession)
    is_heavy = F.col("bucket").isin(_find_skewed_buckets(halves_df)) | (
        F.col("size") > SHORT_HALF
    )
    light_df = _filter_shared_halves(
        _prepare_deletion_inputs(
            halves_df.where(~is_heavy).repartition(num_partitions, "bucket")
        )
    )
    # Many names can share a half, e.g. "guest number 123". To avoid skew, repartition these and
    # long names by name digest, and let Spark shuffle their deletion variants afterwards.
    heavy_df = _prepare_deletion_inputs(halves_df.where(is_heavy)).repartition(
        num_partitions, *_NAME
    )
    return (
        _match_deletion_variants(_short_deletion_variants(light_df))
        .unionByName(_match_deletion_variants(_deletion_variants(heavy_df)))
        .groupBy(*_NAME)
        .agg(
            F.sum("near_rows").alias("near_rows"),
            F.min("near_id").alias("near_id"),
            F.max("equal_rows").alias("equal_rows"),
            F.min("equal_id").alias("equal_id"),
        )
    )


def _split_into_halves(names_df: DataFrame) -> DataFrame:
    """Emit a row with a hash ``bucket`` for each name's prefix and suffix of ``size`` characters.

    The longer name in a pair determines the size, so odd-length names are emitted with two sizes.
    """
    length = F.length(_name_or_empty())
    sizes = F.sequence(F.floor(length / 2), F.ceil(length / 2))
    sides = F.array(F.lit(True), F.lit(False))
    halves_df = names_df.withColumn("size", F.explode(sizes)).withColumn(
        "is_first", F.explode(sides)
    )
    num_buckets = BUCKETS_PER_TASK * get_shuffle_partitions(names_df.sparkSession)
    return halves_df.withColumn(
        "bucket", F.pmod(F.xxhash64(*_blocking_keys()), F.lit(num_buckets))
    )


def _find_skewed_buckets(halves_df: DataFrame) -> list[int]:
    """Return the buckets that would overload a task; at most a few per shuffle partition."""
    counts = halves_df.groupBy("bucket").count().collect()
    rows_per_task = sum(count for _, count in counts) / get_shuffle_partitions(
        halves_df.sparkSession
    )
    return [bucket for bucket, count in counts if count > CROWDED_SHARE * rows_per_task]


def _prepare_deletion_inputs(halves_df: DataFrame) -> DataFrame:
    """Add the name and half digests, the remainder (``rest``), and its deletion position range."""
    name = _name_or_empty()
    size = F.col("size")
    is_first = F.col("is_first")
    length = F.length(name)
    # The remainder overlaps a suffix half by one character, so that each deleted character can be
    # compared with the next one.
    remainder = F.when(is_first, F.substr(name, size + 1)).otherwise(
        F.left(name, length - size + 1)
    )
    num_positions = F.when(is_first, length - size).otherwise(size)
    return halves_df.withColumns(
        {
            **_digest(_NAME, "block", "name"),
            **_digest(_HALF, *_blocking_keys()),
            "rest": remainder,
            # With two sizes, the larger emits the full name and the smaller its deletion variants.
            "first_place": F.when(2 * size >= length, 0).otherwise(1),
            "last_place": F.when(2 * size <= length, num_positions).otherwise(0),
        }
    )


def _filter_shared_halves(halves_df: DataFrame) -> DataFrame:
    """Keep halves shared by multiple names, including a query name and a reference name."""
    half_window = Window.partitionBy(*_HALF, "bucket")
    is_shared = (
        (F.count("*").over(half_window) > 1)
        & F.bool_or("is_sought").over(half_window)
        & (F.max("rows").over(half_window) > 0)
    )
    return halves_df.withColumn("is_shared", is_shared).where("is_shared")


def _short_deletion_variants(halves_df: DataFrame) -> DataFrame:
    """Hash each variant formed by deleting the character at position ``place`` of ``rest``.

    Position 0 is the unmodified name. Deleting either of two identical adjacent characters gives
    the same variant, so ``is_distinct`` flags only one of them.
    """
    remainder = F.col("rest")
    pos = F.col("place")
    one = F.lit(1)
    variant = F.concat(F.left(remainder, pos - 1), F.substr(remainder, pos + 1))
    is_distinct = (pos > 0) & (
        F.substr(remainder, pos, one) != F.substr(remainder, pos + 1, one)
    )
    return (
        halves_df.withColumn("place", F.explode(F.sequence(F.lit(0), "last_place")))
        .where(pos >= F.col("first_place"))
        .withColumns(_digest(_TEXT, *_HALF, variant) | {"is_distinct": is_distinct})
    )


def _deletion_variants(halves_df: DataFrame) -> DataFrame:
    """Hash deletion variants like ``_short_deletion_variants``, but for names of any length.

    A string's hash is the XOR of its (position, character) hashes. A running XOR therefore yields
    all variants in linear time, combining the prefix before each deletion with the suffix shifted
    left by one.
    """
    pos = F.col("place")
    characters = F.when(F.col("rest") != "", F.split("rest", "")).otherwise(F.array())
    # Position 0 is an empty placeholder that represents the unmodified name.
    exploded_chars = F.posexplode(F.concat(F.array(F.lit("")), characters)).alias(
        "place", "character"
    )

    char_window = Window.partitionBy(*_NAME, *_HALF).orderBy("place")
    running_window = char_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = char_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def hash_variant(half_col: str) -> Column:
        char_hash = F.xxhash64(half_col, pos, "character")
        shifted_hash = F.xxhash64(half_col, pos - 1, "character")
        prefix = F.bit_xor(char_hash).over(running_window).bitwiseXOR(char_hash)
        suffix = (
            F.bit_xor(shifted_hash)
            .over(full_window)
            .bitwiseXOR(F.bit_xor(shifted_hash).over(running_window))
        )
        return F.when(pos == 0, F.bit_xor(char_hash).over(full_window)).otherwise(
            prefix.bitwiseXOR(suffix)
        )

    is_distinct = (pos > 0) & ~F.lead("character").over(char_window).eqNullSafe(
        F.col("character")
    )
    variant_cols = dict(zip(_TEXT, map(hash_variant, _HALF))) | {
        "is_distinct": is_distinct
    }
    variants_df = (
        halves_df.select("*", exploded_chars)
        .drop("block", "name", "rest")
        .withColumns(variant_cols)
    )
    return variants_df.where(pos.between(F.col("first_place"), F.col("last_place")))


def _match_deletion_variants(variants_df: DataFrame) -> DataFrame:
    """Return the count and minimum id of the reference rows matching each query name variant.

    Names that share a variant are within one edit of it, so their number is bounded regardless of
    table size.
    """
    variant_window = Window.partitionBy(*_TEXT, "bucket")
    position_window = Window.partitionBy(*_TEXT, "bucket", "place")
    is_unmodified = F.col("place") == 0
    is_distinct = F.col("is_distinct")

    def aggregate_indels(agg_func: Callable[[Column], Column], column: str) -> Column:
        longer = agg_func(F.when(is_distinct, F.col(column))).over(variant_window)
        shorter = agg_func(F.when(is_unmodified, F.col(column))).over(variant_window)
        return F.when(is_unmodified, longer).when(is_distinct, shorter)

    position_count = F.sum("rows").over(position_window)
    position_min_id = F.min("id").over(position_window)
    substitution_count = F.when(is_unmodified, 0).otherwise(
        position_count - F.col("rows")
    )
    shared_df = variants_df.withColumn(
        "is_met", F.count("*").over(variant_window) > 1
    ).where("is_met")
    matches_df = shared_df.select(
        *_NAME,
        "is_sought",
        (substitution_count + F.zeroifnull(aggregate_indels(F.sum, "rows"))).alias(
            "near_rows"
        ),
        F.least(position_min_id, aggregate_indels(F.min, "id")).alias("near_id"),
        # Two unmodified names match if one is null and the other empty; treat these as equal.
        F.when(is_unmodified, position_count).alias("equal_rows"),
        F.when(is_unmodified, position_min_id).alias("equal_id"),
    )
    return matches_df.where(
        F.col("is_sought") & (F.greatest("near_rows", "equal_rows") > 0)
    )


def _name_or_empty() -> Column:
    return F.coalesce("name", F.lit(""))


def _blocking_keys() -> list[Column | str]:
    """Return the keys that two names must share to be match candidates."""
    size = F.col("size")
    half = F.when(F.col("is_first"), F.left(_name_or_empty(), size)).otherwise(
        F.right(_name_or_empty(), size)
    )
    return ["block", "is_first", half]


def _digest(output_cols: list[str], *input_cols: Column | str) -> dict[str, Column]:
    """Hash the inputs into a 128-bit digest so that row size is independent of name length."""
    return {
        name: F.xxhash64(F.lit(seed), *input_cols)
        for seed, name in enumerate(output_cols)
    }
