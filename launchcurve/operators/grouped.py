"""Per-group operations that stay exact and parallel under heavy key skew."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Groups up to this size may be held in one aggregation buffer.
MAX_BUFFERED_VALUES = 50_000
SKETCH_ACCURACY = 2_000
# The Bloom filter used to prefilter joins has at most 2^18 64-bit words, regardless of the number of keys.
_BITMAP_WORD_BITS = 18


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    The optimiser inlines a projected expression into every filter that uses it. It cannot push a
    filter through a generator, so these columns are computed once per row.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
        ),
    )


def can_broadcast(spark: SparkSession, size: int) -> bool:
    """Return whether a measured size in bytes is within the session's broadcast join threshold.

    For aggregates and exploded arrays, Spark's own estimate can be off by orders of magnitude.
    """
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return size <= int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def join_group_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join each row to its group's summary. Without keys, ``summary`` must be a single row.

    Adaptive execution splits a skewed key only if both sides of a join come directly from a shuffle.
    A summary that is still partitioned by its grouping keys does not, so the skewed group would be
    joined in one task. Joining on a struct of the keys forces a separate shuffle of the summary. A left
    join also ensures that Spark never broadcasts ``df``.
    """
    summary_columns = [name for name in summary.columns if name not in keys]
    if not keys:
        scalar_summary = summary.select(F.struct(*summary_columns)).scalar()
        return df.withColumn("_summary", scalar_summary).select(
            *df.columns, "_summary.*"
        )
    join_key = F.struct(*keys).alias("_group")
    return (
        df.select("*", join_key)
        .join(summary.select(join_key, *summary_columns), "_group", how)
        .drop("_group")
    )


def split_by_bloom_filter(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose keys may be in ``other`` and rows whose keys definitely are not.

    The split uses a broadcast bitmap of key hashes, so only possible matches need to be shuffled for an exact join.
    """
    key_hash = F.xxhash64(*[F.col(key).cast(df.schema[key].dataType) for key in keys])
    word_index = f"shiftright(_hash, {64 - _BITMAP_WORD_BITS}) AS _word"
    bit_mask = "shiftleft(1L, int(_hash & 63))"
    key_bits = other.select(key_hash.alias("_hash")).selectExpr(
        word_index, f"{bit_mask} AS _bits"
    )
    bitmap = key_bits.groupBy("_word").agg(F.bit_or("_bits").alias("_bits"))
    probed = (
        df.withColumn("_hash", key_hash)
        .selectExpr("*", word_index)
        .join(F.broadcast(bitmap), "_word", "left")
    )
    might_match = F.expr(f"(coalesce(_bits, 0) & {bit_mask}) != 0")
    return probed.filter(might_match).select(*df.columns), probed.filter(
        ~might_match
    ).select(*df.columns)


def without(df: DataFrame, removed: DataFrame) -> DataFrame:
    """Anti-join ``df`` on all columns of ``removed``. If ``removed`` is small, most rows are not shuffled."""
    possible_matches, unmatched = split_by_bloom_filter(df, removed, removed.columns)
    return unmatched.unionByName(
        possible_matches.join(removed, removed.columns, "left_anti")
    )


def filter_overlapping_range(
    stored: DataFrame,
    first: str,
    last: str,
    batch: DataFrame,
    value_col: str,
    reach: int = 0,
) -> DataFrame:
    """Return stored rows whose [``first``, ``last``] range overlaps the batch's value range, padded by ``reach``.

    Unlike a join with the batch, this filter is pushed down to the scan of the stored rows.
    """
    low, high = batch.agg(F.min(value_col) - reach, F.max(value_col) + reach).first()
    return stored.filter((F.col(last) >= F.lit(low)) & (F.col(first) <= F.lit(high)))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], count: int
) -> DataFrame:
    """Return each group's first ``count`` rows, ranked in ``place``. Each task applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= count)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: dict[str, float],
    aggregates: Sequence[Column] = (),
    max_buffered_values: int = MAX_BUFFERED_VALUES,
    max_group_size: int | None = None,
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles per group, along with any other ``aggregates``.

    The built-in exact percentile keeps a group's distinct values in one buffer, so group sizes are
    checked first, unless the caller passes ``max_group_size``. In larger groups, a sketch brackets each
    quantile, and values outside the brackets are clamped to a bracket's edge. This preserves the values at
    the target ranks and reduces the number of distinct values to roughly the square root of the group size.
    """
    df = df.withColumn("_value", F.col(value_col).cast("double"))
    if max_group_size is None:
        max_group_size = df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    if max_group_size > max_buffered_values:
        df = _clamp_to_quantile_brackets(
            df,
            keys,
            sorted(probabilities.values()),
            accuracy=max(SKETCH_ACCURACY, math.isqrt(max_group_size)),
        )
    return _aggregate_quantiles(
        df,
        keys,
        F.percentile("_value", list(probabilities.values())),
        probabilities,
        aggregates,
    )


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: dict[str, float],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Approximate ``exact_quantiles`` in one pass, with a relative rank error of at most ``1 / SKETCH_ACCURACY``."""
    estimates = F.percentile_approx(
        value_col, list(probabilities.values()), SKETCH_ACCURACY
    )
    return _aggregate_quantiles(df, keys, estimates, probabilities, aggregates)


def _aggregate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Column,
    names: Iterable[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    quantile_columns = {
        name: F.expr(f"_quantiles[{index}]") for index, name in enumerate(names)
    }
    return (
        df.groupBy(*keys)
        .agg(quantiles.alias("_quantiles"), *aggregates)
        .withColumns(quantile_columns)
        .drop("_quantiles")
    )


def _clamp_to_quantile_brackets(
    df: DataFrame, keys: Sequence[str], probabilities: list[float], accuracy: int
) -> DataFrame:
    # Allow for the sketch's error of 1/accuracy and for the next rank, which is within 1/accuracy in groups above that size.
    margin = 4 / accuracy
    edges = [
        min(max(probability + offset, 0.0), 1.0)
        for probability in probabilities
        for offset in (-margin, margin)
    ]
    brackets = (
        df.groupBy(*keys)
        .agg(
            F.count("_value").alias("_size"),
            F.percentile_approx("_value", edges, accuracy).alias("_edges"),
        )
        .filter(F.col("_size") > accuracy)
    )
    when_clauses = " ".join(
        f"WHEN _value <= _edges[{low + 1}] THEN greatest(_value, _edges[{low}])"
        for low in range(0, len(edges), 2)
    )
    clamp_expr = f"CASE WHEN _edges IS NULL OR _value IS NULL THEN _value {when_clauses} ELSE _edges[{len(edges) - 1}] END"
    return join_group_summary(df, brackets, keys).withColumn(
        "_value", F.expr(clamp_expr)
    )
