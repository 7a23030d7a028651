"""Mix sources to target weights with weighted fair queueing, using only built-in DataFrame functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchcurve.llm.frames import (
    document_key,
    with_document_key,
    scratch_tables,
    checkpoint_result,
    with_running_total,
)
from launchcurve.operators.grouped import join_group_summary

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([float(weight) for weight in cycle])[source_index % len(cycle)]
    return docs.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and where each document appears in a mix of ``budget_share`` times the total word count.

    The budget is allocated to sources by ``weights`` (``source``, ``weight``). Each source's target is
    capped at ``max_epochs`` times its size, and any shortfall is redistributed to the others by weight.
    Each source is a queue of documents, shuffled by hash and repeated for each epoch. A document's
    virtual finish time is its queue's cumulative word count, including the document, divided by the
    source's target. Documents are sorted by finish time and selected until the budget is reached, so every
    prefix of the mix matches the target proportions to within one document per source. Documents are never split.

    Returns one row per input row with ``key``, ``doc_id``, ``source``, ``size`` (in words), ``source_size``,
    ``target``, ``taken`` (words selected) and ``positions`` (the word offset of each occurrence in the mix).

    A null source is treated like any other source. Sources without a positive weight have target 0. Null
    and empty texts have size 0 and are never selected. Duplicate rows and rows with a null id each count.
    Very long texts are counted in full and never truncated. Ties in finish time are broken by source.
    Other columns may have any name. Empty input returns no rows. The result is deterministic.
    """
    with scratch_tables(docs.sparkSession, "mixing") as store:
        size = (
            F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
            .cast("long")
            .alias("size")
        )
        doc_sizes = store(
            docs.select(
                document_key(),
                "source",
                size,
                F.monotonically_increasing_id().alias("row"),
            )
        )
        targets = store(
            _compute_source_targets(doc_sizes, weights, budget_share, max_epochs)
        )

        shuffled = doc_sizes.withColumn("draw", F.xxhash64("key", F.lit(seed)))
        queue_order = ["draw", "key", "row"]
        queued = with_running_total(
            shuffled, "queued", F.col("size"), queue_order, store, by=["source"]
        )
        scheduled = (
            join_group_summary(store(queued), targets, ["source"])
            .withColumn("epoch", F.explode(F.lit(list(range(max_epochs)))))
            .withColumn(
                "finish",
                F.try_divide(
                    F.col("epoch") * F.col("source_size") + F.col("queued"), "target"
                ),
            )
        )
        finish_order = [
            F.asc_nulls_last("finish"),
            F.asc_nulls_last("source"),
            "epoch",
            *queue_order,
        ]
        merged = with_running_total(
            scheduled, "spent", F.col("size"), finish_order, store
        )

        is_selected = (
            (F.col("spent") <= F.col("budget"))
            & (F.col("size") > 0)
            & (F.col("target") > 0)
        )
        positions = F.sort_array(
            F.collect_list(F.when(is_selected, F.col("spent") - F.col("size")))
        )
        meta_cols = ["source", "size", "source_size", "target"]
        return checkpoint_result(
            merged.groupBy("row", "key", *meta_cols)
            .agg(positions.alias("positions"))
            .select(
                "key",
                "key.doc_id",
                *meta_cols,
                (F.size("positions") * F.col("size")).alias("taken"),
                "positions",
            )
        )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the documents in planned order, including repeats, with ``mix_position`` added or replaced.

    Texts are shuffled twice: to join with the plan, and to range-partition by position, which needs no sampling.
    """

    def join_key(source_col: str) -> Column:
        return F.to_json(F.struct("key", F.col(source_col).alias("source"))).alias(
            "identity"
        )

    deduped = (
        with_document_key(docs)
        .select(join_key("document.source"), "document")
        .dropDuplicates(["identity"])
    )
    selected = plan.filter(F.col("taken") > 0).select(join_key("source"), "positions")
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words_per_partition = (
        plan.agg(F.sum("taken")).first()[0] or 0
    ) // num_partitions + 1
    return (
        deduped.join(selected.hint("shuffle_hash"), "identity")
        .select("document", F.explode("positions").alias("position"))
        .repartitionById(
            num_partitions, F.expr(f"int(position DIV {words_per_partition})")
        )
        .sortWithinPartitions("position")
        .select(
            F.col("document")
            .withField("mix_position", F.col("position"))
            .alias("document")
        )
        .select("document.*")
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size and target, and the total budget. The global windows see only one row per source."""
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    capacity = F.col("source_size") * max_epochs
    # Water-filling: sources reach capacity in this order. Each row's level is the words per unit of weight
    # left for the remaining sources if all preceding ones are at capacity. The true level is the maximum.
    window = Window.orderBy(F.try_divide(capacity, weight).asc_nulls_last(), "source")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    allocated = F.coalesce(
        F.sum(capacity).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    weight_after = F.sum(weight).over(full_window) - F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    level = F.when(
        weight > 0, (F.col("budget") - allocated) / (weight + weight_after)
    ).otherwise(0.0)
    target = F.least(capacity.cast("double"), weight * F.max("level").over(full_window))
    return (
        join_group_summary(totals, source_weights, ["source"])
        .withColumn(
            "budget", F.sum("source_size").over(full_window) * float(budget_share)
        )
        .withColumn("level", level)
        .select("source", "source_size", "budget", target.alias("target"))
    )
