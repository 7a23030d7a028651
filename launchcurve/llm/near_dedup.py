"""Near-duplicate clustering using weighted MinHash over TF-IDF shingles, LSH banding and candidate verification."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchcurve.llm.arrays import flatten_list_array, group_indices, to_list_array
from launchcurve.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    local_connected_components,
)
from launchcurve.llm.frames import (
    Store,
    broadcast_if_small,
    document_key,
    with_document_key,
    scratch_tables,
    checkpoint_result,
)
from launchcurve.llm.shingles import ShingleProfile, map_profiles
from launchcurve.llm.text import sanitized_text
from launchcurve.llm.weighted_minhash import (
    WeightedMinHashSampler,
    band_keys,
    weighted_jaccard,
)
from launchcurve.operators.grouped import join_group_summary

# Candidates are verified in slices of about this many texts or shingles, whichever limit is reached first.
SLICE_TEXTS = 128
SLICE_SHINGLES = 256_000
# Allows for rounding error, since weights are stored in single precision.
_ROUNDING_TOLERANCE = 1e-6

_SKETCH_SCHEMA = "node long, total double, shared double, bands array<long>, features array<long>, weights array<float>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingling and LSH parameters for near-duplicate detection.

    With the default bands, the false negative rate for a pair at the threshold is 0.04%. ``idf_smoothing``
    is the fraction of the corpus size added to every document frequency. Without it, the text shared by a
    large cluster of near duplicates would be down-weighted like boilerplate, and small edits would split it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 20
    band_samples: int = 5
    idf_smoothing: float = 0.1
    seed: int = 0


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``class_id``, ``class_size`` and ``is_kept`` for each input row.

    Texts are lowercased and tokenised into runs of ASCII letters, digits and non-ASCII characters. Two
    texts are linked if their signatures match in a band and the weighted Jaccard similarity of their
    TF-IDF shingles reaches the threshold. A class is a connected component of linked or identical texts.
    Its id is its lowest ``doc_id``, and that document is kept.

    Exact duplicates are merged first and count once in document frequencies. Shingles unique to one
    text only add to its total weight; excluding them from the signature improves recall. Bucket sizes
    are not capped: large buckets are verified in slices.

    Null and empty texts are treated as identical, and a text without words matches only exact duplicates.
    Rows with a null id are clustered too, but kept only if no row in their class has an id, in which case
    ``class_id`` is null. Duplicate rows get the same result; ties between different texts with the same id are
    broken by hash. Very long texts are shingled in full and verified in smaller slices. Other columns may
    have any name. Empty input returns no rows.
    """
    with scratch_tables(docs.sparkSession, "near-dedup") as store:
        digest = F.unhex(F.md5(sanitized_text())).alias("digest")
        doc_digests = store(docs.select(document_key(), digest))
        deduped = docs.select(digest, sanitized_text()).dropDuplicates(["digest"])
        texts = store(
            deduped.withColumns(
                {
                    "node": F.monotonically_increasing_id(),
                    "bytes": F.octet_length("text"),
                }
            )
        )

        sketch_fn = partial(_compute_sketches, similarity=similarity)
        sketches = map_profiles(
            texts,
            similarity.shingle_words,
            similarity.idf_smoothing,
            sketch_fn,
            _SKETCH_SCHEMA,
            store,
        )
        roots = _cluster_candidates(
            store(sketches.withColumn("size", F.size("features"))),
            similarity.threshold,
            store,
        )

        groups = texts.join(roots, "node", "left").select(
            "digest", F.coalesce("root", "node").alias("group")
        )
        members = store(
            join_group_summary(doc_digests, groups, ["digest"]).select("key", "group")
        )
        canonical_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))[
            "key"
        ].alias("first")
        classes = members.groupBy("group").agg(
            canonical_key, F.count("*").alias("class_size")
        )
        is_kept = (F.col("key") == F.col("first")).alias("is_kept")
        return checkpoint_result(
            join_group_summary(members, classes, ["group"]).select(
                "key",
                "key.doc_id",
                F.col("first.doc_id").alias("class_id"),
                "class_size",
                is_kept,
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unmodified row for each class found by ``near_duplicate_classes``."""
    canonical_keys = (
        near_duplicate_classes(docs, similarity).filter("is_kept").select("key")
    )
    return (
        with_document_key(docs)
        .join(canonical_keys.hint("shuffle_hash"), "key", "left_semi")
        .dropDuplicates(["key"])
        .select("document.*")
    )


def drop_duplicates_by_original(
    docs: DataFrame,
    originals: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Drop edited documents whose original, matched by ``doc_id``, is in the same class as an earlier original."""
    duplicates = near_duplicate_classes(originals, similarity).filter(
        F.col("class_id") < F.col("doc_id")
    )
    return docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    ).select(docs["*"])


def _compute_sketches(
    profiles: Iterator[ShingleProfile], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield band keys and features for texts that share enough weight with other texts to reach the threshold."""
    sampler, buffer, buffered_shingles = None, [], 0
    for profile in profiles:
        if (
            profile.counts @ profile.idf
            >= (similarity.threshold - _ROUNDING_TOLERANCE) * profile.total
        ):
            sampler = sampler or WeightedMinHashSampler(
                similarity.bands * similarity.band_samples, similarity.seed
            )
            buffer.append(profile)
            buffered_shingles += profile.counts.sum() + SLICE_TEXTS
            if buffered_shingles > SLICE_SHINGLES:
                yield _sketch_batch(buffer, sampler, similarity.bands)
                buffer, buffered_shingles = [], 0
    if buffer:
        yield _sketch_batch(buffer, sampler, similarity.bands)


def _sketch_batch(
    profiles: list[ShingleProfile], sampler: WeightedMinHashSampler, bands: int
) -> pa.RecordBatch:
    signatures = np.stack(
        [sampler.signature(p.shingles, p.counts * p.idf) for p in profiles]
    )
    shingles, counts, idf = map(
        np.concatenate, zip(*[(p.shingles, p.counts, p.idf) for p in profiles])
    )
    # Encode each occurrence of a shingle as a separate feature, so the minimum of two counts is a set intersection.
    shingle_indices, occurrences = group_indices(counts)
    sizes = np.array([p.counts.sum() for p in profiles])
    return pa.record_batch(
        {
            "node": [p.node for p in profiles],
            "total": [p.total for p in profiles],
            "shared": [p.counts @ p.idf / p.total for p in profiles],
            "bands": to_list_array(
                band_keys(signatures, bands).ravel(), np.full(len(profiles), bands)
            ),
            "features": to_list_array(
                shingles[shingle_indices] + occurrences * ((1 << 48) + 1), sizes
            ),
            "weights": to_list_array(idf[shingle_indices].astype(np.float32), sizes),
        }
    )


def _cluster_candidates(
    sketches: DataFrame, threshold: float, store: Store
) -> DataFrame:
    """Return the connected components of all verified candidate pairs.

    Every candidate pair falls within a neighbourhood. The first pass verifies each slice of a neighbourhood
    together with its leader, which fully resolves small neighbourhoods and links most members of large ones
    to the leader. The second pass compares only the unmatched members with the other slices.
    """
    members = store(_neighbourhoods(sketches))
    slice_counts = members.groupBy("leader").agg(_slices(F.lit(True)).alias("slices"))
    members = store(join_group_summary(members, slice_counts, ["leader"]))
    member_slice = F.array(_slice(F.col("slices")))
    all_slices = F.sequence(F.lit(0), F.col("slices") - 1)
    slice_id = F.explode(
        F.when(F.col("node") == F.col("leader"), all_slices).otherwise(member_slice)
    )
    tiles = members.select(
        "node", "leader", slice_id.alias("row"), F.lit(0).alias("column")
    )
    roots = connected_components(_verify_candidates(tiles, sketches, threshold), store)

    multi_slice = members.filter(F.col("slices") > 1)
    if multi_slice.isEmpty():
        return roots
    return connected_components(
        roots.union(
            _verify_candidates(
                _unmatched_tiles(multi_slice, roots, store), sketches, threshold
            )
        ),
        store,
    )


def _neighbourhoods(sketches: DataFrame) -> DataFrame:
    """Group texts by the ``leader`` of each of their LSH buckets: the text with the highest shared-weight fraction."""
    entries = sketches.select(
        "node", "shared", "size", F.explode("bands").alias("band")
    )
    leaders = (
        entries.groupBy("band")
        .agg(
            F.max(F.struct("shared", "node"))["node"].alias("leader"),
            F.count("*").alias("texts"),
        )
        .filter(F.col("texts") > 1)
    )
    return (
        join_group_summary(entries, leaders, ["band"], "inner")
        .select("leader", "node", "size")
        .distinct()
    )


def _unmatched_tiles(members: DataFrame, roots: DataFrame, store: Store) -> DataFrame:
    """Build tiles (slice pairs) that compare each member outside its leader's component with every other member."""
    leaders = roots.select(F.col("node").alias("leader"), F.col("root").alias("core"))
    with_roots = join_group_summary(
        members.join(roots, "node", "left"), leaders, ["leader"]
    )
    is_unmatched = F.coalesce("root", "node") != F.coalesce("core", "leader")
    members = store(
        with_roots.select("leader", "node", "size", is_unmatched.alias("is_stray"))
    )
    slice_counts = (
        members.groupBy("leader")
        .agg(
            _slices(F.col("is_stray")).alias("strays"),
            _slices(~F.col("is_stray")).alias("cores"),
        )
        .filter(F.col("strays") > 0)
    )
    # Slices of unmatched members are numbered first.
    unmatched_slices = F.col("strays")
    matched_slices = F.col("cores")
    slice_id = F.when(F.col("is_stray"), _slice(unmatched_slices)).otherwise(
        unmatched_slices + _slice(matched_slices)
    )
    paired_ids = F.sequence(
        F.lit(0),
        F.when(F.col("is_stray"), unmatched_slices + matched_slices).otherwise(
            unmatched_slices
        )
        - 1,
    )
    return (
        join_group_summary(members, slice_counts, ["leader"], "inner")
        .select(
            "node",
            "leader",
            slice_id.alias("own"),
            F.explode(paired_ids).alias("other"),
        )
        .select(
            "node",
            "leader",
            F.least("own", "other").alias("row"),
            F.greatest("own", "other").alias("column"),
        )
    )


def _slices(condition: Column) -> Column:
    load = F.when(
        condition, F.greatest(F.col("size") / SLICE_SHINGLES, F.lit(1 / SLICE_TEXTS))
    ).otherwise(0.0)
    return F.ceil(F.sum(load))


def _slice(num_slices: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_slices)


def _verify_candidates(
    tiles: DataFrame, sketches: DataFrame, threshold: float
) -> DataFrame:
    """Return edges that span the verified pairs in each tile. The full pair list never leaves the task."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        (features, sizes), (weights, _) = flatten_list_array(
            tile["features"]
        ), flatten_list_array(tile["weights"])
        is_similar = (
            weighted_jaccard(features, weights, sizes, tile["total"].to_numpy())
            >= threshold - _ROUNDING_TOLERANCE
        )
        left, right = np.nonzero(np.triu(is_similar, 1))
        nodes = tile["node"].to_numpy()
        bands = flatten_list_array(tile["bands"])[0].reshape(len(tile), -1)
        # Keep only pairs that share a band, so the result does not depend on how texts are assigned to tiles.
        is_candidate = (bands[left] == bands[right]).any(axis=1)
        return local_connected_components(
            nodes[left[is_candidate]], nodes[right[is_candidate]]
        )

    tile_sketches = tiles.join(sketches.drop("shared", "size"), "node")
    return tile_sketches.groupBy("leader", "row", "column").applyInArrow(
        verify_tile, EDGE_SCHEMA
    )
