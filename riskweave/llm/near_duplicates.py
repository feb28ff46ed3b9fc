"""Near-duplicate detection: generate MinHash candidates with an LSH forest, then verify them on full shingle sets.

1. Documents with identical shingle sets are deduplicated first, so exact duplicates add no further cost.
2. Candidate edges connect the remaining documents into candidate groups (the ``family`` column). Only texts in a
   candidate group are read again.
3. Each group is verified exactly, in blocks of bounded size. If a group spans several blocks, its most
   representative member, the anchor, is replicated to each. Members connected to the anchor form one component,
   found in linear time.
4. Members not connected to the anchor are compared with their whole group, block by block, unless their unique
   shingles rule out any match. No edge within a group is missed, and the list of pairs is never materialized.
"""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.forest import (
    LSHForest,
    find_candidate_edges,
    compute_minhash_signature,
)
from riskweave.llm.frames import join_null_safe, hint_shuffle_hash, map_bytes
from riskweave.llm.graph import compute_local_components, compute_component_roots
from riskweave.llm.shingles import ShingleSimilarity
from riskweave.operators.skew import skew_aware_join, replicate_rows_with_index
from riskweave.session import get_shuffle_partitions
from riskweave.storage.workspace import StagedData, stage

BLOCK_BYTES = 4 << 20
# Fixed overhead added to each text's size. This bounds the texts per block, and so the size of the pairwise matrix.
TEXT_OVERHEAD_BYTES = 8 << 10

_SIGNATURE_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "labels": pa.list_(pa.int64()),
        "sketch": pa.binary(),
    }
)


def find_near_duplicates(
    docs: DataFrame,
    likeness: ShingleSimilarity = ShingleSimilarity(),
    forest: LSHForest = LSHForest(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    ``component_id`` is the smallest id in a connected component of similar texts, and that document is the one kept.

    A null text or one without words has no shingles and matches nothing. A row with a null id also matches nothing;
    it is kept and has a null component. Duplicate rows get the same result, and different texts that share an id may
    merge their components. Other columns are ignored, and empty input returns an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signatures = stage(_compute_signatures(texts, likeness, forest)).rows
    dedup_aggs = [
        F.min("doc_id").alias("doc_id"),
        F.first("labels").alias("labels"),
        F.first("sketch").alias("sketch"),
    ]
    distinct_sets = stage(
        signatures.dropna(subset="digest")
        .groupBy("digest")
        .agg(*dedup_aggs, F.count("*").alias("copies"))
    )

    members = _get_candidate_group_texts(
        texts,
        stage(find_candidate_edges(distinct_sets, forest, likeness.percent / 100)),
    )
    roots = stage(
        compute_component_roots(_verify_candidate_edges(members, likeness, block_bytes))
    )

    has_duplicates = F.col("root").isNotNull() | (F.col("copies") > 1)
    digest_roots = distinct_sets.rows.join(
        hint_shuffle_hash(roots), "doc_id", "left"
    ).filter(has_duplicates)
    digest_roots = digest_roots.select(
        "digest", F.coalesce("root", "doc_id").alias("root")
    )
    joined = skew_aware_join(
        signatures.select("doc_id", "n_shingles", "digest"),
        digest_roots,
        "digest",
        how="left",
    )
    component_id = F.coalesce("root", "doc_id")
    return joined.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: ShingleSimilarity = ShingleSimilarity(),
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as kept, with all their columns."""
    duplicate_ids = (
        find_near_duplicates(docs, likeness, forest)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    return join_null_safe(
        docs, stage(duplicate_ids), {"doc_id": F.col("doc_id")}, how="left_anti"
    )


def _compute_signatures(
    texts: DataFrame, likeness: ShingleSimilarity, forest: LSHForest
) -> DataFrame:
    """Compute each row's shingle count, MinHash signature and set ``digest`` (null if excluded from matching)."""
    permutations = forest.permutations()

    def compute_signature(text: bytes) -> tuple:
        shingles = likeness.shingles(text)
        if not len(shingles):
            return 0, None, None, None
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            *compute_minhash_signature(shingles, permutations),
        )

    signatures = texts.select(
        "doc_id",
        map_bytes("text", lambda: compute_signature, _SIGNATURE_TYPE).alias("set"),
    ).select("doc_id", "set.*")
    return signatures.withColumn(
        "digest", F.when(F.col("doc_id").isNotNull(), F.col("digest"))
    )


def _get_candidate_group_texts(texts: DataFrame, candidates: StagedData) -> DataFrame:
    """Return ``doc_id``, ``text``, ``weight``, ``family`` and summed LSH ``depth`` for documents with candidates."""
    groups = compute_component_roots(candidates).withColumnRenamed("root", "family")
    depths = candidates.rows.groupBy("doc_id").agg(F.sum("depth").alias("depth"))
    members = texts.join(
        hint_shuffle_hash(replace(candidates, rows=groups.join(depths, "doc_id"))),
        "doc_id",
    )
    members = (
        members.filter(F.col("text").rlike(r"\S"))
        .withColumn("text", F.col("text").cast("binary"))
        .distinct()
    )
    return stage(
        members.withColumn(
            "weight", F.length("text").cast("long") + TEXT_OVERHEAD_BYTES
        )
    ).rows


def _verify_candidate_edges(
    members: DataFrame, likeness: ShingleSimilarity, block_bytes: int
) -> StagedData:
    """Return ``doc_id`` to ``root`` edges that give the same components as comparing all pairs within each group."""
    anchor = F.min_by("doc_id", F.struct(-F.col("depth"), "doc_id")).alias("anchor")
    groups = members.groupBy("family").agg(
        anchor, _num_blocks(F.col("weight"), block_bytes).alias("blocks")
    )
    groups = stage(groups, most=F.max("blocks"))
    is_anchor = F.col("doc_id") == F.col("anchor")
    num_blocks = F.col("blocks")
    block_range = F.when(is_anchor, _block_range(F.lit(0), num_blocks)).otherwise(
        _block_range(_block_id(num_blocks), F.lit(1))
    )
    replicated = _replicate_to_blocks(F.array(block_range), members, groups)
    resolved = _resolve_blocks(
        replicated.withColumn("settles", is_anchor | (num_blocks == 1)), likeness
    )
    edges = stage(resolved, strays=F.count_if("stray"))
    if not edges.measures["strays"]:
        return edges
    unmatched = edges.rows.filter("stray").select("family", "doc_id", "stray")
    extra_edges = _find_edges_for_unmatched(
        _prune_candidates(members, unmatched, likeness), likeness, block_bytes
    )
    return stage(edges.rows.unionByName(extra_edges).select("doc_id", "root"))


def _prune_candidates(
    members: DataFrame, strays: DataFrame, likeness: ShingleSimilarity
) -> DataFrame:
    """Return the members of groups with unmatched documents (flagged ``stray``), dropping those that cannot match.

    A shingle unique to one member counts toward all of that member's unions but none of its intersections. The
    resulting upper bound on Jaccard similarity prunes large groups that share a template and little else.
    """
    unresolved_groups = strays.select("family").distinct()
    candidates = skew_aware_join(
        members, unresolved_groups, "family", row_id=["doc_id"]
    )
    candidates = candidates.withColumn(
        "member", F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    )
    shingle_sets = candidates.select(
        "family", "member", _shingle_set(likeness).alias("set")
    )
    exploded = shingle_sets.select(
        "family",
        "member.*",
        F.size("set").alias("size"),
        F.explode("set").alias("shingle"),
    )
    member_aggs = [F.min(name).alias(name) for name in ("doc_id", "text_hash", "size")]
    unique_shingles = (
        exploded.groupBy("family", "shingle")
        .agg(*member_aggs, F.count("*").alias("holders"))
        .filter("holders = 1")
    )
    unique_counts = unique_shingles.groupBy(
        F.struct("doc_id", "text_hash").alias("member"), "size"
    ).agg(F.count("*").alias("private"))

    candidates = candidates.join(unique_counts, "member", "left").fillna(
        0, ["size", "private"]
    )
    candidates = stage(candidates.join(strays, ["family", "doc_id"], "left")).rows
    min_unique_counts = candidates.groupBy("family").agg(
        F.min("private").alias("least_private")
    )
    max_intersection = F.col("size") - F.col("private")
    min_union = F.col("size") + F.col("least_private")
    return skew_aware_join(
        candidates, min_unique_counts, "family", row_id=["doc_id"]
    ).filter(100 * max_intersection >= likeness.percent * min_union)


def _find_edges_for_unmatched(
    candidates: DataFrame, likeness: ShingleSimilarity, block_bytes: int
) -> DataFrame:
    """Compare every block of a group's unmatched documents with every block of the whole group."""
    block_counts = candidates.groupBy("family").agg(
        _num_blocks(F.col("weight"), block_bytes).alias("blocks"),
        _num_blocks(F.when(F.col("stray"), F.col("weight")), block_bytes).alias(
            "stray_blocks"
        ),
    )
    num_blocks = F.col("blocks")
    num_unmatched_blocks = F.col("stray_blocks")
    member_range = _block_range(
        _block_id(num_blocks), num_unmatched_blocks, step=num_blocks
    )
    unmatched_range = F.when(
        F.col("stray"),
        _block_range(_block_id(num_unmatched_blocks) * num_blocks, num_blocks),
    )
    replicated = _replicate_to_blocks(
        F.array_compact(F.array(member_range, unmatched_range)),
        candidates,
        stage(block_counts.dropna(), most=F.max(num_blocks)),
    )
    return _resolve_blocks(replicated.withColumn("settles", F.lit(True)), likeness)


def _replicate_to_blocks(
    block_ranges: Column, members: DataFrame, groups: StagedData
) -> DataFrame:
    """Join each member to its group's columns and emit one row per ``block`` in the array ``block_ranges``."""
    joined = skew_aware_join(members, groups, "family", row_id=["doc_id"]).select(
        "*", F.inline(block_ranges)
    )
    replicated = replicate_rows_with_index(joined, "copy", groups.measures["most"] or 0)
    return replicated.withColumn(
        "block", F.col("first") + F.col("step") * F.col("copy")
    )


def _resolve_blocks(placed: DataFrame, likeness: ShingleSimilarity) -> DataFrame:
    """Compute connected components per block, flagging as ``stray`` any text not connected to a ``settles`` row."""

    def resolve_block(block: pa.Table) -> pa.Table:
        doc_ids = block["doc_id"].to_numpy()
        left_idx, right_idx = np.nonzero(
            np.triu(likeness.among(block["text"].to_pylist()))
        )
        nodes, roots = compute_local_components(doc_ids[left_idx], doc_ids[right_idx])
        is_unmatched = ~np.isin(
            roots, roots[np.searchsorted(nodes, doc_ids[block["settles"].to_numpy()])]
        )
        group_ids = np.full(len(nodes), block["family"][0].as_py())
        edges = pa.table(
            {"family": group_ids, "doc_id": nodes, "root": roots, "stray": is_unmatched}
        )
        return edges.filter(is_unmatched | (nodes != roots))

    blocks = placed.select("family", "block", "doc_id", "text", "settles")
    repartitioned = blocks.repartition(
        get_shuffle_partitions(placed.sparkSession), "family", "block"
    )
    return repartitioned.groupBy("family", "block").applyInArrow(
        resolve_block, "family long, doc_id long, root long, stray boolean"
    )


def _shingle_set(likeness: ShingleSimilarity) -> Column:
    def compute_shingles(text: bytes) -> np.ndarray:
        return likeness.shingles(text).view(np.int64)

    return map_bytes("text", lambda: compute_shingles, pa.list_(pa.int64()))


def _num_blocks(weight: Column, block_bytes: int) -> Column:
    return F.ceil(F.sum(weight) / block_bytes)


def _block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_blocks)


def _block_range(start: Column, count: Column, step: Column | int = 1) -> Column:
    return F.struct(
        start.alias("first"), count.alias("copy"), F.lit(step).alias("step")
    )
