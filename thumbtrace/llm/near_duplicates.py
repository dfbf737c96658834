"""Near-duplicate document clustering: similarity sketches, LSH banding, exact verification and connected components.

Documents with identical shingle sets are deduplicated first. LSH buckets that share the same smallest member (the
pivot) form a star; every candidate pair belongs to a star, and each document belongs to only a few. Candidate pairs are
never materialized. Each star is split into blocks of bounded size, and a task compares the full shingle sets in a block
and emits only enough edges to connect similar documents. This clusters a large group of near-duplicates in linear time.
Members still outside their star's largest component are then compared with all its other blocks, so no candidate pair
is missed.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from thumbtrace.llm.arrays import (
    Batches,
    chunk_batches,
    to_list_array,
    rows_of,
    chunked_text_udf,
)
from thumbtrace.llm.frames import Checkpoints, deduplicate_by_id
from thumbtrace.llm.id_filter import exact_anti_join, approx_semi_join
from thumbtrace.llm.similarity_sketch import ShingleSets, band_keys
from thumbtrace.operators.components import connected_components
from thumbtrace.operators.joins import skew_safe_join


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`.
    The number of bands, each of `band_width` bins, is chosen so that a pair exactly at the threshold is missed with
    probability at most `miss_probability`. A block holds about `block_documents` documents, or fewer if they are long.
    """

    shingle_words: int = 5
    percent: int = 80
    band_width: int = 6
    miss_probability: float = 1e-6
    block_documents: int = 512

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - (self.percent / 100) ** self.band_width
        return (
            math.ceil(math.log(self.miss_probability, band_miss_prob))
            if band_miss_prob
            else 1
        )


# When sizing blocks, a document takes one slot per this many shingles, with a minimum of one slot.
_SHINGLES_PER_SLOT = 512


def group_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    `component_id` is the smallest id in the document's connected component, and `kept` flags the document with that id.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle counts as a
    single shingle. A null or blank text has no shingles and matches nothing. Rows with a null `doc_id` are dropped, and
    duplicate ids resolve to the greatest text. Other columns are ignored, and empty input gives an empty result.
    """
    return _cluster_documents(
        deduplicate_by_id(documents.select("doc_id", "text"), "doc_id", "text"), config
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each `group_near_duplicates` cluster, preserving all columns."""
    documents = deduplicate_by_id(documents, "doc_id", "text")
    duplicate_ids = (
        _cluster_documents(documents, config).filter("NOT kept").select("doc_id")
    )
    return exact_anti_join(documents, duplicate_ids, "doc_id")


def _cluster_documents(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = documents.select(col("doc_id").cast("long"), "text")
    with Checkpoints(documents.sparkSession) as checkpoints:
        sketches = checkpoints.keep(_compute_sketches(texts, config))
        distinct_sets = sketches.filter("n_shingles > 0").groupBy(
            "digest", "check", "n_shingles"
        )
        distinct_sets = distinct_sets.agg(
            F.min("doc_id").alias("node"), first("buckets").alias("buckets")
        )
        members, metrics = checkpoints.keep_measured(
            _star_members(distinct_sets, config), blocks=F.max("blocks")
        )
        candidates = checkpoints.keep(
            approx_semi_join(texts.withColumnRenamed("doc_id", "node"), members, "node")
        )

        components = connected_components(
            _verify_candidates(_assign_blocks(members), candidates, config), checkpoints
        )
        if (metrics["blocks"] or 0) > 1:
            components = _merge_across_blocks(
                checkpoints.keep(components), members, candidates, config, checkpoints
            )

        doc_nodes = skew_safe_join(
            sketches, distinct_sets.drop("buckets"), "digest", "check", "n_shingles"
        )
        component = coalesce("component", "node", "doc_id")
        clusters = skew_safe_join(doc_nodes, components, "node").select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            (component == col("doc_id")).alias("kept"),
        )
        return Checkpoints(documents.sparkSession).keep(clusters)


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches):
            shingle_sets = ShingleSets.of(chunk["text"], config.shingle_words)
            sketches = shingle_sets.sketches(config.bands * config.band_width)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": shingle_sets.sizes,
                    "digest": shingle_sets.digests(seed=0),
                    "check": shingle_sets.digests(seed=1),
                    "buckets": rows_of(band_keys(sketches, config.band_width)),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, digest long, check long, buckets array<long>",
    )


def _star_members(distinct_sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return `pivot`, `node` and `n_shingles` for each star member, with the star's block count in `blocks`."""
    entries = distinct_sets.select(
        explode("buckets").alias("bucket"), "node", "n_shingles"
    )
    pivots = (
        entries.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), count("*").alias("size"))
        .filter("size > 1")
    )
    members = (
        skew_safe_join(entries, pivots, "bucket", how="inner")
        .select("pivot", "node", "n_shingles")
        .distinct()
    )
    return skew_safe_join(
        members,
        members.groupBy("pivot").agg(_num_blocks(config).alias("blocks")),
        "pivot",
    )


def _num_blocks(config: SimilarityConfig) -> Column:
    slots = F.sum(greatest("n_shingles", lit(_SHINGLES_PER_SLOT))) / _SHINGLES_PER_SLOT
    return least(ceil(slots / config.block_documents), count("*"))


def _block_id(count_col: str) -> Column:
    return pmod(xxhash64("node"), col(count_col))


def _all_block_ids(count_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(count_col) - 1)


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash each member to one block of its star and replicate the pivot to every block."""
    tile_ids = when(col("node") == col("pivot"), _all_block_ids("blocks")).otherwise(
        array(_block_id("blocks"))
    )
    return members.select("pivot", "node", explode(tile_ids).alias("tile"))


def _merge_across_blocks(
    components: DataFrame,
    members: DataFrame,
    candidates: DataFrame,
    config: SimilarityConfig,
    checkpoints: Checkpoints,
) -> DataFrame:
    """Merge components by comparing members outside a star's largest component (`strays`) with all its blocks."""
    labelled = skew_safe_join(members.filter("blocks > 1"), components, "node")
    labelled = labelled.withColumn("component", coalesce("component", "node"))
    component_stats = labelled.groupBy("pivot", "component").agg(
        count("*").alias("size"), F.min("n_shingles").alias("smallest")
    )
    star_stats = component_stats.groupBy("pivot").agg(
        F.max(struct("size", "component"))["component"].alias("largest"),
        F.min("smallest").alias("smallest"),
        count("*").alias("parts"),
    )
    unmerged, unmerged_count = checkpoints.keep_counted(
        skew_safe_join(labelled, star_stats.filter("parts > 1"), "pivot", how="inner")
    )
    if not unmerged_count:
        return components

    eligible = _prune_candidates(unmerged, candidates, config).withColumn(
        "strays", expr("component != largest")
    )
    eligible, metrics = checkpoints.keep_measured(eligible, strays=count_if("strays"))
    if not metrics["strays"]:
        return components

    outlier_blocks = (
        eligible.filter("strays")
        .groupBy("pivot")
        .agg(_num_blocks(config).alias("stray_blocks"))
    )
    member_tiles = transform(
        _all_block_ids("stray_blocks"),
        lambda row: row * col("blocks") + _block_id("blocks"),
    )
    outlier_tiles = transform(
        _all_block_ids("blocks"),
        lambda block: _block_id("stray_blocks") * col("blocks") + block,
    )
    tile_id = explode(
        when(col("strays"), array_union(member_tiles, outlier_tiles)).otherwise(
            member_tiles
        )
    )
    tiles = skew_safe_join(eligible, outlier_blocks, "pivot", how="inner").select(
        "pivot", "node", tile_id.alias("tile")
    )
    known_edges = components.selectExpr("component AS a", "node AS b")
    return connected_components(
        known_edges.unionByName(_verify_candidates(tiles, candidates, config)),
        checkpoints,
    )


def _prune_candidates(
    members: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop members with too many unique shingles to reach the similarity threshold with any member of their star.

    This filters out any number of documents that share only boilerplate, without pairwise comparison.
    """

    def extract_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = ShingleSets.of(texts, config.shingle_words)
        return to_list_array(shingle_sets.shingles.view(np.int64), shingle_sets.bounds)

    texts = candidates.join(members, "node", "left_semi")
    node_shingles = texts.select(
        "node",
        chunked_text_udf(extract_shingles, "array<long>")("text").alias("shingles"),
    )
    by_shingle = node_shingles.select(
        explode("shingles").alias("shingle"), "node"
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.min("node").alias("node"), count("*").alias("holders")
    ).filter("holders = 1")
    with_counts = skew_safe_join(
        members, unique_shingles.groupBy("node").agg(count("*").alias("unique")), "node"
    ).fillna({"unique": 0})
    max_intersection = col("n_shingles") - col("unique")
    min_union = col("unique") + greatest("smallest", max_intersection)
    return with_counts.filter(100 * max_intersection >= config.percent * min_union)


def _verify_candidates(
    tiles: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Check exact similarity within each tile and return edges (`a`, `b`) that span its connected components."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        adjacency = ShingleSets.of(
            tile["text"].combine_chunks(), config.shingle_words
        ).links(config.percent)
        nodes = tile["node"].to_numpy()
        roots = _component_roots(nodes, adjacency)
        return pa.table({"a": roots, "b": nodes}).filter(roots != nodes)

    return (
        tiles.join(candidates, "node")
        .groupBy("pivot", "tile")
        .applyInArrow(verify_tile, "a long, b long")
    )


def _component_roots(nodes: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    roots = nodes.copy()
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(nodes):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = nodes[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
