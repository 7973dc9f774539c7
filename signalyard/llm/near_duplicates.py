"""Group near duplicates using circulant MinHash LSH candidates and exact Jaccard verification.

The result is the same as comparing every pair in every bucket, but pairs are never materialized.
Documents are compared in tiles of bounded size, and each tile emits at most one edge per document.

1. Deduplicate documents with identical shingle sets.
2. Pick an anchor for each bucket: the member with the most bucket collisions overall. Compare every
   document with its two closest anchors and with other documents assigned to them. This connects
   a cluster of duplicates in linear work, whether they derive from one text or from one another.
3. A bucket is resolved once its members are in one component. In unresolved buckets, prune members
   with too many exclusive shingles to match anything, such as pages that only share a template.
   Compare each remaining member outside the main component with the rest of its bucket. Buckets
   with few such members go first, because their edges resolve most of the expensive buckets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.graph.components import connected_components
from signalyard.llm.minhash import (
    CirculantMinHash,
    SimilarityConfig,
    cluster_similar_sets,
)
from signalyard.llm.rows import unique_column_name
from signalyard.llm.words import limit_arrow_batch_size, iter_utf8_texts
from signalyard.operators.blocks import as_numpy
from signalyard.operators.joins import (
    lookup_side,
    lookup_side_with_metrics,
    reshuffle_for_skew_join,
)
from signalyard.reporting import report
from signalyard.workspace import pin, materialize_with_metrics, drop_materialized

SLICE_DOCUMENTS = 512

_CLOSEST_ANCHORS = 2
# Documents with more shingles than this count proportionally more toward the slice size.
_SHINGLES_PER_SEAT = 1024
# Each pass over unresolved buckets multiplies the limit on non-main-component slices by this factor.
_OUTSIDER_GROWTH = 8


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, 128-bit shingle set ``fingerprint`` and LSH ``buckets``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = CirculantMinHash(similarity)
        for batch in filter(len, batches):
            rows = [
                (
                    len(shingles),
                    xxhash.xxh3_128_digest(shingles),
                    minhash.buckets(shingles),
                )
                for shingles in map(similarity.shingles, iter_utf8_texts(batch["text"]))
            ]
            column_names = ["doc_id", "n_shingles", "fingerprint", "buckets"]
            yield pa.record_batch(
                [batch["doc_id"], *map(pa.array, zip(*rows))], column_names
            )

    schema = (
        "doc_id bigint, n_shingles bigint, fingerprint binary, buckets array<bigint>"
    )
    return docs.mapInArrow(sketch_batches, schema)


def _with_group_aggregates(rows: DataFrame, key: str, **summary: Column) -> DataFrame:
    """Add per-key aggregates with a join; a window would force all rows of a key into one task."""
    aggregates = rows.groupBy(key).agg(
        *(value.alias(name) for name, value in summary.items())
    )
    return rows.join(reshuffle_for_skew_join(aggregates), key)


def _get_bucket_members(unique_sketches: DataFrame) -> DataFrame:
    """Return the members of each multi-document ``bucket``, with the bucket's ``anchor``."""
    entries = unique_sketches.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    shared_buckets = lookup_side(entries.groupBy("bucket").count().where("count > 1"))
    total_bucket_size = F.sum("count").over(Window.partitionBy("doc_id"))
    scored = pin(
        entries.join(shared_buckets, "bucket").withColumn("mates", total_bucket_size)
    )
    anchored = _with_group_aggregates(
        scored, "bucket", anchor=F.max(F.struct("mates", "doc_id"))["doc_id"]
    )
    members = pin(anchored.select("bucket", "anchor", "doc_id", "n_shingles"))
    drop_materialized(scored)
    return members


def _slice_count(total_weight: Column, slice_documents: int) -> Column:
    return F.ceil(total_weight / slice_documents).cast("int")


def _document_weight() -> Column:
    return F.greatest(F.col("n_shingles") / _SHINGLES_PER_SEAT, F.lit(1.0))


def _slice_index(slice_count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(slice_count_col)).cast("int")


def _build_anchor_tiles(members: DataFrame, slice_documents: int) -> DataFrame:
    """Split the documents closest to each anchor into tiles, adding the anchor to every tile."""
    shared_counts = (
        members.where("doc_id != anchor")
        .groupBy("doc_id", "n_shingles", "anchor")
        .count()
    )
    rank_window = Window.partitionBy("doc_id").orderBy(F.desc("count"), "anchor")
    ranked = shared_counts.withColumn("rank", F.row_number().over(rank_window))
    assignments = pin(ranked.where(F.col("rank") <= _CLOSEST_ANCHORS))
    anchors = assignments.groupBy("anchor").agg(
        _slice_count(F.sum(_document_weight()), slice_documents).alias("slices")
    )
    member_slices = assignments.join(reshuffle_for_skew_join(anchors), "anchor").select(
        "doc_id", "anchor", _slice_index("slices").alias("slice")
    )
    anchor_slices = anchors.selectExpr(
        "anchor AS doc_id", "anchor", "explode(sequence(0, slices - 1))"
    )
    tile = F.xxhash64("anchor", "slice").alias("tile")
    return member_slices.union(anchor_slices).select(
        "doc_id", F.col("doc_id").alias("component"), tile
    )


def _summarize_anchor_groups(assignments: DataFrame, slice_documents: int) -> DataFrame:
    """Return each anchor's ``main`` component and slice counts (``inner`` in it, ``outer`` outside)."""
    component_weights = assignments.groupBy("anchor", "component").agg(
        F.sum(_document_weight()).alias("seats")
    )
    return component_weights.groupBy("anchor").agg(
        F.max(F.struct("seats", "component"))["component"].alias("main"),
        _slice_count(F.max("seats"), slice_documents).alias("inner"),
        _slice_count(F.sum("seats") - F.max("seats"), slice_documents).alias("outer"),
    )


def _build_cross_group_tiles(assignments: DataFrame, anchors: DataFrame) -> DataFrame:
    """Build tiles covering all pairs of an anchor's documents, except within its main component.

    Slices outside the main component are numbered from 0 up, and those inside it from -1 down.
    Each tile pairs two slices, at least one of which is outside the main component.
    """
    in_main = F.col("component") == F.col("main")
    slice_id = F.when(in_main, -1 - _slice_index("inner")).otherwise(
        _slice_index("outer")
    )
    paired_slices = F.sequence(
        F.when(in_main, 0).otherwise(-F.col("inner")), F.col("outer") - 1
    )
    tile = F.xxhash64("anchor", F.least("own", "partner"), F.greatest("own", "partner"))
    return (
        assignments.join(anchors, "anchor")
        .withColumn("own", slice_id)
        .withColumn("partner", F.explode(paired_slices))
        .where("own != partner")
        .select("doc_id", "component", tile.alias("tile"))
    )


def _find_component_edges(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the full shingle sets in each tile and return edges between matching components."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("component", "ascending"), ("doc_id", "ascending")])
        sets = [similarity.shingles(text) for text in iter_utf8_texts(tile["text"])]
        sources = as_numpy(tile["component"])
        targets = sources[cluster_similar_sets(sets, similarity)]
        return pa.table({"src": sources, "dst": targets}).filter(sources != targets)

    tile_texts = texts.join(lookup_side(tiles), "doc_id")
    return tile_texts.groupBy("tile").applyInArrow(
        compare_tile, "src bigint, dst bigint"
    )


def _relabel_components(rows: DataFrame, component_map: DataFrame) -> DataFrame:
    """Relabel ``component`` using ``component_map``, leaving unmapped components unchanged."""
    joined = rows.join(component_map.toDF("component", "merged"), "component", "left")
    return joined.withColumn("component", F.coalesce("merged", "component")).select(
        rows.columns
    )


def _get_unresolved_members(members: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, with each bucket's ``smallest`` shingle count."""
    is_unresolved = F.min("component") != F.max("component")
    flagged = _with_group_aggregates(
        members, "bucket", mixed=is_unresolved, smallest=F.min("n_shingles")
    )
    return flagged.where("mixed").drop("mixed")


def _count_exclusive_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count each document's shingles that occur in no other input text, as ``private``."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sets = [
                similarity.shingles(text).view(np.int64)
                for text in iter_utf8_texts(batch["text"])
            ]
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": sets})

    doc_shingles = texts.mapInArrow(
        extract_shingles, "doc_id bigint, shingles array<bigint>"
    )
    by_shingle = doc_shingles.select(
        "doc_id", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    shingle_counts = by_shingle.agg(
        F.count("*").alias("uses"), F.min("doc_id").alias("doc_id")
    )
    return (
        shingle_counts.where("uses = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("private"))
    )


def _prune_candidates(
    unresolved: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members with too few shared shingles to match, given their bucket's minimum set size."""
    texts = texts.join(lookup_side(unresolved.select("doc_id").distinct()), "doc_id")
    # Shingles cannot be attributed to one text when several share an id, so none are excluded there.
    single_text_ids = (
        texts.groupBy("doc_id").count().where("count = 1").select("doc_id")
    )
    exclusive_counts = lookup_side(
        _count_exclusive_shingles(texts, similarity).join(single_text_ids, "doc_id")
    )
    max_overlap = F.col("n_shingles") - F.nvl("private", F.lit(0))
    min_size_sum = F.col("n_shingles") + F.greatest("smallest", max_overlap)
    candidates = unresolved.join(exclusive_counts, "doc_id", "left")
    return candidates.where(similarity.reached(max_overlap, min_size_sum)).drop(
        "smallest", "private"
    )


def _iter_remaining_merges(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    slice_documents: int,
) -> Iterator[DataFrame]:
    """Yield component mappings that, applied in order, merge all matches within each bucket."""
    unresolved, metrics = materialize_with_metrics(
        _get_unresolved_members(members), waiting=F.count("*")
    )
    if not metrics["waiting"]:
        return
    members = _prune_candidates(unresolved, texts, similarity)
    max_outer = 1
    while metrics["waiting"]:
        assignments = pin(
            _get_unresolved_members(members).drop("bucket", "smallest").distinct()
        )
        within_limit = F.col("outer") <= max_outer
        anchors, metrics = materialize_with_metrics(
            _summarize_anchor_groups(assignments, slice_documents),
            waiting=F.count_if(~within_limit),
        )
        tiles = _build_cross_group_tiles(assignments, anchors.where(within_limit))
        edges, edge_metrics = materialize_with_metrics(
            _find_component_edges(tiles, texts, similarity), links=F.count("*")
        )
        report("unsettled buckets", max_outer=max_outer, **edge_metrics, **metrics)
        members = members.join(anchors.where(~within_limit), "anchor", "left_semi")
        if edge_metrics["links"]:
            component_map = connected_components(edges)
            members = _relabel_components(members, component_map)
            yield component_map
        drop_materialized(assignments, edges)
        max_outer *= _OUTSIDER_GROWTH


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    slice_documents: int = SLICE_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. ``component_id`` is the smallest id
    in the connected component, and that document is the one kept. The similarity threshold is
    inclusive. ``slice_documents`` bounds per-task memory and does not affect the result.

    Null texts and texts without words have no shingles and match nothing. Rows with a null id also
    match nothing and get a null component. Both are kept. Rows that share an id are treated as one
    document with the matches of all its texts. Other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    sketches = pin(_compute_sketches(docs, similarity))
    valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    id_ranges = valid_sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    duplicate_fingerprints = lookup_side(
        id_ranges.where("original != last").drop("last")
    )
    with_originals = valid_sketches.join(duplicate_fingerprints, "fingerprint", "left")
    exact_edges = with_originals.where("doc_id != original").selectExpr(
        "doc_id AS src", "original AS dst"
    )

    members = _get_bucket_members(
        with_originals.where("doc_id = nvl(original, doc_id)")
    )
    candidates, metrics = lookup_side_with_metrics(
        members.select("doc_id").distinct(), compared=F.count("*")
    )
    texts = pin(docs.join(candidates, "doc_id").distinct())
    anchor_edges = _find_component_edges(
        _build_anchor_tiles(members, slice_documents), texts, similarity
    )
    components = pin(connected_components(anchor_edges.union(exact_edges)))

    def assign_components(rows: DataFrame) -> DataFrame:
        return _relabel_components(
            rows.withColumn("component", F.col("doc_id")), components
        )

    result = assign_components(sketches.select("doc_id", "n_shingles"))
    for component_map in _iter_remaining_merges(
        assign_components(members), texts, similarity, slice_documents
    ):
        result = _relabel_components(result, component_map)
    drop_materialized(members, texts)
    report("near duplicates", **metrics)
    return result.selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` keeps, with all their columns.

    Among rows that share an id, only the one whose text sorts last is kept. All rows with a null
    id are kept.
    """
    groups = find_near_duplicate_groups(docs, similarity).where("doc_id IS NOT NULL")
    duplicate_counts = (
        groups.groupBy("doc_id", "kept").count().where("NOT kept OR count > 1")
    )
    duplicate_ids, metrics = lookup_side_with_metrics(
        duplicate_counts, repeated=F.count_if("kept")
    )
    unique_docs = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    if not metrics["repeated"]:
        return unique_docs
    join_condition = (docs["doc_id"] == duplicate_ids["doc_id"]) & duplicate_ids["kept"]
    rank_col = unique_column_name(docs, "_rank")
    rank_window = Window.partitionBy("doc_id").orderBy(
        F.desc("text"), F.to_json(F.struct("*"))
    )
    ranked = docs.join(duplicate_ids, join_condition, "left_semi").withColumn(
        rank_col, F.row_number().over(rank_window)
    )
    return unique_docs.union(ranked.where(F.col(rank_col) == 1).drop(rank_col))
