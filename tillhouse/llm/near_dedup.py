"""Near deduplication using b-bit MinHash.

Texts that share an LSH band are candidates. Bit counts on their packed signatures prune unlikely
matches, and the remaining candidates are verified against their full shingle sets.

Candidate pairs are never materialised as rows. Texts likely to be similar are grouped into blocks
of bounded size. Two blocks that share a bucket form a comparison cell, and each task returns only
the spanning edges of the components it finds. The first pass compares each block with its bucket's
leader block, which connects even a very large group of near duplicates in linear work. To avoid
missing edges, a second pass compares the bucket's remaining blocks with each other, but only where
their texts are not already in the same component.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    shiftleft,
    size,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import (
    ROW_KEY,
    row_address,
    filter_by_row_keys,
    map_texts,
    row_key,
    text_or_empty,
)
from tillhouse.llm.kernels.minhash import (
    EDGES_SCHEMA,
    SKETCHES_SCHEMA,
    SimilarityConfig,
    link_cells,
    sketch,
)
from tillhouse.llm.steps import get_shuffle_partitions, stored
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import temporary_folder

DEFAULT_SIMILARITY = SimilarityConfig()

_SLICE_BYTES = 1 << 19
_BLOCK_BYTES = 1 << 19

# A component of at least this size gets its own blocks, which need not be compared with each other.
_LARGE_COMPONENT = 64


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's smallest id).

    Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than the shingle
    size produces one shingle. A null or blank text has no shingles and matches no other row.

    Duplicate rows share a component, and each gets its own output row. A shared id does not connect
    rows, and null ids sort last. Other columns are ignored, and empty input returns an empty
    result. Texts are processed in full, using memory linear in the longest text.
    """
    return _assign_components(docs, similarity).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, with columns unchanged."""
    return filter_by_row_keys(
        docs, _assign_components(docs, similarity).filter("is_first")
    )


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    if min(similarity) < 1 or similarity.bits > 8 or similarity.min_percent > 100:
        raise ValueError(f"invalid settings: {similarity}")
    sketch_fn = partial(sketch, similarity=similarity)
    sketches = map_texts(
        docs,
        ["doc_id", *row_key()],
        [text_or_empty()],
        sketch_fn,
        SKETCHES_SCHEMA,
        _SLICE_BYTES,
    )
    with temporary_folder(docs.sparkSession) as scratch_dir:
        sketches = stored(sketches.select("*", row_address()), scratch_dir)
        # Collapse rows with identical words into one node so exact duplicates are never compared.
        digest_nodes = (
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("address").alias("node"))
        )
        nodes = sketches.withColumnRenamed("address", "node").join(
            digest_nodes, "node", "left_semi"
        )
        roots = _find_component_roots(
            stored(nodes, scratch_dir), docs, similarity, scratch_dir
        )

        labels = _with_component(digest_nodes, roots).select("digest", "component")
        labelled = skew_join(
            sketches.drop("buckets", "signature"), labels, ["digest"], "left"
        )
        labelled = labelled.withColumn("component", coalesce("component", "address"))
        labelled = stored(labelled, scratch_dir)
        first_row = F.min(struct(isnull("doc_id"), "doc_id", "row_check", "address"))
        representatives = labelled.groupBy("component").agg(first_row.alias("first"))
        return stored(
            skew_join(labelled, representatives, ["component"], "inner").select(
                "doc_id",
                "n_shingles",
                col("first.doc_id").alias("component_id"),
                (col("first.address") == col("address")).alias("is_first"),
                *ROW_KEY,
            )
        )


def _find_component_roots(
    nodes: DataFrame, docs: DataFrame, similarity: SimilarityConfig, scratch_dir: str
) -> DataFrame:
    """Return the component `root` of each `node` that is connected to a smaller node id."""
    members = stored(_find_shared_buckets(nodes), scratch_dir)
    candidates = stored(_get_candidate_nodes(nodes, members, docs), scratch_dir)

    block_members = stored(_assign_blocks(members, candidates), scratch_dir)
    leader_blocks = block_members.groupBy("bucket").agg(F.min("block").alias("other"))
    block_members = stored(
        skew_join(block_members, leader_blocks, ["bucket"], "inner"), scratch_dir
    )
    singletons = candidates.withColumn("component", col("node"))
    edges = stored(
        _find_similarity_edges(block_members, block_members, singletons, similarity),
        scratch_dir,
    )
    roots = connected_components(edges, "node", "root")

    unresolved = stored(
        _find_unresolved_members(_with_component(block_members, roots)), scratch_dir
    )
    if unresolved.isEmpty():
        return roots
    candidates = _with_component(candidates, roots)
    block_members = stored(
        _assign_blocks(unresolved, _regroup_candidates(candidates)), scratch_dir
    )
    edges = stored(
        _find_similarity_edges(
            block_members,
            _open_meetings(block_members, scratch_dir),
            candidates,
            similarity,
        ),
        scratch_dir,
    )
    return (
        roots
        if edges.isEmpty()
        else connected_components(edges.union(roots), "node", "root")
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of each multi-node `bucket`, with a `family` key from its shortest text.

    When texts share a passage, the shortest appears in most of their buckets, so its key groups
    them together.
    """
    rank = shiftleft("n_shingles", 32) + F.hash("row_check")
    members = nodes.select(
        "node", rank.alias("rank"), explode("buckets").alias("bucket")
    )
    bucket_stats = members.groupBy("bucket").agg(
        count("*").alias("size"), F.min("rank").alias("family")
    )
    return skew_join(
        members, bucket_stats.filter("size > 1"), ["bucket"], "inner"
    ).drop("rank", "size")


def _get_candidate_nodes(
    nodes: DataFrame, members: DataFrame, docs: DataFrame
) -> DataFrame:
    """Return the nodes that share any bucket, with the columns needed to compare them."""
    families = members.groupBy("node").agg(F.min("family").alias("family"))
    texts = docs.select(*row_key(), "text").dropDuplicates(ROW_KEY)
    size_bytes = octet_length("text") + octet_length("signature") + 8 * size("buckets")
    return texts.join(nodes.join(families, "node"), ROW_KEY).select(
        "node", "family", size_bytes.alias("bytes"), "buckets", "signature", "text"
    )


def _assign_blocks(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add each member's `block`, hash-partitioning families into up to about `_BLOCK_BYTES` each."""
    block_counts = candidates.groupBy("family").agg(
        ceil(F.sum("bytes") / _BLOCK_BYTES).alias("parts")
    )
    block = xxhash64("family", pmod(xxhash64("node"), "parts")).alias("block")
    node_blocks = skew_join(candidates, block_counts, ["family"], "inner").select(
        "node", block
    )
    return members.drop("family").join(node_blocks, "node")


def _find_similarity_edges(
    block_members: DataFrame,
    block_pairs: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Find edges by comparing the members of `block` and `other` within each `bucket`.

    A block's members in a bucket are joined as a single array. Near duplicates share most of their
    buckets, so nodes are deduplicated within a cell rather than repeated for each bucket.
    """
    cell = xxhash64(least("block", "other"), greatest("block", "other")).alias("cell")
    cell_blocks = block_pairs.select(
        "bucket", cell, explode(array("block", "other")).alias("block")
    )
    block_nodes = block_members.groupBy("bucket", "block").agg(
        collect_set("node").alias("nodes")
    )
    cell_nodes = (
        skew_join(cell_blocks.distinct(), block_nodes, ["bucket", "block"], "inner")
        .groupBy("cell", "block")
        .agg(array_distinct(flatten(collect_set("nodes"))).alias("nodes"))
        .select("cell", explode("nodes").alias("node"))
    )
    return (
        skew_join(cell_nodes, candidates, ["node"], "inner")
        .select("cell", "node", "component", "buckets", "signature", "text")
        .repartition(get_shuffle_partitions(block_members.sparkSession), "cell")
        .sortWithinPartitions("cell")
        .mapInArrow(partial(link_cells, similarity=similarity), EDGES_SCHEMA)
    )


def _with_component(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    component = coalesce("root", "node")
    return (
        nodes.join(roots, "node", "left")
        .withColumn("component", component)
        .drop("root")
    )


def _find_unresolved_members(block_members: DataFrame) -> DataFrame:
    """Return the non-leader members of buckets that may have uncompared cross-component pairs."""
    non_leaders = block_members.filter(col("block") != col("other"))
    has_multiple = [F.min(name) != F.max(name) for name in ("block", "component")]
    unresolved_buckets = (
        non_leaders.groupBy("bucket")
        .agg((has_multiple[0] & has_multiple[1]).alias("open"))
        .filter("open")
    )
    return skew_join(non_leaders, unresolved_buckets, ["bucket"], "semi").select(
        "bucket", "node", "component"
    )


def _regroup_candidates(candidates: DataFrame) -> DataFrame:
    large_components = (
        candidates.groupBy("component").count().filter(col("count") >= _LARGE_COMPONENT)
    )
    family = when(isnull("count"), col("family")).otherwise(xxhash64("component"))
    return skew_join(candidates, large_components, ["component"], "left").withColumn(
        "family", family
    )


def _open_meetings(block_members: DataFrame, scratch_dir: str) -> DataFrame:
    """Return the block pairs to compare in each bucket, excluding pairs entirely in one component.

    One side of the join holds only blocks outside the bucket's dominant component, so pairs within
    that component are never generated.
    """
    sole_component = when(
        F.min("component") == F.max("component"), F.min("component")
    ).alias("only")
    blocks = stored(
        block_members.groupBy("bucket", "block").agg(sole_component), scratch_dir
    )
    block_counts = blocks.groupBy("bucket", "only").agg(count("only").alias("blocks"))
    dominant_components = block_counts.groupBy("bucket").agg(
        F.max(struct("blocks", "only"))["only"].alias("main")
    )
    non_dominant_blocks = skew_join(
        blocks, dominant_components, ["bucket"], "anti", col("only") == col("main")
    )
    other_blocks = non_dominant_blocks.withColumnsRenamed(
        {"block": "other", "only": "other_only"}
    )
    needs_comparison = coalesce(col("only") != col("other_only"), lit(True))
    return skew_join(blocks, other_blocks, ["bucket"], "inner", needs_comparison)
