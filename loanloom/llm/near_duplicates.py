"""Exact Jaccard self-join on word shingles, returning similar pairs or their connected components.

1. Deduplicate documents with identical shingle sets.
2. Prune sets that have too many globally unique shingles to match any other set.
3. Generate token-combination signatures for the remaining sets, using exact shingle frequencies.
4. Verify sets that share a signature. ``join_similar`` returns every matching pair. ``link_documents`` skips sets
   already known to be connected, so a few anchors are enough to connect a large group of near-duplicates.
5. When large clusters are similar but do not match, prune by comparing a set with the union of a cluster's tokens.

Shingles are compared by 64-bit hash and whole sets by 128-bit hash.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.sql import named, quoted
from loanloom.llm.components import connected_components
from loanloom.llm.frames import join_lookup, join_sparse_lookup, select_texts
from loanloom.llm.signatures import JaccardRule, prefix_signatures
from loanloom.llm.words import Words, lookup_sorted, lengths_to_offsets, iter_row_chunks
from loanloom.session import get_shuffle_partitions
from loanloom.staging import ScratchDir, store
from loanloom.workers import configure_worker_pythonpath

# Shingles per block during signature generation, and sets per side of a tile of candidate pairs.
BLOCK_TOKENS = 500_000
TILE_SETS = 500

# A component with this many sets under one signature is a large cluster ("crowd"), cheaper to prune than to verify.
CROWD_SETS = 24

# Hash fraction sampled for unique tokens, as a multiple of the allowed mismatch fraction. Affects performance only.
PROOF_MARGIN = 1.5

_DIGEST = ["digest_high", "digest_low"]
_POSTING = ["signature", "node", "size", "max_partner"]


@dataclass(frozen=True)
class SimilarDocuments:
    """Result of the similarity join, with exact duplicates grouped rather than expanded into pairs.

    ``members`` has ``doc_id``, ``n_shingles`` and ``same_as``, the representative id of the document's set. ``links``
    has one row per matching pair of those ids, with ``first_id`` < ``second_id``, ``n_shared`` and ``n_union``.
    """

    members: DataFrame
    links: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other matching documents, including exact duplicates."""
        duplicate_groups = self.members.dropna(subset="same_as").groupBy("same_as")
        group_sizes = store(
            duplicate_groups.agg(F.count_distinct("doc_id").alias("copies")), "copies"
        )
        edges = self.links.selectExpr(
            "stack(2, first_id, second_id, second_id, first_id) AS (owner, same_as)"
        )
        neighbour_sizes = join_lookup(edges, group_sizes, ["same_as"]).select(
            "owner", "copies"
        )
        grouped = (
            group_sizes.selectExpr("same_as", "copies - 1 AS n_links")
            .union(neighbour_sizes)
            .groupBy("same_as")
        )
        totals = store(grouped.agg(F.sum("n_links").alias("n_links")), "link-counts")
        return join_lookup(self.members, totals, ["same_as"]).fillna({"n_links": 0})


def link_documents(
    documents: DataFrame,
    rule: JaccardRule = JaccardRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``same_as`` for each input row.

    Texts are lower-cased (A-Z only) and split on ASCII whitespace. A document's set contains its distinct
    shingles, or the whole word sequence if that is shorter than a shingle. Two documents match if their
    Jaccard similarity is at least ``rule.min_percent`` percent. ``component_id`` is the smallest id in the
    connected component, and ``same_as`` is the smallest id with an identical set.

    Null or blank texts have no shingles and never match, and rows with a null id never match either. Rows that
    share an id form a single graph node, but each gets its own output row. Long texts are not truncated,
    and empty input produces an empty result. Ids must be integers.
    """
    with ScratchDir(documents.sparkSession, "jaccard") as scratch:
        members, sets = _deduplicate_sets(
            select_texts(documents, id_col, text_col), rule, scratch
        )
        roots = _find_components(
            sets, scratch.store(_build_signature_postings(sets, rule)), rule, scratch
        )
        with_roots = join_lookup(members, roots, ["node"])
        return store(
            with_roots.selectExpr(
                "doc_id",
                "n_shingles",
                "nvl(root, node) AS component_id",
                "node AS same_as",
            ),
            "linked",
        )


def join_similar(
    documents: DataFrame,
    rule: JaccardRule = JaccardRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SimilarDocuments:
    """Return every matching pair of distinct sets with its exact overlap.

    Shingling and edge cases follow ``link_documents``. If an id has several different texts, its links report the
    most similar pair of texts. Output is quadratic in the number of mutually similar documents, so prefer
    ``link_documents`` when only the components are needed.
    """
    with ScratchDir(documents.sparkSession, "jaccard") as scratch:
        members, sets = _deduplicate_sets(
            select_texts(documents, id_col, text_col), rule, scratch
        )
        labelled = scratch.store(_build_signature_postings(sets, rule)).withColumn(
            "component", F.col("node")
        )
        postings = scratch.store(
            _filter_postings_by_size(
                labelled, scratch.store(_summarize_unresolved_signatures(labelled))
            )
        )
        pairs = scratch.store(
            _filter_candidate_pairs(_generate_candidate_pairs(postings))
        )
        verified = _verify(pairs, sets, rule).withColumnsRenamed(
            {"other": "first_id", "node": "second_id"}
        )
        best_matches = verified.groupBy("first_id", "second_id").agg(
            *named(overlap="max(struct(n_shared / n_union, n_shared, n_union))")
        )
        return SimilarDocuments(
            store(members.withColumnRenamed("node", "same_as"), "members"),
            store(
                best_matches.select(
                    "first_id", "second_id", "overlap.n_shared", "overlap.n_union"
                ),
                "links",
            ),
        )


def drop_near_duplicates(
    documents: DataFrame,
    rule: JaccardRule = JaccardRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, preserving all columns.

    Rows with the same id and text are deduplicated. All rows with a null id are kept.
    """
    components = link_documents(documents, rule, id_col, text_col)
    near_duplicate_ids = (
        components.filter("doc_id != component_id").select("doc_id").toDF(id_col)
    )
    id_counts = components.filter("doc_id = component_id").groupBy("doc_id").count()
    repeated_ids = store(
        id_counts.filter("count > 1").select("doc_id").toDF(id_col), "repeated"
    )
    unique_docs = join_sparse_lookup(
        documents, near_duplicate_ids.union(repeated_ids), [id_col], "left_anti"
    )
    if not repeated_ids.count():
        return unique_docs
    grouped = join_sparse_lookup(
        documents, repeated_ids, [id_col], "left_semi"
    ).groupBy(quoted(id_col), quoted(text_col))
    return unique_docs.union(
        grouped.agg(F.first(F.struct("*"))).toDF("id", "text", "row").select("row.*")
    )


def _deduplicate_sets(
    texts: DataFrame, rule: JaccardRule, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Return each row with its representative ``node``, and the shingle sets of the nodes that may have a match."""
    configure_worker_pythonpath(texts.sparkSession)
    members = scratch.store(_compute_set_digests(texts, rule))
    valid_members = members.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = scratch.store(
        valid_members.groupBy(*_DIGEST).agg(F.min("doc_id").alias("node"))
    )
    isolated_ids = _find_isolated_documents(texts, members, rule)
    candidate_ids = scratch.store(
        representatives.selectExpr("node AS doc_id").join(
            isolated_ids, "doc_id", "left_anti"
        )
    )
    sets = scratch.store(
        _build_shingle_sets(
            join_sparse_lookup(texts, candidate_ids, ["doc_id"], "left_semi"), rule
        )
    )
    # A node has the same set twice only if input rows are duplicated. Deduplicate to avoid redundant verification.
    if sets.count() > candidate_ids.count():
        sets = scratch.store(sets.distinct())
    node_expr = "IF(doc_id IS NULL, NULL, nvl(node, doc_id)) AS node"
    return (
        join_lookup(members, representatives, _DIGEST).selectExpr(
            "doc_id", "n_shingles", node_expr
        ),
        sets,
    )


def _compute_set_digests(texts: DataFrame, rule: JaccardRule) -> DataFrame:
    """Compute the size and digest of each document's shingle set."""

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches):
            sets = Words.of(chunk["text"]).shingle_sets(rule.shingle_words)
            digests = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, sets)), dtype=np.int64
            )
            columns = [
                chunk["doc_id"],
                pa.array(map(len, sets), pa.int64()),
                digests[0::2],
                digests[1::2],
            ]
            yield pa.record_batch(columns, names=["doc_id", "n_shingles", *_DIGEST])

    return texts.mapInArrow(
        digest_batches,
        "doc_id long, n_shingles long, digest_high long, digest_low long",
    )


def _build_shingle_sets(
    texts: DataFrame, rule: JaccardRule, hash_fraction: float = 1.0
) -> DataFrame:
    """Return each non-empty set's ``node``, full ``size`` and ``tokens``, sampled to a fraction of the hash space."""
    max_hash = np.uint64(min(int(hash_fraction * 2**64), 2**64 - 1))

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches):
            sets = Words.of(chunk["text"]).shingle_sets(rule.shingle_words)
            samples = [
                tokens[: tokens.searchsorted(max_hash, "right")] for tokens in sets
            ]
            token_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(list(map(len, samples))),
                np.concatenate(samples).view(np.int64),
            )
            sizes = pa.array(map(len, sets), pa.int64())
            yield pa.record_batch(
                {"node": chunk["doc_id"], "size": sizes, "tokens": token_lists}
            )

    return texts.mapInArrow(
        shingle_batches, "node long, size long, tokens array<long>"
    ).filter("size > 0")


def _find_isolated_documents(
    texts: DataFrame, members: DataFrame, rule: JaccardRule
) -> DataFrame:
    """Return the ids of documents that are guaranteed to have no match.

    The threshold limits how many of a set's tokens can be missing from a matching set, so a document with more
    globally unique tokens than that cannot match. For most documents, a sample of the hash space contains enough
    unique tokens to prove this. The rest go through the full join.
    """
    max_mismatch_percent = 100 - rule.min_percent
    sampled = _build_shingle_sets(
        texts, rule, PROOF_MARGIN * max_mismatch_percent / 100
    ).select("node", F.explode("tokens"))
    token_counts = sampled.groupBy("col").agg(
        *named(holders="count(1)", doc_id="min(node)")
    )
    unique_tokens = token_counts.filter("holders = 1").selectExpr(
        "doc_id", "bigint(NULL) AS n_shingles"
    )
    by_document = unique_tokens.union(members.select("doc_id", "n_shingles")).groupBy(
        "doc_id"
    )
    # The bound applies to a single text, so it does not hold for an id shared by several rows.
    is_isolated = f"count(n_shingles) = 1 AND 100 * (count(1) - 1) > {max_mismatch_percent} * max(n_shingles)"
    return by_document.agg(*named(proven=is_isolated)).filter("proven").select("doc_id")


def _build_signature_postings(sets: DataFrame, rule: JaccardRule) -> DataFrame:
    """Build one posting per set and signature.

    Frequencies are pre-aggregated by block of sets, so even the most frequent token has only one row per block.
    """
    n_tokens = sets.selectExpr("nvl(sum(size), 0)").first()[0]
    n_blocks = max(
        get_shuffle_partitions(sets.sparkSession), math.ceil(n_tokens / BLOCK_TOKENS)
    )
    blocks = sets.withColumn(
        "block", F.pmod(F.xxhash64("node"), F.lit(n_blocks))
    ).groupBy("block")

    def count_tokens(block: pa.Table) -> pa.Table:
        tokens, counts = np.unique(_flatten_tokens(block), return_counts=True)
        return pa.table(
            {
                "part": pa.repeat(block["block"][0], len(tokens)),
                "token": tokens,
                "holders": counts,
            }
        )

    def compute_signatures(block: pa.Table, shared_tokens: pa.Table) -> pa.Table:
        tokens = _flatten_tokens(block)
        sizes = block["size"].to_numpy()
        shared_tokens = shared_tokens.sort_by("token")
        frequencies = np.append(shared_tokens["frequency"].to_numpy(), 1)[
            lookup_sorted(shared_tokens["token"].to_numpy(), tokens)
        ]
        rows, signatures, max_match_sizes = prefix_signatures(
            tokens.view(np.uint64), frequencies, sizes, rule
        )
        return pa.table(
            [
                signatures.view(np.int64),
                block["node"].take(rows),
                sizes[rows],
                max_match_sizes,
            ],
            _POSTING,
        )

    block_counts = blocks.applyInArrow(
        count_tokens, "part long, token long, holders long"
    )
    totals = block_counts.select(
        "part",
        "token",
        F.sum("holders").over(Window.partitionBy("token")).alias("frequency"),
    )
    cogrouped = blocks.cogroup(totals.filter("frequency > 1").groupBy("part"))
    return cogrouped.applyInArrow(
        compute_signatures, "signature long, node long, size long, max_partner long"
    )


def _flatten_tokens(block: pa.Table) -> np.ndarray:
    return block["tokens"].combine_chunks().flatten().to_numpy()


def _find_components(
    sets: DataFrame, postings: DataFrame, rule: JaccardRule, scratch: ScratchDir
) -> DataFrame:
    """Return the connected components of the similarity graph as ``node`` and ``root``.

    Each pass compares the sets of each signature with one anchor. This repeats as long as it at least halves the
    unresolved pairs, which share a signature but not a component. A final pass compares all remaining pairs.
    """
    roots = sets.sparkSession.range(0).selectExpr("id AS node", "id AS root")
    compared_pairs = roots.toDF("node", "other")
    prev_unresolved = math.inf
    while True:
        labelled = join_lookup(postings, roots, ["node"]).selectExpr(
            *_POSTING, "nvl(root, node) AS component"
        )
        summaries = scratch.store(_summarize_unresolved_signatures(labelled))
        hot_keys_expr = (
            f"count_if(least(host.holders, holders - host.holders) >= {CROWD_SETS})"
        )
        n_unresolved, n_postings, n_hot_keys = summaries.selectExpr(
            "sum(open_pairs)", "sum(holders)", hot_keys_expr
        ).first()
        if not n_unresolved:
            return roots
        postings = scratch.store(_filter_postings_by_size(labelled, summaries))

        is_last_pass = n_unresolved <= n_postings or 2 * n_unresolved > prev_unresolved
        candidates = (
            _generate_candidate_pairs(postings)
            if is_last_pass
            else postings.withColumnRenamed("anchor", "other")
        )
        if is_last_pass and n_hot_keys:
            candidates = _generate_pruned_pairs(postings, sets, rule, scratch)
        pairs = scratch.store(
            _filter_candidate_pairs(candidates).exceptAll(compared_pairs)
        )
        edges = scratch.store(_verify(pairs, sets, rule).select("node", "other"))
        if edges.count():
            roots = connected_components(roots.union(edges), scratch)
        if is_last_pass:
            return roots
        compared_pairs = compared_pairs.union(pairs)
        prev_unresolved = n_unresolved


def _summarize_unresolved_signatures(postings: DataFrame) -> DataFrame:
    """Summarize each signature that spans multiple components.

    ``anchor`` is the set with the fewest rarer tokens, which is the most likely to match the others.
    ``host`` is the component with the most sets under the signature.
    """
    component_stats = postings.groupBy("signature", "component").agg(
        *named(
            holders="count(1)",
            smallest="min(size)",
            most_tolerant="max(max_partner)",
            anchor="min(struct(size / max_partner AS remoteness, node, size, max_partner, component))",
        )
    )
    summaries = component_stats.groupBy("signature").agg(
        *named(
            holders="sum(holders)",
            open_pairs="(pow(sum(holders), 2) - sum(pow(holders, 2))) / 2",
            smallest="min(smallest)",
            most_tolerant="max(most_tolerant)",
            anchor="min(anchor)",
            host="max(struct(holders, component))",
        )
    )
    return summaries.filter("holders > host.holders")


def _filter_postings_by_size(postings: DataFrame, summaries: DataFrame) -> DataFrame:
    """Join postings to the unresolved signature summaries and keep those within their signature's size bounds."""
    joined = join_lookup(postings, summaries.drop("open_pairs"), ["signature"], "inner")
    return joined.filter("max_partner >= smallest AND size <= most_tolerant")


def _generate_candidate_pairs(postings: DataFrame) -> DataFrame:
    """Per signature, pair each posting outside the ``host`` component with every ``other``, in bounded-size tiles."""
    tiled = postings.selectExpr(
        "*",
        f"ceil((holders - host.holders) / {TILE_SETS}) AS guest_tiles",
        f"ceil(holders / {TILE_SETS}) AS other_tiles",
    )
    left = tiled.filter("component != host.component").selectExpr(
        *_POSTING,
        "component",
        "pmod(xxhash64(node), guest_tiles) AS guest_tile",
        "explode(sequence(0L, other_tiles - 1)) AS other_tile",
    )
    right = tiled.selectExpr(
        "signature",
        "struct(node, size, max_partner, component) AS other",
        "component = host.component AS in_host",
        "pmod(xxhash64(node), other_tiles) AS other_tile",
        "explode(sequence(0L, guest_tiles - 1)) AS guest_tile",
    )
    return left.join(right, ["signature", "guest_tile", "other_tile"]).filter(
        "in_host OR node < other.node"
    )


def _generate_pruned_pairs(
    postings: DataFrame, sets: DataFrame, rule: JaccardRule, scratch: ScratchDir
) -> DataFrame:
    """Like ``_generate_candidate_pairs``, but skip pairs between a set and a large cluster that it cannot match."""
    columns = [*_POSTING, "component"]
    component_stats = postings.groupBy("signature", "component").agg(
        *named(members="count(1)", least_size="min(size)")
    )
    clusters = scratch.store(component_stats.filter(f"members >= {CROWD_SETS}"))
    tagged = join_lookup(
        postings.select(*columns),
        clusters.drop("least_size"),
        ["signature", "component"],
    )
    unclustered = tagged.filter("members IS NULL")
    unclustered_pairs = _generate_candidate_pairs(
        _filter_postings_by_size(
            unclustered, scratch.store(_summarize_unresolved_signatures(unclustered))
        )
    )

    joined = join_lookup(
        tagged,
        clusters.toDF("signature", "crowd", "crowd_sets", "least_size"),
        ["signature"],
        "inner",
    )
    candidates = joined.filter("members IS NULL OR component > crowd")
    clustered = tagged.filter("members IS NOT NULL")
    overlaps = _count_cluster_overlap(
        candidates.select("node", "crowd"),
        clustered.select("node", "component"),
        sets,
        scratch,
    )
    feasible = join_lookup(candidates, overlaps, ["node", "crowd"], "inner").filter(
        f"{100 + rule.min_percent} * n_shared >= {rule.min_percent} * (size + least_size)"
    )
    left = feasible.selectExpr(
        *columns, "crowd", f"explode(sequence(0L, crowd_sets div {TILE_SETS})) AS tile"
    )
    right = clustered.selectExpr(
        "signature",
        "component AS crowd",
        f"pmod(xxhash64(node), members div {TILE_SETS} + 1) AS tile",
        "struct(node, size, max_partner, component) AS other",
    )
    cluster_pairs = left.join(right, ["signature", "crowd", "tile"])
    return unclustered_pairs.select(*columns, "other").union(
        cluster_pairs.select(*columns, "other")
    )


def _count_cluster_overlap(
    candidates: DataFrame, members: DataFrame, sets: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """For each candidate ``node`` and ``crowd``, count the node's tokens that occur in any cluster member.

    The resulting ``n_shared`` is an upper bound on the overlap with any single member.
    """

    def explode_tokens(nodes: DataFrame) -> DataFrame:
        node_clusters = scratch.store(nodes.toDF("node", "crowd").distinct())
        return join_lookup(sets, node_clusters, ["node"], "inner").selectExpr(
            "node", "crowd", "explode(tokens) AS token"
        )

    shared_tokens = explode_tokens(candidates).join(
        explode_tokens(members).drop("node").distinct(), ["crowd", "token"], "left_semi"
    )
    return scratch.store(
        shared_tokens.groupBy("node", "crowd").agg(*named(n_shared="count(1)"))
    )


def _filter_candidate_pairs(candidates: DataFrame) -> DataFrame:
    """Return distinct cross-component pairs with compatible sizes, ordered so that ``node`` > ``other``."""
    compatible = candidates.filter(
        "component != other.component AND size <= other.max_partner AND other.size <= max_partner"
    )
    return compatible.selectExpr(
        "greatest(node, other.node) AS node", "least(node, other.node) AS other"
    ).distinct()


def _verify(pairs: DataFrame, sets: DataFrame, rule: JaccardRule) -> DataFrame:
    """Return the pairs whose full sets meet the Jaccard threshold, with ``n_shared`` and ``n_union``."""
    candidate_sets = join_lookup(
        sets, pairs.select("node").union(pairs.select("other")), ["node"], "left_semi"
    )
    with_left = join_lookup(pairs, candidate_sets, ["node"], "inner")
    with_both = join_lookup(
        with_left,
        candidate_sets.toDF("other", "other_size", "other_tokens"),
        ["other"],
        "inner",
    )
    overlaps = with_both.withColumn(
        "n_shared", F.size(F.array_intersect("tokens", "other_tokens")).cast("long")
    )
    matches = overlaps.filter(
        f"{100 + rule.min_percent} * n_shared >= {rule.min_percent} * (size + other_size)"
    )
    return matches.selectExpr(
        "node", "other", "n_shared", "size + other_size - n_shared AS n_union"
    )
