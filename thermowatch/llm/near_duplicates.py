"""Cluster near-duplicate documents using bottom-k MinHash sketches.

1. Hash each document's shingles with a single hash function and keep the smallest hashes as its sketch.
2. Pick one representative per distinct shingle set, so exact duplicates are never paired.
3. Prefilter on the first few values of each sketch to drop documents that overlap too little with any other.
4. Use `inverted_lists` on the remaining sketches to generate candidate pairs that could overlap enough.
5. Estimate each pair's similarity from its union sketch and drop pairs clearly below the threshold.
6. Verify the remaining pairs on their full shingle sets and compute connected components from the resulting edges.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermowatch.llm.block_pairs import filter_pairs
from thermowatch.llm.columns import row_key, temp_column_name, sanitise_text
from thermowatch.llm.components import Store, find_connected_components
from thermowatch.llm.inverted_lists import (
    build_inverted_lists,
    pivot_pairs,
    remaining_candidate_pairs,
)
from thermowatch.llm.shingles import (
    Similarity,
    add_screens,
    add_sketches,
    shingle_set,
    union_sketch,
)
from thermowatch.llm.sparse_joins import sparse_inner_join, sparse_left_join
from thermowatch.sources.scratch import materialize, eager_shuffle_cleanup


def _find_candidates(
    shingle_sets: DataFrame, texts: DataFrame, similarity: Similarity, store: Store
) -> DataFrame:
    """Return the shingle sets that pass the prefilter, each with its `text`, full sketch and `node` id."""
    screen_size = similarity.screen_size
    size = F.col("size")
    by_hash = shingle_sets.select("set", F.explode("screen").alias("value")).groupBy(
        "value"
    )
    unshared = (
        by_hash.agg(F.count("*").alias("n"), F.min("set").alias("set"))
        .filter("n = 1")
        .groupBy("set")
        .count()
    )
    n_shared = F.least(size, F.lit(screen_size)) - F.zeroifnull("count")
    set_stats = shingle_sets.select(
        "set", "document", size, F.col("screen")[0].alias("least")
    ).join(unshared, "set", "left")
    candidates = set_stats.filter(
        similarity.may_reach(n_shared, size, n_shared, screen_size)
    )
    # Near-duplicates usually share their minimum hash, so sorting by it colocates them in the same blocks.
    ordered = candidates.repartitionByRange("least", "set").sortWithinPartitions(
        "least", "set"
    )
    nodes = store(
        ordered.select("document", size, F.monotonically_increasing_id().alias("node"))
    )
    candidate_texts = sparse_inner_join(texts, nodes, "document").dropDuplicates(
        ["document"]
    )
    return store(
        add_sketches(
            candidate_texts.select("node", "document.doc_id", size, "text"), similarity
        )
    )


def _estimated(
    pairs: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the pairs whose union sketch indicates they could meet the similarity threshold."""
    min_shared = similarity.least_shared(similarity.sketch_size)

    def may_match(sketch_a: np.ndarray, sketch_b: np.ndarray) -> bool:
        n_shared, n_retained = union_sketch(sketch_a, sketch_b, similarity.sketch_size)
        return (
            n_shared >= min_shared or 100 * n_shared >= similarity.percent * n_retained
        )

    return filter_pairs(
        pairs, candidates, "sketch", lambda sketch: sketch.values.to_numpy(), may_match
    )


def _verified_links(
    pairs: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the document id pairs whose full shingle sets meet the similarity threshold."""
    verified_pairs = filter_pairs(
        pairs,
        candidates.withColumn("text", F.col("text").cast("binary")),
        "text",
        lambda text: shingle_set(text.as_py(), similarity.shingle_words),
        lambda set_a, set_b: similarity.reached(
            len(set_a & set_b), len(set_a), len(set_b)
        ),
    )
    return verified_pairs.select("doc_a", "doc_b")


def _find_components(
    texts: DataFrame, signatures: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return `doc_id` and `component_id` for every document connected to one with a smaller id."""
    max_files = max(
        len(signatures.inputFiles()), texts.sparkSession.sparkContext.defaultParallelism
    )

    def store(df: DataFrame) -> DataFrame:
        """Coalesce and materialize an intermediate table, which needs no more files than the corpus has splits."""
        return materialize(df.coalesce(max_files))

    valid_docs = signatures.filter(F.col("doc_id").isNotNull() & (F.col("size") > 0))
    shingle_sets = store(
        valid_docs.groupBy("digest")
        .agg(
            F.min("document").alias("document"),
            F.first("size").alias("size"),
            F.first("screen").alias("screen"),
        )
        .withColumn("set", F.monotonically_increasing_id())
    )
    representatives = shingle_sets.select(
        "digest", F.col("document.doc_id").alias("representative")
    )
    exact_edges = valid_docs.join(representatives, "digest").select(
        "doc_id", "representative"
    )
    candidates = _find_candidates(shingle_sets, texts, similarity, store)

    def find_edges(pairs: DataFrame) -> DataFrame:
        return _verified_links(
            _estimated(pairs, candidates, similarity), candidates, similarity
        )

    inverted_lists = build_inverted_lists(candidates, similarity, store)
    components = find_connected_components(
        exact_edges.union(find_edges(pivot_pairs(inverted_lists, similarity))), store
    )
    remaining = store(
        remaining_candidate_pairs(
            inverted_lists, components, candidates, similarity, store
        )
    )
    return (
        components
        if remaining.isEmpty()
        else find_connected_components(components.union(find_edges(remaining)), store)
    )


def group_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Cluster near-duplicates, returning only `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    Text is split into words on ASCII whitespace, with A to Z lowercased. Each document is represented by its distinct
    shingles, or by its whole word sequence if that is shorter than one shingle. `component_id` is the smallest id in
    the document's connected component, and the document with that id is `kept`. The similarity threshold is
    inclusive.

    Rows with a null text, no words or a null id match nothing and are kept. Rows with the same id belong to the same
    component. Very long texts are hashed and compared in full, by one task at a time. Empty input returns no
    rows.
    """
    texts = documents.select(row_key().alias("document"), sanitise_text().alias("text"))
    signatures = materialize(add_screens(texts, similarity).drop("text")).withColumn(
        "doc_id", F.col("document.doc_id")
    )
    with eager_shuffle_cleanup(documents.sparkSession):
        components = _find_components(texts, signatures, similarity)
    return signatures.join(components, "doc_id", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("component_id").isNull().alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the documents that `group_near_duplicates` keeps, with their columns unchanged.

    Rows with the same id and text are deduplicated. Rows with a null id are all kept.
    """
    join_key = temp_column_name()
    keep_col = temp_column_name()
    duplicate_ids = materialize(
        group_near_duplicates(documents, similarity)
        .groupBy(F.col("doc_id").alias(join_key))
        .agg(F.bool_and("kept").alias(keep_col), F.count("*").alias("rows"))
        .filter(F.col(join_key).isNotNull() & (~F.col(keep_col) | (F.col("rows") > 1)))
        .drop("rows")
    )
    keyed = documents.withColumn(join_key, F.col("doc_id").cast("long"))
    unique_docs = sparse_left_join(keyed, duplicate_ids, join_key).filter(
        F.col(keep_col).isNull()
    )
    deduped_docs = sparse_inner_join(
        keyed, duplicate_ids.filter(F.col(keep_col)), join_key
    ).dropDuplicates([join_key, "text"])
    return unique_docs.union(deduped_docs).drop(join_key, keep_col)
