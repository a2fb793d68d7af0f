"""Generate candidate pairs from inverted lists of sketch values. All lists are handled alike, regardless of length.

Prefix filtering: with each sketch sorted by ascending value frequency, the overlap of two sketches is at most `tail`,
the length of the suffix starting at their first shared value. A document is indexed only under values whose suffix is
long enough to reach the similarity threshold, so merely containing a common passage does not put it on a long list.

A list's members are first compared only with its most typical member, the pivot. Members left outside the pivot's
component are then paired with the rest of the list, but only where their parity signatures allow enough overlap.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermowatch.llm.block_pairs import build_pair_columns
from thermowatch.llm.components import Store
from thermowatch.llm.shingles import PARITY_WORDS, Similarity
from thermowatch.llm.sparse_joins import prepare_for_skew_join

# Each list is salted into buckets of about this many members, to spread it across tasks.
PART_MEMBERS = 256


def build_inverted_lists(
    sketches: DataFrame, similarity: Similarity, store: Store
) -> DataFrame:
    """Build an inverted index from document sketches (`node`, `doc_id`, `size`, `sketch`).

    Return one row per posting, with its `value` and `member` and the list's `pivot` and `length`.
    """
    sketch_values = sketches.select("node", F.explode("sketch").alias("value"))
    shared_values = prepare_for_skew_join(
        sketch_values.groupBy("value").count().filter(F.col("count") > 1), "value"
    )
    doc_window = Window.partitionBy("node").orderBy(F.desc("count"), F.desc("value"))
    full_doc_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    typicality = F.sum(F.log("count")).over(full_doc_window) / F.sqrt(
        F.least("size", F.lit(similarity.sketch_size))
    )
    suffix_length = F.row_number().over(doc_window).cast("long")
    member = F.struct(
        typicality.alias("typicality"),
        "doc_id",
        "node",
        "size",
        suffix_length.alias("tail"),
    )
    size = F.col("member.size")
    suffix_length = F.col("member.tail")
    postings = store(
        sketch_values.join(shared_values, "value")
        .join(sketches.select("node", "doc_id", "size"), "node")
        .select("value", "count", member.alias("member"))
        .filter(similarity.may_reach(suffix_length, size, suffix_length))
    )
    # The smaller document in a pair needs a suffix long enough to match a document of its own size.
    can_be_smaller = similarity.may_reach(suffix_length, size, size)
    stats = postings.groupBy("count", "value").agg(
        F.max(F.when(can_be_smaller, F.col("member"))).alias("pivot"),
        F.min(F.when(can_be_smaller, size)).alias("least_size"),
        F.count("*").alias("length"),
        F.bit_xor(F.xxhash64("member.node")).alias("members"),
    )
    # Deduplicate lists with identical members, keeping the rarest value because it has the longest suffixes.
    rarest = F.min(F.struct("count", "value", "pivot", "least_size")).alias("rarest")
    stats = (
        stats.filter(F.col("pivot").isNotNull() & (F.col("length") > 1))
        .groupBy("members", "length")
        .agg(rarest)
    )
    selected_postings = postings.join(
        stats.select("rarest.*", "length").drop("count"), "value"
    )
    selected_postings = selected_postings.filter(
        similarity.may_reach(suffix_length, size, F.col("least_size"))
    )
    return store(selected_postings.select("value", "member", "pivot", "length"))


def _candidate_pairs(
    df: DataFrame, left: Column, right: Column, similarity: Similarity, *bounds: Column
) -> DataFrame:
    max_overlap = F.least(left["tail"], right["tail"], *bounds)
    is_candidate = (left["node"] != right["node"]) & similarity.may_reach(
        max_overlap, left["size"], right["size"]
    )
    return df.filter(is_candidate).select(build_pair_columns(left, right)).distinct()


def pivot_pairs(postings: DataFrame, similarity: Similarity) -> DataFrame:
    """Return candidate pairs between each list's pivot and its other members."""
    return _candidate_pairs(postings, F.col("member"), F.col("pivot"), similarity)


def remaining_candidate_pairs(
    postings: DataFrame,
    components: DataFrame,
    sketches: DataFrame,
    similarity: Similarity,
    store: Store,
) -> DataFrame:
    """Return the non-pivot candidate pairs in each list that are not already connected in `components`."""
    member = F.col("member")
    unmatched_member = F.col("stray")
    component = F.col("component")
    labelled_postings = store(
        postings.join(
            components, member["doc_id"] == components["doc_id"], "left"
        ).select(
            *postings.columns,
            F.coalesce("component_id", member["doc_id"]).alias("component")
        )
    )
    is_pivot = member["node"] == F.col("pivot.node")
    n_buckets = F.ceil(F.col("length") / PART_MEMBERS)
    pivot_components = labelled_postings.groupBy("value").agg(
        F.max(F.when(is_pivot, component)).alias("home"),
        (F.min(component) < F.max(component)).alias("has_strays"),
    )
    unresolved_postings = (
        labelled_postings.filter(~is_pivot)
        .join(store(pivot_components.filter("has_strays")), "value")
        .join(sketches.select("node", "parity"), member["node"] == F.col("node"))
    )
    unmatched_postings = unresolved_postings.filter(component != F.col("home")).select(
        "value",
        F.explode(F.sequence(F.lit(0), n_buckets - 1)).alias("part"),
        member.alias("stray"),
        component.alias("stray_component"),
        F.col("parity").alias("stray_parity"),
    )
    salted_postings = unresolved_postings.withColumn(
        "part", F.pmod(F.xxhash64(member["node"]), n_buckets)
    )
    is_canonical_pair = (component == F.col("home")) | (
        component < F.col("stray_component")
    )
    hamming_distance = sum(
        F.bit_count(F.col("parity")[word].bitwiseXOR(F.col("stray_parity")[word]))
        for word in range(PARITY_WORDS)
    )
    total_size = sum(
        F.least(side["size"], F.lit(similarity.sketch_size))
        for side in (member, unmatched_member)
    )
    pairs = salted_postings.join(unmatched_postings, ["value", "part"]).filter(
        is_canonical_pair
    )
    return _candidate_pairs(
        pairs,
        member,
        unmatched_member,
        similarity,
        F.shiftright(total_size - hamming_distance, 1),
    )
