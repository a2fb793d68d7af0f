"""Align the output of two tokenizers on the same texts, and count which of their token ids co-occur.

A group ends wherever an A token and a B token end at the same byte offset. It is therefore the shortest span that both
encode in whole tokens, and the unit at which labels or probabilities can be transferred between models. Every A token
in a group is linked to every B token in it. Links are never enumerated: a group's duplicate ids are counted first.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermowatch.llm.arrays import (
    to_list_array,
    offsets_to_row_indices,
    pack_binary,
    ranges,
    row_sums,
    to_struct_array,
    unpack_binary,
)
from thermowatch.llm.batches import WorkerSingleton, add_computed, split_batches
from thermowatch.llm.columns import temp_column_name
from thermowatch.llm.merge_path import find_overlaps
from thermowatch.llm.tokenizer_pair import TokenizerPair, load_tokenizer_pair
from thermowatch.sources.scratch import materialize

# Maximum number of id pair counts to broadcast, at 17 bytes each. Less frequent pairs are joined.
BROADCAST_PAIRS = 2_000_000
# A task aggregates its buffered pair counts when they exceed this limit, and flushes if over half as many remain.
HELD_PAIRS = 1_000_000
# Approximate number of bytes of text to align per batch.
_BATCH_BYTES = 2**19


@dataclass(frozen=True)
class _Groups:
    """The token groups decoded from a batch of `alignment` values.

    Each group has two halves, A's and B's. Half `h` spans `ids` from `halves[h]` to `halves[h + 1]`, and text `t` spans
    the groups from `offsets[t]` to `offsets[t + 1]`.
    """

    ids: np.ndarray
    halves: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, alignments: pa.Array) -> "_Groups":
        data, offsets = unpack_binary(alignments)
        codes = data.view("<i4")
        halves = np.append(np.flatnonzero(np.diff(codes & 1, prepend=1)), len(codes))
        return cls(codes >> 1, halves, halves.searchsorted(offsets // 4) // 2)

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each group's id pairs packed as `id_a * 2**32 + id_b`, their link counts, and per-text offsets."""
        keys, counts = np.unique(
            offsets_to_row_indices(self.halves) << 32 | self.ids, return_counts=True
        )
        half_indices, ids = keys >> 32, keys & 0xFFFFFFFF
        starts = np.append(
            np.flatnonzero(np.diff(half_indices, prepend=-1)), len(half_indices)
        )
        a_indices = np.flatnonzero(half_indices & 1 == 0)
        b_lengths = np.diff(starts)[half_indices[a_indices] + 1]
        a = np.repeat(a_indices, b_lengths)
        b = ranges(starts[half_indices[a_indices] + 1], b_lengths)
        return (
            ids[a] << 32 | ids[b],
            counts[a] * counts[b],
            a.searchsorted(starts[2 * self.offsets]),
        )

    def listed(self) -> pa.Array:
        """Format each text's groups as a delimited string."""
        separators = [",", "|", ";", ""]
        sep_indices = np.zeros(len(self.ids) + 1, np.int32)
        sep_indices[self.halves[1::2]], sep_indices[self.halves[::2]] = (
            separators.index("|"),
            separators.index(";"),
        )
        sep_indices[self.halves[2 * self.offsets]] = separators.index("")
        encoded = pa.array(self.ids).dictionary_encode()
        id_strings = encoded.dictionary.cast(pa.string())
        suffixed_ids = pa.concat_arrays(
            [pc.binary_join_element_wise(id_strings, sep, "") for sep in separators]
        )
        indices = sep_indices[1:] * len(id_strings) + encoded.indices.to_numpy()
        data, starts = unpack_binary(suffixed_ids.cast(pa.large_binary()).take(indices))
        return pack_binary(data, starts[self.halves[2 * self.offsets]])


def _align_batch(tokenizers: TokenizerPair, texts: pa.Array) -> list:
    a, b = tokenizers.encode(texts)
    groups_a, groups_b = find_overlaps(a.ends, b.ends).group_offsets()
    sizes_a = np.diff(groups_a)
    sizes_b = np.diff(groups_b)
    offsets = groups_a.searchsorted(a.offsets)
    codes = np.empty(len(a.ids) + len(b.ids), "<i4")
    codes[np.arange(len(a.ids)) + np.repeat(groups_b[:-1], sizes_a)] = 2 * a.ids
    codes[np.arange(len(b.ids)) + np.repeat(groups_a[1:], sizes_b)] = 2 * b.ids + 1
    counts = [
        *map(np.diff, (a.offsets, b.offsets, offsets)),
        row_sums(sizes_a * sizes_b, offsets),
    ]
    return [*counts, pack_binary(codes, a.offsets + b.offsets)]


def align_tokens(
    documents: DataFrame, tokenizer_path: str, sentencepiece_path: str
) -> DataFrame:
    """Add `n_a`, `n_b`, `n_groups`, `n_links` and `alignment` for a byte-level BPE A and a SentencePiece model B.

    Both encode the text with a leading space. The alignment stores the groups in order, each as its A tokens followed
    by its B tokens. A token is a little-endian int32: `2 * id` for A and `2 * id + 1` for B. `add_groups` unpacks it.

    Null or empty texts have no tokens and zero counts, as do texts that either tokenizer cannot round-trip byte for
    byte, such as those with U+2581 for B. Rows are aligned independently, regardless of their id or any duplicates.
    A very long text needs about 80 times its size in memory. Empty input returns no rows. Other columns pass through
    unless they share a name with an output column.
    """
    tokenizer_args = load_tokenizer_pair(tokenizer_path, sentencepiece_path)
    tokenizers = WorkerSingleton(documents.sparkSession, TokenizerPair, *tokenizer_args)
    schema = "n_a long, n_b long, n_groups long, n_links long, alignment binary"
    return add_computed(
        documents,
        schema,
        lambda texts: _align_batch(tokenizers.get(), texts),
        size=_BATCH_BYTES,
    )


def add_groups(aligned: DataFrame) -> DataFrame:
    """Unpack each alignment into `groups`, an array of structs with the token ids in `a` and `b`."""

    def unpack_groups(alignments: pa.Array) -> list:
        groups = _Groups.of(alignments)
        halves = to_list_array(groups.ids, groups.halves)
        a, b = (halves.take(np.arange(side, len(halves), 2)) for side in (0, 1))
        return [to_list_array(to_struct_array(a=a, b=b), groups.offsets)]

    return add_computed(
        aligned,
        "groups array<struct<a: array<int>, b: array<int>>>",
        unpack_groups,
        F.col("alignment"),
    )


def _count_pairs(
    batches: Iterator[pa.RecordBatch], buffer_size: int
) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by("pair", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return pa.table({"pair": sums["pair"], "n": sums["n_sum"]})

    buffer = []
    for batch in split_batches(batches):
        pairs, _, offsets = _Groups.of(batch[0]).links()
        encoded = pa.array(pairs).dictionary_encode()
        pair_row_keys = np.sort(
            encoded.indices.to_numpy().astype(np.int64) << 32
            | offsets_to_row_indices(offsets)
        )
        counts = np.bincount(
            pair_row_keys[np.diff(pair_row_keys, prepend=-1) > 0] >> 32
        )
        buffer.append(pa.table({"pair": encoded.dictionary, "n": counts}))
        if sum(map(len, buffer)) > buffer_size:
            buffer = [merge_counts(buffer)]
            if len(buffer[0]) > buffer_size // 2:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from merge_counts(buffer).to_batches()


def count_links(aligned: DataFrame) -> DataFrame:
    """Count the rows that link each pair of token ids, returning `id_a`, `id_b`, `count` and `is_best`.

    `is_best` is true if no other pair with the same A id has a higher count. Duplicate rows are counted separately.
    """
    buffer_size, pair = HELD_PAIRS, F.col("pair")
    partials = aligned.select("alignment").mapInArrow(
        lambda rows: _count_pairs(rows, buffer_size), "pair long, n long"
    )
    ids = F.shiftright(pair, 32).cast("int").alias("id_a"), (pair % 2**32).cast(
        "int"
    ).alias("id_b")
    counts = materialize(partials.groupBy(*ids).agg(F.sum("n").alias("count")))
    # Safe to broadcast: at most one row per entry in A's vocabulary.
    maxima = F.broadcast(counts.groupBy("id_a").agg(F.max("count").alias("highest")))
    return counts.join(maxima, "id_a").select(
        *counts.columns, (F.col("count") == F.col("highest")).alias("is_best")
    )


def _score_batch(lookup: list[np.ndarray], alignments: pa.Array) -> list:
    """Sum the link scores of the pairs found in `lookup`, and list the unmatched pairs."""
    known_pairs, counts, is_best = lookup
    groups = _Groups.of(alignments)
    pairs, links, offsets = groups.links()
    encoded = pa.array(pairs).dictionary_encode()
    indices = known_pairs.searchsorted(encoded.dictionary.to_numpy())[
        encoded.indices.to_numpy()
    ]
    misses = np.flatnonzero(known_pairs[indices] != pairs)
    unmatched = to_list_array(
        to_struct_array(pair=pairs[misses], links=links[misses]),
        misses.searchsorted(offsets),
    )
    links[misses] = 0
    return [
        *(row_sums(links * values[indices], offsets) for values in (is_best, counts)),
        groups.listed(),
        unmatched,
    ]


def _sort_pairs_with_sentinel(
    pairs: np.ndarray, *values: np.ndarray
) -> list[np.ndarray]:
    """Sort the pairs along with their values, and append a sentinel greater than any pair."""
    order = np.argsort(pairs)
    return [
        np.append(pairs[order], np.iinfo(np.int64).max),
        *(np.pad(column[order], (0, 1)) for column in values),
    ]


def score_links(aligned: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Score each row against `count_links`: `n_best` counts its best-pair links and `count_sum` sums its link counts.

    Also adds `listed_groups`, the ids formatted like `a1,a2|b1;a3|b2,b3`. Rows without tokens get zeros and an empty
    string. Pairs missing from `link_counts`, such as those from another corpus, contribute nothing.
    """
    pair = (F.shiftleft(F.col("id_a").cast("long"), 32) + F.col("id_b")).alias("pair")
    counts = link_counts.select(pair, "count", "is_best")
    fits_in_broadcast = counts.count() <= BROADCAST_PAIRS
    frequent = (
        counts
        if fits_in_broadcast
        else counts.orderBy(F.desc("count")).limit(BROADCAST_PAIRS)
    )
    lookup = WorkerSingleton(
        aligned.sparkSession,
        _sort_pairs_with_sentinel,
        *(column.to_numpy() for column in frequent.toArrow()),
    )
    unmatched = temp_column_name()
    row_id = temp_column_name()
    rare_sums = temp_column_name()
    schema = f"n_best long, count_sum long, listed_groups string, {unmatched} array<struct<pair: long, links: long>>"
    scored = add_computed(
        aligned,
        schema,
        lambda alignments: _score_batch(lookup.get(), alignments),
        F.col("alignment"),
    )
    if fits_in_broadcast:
        return scored.drop(unmatched)

    # Frequent pairs were already scored from the broadcast, so this join has no hot keys.
    scored = materialize(
        scored.withColumn(row_id, F.monotonically_increasing_id()), compression="zstd"
    )
    terms = {"n_best": F.col("is_best").cast("long"), "count_sum": F.col("count")}
    sums = F.struct(
        *(F.sum(F.col("links") * term).alias(name) for name, term in terms.items())
    )
    rare_df = (
        scored.select(row_id, F.inline(unmatched))
        .join(counts, "pair")
        .groupBy(row_id)
        .agg(sums.alias(rare_sums))
    )
    totals = {
        name: F.col(name) + F.zeroifnull(F.col(rare_sums)[name]) for name in terms
    }
    return (
        scored.drop(unmatched)
        .join(rare_df, row_id, "left")
        .withColumns(totals)
        .drop(row_id, rare_sums)
    )


def align_and_score(
    documents: DataFrame, tokenizer_path: str, sentencepiece_path: str
) -> DataFrame:
    """Run `align_tokens`, then `score_links` with the link counts of the same documents.

    Each text is tokenized once and then dropped. Alignments are three times the size of their texts, so compute the
    result within `batches.limit_arrow_batch_size`.
    """
    aligned = align_tokens(documents, tokenizer_path, sentencepiece_path).drop("text")
    aligned = materialize(aligned, compression="zstd")
    return score_links(aligned, count_links(aligned))
