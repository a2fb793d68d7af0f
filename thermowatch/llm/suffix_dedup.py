"""Exact substring deduplication: remove bytes repeated from earlier documents using a distributed suffix merge sort.

1. Choose splitters from a bounded sample of windows to partition the suffixes into balanced ranges.
2. Each task sorts the `suffixes` of its texts in blocks, splits the blocks at the splitters, and front-codes them.
3. Spark shuffles these runs. `loser_trees` merges the runs of each range, reusing the longest common prefix (LCP)
   lengths from the front coding and producing those of the merged run.
4. Adjacent suffixes with a long LCP identify duplicates. Their spans are joined back to the texts and removed.

At every stage, starting with the block sort, only a suffix's occurrences with the smallest id are forwarded; the rest
are resolved to spans. A merge therefore handles one string per run, however many duplicates there are. If the number of
ranges exceeds the fan-out, runs are merged and split again over multiple shuffle levels, which keeps them long.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermowatch.llm.arrays import (
    coverage_mask,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_binary,
    row_sums,
    find_runs,
    to_struct_array,
    unpack_binary,
)
from thermowatch.llm.batches import add_computed
from thermowatch.llm.columns import SPANS_TYPE, temp_column_name
from thermowatch.llm.loser_trees import merge_runs
from thermowatch.llm.sparse_joins import sparse_left_join
from thermowatch.llm.string_runs import (
    Runs,
    front_code,
    front_decode,
    pack_records,
    sort_strings,
    unpack_records,
)
from thermowatch.llm.suffixes import (
    SuffixLayout,
    min_id_per_group,
    range_numbers,
    suffix_extents,
    repeated_extents,
)
from thermowatch.sources.scratch import materialize, eager_shuffle_cleanup

# One occurrence of a suffix. `twin` distinguishes different texts with the same id.
_OCCURRENCE = np.dtype(
    [("doc_id", "<i8"), ("twin", "<i8"), ("anchor", "<i4"), ("suffix", "<i4")]
)
_SPAN = np.dtype([("doc_id", "<i8"), ("twin", "<i8"), ("start", "<i4"), ("end", "<i4")])
# Each packet is routed to one merge `node`. It contains either a run and its occurrences, or resolved spans.
_PACKET_SCHEMA = "node int, lengths binary, rests binary, places binary, spans binary"
_PAYLOAD_COLUMNS = ("lengths", "rests", "places", "spans")


@dataclass(frozen=True)
class SortSizes:
    """Tuning parameters for the distributed sort. They do not affect results."""

    # Suffixes a task sorts at a time. Each needs about 500 bytes of memory.
    block_suffixes: int = 2**18
    # Approximate bytes of input text per suffix range.
    range_bytes: int = 2**22
    # Maximum number of parts a run is split into per shuffle level.
    fan_out: int = 4096
    samples_per_range: int = 64
    # Maximum number of windows collected to the driver. One in 64 is sent to the tasks as a splitter.
    most_samples: int = 2**20

    def __post_init__(self):
        if min(vars(self).values()) < 1 or self.fan_out < 2:
            raise ValueError(
                f"all sizes must be positive, and fan_out at least 2: {self}"
            )


def _fit_layout(
    texts: DataFrame,
    n_windows: int,
    min_bytes: int,
    n_partitions: int,
    sizes: SortSizes,
) -> SuffixLayout:
    """Fit the layout to windows sampled at a fixed step, starting from a hash-based offset in each text."""
    n_ranges = max(math.ceil(n_windows / sizes.range_bytes), n_partitions)
    step = max(
        math.ceil(
            n_windows / min(n_ranges * sizes.samples_per_range, sizes.most_samples)
        ),
        1,
    )
    first = F.pmod(F.xxhash64("doc_id", "twin"), F.lit(step)) + 1
    last = F.length("text") - min_bytes + 1
    starts = texts.filter(first <= last).select(
        "text", F.sequence(first, last, F.lit(step)).alias("places")
    )
    sample = starts.select(
        F.explode(
            F.transform(
                "places", lambda i: F.substring("text", i.cast("int"), min_bytes)
            )
        )
    )
    distinct_windows = (
        sample.distinct().limit(sizes.most_samples).toArrow()[0].combine_chunks()
    )
    return SuffixLayout(min_bytes).fitted(
        distinct_windows, n_ranges, sizes.samples_per_range
    )


def _build_spans(
    occurrences: np.ndarray, n_before: np.ndarray, n_after: np.ndarray
) -> np.ndarray:
    spans = np.empty(len(occurrences), _SPAN)
    spans["doc_id"], spans["twin"] = occurrences["doc_id"], occurrences["twin"]
    spans["start"], spans["end"] = (
        occurrences["anchor"] - n_before,
        occurrences["anchor"] + n_after,
    )
    return spans


def _resolve_duplicates(
    run: Runs, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's occurrences with the smallest `doc_id`, and removal spans for all the others."""
    is_duplicate = (
        entries["doc_id"]
        > min_id_per_group(entries["suffix"], entries["doc_id"])[entries["suffix"]]
    )
    duplicates = entries[is_duplicate]
    return entries[~is_duplicate], _build_spans(
        duplicates, *suffix_extents(run.strings[duplicates["suffix"]])
    )


def _build_packets(
    nodes: np.ndarray | list[int], **payloads: list[bytes]
) -> pa.RecordBatch:
    columns = {
        name: pa.array(payloads.get(name, [None] * len(nodes)), pa.binary())
        for name in _PAYLOAD_COLUMNS
    }
    return pa.record_batch({"node": pa.array(nodes, pa.int32()), **columns})


def _build_run_packets(
    run: Runs, occurrences: np.ndarray, sender_id: int, stride: int
) -> pa.RecordBatch:
    """Split a run every `stride` ranges and route each part to one of its `stride` nodes, chosen by `sender_id`."""
    part_ids = range_numbers(run.strings) // stride
    offsets = np.append(np.flatnonzero(np.diff(part_ids, prepend=-1)), len(part_ids))
    lengths, suffix_bytes = front_code(run.cut(offsets))
    occurrences = occurrences[np.argsort(occurrences["suffix"])]
    boundaries = occurrences["suffix"].searchsorted(offsets)
    occurrences["suffix"] = np.diff(occurrences["suffix"], prepend=-1)
    nodes = part_ids[offsets[:-1]] * stride + sender_id % stride
    return _build_packets(
        nodes,
        lengths=lengths,
        rests=suffix_bytes,
        places=pack_records(occurrences, boundaries),
    )


def _build_span_packet(spans: np.ndarray, node: int) -> pa.RecordBatch:
    return _build_packets([node], spans=pack_records(spans, [0, len(spans)]))


def _iter_suffix_blocks(
    batches: Iterator[pa.RecordBatch], layout: SuffixLayout, size: int
) -> Iterator[list[np.ndarray]]:
    """Yield a partition's suffixes and their occurrences in blocks of about `size`."""
    buffer, count = [], 0
    for batch in batches:
        offsets = unpack_binary(batch["text"])[1]
        for suffixes, anchors in layout.suffixes(batch["text"]):
            idx = offsets.searchsorted(anchors, "right") - 1
            occurrences = np.zeros(len(anchors), _OCCURRENCE)
            occurrences["doc_id"], occurrences["twin"] = (
                batch["doc_id"].to_numpy()[idx],
                batch["twin"].to_numpy()[idx],
            )
            occurrences["anchor"] = anchors - offsets[idx]
            buffer.append((suffixes, occurrences))
            if (count := count + len(occurrences)) >= size:
                block = list(map(np.concatenate, zip(*buffer)))
                buffer = []
                count = 0
                yield block
    if count:
        yield list(map(np.concatenate, zip(*buffer)))


def _sort_blocks(
    layout: SuffixLayout, size: int, stride: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for suffixes, occurrences in _iter_suffix_blocks(batches, layout, size):
        sender_id = xxhash.xxh32_intdigest(occurrences[:1].tobytes())
        run, occurrences["suffix"] = sort_strings(suffixes)
        occurrences, spans = _resolve_duplicates(run, occurrences)
        yield _build_run_packets(run, occurrences, sender_id, stride)
        yield _build_span_packet(spans, sender_id % layout.ranges)


def _merge_packets(
    packets: pa.Table, layout: SuffixLayout
) -> tuple[Runs, np.ndarray, np.ndarray]:
    """Merge a node's packets. Return the merged run, its occurrences, and the spans resolved so far."""
    lengths, suffix_bytes, occurrences, spans = (
        packets[name].drop_null().to_pylist() for name in _PAYLOAD_COLUMNS
    )
    run, merged_indices = merge_runs(front_decode(lengths, suffix_bytes, layout.width))
    occurrences = unpack_records(occurrences, _OCCURRENCE)[0]
    occurrences["suffix"] = merged_indices[np.cumsum(occurrences["suffix"]) - 1]
    occurrences, duplicate_spans = _resolve_duplicates(run, occurrences)
    return (
        run,
        occurrences,
        np.concatenate([unpack_records(spans, _SPAN)[0], duplicate_spans]),
    )


def _repeated_spans(
    texts: DataFrame, layout: SuffixLayout, n_partitions: int, sizes: SortSizes
) -> DataFrame:
    """Return possibly overlapping spans that together cover the bytes to remove."""
    strides = [1]
    while strides[0] * sizes.fan_out < layout.ranges:
        strides.insert(0, strides[0] * sizes.fan_out)

    def add_merge_level(df: DataFrame, stride: int) -> DataFrame:
        def merge_and_split(group: pa.Table) -> pa.Table:
            node, (run, entries, spans) = group["node"][0].as_py(), _merge_packets(
                group, layout
            )
            return pa.Table.from_batches(
                [
                    _build_run_packets(run, entries, node, stride),
                    _build_span_packet(spans, node),
                ]
            )

        return (
            df.repartitionById(n_partitions, "node")
            .groupBy("node")
            .applyInArrow(merge_and_split, _PACKET_SCHEMA)
        )

    def merge_and_find_spans(group: pa.Table) -> pa.Table:
        run, entries, spans = _merge_packets(group, layout)
        n_before, n_after = repeated_extents(
            run, min_id_per_group(entries["suffix"], entries["doc_id"]), layout
        )
        entries = entries[n_after[entries["suffix"]] > 0]
        spans = np.concatenate(
            [
                spans,
                _build_spans(
                    entries, n_before[entries["suffix"]], n_after[entries["suffix"]]
                ),
            ]
        )
        return pa.table({name: spans[name] for name in _SPAN.names})

    # Sort within partitions so that a retried task builds the same blocks and emits the same packets.
    sort_blocks = partial(_sort_blocks, layout, sizes.block_suffixes, strides[0])
    packets = texts.sortWithinPartitions("doc_id", "twin").mapInArrow(
        sort_blocks, _PACKET_SCHEMA
    )
    for stride in strides[1:]:
        packets = add_merge_level(packets, stride)
    packets_by_node = packets.repartitionById(n_partitions, "node").groupBy("node")
    return packets_by_node.applyInArrow(
        merge_and_find_spans, "doc_id long, twin long, start int, end int"
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> list:
    data, offsets = unpack_binary(texts)
    text_starts = np.repeat(offsets[:-1], spans.value_lengths().fill_null(0).to_numpy())
    starts, ends = (
        text_starts + bounds.to_numpy() for bounds in spans.flatten().flatten()
    )
    is_removed = coverage_mask(starts, ends, len(data))
    starts, ends = find_runs(is_removed, offsets)
    span_offsets = starts.searchsorted(offsets)
    text_starts, n_removed = offsets[offsets_to_row_indices(span_offsets)], row_sums(
        ends - starts, span_offsets
    )
    merged = to_list_array(
        to_struct_array(start=starts - text_starts, end=ends - text_starts),
        span_offsets,
    )
    return [
        np.diff(offsets),
        n_removed,
        merged,
        pack_binary(data[~is_removed], offsets - lengths_to_offsets(n_removed)),
    ]


def _text_bytes() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = 50, sizes: SortSizes = SortSizes()
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` that also occurs in a document with a smaller id.

    Adds `n_bytes`, `n_removed`, the maximal `removed_spans` (as UTF-8 byte offsets) and `kept_bytes`. `kept_bytes` may
    be invalid UTF-8, since a duplicate can start or end mid-character. Substrings are matched against the original
    input and never cross document boundaries. Repetition within a single document is preserved.

    Null texts are treated as empty, and texts shorter than `min_bytes` are unchanged. Rows with the same id, including
    duplicate rows, are not deduplicated against each other. Rows with a null id are excluded from matching. A very long
    text is sorted in bounded blocks, but a single task removes its spans, using about ten times its size in memory.
    Empty input returns no rows. Other columns pass through unless their names collide with the output columns.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be positive, not {min_bytes}")
    spark = documents.sparkSession
    doc_id = F.col("doc_id").cast("long")
    keyed = documents.filter(doc_id.isNotNull())
    doc_windows = F.greatest(F.length(_text_bytes()) - min_bytes + 1, F.lit(0))
    n_windows, has_dup_ids = keyed.agg(
        F.zeroifnull(F.sum(doc_windows)), F.count("*") > F.count_distinct(doc_id)
    ).first()
    # Unique ids already identify each text, so `twin` can be a constant that compresses away in the packets.
    id_cols = doc_id.alias("doc_id"), (
        F.xxhash64(_text_bytes()) if has_dup_ids else F.lit(0).cast("long")
    ).alias("twin")
    texts = keyed.select(*id_cols, _text_bytes().alias("text"))

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spans = _repeated_spans(
        texts,
        _fit_layout(texts, n_windows, min_bytes, n_partitions, sizes),
        n_partitions,
        sizes,
    )
    join_key = temp_column_name()
    spans_col = temp_column_name()
    spans_by_text = spans.groupBy("doc_id", "twin").agg(
        F.collect_list(F.struct("start", "end")).alias(spans_col)
    )
    with eager_shuffle_cleanup(spark):
        spans_by_text = materialize(
            spans_by_text.select(F.struct("doc_id", "twin").alias(join_key), spans_col)
        )
    with_spans = sparse_left_join(
        documents.withColumn(join_key, F.struct(*id_cols)), spans_by_text, join_key
    )
    schema = (
        f"n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept_bytes binary"
    )
    return add_computed(
        with_spans, schema, _remove_spans, _text_bytes(), F.col(spans_col)
    ).drop(join_key, spans_col)
