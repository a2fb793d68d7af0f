"""Train a hashed maximum-entropy language model on a corpus, and score documents by their probability under it.

Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended. Each token is identified by a
64-bit hash, which is also used in the context features of subsequent tokens. As prediction targets, the most frequent
tokens each get a dedicated `maxent` slot. The rest are bucketed into shared slots by their first and last letters, and
are also predicted from context within the slot, using a subtree whose depth depends on the vocabulary size. A token's
mass is its count plus one. Each shared slot reserves one extra count for out-of-vocabulary tokens, and tokens that
hash to the same leaf split its probability by their counts.

Token counts are stored in a table that grows with the corpus. A fixed number of the most frequent are broadcast and
the rest are joined, so that common words do not cause join skew.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermowatch.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    row_sums,
    to_struct_array,
)
from thermowatch.llm.batches import (
    WorkerSingleton,
    add_computed,
    flat_map,
    split_batches,
)
from thermowatch.llm.columns import sanitise_text
from thermowatch.llm.maxent import (
    SLOTS,
    Classes,
    Softmax,
    gradient_step,
    slot_depths,
    apply_gradient_step,
    weights_shape,
)
from thermowatch.llm.words import Words
from thermowatch.sources.scratch import materialize

_END_TOKEN = 0
_DEDICATED_SLOTS = SLOTS // 2
_WEIGHTS_PER_BLOCK = 2**11
_MIN_TABLE_BITS = 11
# A task's partial sums can be as large as the model, so each task reads at least _TOKENS_PER_TASK tokens. The sums are
# accumulated in single precision, so they are flushed after about _TOKENS_PER_SUM tokens.
_TOKENS_PER_TASK = 2**21
_TOKENS_PER_SUM = 2**24


@dataclass(frozen=True)
class Training:
    """Hyperparameters for `train_language_model`."""

    # Number of mini-batches to split the documents into. Each is used once, for one gradient update.
    updates: int = 4
    rate: float = 0.33
    damping: float = 2.5
    # The weight table for each feature and level grows with the corpus, up to 2 ** table_bits. At 16 they total 14 MB.
    table_bits: int = 16
    # The class tree grows with the vocabulary, up to this many leaves, which are broadcast at 6 bytes each.
    most_leaves: int = 2**22
    # Maximum number of token counts to broadcast, at 18 bytes each. Does not affect scores.
    broadcast_tokens: int = 2**19


@dataclass(frozen=True)
class LanguageModel:
    """Model returned by `train_language_model`."""

    # One row per distinct training `token`, with its `count`.
    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    # The `token` and `count` of the most frequent tokens, in descending order of count.
    frequent: pa.Table
    classes: Classes
    weights: np.ndarray


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token hashes, token shapes (a hash of the first byte and last two bytes) and per-text offsets."""
    words = Words(texts)
    positions = (words.starts, np.maximum(words.ends - 2, words.starts), words.ends - 1)
    first, second_last, last = (
        words.data[position].astype(np.uint64) for position in positions
    )
    shapes = (mix64(first << 16 | second_last << 8 | last) >> 49).astype(np.int16)
    tokens = np.insert(words.hashes.view(np.int64), words.offsets[1:], _END_TOKEN)
    return (
        tokens,
        np.insert(shapes, words.offsets[1:], 0),
        words.offsets + np.arange(len(words.offsets)),
    )


class _Predictor:
    """The part of the model that is broadcast to executors."""

    def __init__(
        self, frequent: pa.Table, classes: dict[str, np.ndarray], weights: np.ndarray
    ):
        self._ranks = pd.Index(frequent["token"].to_numpy())
        self._counts = np.append(frequent["count"].to_numpy(), 0)
        self._own_slots = min(len(frequent), _DEDICATED_SLOTS)
        self._classes = Classes(**classes)
        self._softmax = Softmax(self._classes, weights)

    def _slots(self, ranks: np.ndarray, shapes: np.ndarray) -> np.ndarray:
        shared_slots = self._own_slots + shapes % (SLOTS - self._own_slots)
        return np.where((ranks >= 0) & (ranks < self._own_slots), ranks, shared_slots)

    def add_errors(self, texts: pa.Array, errors: np.ndarray) -> int:
        tokens, shapes, offsets = _tokenize(texts)
        self._softmax.add_errors(
            self._slots(self._ranks.get_indexer(tokens), shapes),
            tokens,
            offsets,
            errors,
        )
        return len(tokens)

    def score(self, texts: pa.Array) -> list:
        """Return partial sums per text, treating `rare` tokens, whose counts are not broadcast, as out-of-vocabulary.

        Each rare token is returned with its `gain`, the per-count score correction to apply if it was seen in training.
        """
        tokens, shapes, offsets = _tokenize(texts)
        ranks = self._ranks.get_indexer(tokens)
        slots = self._slots(ranks, shapes)
        is_rare = ranks < 0
        slot_log_probs, leaf_log_probs = self._softmax.log10_chances(
            slots, tokens, offsets
        )
        slot_mass = self._classes.slot_masses[slots]
        leaves = self._classes.leaves(slots, tokens)
        seen_mass = slot_mass - (slots >= self._own_slots)
        leaf_mass = self._classes.leaf_masses[leaves]
        gains = leaf_log_probs + np.log10(
            np.maximum(seen_mass, 1) / np.maximum(leaf_mass, 1)
        )
        terms = np.log10(self._counts[ranks] + 1.0), slot_log_probs - np.log10(
            slot_mass
        ) + np.where(is_rare, 0, gains)
        n_rare = row_sums(is_rare, offsets)
        rare = to_struct_array(token=tokens[is_rare], gain=gains[is_rare])
        sums = [row_sums(term, offsets) for term in terms]
        return [
            np.diff(offsets),
            np.diff(offsets) - n_rare,
            *sums,
            to_list_array(rare, lengths_to_offsets(n_rare)),
        ]


def _count_tokens(texts: pa.Array) -> list:
    tokens, shapes, _ = _tokenize(texts)
    codes, distinct_tokens = pd.factorize(tokens)
    distinct_shapes = np.empty(len(distinct_tokens), shapes.dtype)
    distinct_shapes[codes] = shapes
    return [distinct_tokens, distinct_shapes, np.bincount(codes)]


def _most_frequent_tokens(counts_df: DataFrame, limit: int) -> pa.Table:
    """Return up to `limit` tokens by descending count, but always include those that get a dedicated slot.

    A top-k of that size would send nearly all tokens through one task, so a count histogram sets a threshold instead.
    """
    bucket = F.floor(8 * F.log2("count"))
    histogram = sorted(
        counts_df.groupBy(bucket).agg(F.count("*")).collect(), reverse=True
    )
    cumulative_counts = list(accumulate(n_tokens for _, n_tokens in histogram))
    n_buckets = bisect_right(cumulative_counts, limit)
    if not n_buckets or cumulative_counts[n_buckets - 1] < _DEDICATED_SLOTS:
        return (
            counts_df.orderBy(F.desc("count"), "token")
            .limit(_DEDICATED_SLOTS)
            .toArrow()
        )
    above_threshold = counts_df.where(bucket >= histogram[n_buckets - 1][0]).toArrow()
    return above_threshold.sort_by([("count", "descending"), ("token", "ascending")])


def _build_token_classes(
    counts_df: DataFrame, dedicated: pa.Table, max_leaves: int
) -> Classes:
    """Build the class tree for tokens in `dedicated` and shared slots. Collects one row per leaf to the driver."""
    spark = counts_df.sparkSession
    mass = F.sum(F.col("count") + 1)
    shared_df = counts_df.join(
        F.broadcast(spark.createDataFrame(dedicated.select(["token"]))),
        "token",
        "left_anti",
    )
    slot = len(dedicated) + F.col("shape") % (SLOTS - len(dedicated))

    def aggregate_to_dense(
        df: DataFrame, index_col: Column, size: int, *agg_exprs: Column
    ) -> list[np.ndarray]:
        indices, *columns = map(
            np.asarray, df.groupBy(index_col.cast("int")).agg(*agg_exprs).toArrow()
        )
        dense = [np.zeros(size, column.dtype) for column in columns]
        for values, column in zip(dense, columns):
            values[indices] = column
        dense[0][: len(dedicated)] = dedicated["count"].to_numpy() + 1
        return dense

    seen_masses, distinct_counts = aggregate_to_dense(
        shared_df, slot, SLOTS, mass, F.count("*")
    )
    depths = slot_depths(distinct_counts, max_leaves)
    layout = pa.table(
        {
            "slot": np.arange(SLOTS),
            "first": lengths_to_offsets(2**depths)[:-1],
            "mask": 2**depths - 1,
        }
    )
    with_layout_df = shared_df.join(
        F.broadcast(spark.createDataFrame(layout)), slot == F.col("slot")
    )
    leaf = F.col("first") + F.col("token").bitwiseAND(F.col("mask"))
    (leaf_masses,) = aggregate_to_dense(
        with_layout_df, leaf, (2**depths).sum(), mass.cast("float")
    )
    return Classes.of(
        seen_masses + 1.0 * (np.arange(SLOTS) >= len(dedicated)), depths, leaf_masses
    )


def _to_bfloat16_bytes(values: np.ndarray) -> bytes:
    """Round float32 values to bfloat16 bytes, preserving the full range and two to three significant digits."""
    return ((values.view("<u4") + 0x8000) >> 16).astype("<u2").tobytes()


def _gradient_steps(
    texts: DataFrame,
    predictor: WorkerSingleton[_Predictor],
    shape: tuple,
    config: Training,
) -> DataFrame:
    """Compute the `step` for each `block` of weights. Tasks emit sparse partial sums, which are shuffled by block."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_iter = split_batches(batches)
        for batch in batch_iter:
            errors = np.zeros((*shape, 2), np.float32)
            n_tokens = predictor.get().add_errors(batch["text"], errors)
            while (
                n_tokens < _TOKENS_PER_SUM
                and (batch := next(batch_iter, None)) is not None
            ):
                n_tokens += predictor.get().add_errors(batch["text"], errors)
            rows = []
            for block, (negative, positive) in enumerate(
                errors.reshape(-1, _WEIGHTS_PER_BLOCK, 2).transpose(0, 2, 1)
            ):
                is_nonzero = negative + positive > 0
                sums = np.stack([positive - negative, positive + negative]).compress(
                    is_nonzero, axis=1
                )
                rows.append(
                    (block, np.packbits(is_nonzero).tobytes(), _to_bfloat16_bytes(sums))
                )
            yield pa.record_batch(
                list(map(list, zip(*rows))), names=["block", "touched", "sums"]
            )

    def reduce_to_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros((2, _WEIGHTS_PER_BLOCK)))
        for batch in batches:
            for block, bitmap, sums in zip(
                batch["block"].to_pylist(), batch["touched"], batch["sums"]
            ):
                indices = np.flatnonzero(
                    np.unpackbits(np.frombuffer(bitmap.as_buffer(), np.uint8))
                )
                values = (
                    np.frombuffer(sums.as_buffer(), "<u2").astype("<u4") << 16
                ).view("<f4")
                for total, partial_sum in zip(totals[block], values.reshape(2, -1)):
                    total[indices] += partial_sum
        steps = (
            gradient_step(*sums, config.rate, config.damping)
            for sums in totals.values()
        )
        packed = pa.array(
            [step.astype(np.float16).tobytes() for step in steps], pa.binary()
        )
        yield pa.record_batch(
            {"block": pa.array(list(totals), pa.int64()), "step": packed}
        )

    partial_sums_df = texts.mapInArrow(
        compute_partial_sums, "block long, touched binary, sums binary"
    )
    return partial_sums_df.repartition("block").mapInArrow(
        reduce_to_steps, "block long, step binary"
    )


def train_language_model(
    documents: DataFrame, config: Training = Training()
) -> LanguageModel:
    """Count the tokens in all documents, then train the weights for one epoch.

    A null or empty text is a single end token, long texts are not truncated, and duplicate rows each count.
    Empty input gives a uniform distribution over slots. The counts table persists until the Spark application ends.
    """
    spark = documents.sparkSession
    texts_df = documents.select(sanitise_text().alias("text"))
    by_token = flat_map(
        texts_df, "token long, shape short, count long", _count_tokens
    ).groupBy("token")
    counts_df = materialize(
        by_token.agg(F.min("shape").alias("shape"), F.sum("count").alias("count"))
    )
    n_tokens, n_distinct = counts_df.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    frequent = _most_frequent_tokens(counts_df, config.broadcast_tokens)
    dedicated = frequent.take(np.arange(min(len(frequent), _DEDICATED_SLOTS)))
    classes = _build_token_classes(counts_df, dedicated, config.most_leaves)

    table_bits = max(
        min((4 * n_tokens).bit_length(), config.table_bits), _MIN_TABLE_BITS
    )
    weights = np.zeros(weights_shape(table_bits), np.float16)
    tokens_per_update = n_tokens // config.updates
    parallelism = min(
        tokens_per_update // _TOKENS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    n_partitions = max(parallelism, tokens_per_update // _TOKENS_PER_SUM + 1)
    for batch_id in range(config.updates):
        in_batch = (
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(config.updates)) == batch_id
        )
        predictor = WorkerSingleton(
            spark, _Predictor, dedicated, vars(classes) | {"leaf_masses": None}, weights
        )
        batch_df = (
            documents.where(in_batch)
            .select(sanitise_text().alias("text"))
            .coalesce(n_partitions)
        )
        for block, step in _gradient_steps(
            batch_df, predictor, weights.shape, config
        ).collect():
            apply_gradient_step(
                weights.reshape(-1, _WEIGHTS_PER_BLOCK)[block],
                np.frombuffer(step, np.float16),
            )
        predictor.release()
    return LanguageModel(
        counts_df.drop("shape"), n_tokens, n_distinct, frequent, classes, weights
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per document, with only the columns `doc_id`, `n_tokens`, `n_known`, `base_score` and `score`.

    `n_known` is the number of tokens seen in training. `score` is the text's log10 probability under the model, and
    `base_score` is the same under a unigram model with add-one smoothing. A null or empty text is a single end token.
    Each row is scored independently and without truncation, even if its id is null or duplicated. Empty input
    returns no rows.
    """
    predictor = WorkerSingleton(
        documents.sparkSession,
        _Predictor,
        model.frequent,
        vars(model.classes),
        model.weights,
    )
    sums_df = add_computed(
        documents.select("doc_id", "text"),
        "n_tokens long, n_frequent long, log_counts double, per_count double, "
        "rare array<struct<token: long, gain: double>>",
        lambda texts: predictor.get().score(texts),
    )
    sums_df = materialize(
        sums_df.drop("text").withColumn("row", F.monotonically_increasing_id())
    )
    rare_sums_df = (
        sums_df.select("row", F.inline("rare"))
        .join(model.counts, "token")
        .groupBy("row")
        .agg(F.count("*"), F.sum(F.log10(F.col("count") + 1)), F.sum("gain"))
        .toDF("row", "n_rare", "rare_log_counts", "rare_gains")
    )
    log_counts = F.col("log_counts") + F.zeroifnull("rare_log_counts")
    log_total = math.log10(model.train_tokens + model.distinct_tokens + 1)
    return sums_df.join(rare_sums_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.zeroifnull("n_rare")).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("per_count") + F.zeroifnull("rare_gains")).alias("score"),
    )
