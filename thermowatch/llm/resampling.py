"""Select documents similar to a target dataset using importance resampling on hashed n-grams (Xie et al., 2023).

The corpus and the target each define a distribution over n-gram hash buckets. A document's weight is its log-likelihood
ratio under the two distributions. The Gumbel top-k trick then samples documents without replacement, in proportion to
the likelihood ratio. Values are fixed-point integers (thousandths of a nat), so summation order never affects results.
"""

import math
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermowatch.llm.batches import add_computed
from thermowatch.llm.columns import temp_column_name, sanitise_text
from thermowatch.sources.scratch import materialize

UNITS_PER_NAT = 1000
# Approximate chunk size for tokenizing a text.
CHUNK_BYTES = 2**18
# Bounded because per-bucket counts are collected to the driver and per-bucket log ratios are sent to every task.
MAX_BUCKETS = 2**22
# Lowercases A-Z and replaces non-alphanumeric ASCII bytes with spaces. Non-ASCII bytes are unchanged.
_NORMALIZATION_TABLE = bytes(
    value if value > 127 or chr(value).isalnum() else 32 for value in range(256)
).lower()
_PARTITION_SHIFT = 33


@dataclass(frozen=True)
class NgramFeatures:
    """Space-joined n-grams of `shortest` to `longest` words, hashed into buckets with CRC-32."""

    shortest: int = 1
    longest: int = 1
    buckets: int = 10_000

    def __post_init__(self):
        if not (
            1 <= self.shortest <= self.longest and 1 <= self.buckets <= MAX_BUCKETS
        ):
            raise ValueError(
                f"need 1 <= shortest <= longest, and 1 to {MAX_BUCKETS} buckets: {self}"
            )

    def of(self, text: bytes) -> Iterator[tuple[int, np.ndarray]]:
        """For each chunk of the text, yield its word count and the buckets of the n-grams that end in it."""
        normalized = text.translate(_NORMALIZATION_TABLE)
        start = 0
        carryover = []
        while start < len(normalized):
            end = normalized.find(b" ", start + CHUNK_BYTES) + 1 or len(normalized)
            words = carryover + normalized[start:end].split()
            checksums = np.fromiter(
                chain.from_iterable(self._checksums(words, len(carryover))), np.uint32
            )
            yield len(words) - len(carryover), checksums % self.buckets
            start = end
            carryover = words[max(len(words) - self.longest + 1, 0) :]

    def _checksums(self, words: list[bytes], earlier: int) -> Iterator[Iterator[int]]:
        """Yield checksums per n-gram length. Each n-gram's CRC seeds the (n+1)-gram's, which avoids joining words."""
        checksums = list(map(zlib.crc32, words))
        for length in range(1, self.longest + 1):
            if length > 1:
                checksums = list(
                    map(
                        zlib.crc32,
                        words[length - 1 :],
                        map(zlib.crc32, repeat(b" "), checksums),
                    )
                )
            if length >= self.shortest:
                yield islice(checksums, max(earlier - length + 1, 0), None)


def _text_bytes() -> Column:
    return sanitise_text().cast("binary")


def count_features(
    documents: DataFrame, features: NgramFeatures = NgramFeatures()
) -> Counter[int]:
    """Count features per bucket across all texts. Each task pre-aggregates to at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for text in chain.from_iterable(batch[0] for batch in batches):
            for _, buckets in features.of(text.as_py()):
                counts.update(buckets.tolist())
        yield pa.record_batch(
            {
                "bucket": pa.array(counts, pa.int32()),
                "n": pa.array(counts.values(), pa.int64()),
            }
        )

    partial_counts = documents.select(_text_bytes()).mapInArrow(
        count_partition, "bucket int, n long"
    )
    return Counter(dict(partial_counts.groupBy("bucket").sum("n").collect()))


def fit_log_ratios(
    documents: DataFrame, target: DataFrame, features: NgramFeatures = NgramFeatures()
) -> list[int]:
    """Return each bucket's log ratio of target probability to corpus probability, rounded down.

    Uses add-one smoothing, so either DataFrame may be empty.
    """
    corpus_freq = count_features(documents, features)
    target_freq = count_features(target, features)
    n_corpus = float(corpus_freq.total() + features.buckets)
    n_target = float(target_freq.total() + features.buckets)
    ratios = (
        (target_freq[i] + 1) * n_corpus / ((corpus_freq[i] + 1) * n_target)
        for i in range(features.buckets)
    )
    return [math.floor(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios]


def add_weights(
    documents: DataFrame,
    log_ratios: Sequence[int],
    features: NgramFeatures = NgramFeatures(),
) -> DataFrame:
    """Add `n_words`, `n_features` and `weight`, the sum of the log ratios over all feature occurrences."""
    lookup = np.array(log_ratios, np.int64)

    def compute_weights(texts: pa.Array) -> list:
        sums = np.zeros((3, len(texts)), np.int64)
        for row, text in enumerate(texts):
            for n_words, buckets in features.of(text.as_py()):
                sums[:, row] += n_words, len(buckets), lookup[buckets].sum()
        return list(sums)

    return add_computed(
        documents,
        "n_words long, n_features long, weight long",
        compute_weights,
        _text_bytes(),
    )


def _gumbel_noise(seed: int) -> Column:
    """Return Gumbel noise derived only from the seed and `doc_id`, so task retries are deterministic."""
    digest = F.sha2(
        F.concat(
            F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
        ),
        256,
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        2**32
    )
    return F.floor(-float(UNITS_PER_NAT) * F.log(-F.log(uniform)))


def sample_documents(
    weighted: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Add `score` and a 1-based `rank`, which is null outside the top `percent` of rows with at least `min_words`.

    Rows are range-partitioned, then sorted and numbered per partition. Only partition counts are collected.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must be from 0 to 100, not {percent}")
    scored = materialize(
        weighted.withColumn("score", F.col("weight") + _gumbel_noise(seed))
    )
    is_eligible = F.col("n_words") >= min_words
    row_id_col = temp_column_name()
    sort_keys = F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("n_words")
    ordered = (
        scored.filter(is_eligible)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    indexed = materialize(
        ordered.withColumn(row_id_col, F.monotonically_increasing_id())
    )

    partition_id = F.shiftright(row_id_col, _PARTITION_SHIFT)
    local_index = F.col(row_id_col) % 2**_PARTITION_SHIFT
    sizes = Counter(dict(indexed.groupBy(partition_id).count().collect()))
    partition_offsets = np.fromiter(
        accumulate((sizes[i] for i in range(max(sizes, default=0))), initial=0),
        np.int64,
    )
    rank = F.get(F.lit(partition_offsets), partition_id.cast("int")) + local_index + 1
    ranked = indexed.withColumn(
        "rank", F.when(rank <= percent * sizes.total() // 100, rank)
    ).drop(row_id_col)
    return ranked.union(
        scored.filter(~is_eligible).withColumn("rank", F.lit(None).cast("long"))
    )


def resample_documents(
    documents: DataFrame,
    target: DataFrame,
    features: NgramFeatures = NgramFeatures(),
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_features`, `weight`, `score` and `rank` (null unless sampled) for each document.

    Words are sequences of ASCII alphanumerics and non-ASCII characters, with A-Z lowercased. Null or empty texts have
    no words and zero weight. Very long texts are tokenized in chunks. Duplicate rows are counted and ranked separately.
    Ties are broken by ascending id, nulls last, and a null id gets the same noise as an empty id. Empty input returns
    no rows, and an empty target gives a uniform target distribution. Other columns are dropped; to preserve them, use
    `add_weights` and `sample_documents`.
    """
    weighted = add_weights(
        documents.select("doc_id", "text"),
        fit_log_ratios(documents, target, features),
        features,
    )
    return sample_documents(weighted.drop("text"), percent, min_words, seed)
