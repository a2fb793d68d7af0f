"""Identify the language of each document, and of each span in a mixed-language document.

A word's script determines its candidate languages, which are scored by naive Bayes on character n-grams.
Viterbi decoding then labels the words of each text, applying a penalty for every language switch.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermowatch.llm.arrays import (
    to_list_array,
    offsets_to_row_indices,
    row_sums,
    find_runs,
    to_struct_array,
)
from thermowatch.llm.batches import (
    BATCH_BYTES,
    WorkerSingleton,
    add_computed,
    split_batches,
)
from thermowatch.llm.columns import sanitise_text
from thermowatch.llm.scripts import (
    GRAM_ORDERS,
    SCRIPT_COUNT,
    ScriptWords,
    character_table,
)
from thermowatch.llm.viterbi import viterbi_decode

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 10_000
MAX_LANGUAGES = 256
GRAM_BITS = 17
# A language is a candidate for a script if at least this fraction of its training words use that script.
MIN_SCRIPT_SHARE = 0.02
# In nats: the penalty for switching language, and the cap on one word's evidence against a candidate language.
# These stop a single name or loanword from forming its own span, unless it is in a different script.
SWITCH_PENALTY = 12.0
MAX_WORD_EVIDENCE = 8.0

# Above this many languages, the batch size shrinks proportionally, since each word has one score per language.
_LANGUAGES_PER_BATCH = 4
_SMOOTHING = 0.05
_STEPS_PER_NAT = 256
_EXCLUDED_SCORE = -(2**28)


@dataclass(frozen=True)
class LanguageProfiles:
    """Model returned by `train_language_profiles`. Its size depends only on the number of languages."""

    languages: list[str]
    # [n-gram bucket, language]: log-likelihood ratio of the n-gram in this language versus the average language.
    weights: np.ndarray
    # [script, language]: whether the language is written in the script.
    candidates: np.ndarray
    characters: np.ndarray


def _count_features(sample: DataFrame) -> DataFrame:
    """Return the `count` of each `feature` per `language`. Features are the n-gram buckets, then one per script."""
    char_table_bc = sample.sparkSession.sparkContext.broadcast(character_table())

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(2**GRAM_BITS + SCRIPT_COUNT, np.int64))
        for batch in split_batches(batches):
            for language in pc.unique(batch["language"]):
                words = ScriptWords(
                    batch["text"].filter(pc.equal(batch["language"], language)),
                    char_table_bc.value,
                )
                buckets, offsets = words.grams(GRAM_BITS)
                form_counts = np.bincount(words.forms)
                counts = totals[language.as_py()]
                np.add.at(
                    counts,
                    buckets.ravel(),
                    np.tile(np.repeat(form_counts, np.diff(offsets)), GRAM_ORDERS),
                )
                np.add.at(counts[2**GRAM_BITS :], words.form_scripts, form_counts)
        for language, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "language": np.full(len(seen), language),
                    "feature": seen,
                    "count": counts[seen],
                }
            )

    partial_counts_df = sample.mapInArrow(
        count_partition, "language long, feature long, count long"
    )
    return partial_counts_df.groupBy("language", "feature").agg(
        F.sum("count").alias("count")
    )


def train_language_profiles(
    labelled_df: DataFrame, documents_per_language: int = DOCUMENTS_PER_LANGUAGE
) -> LanguageProfiles:
    """Train language profiles on rows with a non-null `lang` and at least one letter in `text`.

    Languages with more than `documents_per_language` rows are downsampled to about that many, using a hash of the
    id and text. The language prior is uniform. Raises `ValueError` if there are more than `MAX_LANGUAGES` labels.
    """
    train_df = labelled_df.select(
        "doc_id", sanitise_text().alias("text"), F.col("lang").cast("string")
    )
    train_df = train_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sample_key = F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**53)) / 2**53
    label_stats = (
        train_df.groupBy("lang")
        .agg(F.count("*"), F.min(sample_key))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(label_stats) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values")
    languages = [language for language, _, _ in label_stats]
    counts = np.zeros((2**GRAM_BITS + SCRIPT_COUNT, len(languages)))
    if languages:
        # Sample at least one text per language, even if nearly all of its rows are duplicates of a single row.
        fractions = [
            max(documents_per_language / n_rows, min_key)
            for _, n_rows, min_key in label_stats
        ]
        indexed_df = train_df.select(
            "text",
            (F.array_position(F.lit(languages), F.col("lang")) - 1).alias("language"),
        )
        features = _count_features(
            indexed_df.filter(sample_key <= F.lit(fractions)[F.col("language")])
        ).toArrow()
        counts[features["feature"].to_numpy(), features["language"].to_numpy()] = (
            features["count"].to_numpy()
        )

    counts[0] = 0
    ngrams, scripts = (
        part / np.maximum(part.sum(axis=0), 1)
        for part in np.split(counts, [2**GRAM_BITS])
    )
    pooled = ngrams.sum(axis=1, keepdims=True)
    ratios = np.divide(
        ngrams * len(languages), pooled, out=np.ones_like(ngrams), where=pooled > 0
    )
    # Each character contributes one n-gram per order, so divide by the number of orders to count it once.
    weights = np.log(_SMOOTHING + (1 - _SMOOTHING) * ratios) / GRAM_ORDERS
    return LanguageProfiles(
        languages,
        weights.astype(np.float32),
        scripts >= MIN_SCRIPT_SHARE,
        character_table(),
    )


def _score_word_forms(words: ScriptWords, profiles: LanguageProfiles) -> np.ndarray:
    """Return quantised [form, language] scores. A word form in an unknown script scores 0 for every language."""
    candidates = profiles.candidates[words.form_scripts]
    scores = np.where(candidates, words.form_scores(profiles.weights), _EXCLUDED_SCORE)
    evidence = np.maximum(
        scores - scores.max(axis=1, keepdims=True), -MAX_WORD_EVIDENCE
    )
    quantised = np.where(
        candidates, np.rint(evidence * _STEPS_PER_NAT).astype(np.int32), _EXCLUDED_SCORE
    )
    return quantised * candidates.any(axis=1, keepdims=True)


def _narrowed(profiles: LanguageProfiles, scripts: np.ndarray) -> LanguageProfiles:
    """Filter the profiles to languages written in any of `scripts`, plus the first language as a fallback."""
    language_ids = np.union1d(
        np.flatnonzero(profiles.candidates[np.unique(scripts)].any(axis=0)), [0]
    )
    if len(language_ids) == len(profiles.languages):
        return profiles
    columns = {
        name: getattr(profiles, name).take(language_ids, axis=1)
        for name in ("weights", "candidates")
    }
    return replace(
        profiles, languages=[profiles.languages[idx] for idx in language_ids], **columns
    )


def _identify_batch(
    texts: pa.Array, profiles: LanguageProfiles, switch_penalty: float
) -> list:
    if not profiles.languages:
        return [[UNDETERMINED] * len(texts), np.zeros(len(texts)), [[]] * len(texts)]
    words = ScriptWords(texts, profiles.characters)
    profiles = _narrowed(profiles, words.form_scripts)
    names = pa.array([*profiles.languages, UNDETERMINED])
    scores = _score_word_forms(words, profiles).take(words.forms, axis=0)
    labels = viterbi_decode(
        scores.T, words.offsets, round(switch_penalty * _STEPS_PER_NAT)
    )

    row_idx = offsets_to_row_indices(words.offsets)
    lengths = words.ends - words.starts
    known_lengths = (
        lengths * profiles.candidates.any(axis=1)[words.form_scripts][words.forms]
    )
    letters = np.bincount(
        row_idx * len(names) + labels, known_lengths, len(texts) * len(names)
    ).reshape(len(texts), -1)
    top_label = letters.argmax(axis=1)
    totals = row_sums(
        scores * (labels == top_label[row_idx])[:, None].astype(np.int64), words.offsets
    )
    odds = np.exp((totals - totals.max(axis=1, keepdims=True)) / _STEPS_PER_NAT)
    confidence = odds[np.arange(len(texts)), top_label] / odds.sum(axis=1)
    coverage = letters.max(axis=1) / np.maximum(row_sums(lengths, words.offsets), 1)

    run_starts, run_ends = find_runs(labels + 1, words.offsets)
    text_starts = words.text_offsets[row_idx[run_starts]]
    starts = words.starts[run_starts] - text_starts
    ends = words.ends[run_ends - 1] - text_starts
    spans = to_struct_array(start=starts, end=ends, lang=names.take(labels[run_starts]))
    predicted = names.take(
        np.where(np.diff(words.offsets) > 0, top_label, len(profiles.languages))
    )
    return [
        predicted,
        coverage * confidence,
        to_list_array(spans, np.searchsorted(run_starts, words.offsets)),
    ]


def identify_languages(
    documents: DataFrame,
    profiles: LanguageProfiles,
    switch_penalty: float = SWITCH_PENALTY,
) -> DataFrame:
    """Add `lang_pred`, `score` and `spans` (`start`, `end`, `lang`) columns, using only each document's text.

    `lang_pred` is the language whose spans contain the most letters, with ties broken by name. `score` is the fraction
    of letters in those spans times that language's probability for their words. Letters in unknown scripts count
    towards no language, so a text with only such letters scores 0. Null texts and texts without letters get `und`,
    score 0 and no spans, as do all texts if the profiles are empty. Duplicate rows get the same result. Long texts are
    not truncated and use about four times their size in memory per candidate language. Empty input returns no rows.
    """
    profiles_bc = WorkerSingleton(
        documents.sparkSession, LanguageProfiles, *astuple(profiles)
    )
    schema = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"
    size = (
        BATCH_BYTES
        * _LANGUAGES_PER_BATCH
        // max(len(profiles.languages), _LANGUAGES_PER_BATCH)
    )
    return add_computed(
        documents,
        schema,
        lambda texts: _identify_batch(texts, profiles_bc.get(), switch_penalty),
        size=size,
    )
