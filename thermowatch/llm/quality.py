"""Document quality filtering and per-host boilerplate removal.

Uses only built-in Spark expressions. Lines are counted by hash with partial aggregation before the shuffle, so neither
a very large host nor a line that appears in most documents skews the work onto a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermowatch.llm.columns import (
    add_fields,
    let,
    row_key,
    temp_column_name,
    sanitise_text,
)
from thermowatch.llm.sparse_joins import prepare_for_skew_join
from thermowatch.sources.scratch import materialize

_SPACES = r"[\x20\x09-\x0D]+"
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_SYMBOL = "[#*$%&|<>]"
# Length in words of the prefix and suffix used to match edited lines, capped at half the line's word count.
_END_WORDS = 5


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `evaluate_quality`."""

    # Minimum word count, both before and after boilerplate removal.
    min_words: int = 20
    # N-gram size, and the maximum percentage of a document's words that repeated n-grams may cover.
    repeat_window_words: int = 8
    max_repeat_percent: int = 30
    # A line is boilerplate if its document frequency within a host exceeds both this count and this percentage.
    max_line_documents: int = 4
    max_line_percent: float = 0.0
    # A document is flagged `depleted` if less than this percentage of its words remains after boilerplate removal.
    min_remaining_percent: int = 30
    # Lines of up to this many words can recur by chance on a large host, so they must also exceed this percentage.
    short_line_words: int = 2
    max_short_line_percent: float = 1.0
    # A text is a near-duplicate if at most this percentage of its words is in lines that share neither prefix nor
    # suffix with a line in another text from its host. Near-duplicates containing a line count as one document.
    max_novel_percent: int = 15
    # Near-duplicates keep a line as content unless over this percentage of texts containing it are not near-duplicates.
    max_original_percent: int = 10


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SPACES), "")


def _count_repeated_words(words: Column, size: int) -> Column:
    """Count the words covered by n-grams of `size` words that occur more than once."""
    starts = F.sequence(F.lit(1), F.size(words) - size + 1)

    def find_repeat_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                F.get(ngrams, i - 1)["words"], F.get(ngrams, i + 1)["words"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        lengths = F.transform(
            repeat_starts,
            lambda start, i: F.least(F.get(repeat_starts, i + 1) - start, F.lit(size)),
        )
        return F.aggregate(lengths, F.lit(0), lambda total, count: total + count)

    def get_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start, size)).alias("words"),
            start.alias("start"),
        )

    # Most texts have no repeats, so check the hashes first and only sort the n-grams if a hash is duplicated.
    hashes = F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, size)))
    return (
        F.when(F.size(words) <= size, 0)
        .when(F.size(F.array_distinct(hashes)) == F.size(words) - size + 1, 0)
        .otherwise(
            let(
                let(F.sort_array(F.transform(starts, get_ngram)), find_repeat_starts),
                count_covered_words,
            )
        )
    )


def _quality_metrics(text: Column, rules: QualityRules) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER))

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": let(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words, rules.repeat_window_words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(_words(text), compute_metrics)


def _hashed_lines(documents: DataFrame, host_col: str) -> DataFrame:
    """Return one row of hashes per non-blank line, after normalizing case, whitespace and numbers."""
    lines = documents.select(
        row_key().alias("document"),
        F.xxhash64(host_col).alias("host"),
        F.split(F.regexp_replace(F.lower(sanitise_text()), "[0-9]+", "0"), "\n").alias(
            "lines"
        ),
    ).select("document", "host", F.posexplode("lines").alias("position", "content"))

    def hash_line(words: Column) -> Column:
        size = F.greatest(
            F.least(F.shiftright(F.size(words), 1), F.lit(_END_WORDS)), F.lit(1)
        )
        affix_hashes = F.array(
            *(
                F.xxhash64(start, F.slice(words, start, size))
                for start in (F.lit(1), -size)
            )
        )
        return F.struct(
            F.xxhash64(words).alias("line"),
            affix_hashes.alias("ends"),
            F.size(words).alias("n_words"),
        )

    return (
        add_fields(lines, let(_words(F.col("content")), hash_line))
        .filter(F.col("n_words") > 0)
        .drop("content")
    )


def _find_near_duplicates(lines: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the `host` and `text_hash` of texts with almost no content that is unique within their host."""
    affixes = lines.select(
        "host", "text_hash", "position", "n_words", F.explode("ends").alias("end")
    )
    affix_flags = affixes.groupBy("host", "end").agg(
        (F.min("text_hash") < F.max("text_hash")).alias("is_shared")
    )
    n_novel_words = F.sum(
        F.when(F.col("shared_ends") == 0, F.col("n_words")).otherwise(0)
    )
    # Use a sort-merge join: the shared prefixes and suffixes grow with the corpus, so they must not be broadcast.
    return materialize(
        affixes.join(
            materialize(affix_flags.filter("is_shared")).hint("merge"),
            ["host", "end"],
            "left",
        )
        .groupBy("host", "text_hash", "position", "n_words")
        .agg(F.count("is_shared").alias("shared_ends"))
        .groupBy("host", "text_hash")
        .agg(
            (100 * n_novel_words <= rules.max_novel_percent * F.sum("n_words")).alias(
                "is_copy"
            )
        )
        .filter("is_copy")
    )


def _find_boilerplate(
    documents: DataFrame, host_col: str, rules: QualityRules
) -> DataFrame:
    """Return the `positions` and total `n_words` of the boilerplate lines in each `document` that has any."""
    lines = materialize(_hashed_lines(documents, host_col)).withColumn(
        "text_hash", F.col("document.text_hash")
    )
    n_texts = F.count_distinct("text_hash")
    is_original = F.col("is_copy").isNull()
    host_counts = lines.groupBy("host").agg(n_texts.alias("host_documents"))
    line_counts = lines.groupBy("host", "line").agg(n_texts.alias("holders"))
    frequent_lines = materialize(
        line_counts.filter(F.col("holders") > rules.max_line_documents)
    )
    occurrences = lines.drop("ends").join(frequent_lines, ["host", "line"])
    occurrences = materialize(
        occurrences.join(
            _find_near_duplicates(lines, rules), ["host", "text_hash"], "left"
        )
    )

    doc_frequency = F.least(F.col("originals") + 1, "holders")

    def exceeds(percent: float) -> Column:
        return 100 * doc_frequency > percent * F.col("host_documents")

    boilerplate_lines = (
        occurrences.groupBy(
            "host",
            "line",
            "holders",
            (F.col("n_words") > rules.short_line_words).alias("is_long"),
        )
        .agg(
            F.count_distinct(F.when(is_original, F.col("text_hash"))).alias("originals")
        )
        .filter(doc_frequency > rules.max_line_documents)
        .join(prepare_for_skew_join(host_counts, "host"), "host")
        .filter(
            exceeds(rules.max_line_percent)
            & (F.col("is_long") | exceeds(rules.max_short_line_percent))
        )
    )
    return (
        occurrences.join(
            boilerplate_lines.select("host", "line", "originals"), ["host", "line"]
        )
        .filter(
            is_original
            | (100 * F.col("originals") > rules.max_original_percent * F.col("holders"))
        )
        .select("document", "host", "position", "n_words")
        .distinct()
        .groupBy("document", "host")
        .agg(
            F.collect_list("position").alias("positions"),
            F.sum("n_words").alias("n_words"),
        )
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return let(F.split(text, "\n"), join_remaining)


def evaluate_quality(
    documents: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics, remove per-host boilerplate lines and flag the documents to keep. Adds:

    - `n_words` and `word_chars`: the number of words (split on ASCII whitespace) and their total code points;
    - `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words`;
    - `base_failed`: the document has too few words or too much repetition;
    - `n_boilerplate_lines`, `n_boilerplate_words`, and `clean_text` with those lines removed;
    - `depleted`: boilerplate was removed and too little text remains; `kept`: neither `base_failed` nor `depleted`.

    Identical texts count once towards a line's document frequency, so duplicate rows and exact duplicates do not turn
    each other into boilerplate. Neither do near-duplicates, which are left intact for near-duplicate removal. A line
    exactly at a threshold is kept. A null text has no words, fails, and has a null `clean_text`. Very long texts are
    processed in full. Null hosts are treated as one host. Ids may be null or duplicated. Empty input returns no rows.
    """
    join_key = temp_column_name()
    removed_col = temp_column_name()
    boilerplate = _find_boilerplate(documents, host_col, rules).select(
        F.struct("document", "host").alias(join_key),
        F.struct("positions", "n_words").alias(removed_col),
    )
    keyed = documents.withColumn(
        join_key,
        F.struct(row_key().alias("document"), F.xxhash64(host_col).alias("host")),
    )
    with_metrics = add_fields(
        keyed, let(sanitise_text(), lambda text: _quality_metrics(text, rules))
    )

    n_words = F.col("n_words")
    positions = F.col(removed_col)["positions"]
    n_removed = F.zeroifnull(F.col(removed_col)["n_words"])
    n_remaining = n_words - n_removed
    failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    depleted = (n_removed > 0) & (
        (n_remaining < rules.min_words)
        | (100 * n_remaining < rules.min_remaining_percent * n_words)
    )
    result_columns = {
        "base_failed": failed,
        "n_boilerplate_lines": F.zeroifnull(F.array_size(positions)).cast("long"),
        "n_boilerplate_words": n_removed,
        "clean_text": F.when(
            n_removed > 0, _remove_lines(sanitise_text(), positions)
        ).otherwise(F.col("text")),
        "depleted": depleted,
        "kept": ~failed & ~depleted,
    }
    return (
        with_metrics.join(boilerplate, join_key, "left")
        .withColumns(result_columns)
        .drop(join_key, removed_col)
    )


def filter_quality_documents(
    documents: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents `evaluate_quality` keeps, without boilerplate in `text` and with other columns unchanged."""
    packed = documents.select(
        "doc_id", "text", F.col(host_col).alias("host"), F.struct("*").alias("document")
    )
    # Clear the text inside the struct to avoid shuffling it twice.
    packed = packed.withColumn(
        "document", F.col("document").withField("text", F.lit(""))
    )
    filtered = evaluate_quality(packed, "host", rules).filter("kept")
    return filtered.withColumn(
        "document", F.col("document").withField("text", F.col("clean_text"))
    ).select("document.*")
