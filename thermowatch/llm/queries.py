"""Report queries that each run one operator with default settings over the full tables in a corpus directory.

The directory contains `documents.parquet` (`doc_id`, `text`, `lang`, `source`), `benchmark.parquet` (`item_id`, `text`)
and `pages.parquet` (`page_id`, `url`). Arrays are reported as strings or digests to make runs easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.llm.alignment import align_and_score
from thermowatch.llm.batches import limit_arrow_batch_size
from thermowatch.llm.bpe import round_trip_documents
from thermowatch.llm.decontamination import find_contamination
from thermowatch.llm.language_id import identify_languages, train_language_profiles
from thermowatch.llm.language_model import score_documents, train_language_model
from thermowatch.llm.near_duplicates import group_near_duplicates
from thermowatch.llm.personal_data import KINDS, find_personal_data
from thermowatch.llm.pieces import tokenizer_file
from thermowatch.llm.quality import evaluate_quality
from thermowatch.llm.repeated_passages import find_repeated_passages
from thermowatch.llm.resampling import resample_documents
from thermowatch.llm.suffix_dedup import remove_repeated_bytes
from thermowatch.llm.token_shards import read_token_shards, write_token_shards
from thermowatch.llm.url_rules import (
    ALLOW,
    BLOCK,
    LOW_VALUE_PATTERNS,
    classify_urls,
    site_rule,
)
from thermowatch.sources.scratch import materialize, create_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
SITE_RULES = (
    site_rule(BLOCK, "net/"),
    site_rule(ALLOW, "example.net/en/"),
    site_rule(BLOCK, "example.com/de/"),
    site_rule(ALLOW, "org/fr/"),
)


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def _read_documents(
    spark: SparkSession, corpus_dir: str, *extra_columns: str
) -> DataFrame:
    return read_corpus_table(spark, corpus_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the id string modulo `n_folds` equals `fold`. Null ids belong to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def _format_spans(spans: Column | str, *fields: str) -> Column:
    """Format spans as a comma-separated string, with colons between each span's fields."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        ),
        ",",
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark: matched word count, items and spans."""
    contamination = find_contamination(
        _read_documents(spark, corpus_dir),
        read_corpus_table(spark, corpus_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        _format_spans("spans", "start", "end").alias("spans"),
    )


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report counts and a digest of each document's unobfuscated PII, plus all spans as `kind:start:end`."""
    plain_spans = F.filter("spans", lambda span: ~span["disguised"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(plain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(_read_documents(spark, corpus_dir)).select(
        "doc_id",
        *map(count_spans, KINDS),
        F.sha2(_format_spans(plain_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans("spans", "kind", "start", "end").alias("spans"),
    )


def token_shard_index(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards to a scratch directory, then read back each document's location and checksum."""
    shard_dir = create_scratch_folder(spark)
    write_token_shards(
        _read_documents(spark, corpus_dir),
        shard_dir,
        tokenizer_file(BYTE_TOKENIZER, tokenizer_dir),
    )
    return read_token_shards(spark, shard_dir).drop("ids")


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's log10 probability under a model trained on 6/7 of the corpus. The rest is `held_out`."""
    documents = _read_documents(spark, corpus_dir)
    held_out = _in_fold(2, 7)
    model = train_language_model(documents.filter(~held_out))
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def deduplicated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's repeated word count, removed spans and deduplicated text."""
    return find_repeated_passages(_read_documents(spark, corpus_dir)).select(
        "doc_id",
        "n_words",
        "n_repeated_words",
        "n_removed_words",
        (F.col("n_repeated_words") > 0).alias("has_repeat"),
        _format_spans("removed_spans", "start", "end").alias("removed_spans"),
        "clean_text",
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using `SITE_RULES`, falling back to the low-value URL patterns."""
    pages = read_corpus_table(spark, corpus_dir, "pages").select("page_id", "url")
    return classify_urls(pages, [*SITE_RULES, *LOW_VALUE_PATTERNS]).drop("url")


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and whether it is kept as the representative."""
    return group_near_duplicates(_read_documents(spark, corpus_dir))


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, training on the labels of 2/3 of the corpus. The rest is `held_out`."""
    documents = _read_documents(spark, corpus_dir, "lang")
    held_out = _in_fold(1, 3)
    predictions = identify_languages(
        documents, train_language_profiles(documents.filter(~held_out))
    )
    spans = _format_spans("spans", "lang", "start", "end").alias("spans")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", spans
    )


def bpe_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    decoded = round_trip_documents(
        _read_documents(spark, corpus_dir),
        tokenizer_file(WORD_TOKENIZER, tokenizer_dir),
    )
    return decoded.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's quality metrics, per-source boilerplate counts and whether it passes the filter."""
    return evaluate_quality(_read_documents(spark, corpus_dir, "source")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_boilerplate_lines",
        "n_boilerplate_words",
    )


def repeated_byte_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the count and spans of bytes each document duplicates from earlier ones, and a digest of the remainder."""
    return remove_repeated_bytes(_read_documents(spark, corpus_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        _format_spans("removed_spans", "start", "end").alias("removed_spans"),
    )


def token_alignments(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers and score the alignment links by corpus frequency."""
    tokenizer_paths = (
        tokenizer_file(name, tokenizer_dir)
        for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("listed_groups", 256)).otherwise("")
    count_columns = "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
    with limit_arrow_batch_size(spark):
        scored = align_and_score(_read_documents(spark, corpus_dir), *tokenizer_paths)
        return materialize(
            scored.select("doc_id", *count_columns, digest.alias("groups_sha256"))
        )


def resampled_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's similarity to the benchmark, and its rank if it is in the 10% sample."""
    resampled = resample_documents(
        _read_documents(spark, corpus_dir),
        read_corpus_table(spark, corpus_dir, "benchmark"),
    )
    return resampled.select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words"
    )
