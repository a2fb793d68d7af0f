"""From raw documents to token ids for training: filter, deduplicate, decontaminate, mask and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage is materialized as Parquet in the shared folder, so losing an executor only reruns that executor's tasks.
All stages but the last preserve their input columns, regardless of name, and recompute `n_chars` if they modify the
text. No stage truncates long texts, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.llm.bpe import round_trip_documents
from thermowatch.llm.decontamination import drop_contaminated
from thermowatch.llm.near_duplicates import drop_near_duplicates
from thermowatch.llm.personal_data import mask_personal_data
from thermowatch.llm.pieces import tokenizer_file
from thermowatch.llm.quality import filter_quality_documents
from thermowatch.llm.queries import WORD_TOKENIZER, read_corpus_table
from thermowatch.session import get_session
from thermowatch.sources.scratch import materialize


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop null, empty, short, repetitive and boilerplate-heavy documents.

    Exact and near-duplicates are left intact for the next stage. There is no maximum text length.
    """
    return _recompute_n_chars(filter_quality_documents(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster and one copy of each duplicated row.

    Rows with a null id or a null or empty text are kept. Long texts are compared on all their shingles.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage anywhere in their text. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type, in texts of any length. All rows and null texts are preserved."""
    return _recompute_n_chars(mask_personal_data(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token `ids`, with SHA-256 digests of the ids and of the decoded text.

    Null and empty texts produce no tokens. Long texts are never truncated.
    """
    decoded_df = round_trip_documents(
        docs.select("doc_id", "text"), tokenizer_file(WORD_TOKENIZER)
    )
    return decoded_df.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", mask_identifiers),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus folder's `documents` table and return the tokens of the retained documents."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the Parquet table of token ids"
    )
    args = parser.parse_args()
    run(get_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
