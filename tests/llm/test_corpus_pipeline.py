"""Test that each corpus pipeline stage is applied. The documents and the email address in them are synthetic."""

import random
from collections import Counter

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    create_dataframe,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from thermowatch.llm.pieces import tokenizer_file
from thermowatch.llm.queries import WORD_TOKENIZER
from thermowatch.sources.scratch import materialize


def test_pipeline_tokenizes_only_clean_text(spark, tmp_path):
    question = generate_text(100, 12)
    clean_texts = {key: generate_text(key, 80) for key in range(8)}
    documents = [
        (key, f"Welcome to our site\n{text}") for key, text in clean_texts.items()
    ]
    documents += [(20, "too short"), (21, "spam and more " * 30), (22, None)]
    documents += [
        (30, clean_texts[0]),
        (31, f"{clean_texts[1]} and a little more"),
        documents[2],
    ]
    documents += [
        (40, f"{generate_text(40, 50)} {question}"),
        (50, f"{generate_text(50, 50)} jane [at] example.com"),
    ]
    expected = clean_texts | {50: f"{generate_text(50, 50)} [EMAIL]"}

    rows = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=documents, benchmark=[(1, question)])
    ).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    assert sorted((row.doc_id, row.ids) for row in rows) == [
        (key, tokenizer.encode(text, add_special_tokens=False).ids)
        for key, text in expected.items()
    ]


def test_strips_footer_and_keeps_one_intact_document_per_near_duplicate_cluster(
    spark, empty_corpus
):
    rng = random.Random(1)
    texts = {key: generate_text(key, 60) for key in range(300)}
    for first_id, n_copies, n_lines in ((1000, 5, 10), (2000, 500, 10), (3000, 500, 3)):
        for doc_id in range(first_id, first_id + n_copies):
            words = generate_text(first_id, 150).split()
            words[rng.randrange(150)] = generate_text(-doc_id, 1)
            texts[doc_id] = "\n".join(
                " ".join(words[start : start + 150 // n_lines])
                for start in range(0, 150, 150 // n_lines)
            )
    docs = create_dataframe(
        spark,
        [
            (key, f"{text}\nAll rights reserved.", "en", "host")
            for key, text in texts.items()
        ],
    )
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs = materialize(stage(spark, docs, empty_corpus))
    assert dict(docs.select("doc_id", "text").collect()) == {
        key: texts[key] for key in [*range(300), 1000, 2000, 3000]
    }


def test_all_stages_handle_edge_case_rows_and_conflicting_columns(spark, empty_corpus):
    docs = with_conflicting_columns(
        create_dataframe(spark, make_edge_case_documents()).withColumn(
            "n_chars", F.length("text").cast("long")
        )
    )
    input_id_counts = Counter(row[0] for row in make_edge_case_documents())
    expected_id_counts = {
        "quality_rules": Counter([None, 9005, 9005, 9006, 9006, 9008]),
        "near_dedup": input_id_counts - Counter([9005]),
    }
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs, empty_corpus)
        rows = result_df.collect()
        assert Counter(row.doc_id for row in rows) == expected_id_counts.get(
            name, input_id_counts
        )
        if name != "bpe":
            assert result_df.dtypes == docs.dtypes
            assert set(rows) <= set(docs.collect())


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
