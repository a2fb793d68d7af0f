"""Test that text operators have scalable query plans and return the same rows on large-data execution paths."""

import re

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpus import make_edge_case_documents, generate_text, write_corpus
from thermowatch.llm import queries
from thermowatch.llm.sparse_joins import prepare_for_skew_join


@pytest.mark.parametrize(
    "report",
    [
        queries.benchmark_contamination,
        queries.personal_data_spans,
        queries.bpe_round_trip,
    ],
)
def test_plan_has_one_scan_one_arrow_udf_and_no_shuffle(spark, sample, capsys, report):
    result_df = report(spark, sample)
    result_df.filter(F.col(result_df.columns[1]) > 0).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<doc_id:bigint,text:string>"]


def test_join_with_own_aggregate_splits_skewed_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    skewed_df = session.range(100_000, numPartitions=4).selectExpr(
        "id", "if(id % 20 = 0, id, 0) AS key"
    )
    joined_df = skewed_df.join(
        prepare_for_skew_join(skewed_df.groupBy("key").count(), "key"), "key"
    )
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "report", [queries.document_quality, queries.deduplicated_passages]
)
def test_shuffle_joins_and_lost_shuffle_output_do_not_change_results(
    spark, request, tmp_path, report
):
    overlapping_documents = [
        (doc_id, f"{generate_text(1, 60)}\n{generate_text(10 + seed, 40)}")
        for seed, doc_id in enumerate([None, 1] * 3)
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=make_edge_case_documents()[:-3] + overlapping_documents
    )
    expected = report(spark, corpus_dir).toArrow()
    request.getfixturevalue("nothing_fits_a_broadcast")
    result_df = report(spark, corpus_dir)
    assert_same_rows(result_df.toArrow(), expected)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df.toArrow(), expected)
