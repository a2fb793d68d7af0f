"""Train, save and apply a random forest, holding out every fifth example for evaluation."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermowatch.sources.scratch import cached, materialize, create_scratch_folder
from thermowatch.sources.stored import claim_output_path, write_metrics, write_table

HOLDOUT_MODULUS = 5


def train(examples: DataFrame, key_col: str, label_col: str, model_path: str) -> None:
    """Train a model to predict `label_col` from the feature array `measures`, and save it."""
    train_df = examples.select(
        key_col, label_col, array_to_vector("measures").alias("features")
    )
    # Random forest sampling depends on row order, so partition and sort by key to make it deterministic.
    num_partitions = train_df.sparkSession.sparkContext.defaultParallelism
    with cached(
        train_df.repartition(num_partitions, key_col).sortWithinPartitions(key_col)
    ) as sorted_df:
        indexer = StringIndexer(inputCol=label_col, outputCol="label").fit(sorted_df)
        forest = RandomForestClassifier(numTrees=48, maxDepth=7, seed=1).fit(
            indexer.transform(sorted_df)
        )
    model = PipelineModel(
        [
            forest,
            IndexToString(
                inputCol="prediction", outputCol="predicted", labels=indexer.labels
            ),
        ]
    )
    model.write().overwrite().save(claim_output_path(examples.sparkSession, model_path))


def predict(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `predicted` and `confidence` to rows with a `measures` feature array, using a model saved by `train`."""
    scored = model.transform(
        examples.withColumn("features", array_to_vector("measures"))
    )
    return scored.select(
        *examples.columns,
        "predicted",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def train_and_predict(
    examples: DataFrame, key_col: str, label_col: str, output: str | None, name: str
) -> DataFrame:
    """Train on `measures` to predict `label_col`, and add `held_out`, `predicted` and `confidence` to every example.

    Writes the table `name`, `<name>_model` and the holdout accuracy in `<name>_accuracy.json` to `output`.
    If the training set is empty, no model is saved and `predicted` is null.
    """
    spark = examples.sparkSession
    output = output or create_scratch_folder(spark)
    examples = materialize(
        examples.withColumn("held_out", F.col(key_col) % HOLDOUT_MODULUS == 0)
    )
    has_label = F.col(label_col).isNotNull()
    train_df = examples.filter(has_label & ~F.col("held_out"))
    if train_df.isEmpty():
        predictions = examples.withColumns(
            {"predicted": F.lit(None).cast("string"), "confidence": F.lit(0.0)}
        )
    else:
        train(train_df, key_col, label_col, f"{output}/{name}_model")
        predictions = predict(examples, PipelineModel.load(f"{output}/{name}_model"))
    predictions = write_table(predictions.drop("measures"), output, name)

    is_correct = F.col("predicted").eqNullSafe(F.col(label_col)).cast("int")
    metrics = predictions.filter(has_label & F.col("held_out")).agg(
        F.count("*").alias("held_out"), F.avg(is_correct).alias("accuracy")
    )
    write_metrics(spark, metrics.first().asDict(), output, f"{name}_accuracy")
    return predictions
