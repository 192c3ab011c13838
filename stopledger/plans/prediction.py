"""Job that ranks stops by the probability that a lookup will correct their name."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from stopledger.operators import prediction
from stopledger.plans.inputs import read_series
from stopledger.sinks.files import export, save
from stopledger.sources.tables import read_table
from stopledger.workspace import resolve_output_folder, stage


def predict_name_correction(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each current stop with the probability that its name differs on the website.

    The model is trained on stops with lookup results, with a 20% holdout, and saved alongside its evaluation metrics
    on the holdout set. If ``model_dir`` is given, the saved model is loaded instead.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/name_correction"
    current_stops = read_series(spark, data_dir).current_stops(["name"])
    examples = stage(
        prediction.build_labeled_examples(
            current_stops, read_table(spark, data_dir, "lookup_results")
        )
    )
    if model_dir:
        model = PipelineModel.load(model_dir)
    else:
        model = prediction.train_model(examples)
        model.write().overwrite().save(f"{folder}/model")
    scores = save(prediction.score_stops(examples, model), f"{folder}/scores")
    export(prediction.evaluate_model(scores), f"{folder}/quality", "json")
    return scores
