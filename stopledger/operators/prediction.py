"""Predict which stops have a different name on the website, to prioritize them within a limited lookup budget."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopledger.functions.metrics import total
from stopledger.functions.text import is_not_blank, strip, words
from stopledger.operators.agreement import has_name_mismatch
from stopledger.operators.corrections import get_latest_lookups
from stopledger.operators.sequences import OrderedGroups
from stopledger.workspace import new_folder_path

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
NUM_HASHED_FEATURES = 2**14
REGULARIZATION = 0.001
MAX_ITERATIONS = 15


def build_labeled_examples(stops: DataFrame, results: DataFrame) -> DataFrame:
    """Return each stop's ``label``, ``fold`` and features (``traits``). Features use only the listed name.

    Folds are assigned by the code's last digit, so the train/test split is stable across runs.
    """
    name = strip("name")
    indicators = {
        "is blank": ~is_not_blank(name),
        "is upper case": F.upper(name) == name,
        "is lower case": F.lower(name) == name,
        "has odd spacing": F.array_join(words(name), " ") != name,
        "has other characters": name.rlike(r"[^\p{ASCII}]"),
    }
    tokens = words(F.regexp_replace(F.coalesce(name, F.lit("")), r"\d+", "0"))
    features = F.concat(
        tokens,
        F.array_compact(
            F.array(
                *(
                    F.when(condition, feature)
                    for feature, condition in indicators.items()
                )
            )
        ),
    )
    label = F.when(F.col("bus_description").isNotNull(), has_name_mismatch())
    fold = (
        F.when(label.isNull(), UNLABELLED)
        .when(F.col("code").rlike(r"[05]\z"), TEST)
        .otherwise(TRAIN)
    )
    joined = stops.join(get_latest_lookups(results), "code", "left")
    return joined.select(
        "code", fold.alias("fold"), label.alias("label"), features.alias("traits")
    )


def train_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the hashed features of the training fold.

    One featureless example per class is added as a prior, which keeps the model well-defined when there are no
    labels or only one class.
    """
    training_data = examples.filter(F.col("fold") == TRAIN).select(
        "traits", F.col("label").cast("double").alias("target")
    )
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        F.array().cast("array<string>").alias("traits"),
        F.col("id").cast("double").alias("target"),
    )
    hashing_tf = HashingTF(
        inputCol="traits",
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    )
    classifier = LogisticRegression(
        labelCol="target",
        regParam=REGULARIZATION,
        maxIter=MAX_ITERATIONS,
        standardization=False,
    )
    # Save and reload to drop the training summary: it holds the session, which isn't serializable after ``observe``.
    path = new_folder_path(examples.sparkSession, "model")
    Pipeline(stages=[hashing_tf, classifier]).fit(
        training_data.unionByName(prior)
    ).save(path)
    return PipelineModel.load(path)


def score_stops(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each stop's ``score``: the predicted probability that its name differs on the website."""
    return model.transform(examples).select(
        "code", "fold", "label", vector_to_array("probability")[1].alias("score")
    )


def evaluate_model(scores: DataFrame) -> DataFrame:
    """Return one row with the class counts and exact ROC AUC of the test fold."""
    counts_by_score = (
        scores.filter(F.col("fold") == TEST)
        .groupBy("score")
        .agg(
            F.count_if("label").alias("differing"),
            F.count_if(~F.col("label")).alias("agreeing"),
        )
    )
    counts_by_score = OrderedGroups.by_range(
        counts_by_score, [], ["score"]
    ).with_running_sums(agreeing_so_far=F.col("agreeing"))
    negatives_below = F.col("agreeing_so_far") - F.col("agreeing") / 2
    total_pairs = F.sum("differing").cast("double") * F.sum("agreeing")
    return counts_by_score.withColumn(
        "right_pairs", F.col("differing") * negatives_below
    ).agg(
        total("differing").alias("differing_stops"),
        total("agreeing").alias("agreeing_stops"),
        F.try_divide(F.sum("right_pairs"), total_pairs).alias("area_under_roc"),
    )
