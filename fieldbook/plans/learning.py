"""Models learned from the data: verdict scoring, range clusters, seasonal forecasts."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators import features as FT
from fieldbook.plans.quality import occurrences
from fieldbook.sources.tables import read_table
from fieldbook.sources.workspace import reuse


def verdict_pipeline() -> Pipeline:
    """Feature encoding and a logistic regression over record features."""
    issues = CountVectorizer(inputCol="issue", outputCol="issue_vec", binary=True, minDF=1.0, vocabSize=2**31 - 1)
    basis_idx = StringIndexer(inputCol="basisOfRecord", outputCol="basis_idx", handleInvalid="keep")
    basis_vec = OneHotEncoder(inputCols=["basis_idx"], outputCols=["basis_vec"], handleInvalid="keep")
    assemble = VectorAssembler(
        inputCols=[*FT.NUMERIC_FEATURES, "issue_vec", "basis_vec"], outputCol="features", handleInvalid="keep"
    )
    learner = LogisticRegression(labelCol="label", featuresCol="features", regParam=0.01, maxIter=200)
    return Pipeline(stages=[issues, basis_idx, basis_vec, assemble, learner])


def train_verdict_model(
    occ: DataFrame,
    flags: DataFrame,
    provinces: DataFrame,
    holdout: float = 0.2,
    seed: int = 7,
):
    """Train on labelled records minus a held-out share; returns (scores, held-out AUC).

    Scores are the model's probability of a faulty verdict for every distinct
    recordKey in ``occ``.  The held-out area under the ROC curve also stands in
    the metadata of the ``score`` column, where it stays with the scores.
    """
    feats = FT.record_features(occ, provinces).cache()
    labelled = feats.join(FT.verdict_labels(flags), "recordKey")
    train, test = labelled.randomSplit([1.0 - holdout, holdout], seed=seed)
    fitted = verdict_pipeline().fit(train)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    auc = evaluator.evaluate(fitted.transform(test))
    scores = fitted.transform(feats).select(
        "recordKey", vector_to_array("probability")[1].alias("score", metadata={"held_out_auc": auc})
    )
    return scores, auc


def suspicious_record_classifier(spark: SparkSession, tables: str) -> DataFrame:
    scores, _ = train_verdict_model(
        occurrences(spark, tables),
        read_table(spark, tables, "curation_flags"),
        read_table(spark, tables, "provinces"),
    )
    return scores


def species_range_kmeans(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    """Up to ``k`` range centres per accepted species from its valid coordinates."""
    from fieldbook.operators.kmeans import kmeans_by_group
    from fieldbook.plans.outliers import species_points

    points = species_points(spark, tables).select(
        "accepted_key", F.col("decimalLongitude").alias("x"), F.col("decimalLatitude").alias("y")
    )
    clusters = kmeans_by_group(points, "accepted_key", k)
    return clusters.select(
        "accepted_key",
        "cluster",
        F.col("centre_y").alias("centre_lat"),
        F.col("centre_x").alias("centre_lon"),
        "records",
        "mean_distance",
        "max_distance",
    )


def monthly_count_forecast(spark: SparkSession, tables: str, horizon: int = 12) -> DataFrame:
    """Seasonal forecast of valid monthly records per region, with unusual months flagged.

    Regions are provinces by code; written regions that match none keep a series of their own.
    """
    from fieldbook.operators import timeseries as TS
    from fieldbook.operators.forecast import seasonal_forecast
    from fieldbook.operators.joins import join_dimension
    from fieldbook.operators.names import region_mapping
    from fieldbook.plans.quality import valid_records

    provinces = read_table(spark, tables, "provinces")
    per_value = reuse(
        TS.month_groups(valid_records(spark, tables), "stateProvince", aggs=[F.count(F.lit(1)).alias("n")])
    )
    mapping = region_mapping(per_value, provinces).where(F.col("province_code").isNotNull())
    series = (
        join_dimension(per_value, mapping, "stateProvince", "left")
        .groupBy(F.coalesce("province_code", "stateProvince").alias("region"), "y", "m")
        .agg(F.sum("n").cast("bigint").alias("total"))
    )
    return seasonal_forecast(series, "region", horizon)
