"""Models learned with MLlib: review sentiment from comments, gender from first names.

Both are MLlib pipelines - tokenising, hashed term frequencies and a logistic regression -
so fitting and scoring run as Spark jobs over partitions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bakehouse.functions.text import first_word_lower, strip_outer

# Sentiment classes of a review rating: 1-2 negative, 3 neutral, 4-5 positive.
SENTIMENTS = ("negativo", "neutro", "positivo")


def rating_class(rating) -> F.Column:
    r = F.col(rating) if isinstance(rating, str) else rating
    return F.when(r.between(1, 2), 0.0).when(r == 3, 1.0).when(r.between(4, 5), 2.0)


def commented(reviews: DataFrame) -> DataFrame:
    """Reviews with a comment that is not empty or only white space."""
    return reviews.filter(F.col("comment").isNotNull() & (strip_outer("comment") != ""))


def review_pipeline() -> Pipeline:
    """Lower-cased words and word pairs, TF-IDF, multinomial logistic regression."""
    words = RegexTokenizer(inputCol="comment", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    merge = SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__")
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=1 << 15)
    idf = IDF(inputCol="tf", outputCol="features")
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=25, regParam=0.001, family="multinomial"
    )
    return Pipeline(stages=[words, pairs, merge, tf, idf, lr])


def fit_review_model(reviews: DataFrame) -> PipelineModel:
    """Fit on commented reviews rated 1 to 5."""
    labelled = commented(reviews).withColumn("label", rating_class("rating")).filter(F.col("label").isNotNull())
    return review_pipeline().fit(labelled.select("comment", "label"))


def classify_reviews(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Predicted sentiment of every commented review, whatever its rating; repeats kept."""
    names = F.array(*[F.lit(s) for s in SENTIMENTS])
    scored = model.transform(commented(reviews).select("sale_id", "comment"))
    predicted = F.element_at(names, F.col("prediction").cast("int") + 1)
    return scored.select("sale_id", "comment", predicted.alias("predicted_class"))


# ---------------------------------------------------------------- gender from first names

GENDERS = ("masculino", "feminino")


def name_pipeline() -> Pipeline:
    """Character 1- to 3-grams of the first name framed by ``^`` and ``$``."""
    frame = SQLTransformer(statement="SELECT *, concat('^', first_name, '$') AS framed FROM __THIS__")
    chars = RegexTokenizer(
        inputCol="framed", outputCol="chars", pattern="", gaps=True, toLowercase=True, minTokenLength=1
    )
    bi = NGram(n=2, inputCol="chars", outputCol="bi")
    tri = NGram(n=3, inputCol="chars", outputCol="tri")
    merge = SQLTransformer(statement="SELECT *, concat(chars, bi, tri) AS grams FROM __THIS__")
    tf = HashingTF(inputCol="grams", outputCol="features", numFeatures=1 << 14)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    return Pipeline(stages=[frame, chars, bi, tri, merge, tf, lr])


def fit_name_model(lexicon: DataFrame) -> PipelineModel:
    """Fit on lexicon names labelled masculino (0) or feminino (1); ``ambos`` is left out."""
    labelled = lexicon.filter(F.col("gender").isin(*GENDERS)).select(
        "first_name", F.when(F.col("gender") == GENDERS[0], 0.0).otherwise(1.0).alias("label")
    )
    return name_pipeline().fit(labelled)


def infer_unknown_genders(model: PipelineModel, customers: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Predicted gender of customers whose first name is missing from the lexicon."""
    names = customers.withColumn("first_name", first_word_lower("name")).filter(F.col("first_name") != "")
    unknown = names.join(lexicon.select("first_name"), "first_name", "left_anti")
    scored = model.transform(unknown)
    labels = F.array(*[F.lit(g) for g in GENDERS])
    return scored.select(
        "customer_id",
        "name",
        "first_name",
        F.element_at(labels, F.col("prediction").cast("int") + 1).alias("predicted_gender"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )
