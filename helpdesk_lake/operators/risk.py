"""Which open conversations are likely to end in a negative rating, so that a senior agent can step in."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpdesk_lake.operators.ordered import add_earlier
from helpdesk_lake.operators.reports import scoped_facts

#: Signs are hashed to so many features, however many tags there are.
FEATURES = 1 << 12
#: Keeps rare tags from swaying the model.
REGULARISATION = 0.02


def with_signs(facts: DataFrame, customer_of: DataFrame) -> DataFrame:
    """Support conversations with ``signs``: response band, tags, and what is known of the customer.

    ``customer_of`` names the customer (``conversation_id``, ``customer_id``) where known.
    Of a customer's ratings only those count that were given before the conversation began.
    """
    rows = scoped_facts(facts).join(customer_of, "conversation_id", "left")
    began = rows.filter("customer_id IS NOT NULL").select("customer_id", F.col("conversation_created_at").alias("at"), "conversation_id", F.lit(None).cast("boolean").alias("was_bad"))
    rated = rows.filter("customer_id IS NOT NULL AND has_csat AND csat_created_at IS NOT NULL").select("customer_id", F.col("csat_created_at").alias("at"), "conversation_id", F.col("is_csat_negative").alias("was_bad"))
    followed = add_earlier(
        began.unionAll(rated), "customer_id", ("at", "conversation_id"),
        counts={"bad": F.coalesce("was_bad", F.lit(False)), "good": F.coalesce(~F.col("was_bad"), F.lit(False))}, slice_unit="day",
    )
    history = followed.filter("was_bad IS NULL").select("conversation_id", "bad", "good")
    tags = F.transform(F.filter(F.coalesce("tag_names", F.array().cast("array<string>")), lambda t: t.isNotNull()), lambda t: F.concat(F.lit("tag "), F.lower(F.trim(t))))
    signs = F.concat(
        F.array(F.concat(F.lit("answered "), "frt_bucket")),
        tags,
        F.when(F.col("bad") > 0, F.array(F.lit("was unhappy before"))).otherwise(F.array()),
        F.when(F.col("good") > 0, F.array(F.lit("was happy before"))).otherwise(F.array()),
    )
    return rows.join(history, "conversation_id", "left").withColumn("signs", F.array_distinct(signs))


def fitted_risk(signs: DataFrame) -> PipelineModel | None:
    """A logistic model of negative ratings, fitted on the rated conversations; None without any."""
    rated = signs.filter("has_csat").select("signs", F.col("is_csat_negative").cast("double").alias("label"))
    if rated.isEmpty():
        return None
    hashed = HashingTF(inputCol="signs", outputCol="features", numFeatures=FEATURES, binary=True)
    return Pipeline(stages=[hashed, LogisticRegression(regParam=REGULARISATION, standardization=False)]).fit(rated)


def with_risk(signs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``negative_csat_risk``, the probability of a negative rating should the customer rate; NULL without a model."""
    if model is None:
        return signs.withColumn("negative_csat_risk", F.lit(None).cast("double"))
    return model.transform(signs).withColumn("negative_csat_risk", vector_to_array("probability")[1])


def negative_csat_risk(signs: DataFrame) -> DataFrame:
    """Open support conversations, each with its risk of a negative rating, its agent and the signs it was judged by."""
    return with_risk(signs.filter("is_open"), fitted_risk(signs)).select(
        "conversation_id", "conversation_created_at", F.col("last_support_assignee_id").alias("admin_id"), "signs", "negative_csat_risk"
    )
