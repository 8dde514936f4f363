"""Who a conversation's customer is, and what customers come back with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helpdesk_lake.functions.metrics import boundary_diff, count_true, csat_flags
from helpdesk_lake.operators.conversations import earliest
from helpdesk_lake.operators.ordered import add_earlier
from helpdesk_lake.operators.sequences import is_customer_message
from helpdesk_lake.operators.staging import latest_by_key, type_conversations

RATED_BY_SCHEMA = "customer struct<id: string>"


def conversations_with_customer(raw_conversations: DataFrame, parts: DataFrame) -> DataFrame:
    """Staged conversations whose customer is known, with ``customer_id``.

    The latest version's rating names the customer, even where the rating itself is
    null.  Failing that, the author of the first customer message counts.
    """
    latest = latest_by_key(raw_conversations.filter("id IS NOT NULL"), ["id"])
    staged = type_conversations(latest, carry=["conversation_rating"])
    named = F.from_json("conversation_rating", RATED_BY_SCHEMA)["customer"]["id"]
    wrote = is_customer_message() & F.col("author_id").isNotNull()
    authors = parts.filter(wrote).groupBy("conversation_id").agg(F.min_by("author_id", earliest(wrote)).alias("_first_author"))
    joined = staged.withColumn("_named", named).join(authors, "conversation_id", "left")
    known = joined.withColumn("customer_id", F.coalesce("_named", "_first_author")).filter("customer_id IS NOT NULL")
    return known.drop("conversation_rating", "_named", "_first_author")


def customer_history(conversations: DataFrame) -> DataFrame:
    """Per customer: conversations, rated and badly rated ones, and when the first and last began."""
    has_csat, _, is_negative = csat_flags(F.col("csat_rating"))
    return conversations.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("nb_conversations"),
        count_true(has_csat).alias("nb_rated"),
        count_true(is_negative).alias("nb_csat_negative"),
        F.min("created_at").alias("first_conversation_at"),
        F.max("created_at").alias("last_conversation_at"),
    )


def share_a_name(left: Column, right: Column) -> Column:
    """Whether two lists of names hold one in common; NULL lists and NULL names match nothing."""
    named = [F.filter(names, lambda name: name.isNotNull()) for names in (left, right)]
    return F.coalesce(F.arrays_overlap(*named), F.lit(False))


def repeat_contacts(conversations: DataFrame) -> DataFrame:
    """Every conversation but a customer's first, with the one before it, the time between and whether tags recur."""
    columns = ("conversation_id", "created_at", "tag_names", "csat_rating")
    followed = add_earlier(
        conversations.select("customer_id", *columns), "customer_id", ("created_at", "conversation_id"),
        latest={"previous": F.struct(*columns)}, slice_unit="day",
    )
    return followed.filter("previous IS NOT NULL").select(
        "conversation_id",
        "customer_id",
        F.col("previous.conversation_id").alias("previous_conversation_id"),
        boundary_diff("minute", F.col("previous.created_at"), F.col("created_at")).alias("minutes_since_previous"),
        share_a_name(F.col("tag_names"), F.col("previous.tag_names")).alias("same_topic"),
        F.col("previous.csat_rating").alias("previous_csat_rating"),
    )
