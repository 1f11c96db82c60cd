"""Batch scoring of warehouse facts with a saved model. Neither the warehouse nor the model is modified."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from raincheck.models.low_ratings import COLUMNS, LowRatingModel
from raincheck.operators.checkpoints import materialize
from raincheck.sources.stored import StoredTable
from raincheck.warehouse.refresh import with_origin
from raincheck.warehouse.store import Warehouse


def score_unseen_facts(warehouse: Warehouse, model_location: str) -> DataFrame:
    """Predict low-rating probability for facts dated after the training period or added after the initial load."""
    model = LowRatingModel(StoredTable(warehouse.spark, model_location).read())
    facts = with_origin(
        warehouse, warehouse.star().joined(restaurant=["business_id"], user=["user_id"])
    )
    unseen = facts.filter(model.is_later() | (col("origin") != "initial"))
    is_appended = (col("origin") == "delivery").alias("appended")
    return model.score(materialize(unseen.select(*COLUMNS, is_appended)), "appended")
