"""Predict a work's click rate from its reformer's experience, rating and turnaround time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.ads.claims import get_submitted_works
from tidemill.ads.delivery import (
    deduplicate_events,
    is_click,
    is_view,
    count_views_and_clicks,
)
from tidemill.ads.ratings import NEUTRAL_RATING, MAX_RATING
from tidemill.functions.splits import is_held_out
from tidemill.operators.logistic import Logistic
from tidemill.operators.ranking import top_per_group
from tidemill.plans.lineage import materialize

REG_PARAM = 1e-5

# A work's sample weight grows with its views but levels off around this count, so one popular work cannot dominate the fit.
MIN_TRAINING_VIEWS = 50


def _build_features() -> Column:
    """Build the feature array: rating, past works and hours on similar scales, plus null indicators for the first two."""
    rating = F.least(
        F.greatest(F.coalesce("rating", F.lit(NEUTRAL_RATING)), F.lit(0.0)),
        F.lit(MAX_RATING),
    )
    log_past_works, log_hours = (
        F.log1p(F.greatest(name, F.lit(0))) for name in ("past_works", "hours")
    )
    null_indicators = [
        F.col(name).isNull().cast("double") for name in ("rating", "past_works")
    ]
    return F.array(rating, log_past_works, log_hours, *null_indicators)


def _examples(works: DataFrame, events: DataFrame) -> DataFrame:
    """Build weighted positive (click) and negative (no click) training examples for each work with views."""
    views, clicks = F.col("views"), F.col("clicks")
    unique_events = deduplicate_events(
        events.filter(is_view() | is_click()), "claim_id", "kind"
    )
    viewed_works = works.join(
        unique_events.groupBy("claim_id")
        .agg(*count_views_and_clicks())
        .filter(views > 0),
        "claim_id",
    )
    click_rate = F.least(clicks / views, F.lit(1.0))
    weight = views / (views + MIN_TRAINING_VIEWS)
    weighted_labels = F.posexplode(
        F.array(weight * (1 - click_rate), weight * click_rate)
    ).alias("label", "weight")
    return viewed_works.select("features", weighted_labels).filter(F.col("weight") > 0)


def predict_click_rates(
    claims: DataFrame, members: DataFrame, events: DataFrame, output: str
) -> DataFrame:
    """Add a ``predicted_rate`` to every work, flag each article's best, and save the model to ``output``.

    The model is a logistic regression on observed click rates. The 20% of works marked ``held_out`` are not trained on.
    """
    model_columns = [
        is_held_out("claim_id").alias("held_out"),
        _build_features().alias("features"),
    ]
    works = materialize(
        get_submitted_works(claims, members).select(
            "claim_id", "article_id", *model_columns
        )
    )
    model = Logistic.fit(_examples(works.filter(~F.col("held_out")), events), REG_PARAM)
    model.save(claims.sparkSession, output)

    predictions = model.predict(works, "predicted_rate")
    best_works = top_per_group(
        predictions, ["article_id"], [F.desc("predicted_rate"), "claim_id"], 1
    )
    flagged = predictions.join(
        best_works.select("claim_id", F.lit(True).alias("is_best")), "claim_id", "left"
    )
    return flagged.fillna({"is_best": False})
