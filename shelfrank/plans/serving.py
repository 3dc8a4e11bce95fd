"""Batch serving and reporting jobs for API requests.

``model_dir`` is a directory of factor tables or a model store. It defaults to ``data_dir``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.monitoring import count_follow_up_events
from shelfrank.operators.requests import (
    RECOMMENDATIONS,
    SIMILAR,
    Endpoint,
    RequestScorer,
    parse_ranking_requests,
    count_outcomes_by_hour,
    responses,
)
from shelfrank.sources.models import CorruptModelError, ModelNotLoadedError, load_model
from shelfrank.sources.scratch import materialize, resolve_output_dir
from shelfrank.sources.tables import read_table, replace_table

log = logging.getLogger(__name__)


def answer_recommendation_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the visitor's top-N items, including seen items, for each recommendation request.

    Unknown visitors get an empty list. Overwrites the ``recommendations_responses`` table.
    """
    return _answer_endpoint_requests(
        spark, data_dir, output_dir, model_dir, RECOMMENDATIONS
    )


def answer_similar_item_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the item's nearest neighbors, including itself, for each similar-item request.

    Unknown items get the status 'not_found'. Overwrites the ``similar_responses`` table.
    """
    return _answer_endpoint_requests(spark, data_dir, output_dir, model_dir, SIMILAR)


def answer_health_requests(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Report, for each health check request, whether the model loads and passes verification."""
    model_loaded = True
    try:
        load_model(spark, model_dir or data_dir).verify()
    except (ModelNotLoadedError, CorruptModelError) as exc:
        log.warning("%s", exc)
        model_loaded = False
    requests_df = read_table(spark, data_dir, "api_requests").filter(
        "endpoint = 'health'"
    )
    return requests_df.select(
        "request_id",
        F.lit("ok").alias("status"),
        F.lit(model_loaded).alias("model_loaded"),
    )


def request_outcomes_by_hour(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Count answerable, unknown-ID and invalid requests per endpoint and hour."""
    scorer = RequestScorer(load_model(spark, model_dir or data_dir).factors)
    requests_df = parse_ranking_requests(read_table(spark, data_dir, "api_requests"))
    return count_outcomes_by_hour(scorer.recognise(requests_df))


def recommendation_follow_up(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Count recommended items viewed, added to cart and bought within 24 hours of each request."""
    scorer = RequestScorer(
        load_model(spark, model_dir or data_dir).factors, [RECOMMENDATIONS]
    )
    requests_df = read_table(spark, data_dir, "api_requests")
    valid_requests_df = parse_ranking_requests(requests_df, [RECOMMENDATIONS]).filter(
        "is_valid"
    )
    recommendations_df = (
        scorer.answer(
            valid_requests_df.select("endpoint", "subject_id", "n").distinct()
        )
        .filter("answer IS NOT NULL")
        .selectExpr("subject_id AS visitor_id", "n", "answer.item_id AS item_ids")
    )
    return count_follow_up_events(
        valid_requests_df.selectExpr(
            "request_id", "requested_at", "subject_id AS visitor_id", "n"
        ),
        materialize(recommendations_df),
        read_table(spark, data_dir, "raw_events"),
    )


def _answer_endpoint_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    model_dir: str | None,
    endpoint: Endpoint,
) -> DataFrame:
    scorer = RequestScorer(load_model(spark, model_dir or data_dir).factors, [endpoint])
    scored_df = scorer.answer(
        parse_ranking_requests(read_table(spark, data_dir, "api_requests"), [endpoint])
    )
    output_dir = resolve_output_dir(spark, output_dir)
    return replace_table(
        responses(scored_df, endpoint), output_dir, f"{endpoint.name}_responses"
    )
