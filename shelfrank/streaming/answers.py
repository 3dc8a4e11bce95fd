"""Streaming job that scores ranking requests with the deployed model."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.requests import (
    RequestScorer,
    flatten_answers,
    parse_ranking_requests,
)
from shelfrank.session import run_concurrently
from shelfrank.sources.models import ModelStore, load_model
from shelfrank.sources.scratch import materialize
from shelfrank.streaming.runner import StreamJob

_ANSWER_SCHEMA = "request_id bigint, item_rank int, item_id bigint, score double"
_UNKNOWN_SCHEMA = "request_id bigint, endpoint string, subject_id bigint"


def stream_request_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    batch_size: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append the ranked items for incoming requests to ``request_answers``, and return that table.

    Valid requests for IDs missing from the model go to ``unknown_requests``. If ``model_dir`` is a
    model store, each micro-batch is scored with the published version as of the batch's start.
    """
    job = StreamJob(spark, "answers", output_dir, batch_size, poll_seconds)
    answers_table = job.batch_table("request_answers", _ANSWER_SCHEMA)
    unknown_table = job.batch_table("unknown_requests", _UNKNOWN_SCHEMA)
    store = ModelStore(spark, model_dir or data_dir)

    @lru_cache(maxsize=1)
    def get_scorer(version: str | None) -> RequestScorer:
        model = store.load(version) if version else load_model(spark, store.path)
        return RequestScorer(model.factors)

    def score_batch(requests_df: DataFrame, batch: str) -> None:
        scorer, requests_df = get_scorer(store.published_version()), materialize(
            requests_df
        )
        answers_df = flatten_answers(
            scorer.answer(requests_df.filter(~scorer.is_long)), "request_id"
        )
        if not (long_requests_df := requests_df.filter(scorer.is_long)).isEmpty():
            answers_df = answers_df.unionByName(
                scorer.long_answer_rows(long_requests_df)
            )
        run_concurrently(
            spark,
            lambda: answers_table.append(answers_df, batch),
            lambda: unknown_table.append(
                scorer.recognise(requests_df).filter("NOT is_known"), batch
            ),
        )

    # Load the model up front so that a missing model fails at startup, not on the first request.
    get_scorer(store.published_version())
    job.run(
        parse_ranking_requests(job.read_table(data_dir, "api_requests")).filter(
            "is_valid"
        ),
        score_batch,
    )
    return answers_table.read()
