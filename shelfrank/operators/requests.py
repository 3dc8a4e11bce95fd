"""Parse, validate and score requests to the recommendation service."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scoring import COSINE, DOT, SimilarityMetric
from shelfrank.functions.times import hour_start
from shelfrank.operators.catalogue import Catalogue
from shelfrank.operators.ranking import DEFAULT_TOP_N
from shelfrank.schemas import ITEM, VISITOR, Entity

ANSWER_TYPE = "array<struct<item_id: bigint, score: double>>"
SUBJECT_KEY = ["subject_id", "endpoint"]
# For row-level output, lists longer than this are never collected into a single array.
LONG_LIST = 100_000


class Endpoint(NamedTuple):
    """A request type: its subject entity, similarity metric and response format."""

    name: str
    subject: Entity
    measure: SimilarityMetric
    list_name: str
    unknown_status: str


RECOMMENDATIONS = Endpoint(
    "recommendations", VISITOR, DOT, "recommendations", "unknown"
)
SIMILAR = Endpoint("similar", ITEM, COSINE, "similarities", "not_found")
ENDPOINTS = (RECOMMENDATIONS, SIMILAR)


def select_by_endpoint(build_expr: Callable[[Endpoint], Column]) -> Column:
    """Select the expression that corresponds to each row's ``endpoint``."""
    return F.coalesce(
        *(
            F.when(F.col("endpoint") == endpoint.name, build_expr(endpoint))
            for endpoint in ENDPOINTS
        )
    )


def parse_ranking_requests(
    requests: DataFrame, endpoints: Sequence[Endpoint] = ENDPOINTS
) -> DataFrame:
    """Filter requests to ``endpoints``, add ``subject_id`` and ``is_valid``, and default ``n``."""
    ranking_requests = requests.filter(
        F.col("endpoint").isin([endpoint.name for endpoint in endpoints])
    )
    return ranking_requests.select(
        "request_id",
        "requested_at",
        "endpoint",
        select_by_endpoint(lambda endpoint: F.col(endpoint.subject.id)).alias(
            "subject_id"
        ),
        F.coalesce("n", F.lit(DEFAULT_TOP_N)).alias("n"),
    ).withColumn("is_valid", F.expr("subject_id IS NOT NULL AND n > 0"))


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that fail validation, with a ``reason``. Health checks are ignored."""
    reason = (
        F.when(
            ~F.col("endpoint").isin([endpoint.name for endpoint in ENDPOINTS]),
            "bad_endpoint",
        )
        .when(
            select_by_endpoint(lambda endpoint: F.col(endpoint.subject.id)).isNull(),
            "missing_id",
        )
        .when(F.col("n") <= 0, "bad_n")
    )
    with_reason = requests.filter("endpoint != 'health'").withColumn("reason", reason)
    return with_reason.filter("reason IS NOT NULL")


class RequestScorer:
    """Scores requests with one model: visitors by dot product, items by cosine, no exclusions.

    ``factors`` returns the factor table of an entity. Item catalogues are built once and cached,
    so a stream can reuse one scorer across micro-batches.
    """

    def __init__(
        self,
        factors: Callable[[Entity], DataFrame],
        endpoints: Sequence[Endpoint] = ENDPOINTS,
    ):
        self._items = factors(ITEM)
        self._subjects = {
            endpoint: factors(endpoint.subject).select(
                F.lit(endpoint.name).alias("endpoint"),
                F.col(endpoint.subject.id).alias("subject_id"),
                "factors",
            )
            for endpoint in endpoints
        }
        self._catalogues: dict[Endpoint, Catalogue] = {}

    @cached_property
    def is_long(self) -> Column:
        """Whether a request's result would have more than LONG_LIST entries."""
        return F.least("n", F.lit(self._items.count())) > LONG_LIST

    def recognise(self, requests: DataFrame) -> DataFrame:
        """Add ``is_known``: whether the model has a vector for the request's subject."""
        subjects = (df.drop("factors") for df in self._subjects.values())
        known_subjects = reduce(DataFrame.unionByName, subjects).withColumn(
            "is_known", F.lit(True)
        )
        return requests.join(known_subjects, SUBJECT_KEY, "left").fillna(
            {"is_known": False}
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Add ``answer``: the subject's top ``n`` items, or null for an unknown subject.

        Each subject is ranked once, to the largest ``n`` requested, however often it is requested.
        """
        depths = (
            requests.filter("n > 0")
            .groupBy(*SUBJECT_KEY)
            .agg(F.max("n").alias("depth"))
        )
        endpoint_rankings = (
            self._rank(endpoint, depths) for endpoint in self._subjects
        )
        rankings = reduce(DataFrame.unionByName, endpoint_rankings)
        answer = F.expr("slice(ranking, 1, least(greatest(n, 0), size(ranking)))").cast(
            ANSWER_TYPE
        )
        return (
            requests.join(rankings, SUBJECT_KEY, "left")
            .withColumn("answer", answer)
            .drop("ranking")
        )

    def long_answer_rows(self, requests: DataFrame) -> DataFrame:
        """Return the same rows as ``flatten_answers``, for lists too long to collect in an array."""
        depths = requests.groupBy(*SUBJECT_KEY).agg(F.max("n").alias("depth"))
        entries = (
            self._catalogue(endpoint)
            .entries(self._queries(endpoint, depths))
            .withColumns(
                {"endpoint": F.lit(endpoint.name), "subject_id": F.col("query_id")}
            )
            for endpoint in self._subjects
        )
        top_entries = requests.join(
            reduce(DataFrame.unionByName, entries), SUBJECT_KEY
        ).filter("place <= n")
        return top_entries.selectExpr(
            "request_id", "int(place) AS item_rank", "candidate_id AS item_id", "score"
        )

    def _catalogue(self, endpoint: Endpoint) -> Catalogue:
        if endpoint not in self._catalogues:
            self._catalogues[endpoint] = Catalogue(
                self._items, "item_id", endpoint.measure
            )
        return self._catalogues[endpoint]

    def _queries(self, endpoint: Endpoint, depths: DataFrame) -> DataFrame:
        requested_subjects = depths.join(self._subjects[endpoint], SUBJECT_KEY)
        return requested_subjects.selectExpr(
            "subject_id AS query_id", "factors", "depth"
        )

    def _rank(self, endpoint: Endpoint, depths: DataFrame) -> DataFrame:
        rankings = self._catalogue(endpoint).best(self._queries(endpoint, depths))
        return rankings.selectExpr(
            f"'{endpoint.name}' AS endpoint", "query_id AS subject_id", "ranking"
        )


def responses(scored_requests: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Format scored requests as responses: a status and a list, empty unless the status is 'ok'."""
    status = (
        F.when(~F.col("is_valid"), "invalid")
        .when(F.isnull("answer"), endpoint.unknown_status)
        .otherwise("ok")
    )
    return scored_requests.select(
        "request_id",
        F.col("subject_id").alias(endpoint.subject.id),
        "n",
        status.alias("status"),
        F.coalesce("answer", F.array().cast(ANSWER_TYPE)).alias(endpoint.list_name),
    )


def flatten_answers(scored_requests: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode ``answer`` into rows of ``passthrough_columns``, item_rank, item_id and score."""
    entries = scored_requests.selectExpr(
        *passthrough_columns, "posexplode(answer) AS (index, entry)"
    )
    return entries.selectExpr(
        *passthrough_columns, "index + 1 AS item_rank", "entry.item_id", "entry.score"
    )


def count_outcomes_by_hour(flagged_requests: DataFrame) -> DataFrame:
    """Count the answered, unknown and invalid requests per endpoint and hour."""
    is_unknown = F.expr("is_valid AND NOT is_known")
    hour = hour_start(F.col("requested_at")).alias("hour_start")
    return flagged_requests.groupBy("endpoint", hour).agg(
        F.count("*").alias("request_count"),
        F.expr("count_if(is_valid AND is_known) AS answered_count"),
        F.count_if(is_unknown).alias("unknown_count"),
        F.expr("count_if(NOT is_valid) AS invalid_count"),
        F.count_distinct(F.when(is_unknown, F.col("subject_id"))).alias("unknown_ids"),
    )
