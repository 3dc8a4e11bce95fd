"""Explanations shuffle an item's vector once per block, not once per visitor."""

import numpy as np
import pytest

from shelfrank.operators import explanations
from shelfrank.schemas import PAIR_SCORE_SCHEMA, Factors
from tests.tables import collect_rows


def test_each_block_receives_each_vector_once(spark):
    vectors = spark.range(9).selectExpr("id AS item_id", "array(float(id)) AS factors")
    pair_exprs = [
        "id div 5 AS visitor_id",
        "id % 5 AS item_id",
        "1L AS score",
        "0 AS slice",
    ]

    def get_max_row_index(block):
        return block.entries.group_by("block").aggregate([("row", "max")])

    result = explanations._apply_in_blocks(
        vectors,
        2,
        spark.range(500).selectExpr(*pair_exprs),
        get_max_row_index,
        "block int, row_max int",
    )

    assert sorted(collect_rows(result)) == [(0, 4), (1, 4)]


@pytest.mark.parametrize("items_per_slice", [1, 100])
def test_explanation_is_null_without_history_or_vector(spark, items_per_slice):
    matrix = np.array([[1.0, 0.0], [1.0, 2.0], [0.0, 3.0]])
    items = spark.createDataFrame(
        enumerate(matrix.tolist()), "item_id long, factors array<float>"
    )
    scores = spark.createDataFrame([(0, 0, 2), (0, 1, 5)], PAIR_SCORE_SCHEMA)
    rec_rows = [(0, 1, 2), (0, 2, 77), (1, 1, 2), (None, 1, 2)]
    recs_df = spark.createDataFrame(
        rec_rows, "visitor_id long, item_rank int, item_id long"
    )
    model = Factors(items.toDF("visitor_id", "factors"), items)

    explained = explanations.explain_recommendations(
        recs_df, scores, model, 0.01, items_per_slice
    )

    normal_matrix = 0.01 * np.eye(2) + (matrix.T * [2, 5, 1]) @ matrix
    contributions = [2, 5] * (matrix[:2] @ np.linalg.solve(normal_matrix, matrix[2]))
    first, *others = sorted(
        collect_rows(explained), key=lambda row: rec_rows.index(row[:3])
    )
    assert first[3:] == pytest.approx(
        (contributions.argmax(), contributions.max(), contributions.sum())
    )
    assert others == [(*row, None, None, None) for row in rec_rows[1:]]
