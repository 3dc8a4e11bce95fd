"""Brute-force, dense-matrix reference implementations of the blocked and sharded algorithms."""

from collections import Counter

import numpy as np

from tests.tables import collect_rows, read_table_rows

WEIGHTS = {"view": 1, "addtocart": 2, "transaction": 5}


def compute_pair_scores(events):
    """Return the score of each (visitor, item) pair, keeping only positive scores."""
    scores = Counter()
    for _, visitor, event_type, item, _ in events:
        if visitor is not None and item is not None:
            scores[visitor, item] += WEIGHTS.get(event_type, 0)
    return +scores


def read_vectors(data_dir, entity):
    """Read a factor table into a dict mapping each id to its vector."""
    return {
        id_: np.array(vector)
        for id_, _, vector in read_table_rows(data_dir, f"{entity}_factors")
    }


def split_vectors_by_entity(factors_df):
    """Split (entity, entity_id, factors) rows into visitor vectors and item vectors."""
    rows = collect_rows(factors_df.select("entity", "entity_id", "factors"))
    return [
        {id_: np.array(vector) for entity, id_, vector in rows if entity == entity_type}
        for entity_type in ("visitor", "item")
    ]


def transpose_scores(scores):
    """Swap the two ids of every pair."""
    return {(item, visitor): score for (visitor, item), score in scores.items()}


def solve_factors(scores, fixed_factors, regularization=0.01):
    """Solve a weighted ridge regression for each row id with a score against ``fixed_factors``."""
    matrix = np.array(list(fixed_factors.values()))
    factors = {}
    for row_id in {row_id for row_id, col_id in scores if col_id in fixed_factors}:
        row = np.array(
            [scores.get((row_id, col_id), 0) for col_id in fixed_factors], dtype=float
        )
        weights = np.where(row > 0, row, 1.0)
        normal_matrix = (matrix.T * weights) @ matrix + regularization * np.eye(
            matrix.shape[1]
        )
        factors[row_id] = np.linalg.solve(normal_matrix, matrix.T @ row)
    return factors


def run_als_iteration(scores, items, regularization=0.01):
    """Solve the visitor factors, then the item factors. Items without a score get zero vectors."""
    scores = {pair: score for pair, score in scores.items() if pair[1] in items}
    visitors = solve_factors(scores, items, regularization)
    zeros = {item: np.zeros(len(vector)) for item, vector in items.items()}
    return visitors, {
        **zeros,
        **solve_factors(transpose_scores(scores), visitors, regularization),
    }


def objective(scores, visitors, items, regularization=0.01):
    """Return the weighted squared error over the full score matrix plus the L2 penalty."""
    visitor_matrix = np.array(list(visitors.values()))
    item_matrix = np.array(list(items.values()))
    score_matrix = np.array(
        [[scores.get((visitor, item), 0) for item in items] for visitor in visitors]
    )
    predictions = visitor_matrix @ item_matrix.T
    loss = np.where(
        score_matrix > 0, score_matrix * (1 - predictions) ** 2, predictions**2
    ).sum()
    return loss + regularization * ((visitor_matrix**2).sum() + (item_matrix**2).sum())


def ranking(vector, candidates, excluded=(), cosine=False, decimals=None):
    """Rank the candidates against ``vector`` and return (id, score) pairs, highest score first."""

    def score(candidate):
        dot_product = sum(float(a) * float(b) for a, b in zip(vector, candidate))
        norm_product = float(np.linalg.norm(vector) * np.linalg.norm(candidate))
        return (
            (dot_product / norm_product if norm_product else 0.0)
            if cosine
            else dot_product
        )

    def sort_key(entry):
        id_, value = entry
        return -(round(value, decimals) if decimals else value), id_

    scored = [
        (id_, score(candidate))
        for id_, candidate in candidates.items()
        if id_ not in excluded
    ]
    return sorted(scored, key=sort_key)


def assert_vectors_close(actual, expected, tolerance=1e-8):
    """Assert that both mappings have the same ids and that their vectors match within tolerance."""
    assert actual.keys() == expected.keys()
    for id_, vector in expected.items():
        np.testing.assert_allclose(actual[id_], vector, rtol=tolerance, atol=tolerance)
