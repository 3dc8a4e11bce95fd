"""DuckDB reference queries for the jobs in ``registry``."""


def _factor_summary_sql(entity: str) -> str:
    return f"""
    SELECT '{entity}' AS entity, count(*) AS id_count,
        min({entity}_code) AS lowest_code, max({entity}_code) AS highest_code,
        max(len(factors))::INT AS vector_length, count(*) FILTER (norm = 0) AS zero_vectors,
        avg(norm) AS mean_norm, max(norm) AS max_norm
    FROM (
        SELECT *, sqrt(list_dot_product(factors::DOUBLE[], factors::DOUBLE[])) AS norm
        FROM {entity}_factors
    )"""


SAVE_AND_LOAD_MODEL = (
    f"{_factor_summary_sql('visitor')} UNION ALL {_factor_summary_sql('item')}"
)

BEST_RUN_PER_SWEEP = """
WITH winners AS (
    SELECT sweep_id, run_id AS best_run_id, factors, regularization, iterations, precision_10
    FROM training_runs WHERE precision_10 > 0 AND NOT isnan(precision_10)
    QUALIFY row_number() OVER (
        PARTITION BY sweep_id ORDER BY precision_10 DESC, started_at, run_id) = 1
)
SELECT * FROM (SELECT sweep_id, count(*) AS run_count FROM training_runs GROUP BY ALL)
LEFT JOIN winners USING (sweep_id)"""

COMPARE_RUN_SETTINGS = """
SELECT factors, regularization, iterations, count(*) AS run_count, count(finite) AS scored_runs,
    avg(finite) AS mean_precision, stddev_samp(finite) AS stddev_precision,
    max(finite) AS best_precision
FROM (SELECT *, if(isfinite(precision_10), precision_10, NULL) AS finite FROM training_runs)
WHERE factors IS NOT NULL AND regularization IS NOT NULL AND iterations IS NOT NULL GROUP BY ALL"""
