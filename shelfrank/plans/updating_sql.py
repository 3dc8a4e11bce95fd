"""DuckDB SQL equivalent of the id map job in ``updating``."""


def _extended_id_map_sql(entity: str) -> str:
    return f"""
    SELECT '{entity}' AS entity, {entity}_id AS entity_id, {entity}_code AS entity_code,
        false AS is_new
    FROM {entity}_factors
    UNION ALL
    SELECT '{entity}', {entity}_id, row_number() OVER (ORDER BY {entity}_id)
        + (SELECT coalesce(max({entity}_code), -1) FROM {entity}_factors), true
    FROM (SELECT {entity}_id FROM raw_events EXCEPT SELECT {entity}_id FROM {entity}_factors)
    WHERE {entity}_id IS NOT NULL"""


EXTEND_MODEL_ID_MAPS = (
    f"{_extended_id_map_sql('visitor')} UNION ALL {_extended_id_map_sql('item')}"
)
