"""DuckDB SQL for the sparse model features."""

from tallyloom.plans.value.columns_sql import (
    DROP_DUPLICATE_COLUMNS,
    TARGET_MATCH_COLUMNS,
)
from tallyloom.plans.value.inputs_sql import BOTH_SPLITS, cells

_ROW_NUMBERS = f"SELECT split, id, row_number() OVER (PARTITION BY split ORDER BY id) - 1 AS row_no FROM {BOTH_SPLITS}"

PERIODIC_INDEX_FLAGS = f"""
SELECT *, array_to_string([if((row_no + 2) % i = 0, '1', '0') FOR i IN range(2, 100)], '') AS index_flags
FROM ({_ROW_NUMBERS})
"""

SPARSE_FEATURE_TABLE = f"""
WITH kept AS MATERIALIZED (
    SELECT * FROM ({cells(BOTH_SPLITS, "split, id")})
    WHERE column_name IN (SELECT column_name FROM ({DROP_DUPLICATE_COLUMNS}) WHERE NOT dropped)
        AND column_name IN (SELECT column_name FROM ({TARGET_MATCH_COLUMNS}) WHERE selected)
), summaries AS (
    SELECT split, id, avg(nullif(cell, 0)) AS nz_mean, max(nullif(cell, 0)) AS nz_max, min(nullif(cell, 0)) AS nz_min,
        (count(*) FILTER (cell = 0))::DOUBLE AS ez, avg(cell) AS mean, max(cell) AS max, min(cell) AS min
    FROM kept GROUP BY split, id
)
SELECT * FROM (
    SELECT split, id, column_name AS feature, cell AS feature_value FROM kept
    UNION ALL SELECT * FROM (UNPIVOT summaries ON COLUMNS(* EXCLUDE (split, id)))
    UNION ALL SELECT split, id, 'index' || i, if((row_no + 2) % i = 0, 1, 0)
        FROM (SELECT *, unnest(range(2, 100)) AS i FROM ({_ROW_NUMBERS}))
) WHERE feature_value <> 0
"""
