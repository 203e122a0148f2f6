"""DuckDB SQL for column selection. Duplicate columns are detected by comparing their values as ordered lists."""

from tallyloom.plans.value.inputs_sql import GROUP_FIELDS, cells

_TRAIN_CELLS = cells("value_train", "id, target")

DROP_CONSTANT_COLUMNS = f"""
SELECT column_name, column_no, count(DISTINCT cell) = 1 AS dropped, if(dropped, min(cell), NULL) AS constant_value
FROM ({_TRAIN_CELLS}) GROUP BY column_name, column_no
"""

DROP_DUPLICATE_COLUMNS = f"""
SELECT column_name, nullif(arg_min(column_name, column_no) OVER (PARTITION BY content), column_name) AS duplicate_of,
    duplicate_of IS NOT NULL AS dropped
FROM (
    SELECT column_name, column_no, list(cell ORDER BY id) AS content
    FROM ({_TRAIN_CELLS}) GROUP BY ALL HAVING count(DISTINCT cell) <> 1
)
"""

TARGET_MATCH_COLUMNS = f"""
SELECT column_name, count(*) FILTER (cell = target) AS n_equal,
    count(*) FILTER ((cell - target) / target < 0.05::DOUBLE) AS n_near,
    n_equal > 30 AND n_near > 3500 AS selected_absolute,
    n_equal * 4500 > 30 * count(*) AND n_near * 4500 > 3500 * count(*) AS selected
FROM ({_TRAIN_CELLS}) GROUP BY column_name
"""

HEADER_COLUMN_GROUPS = f"""
SELECT * FROM ({GROUP_FIELDS})
JOIN (
    SELECT column_name, count(*) FILTER (cell <> 0) AS n_nonzero FROM ({_TRAIN_CELLS}) GROUP BY ALL
) USING (column_name)
"""
