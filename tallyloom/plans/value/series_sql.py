"""DuckDB SQL for the series structure. Links are traversed one hop at a time with recursive CTEs."""

from tallyloom.plans.value.inputs_sql import (
    GROUP_FIELDS,
    cells,
    first_matches_sql,
    matches,
)


def _group_windows_sql(table: str, passthrough_columns: str = "id") -> str:
    return f"""
    SELECT {passthrough_columns}, group_no, is_primary, list(coalesce(cell, 0) ORDER BY step) AS steps
    FROM ({cells(table, passthrough_columns)}) JOIN ({GROUP_FIELDS}) USING (column_name) GROUP BY ALL
    """


SHARED_WINDOW_JOIN = f"""
SELECT test.id, len([x FOR x IN steps IF x <> 0])::INT AS n_nonzero, count(*) AS n_train_rows,
    min(train.id) AS first_train_id, avg(target) AS mean_target
FROM (SELECT * FROM ({_group_windows_sql("value_test")}) WHERE is_primary) test
JOIN (SELECT * FROM ({_group_windows_sql("value_train", "id, target")}) WHERE is_primary) train USING (steps)
GROUP BY 1, 2
"""

COLUMN_GROUP_AGREEMENT = f"""
WITH windows AS MATERIALIZED ({_group_windows_sql("value_train")}), compared AS (
    SELECT a.group_no, lag AS match_lag, a.steps[1:38 - lag] AS head, b.steps[lag + 3:] AS tail
    FROM ({matches("value_train", groups="is_primary")}) pairs
    JOIN windows a ON a.id = pairs.id JOIN windows b ON b.id = partner_id AND b.group_no = a.group_no
)
SELECT group_no, match_lag, count(head) AS n_pairs, count(*) FILTER (list_max(head || tail) > 0) AS n_informative,
    count(*) FILTER (list_max(head) > 0 AND head = tail) AS n_agree, n_agree / nullif(n_informative, 0) AS agreement
FROM (SELECT group_no, unnest(range(38))::INT AS match_lag FROM column_groups)
LEFT JOIN compared USING (group_no, match_lag) GROUP BY group_no, match_lag
"""

SERIES_COMPONENTS = f"""
WITH RECURSIVE pairs AS MATERIALIZED (SELECT id, partner_id FROM ({matches("value_train")}) WHERE value <> 0),
links AS (SELECT id AS a, partner_id AS b FROM pairs UNION SELECT partner_id, id FROM pairs),
reach(id, member) AS (SELECT id, id FROM value_train UNION SELECT id, b FROM reach JOIN links ON a = member)
SELECT id, min(member) AS series_id, count(*) AS series_size FROM reach GROUP BY id
"""

SERIES_TIMELINE = f"""
WITH RECURSIVE successors AS MATERIALIZED ({first_matches_sql("value_test", condition="id <> partner_id")}),
walk(id, end_id, n_hops, n_steps) AS (
    SELECT id, id, 0::BIGINT, 0::BIGINT FROM value_test
    UNION ALL
    SELECT walk.id, partner_id, n_hops + 1, n_steps + lag + 2 FROM walk JOIN successors ON successors.id = end_id
    WHERE n_hops < (SELECT count(*) FROM successors)
)
SELECT * FROM (SELECT id FROM value_test)
LEFT JOIN (SELECT * FROM walk WHERE end_id NOT IN (SELECT id FROM successors)) USING (id)
"""
