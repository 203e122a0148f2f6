"""DuckDB SQL for target recovery and its coverage and error curves."""

from tallyloom.plans.value.inputs_sql import (
    BOTH_SPLITS,
    first_matches_sql,
    log_fallback_sql,
    matches,
)

SHIFTED_MATCH = f"""
SELECT id, partner_id, coalesce(value, 0) AS matched_value
FROM (SELECT id FROM value_train) LEFT JOIN ({matches("value_train", 1)}) USING (id)
"""

MULTI_LAG_MATCH = f"""
SELECT id, {", ".join(f"max(value) FILTER (lag = {lag}) AS leaked_target_{lag}" for lag in range(38))},
    arg_min(value, lag) FILTER (lag < 37) AS compiled_leak
FROM (SELECT id FROM value_test) LEFT JOIN (SELECT * FROM ({matches("value_test")}) WHERE value <> 0) USING (id)
GROUP BY id
"""

POOLED_FIRST_MATCH = f"""
SELECT split, id, lag AS first_lag, value AS recovered, partner_split, partner_id
FROM (SELECT split, id FROM {BOTH_SPLITS}) LEFT JOIN ({first_matches_sql(BOTH_SPLITS, 37)}) USING (id)
LEFT JOIN (SELECT split AS partner_split, id AS partner_id FROM {BOTH_SPLITS}) USING (partner_id)
"""

MATCH_COVERAGE_CURVE = f"""
SELECT 'train' AS split, max_lag::INT AS max_lag, count(id) AS leaky_count, avg((value = target)::INT) AS leaky_correct
FROM range(38) lags(max_lag)
LEFT JOIN (SELECT * FROM ({first_matches_sql("value_train")}) JOIN (SELECT id, target FROM value_train) USING (id))
    ON lag <= max_lag
GROUP BY max_lag
UNION ALL
SELECT 'test', max_lag::INT, count(id), NULL
FROM range(38) lags(max_lag) LEFT JOIN ({first_matches_sql("value_test")}) ON lag <= max_lag GROUP BY max_lag
"""

MATCH_ERROR_CURVE = f"""
SELECT cutoff, sqrt(avg((if(lag < cutoff, ln(1 + value), fallback) - ln(1 + target)) ** 2)) AS score
FROM (
    SELECT *, unnest(range(38))::INT AS cutoff
    FROM ({log_fallback_sql("value_train", "id, target")}) LEFT JOIN ({first_matches_sql("value_train")}) USING (id)
) GROUP BY cutoff
"""

BEST_LAG_RECOMPILE = f"""
WITH curve AS MATERIALIZED ({MATCH_ERROR_CURVE}), best AS (
    SELECT min(cutoff) FROM curve WHERE score <= (SELECT min(score) FROM curve) + 1e-9
)
SELECT id, if(lag < (FROM best), value, 0) AS compiled_leak, (FROM best) AS best_lag,
    (SELECT min(score) FROM curve) AS best_score
FROM (SELECT id FROM value_train) LEFT JOIN ({first_matches_sql("value_train")}) USING (id)
"""
