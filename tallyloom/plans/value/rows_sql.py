"""DuckDB SQL for the row-wise statistics."""

from tallyloom.plans.value.inputs_sql import BOTH_SPLITS, rows

_ROW_AMOUNTS = f"""
SELECT *, [x FOR x IN amounts IF x <> 0] AS nonzero,
    exp(list_avg([ln(1 + x) FOR x IN amounts IF x > 0])) - 1 AS log_mean
FROM ({rows(BOTH_SPLITS, "split, id, target")})
"""

ROW_NONZERO_STATS = f"""
SELECT split, id, len([x FOR x IN amounts IF x = 0])::INT AS n_zeros, list_avg(nonzero) AS nz_mean,
    list_max(nonzero) AS nz_max, list_min(nonzero) AS nz_min, log_mean AS nz_log_mean
FROM ({_ROW_AMOUNTS})
"""

UNION_TRAIN_TEST = f"""
SELECT split, id, coalesce(target, avg(target) OVER ()) AS target, len(nonzero)::INT AS n_nonzero,
    coalesce(list_sum(amounts), 0) AS cell_sum
FROM ({_ROW_AMOUNTS})
"""

USER_ROW_FUNCTION = f"SELECT id, list_median(nonzero) AS nz_median FROM ({_ROW_AMOUNTS}) WHERE split = 'test'"

REGRESSION_METRICS = f"""
SELECT predictor, count(*) AS n_rows, avg((p - target) ** 2) AS mse, avg((ln(1 + p) - ln(1 + target)) ** 2) AS msle,
    sqrt(msle) AS rmsle
FROM (
    UNPIVOT (
        SELECT target, avg(target) OVER () AS train_mean, coalesce(list_avg(nonzero), exp(14.49) - 1) AS nonzero_mean,
            coalesce(log_mean, exp(14.49) - 1) AS nonzero_log_mean
        FROM ({_ROW_AMOUNTS}) WHERE split = 'train'
    ) ON train_mean, nonzero_mean, nonzero_log_mean INTO NAME predictor VALUE p
) GROUP BY predictor
"""
