"""DuckDB SQL for the value models' cross-validation folds."""

CONTIGUOUS_FOLDS = (
    "SELECT id, (ntile(3) OVER (ORDER BY id) - 1)::INT AS fold FROM value_train"
)
