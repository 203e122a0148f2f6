"""Tests for value recovery on user-supplied tables, header files and predictions. All rows are synthetic."""

import pytest
from tallyloom.plans.value.corrections import correct_predictions
from tallyloom.plans.value.recovery import value_recovery_run
from tallyloom.sources import files
from tallyloom.sources.tables import InputError
from tests.support import create_df, read_report, collect_sorted_rows, stop

# Row 1 matches row 2 at lag 0, recovering the value 7. Row 2 matches row 3 at lag 1, recovering 9.
WINDOWS = [(1, 5, 4, 3, 2, 1), (2, 7, 6, 5, 4, 3), (3, 10, 9, 8, 7, 6)]
COLUMNS = ["a", "sep02", "c", "d", "e"]
COLUMN_NAME_FIXES = {"2-Sep": "sep02"}


def write(path, *lines):
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


@pytest.fixture
def headers(tmp_path):
    return [
        write(
            tmp_path / "group.csv",
            "Unnamed: 0,a,2-Sep,c,d,e,value_count",
            "0,1,2,3,4,5,6",
        )
    ]


@pytest.fixture
def ledger(spark):
    return create_df(
        spark,
        "key bigint, " + ", ".join(f"{column} double" for column in COLUMNS),
        WINDOWS,
    )


@pytest.fixture
def inputs(tmp_path):
    lines = [",".join(map(str, row)) for row in WINDOWS]
    write(tmp_path / "value_test.csv", ",".join(["ID", *COLUMNS]), *lines)
    write(
        tmp_path / "value_train.csv",
        ",".join(["ID", *COLUMNS, "target"]),
        *[f"t{line},20" for line in lines],
    )
    return str(tmp_path)


@pytest.mark.parametrize(
    ("cutoff", "second"), [(None, (2, 9.0, 1)), (1, (2, 0.5, None))]
)
def test_corrects_predictions_for_lags_below_cutoff(
    ledger, headers, tmp_path, cutoff, second
):
    predictions_path = write(
        tmp_path / "mine.csv", "guess,KEY", "0,1", "0.5,2", "0.25,4"
    )
    corrected_df = correct_predictions(
        ledger,
        "key",
        headers,
        predictions_path,
        COLUMN_NAME_FIXES,
        cutoff,
        str(tmp_path / "out"),
    )
    assert collect_sorted_rows(corrected_df) == [(1, 7.0, 0), second, (4, 0.25, None)]
    (counts,) = read_report(tmp_path / "out").values()
    assert counts == (
        {"replaced": 1, "kept": 2} if cutoff else {"replaced": 2, "kept": 1}
    )


def test_fails_fast_on_unknown_columns_duplicate_ids_and_invalid_cutoff(
    ledger, headers, tmp_path
):
    predictions_path = write(tmp_path / "mine.csv", "key,guess", "1,0", "1,2")
    with pytest.raises(InputError, match="lacks: 2-Sep"):
        correct_predictions(ledger, "key", headers, predictions_path)
    with pytest.raises(InputError, match="repeat the id 1"):
        correct_predictions(ledger, "key", headers, predictions_path, COLUMN_NAME_FIXES)
    with pytest.raises(ValueError, match="between 0 and 3"):
        correct_predictions(
            ledger, "key", headers, predictions_path, COLUMN_NAME_FIXES, cutoff=4
        )
