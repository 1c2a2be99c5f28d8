"""Export files against a ledger, both made up for the test."""

from __future__ import annotations

import csv
import datetime as dt
from decimal import Decimal

from ledgerlens.operators.reconcile import _cells, reconcile_lines
from ledgerlens.schema import LEDGER_COLUMNS
from ledgerlens.sources.staging import read_numbered_exports, typed_lines, validate_lines
from ledgerlens.sources.tables import ledger_from_records

DAY = dt.date(2024, 5, 1)
ROW = {"posted_date": DAY, "value_date": DAY, "merchant_name": "Café, \"Au\nLait\" \\", "amount": Decimal("-3.50")}
ROW |= {"currency": "GBP", "user_id": "u", "channel": "POS"}


def status_of(spark, folder, lines, ledger):
    for file in {line["source_file"] for line in lines}:
        (folder / f"source_file={file}").mkdir()
        with open(folder / f"source_file={file}" / "part.csv", "w", newline="") as out:
            writer = csv.DictWriter(out, ["line_id", *LEDGER_COLUMNS], extrasaction="ignore")
            writer.writeheader()
            writer.writerows(line for line in lines if line["source_file"] == file)
    read = typed_lines(validate_lines(read_numbered_exports(spark, str(folder))), ids=("line_id", "source_file"))
    found = reconcile_lines(read, ledger_from_records(spark, ledger)).collect()
    return {r.line_id: (r.source_file, r.txn_id, r.status, r.altered_columns) for r in found}


def test_present_altered_and_missing_lines(spark, tmp_path):
    ledger = [ROW | {"txn_id": "a"}, ROW | {"txn_id": " a "}, ROW | {"txn_id": "b", "notes": "x"}]
    # Between them, the rows of c hold every value of line 5, but neither holds all.
    ledger += [ROW | {"txn_id": "c", "notes": "x", "mcc": "1"}, ROW | {"txn_id": "c", "notes": "y", "mcc": "2"}]
    lines = [
        ROW | {"line_id": 1, "source_file": "one", "txn_id": "a", "notes": "  "},
        ROW | {"line_id": 2, "source_file": "one", "txn_id": "b", "amount": "-3.5", "notes": "X", "card_last4": "0042"},
        ROW | {"line_id": 3, "source_file": "two", "txn_id": "z"},
        ROW | {"line_id": 4, "source_file": "two", "txn_id": "a", "amount": "n/a"},
        ROW | {"line_id": 5, "source_file": "two", "txn_id": "c", "notes": "x", "mcc": "2"},
    ]
    assert status_of(spark, tmp_path, [*lines, lines[0]], ledger) == {
        1: ("one", "a", "present", None),
        2: ("one", "b", "altered", "card_last4,notes"),
        3: ("two", "z", "missing", None),
        5: ("two", "c", "altered", ""),
    }


def test_an_empty_ledger_lacks_every_line(spark, tmp_path):
    line = ROW | {"line_id": 1, "source_file": "one", "txn_id": "a"}
    assert status_of(spark, tmp_path, [line], []) == {1: ("one", "a", "missing", None)}


def test_cells_are_short(spark):
    cells = _cells(ledger_from_records(spark, [ROW | {"txn_id": "a" * 36}])).collect()
    assert len(cells) == len(LEDGER_COLUMNS) + 1
    assert all(sum(len(v) for v in c if isinstance(v, (str, bytes, bytearray))) == 16 for c in cells)
