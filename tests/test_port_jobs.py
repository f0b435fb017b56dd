"""Berth use, unusual days, the status board and calibration gaps on rows made up for the tests."""

import os
import tempfile
from datetime import date, datetime

import pytest

from quayside.plans import port_days
from quayside.sources.tables import SCHEMAS
from quayside.streaming import status_board


def folder_with(spark, name, rows):
    folder = tempfile.mkdtemp(prefix="port-jobs-")
    schema = SCHEMAS[name]
    table = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(table, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_berth_hours_over_a_month_end(spark):
    stay = lambda a, b, berth="B1": {"DEPARTED_LAST_BERTH": berth, "ARRIVED_ARRIVAL_TIME": a, "DEPARTED_ATD_TIME": b}
    over = stay(datetime(2024, 1, 31, 20), datetime(2024, 2, 1, 6))
    rows = [over, over, stay(datetime(2024, 1, 31, 22), datetime(2024, 1, 31, 23)), stay(datetime(2024, 4, 1), datetime(2024, 4, 2)),
            stay(datetime(2024, 1, 1), None), stay(datetime(2024, 1, 2), datetime(2024, 1, 1)), stay(datetime(2024, 1, 1), datetime(2024, 1, 2), None)]
    got = port_days.berth_utilisation(spark, folder_with(spark, "port_calls", rows)).orderBy("month").collect()
    assert [(r["month"], r["busy_hours"], r["longest_idle_hours"]) for r in got] == [
        (date(2024, 1, 1), 4.0, 740.0), (date(2024, 2, 1), 6.0, 690.0), (date(2024, 3, 1), 0.0, 744.0), (date(2024, 4, 1), 24.0, 696.0)]
    assert got[1]["utilisation"] == pytest.approx(6 / 696)


def test_board_keeps_the_last_declaration(spark):
    due = lambda file, eta, port: {"source_file": f"7cd{file}", "record_pos": 0, "CALL_SIGN": "X1", "ETA": eta, "LAST_PORT": port}
    rows = [due("2/a", "2024/03/05 10:00", "NEW"), due("1/a", "2024/03/09 10:00", "OLD"), due("3/a", "soon", "JUNK"),
            {"source_file": "c9a1/a", "record_pos": 0, "CALL_SIGN": "X1", "ARRIVAL_TIME": "01/03/2024 08:00"},
            {"source_file": "0241/a", "record_pos": 0, "CALL_SIGN": "X1", "ATD_TIME": "02/03/2024 08:00"},
            {"source_file": "6891/a", "record_pos": 0, "CALL_SIGN": "X2", "ARRIVAL_TIME": "2024/03/01 08:00"}]
    folder = folder_with(spark, "feed_records", rows)
    got = {r["CALL_SIGN"]: tuple(r)[1:] for r in status_board.vessel_status_board(spark, folder).collect()}
    assert got == {
        "X1": (False, datetime(2024, 3, 1, 8), datetime(2024, 3, 2, 8), datetime(2024, 3, 5, 10), "NEW"),
        "X2": (True, datetime(2024, 3, 1, 8), None, None, None)}
