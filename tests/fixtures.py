"""Hand-made inputs and helpers for the fixture tests; all rows are made up for the tests."""

from __future__ import annotations

import os

# Golden case: both season edges, an hour exactly at the threshold, events
# across gaps, a warm run across a winter, years with two, one and no events,
# and three invalid lines.
F1_CSV = """timestamp,value,grade,approval,comment
4/30/2021 23:45,30,A,Approved,
5/1/2021 0:00,24,A,Approved,
5/1/2021 0:30,26,A,Approved,
5/1/2021 1:00,26,A,Approved,
5/1/2021 1:15,28,A,Approved,
5/1/2021 2:00,26,A,Approved,
5/1/2021 3:00,23,A,Approved,
5/2/2021 12:00,20,A,Approved,
9/30/2021 10:00,28,A,Approved,
9/30/2021 11:00,27,A,Approved,
9/30/2021 23:00,29,A,Approved,
10/1/2021 0:00,31,A,Approved,
5/1/2022 0:00,26,A,Approved,
5/3/2022 0:00,27,A,Approved,
5/3/2022 1:00,22,A,Approved,
7/1/2023 0:00,21,A,Approved,
not a date,30,A,Approved,
7/1/2023 1:00,NA,A,Approved,
7/1/2023 2:00,77F,A,Approved,"notes, with a comma"
"""

HEADER = "timestamp,value,grade,approval,comment\n"


def export_file_name(site: str, label: str = "Top") -> str:
    return f"Water Temp.{label}@{site}.EntireRecord.csv"


def write_csv(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def lines_of(text: str) -> list[str]:
    return [ln for ln in text.splitlines()[1:] if ln]
