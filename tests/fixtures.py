"""Small action sets made up for the tests."""

from __future__ import annotations

import json

INSTANT = 1_790_000_123

# Addresses named for what they do: (category, type, count) of their actions, all at one instant.
TRAFFIC = {
    "calm": [(1000, "view", 2)],
    "wide": [(c, "view", 1) for c in range(1000, 1011)],
    "volume": [(c, "view", 4) for c in range(1000, 1008)],
    "busy": [(c, "view", 4) for c in range(1000, 1010)],
    "repeat": [(1003, "view", 7)],
    "clicker": [(c, "click", 1) for c in range(1000, 1006)],
    "bot": [(1001, "click", 36), (1001, "view", 1)],
}


def json_lines(traffic=TRAFFIC) -> list[str]:
    """The traffic as log lines: one object each, a comma after all but the last."""
    objs = [
        {"ip": ip, "type": kind, "category_id": category, "unix_time": INSTANT}
        for ip, parts in traffic.items() for category, kind, count in parts for _ in range(count)
    ]
    return [json.dumps(o) + "," for o in objs[:-1]] + [json.dumps(objs[-1])]


def lines_frame(spark, lines: list[str], file_name: str = "test.json"):
    rows = [(file_name, i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line_text string")


def actions_frame(spark, rows):
    """Typed actions from (unix_time, category_id, ip, type) tuples."""
    return spark.createDataFrame(rows, "unix_time bigint, category_id string, ip string, type string")
