"""Small input tables covering the edge cases that their schemas allow.

All data is synthetic, and much of the JSON is deliberately malformed.
"""

import json
from datetime import date, timedelta
from itertools import product
from random import Random

import pyarrow.parquet as pq

from stepwell.sources.tables import table_path
from tests.support import make_arrow_table, at, line, write_table

# Time bucket and job range boundaries, plus hours skipped or repeated by DST transitions.
TIMESTAMPS = [
    at(text)
    for text in (
        "2023-10-31 20:00:00",
        "2023-11-01 00:00:00",
        "2023-11-05 01:30:00",
        "2023-11-20 06:59:59.999999",
        "2023-11-20 07:00:00",
        "2023-12-14 23:59:59.999999",
        "2023-12-15 00:00:00",
        "2023-12-31 23:59:59.999999",
        "2024-01-01 00:00:00",
        "2024-02-01 00:00:00",
        "2024-02-29 23:00:00",
        "2024-03-10 02:30:00",
        "2024-03-12 18:00:00",
        "2024-03-20 03:00:00",
        "2024-03-30 23:00:00",
        "2024-03-31 02:30:00",
    )
]
EVENT_TYPES = [
    "PushEvent",
    "PushEvent",
    "PushEvent",
    "PushEvent ",
    "pushevent",
    "",
    "ForkEvent",
]
# NFC and NFD forms of one letter, and two names that sort differently in UTF-8 and UTF-16.
UNICODE_NAMES = ["\u00e9/1", "e\u0301/1", "\U0001f600", "\uffe0"]
REPO_NAMES = [
    "a/x",
    "a/x",
    "a/x",
    "A/x",
    "a/x ",
    "b/y/z",
    "plain",
    "",
    "/",
    *UNICODE_NAMES,
]
PRICES = [
    1.005,
    -1.005,
    2.675,
    0.1,
    None,
    float("nan"),
    1e15,
    -1e15,
    9.5e14,
    float("inf"),
]
LINEITEM_SCHEMA = "l_returnflag STRING, l_linestatus STRING, l_shipdate TIMESTAMP_NTZ, l_quantity DOUBLE"
SHIP_DATES = [at("1999-12-31 23:59:59"), at("2000-01-01"), at("2000-06-15")]
REFS = ["refs/heads/main", "refs/heads/Main", "refs/tags/v1", "x", "", None]
OPS = ["INSERT", "UPDATE", "UPDATE", "DELETE"] * 6 + ["TRUNCATE", "insert", ""]
LAGS = [timedelta(hours=hours) for hours in (1, 24, 168)]
PAYLOAD_SIZES = [
    0,
    1,
    2,
    3,
    5,
    1000,
    -1,
    -1001,
    "7",
    "-4",
    None,
    2.0,
    1.5,
    "",
    "n/a",
    True,
    [1],
    2**63,
]
EDGE_CASE_JSON = [
    None,
    "null",
    "[]",
    '"text"',
    "",
    "{broken",
    "{}",
    "{'k': 1}",
    '{"k": 1} x',
]
EDGE_CASE_JSON += [
    '{"k": 1, "distinct_size": 5} junk}',
    '{"name": "a/x"}{"name": "b/y"}',
]

# Refetched versions of five archives: one rejected, one loaded, two corrupt and one missing.
REFETCHED_FILES = [
    (f"2024-03-{hour}.json.gz", TIMESTAMPS[0], hour != "29-1")
    for hour in ("27-2", "27-9", "29-0", "29-1", "31-5")
]
REFETCHED_LINES = [
    (line_id, name, "{" if "29-0" in name else line(line_id // 10))
    for line_id, (name, *_) in enumerate(REFETCHED_FILES * 3)
]


def write_edge_case_tables(output_dir):
    """Write all edge-case input tables to ``output_dir``."""
    rng = Random(7)
    events = [{"id": 3 * i - 30, **_generate_event(rng)} for i in range(400)]
    files, lines = _generate_archives(rng)
    lineitem_rows = product(
        ["R", "r", None], ["O", "F", None], [*SHIP_DATES, None], [*PRICES, 2.5, 10]
    )
    pq.write_table(
        make_arrow_table(LINEITEM_SCHEMA, lineitem_rows),
        table_path(output_dir, "lineitem"),
    )
    tables = {
        "repo_events": events,
        "event_changes": _generate_changes(rng, events),
        "archive_files": files,
        "archive_lines": lines,
        "refetched_files": REFETCHED_FILES,
        "refetched_lines": REFETCHED_LINES,
        "commit_totals": _generate_commit_rows(rng),
        "commit_queue": _generate_commit_rows(rng),
        "daily_counts_cached": [
            (date(2024, 1, 1), 5),
            (date(2024, 1, 2), 0),
            (date(2024, 3, 10), 1),
        ],
        "daily_counts_queue": [
            (rng.choice(TIMESTAMPS).date(), rng.choice([1, -1])) for _ in range(60)
        ],
        "rollup_definitions": _build_requests(),
        "events": [
            (
                1,
                rng.choice([*TIMESTAMPS, None]),
                1,
                rng.choice([*EVENT_TYPES, None]),
                1.0,
                props,
            )
            for props in [
                *EDGE_CASE_JSON,
                *(json.dumps({"k": size}) for size in PAYLOAD_SIZES),
            ]
            * 4
        ],
        "orders": [
            (
                key,
                1,
                rng.choice(["F", "f", None]),
                price,
                rng.choice([*TIMESTAMPS, None]),
                None,
            )
            for key, price in enumerate(PRICES * 5)
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(table_path(output_dir, name), name, rows)


def _serialize_json(rng, **fields):
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_JSON)
    return json.dumps(fields, ensure_ascii=rng.random() < 0.5)


def _generate_event(rng):
    event_type = rng.choice(EVENT_TYPES)
    fork_names = [f"fork/{i}" for i in range(40)] if event_type == "ForkEvent" else []
    return {
        "github_id": rng.choice([1, rng.randrange(300), rng.randrange(300)]),
        "type": event_type,
        "public": rng.random() < 0.8,
        "created_at": rng.choice(TIMESTAMPS),
        "actor": _serialize_json(rng, login=rng.choice([*REPO_NAMES, None, 5])),
        "repo": _serialize_json(rng, name=rng.choice([*REPO_NAMES, *fork_names, None])),
        "org": _serialize_json(
            rng, **{"login": rng.choice(["o", "", None]), "a.b c": "dotted"}
        ),
        "payload": _serialize_json(
            rng,
            distinct_size=rng.choice(PAYLOAD_SIZES),
            ref=rng.choice(REFS),
            forkee=rng.choice(
                [{"full_name": rng.choice([*REPO_NAMES, *fork_names])}] * 9 + ["x"]
            ),
            nested={"distinct_size": 99},
        ),
    }


def _generate_changes(rng, events):
    """Generate CDC records whose before images mostly match the current row state.

    About a third target a single hot key, and the apply order differs from change ID order.
    """
    current_rows = {
        row["id"]: {k: v for k, v in row.items() if k != "id"} for row in events
    }
    positions = sorted(
        (rng.choice([-1, 2, 4, 5, 9]), change_id)
        for change_id in rng.sample(range(-(2**18), 2**18), 300)
    )
    changes = []
    for batch_no, change_id in positions:
        op = rng.choice(OPS)
        row_id = rng.choice([0, rng.randrange(-30, 200), rng.randrange(-30, 200)])
        old_row = (
            current_rows.get(row_id) if rng.random() < 0.8 else _generate_event(rng)
        )
        new_row = rng.choice([_generate_event(rng)] * 6 + [old_row, None])
        if new_row and rng.random() < 0.1:
            new_row = {**new_row, rng.choice(["type", "created_at"]): None}
        current_rows[row_id] = None if op == "DELETE" else new_row
        changes.append(
            {
                "change_id": change_id,
                "batch_no": batch_no,
                "txn_id": rng.choice([0, rng.randrange(90), rng.randrange(90)]),
                "changed_at": rng.choice(TIMESTAMPS[-5:]) + rng.choice(LAGS),
                "op": op,
                "row_id": None if rng.random() < 0.05 else row_id,
                "old_row": old_row,
                "new_row": new_row,
            }
        )
    rejected_batch_change = {
        "change_id": 2**40,
        "batch_no": 7,
        "op": "TRUNCATE",
        "txn_id": -1,
    }
    return [*changes, {**rejected_batch_change, "changed_at": TIMESTAMPS[-1]}]


def _generate_commit_rows(rng):
    """Generate rows with duplicate group keys, unknown grains and unaligned bucket timestamps."""
    return [
        (
            rng.choice(["hourly", "hourly", "daily", "monthly", "weekly", "Hourly"]),
            rng.choice(EVENT_TYPES),
            rng.choice([*REPO_NAMES, None, None]),
            rng.choice(TIMESTAMPS),
            rng.choice([None, None, 0, 1, 2, 7, -3]),
        )
        for _ in range(500)
    ]


def _generate_archives(rng):
    def generate_valid_line():
        return line(
            rng.randrange(250, 350),
            rng.choice(TIMESTAMPS).isoformat()
            + rng.choice(["", "Z", "+05:30", "-08:00"]),
            type=rng.choice([*EVENT_TYPES, "12", "true", "{x"]),
            public=rng.choice([True, False, "true", "false"]),
            repo=rng.choice(
                [{"name": rng.choice(REPO_NAMES)}, {}, None, "null", '{"name":"q"}']
            ),
            payload=rng.choice(
                [{"distinct_size": rng.choice([1, "2", -3, None])}, [], 5]
            ),
        )

    invalid_lines_by_file = {
        "2024-03-27-1.json.gz": [line(note="\0"), '{"cut off \\u0000'],
        "2024-03-27-2.json.gz": [""],
        "2024-03-27-3.json.gz": [
            line(1.0),
            line(type=5),
            line(public=None),
            f"[{line()}]",
        ],
        "2024-03-27-4.json.gz": [
            line(time="2024-02-30T00:00:00Z"),
            line() + " x",
            line(note="\0"),
        ],
        "2024-03-27-5.json.gz": [line(payload={"distinct_size": 2.0})],
    }
    valid_files = [
        "2024-03-27-9.json.gz",
        "2024-03-27-10.json.gz",
        "2024-04-02-23.json.gz",
    ]
    unselected_files = [
        "2024-04-03-0.json.gz",
        "2024-03-27-07.json.gz",
        "2024-02-30-1.json.gz",
    ]
    misnamed_files = [
        "2024-03-27-24.json.gz",
        "a b+c%20.json.gz",
        "2024-03-28-1.json.gz.tmp",
        "fetch.log",
    ]
    misnamed_files += ["_late.json.gz", ".hidden.json.gz", "2024-03-27T01:00.json.gz"]
    corrupt_files = [
        "2024-03-29-0.json.gz",
        "2024-03-29-1.json.gz",
        "2024-03-29-4.json.gz",
    ]
    non_empty_files = [
        *invalid_lines_by_file,
        *valid_files,
        *unselected_files,
        *misnamed_files,
        *corrupt_files,
    ]
    file_lines = [
        (name, generate_valid_line()) for name in non_empty_files for _ in range(12)
    ]
    file_lines += [
        (name, text)
        for name, invalid_lines in invalid_lines_by_file.items()
        for text in invalid_lines
    ]
    rng.shuffle(file_lines)
    files = [
        (name, rng.choice(TIMESTAMPS), name not in corrupt_files)
        for name in [*non_empty_files, "2024-03-30-0.json.gz"]
    ]
    return files, [
        (line_id, name, text) for line_id, (name, text) in enumerate(file_lines)
    ]


def _build_requests():
    day = ["day"]
    minute_and_quarter = ["minute", "quarter"]
    count_star = ["*"]
    sum_commits = ["payload.distinct_size"]
    return [
        (
            "plain",
            ["type", "public"],
            None,
            ["hour", "year"],
            ["h", "y"],
            count_star,
            None,
            "n",
        ),
        (
            "odd name`",
            ["org.a.b c", "org.a.b c"],
            None,
            day,
            [None],
            None,
            sum_commits,
            None,
        ),
        (
            "clashing",
            ["repo.name"],
            ["created_at"],
            minute_and_quarter,
            ["x", "X"],
            [],
            ["type"],
            "n",
        ),
        (
            "cased",
            ["actor.login", "actor.Login"],
            ["a", "b"],
            day,
            day,
            count_star,
            None,
            "n",
        ),
        ("keyless", None, [], day, ["daily"], count_star, [], "grain"),
        ("levels_out_of_step", [], None, day, None, count_star, None, "n"),
        ("names_out_of_step", None, ["a"], day, day, count_star, None, "n"),
        ("both", [], None, day, day, count_star, ["type"], "n"),
        ("two", [], None, day, day, ["*", None], None, "n"),
        ("neither", [], None, day, day, None, [], "n"),
        ("null_count", [], None, day, day, [None], None, "n"),
        ("null_unit", [], None, ["day", None], ["a", "b"], count_star, None, "n"),
        ("unit_twice", [], None, ["day", "day"], ["a", "b"], count_star, None, "n"),
        ("weeks", [], None, ["week"], ["a"], count_star, None, "n"),
        ("null_term", [None], None, day, day, count_star, None, "n"),
        ("no_field", [], None, day, day, None, ["repo."], "n"),
        ("newline", ["type\n"], None, day, day, count_star, None, "n"),
    ]
