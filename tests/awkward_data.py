"""Small input tables with nulls, duplicates, ties, hot keys and boundary values.

All rows are synthetic test data, including the deliberately malformed request bodies.
"""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staycast.functions.sql import to_ddl
from staycast.schema import NUMERIC_FEATURES, TABLE_SCHEMAS

START = datetime(2025, 3, 1, 22, 30, tzinfo=UTC)
HOT_USER_ID = 7
STATES = [
    "CA",
    "CA",
    "NY",
    "TX",
    "ca",
    " CA",
    "ＣＡ",
    "",
    None,
    "all",
    "other",
    "😀",
    "\uffff",
]
STATES += ['a,"b"\n`c` ${d} \\']
FLAGS = ["yes", "yes", "no", "no", "no", "Yes", "yes ", "", None]
CALL_TYPES = [
    "Day",
    "Day",
    "Day",
    "Eve",
    "Night",
    "Intl",
    "day",
    "Day ",
    "",
    "Soirée",
    None,
]
EDGE_CASE_DURATIONS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -2.5, 500.0]
EDGE_CASE_SCORES = [
    None,
    math.nan,
    -0.1,
    1.5,
    0.0,
    1.0,
    0.5,
    0.5,
    0.3,
    0.15,
    0.7,
    1e-300,
]
SPLITS = {
    "Intl_Plan": [0.5],
    "CustServ_Calls": [0.0, 1.0, 2.5],
    "Day_Mins": [-1.0, 0.0, 5.25, 12.0],
    "Eve_Calls": [0.0, 1.0],
    "Area_Code=408": [0.5],
    "State=CA": [0.0],
}


def make_request_body(**changes) -> str:
    """Return a valid JSON request body with the given fields overridden."""
    numeric_defaults = dict.fromkeys(NUMERIC_FEATURES, 1)
    return json.dumps({"State": "CA", "Area_Code": 408} | numeric_defaults | changes)


# Valid synthetic requests that exceed the limits of Spark's built-in JSON parser.
BODIES_EXCEEDING_PARSER_LIMITS = [
    f"{make_request_body()[:-1]}, {member}}}"
    for member in (
        f'"Extra": {"1" * 1_001}',
        f'"Extra": {"[" * 998}{"]" * 998}',
        f'"{"k" * 50_001}": 1',
        f'"Day_Mins": 1.{"0" * 1_100}',
    )
]


def build_tables(seed: int = 5) -> dict[str, list[tuple]]:
    """Generate rows for all six input tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        "subscribers": _subscribers(rng),
        "calls": _generate_calls(rng),
        "score_requests": _generate_requests(rng),
        "training_runs": _generate_runs(rng),
        "run_predictions": _generate_predictions(rng),
        "model_nodes": _generate_nodes(rng, "current", range(6))
        + _generate_nodes(rng, "candidate", [0, 1, 4]),
    }


def inject_churn_rule(
    tables: dict[str, list[tuple]], n_users: int = 2000
) -> dict[str, list[tuple]]:
    """Add subscribers who churn according to a known rule, and make that rule the current model."""
    rng = random.Random(11)
    subscribers = list(tables["subscribers"])
    calls = list(tables["calls"])
    for user_id in range(1000, 1000 + n_users):
        service_calls = rng.randrange(8)
        day_calls = rng.randrange(6)
        churned = rng.random() < (0.9 if service_calls > 4 and day_calls > 2 else 0.03)
        account = (rng.choice(STATES), 415, rng.choice(FLAGS), "no", 0, service_calls)
        subscribers.append((user_id, *account, "yes" if churned else "no"))
        calls += [(user_id, "Day", 4.0, START, START.date())] * day_calls
    rule_nodes = [
        (
            "root",
            "current",
            0,
            0,
            False,
            "CustServ_Calls",
            4.5,
            "calm",
            "upset",
            0.0,
            16,
        ),
        ("calm", "current", 0, 1, True, "", 0.0, "calm", "calm", -3.5, 10),
        ("upset", "current", 0, 1, False, "Day_Calls", 2.5, "quiet", "busy", 0.0, 6),
        ("quiet", "current", 0, 2, True, "", 0.0, "quiet", "quiet", -3.5, 3),
        ("busy", "current", 0, 2, True, "", 0.0, "busy", "busy", 2.2, 3),
    ]
    return tables | {
        "subscribers": subscribers,
        "calls": calls,
        "model_nodes": rule_nodes,
    }


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> None:
    """Write each table as ``<name>.parquet``."""
    for name, rows in tables.items():
        write_file(folder / f"{name}.parquet", name, rows)


def write_file(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the input table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(TABLE_SCHEMAS[table_name])))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def _subscribers(rng: random.Random) -> list[tuple]:
    rows = [
        (
            rng.randrange(-3, 70),
            rng.choice(STATES),
            rng.choice([408, 408, 415, 510, 41, 4150, -5, 0, None]),
            rng.choice(FLAGS),
            rng.choice(FLAGS),
            rng.choice([0, 0, 3, 20, -1, 10**12, None]),
            rng.choice([0, 1, 2, 3, 4, None]),
            rng.choice(FLAGS),
        )
        for _ in range(90)
    ]
    valid_fields = ("CA", 408, "no", "no", 0, 1, "no")
    return (
        rows
        + rows[:8]
        + [(HOT_USER_ID, *valid_fields)] * 40
        + [(user_id, *valid_fields) for user_id in range(30)]
    )


def _generate_calls(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(700):
        call_type = rng.choice(CALL_TYPES)
        low_variance_durations = {"Night": rng.choice([2.0] * 9 + [3.0]), "Intl": 1.5}
        typical_duration = low_variance_durations.get(call_type, rng.randrange(40) / 4)
        edge_duration = rng.choice(
            EDGE_CASE_DURATIONS[:4]
            if call_type in ("Night", "Intl")
            else EDGE_CASE_DURATIONS
        )
        started_at = START + timedelta(minutes=rng.randrange(12 * 24 * 60))
        rows.append(
            (
                rng.choice(
                    [HOT_USER_ID, HOT_USER_ID, None, 900] + [rng.randrange(60)] * 4
                ),
                call_type,
                edge_duration if rng.random() < 0.15 else typical_duration,
                None if rng.random() < 0.05 else started_at,
                date(2025, 3, rng.choice([2, 3, 4, 8, 9, 10, 10, 20])),
            )
        )
    return rows + rows[:30] + [(None, "Nobody's", 1.0, START, date(2025, 3, 12))]


def _generate_requests(rng: random.Random) -> list[tuple]:
    valid_body = make_request_body()
    bodies = [
        None,
        "",
        "null",
        "{}",
        f"[{valid_body}]",
        valid_body[:-9],
        valid_body + " trailing",
        valid_body + valid_body,
        valid_body.replace('"', "'"),
        valid_body.replace("State", "state"),
        valid_body[:-1] + ",}",
        valid_body[:-1] + ', "Day_Mins": 30}',
        valid_body[:-1] + ', "Day_Mins": null}',
        f"\n {valid_body} \n",
        make_request_body(Day_Mins="3"),
        make_request_body(Day_Mins=True),
        make_request_body(Day_Mins=math.nan),
        make_request_body(Day_Mins=1e300, Eve_Mins=-(10**30)),
        make_request_body(State=["CA"], Area_Code={"code": 408}),
        make_request_body(Previous={"State": "NY", "Tags": [1, "}"]}),
    ]
    bodies += [
        make_request_body(
            State=rng.choice(STATES),
            Area_Code=rng.choice([408, 408.0, 415, "408", 408.5, None]),
            **{name: rng.randrange(-4, 60) / 4 for name in NUMERIC_FEATURES},
        )
        for _ in range(60)
    ]
    rows = [
        (
            i,
            rng.choice(["web", "web", "desk", ""]),
            START + timedelta(minutes=17 * i),
            body,
        )
        for i, body in enumerate(bodies)
    ]
    rows += rows[::7] + [rows[-1]] * 30 + [(-1, "broken", START, None)]
    rng.shuffle(rows)
    return rows


def _generate_runs(rng: random.Random) -> list[tuple]:
    hyperparameters = [(0.05, 10, 100)] * 4 + [
        (0.1, 4, 50),
        (math.nan, 10, 100),
        (0.1, None, 100),
        None,
    ]
    return [
        (
            f"run-{i}",
            rng.choice(["daily", "daily", "weekly", "", f"once-{i}"]),
            rng.choice(["Succeeded"] * 8 + ["Failed", "succeeded", "Succeeded ", None]),
            START,
            rng.choice(
                [None, *(START + timedelta(microseconds=offset) for offset in range(5))]
            ),
            rng.choice([f"model-{i}"] * 4 + [None]),
            rng.choice(hyperparameters),
        )
        for i in range(40)
    ] + [("run-40", "hopeless", "Failed", START, START, "model-40", None)]


def _generate_predictions(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(900):
        prob = rng.random()
        label = rng.choice([int(rng.random() < prob)] * 18 + [None, 2])
        run_id = rng.choice(
            ["run-0", f"run-{rng.randrange(34)}", f"run-{rng.randrange(34)}"]
        )
        user_id = rng.choice(
            [HOT_USER_ID, None, 900, rng.randrange(70), rng.randrange(70)]
        )
        rows.append(
            (
                run_id,
                user_id,
                label,
                rng.choice(EDGE_CASE_SCORES) if rng.random() < 0.25 else prob,
            )
        )
    perfectly_separated = [("run-34", 1, 1, 0.9), ("run-34", 2, 0, 0.1)]
    tied_scores = [("run-35", 1, label, 0.4) for label in (0, 0, 1)]
    single_class = [("run-36", 1, 0, 0.2), ("run-37", 1, 1, 0.0), ("run-37", 1, 1, 0.8)]
    return (
        rows
        + perfectly_separated
        + tied_scores
        + single_class
        + [("unknown", 1, None, 0.5)]
    )


def _generate_nodes(rng: random.Random, model_name: str, tree_indexes) -> list[tuple]:
    rows = []

    def build_subtree(
        tree_index: int, node_id: str, depth: int, leaf_prob: float
    ) -> int:
        if depth == 5 or rng.random() < leaf_prob:
            cover = rng.randrange(1, 50)
            node_fields = (True, "", 0.0, node_id, node_id, rng.uniform(-1, 1))
        else:
            feature = rng.choice(list(SPLITS))
            cover = build_subtree(
                tree_index, node_id + "l", depth + 1, 0.4
            ) + build_subtree(tree_index, node_id + "r", depth + 1, 0.4)
            node_fields = (
                False,
                feature,
                rng.choice(SPLITS[feature]),
                node_id + "l",
                node_id + "r",
                0.0,
            )
        rows.append((node_id, model_name, tree_index, depth, *node_fields, cover))
        return cover

    for tree_index in tree_indexes:
        build_subtree(
            tree_index,
            f"{model_name}-{tree_index}-",
            0,
            leaf_prob=1.0 if tree_index == 1 else 0.0,
        )
    return rows
