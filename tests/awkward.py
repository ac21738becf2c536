"""Small synthetic input tables covering edge cases: ties, nulls, duplicates, gaps and degenerate markets."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sharetide.conventions import FEATURE_COLUMNS
from tests.panels import QUARTERS, SIX_ACTORS
from tests.spreadsheets import make_market_workbook

EDGE_CASE_NAMES = [
    *(
        "Others",
        "",
        " ",
        "0417",
        "null",
        "a/b~c",
        'say "hi"\\',
        "line\nbreak",
        "tab\tstop",
        "Tab  Stop ",
    ),
    *(
        "Café",
        "Café",
        "CAFÉ",
        "ＴＶ",
        "tv",
        "￮",
        "\U0001f3ac",
        "Straße",
        "STRASSE",
        "x" * 1200,
    ),
    *(f"Service {i:02d}" for i in range(90)),
]
_TIMESTAMP_TYPE = pa.timestamp("us")
_TREE_NODE_TYPE = pa.struct(
    {
        "feature": pa.string(),
        "threshold": pa.float64(),
        "left_node": pa.int32(),
        "right_node": pa.int32(),
        "counts": pa.list_(pa.int64()),
    }
)


def _to_arrow_table(rows: list[tuple], **types: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(types, row, strict=True)) for row in rows], pa.schema(types)
    )


def _generate_panel_rows(rng: random.Random) -> list[tuple]:
    rows = []

    def add_market(
        market_id: int,
        actors: list[str],
        quarters: list[str],
        value_fn,
        error_rate: float = 0.0,
    ) -> None:
        for i, actor in enumerate(actors):
            for t, quarter in enumerate(quarters):
                n_copies = rng.choice([0, 2, 3]) if rng.random() < error_rate else 1
                for _ in range(n_copies):
                    is_corrupt = rng.random() < error_rate
                    value = (
                        rng.choice([None, 0, -70, 9_000_000_000])
                        if is_corrupt
                        else value_fn(i, t)
                    )
                    rows.append((market_id, actor, quarter, value))

    add_market(
        1,
        EDGE_CASE_NAMES,
        QUARTERS,
        lambda i, t: 100 * rng.randint(1, 9),
        error_rate=0.02,
    )
    add_market(
        2,
        EDGE_CASE_NAMES[:30],
        ["2020Q3", *QUARTERS],
        lambda i, t: int(50 * (i + 1) * rng.uniform(0.9, 1.4) ** t),
        error_rate=0.06,
    )
    add_market(3, EDGE_CASE_NAMES[:15], QUARTERS, lambda i, t: 0)
    add_market(4, EDGE_CASE_NAMES[:3], QUARTERS, lambda i, t: None)
    add_market(5, EDGE_CASE_NAMES[:1], QUARTERS, lambda i, t: 10 + t * t)
    add_market(6, EDGE_CASE_NAMES[:14], QUARTERS, lambda i, t: 500 + 10 * t)
    add_market(
        7,
        EDGE_CASE_NAMES[5:11],
        QUARTERS[:3] + QUARTERS[4:],
        lambda i, t: 900 - 7 * i * t,
    )
    add_market(
        8, EDGE_CASE_NAMES[:14], QUARTERS, lambda i, t: (i // 2 + 1 + t) * (-1) ** i
    )
    add_market(
        9,
        EDGE_CASE_NAMES[20:26],
        QUARTERS,
        lambda i, t: (4_000_000_007 + i) * (1 + t // 4) + (i == 0) * t - (i == 1) * t,
    )
    add_market(10, EDGE_CASE_NAMES[20:24], QUARTERS[:4], lambda i, t: 40 + i)
    add_market(10, EDGE_CASE_NAMES[24:27], QUARTERS[4:], lambda i, t: 60 + i)
    add_market(
        -11,
        EDGE_CASE_NAMES[8:14],
        ["1989Q4", "2005Q4", *QUARTERS, "2037Q4"],
        lambda i, t: 1000 - 30 * t * i,
        error_rate=0.03,
    )
    add_market(12, EDGE_CASE_NAMES[:4], QUARTERS, lambda i, t: 10 * (i + t + 1))
    rows += [(12, "Stray", "2019Q2", 1), *[(1, "Copied", "2022Q4", 500)] * 60]
    rows += [
        (6, "Hidden gap", quarter, 5)
        for quarter in ["2021Q1", *QUARTERS[:1], *QUARTERS[2:]]
    ]
    rng.shuffle(rows)
    return rows


def _updates(rng: random.Random, panel: list[tuple]) -> list[tuple]:
    keys = [row[:3] for row in rng.sample(panel, 60) if row[0] != 9]
    keys += [
        (market, actor, "2023Q1")
        for market in (1, 2, 99)
        for actor in EDGE_CASE_NAMES[:40]
    ]
    keys += [
        (1, "Copied", "2022Q4"),
        *[(1, actor, "2022Q4") for actor in EDGE_CASE_NAMES[:10]],
    ]
    messages = [
        (*key, rng.random() < 0.15)
        for key in keys
        for _ in range(rng.choice([1, 1, 2, 5]))
    ]
    messages += [
        (12, "Stray", "2019Q2", True),
        *[(5, EDGE_CASE_NAMES[0], quarter, True) for quarter in QUARTERS],
    ]
    rng.shuffle(messages)
    rows = []
    for update_id, (*key, withdrawn) in enumerate(messages):
        published_at = datetime(2023, 1, 1) + timedelta(days=30 * rng.randint(0, 3))
        received_at = published_at + timedelta(
            days=rng.randint(0, 45), hours=23, minutes=59
        )
        subscribers = rng.choice([None, 0, *range(100, 2000, 100)])
        rows += [
            (update_id, *key, subscribers, withdrawn, published_at, received_at)
        ] * rng.choice([1, 1, 1, 3])
    rng.shuffle(rows)
    return rows


def _generate_export_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for country, kpi, n_actors in [
        ("Atlantis", "Paid", 60),
        ("atlantis", "Paid", 2),
        ("Mu", "", 8),
        (None, "Paid", 1),
    ]:
        for actor in EDGE_CASE_NAMES[:n_actors]:
            for quarter in QUARTERS:
                quarter_start = datetime(int(quarter[:4]), 3 * int(quarter[5]) - 2, 1)
                quarter_end = (quarter_start + timedelta(days=95)).replace(
                    day=1
                ) - timedelta(microseconds=1)
                for _ in range(3 if rng.random() < 0.01 else 1):
                    row = [
                        actor,
                        country,
                        kpi,
                        rng.choice([quarter_start, quarter_end]),
                        rng.uniform(-3, 900),
                        "note",
                    ]
                    if rng.random() < 0.01:
                        row[rng.randrange(5)] = None
                    rows.append(tuple(row))
    invalid_values = [None, math.nan, math.inf, -math.inf, 2.0**63, -(2.0**63), 1e300]
    rows += [
        ("Odd", "Lemuria", "Paid", datetime(2021, 3, 31), value, None)
        for value in [*invalid_values, -2.7, 2.0**62]
    ]
    return [*rows, (None,) * 6]


def _generate_tree(rng: random.Random, depth: int, nodes: list[dict]) -> list[dict]:
    node = {"counts": [rng.randint(0, 9) + (segment == 0) for segment in range(4)]}
    nodes.append(node)
    if depth and rng.random() < 0.9:
        node["feature"] = rng.choice(FEATURE_COLUMNS)
        node["threshold"] = rng.choice(
            [2.55, 2.8] if node["feature"] == "log_size" else [-0.5, 0.0, 0.3, 2.0]
        )
        for side in ("left_node", "right_node"):
            node[side] = len(nodes)
            _generate_tree(rng, depth - 1, nodes)
        left, right = (
            nodes[node[side]]["counts"] for side in ("left_node", "right_node")
        )
        node["counts"] = [a + b for a, b in zip(left, right, strict=True)]
    return nodes


def generate_tables() -> dict[str, pa.Table]:
    rng = random.Random(7)
    panel = _generate_panel_rows(rng)
    series_keys = sorted({row[:2] for row in panel} | {(1, "Unknown"), (77, "Nowhere")})
    labels = [
        (*key, rng.choice([None, -1, 0, 0, 2, 10]))
        for key in series_keys
        if key[0] != 9 and rng.random() < 0.9
    ]
    markets = [
        (1, "Atlantis", "West"),
        (2, "Atlantis", "West"),
        (3, "Mu", "East"),
        (4, "Lemuria", None),
    ]
    markets += [
        (5, None, "East"),
        (6, None, None),
        (7, "Atlantis", "East"),
        (8, "", "West"),
        (50, "Thule", "North"),
    ]
    files = [
        make_market_workbook(SIX_ACTORS, QUARTERS),
        b"",
        make_market_workbook({"Lone": [1.9, -2.7]}, QUARTERS),
    ]
    key_types = {"market_id": pa.int64(), "actor": pa.string(), "quarter": pa.string()}
    return {
        "subscriber_panel": _to_arrow_table(panel, **key_types, subscribers=pa.int64()),
        "panel_updates": _to_arrow_table(
            _updates(rng, panel),
            update_id=pa.int64(),
            **key_types,
            subscribers=pa.int64(),
            withdrawn=pa.bool_(),
            published_at=_TIMESTAMP_TYPE,
            received_at=_TIMESTAMP_TYPE,
        ),
        "export_rows": _to_arrow_table(
            _generate_export_rows(rng),
            **dict.fromkeys(
                ["actor_label", "country_label", "kpi_label_corporate"], pa.string()
            ),
            fact_date=_TIMESTAMP_TYPE,
            kpi_value=pa.float64(),
            footnote=pa.string(),
        ),
        "markets": _to_arrow_table(
            [(market, None, country, region) for market, country, region in markets],
            market_id=pa.int64(),
            **dict.fromkeys(
                ["market_name", "country_label", "region_label"], pa.string()
            ),
        ),
        "segment_labels": _to_arrow_table(
            labels + labels[::3],
            market_id=pa.int64(),
            actor=pa.string(),
            segment=pa.int32(),
        ),
        "forest_trees": _to_arrow_table(
            [
                (i, _generate_tree(rng, depth, []))
                for i, depth in enumerate([0, 1, 3, 4, 4])
            ],
            tree_id=pa.int64(),
            nodes=pa.list_(_TREE_NODE_TYPE),
        ),
        "workbooks": _to_arrow_table(
            [
                (i, f"market {i}.xlsx", datetime(2023, 1, 1), content)
                for i, content in enumerate(files)
            ],
            workbook_id=pa.int64(),
            file_name=pa.string(),
            received_at=_TIMESTAMP_TYPE,
            content=pa.binary(),
        ),
    }


def write_tables(folder: Path, tables: dict[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
