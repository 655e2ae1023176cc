"""Small input tables covering edge cases. All data, including the malformed text, is synthetic.

Values are sampled from short lists so that ties, duplicates and boundary cases are common.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.shop import from_epoch
from tillhouse.schemas import INPUT_SCHEMAS

START_EPOCH_SEC = 1_767_222_000
CPU_METRIC = "node_cpu_seconds_total"
NOT_FINITE = [None, math.nan, math.inf, -math.inf]
INSTANCES = ["a", "A", "a ", "\U0001f600", "￮"]
TEXTS = [
    None,
    "",
    "NULL",
    " x ",
    "x",
    "X",
    'a,"b"',
    "back\\",
    "two\nlines",
    "cr\r\nlf",
    "é",
    "é",
    "y" * 5000,
]

SALES_HEADER = "sale_id,customer_id,product_id,date_id,quantity,amount"
SALE_LINES = [
    "1,1,1,1,1,10.5",
    '"2","2","2","2","65535","-0.01"',
    "3,900,900,900,0,9999999999.99",
    "999999999999999999,003,1,3,1,7",
    "",
    "4,1,1,1,65536,1",
    "5,1,1,1,1,1.234",
    "6,1,1,1, 1,1",
    "7,,1,1,x,1",
    '8,"",1,1,1,1',
    "9,1,1,1,1",
    "10,1,1,1,1,1,",
    '11,"1,1,1,1,1',
    '12,1"1,1,1,1,1',
    '13,"1"1,1,1,1,1',
    '14,"1,1",1,1,1,1',
    "1000000000000000000,1,1,1,1,1",
    "15,-1,1,1,1,1",
    "16,١,1,1,1,1",
    "17,1,1,1,1,1e2",
    "18,1,1,1,1,1.",
    "19,1,1,1,1,1 ",
    " ",
    SALES_HEADER,
]
EXPORTS = [
    ("sales", "\n".join([SALES_HEADER, *SALE_LINES])),
    ("sales", "\r\n".join([SALES_HEADER, *SALE_LINES, ""])),
    (
        "sales",
        'note,"amount",quantity,date_id,product_id,customer_id,sale_id\n"a, ""b""",5,4,3,2,1,20\n',
    ),
    ("sales", f"{SALES_HEADER},amount\n1,1,1,1,1,1,1\n"),
    ("sales", f"\n{SALES_HEADER}\n1,1,1,1,1,1\n"),
    ("sales", f'{SALES_HEADER},"open\n1,1,1,1,1,1,1\n'),
    ("sales", f"{SALES_HEADER.upper()}\n1,1,1,1,1,1\n"),
    ("sales", SALES_HEADER),
    ("sales", ""),
    ("sales", None),
    (
        "customers",
        'customer_id,customer_name,customer_city\n1,Old,Ur\n2,NULL,""\n1,"Q ""q""", x \n3,,\n,x,y\n900,a,b',
    ),
    (
        "customers",
        f'city,customer_id,full_name\r\n,02,NULL\r\n"a,b",3,"{"y," * 20_000}"\r\n"x,4,y\r\n',
    ),
    ("customers", "customer_id,customer_name,full_name,city\n5,a,b,c\n"),
    ("products", "product_id,category\n1,Food\n2,\n2,Food \n1,Food\n"),
    (
        "dates",
        "date_id,year,month\n1,2023,1\n2,65535,255\n3,2022,12\n3,65536,1\n4,2023,256\n5,,1\n1,02023,01\n",
    ),
    ("other", f"{SALES_HEADER}\n1,1,1,1,1,1\n"),
]


def add_file(folder: Path, name: str, rows: Sequence[tuple]) -> None:
    """Append rows to an input table as a new Parquet file."""
    schema = to_arrow_schema(INPUT_SCHEMAS[name])
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    months = [
        (2020, 2),
        (2022, 1),
        (2022, 12),
        (2023, 1),
        (2023, 1),
        (2023, 12),
        (2024, 1),
    ]
    return {
        "sale_facts": _generate_facts(rng),
        "sale_updates": _generate_updates(rng),
        "customer_dim": [
            (customer_id, name, rng.choice(TEXTS[:6]))
            for customer_id, name in enumerate(TEXTS)
        ],
        "product_dim": list(
            enumerate([None, "Food", "Food ", "food", "￮", "\U0001f600"])
        ),
        "date_dim": [(date_id, *month) for date_id, month in enumerate(months)],
        "csv_files": [(file_id, *export) for file_id, export in enumerate(EXPORTS)],
        "load_runs": _generate_runs(rng),
        "query_timings": _generate_timings(rng),
        "history_files": list(enumerate(_generate_histories(rng))),
        "metric_samples": _generate_samples(rng),
        "metric_responses": [
            (response_id, from_epoch(START_EPOCH_SEC + response_id % 3), body)
            for response_id, body in enumerate(_generate_responses(rng))
        ],
    }


def _sample_with_edge_cases(
    rng: random.Random, default, edge_cases: Sequence, probability: float = 0.06
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_sale_values(rng: random.Random) -> tuple:
    amount = Decimal(
        rng.choice(
            ["500.00", "500.00", "500.01", "0.00", "-500.00", "0.07", "9999999999.99"]
        )
    )
    return (
        _sample_with_edge_cases(
            rng, rng.randrange(len(TEXTS)), [None, -1, 900, 2**63 - 1]
        ),
        _sample_with_edge_cases(rng, rng.randrange(6), [None, -1, 900]),
        _sample_with_edge_cases(rng, rng.randrange(7), [None, -1, 900]),
        _sample_with_edge_cases(rng, rng.choice([0, 1, 65_535]), [None, -1, 65_536]),
        _sample_with_edge_cases(rng, amount, [None]),
    )


def _generate_facts(rng: random.Random) -> list[tuple]:
    facts = [
        (sale_id, *_generate_sale_values(rng))
        for sale_id in [-1, *range(150), 2**63 - 1]
    ]
    facts += facts[:20] + [facts[5]] * 73
    rng.shuffle(facts)
    return facts


def _generate_updates(rng: random.Random) -> list[tuple]:
    sale_values = [_generate_sale_values(rng) for _ in range(12)]
    timestamps = [
        -5,
        0,
        START_EPOCH_SEC,
        START_EPOCH_SEC + 0.000001,
        START_EPOCH_SEC + 59,
        START_EPOCH_SEC + 60,
        START_EPOCH_SEC + 90_000,
    ]
    return [
        (
            update_id,
            rng.choice([-1, 2, 7]),
            from_epoch(rng.choice(timestamps)),
            rng.choice([4, rng.randrange(-1, 12), rng.randrange(140, 160)]),
            *rng.choice(sale_values[: rng.choice([2, 12])]),
        )
        for update_id in rng.sample(range(-40_000, 40_000), 150)
    ] + [(2**62, 9, from_epoch(START_EPOCH_SEC), 1, None, 1, 1, 1, Decimal(1))]


def _generate_runs(rng: random.Random) -> list[tuple]:
    return [
        (
            run_id,
            rng.choice(INSTANCES[: rng.choice([1, 5])]),
            from_epoch(
                START_EPOCH_SEC
                + rng.choice([-200_000, -90_000, 0, 0.1, 30, rng.randrange(7_200)])
            ),
            _sample_with_edge_cases(rng, "full", ["incremental", "Full"], 0.1),
            _sample_with_edge_cases(
                rng, rng.choice(["star", "star", "snowflake"]), [None, "Star"], 0.1
            ),
            _sample_with_edge_cases(
                rng, rng.choice([1, 1, 10]), [None, 0, -1, 2**31 - 1], 0.1
            ),
            _sample_with_edge_cases(
                rng,
                rng.uniform(1, 4_000),
                [*NOT_FINITE, 0.0, -30.0, 29.9, 60.0, 1e9],
                0.3,
            ),
            _sample_with_edge_cases(rng, rng.randrange(10**9), [None, 0]),
        )
        for run_id in range(-5, 115)
    ]


def _generate_timings(rng: random.Random) -> list[tuple]:
    return [
        (
            rng.choice([3, rng.randrange(-5, 130), rng.randrange(-5, 130)]),
            from_epoch(
                rng.choice(
                    [
                        START_EPOCH_SEC,
                        START_EPOCH_SEC - 0.000001,
                        START_EPOCH_SEC + 1_799,
                        -1,
                    ]
                )
            ),
            _sample_with_edge_cases(
                rng, rng.choice(["simple", "medium", "complex"]), [None, "Simple"], 0.1
            ),
            _sample_with_edge_cases(
                rng, rng.lognormvariate(0, 2), [*NOT_FINITE, 0.0, -0.25, 1.0, 1.0], 0.3
            ),
        )
        for _ in range(600)
    ] + [
        (1, from_epoch(START_EPOCH_SEC), "failed", math.nan),
        (1, from_epoch(START_EPOCH_SEC), "single", 2.0),
    ]


def _generate_histories(rng: random.Random) -> list[str | None]:
    def make_run() -> dict:
        metrics = {
            name: rng.uniform(0.1, 300)
            for name in ("etl_sec", "throughput_gbh", "query_sec", "E", "e")
        }
        fields = {
            "scale_gb": rng.choice([1, 10]),
            "schema": rng.choice(["star", "Star", "snowflake"]),
            **metrics,
        }
        edge_cases = [None, "12", "NaN", True, [1], {"a": 1}, 0, -2, 1.5, 10**12]
        return {
            name: _sample_with_edge_cases(rng, value, edge_cases, 0.15)
            for name, value in fields.items()
            if rng.random() < 0.95
        }

    well_formed = [
        json.dumps([make_run() for _ in range(20)], indent=2) for _ in range(4)
    ]
    run_json = json.dumps(make_run())
    malformed = [
        None,
        "",
        "[]",
        "null",
        run_json,
        f"[{run_json}, 1]",
        f"[{run_json}, null]",
        f"[{run_json}] x",
        f"[{run_json}]]",
        "[{'E': 1}]",
    ]
    return [
        *well_formed,
        well_formed[0],
        well_formed[0][:-1],
        well_formed[0][:300],
        "[{}]",
        f" \n[{run_json}]\n",
        *malformed,
    ]


def _generate_samples(rng: random.Random) -> list[tuple]:
    samples = []
    labels = [
        (CPU_METRIC, "0", "idle"),
        (CPU_METRIC, None, "idle"),
        (CPU_METRIC, "0", "user"),
        (CPU_METRIC, "0", None),
        ("other", "0", "idle"),
    ]
    for instance in INSTANCES:
        for metric, cpu, mode in labels:
            epoch_sec = START_EPOCH_SEC + rng.choice([0, 3_000])
            value = 0.0
            for _ in range(rng.choice([1, 70, 70, 70])):
                interval_sec = _sample_with_edge_cases(
                    rng, 10, [0, 0.5, 15, 15.5, 30, 290, 300, 1_500], 0.2
                )
                epoch_sec = epoch_sec + interval_sec
                value = _sample_with_edge_cases(
                    rng, value + interval_sec * rng.choice([0, 0.05, 0.1, 1.2]), [0.5]
                )
                sample = (
                    metric,
                    instance,
                    cpu,
                    mode,
                    from_epoch(epoch_sec),
                    _sample_with_edge_cases(rng, value, NOT_FINITE),
                )
                samples += [sample] * _sample_with_edge_cases(rng, 1, [3])
    rng.shuffle(samples)
    return samples


def _generate_responses(rng: random.Random) -> list[str | None]:
    def make_series() -> dict:
        edge_cases = [
            "NaN",
            "+Inf",
            "-Inf",
            "Inf",
            "nan",
            "",
            " 1",
            "1d",
            "0x10",
            "1e-3",
            "-2E+2",
            ".5",
        ]
        timestamps = [
            START_EPOCH_SEC + 30 * step + rng.choice([0, 0, 0.5])
            for step in rng.choices(range(5), k=rng.randrange(7))
        ]
        labels = rng.choice(
            [
                {},
                {"job": "j"},
                {"instance": rng.choice(INSTANCES), "job": "j", "extra": "x"},
            ]
            * 2
        )
        points = [
            [
                ts,
                _sample_with_edge_cases(
                    rng, f"{rng.uniform(0, 100):.3f}", edge_cases, 0.4
                ),
            ]
            for ts in timestamps
        ]
        return {"metric": rng.choice([labels, {"instance": "a"}]), "values": points}

    def make_response(result: list, status: str = "success") -> str:
        return json.dumps(
            {"status": status, "data": {"resultType": "matrix", "result": result}}
        )

    well_formed = [
        make_response([make_series() for _ in range(rng.randrange(4))])
        for _ in range(30)
    ]
    infinity_response = make_response(
        [{"metric": {}, "values": [[1, "+Inf"], [2, "-Inf"]]}]
    )
    malformed = [
        None,
        "",
        "<html></html>",
        '{"status": "success"}',
        make_response([make_series()], "error"),
        f"[{well_formed[0]}]",
    ]
    return [
        *well_formed,
        well_formed[1],
        infinity_response,
        infinity_response[:-1],
        infinity_response + "}",
        *malformed,
    ]
