"""Test data builders. All addresses, messages and malformed payloads are synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pleamar import schemas
from pleamar.catalog import STANDARD_CATALOG, STANDARD_MEASURES, Catalog

ABC_CATALOG = Catalog.of([("code_a", "a"), ("code_b", "b"), ("code_c", "c")])
NOON = datetime(2024, 3, 31, 12)

SCHEMAS = {
    "series_catalog": schemas.SERIES_CATALOG,
    "feeds": schemas.FEEDS,
    "load_runs": schemas.LOAD_RUNS,
    "payloads": schemas.PAYLOADS,
    "observations": schemas.OBSERVATIONS,
    "staged_files": schemas.STAGED_FILES,
    "panel_target": schemas.panel_schema(STANDARD_MEASURES),
    "run_log": schemas.RUN_LOG,
}
_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_EDGE_CASE_VALUES = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -7.5, 1e9]
_FEEDS = [-3, 1, 2, 2**40]


def march(day: int) -> date:
    """Return a date in March 2024. Out-of-range days roll over into earlier or later months."""
    return date(2024, 3, 1) + timedelta(day - 1)


def arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples and a flat DDL schema."""
    fields = [field.replace("`", "").split() for field in schema.split(", ")]
    arrow_schema = pa.schema([(name, _TYPES[type_name]) for name, type_name in fields])
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema: str, rows):
    """Build a DataFrame from tuples and a flat DDL schema."""
    return spark.createDataFrame(arrow_table(schema, rows))


def collect_sorted(df) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    rows = map(tuple, df.collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_data_dir(data_dir: Path, **tables) -> str:
    """Write the standard catalog and the given tables as Parquet; all other tables are empty."""
    series = zip(
        STANDARD_CATALOG.codes, STANDARD_MEASURES, range(1, len(STANDARD_CATALOG) + 1)
    )
    tables = {"series_catalog": sorted(series), **tables}
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_snapshot(
    feed_id: int, run_id: int, days, names=ABC_CATALOG.names
) -> list[tuple]:
    """Build one observation per series and day, using ``run_id`` as the value."""
    return [
        (feed_id, run_id, name, march(d), float(run_id), NOON)
        for name in names
        for d in days
    ]


def responses(
    feed_id: int, run_id: int, days, attempt: int = 1, **bodies
) -> list[tuple]:
    """Build payload rows matching ``make_snapshot``; ``bodies`` overrides the body per series."""
    valid_body = json.dumps(
        [{"d": march(day).isoformat(), "v": run_id} for day in days]
    )
    first_id = 100 * run_id + 10 * attempt
    return [
        (
            first_id + i,
            feed_id,
            run_id,
            code,
            attempt,
            NOON,
            200,
            bodies.get(name, valid_body),
        )
        for i, (code, name) in enumerate(zip(ABC_CATALOG.codes, ABC_CATALOG.names))
    ]


def standard_responses(feed_id: int, run_id: int, days) -> list[tuple]:
    """Build one valid payload row per standard series, with the same values as ``responses``."""
    response_fields = responses(feed_id, run_id, days)[0][4:]
    codes = enumerate(STANDARD_CATALOG.codes)
    return [
        (100 * run_id + i, feed_id, run_id, code, *response_fields) for i, code in codes
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate small tables with many nulls, non-finite values, duplicates, conflicts and malformed text."""
    rng = random.Random(seed)
    tables = {
        "feeds": [
            (
                1,
                "uno",
                "https://uno.example//",
                "a@uno.example",
                "b@uno.example",
                " [Ñ] 100%s ",
            ),
            (2, None, "https://dos.example/v2", None, None, None),
            (9, "sin datos", "https://nueve.example", "a@nueve.example", None, ""),
        ],
        "load_runs": [
            (
                n,
                rng.choice(_FEEDS),
                march(rng.choice([-70, -1, 0, 1, 2, 65])),
                NOON,
                run_type,
            )
            for n, run_type in enumerate(["scheduled", "manual", "Manual"] * 8)
        ],
        "payloads": _payloads(rng),
        "observations": _observations(rng),
        "staged_files": _staged_files(rng),
        "panel_target": _panel(rng),
        "run_log": _run_log(rng),
    }
    for name in ("payloads", "observations", "panel_target", "run_log"):
        rows = tables[name]
        rows += rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
    return tables


def _maybe_corrupt(
    rng: random.Random, value: float, probability: float
) -> float | None:
    return rng.choice(_EDGE_CASE_VALUES) if rng.random() < probability else value


def _observations(rng: random.Random) -> list[tuple]:
    names = [*STANDARD_MEASURES, "tasa_politica", "MERVAL", "merval "]
    rows = [
        (5, 1, "merval", None, 1.0, NOON),
        (6, 1, "merval", march(1), None, NOON),
        (2, 99, "tasa_politica", march(3), 4.0, NOON),
    ]
    for feed_id in _FEEDS:
        for run_id in rng.sample(range(-2, 12), 6):
            days = rng.sample(range(8 + run_id, 16 + run_id), 6)
            for name in rng.sample(names, len(names) - (rng.random() < 0.2)):
                fetched_at = datetime(2024, 3, 12) + timedelta(
                    2 * run_id + rng.randrange(3)
                )
                for day in days:
                    for _ in range(rng.choices([0, 1, 2, 3], [1, 94, 4, 1])[0]):
                        value = _maybe_corrupt(
                            rng, 10.0 + rng.choice([0, 0, 0, 0.005, 1]), 0.06
                        )
                        rows.append(
                            (feed_id, run_id, name, march(day), value, fetched_at)
                        )
                if rng.random() < 0.4:
                    rows.append((feed_id, run_id, name, None, 1.0, fetched_at))
    return rows


def _panel(rng: random.Random) -> list[tuple]:
    width = len(STANDARD_MEASURES)
    rows = [
        (2, None, *[1.0] * width),
        (1, None, *[None] * width),
        (8, march(1), *[2.0] * width),
    ]
    for feed_id, days in [
        (1, range(-400, 13)),
        (-3, range(-45, 11)),
        (7, range(-30, 40)),
    ]:
        levels = [50.0] * width
        for day in days:
            # The first measure stays constant for long periods.
            steps = [rng.random() < 0.1, *(rng.gauss(0, 1) for _ in levels[1:])]
            levels = [
                round(level * (1 + step / 50), 2) for level, step in zip(levels, steps)
            ]
            for _ in range(rng.choices([0, 1, 2], [4, 5, 1])[0] * (day // 45 != -4)):
                rows.append(
                    (
                        feed_id,
                        march(day),
                        *(_maybe_corrupt(rng, x, 0.02) for x in levels),
                    )
                )
    return rows


def _payloads(rng: random.Random) -> list[tuple]:
    invalid_bodies = [
        None,
        "",
        "[]",
        "[{}]",
        "[null]",
        '["2024-03-01",1]',
        '{"d":"2024-03-01","v":1}',
        '[{"d":"2024-03-01","v":1}',
        '[{"d":"2024-03-01","v":1}] ok',
        '[{"d":"2024-03-01","v":1},{"D":"2024-03-02"}]',
        '[{"v":1,"d":"2024-03-01"}]',
        '[{"d":"2024-02-30","v":"s/d"}]',
        '[{"d":"2024-03-01","v":true}]',
        '[{"d":"2024-03-01","v":"1,5"}]',
    ]

    def make_valid_body(days: list[int]) -> str:
        date_key, value_key = rng.choice([("d", "v"), ("v", "d"), ("día", "a b")])
        records = [{date_key: None, value_key: 1}]
        for day in days + rng.choices(days, k=rng.random() < 0.1):
            value = rng.choices([day, "2.50", -1e-3, None], [40, 30, 29, 1])[0]
            fields = [(date_key, f"2024-3-{day}"), (value_key, value)]
            records.append(dict(rng.sample(fields, 1 if rng.random() < 0.01 else 2)))
        return json.dumps(records, indent=rng.choice([None, 1]), ensure_ascii=False)

    requests = [(4, 50, "otro", 1, body) for body in invalid_bodies]
    for feed_id in _FEEDS:
        for run_id in rng.sample(range(30), 5):
            days = rng.sample(range(6, 12 + run_id // 2), 5)
            for attempt in range(1, rng.choice([2, 2, 3])):
                for code in [*STANDARD_CATALOG.codes, "USD"]:
                    body = (
                        rng.choice(invalid_bodies)
                        if rng.random() < 0.015
                        else make_valid_body(days)
                    )
                    requests += [(feed_id, run_id, code, attempt, body)] * (
                        rng.random() > 0.005
                    )
    statuses = [200, 200, 200, 503, None]
    return [
        (
            n,
            *request[:-1],
            NOON + timedelta(hours=request[1]),
            rng.choice(statuses),
            request[-1],
        )
        for n, request in enumerate(requests)
    ]


def _staged_files(rng: random.Random) -> list[tuple]:
    full_header = ",".join(["fecha", *STANDARD_MEASURES])
    csv_texts = [
        None,
        "",
        "\r\n\n",
        full_header,
        full_header + "\n2024-03-20" + ",1.5" * len(STANDARD_MEASURES) + "\n",
        "\r\nmerval,fecha\r\n+1e3,2024-3-12\r\n\r\n.5,2024-03-13\r\n.5,2024-03-13\r\n-2.,\r\n,",
        "merval\n1\n2",
        "fecha\n2024-03-10\n2024-03-11\n2024-03-12\n2024-03-13",
        "fecha,fecha\n2024-03-20,2024-03-20",
        "fecha,Merval\n2024-03-20,x",
        "fecha,\n2024-03-20,",
        "merval,fecha\nNaN,2024-13-01\n1,2024-02-30\n 1,\n1d,\n"
        "1\n1,,\n \nmerval,fecha\n1,2024-03-1\r",
    ]
    files = [(feed_id, text) for feed_id in _FEEDS for text in csv_texts]
    rng.shuffle(files)
    return [
        (run_id, feed_id, NOON, text) for run_id, (feed_id, text) in enumerate(files)
    ]


def _run_log(rng: random.Random) -> list[tuple]:
    suffixes = [
        "",
        " nada",
        " 007 filas",
        " ٣ y\n12 filas",
        " " + "9" * 19,
        " ～ 5",
        " 😀 6",
    ]
    return [
        (
            run_id,
            step,
            rng.choice([f"{step}.{rng.choice(suffixes)}"] * 5 + [None]),
            logged_at,
        )
        for run_id in range(-5, 40)
        for step in rng.choices([1, 2, 2, 2, 3], k=rng.randrange(5))
        for logged_at in [NOON + timedelta(seconds=rng.randrange(2))]
    ]
