"""A small snapshot covering the edge cases the schemas allow. All rows, including malformed text, are synthetic."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from axlecast.sources import schemas
from axlecast.sources.schemas import Source

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "string": pa.string(),
}

HOT_WAGON = 5_000_000_001
BUSY_WAGONS = [5_000_000_002, 5_000_000_003, -7, 0]
SPARSE_WAGONS = list(range(100, 130))
WAGON_WITHOUT_VALUES = 201
WAGON_OUTSIDE_PERIOD = 202
WAGON_WITHOUT_PARAMS = 203
WAGON_WITHOUT_READINGS = 204

_BOUNDARY_DATES = [
    date.fromisoformat(day)
    for day in (
        *(
            "2022-07-31",
            "2022-08-01",
            "2022-08-31",
            "2022-09-01",
            "2022-09-10",
            "2022-09-11",
            "2022-10-31",
        ),
        *(
            "2022-11-01",
            "2022-11-30",
            "2022-12-01",
            "2023-01-31",
            "2023-02-01",
            "2023-02-28",
            "2023-03-01",
        ),
    )
]
_MONTHS = [date(2022, month, 1) for month in range(8, 13)] + [
    date(2023, month, 1) for month in range(1, 5)
]
_THRESHOLDS = [1.0, 0.701702, 0.655656, 7 * (1 / 999)]
_MALFORMED_MONTHS = [" 2022-09-01 ", "2022-09-01\n", "2022-13-01", "2022-9-1"]
_MALFORMED_FLAGS = [
    "",
    "1.0",
    "01",
    "1\t",
    "1\n",
    "1\r",
    "\r\n0",
    "1\0",
    "１",
    '"1"',
    'a,"b"\\',
    "x" * 3000,
]
_EDGE_CASE_NAMES = [
    "plain",
    "Plain",
    "01",
    "with space (ö).csv",
    "a/b=c%2F*",
    "",
    "ж" * 300,
]
_FILE_NAMES = ["Yard", "unit (två)", "unit-10", "unit-2", "unit+%41=[1]", "007"]


def write_table(folder: Path, source: Source, rows: Iterable[Mapping]) -> None:
    """Write rows as a Parquet snapshot table, filling missing columns with null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in source.columns.items()}
    )
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), folder / f"{source.name}.parquet"
    )


def write_edge_case_fleet(folder: Path, seed: int = 1) -> str:
    """Write a skewed snapshot and return its path.

    One wagon has a third of the rows, many of them on a single day. ``seq`` follows neither batch nor file order.
    """
    rng = Random(seed)

    def one_of(*values) -> Callable:
        return lambda: rng.choice(values)

    def with_edge_cases(generator: Callable, *edge_cases) -> Callable:
        return lambda: rng.choice(edge_cases) if rng.random() < 0.15 else generator()

    def uniform_day() -> date:
        return date(2022, 8, 1) + timedelta(rng.randrange(212))

    def write_source(
        source: Source,
        num_rows: int,
        extra_rows: Iterable[dict] = (),
        **generators: Callable,
    ) -> None:
        rows = [
            {name: generate() for name, generate in generators.items()}
            for _ in range(num_rows)
        ]
        rows += [dict(row) for row in rng.choices(rows, k=num_rows // 5)] + list(
            extra_rows
        )
        for row, seq in zip(
            rows, rng.sample(range(-(2**61), 2**61), len(rows)), strict=True
        ):
            row.update(seq=seq, batch=rng.choice([1, 1, 1, 1, 2, 3]))
            if source.columns.get("month") == "bigint":
                row_date = row.get("repdate") or row.get("rem_month")
                row["month"] = (
                    row_date.month
                    if row_date and rng.random() < 0.95
                    else rng.choice([None, 5])
                )
        write_table(folder, source, rows)

    def skewed_wagon() -> int:
        return rng.choice(
            rng.choices([[HOT_WAGON], BUSY_WAGONS, SPARSE_WAGONS], [4, 5, 1])[0]
        )

    def skewed_day() -> date:
        return rng.choices(
            [uniform_day(), rng.choice(_BOUNDARY_DATES), date(2022, 10, 31)], [6, 2, 2]
        )[0]

    wagon = with_edge_cases(
        skewed_wagon,
        None,
        WAGON_WITHOUT_VALUES,
        WAGON_OUTSIDE_PERIOD,
        WAGON_WITHOUT_READINGS,
    )
    day = with_edge_cases(skewed_day, None, date(1970, 1, 1), date(2099, 3, 30))
    month = with_edge_cases(one_of(*_MONTHS), None, date(2022, 11, 17))
    cargo = with_edge_cases(one_of(1, 1, 1, 2, 3, 4), None, 99)
    target = with_edge_cases(one_of(0, 0, 1), None, -1, 2)
    size = with_edge_cases(one_of(20.5, 60.0, 150.0), None, nan, -0.0)
    score = with_edge_cases(
        lambda: round(rng.random(), 2), None, nan, -0.0, 1.5, -1.0, *_THRESHOLDS
    )
    flag = one_of(0, 0, 1, None)
    flag_text = with_edge_cases(one_of("0", "1", " 1 "), None, *_MALFORMED_FLAGS)

    write_source(
        schemas.READINGS,
        1_500,
        extra_rows=[
            {
                "wagnum": WAGON_WITHOUT_VALUES,
                "repdate": date(2022, 9, 9),
                "ost_prob": nan,
            },
            {
                "wagnum": WAGON_OUTSIDE_PERIOD,
                "repdate": date(2021, 9, 9),
                "ost_prob": 5.0,
            },
            {"wagnum": WAGON_WITHOUT_PARAMS, "repdate": date(2022, 9, 9)},
        ],
        wagnum=with_edge_cases(skewed_wagon, None),
        repdate=day,
        ost_prob=with_edge_cases(lambda: rng.randrange(-40, 4_000) / 4, None, nan, 0.0),
    )
    write_source(
        schemas.PARAMS,
        300,
        wagnum=wagon,
        rod_id=one_of(1, 1, 2, 10, -128, None),
        **dict.fromkeys(["gruz", "cnsi_volumek", "tara", "cnsi_probeg_dr"], size),
        cnsi_probeg_kr=one_of(None, nan),
        ownertype=flag,
        norma_km=one_of(1_000.0, 800.0, 0.0, -0.0, None, nan),
        date_build=one_of(date(1990, 2, 28), date(2022, 12, 15), None),
        srok_sl=one_of(date(2022, 10, 1), date(2040, 1, 1), None),
        design=one_of("A-1", "a-1", "A-1 ", "é", "é", "Ａ", "\U0001f527", "", None),
    )
    depot = one_of(7, 8, None)
    write_source(
        schemas.PLANNED_REPAIRS,
        150,
        wagnum=wagon,
        rem_month=day,
        st_id_send=depot,
        st_id_rem=depot,
        distance=size,
    )
    write_source(
        schemas.RUNNING_REPAIRS,
        300,
        wagnum=wagon,
        rem_month=month,
        fault_code=one_of("B1", "b1", "B1 ", None),
        remark=one_of(None, "", "x" * 30_000, "x" * 30_000 + "y"),
    )
    cargo_columns = {"isload": flag, "fr_id": cargo, "last_fr_id": cargo}
    write_source(
        schemas.MOVEMENTS,
        1_500,
        wagnum=wagon,
        plan_date=day,
        st_id=depot,
        **cargo_columns,
    )
    write_source(
        schemas.CARGO,
        8,
        extra_rows=[{"fr_class": 2}],
        fr_id=one_of(1, 2, 3, 4),
        fr_class=one_of(1, 1, None),
        naval=flag,
    )
    write_source(
        schemas.LABELS,
        600,
        wagnum=wagon,
        month=month,
        target_month=target,
        target_day=target,
    )
    write_source(
        schemas.REQUESTS,
        150,
        wagnum=wagon,
        month=with_edge_cases(one_of(date(2023, 3, 1)), None, *_MONTHS[-3:]),
    )
    write_source(
        schemas.SCORES,
        500,
        wagnum=wagon,
        month=month,
        model=one_of(*_EDGE_CASE_NAMES),
        p_month=score,
        p_day=score,
    )
    month_text = with_edge_cases(
        lambda: str(rng.choice(_MONTHS)), None, *_MALFORMED_MONTHS
    )
    write_source(
        schemas.SUBMISSIONS,
        600,
        file_name=one_of(*_EDGE_CASE_NAMES),
        wagnum=wagon,
        month=month_text,
        target_month=flag_text,
        target_day=flag_text,
    )

    param_seqs = pq.read_table(folder / f"{schemas.PARAMS.name}.parquet")[
        "seq"
    ].to_pylist()
    write_table(
        folder,
        schemas.PARAM_DATES,
        ({"seq": seq, "valid_from": day()} for seq in [*param_seqs[5:], 1, 2]),
    )

    def write_export(name: str, *sources: Source) -> None:
        """Write a loosely typed export: dates are timestamps or strings, and non-key integers are doubles."""
        timestamp = with_edge_cases(
            lambda: datetime(2023, 3, rng.randint(1, 31), 13),
            None,
            datetime(1969, 12, 31, 23),
        )
        date_text = with_edge_cases(
            lambda: str(rng.choice(_MONTHS)),
            None,
            "",
            "2023-02-30",
            "0000-00-00",
            *_MALFORMED_MONTHS,
        )
        int_as_double = with_edge_cases(
            one_of(0.0, 1.0, 3.0),
            None,
            nan,
            inf,
            0.5,
            -0.0,
            2.0**31,
            2.0**63,
            -(2.0**31),
        )
        generators = {
            "date": date_text,
            "int": int_as_double,
            "bigint": wagon,
            "double": size,
            "string": one_of(None, "", 'a,"b"\n'),
        }
        overrides = dict.fromkeys(
            [("repdate", "date"), ("rem_month", "date"), ("plan_date", "date")],
            timestamp,
        )
        overrides["month", "bigint"] = int_as_double
        rows = [
            {"place": position, "file_name": rng.choice(_FILE_NAMES)}
            | ({"source": source.name} if len(sources) > 1 else {})
            | {
                column: overrides.get((column, dtype), generators[dtype])()
                for column, dtype in source.data_columns.items()
            }
            for position, source in zip(
                rng.sample(range(10_000), 200), rng.choices(sources, k=200)
            )
        ]
        table = pa.Table.from_struct_array(pa.array(rows))
        batches = pa.array(rng.choices([9, 10], k=len(rows)), pa.int32())
        pq.write_table(
            table.append_column("batch", batches), folder / f"export_{name}.parquet"
        )

    for single_source in (schemas.READINGS, schemas.MOVEMENTS, schemas.CARGO):
        write_export(single_source.name, single_source)
    write_export(
        "wagon_records",
        schemas.PARAMS,
        schemas.PLANNED_REPAIRS,
        schemas.RUNNING_REPAIRS,
    )
    write_export("wagon_months", schemas.LABELS, schemas.REQUESTS)
    return str(folder)
