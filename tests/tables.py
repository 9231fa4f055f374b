"""Input table builders and edge-case data for tests. All names and malformed values are synthetic."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from itertools import count, cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from panelprep.sources.schemas import POPULATION_SHARDS, SCHEMAS

NAN, INF = float("nan"), float("inf")


def write(
    output_dir: Path,
    rows_by_table: Mapping[str, Sequence[dict]],
    on_top_of: Path | None = None,
) -> Path:
    """Write every input table as Parquet. Missing fields are null; ``row_no`` increases in input order, with gaps."""
    for name, schema in SCHEMAS.items():
        numbered_rows = [
            {"row_no": row_no, **row}
            for row_no, row in zip(count(2**40, 2**35), rows_by_table.get(name, []))
        ]
        table = pa.Table.from_pylist(numbered_rows[::-1], to_arrow_schema(schema))
        if on_top_of:
            table = pa.concat_tables(
                [table, pq.read_table(on_top_of / f"{name}.parquet").cast(table.schema)]
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return output_dir


def make_project(
    id: str | None,
    country: str | None,
    approval_date: str | None = "2000-01-01",
    **fields: object,
) -> dict:
    return {
        "id": id,
        "countryname": country,
        "boardapprovaldate": approval_date,
        **fields,
    }


def make_change(
    change_no: int,
    id: str | None,
    country: str | None,
    day: int = 1,
    late: int = 0,
    **fields,
) -> dict:
    changed_at = datetime(2018, 7, day, 23, 30)
    timestamps = {
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(days=late),
    }
    return {"change_no": change_no, **timestamps, **make_project(id, country, **fields)}


def wide(
    name: str | None,
    code: str | None,
    indicator: str | None = "IND",
    **year_values: object,
) -> dict:
    id_fields = {
        "country_name": name,
        "country_code": code,
        "indicator_name": indicator,
        "indicator_code": indicator,
    }
    return {**id_fields, **year_values}


def make_registry_entry(code: str, name: str, **alternate_names: str) -> dict:
    return {
        "country_code": code,
        "short_code": f"{code}2",
        "numeric_code": f"{code}9",
        "short_name": name,
        **alternate_names,
    }


def overrides(codes_by_name: Mapping[str, str]) -> list[dict]:
    return [
        {"country_name": name, "country_code": code}
        for name, code in codes_by_name.items()
    ]


DATES = [
    *(
        "2000-02-29",
        "2017-12-31T23:59:59Z",
        "2018-01-01T00:00:00Z",
        "1960-01-01",
        "1959-12-31",
        "2016-06-30",
    ),
    *(
        "1000-01-01",
        "1582-10-10",
        "9999-12-31T23:59:59Z",
        "0999-01-01",
        "2001-02-29",
        "2010-1-1",
        "2010",
    ),
    *(
        " 2010-01-01",
        "2010-01-01\n",
        "2010-01-01 10:00:00",
        "2010-01-01T24:00:00Z",
        "2010-01-01T23:59:60Z",
    ),
    *("2010-01-01T10:00:00+01:00", "٢٠١٠-٠١-٠١", "", None, "1985-05-05"),
]
AMOUNTS = [
    *(
        "1,200,000,000",
        "1,000,000,000",
        "0",
        "-0",
        "-,5",
        "1,2,3,",
        "007",
        "9" * 15,
        "9" * 19,
    ),
    *("+5", " 5", "5\n", "1.5", "1e3", "٥", ",", "-", "", None),
]
SECTORS = [
    *(
        "!$!0",
        "!$!5",
        "!$!0 ",
        "Hi!",
        "!",
        "!!",
        "a!\nb",
        "(Historic) Roads!$!49!$!EP",
        "(Historic)(Historic)Mills",
    ),
    *(
        "Old (Historic)",
        "(Historic)",
        "(Historic)!$!0",
        "Health",
        "health",
        "😀",
        "",
        None,
    ),
]
COUNTRY_NAMES = [
    *(
        "Aland;Aland",
        "ALAND",
        "aaa2",
        "Bland",
        "BLAND",
        "Twinland",
        "Élan Vital",
        "ÉLAN VITAL",
        "Aland ",
        ";Aland",
    ),
    *(
        "Gapland",
        "Bareland",
        "Lostland",
        "Chainland",
        "Shared",
        "Everywhere",
        "Every Where",
        "Nowhere",
        "",
        None,
    ),
]
TEXTS = [
    'a "b", c',
    " padded ",
    "line\nbreak",
    "dos\r\nbreak",
    "back\\slash\\",
    "NA",
    "null",
    "#x",
    "\t",
    "",
    None,
]


def _generate_projects(n_rows: int) -> list[dict]:
    """Generate project rows by cycling through the value lists, whose coprime lengths vary the combinations."""
    ids = [f"X{i}" for i in range(58)] + ["", None, "x1"]
    fields = zip(
        *map(
            cycle,
            (ids, COUNTRY_NAMES, DATES, DATES[4:] + DATES[:2], AMOUNTS, SECTORS, TEXTS),
        )
    )
    return [
        make_project(
            id,
            country,
            approval_date,
            closingdate=closing_date,
            totalamt=amount,
            sector1=sector,
            project_name=text,
        )
        | {
            "lendprojectcost": AMOUNTS[i % 7],
            "project_abstract": "long " * 20_000 if i == 3 else None,
        }
        for i, (id, country, approval_date, closing_date, amount, sector, text) in zip(
            range(n_rows), fields
        )
    ]


def _generate_changes() -> list[dict]:
    changes = [
        make_change(
            change_no, None, None, day=1 + change_no % 28, late=change_no * 7 % 30
        )
        | record
        for change_no, record in enumerate(_generate_projects(400)[250:])
    ]
    undated_change = make_change(900, "X1", "Aland") | {"changed_at": None}
    return [
        *changes,
        *changes[::9],
        undated_change,
        undated_change,
        make_change(901, "X1", "Nowhere"),
    ]


_POPULATION_COUNTRIES = [
    *(
        ("Aland", "AAA"),
        ("Bland", "XXX"),
        ("Twinland", "TWN"),
        ("Twin Land", "TWN"),
        ("Gapland", "GAP"),
    ),
    *(
        ("Bareland", "BAR"),
        ("Everywhere", "ALL"),
        ("Shared", "SH1"),
        ("Shared", "SH2"),
        (None, "BBB"),
    ),
    *(("Codeless", None), (None, None), ("", "")),
]
_CSV_HEADER = "Country Name,Country Code,Indicator Name,Indicator Code"
_CSV_FILES = {
    "quoted.csv": f'\N{BYTE ORDER MARK}{_CSV_HEADER},1960,1961,\r\n\r\n"A, ""the"" land",AAA,"NA",I1," 1","2.5e1",\r\n',
    "ragged.csv": f'\n{_CSV_HEADER},1960,1961\nB,BBB\nB,BBB,,I1,1,2,3,4\nB,BBB,,I1,NA,+7\n,,,,..,1e999\n""',
    "reordered.csv": "1961,Indicator Code,x1960,Country Code,NA\n5,I1,6,AAA,1234567890123456789\n",
    "header_only.csv": f"{_CSV_HEADER},1960\n",
    "blank.csv": "\N{BYTE ORDER MARK}\r\n",
    "long.csv": f"{_CSV_HEADER},1960\n"
    + "".join(f"C,C{i % 500},,I2,{i}\n" for i in range(512)),
    "values.json": '[{"Country Code": "AAA", "Indicator Code": "I1", "Country Name": "\\u00c5\\n", "1960": 1.50,'
    ' "1961": null, "1962": "3e2", "1963": true, "1964": " 4", "1965": [1], "1999": 5}, {}]',
    "empty.json": " [ ] ",
    "cut.json": '[{"Country Code": "AAA", "Indicator Code": "I1", "1960": 9}, {"Coun',
    "trailing.json": '[{"1960": 1}]]',
    "twice.json": '[{"1960": 1}], [{"1960": 2}]',
    "object.json": '{"1960": 1}',
    "scalar.json": '[{"1960": 1}, 2]',
    "nothing.json": "",
    "notes.txt": "1960\n1\n",
}

EDGE_CASE_TABLES = {
    "projects": _generate_projects(400),
    "project_updates": _generate_changes(),
    "country_registry": [
        make_registry_entry("AAA", "Aland"),
        make_registry_entry("BBB", "Bland"),
        make_registry_entry("TWN", "Twinland", official_name=""),
        make_registry_entry("ELV", "élan vital"),
        *(
            make_registry_entry(name[:3].upper(), name)
            for name in ("Gapland", "Bareland", "Lostland", "Chainland")
        ),
        make_registry_entry("SH2", "Shared"),
        make_registry_entry("SH1", "Other", common_name="shared"),
    ],
    "name_overrides": overrides(
        {"Bland": "XXX", "Twinland": "TWN", "Everywhere": "ALL", "Every Where": "ALL"}
    ),
    "non_countries": [{"country_name": "Everywhere"}] * 2,
    "gdp_wide": [
        wide(
            "Aland",
            "AAA",
            y1961=2.0,
            y1962=NAN,
            y1963=INF,
            y1964=-INF,
            y1990=0.0,
            y2000=-4.5,
            y2015=1e-3,
        ),
        wide("Aland", "AAA", y1960=9.0, y1963=7.0, y2016=9.0),
        wide("Aland", "OLD", y1995=3.0),
        wide("Bland", "XXX", y2017=5.0),
        wide("Twinland", "TWN", y2000=1e30, y2001=1.0, y2002=3.0),
        wide("Bareland", "BAR"),
        wide("Chainland", "CHA", y1985=1.0 / 3),
        wide("Lostland", "LOS", y2000=1.0),
        *(
            wide(name, code, y1970=10.0 + i, y2016=20.0 + i)
            for i, (name, code) in enumerate(_POPULATION_COUNTRIES)
        ),
    ],
    POPULATION_SHARDS[0]: [
        wide(
            "Aland",
            "AAA",
            y1960="1,234",
            y1961="..",
            y1962="1.5e+03",
            y1963=" ",
            y1964="1e999",
            y1965="1.",
        ),
        wide(
            "Chainland",
            "CHA",
            y1980="80",
            y1979="NaN",
            y1978="1d",
            y1977="0x10",
            y1976="7\n",
        ),
        wide("Gapland", "GAP", None),
        *(
            wide(name, code, y1970=str(i))
            for i, (name, code) in enumerate(_POPULATION_COUNTRIES)
        ),
    ],
    POPULATION_SHARDS[1]: [
        wide("Aland", "AAA", y1990="-90"),
        wide("Gapland", "GAP", None, y1999="99"),
        wide("Lostland", "LOS", y1990="1"),
        *(wide(name, code, y1985="85") for name, code in _POPULATION_COUNTRIES),
    ],
    POPULATION_SHARDS[2]: [
        wide("Aland", "AAA", y2016=NAN, y2017=17.0),
        wide("Chainland", "CHA", y2016=16.0),
        *(
            wide(name, code, y2010=100.0 + i)
            for i, (name, code) in enumerate(_POPULATION_COUNTRIES)
        ),
    ],
    "rural_wide": [
        wide(name, code, y2000=-5.0 + 11 * i)
        for i, (name, code) in enumerate(_POPULATION_COUNTRIES[1:])
    ],
    "electricity_wide": [
        wide("Twinland", "TWN"),
        *(wide(*key, y1990=INF, y1995=50.0) for key in _POPULATION_COUNTRIES),
    ],
    "indicator_files": [
        {"file_id": 1000 + i, "file_name": name, "file_text": text}
        for i, (name, text) in enumerate(_CSV_FILES.items())
    ],
}
