"""Generate a small dataset in which nearly every row is an edge case.

All data is synthetic, including the malformed CSV text. Values are drawn from short lists to
produce duplicate keys, tied totals and timestamps exactly on the boundaries the jobs depend on.
"""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import datetime, timedelta

from carbonloom.model.layouts import WIDE_EMISSIONS, WIDE_ENERGY

ISO_CODES = ["BRA"] * 6 + [
    "USA",
    "bra",
    " BRA",
    "",
    "NA",
    "LONG_A",
    "LONG_B",
    "𠮷野洲X1",
    "ÇÃO",
    None,
]
COUNTRY_NAMES = ["Alpha", "alpha ", 'The "Isles", Upper', "a\\b", "two\nlines"]
COUNTRY_NAMES += ["", " ", "é" * 60, "NA", None]
REGION_CODES = ["R1", "R1", "R2", "WLD", "ISLE_N", "ISLE_S", "", None]
YEARS = [
    1999,
    2000,
    2010,
    2010,
    2014,
    2015,
    2016,
    2017,
    2018,
    2019,
    2020,
    2020,
    2020,
    2021,
    None,
]
MEASURE_VALUES = [0.0, 1.0, 1.0, 2.0, 2.5, 3.0, -4.0, 10.125, 1000.0, 3e9, None, None]
POLLUTANT_SOURCES = ["Coal", "Oil", "Land Use Change", "coal", " Oil", "", None]
ENERGY_SOURCES = [
    "Hydro",
    "Wind",
    "Coal",
    "Gas",
    "Nuclear",
    "Other Renewables",
    "hydro",
    None,
]
NUMERIC_STRINGS = ["1", "2020", "+7", " 3 ", "007", ""] * 12
NUMERIC_STRINGS += ["1.5", "-.5", "5.", "1e3", "2147483648"]
MALFORMED_NUMERIC_STRINGS = [
    "NA",
    "nan",
    " ",
    "1,5",
    "1d",
    "0x1F",
    "Infinity",
    "1e",
    "٣",
    "1 2",
    "-",
    "1\t",
]


def _generate_raw_rows(rng: random.Random, layout: dict[str, str]) -> list[dict]:
    return [
        {
            **{column: rng.choice([*MEASURE_VALUES, math.nan]) for column in layout},
            "line_no": line_no,
            "iso_code": rng.choice(ISO_CODES),
            "country": rng.choice(COUNTRY_NAMES),
            "year": rng.choice(YEARS),
        }
        for line_no in rng.sample(range(-5, 1000), 150)
    ]


def _generate_documents(rng: random.Random) -> list[tuple]:
    def generate_yearly_array(*sources: list) -> list | None:
        elements = [
            (rng.choice(YEARS), *map(rng.choice, sources), rng.choice(MEASURE_VALUES))
            for _ in range(40)
        ]
        return rng.choice(
            [None, [], elements[:3], elements, elements, [*elements, None]]
        )

    regions = [("R1", "North"), ("R2", "North"), ("R3", "north"), ("R4", None), None]
    codes = [code for code in dict.fromkeys(ISO_CODES) if code is not None] + list(
        "ABCDEFGHIJ"
    )
    return [
        (
            code,
            rng.choice(COUNTRY_NAMES),
            rng.choice(regions),
            generate_yearly_array(POLLUTANT_SOURCES),
            generate_yearly_array(ENERGY_SOURCES),
            generate_yearly_array(),
        )
        for code in codes
    ]


def _generate_emission_fact(rng: random.Random) -> tuple:
    gas = rng.choice([1] * 8 + [2, 9, None])
    source = rng.choice([2, 2, 2, 3, 3, 7, 0, None])
    return (
        rng.choice(ISO_CODES),
        gas,
        source,
        rng.choice(YEARS),
        *rng.choices(MEASURE_VALUES, k=2),
    )


def revisions(rng: random.Random, count: int = 400) -> list[tuple]:
    """Generate revisions in random order, with 10% of them duplicated."""
    days = [datetime(2024, 3, 10), datetime(2024, 3, 31, 22), datetime(2024, 11, 3)]
    delays = [
        timedelta(0),
        timedelta(hours=2),
        timedelta(7),
        timedelta(7, microseconds=1),
    ]
    rows = []
    for revision_id in rng.sample(range(10 * count), count):
        published_at = rng.choice(days) + timedelta(
            minutes=30 * rng.randrange(12), microseconds=rng.choice([0, 0, 1])
        )
        is_withdrawn = rng.random() < 0.2
        received_at = published_at + rng.choice(delays)
        rows.append(
            (
                revision_id,
                *_generate_emission_fact(rng),
                is_withdrawn,
                published_at,
                received_at,
            )
        )
    return rng.sample(rows + rows[: count // 10], count + count // 10)


def format_csv_line(fields: list[str], quote_all: bool = False) -> str:
    buffer = io.StringIO()
    quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    csv.writer(buffer, lineterminator="", quoting=quoting).writerow(fields)
    return buffer.getvalue()


def _generate_csv_lines(rng: random.Random, headers: list[list[str]]) -> list[tuple]:
    def generate_field(column: str) -> str:
        if column in ("iso_code", "country", "notes"):
            return rng.choice(
                ["BRA", "BRA", " BRA", "NA", "", 'say "a, b"', '"', "a\\"]
            )
        return rng.choice(
            MALFORMED_NUMERIC_STRINGS if rng.random() < 0.03 else NUMERIC_STRINGS
        )

    lines = []
    for file_index, header in enumerate(headers):
        records = [header]
        for _ in range(40 if file_index else 0):
            fields = [generate_field(column) for column in header]
            records.append(rng.choice([fields] * 6 + [fields[:-1], [*fields, ""], []]))
        lines += [
            (
                f"file_{file_index}.csv",
                line_no,
                format_csv_line(record, quote_all=rng.random() < 0.2),
            )
            for line_no, record in enumerate(records, 1)
        ]
    return lines


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    columns = list(WIDE_ENERGY)
    return {
        "raw_co2": _generate_raw_rows(rng, WIDE_EMISSIONS),
        "raw_energy": _generate_raw_rows(rng, WIDE_ENERGY),
        "raw_regions": [
            (
                line_no,
                *map(
                    rng.choice,
                    (ISO_CODES, COUNTRY_NAMES, REGION_CODES, COUNTRY_NAMES, YEARS),
                ),
            )
            for line_no in rng.sample(range(1, 100), 20)
        ]
        + [(0, "USA", "Nameless", "NONE", None, None)],
        "stg_regiao": [
            ("R1", "North"),
            ("R2", "North"),
            ("R3", "n" * 51),
            ("WLD", "World"),
        ],
        "stg_paises": [
            ("BRA", "R1", 'The "Isles", Upper'),
            ("USA", "R2", "Alpha"),
            ("bra", "WLD", "Alpha"),
            ("", "R1", ""),
            ("NA", "R3", "NA"),
            ("LONG_A", "R1", "é" * 60),
            ("ÇÃO", "UNSET", "two\nlines"),
            ("IDLE", "R1", "𠮷" * 50),
        ],
        "stg_emissao_poluentes": [_generate_emission_fact(rng) for _ in range(700)],
        "stg_atividades_energia": [
            (
                *map(
                    rng.choice,
                    (
                        ISO_CODES,
                        [*range(11), None],
                        YEARS,
                        MEASURE_VALUES,
                        MEASURE_VALUES,
                        MEASURE_VALUES,
                    ),
                ),
            )
            for _ in range(500)
        ],
        "stg_indicadores": [
            (
                *map(
                    rng.choice,
                    (
                        ISO_CODES,
                        YEARS,
                        MEASURE_VALUES,
                        [0, 5, 70, 2**31 - 1, 2**31, None],
                    ),
                ),
            )
            for _ in range(150)
        ],
        "country_docs": _generate_documents(rng),
        "emission_revisions": revisions(rng),
        "emission_csv_lines": _generate_csv_lines(rng, [["iso_code", *"abcde"]] * 4),
        "energy_csv_lines": _generate_csv_lines(
            rng,
            [
                columns,
                columns,
                rng.sample([*columns, "notes"], len(columns) + 1),
                [
                    "year",
                    "iso_code",
                    "Coal_Consumption",
                    "coal_production",
                    "oil_consumption",
                ],
                ["iso_code", "year", "coal_production"],
                ["country", "year", "coal_consumption"],
            ],
        ),
        "site_emissions": [
            (n, n % 9, *_generate_emission_fact(rng)[:-1]) for n in range(500)
        ],
    }
