"""A small synthetic dataset of edge cases: nulls, ties, gaps, duplicates and corrupt files."""

import math
from datetime import timedelta
from itertools import product
from random import Random

from lanegauge.schema import MEASURES, REQUIRED_HEADERS, SHIPMENT_COLUMNS
from tests import builders
from tests.builders import NOON, month

_TOWNS = [
    "PUERTO SUR COSTA",
    "VILLA D'ORO NORTE",
    "Villa D'Oro Norte",
    "CAÑAS D. C.",
    "CAÑAS  D. C.",
    "SOLA",
    ' RÍO (ALTO), "KM 4" LLANO',
    "𝔸LTA SIERRA",
]
_REGEX_PATTERNS = ["cañas", "cañas", None, r"D\. C\.$", "^(sola|zz)", "", "zz"]
_EDGE_CASE_NUMBERS = [" 7 ", "2.0", "1e2", "-0", "+.5", "5.", None]
_INVALID_NUMBERS = [
    "1d",
    "1.234,5",
    "NaN",
    "Infinity",
    "1e999",
    "-1",
    "-.5",
    "7\n",
    " ",
    "0x1F",
]


def _generate_shipments(rng: Random) -> list[dict]:
    town_pairs = list(product(range(len(_TOWNS)), repeat=2))
    month_offsets = [offset for offset in range(44) if offset != 17]
    market_trend = {
        offset: 0.01 * offset + rng.gauss(0, 0.02) for offset in month_offsets
    }
    rows = []
    for rank, (origin, dest) in enumerate(rng.sample(town_pairs, 30)):
        coverage = rng.choice([1, 1, 1, 0.95, 0.5, 0.05]) if rank else 1
        noise_stddev = rng.choice([0.005, 0.03, 0.08, 0.4])
        tonnes = rng.choice([6, 10, 11.95, 30, 30, 30])
        for offset in (offset for offset in month_offsets if rng.random() < coverage):
            for _ in range(rng.choice([1, 1, 2, 6]) if rank else 30):
                trips = rng.choice([1, 7, 250, 500])
                row = builders.make_shipment(
                    month(offset),
                    f"{_TOWNS[origin]} → {_TOWNS[dest]}",
                    rate=(200 + 9 * rank)
                    * math.exp(market_trend[offset] + rng.gauss(0, noise_stddev)),
                    origin_code=origin,
                    dest_code=dest if rng.random() < 0.999 else origin,
                    commodity_code=rng.choice([1, 2, 3]),
                    commodity=rng.choice(["SAL", "sal", 'CAL "VIVA"\n', None]),
                    trips=trips,
                    kg=float(round(1000 * tonnes * trips)),
                    km=(
                        rng.choice([200.0, 600.0, 640.0])
                        if rank % 5 == 4
                        else 200.0 + 40 * rank
                    ),
                )
                rows.append(row)
                if rng.random() < 0.2:
                    rows += [_corrupt_row(rng, row)] * rng.choice([1, 1, 3])
    # The first and last months contain only ineligible rows.
    return rows + [
        builders.make_shipment(month(offset), vehicle_config="Camioneta")
        for offset in (-2, 44)
    ]


def _corrupt_row(rng: Random, row: dict) -> dict:
    row = {
        **row,
        "trips": 1,
        "kg": row["kg"] / row["trips"],
        "paid": row["paid"] / row["trips"],
    }
    corruptions = [
        {},
        {rng.choice(SHIPMENT_COLUMNS[1:]): None},
        {rng.choice(["trips", "kg", "km", "paid"]): 0},
        {"paid": row["paid"] * rng.choice([0.1, 1.3, 2])},
        {rng.choice(["zero_value_trips", "liquid_trips"]): 1},
        {"vehicle_config": rng.choice(["Camioneta", "conjunto TRACTOCAMION"])},
        {"km": 199.9, "return_km": -1.0, "origin_name": "AISLADA", "origin_code": None},
    ]
    return {**row, **rng.choice(corruptions)}


def _generate_landing_files(rng: Random, shipments: list[dict]) -> list[dict]:
    def make_monthly_file(offset: int, source_offset: int) -> dict:
        rows = [row for row in shipments if row["month_key"] == month(source_offset)]
        return builders.make_landing_file_from_shipments(
            [{**row, "month_key": month(offset)} for row in rows]
        )

    def inject_values(file: dict, values: list[str | None]) -> dict:
        for row in rng.sample(file["rows"], 8):
            row[rng.choice(MEASURES).cell] = rng.choice(values)
            row["codmercancia"] = rng.choice(
                [*_EDGE_CASE_NUMBERS, *_INVALID_NUMBERS, "1e30"]
            )
        return file

    return [
        make_monthly_file(17, 16),
        make_monthly_file(40, 40),
        inject_values(make_monthly_file(41, 41), _EDGE_CASE_NUMBERS),
        inject_values(make_monthly_file(42, 42), _INVALID_NUMBERS),
        {
            **builders.drop(month(43)),
            "rows": [builders.as_cells(shipments[-1], mes="202408")] * 10,
        },
        make_monthly_file(45, 43),
        inject_values(make_monthly_file(46, 43), _INVALID_NUMBERS),
        builders.drop(month(46), name=builders.download_file_name(month(46), " (1)")),
        *_generate_mixed_files(rng, 47),
    ]


def _generate_mixed_files(rng: Random, start_offset: int) -> list[dict]:
    variants = [
        {},
        {
            "header": ["EXTRA", *reversed(REQUIRED_HEADERS), None, "MES"],
            "kilometros": " 1e3 ",
        },
        {"size": 9},
        {"size": 0, "header": None},
        {"header": REQUIRED_HEADERS[2:]},
        {"mes": rng.choice([None, "202013", "190001", "209901", " 202101"])},
        {"galones": "x", "kilogramos": "-1"},
        {"name": f"notas {start_offset}.txt"},
        {"name": builders.download_file_name(209913)},
    ]
    rng.shuffle(variants)
    return [
        builders.drop(month(start_offset + i), **variant)
        for i, variant in enumerate(variants)
    ]


def _generate_workbooks(rng: Random) -> list[dict]:
    folders = [
        [builders.drop(month(i)), *_generate_mixed_files(rng, 11 + i)] for i in range(3)
    ]
    rows = builders.make_workbook_rows(
        *folders, [builders.drop(month(0), name="~$suelto.xlsx")]
    )
    for row in rows:
        row["landed_at"] = NOON + timedelta(days=rng.randrange(4))
        if rng.random() < 0.15:
            row["content"] = row["content"][: rng.choice([0, 300])]
    return rows
