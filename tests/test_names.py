"""Test entity resolution of place names against a brute-force implementation."""

import unicodedata
from collections import Counter
from itertools import product

from lanegauge.plans import quality
from tests.brute_force import table
from tests.builders import read_rows, make_shipment, write_tables
from tests.comparing import to_sorted_records


def expected_resolved_names(data_dir: str) -> list[dict]:
    mention_counts, names_by_match_key = Counter(), {}
    for row, endpoint in product(read_rows(data_dir, "shipments"), ["origin", "dest"]):
        name, code = row[f"{endpoint}_name"], row[f"{endpoint}_code"]
        if name is not None:
            unaccented_chars = [
                c
                for c in unicodedata.normalize("NFD", name)
                if not unicodedata.combining(c)
            ]
            mention_counts[name] += 1
            for match_key in {
                code,
                " ".join("".join(unaccented_chars).upper().split()),
            } - {None}:
                names_by_match_key.setdefault(match_key, set()).add(name)
    component_by_name = {name: {name} for name in mention_counts}
    for names in names_by_match_key.values():
        merged = set().union(*(component_by_name[name] for name in names))
        component_by_name.update(dict.fromkeys(merged, merged))
    return [
        {
            "name": name,
            "place": min(
                component, key=lambda spelling: (-mention_counts[spelling], spelling)
            ),
            "mentions": mention_counts[name],
            "spellings": len(component),
        }
        for name, component in component_by_name.items()
    ]


def test_place_names_resolve_transitively_across_long_chain(spark, tmp_path):
    codes = [(i * 7) % 23 for i in range(23)]
    rows = [
        make_shipment(
            lane=f"PEÑA {i} → pena  {i} ", origin_code=code, dest_code=next_code
        )
        for i, (code, next_code) in enumerate(zip(codes, codes[1:]))
    ]
    data_dir = write_tables(tmp_path, shipments=rows)
    result = to_sorted_records(quality.place_name_resolution(spark, data_dir))
    assert {(row["place"], row["spellings"]) for row in result} == {("PEÑA 0", 44)}
