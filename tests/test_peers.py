"""Peers of rows against a plain comparison of all pairs."""

from __future__ import annotations

import random

from panelforge.operators import peers


def _plain_peers(values: dict[tuple[str, int], float], nearest: int, at_least: int) -> dict[str, list[tuple]]:
    def place(name, cell):
        column = [v for (_, c), v in values.items() if c == cell]
        own = values[name, cell]
        return (sum(v < own for v in column) + (column.count(own) - 1) / 2) / (len(column) - 1)

    places: dict[str, dict[int, float]] = {}
    for name, cell in values:
        if sum(c == cell for _, c in values) > 1:
            places.setdefault(name, {})[cell] = place(name, cell)
    found = {}
    for name, own in places.items():
        near = []
        for peer, other in places.items():
            shared = own.keys() & other.keys()
            if peer != name and len(shared) >= at_least:
                near.append((round(sum(abs(own[c] - other[c]) for c in shared) / len(shared), 9), peer, len(shared)))
        if near:
            found[name] = sorted(near)[:nearest]
    return found


def test_peers_match_a_plain_comparison(spark, monkeypatch):
    # Small blocks, so that rows meet peers of several tasks.
    monkeypatch.setattr(peers, "BLOCK_ROWS", 7)
    rnd = random.Random(3)
    values = {(f"Área {i}" if i % 9 == 0 else f"area {i}", c): float(rnd.randrange(6)) for i in range(30) for c in range(8) if rnd.random() < 0.7}
    values |= {("copy a", c): 2.0 for c in range(8)} | {("copy b", c): 2.0 for c in range(8)} | {("alone", 8): 1.0}
    rows = [(name, cell, value) for (name, cell), value in values.items()]
    table = spark.createDataFrame([*rows, ("no value", 0, None)], "name string, cell int, value double")
    got: dict[str, list[tuple]] = {}
    found = peers.nearest_peers(peers.relative_positions(table, "name", "cell"), "name", "cell", 9, 4, 5)
    for r in found.orderBy("name", "rank").collect():
        got.setdefault(r["name"], []).append((r["distance"], r["peer"], r["shared_cells"]))
    assert got == _plain_peers(values, 4, 5)
    assert found.count() == sum(map(len, got.values()))
    assert got["copy a"][0] == (0.0, "copy b", 8)


def test_no_rows_have_no_peers(spark):
    empty = spark.createDataFrame([], "name string, cell int, value double")
    assert peers.nearest_peers(peers.relative_positions(empty, "name", "cell"), "name", "cell", 3).count() == 0
