"""Crash clusters and connected components against plain searches."""

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tidewater.operators.graph import connected_components
from tidewater.plans import crashes
from tidewater.sources import schemas


def flood(nodes, neighbours):
    """The smallest node of each connected group, by node."""
    group = {}
    for first in sorted(nodes):
        waiting = [] if first in group else [first]
        while waiting:
            node = waiting.pop()
            if node not in group:
                group[node] = first
                waiting += [n for n in neighbours(node) if n in nodes]
    return group


def test_components_of_chains_rings_and_random_graphs(spark):
    pick = random.Random(3)
    chain = list(range(0, -300, -1))
    pick.shuffle(chain)
    edges = list(zip(chain, chain[1:])) + [(1000 + i, 1000 + (i + 1) % 50) for i in range(50)] + [(7, 7)]
    edges += [(pick.randrange(2000, 2400), pick.randrange(2000, 2400)) for _ in range(220)]
    near = defaultdict(set)
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == flood(set(near), near.__getitem__) and len(found) == len(near)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def expected(rows, people, least):
    cell = lambda text: math.floor(Decimal(text.replace(",", ".")) * 100)
    at = {n: (cell(lat), cell(lon)) for n, lat, lon in rows if lat and lon and float(lat.replace(",", ".")) and float(lon.replace(",", "."))}
    count = Counter(at.values())
    around = lambda c: [(c[0] + y, c[1] + x) for y in (-1, 0, 1) for x in (-1, 0, 1)]
    dense = {c for c in count if sum(count[n] for n in around(c)) >= least}
    spots = flood(dense, around)
    hurt = Counter((spots.get(at.get(n)), grav) for n, grav in {(n, i, g): (n, g) for n, i, g in people}.values())
    return {
        (*spot, sum(s == spot for s in spots.values()), sum(count[c] for c, s in spots.items() if s == spot), hurt[spot, 2], hurt[spot, 3])
        for spot in set(spots.values())
    }


@pytest.mark.parametrize("least", [2, 5])
def test_black_spots_equal_a_flood_fill(spark, least):
    """Made-up crashes around the zero meridian and the equator, where cells round down."""
    pick = random.Random(least)
    number = lambda: f"{pick.uniform(-0.12, 0.12):.4f}".replace(".", ",")
    rows = [(n, number(), number()) for n in range(260)] + [(900 + n, "48,8566", "2,3522") for n in range(20)]
    rows += [(990, "0,0000000", "0,0000000"), (991, None, "1,5"), (992, "48,8466", "2,3422")]
    people = [(n, 10 * n + i, pick.choice([1, 2, 3, 3])) for n, _, _ in rows for i in range(2)]
    names = [f.name for f in schemas.ROAD_CRASHES]
    table = spark.createDataFrame([{"num_acc": n, "lat": lat, "lon": lon} for n, lat, lon in rows], schemas.ROAD_CRASHES).select(names)
    persons = spark.createDataFrame([{"num_acc": n, "id_usager": i, "grav": g} for n, i, g in people + people[:9]], schemas.CRASH_PEOPLE)
    found = [tuple(r) for r in crashes.black_spots(table, persons, least).collect()]
    assert set(found) == expected(rows, people, least) and len(found) == len(set(found)) > 3
    assert crashes.black_spots(table.limit(0), persons, least).count() == 0
