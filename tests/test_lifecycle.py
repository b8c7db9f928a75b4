"""Customer histories, reach, identity, hot spots and shifts against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import unicodedata
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from mixline.operators import groups, lifecycle, reach
from mixline.operators.dispatch import truck_cycles
from mixline.plans import bronze

AS_OF = dt.date(2021, 3, 1)
CENT = Decimal("0.01")


def _lowest_first(*values):
    return tuple((v is not None, v if v is not None else 0) for v in values)


def test_reach_counts_each_customer_once_per_period(spark, sf001):
    from mixline.functions.geo import geo_zone

    lines = bronze.loaded_orders(spark, sf001)
    periods = [(dt.date(2019, 3, 1), dt.date(2019, 9, 30)), (dt.date(2019, 9, 30), dt.date(2021, 2, 28)), (dt.date(2030, 1, 1), dt.date(2030, 2, 1))]
    want = defaultdict(lambda: [0, set(), set()])
    rows = lines.select("order_date", "cust_code", "co_obr", geo_zone("obra_latitud", "obra_longitud").alias("zone")).collect()
    for r in rows:
        for first, last in periods:
            if r.cust_code is not None and r.order_date and first <= r.order_date.date() <= last:
                for zone in (r.zone, reach.ALL_ZONES):
                    seen = want[first, last, zone]
                    seen[0] += 1
                    seen[1].add(r.cust_code)
                    seen[2] |= {r.co_obr} - {None}
    got = {tuple(r[:3]): r[3:] for r in reach.reach_by_period(reach.daily_reach(lines), periods).collect()}
    assert got.keys() == want.keys()
    for key, (count, *seen) in want.items():
        assert got[key][0] == count
        assert all(abs(n - len(s)) <= max(1, len(s) * 0.05) for n, s in zip(got[key][1:], seen))


@pytest.mark.parametrize("slice_rows", [1_000_000, 3])
def test_orders_get_the_record_of_their_date(spark, slice_rows):
    rnd = random.Random(8)
    day = lambda n: dt.datetime(2020, 1, 1) + dt.timedelta(hours=12 * n)
    records = [(rnd.choice("ab"), None if rnd.random() < 0.1 else day(rnd.randint(5, 20)), rnd.choice(["MASIVO", None, "PREMIUM"]),
                rnd.choice([None, 1.0, 2.0]), rnd.choice([None, 5.0])) for _ in range(30)]
    records += [(None, day(1), "PREMIUM", 9.0, 9.0), ("c", day(10), "MASIVO", 1.0, None)]
    lines = [(i, rnd.choice(["a", "b", "c", "d", None]), rnd.choice([None, *map(day, range(25))]), Decimal("1.00")) for i in range(80)]
    lines += lines[:3]
    valid = lifecycle.record_validity(spark.createDataFrame(
        records, "cust_code string, last_modified_ts timestamp, corporative_segmentation string, credit_line double, available_credit double"
    ), slice_rows)
    assert valid.count() == len({r[:2] for r in records if r[0]})
    got = lifecycle.orders_with_customer_record(
        spark.createDataFrame(lines, "order_code long, cust_code string, order_date timestamp_ntz, order_qty decimal(10,2)"),
        spark.createDataFrame(records, "cust_code string, last_modified_ts timestamp, corporative_segmentation string, credit_line double, available_credit double"),
    )
    want = []
    for line in lines:
        earlier = [r for r in records if r[0] == line[1] is not None and line[2] and (r[1] is None or r[1] <= line[2])]
        best = max(earlier, key=lambda r: _lowest_first(r[1] and r[1].timestamp(), r[3], r[4], r[2] or None) if r[2] else _lowest_first(r[1] and r[1].timestamp(), r[3], r[4]) + ((False, ""),), default=None)
        want.append((*line, *((best[2], best[3], best[4], best[1]) if best else (None,) * 4)))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("slice_rows", [1_000_000, 20])
def test_abc_classes_add_up_the_largest_customers(spark, sf001, slice_rows):
    lines = bronze.loaded_orders(spark, sf001)
    volumes = defaultdict(Decimal)
    for r in lines.select("cust_code", "order_date", "order_qty").collect():
        if r.cust_code is not None and r.order_date and AS_OF - dt.timedelta(days=365) <= r.order_date.date() < AS_OF:
            volumes[r.cust_code] += r.order_qty or 0
    total, so_far, want = sum(volumes.values()), Decimal(0), []
    for place, (code, volume) in enumerate(sorted(volumes.items(), key=lambda x: (-x[1], x[0])), 1):
        label = "A" if so_far < total * 80 / 100 else "B" if so_far < total * 95 / 100 else "C"
        so_far += volume
        want.append((code, volume, place, (so_far * 100 / total).quantize(CENT, ROUND_HALF_UP), label))
    assert sorted(map(tuple, lifecycle.abc_classes(lines, AS_OF, slice_rows).collect()), key=lambda r: r[2]) == want
    assert want[-1][3] == 100 and {r[4] for r in want} == {"A", "B", "C"}


def test_abc_classes_without_volume(spark):
    lines = spark.createDataFrame([("a", dt.datetime(2021, 1, 1), None)], "cust_code string, order_date timestamp_ntz, order_qty decimal(10,2)")
    assert [tuple(r) for r in lifecycle.abc_classes(lines, AS_OF).collect()] == [("a", Decimal("0.00"), 1, None, "C")]
    assert lifecycle.abc_classes(lines.limit(0), AS_OF).count() == 0


def test_survival_counts_active_customers_as_at_risk(spark):
    day = lambda n: dt.datetime(2020, 1, 1) + dt.timedelta(days=n)
    spans = {"a": (0, 10), "b": (5, 15), "c": (0, 40), "d": (0, 400), "e": (0, 0), "f": (290, 320), "g": (100, 105)}
    lines = [(code, day(n), None) for code, span in spans.items() for n in span] + [(None, day(1), None), ("a", None, None)]
    customers = [(c, "PREMIUM" if c < "g" else None, None, None, None) for c in spans if c != "f"]
    got = lifecycle.survival_curves(
        spark.createDataFrame(lines, "cust_code string, order_date timestamp_ntz, order_qty decimal(10,2)"),
        spark.createDataFrame(customers, "cust_code string, corporative_segmentation string, last_modified_ts timestamp, credit_line double, available_credit double"),
        dt.date(2021, 2, 20),
    )
    curves = defaultdict(list)
    for r in sorted(got.collect(), key=lambda r: r.dias):
        curves[r.segmento].append((r.dias, r.en_riesgo, r.abandonos, round(r.supervivencia, 9)))
    # Premium: e stops at 0, a and b at 10, c at 40; d is still active.  f and g have no segment and stopped.
    assert curves["PREMIUM"] == [(0, 5, 1, 0.8), (10, 4, 2, 0.4), (40, 2, 1, 0.2)]
    assert curves[None] == [(5, 2, 1, 0.5), (30, 1, 1, 0.0)]


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _plain(name):
    bare = "".join(c for c in unicodedata.normalize("NFD", (name or "").lower()) if not unicodedata.combining(c))
    return "".join(c for c in bare if c.isalnum())


def _least_reached(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(root[a], root[b])
            changed |= root[a] != root[b]
            root[a] = root[b] = least
    return root


def test_identity_groups_match_all_pairs(spark):
    """Made-up customers: spellings, shared e-mails, and names that nearly agree at one site."""
    rnd = random.Random(6)
    names = ["Construcción Ñandú S.A.", "CONSTRUCCION NANDU SA", "Construcion Nandu SA", "Obras del Sur", "Obras del Zur", "Obra de Zur", "Álamo", "Alamos", "", None, "--", "Río", "Mar"]
    customers = [(f"m{i:02}", rnd.choice(names[3:]), rnd.choice([None, "", "a@x.pe", " A@x.pe ", f"{i}@x.pe"])) for i in range(12)] + [(None, "Río", "a@x.pe")]
    feed = lambda prefix, n: [(rnd.choice([f"{prefix}{i:02}", f"m{i % 12:02}"]), rnd.choice(names), rnd.choice([None, "s1", "s2", "s3", f"t{i}"])) for i in range(n)]
    orders, tickets = feed("o", 14), feed("d", 14)
    kinds = "cust_code string, no_cli string, "
    got = groups.identity_groups(
        spark.createDataFrame(customers + customers[:2], kinds + "email_id string"), spark.createDataFrame(orders, kinds + "co_obr string"),
        spark.createDataFrame(tickets, kinds + "co_obr string"),
    )
    keys, mails, sites = defaultdict(set), defaultdict(set), defaultdict(set)
    for code, name, value in [*customers, *orders, *tickets]:
        keys[code] |= {_plain(name)} - {""}
    for code, _, mail in customers:
        mails[code] |= {(mail or "").strip().lower()} - {""}
    for code, _, site in orders + tickets:
        sites[code] |= {site} - {None}
    codes = sorted({r[0] for r in [*customers, *orders, *tickets]} - {None})
    linked = [(a, b) for a, b in itertools.combinations(codes, 2) if keys[a] & keys[b] or mails[a] & mails[b]
              or sites[a] & sites[b] and any(_edits(x, y) <= 2 for x in keys[a] for y in keys[b])]
    root, master = _least_reached(codes, linked), {c for c, *_ in customers}
    want = [(c, root[c], sum(r == root[c] for r in root.values()), c in master,
             min((m for m in master - {None} if root[m] == root[c]), default=None)) for c in codes]
    assert sorted(map(tuple, got.collect())) == want and 1 < len(set(root.values())) < len(codes)


def test_connected_follows_long_chains(spark):
    links = [(i, i + 1) for i in range(70)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.node: r.root for r in groups.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(71)} | {i: 100 for i in range(100, 140)}


def test_hot_spots_match_a_search_over_cells(spark):
    """Made-up sites: a curved band, a tight cluster and single sites all over."""
    rnd = random.Random(3)
    bend = [(math.sin(t / 40) * 0.03, math.cos(t / 40) * 0.03) for t in range(120)]
    places = [(-12 + a, -77 + b) for a, b in bend * 6] + [(rnd.gauss(-12.1, 0.004), rnd.gauss(-77.1, 0.004)) for _ in range(200)]
    places += [(rnd.uniform(-12.3, -11.8), rnd.uniform(-77.3, -76.8)) for _ in range(900)]
    rows = [(Decimal(f"{a:.8f}"), Decimal(f"{b:.8f}"), rnd.choice([None, Decimal("7.50"), Decimal("2.25")]), rnd.choice([None, f"s{i % 300}"]), f"c{i % 50}")
            for i, (a, b) in enumerate(places)] + [(None, Decimal("-77.00000000"), Decimal("900.00"), "s", "c")]
    lines = spark.createDataFrame(rows, "obra_latitud decimal(12,8), obra_longitud decimal(12,8), order_qty decimal(10,2), co_obr string, cust_code string")
    cells = defaultdict(lambda: [Decimal(0), set(), set()])
    for r in lines.select("obra_latitud", "obra_longitud", "order_qty", "co_obr", "cust_code").collect():
        if r.obra_latitud is not None and r.obra_longitud is not None:
            cell = cells[math.floor(r.obra_latitud / Decimal("0.005")), math.floor(r.obra_longitud / Decimal("0.005"))]
            cell[0] += r.order_qty or 0
            cell[1].add(r.co_obr)
            cell[2].add(r.cust_code)
    total = sum(c[0] for c in cells.values())
    dense = {k for k, c in cells.items() if c[0] * len(cells) > 3 * total}
    near = [(a, (a[0] + i, a[1] + j)) for a in dense for i in (-1, 0, 1) for j in (-1, 0, 1) if (a[0] + i, a[1] + j) in dense]
    spots = defaultdict(list)
    for cell, root in _least_reached(dense, near).items():
        spots[root].append(cell)
    want = []
    for members in spots.values():
        top = min(members, key=lambda c: (-cells[c][0], c))
        volume = sum(cells[c][0] for c in members)
        reached = [len(set().union(*(cells[c][k] for c in members)) - {None}) for k in (1, 2)]
        want.append((*top, len(members), *reached, volume, (volume * 100 / total).quantize(CENT, ROUND_HALF_UP)))
    assert sorted(map(tuple, groups.delivery_hot_spots(lines).collect())) == sorted(want)
    assert max(w[2] for w in want) > 9
