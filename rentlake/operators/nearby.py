"""Each advert beside its nearest comparable adverts: a nearest-neighbour join.

Adverts are put in order of place and cut into parts of a fixed size, and these
into leaves: neighbours of one kind inside one cube of space.  Cubes have the
same size everywhere on the globe.  Each place first finds its nearest adverts in its own
leaf.  The farthest of them is as far as it needs to look, so it then visits
only the leaves that lie within that reach, most often none.  Adverts are thus
moved a fixed number of times, and only the nearest ones found are handed on.

Adverts at the very same place need no comparison with each other: the first
few by id are candidates for all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions.parsing import parse_count
from rentlake.functions.text import strip_whitespace
from rentlake.operators.adverts import order_key, parsed_price
from rentlake.operators.bronze import clean_cell
from rentlake.operators.silver import normalize_property_type
from rentlake.session import stored

EARTH_RADIUS_M = 6_371_008.8
CUBE_M = 8192
PART_ADVERTS = 1000
COORDINATE = r"\A-?[0-9]+(\.[0-9]+)?\z"
KIND = ["property_type", "bedrooms"]
PLACE = [*KIND, "latitude", "longitude"]
AXES = ["x", "y", "z"]
CUBE = [*KIND, "cx", "cy", "cz"]


def coordinate(text: Column, limit: int) -> Column:
    """A plain decimal number of degrees within +-``limit``; anything else is NULL."""
    t = strip_whitespace(text)
    value = F.when(t.rlike(COORDINATE), t.try_cast("double"))
    return F.when(F.abs(value) <= limit, value)


RAW_COLUMNS = ("price_display", "propertyType", "bedrooms", "latitude", "longitude")


def located_adverts(seen: DataFrame) -> DataFrame:
    """Current adverts with a rent and a place, from sightings with ``RAW_COLUMNS``."""
    last = seen.groupBy("listingId").agg(F.max(order_key(*(F.col(c) for c in RAW_COLUMNS))).alias("last")).select("listingId", "last.*")
    return last.select(
        "listingId",
        parsed_price(F.col("price_display")).alias("weekly_rent"),
        normalize_property_type(clean_cell(F.col("propertyType"))).alias("property_type"),
        parse_count(clean_cell(F.col("bedrooms"))).alias("bedrooms"),
        coordinate(F.col("latitude"), 90).alias("latitude"),
        coordinate(F.col("longitude"), 180).alias("longitude"),
    ).where("weekly_rent > 0 AND latitude IS NOT NULL AND longitude IS NOT NULL")


def _every_third_bit(bits: Column) -> Column:
    """The lowest ten bits, spread to every third place."""
    for shift, mask in ((16, 0x030000FF), (8, 0x0300F00F), (4, 0x030C30C3), (2, 0x09249249)):
        bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
    return bits


def _positions(places: DataFrame) -> DataFrame:
    """``places`` with their position in metres, their cube, and their place on a Z-order curve inside it."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    along = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    places = places.withColumns({axis: c * EARTH_RADIUS_M for axis, c in along.items()})
    places = places.withColumns({f"c{axis}": F.floor(F.col(axis) / CUBE_M).cast("int") for axis in AXES})
    inside = [F.floor((F.col(axis) - F.col(f"c{axis}") * CUBE_M) / (CUBE_M / 1024)).cast("int") for axis in AXES]
    return places.withColumn("curve", reduce(Column.bitwiseOR, (F.shiftleft(_every_third_bit(c), k) for k, c in enumerate(inside))))


def _metres(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """Great-circle distance in whole metres."""
    lat1, lon1, lat2, lon2 = (np.radians(degrees) for degrees in (lat1, lon1, lat2, lon2))
    across = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return np.floor(2 * EARTH_RADIUS_M * np.arcsin(np.minimum(np.sqrt(across), 1.0)) + 0.5).astype(np.int64)


def _spots(adverts: pa.Table) -> list[np.ndarray]:
    """Positions in metres along each axis."""
    lat, lon = (np.radians(adverts[name].to_numpy()) for name in ("latitude", "longitude"))
    return [EARTH_RADIUS_M * along for along in (np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat))]


def _search(places: pa.Table, members: pa.Table, keep: int, within_m: int) -> tuple[pa.Array, np.ndarray]:
    """For each of ``places`` the first ``keep`` of its leaf's ``members`` by distance, then id, and how far others may still lie.

    Places look as far as their ``reach``.
    """
    leaf, spots = members["leaf"].to_numpy(), _spots(members)
    lat, lon = members["latitude"].to_numpy(), members["longitude"].to_numpy()
    ids = pc.rank(members["listingId"].combine_chunks(), tiebreaker="dense").to_numpy()
    lengths, taken, metres, reaches = [], [], [], []
    for begin in range(0, max(places.num_rows, 1), PART_ADVERTS):
        own = places.slice(begin, PART_ADVERTS)
        apart = np.sqrt(sum((here[:, None] - spot) ** 2 for here, spot in zip(_spots(own), spots, strict=True)))
        apart[own["leaf"].to_numpy()[:, None] != leaf] = np.inf
        reach = own["reach"].to_numpy()
        if len(lat) >= keep:  # within a metre, rounded distances may be equal
            reach = np.minimum(reach, np.partition(apart, keep - 1, axis=1)[:, keep - 1] + 1.01)
        place, member = np.nonzero(apart <= reach[:, None])
        far = _metres(own["latitude"].to_numpy()[place], own["longitude"].to_numpy()[place], lat[member], lon[member])
        near = far <= within_m
        place, member, far = place[near], member[near], far[near]
        order = np.lexsort((ids[member], far, place))
        place, member, far = place[order], member[order], far[order]
        first = np.arange(len(place)) - np.searchsorted(place, place) < keep
        lengths.append(np.bincount(place[first], minlength=own.num_rows))
        taken.append(member[first])
        metres.append(far[first])
        reaches.append(reach)
    chosen = members.select(["listingId", "weekly_rent"]).take(pa.array(np.concatenate(taken)))
    columns = [pa.array(np.concatenate(metres)), *(column.combine_chunks() for column in chosen.columns)]
    found = pa.StructArray.from_arrays(columns, ["metres", "listingId", "weekly_rent"])
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found), np.concatenate(reaches)


def _leaves(members: DataFrame, keep: int, within_m: int, found: str) -> DataFrame:
    """``members`` with their part and leaf, the adverts each ``found`` there and its ``reach``."""

    size = PART_ADVERTS

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = leaf = TaskContext.get().partitionId() << 40
        for batch in batches:
            for begin in range(0, batch.num_rows, size):
                own = pa.Table.from_batches([batch.slice(begin, size)])
                columns = [own[name].combine_chunks() for name in CUBE]
                new = np.any([pc.not_equal(c[1:], c[:-1]).to_numpy(zero_copy_only=False) for c in columns], axis=0)
                leaves = leaf + np.concatenate([[0], np.cumsum(new)])
                own = own.append_column("part", pa.array(np.full(own.num_rows, part))).append_column("leaf", pa.array(leaves))
                lists, reach = _search(own.append_column("reach", pa.array(np.full(own.num_rows, within_m + 1.0))), own, keep, within_m)
                yield from own.append_column("found", lists).append_column("reach", pa.array(reach)).combine_chunks().to_batches()
                part, leaf = part + 1, int(leaves[-1]) + 1

    ordered = members.repartitionByRange(*CUBE, "curve", *PLACE[2:]).sortWithinPartitions(*CUBE, "curve", *PLACE[2:])
    fields = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in members.schema)
    return ordered.mapInArrow(search, f"{fields}, part long, leaf long, found {found}, reach double")


def nearest_adverts(adverts: DataFrame, nearest: int = 5, within_m: int = 5000) -> DataFrame:
    """For every place with adverts its ``nearest`` + 1 first adverts by distance, then id, as ``found``."""
    keep = nearest + 1
    found_type = f"array<struct<metres: long, listingId: string, weekly_rent: {adverts.schema['weekly_rent'].dataType.simpleString()}>>"
    by_id = Window.partitionBy(*PLACE).orderBy("listingId")
    first = adverts.withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= keep)
    first = stored(_positions(first.select(*PLACE, "listingId", "weekly_rent", "n")), "located-adverts")
    members = stored(_leaves(first, keep, within_m, found_type), "advert-leaves")

    edges = [f(axis).alias(f"{name}_{axis}") for axis in AXES for name, f in (("low", F.min), ("high", F.max))]
    leaves = members.groupBy("part", "leaf", *CUBE).agg(*edges)
    places = members.where("n = 1")
    visitors = places.select(*PLACE, *AXES, "reach", F.col("leaf").alias("own"))
    for axis in AXES:
        lowest, highest = (F.floor((F.col(axis) + way * F.col("reach")) / CUBE_M).cast("int") for way in (-1, 1))
        visitors = visitors.withColumn(f"c{axis}", F.explode(F.sequence(lowest, highest)))
    gaps = [F.greatest(F.col(f"low_{axis}") - F.col(axis), F.col(axis) - F.col(f"high_{axis}"), F.lit(0.0)) for axis in AXES]
    within = sum((gap * gap for gap in gaps), F.lit(0.0)) <= F.col("reach") * F.col("reach")
    visitors = visitors.join(leaves, CUBE).where((F.col("leaf") != F.col("own")) & within).select("part", "leaf", *PLACE, "reach")

    def visit(visiting: pa.Table, residents: pa.Table) -> pa.Table:
        return visiting.select(PLACE).append_column("found", _search(visiting, residents, keep, within_m)[0])

    columns = ["part", "leaf", "listingId", "weekly_rent", "latitude", "longitude"]
    residents = members.select(columns).toDF(*columns)  # columns of its own, apart from the visitors'
    place_type = ", ".join(f"{name} {members.schema[name].dataType.simpleString()}" for name in PLACE)
    visited = visitors.groupBy("part").cogroup(residents.groupBy("part")).applyInArrow(visit, f"{place_type}, found {found_type}")
    together = places.select(*PLACE, "found").union(visited.where(F.size("found") > 0)).groupBy(*PLACE)
    return together.agg(F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, keep).alias("found"))


def nearby_comparables(adverts: DataFrame, nearest: int = 5, within_m: int = 5000) -> DataFrame:
    """Each advert's rent against the median of its ``nearest`` comparable adverts.

    Comparable adverts have the same type and bedrooms and lie at most
    ``within_m`` away; ties in distance go to the lower id.  Adverts without a
    type or bedroom count are left out.
    """
    adverts = stored(adverts.where("trim(property_type) != '' AND bedrooms IS NOT NULL"), "adverts")
    others = F.slice(F.filter("found", lambda other: other["listingId"] != F.col("listingId")), 1, nearest)
    compared = adverts.join(nearest_adverts(adverts, nearest, within_m), PLACE).withColumn("others", others)
    rents = F.array_sort(F.transform("others", lambda other: other["weekly_rent"].cast("double")))
    n = F.size("others")
    middle = (F.get("rents", F.floor((n - 1) / 2).cast("int")) + F.get("rents", F.floor(n / 2).cast("int"))) / 2
    return compared.withColumn("rents", rents).withColumn("median_rent", F.when(n > 0, middle)).select(
        "listingId",
        "weekly_rent",
        n.alias("comparables"),
        F.array_max(F.transform("others", lambda other: other["metres"])).alias("farthest_m"),
        "median_rent",
        ((F.col("weekly_rent").cast("double") / F.col("median_rent") - 1) * 100).alias("gap_pct"),
    )
