"""How tightly places are linked: groups with a way there and back, and the network's core.

Like the other route-network algorithms these are iterations of joins and
aggregations over the table of distinct routes.  Each step is stored with
``checkpoint()``, and only counts reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graph import places, route_edges

LINKS_PER_TASK = 500_000


def _reliable(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def _spread(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``place, label``: the least label that reaches each place over ``origin, destination``, its own included."""
    total = None
    while True:
        passed = links.join(labels, F.col("origin") == F.col("place")).select(F.col("destination").alias("place"), "label")
        labels = _reliable(labels.union(passed).groupBy("place").agg(F.min("label").alias("label")))
        state = labels.agg(F.bit_xor(F.xxhash64("place", "label"))).first()[0]
        if state == total:
            return labels
        total = state


def strongly_connected(links: DataFrame) -> DataFrame:
    """``place, component`` for the ends of ``origin, destination``: a place of each group names it.

    Places without a link in or out stand alone and are taken off first.
    The others take the least place that reaches them as label.  The places
    with one label that also reach that place form its group (Orzan, "On
    Distributed Verification and Verified Distribution", 2004), and the
    search goes on without them.
    """
    found = links.select(F.col("origin").alias("place"), F.col("origin").alias("component")).limit(0)
    left = _reliable(places(links))
    links = _reliable(links.where("origin != destination"))
    while left.limit(1).count():
        linked = links.select(F.col("origin").alias("place")).intersect(links.select(F.col("destination").alias("place")))
        alone = _reliable(left.join(linked, "place", "left_anti"))
        if alone.limit(1).count():
            group = alone.withColumn("component", F.col("place"))
        else:
            labels = _spread(left.withColumn("label", F.col("place")), links)
            a, b = labels.alias("a"), labels.alias("b")
            inside = _reliable(links.join(a, F.col("origin") == F.col("a.place")).join(b, F.col("destination") == F.col("b.place"))
                               .where("a.label = b.label").select(F.col("destination").alias("origin"), F.col("origin").alias("destination")))
            group = _spread(labels.where("place = label"), inside).withColumnRenamed("label", "component")
        group = _reliable(group)
        found = found.union(group)
        left = _reliable(left.join(group, "place", "left_anti"))
        links = _reliable(links.join(left.withColumnRenamed("place", "origin"), "origin", "left_semi")
                          .join(left.withColumnRenamed("place", "destination"), "destination", "left_semi"))
    return found


def strongly_connected_places(obs: DataFrame) -> DataFrame:
    """``place, component, component_size``: places with a way there and back along observed routes.

    The component is named by its least place in binary order.
    """
    groups = _reliable(strongly_connected(_reliable(route_edges(obs).select("origin", "destination"))))
    names = groups.groupBy("component").agg(F.min("place").alias("name"), F.count(F.lit(1)).alias("component_size"))
    return groups.join(names, "component").select("place", F.col("name").alias("component"), "component_size")


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``place, core`` from all links ``place, near, core`` of some places, ``core`` being what ``near`` can have at most.

    Places with a link between them are settled against each other here,
    so that few rounds over the whole network are needed.
    """
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    links = pa.Table.from_batches(held).sort_by("place")
    near, most = links["near"].to_numpy(), links["core"].to_numpy()
    own, start, group = np.unique(links["place"].to_numpy(), return_index=True, return_inverse=True)
    at = np.minimum(np.searchsorted(own, near), len(own) - 1)
    here, nth, width = own[at] == near, np.arange(len(near)) - start[group] + 1, int(most.max()) + 1
    while True:
        falling = width - 1 - np.sort(group * width + width - 1 - most) % width
        core = np.maximum.reduceat(np.minimum(falling, nth), start)
        now = np.where(here, np.minimum(most, core[at]), most)
        if np.array_equal(now, most):
            break
        most = now
    yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(core)], ["place", "core"])


def place_cores(obs: DataFrame) -> DataFrame:
    """``place, core``: the greatest ``k`` with a set around the place in which all have ``k`` neighbours.

    Each place starts with its number of neighbours and then takes the
    greatest ``h`` for which ``h`` neighbours have ``h`` or more, until nothing
    changes (Lu et al., "The H-index of a Network Node", 2016).  Each task
    repeats this among its own places before values are exchanged (Montresor
    et al., "Distributed k-Core Decomposition", 2013).  Places with only
    self-loops have core 0.
    """
    edges = _reliable(route_edges(obs).select("origin", "destination"))
    names = _reliable(places(edges).withColumn("id", F.monotonically_increasing_id()))
    a, b = names.alias("a"), names.alias("b")
    apart = edges.where("origin != destination").join(a, F.col("origin") == F.col("a.place")).join(
        b, F.col("destination") == F.col("b.place")).select(F.col("a.id").alias("place"), F.col("b.id").alias("near"))
    links = _reliable(apart.union(apart.select("near", "place")).distinct())
    n_tasks = 1 + links.count() // LINKS_PER_TASK
    cores = links.groupBy("place").agg(F.count(F.lit(1)).alias("core"))
    total = None
    while True:
        near = cores.withColumnRenamed("place", "near")
        cores = _reliable(links.join(near, "near").select("place", "near", "core").repartition(n_tasks, "place").mapInArrow(
            _settled, "place bigint, core bigint"))
        now = cores.agg(F.sum("core")).first()[0]
        if now == total:  # values only fall
            break
        total = now
    return names.join(cores.withColumnRenamed("place", "id"), "id", "left").select(
        "place", F.coalesce("core", F.lit(0)).cast("int").alias("core"))
