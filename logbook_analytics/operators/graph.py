"""The route network: connected components, hop distances and place rank.

Places are the ends of complete routes and the distinct routes are the
edges.  Each algorithm is an iteration of DataFrame joins and aggregations
over the edge table; nothing is collected except one number per iteration
(whether anything changed, or how much rank moved).  Every iteration's
result is written with ``checkpoint()`` to the session's checkpoint folder,
which cuts the lineage so that a lost executor recomputes one step, not the
whole history, and keeps plans from growing with the iteration count.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .routes import complete_routes, directed_route_counts, observations_per_departure
from .topk import top_k


def _one():
    return F.lit(1)


def _reliable(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def route_edges(obs: DataFrame) -> DataFrame:
    """Distinct directed edges ``origin, destination`` with their counts ``n_obs``."""
    return directed_route_counts(complete_routes(obs))


def places(edges: DataFrame) -> DataFrame:
    """Every place at either end of an edge."""
    return (
        edges.select(F.col("origin").alias("place"))
        .union(edges.select(F.col("destination").alias("place")))
        .distinct()
    )


def place_components(obs: DataFrame) -> DataFrame:
    """``place, component, component_size`` of the undirected route network.

    The component is labelled by its least place in binary order.
    """
    edges = _reliable(route_edges(obs))
    found = connected_components(edges.select("origin", "destination")).withColumnRenamed("node", "place")
    labels = _reliable(places(edges).join(found, "place", "left").select(
        "place", F.coalesce("component", "place").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(_one()).alias("component_size"))
    return labels.join(sizes, "component").select("place", "component", "component_size")


def hops_from_top_departure(obs: DataFrame) -> DataFrame:
    """``place, hops``: fewest directed legs from the busiest departure.

    Breadth-first search as repeated joins: the frontier is joined with the
    edges, places already reached are removed with an anti-join, and the
    search ends when the frontier is empty.  The start is found as a lazy
    top-1, so it never passes through the driver.
    """
    edges = _reliable(route_edges(obs).select("origin", "destination"))
    start = top_k(observations_per_departure(obs), ["origin"], k=1, rank_col=None).select(
        F.col("origin").alias("place"), F.lit(0).alias("hops")
    )
    reached = _reliable(start)
    frontier = reached
    for step in count(1):
        nxt = (
            frontier.join(edges, frontier["place"] == edges["origin"])
            .select(F.col("destination").alias("place"))
            .distinct()
            .join(reached, "place", "left_anti")
            .withColumn("hops", F.lit(step))
        )
        nxt = _reliable(nxt)
        if nxt.limit(1).count() == 0:
            break
        reached = _reliable(reached.unionByName(nxt))
        frontier = nxt
    return reached.select("place", F.col("hops").cast("int"))


def place_rank(obs: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
               rounds_per_checkpoint: int = 5, max_broadcast_routes: int = 2_000_000) -> DataFrame:
    """``place, rank``: weighted PageRank of the directed route network.

    ``rank`` is the fixed point of
    ``r(v) = (1-d)/N + d * (sum_u r(u) w(u,v)/W(u) + D/N)``, where ``D`` is
    the rank held by places without outgoing routes.

    Because ``D`` is spread uniformly, like the teleport term, ``r`` is the
    normalised solution of ``x = (1-d)/N + d * x P``, where ``P`` has the rows
    of places without outgoing routes left empty (Langville and Meyer,
    "Deeper Inside PageRank", 2004).  That iteration needs no global sum per
    step, so ``rounds_per_checkpoint`` steps (one join and one aggregation
    each) are chained lazily before the vector is checkpointed.  Short chains
    keep Spark's planning cost low: a chain's plan grows with every step.

    The iteration contracts by ``d`` per step in the L1 norm, so after a chain
    of ``m`` steps that moved ``x`` by ``delta`` (sum of absolute changes) the
    new ``x`` is within ``d**m / (1 - d**m) * delta`` of the fixed point.
    Iteration stops when that bound is below ``tolerance``; only ``delta`` per
    chain and the final sum of ``x`` reach the driver.
    """
    edges = _reliable(route_edges(obs))
    nodes = _reliable(places(edges))
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    out_weight = edges.groupBy("origin").agg(F.sum("n_obs").alias("w_out"))
    transitions = _reliable(
        edges.join(out_weight, "origin").select(
            F.col("origin").alias("src"), F.col("destination").alias("dst"),
            (F.col("n_obs") / F.col("w_out")).alias("share"),
        )
    )
    # The transition table is counted, so it is broadcast whenever it is within
    # the bound (every step of a chain reuses the same broadcast); beyond it each
    # join falls back to a shuffle.
    shared = F.broadcast(transitions) if transitions.count() <= max_broadcast_routes else transitions
    zero = nodes.withColumn("inflow", F.lit(0.0))
    teleport = (1.0 - damping) / n

    def step(current: DataFrame) -> DataFrame:
        passed = current.join(shared, current["place"] == shared["src"]).select(
            F.col("dst").alias("place"), (F.col("x") * F.col("share")).alias("inflow")
        )
        # Every place appears through its zero row, even with no incoming route.
        return passed.unionByName(zero).groupBy("place").agg(
            (F.lit(teleport) + damping * F.sum("inflow")).alias("x")
        )

    x = _reliable(nodes.withColumn("x", F.lit(1.0 / n)))
    while True:
        chained = x
        for _ in range(rounds_per_checkpoint):
            chained = step(chained)
        chained = _reliable(chained)
        delta = (
            chained.alias("new").join(x.alias("old"), "place")
            .agg(F.sum(F.abs(F.col("new.x") - F.col("old.x"))))
            .first()[0]
        )
        x = chained
        shrink = damping**rounds_per_checkpoint
        if delta is not None and shrink / (1.0 - shrink) * delta < tolerance:
            break
    total = x.agg(F.sum("x")).first()[0]
    return x.select("place", (F.col("x") / F.lit(total)).alias("rank"))
