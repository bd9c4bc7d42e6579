"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014).

Each step finds every node's smallest neighbour with an aggregate that reduces before the shuffle,
and hands it on by a join whose hot keys adaptive execution splits. No neighbourhood is ever
gathered, the number of links never grows, and a chain takes logarithmically many steps.

The joins merge. Stored links look small enough to broadcast long after they have ceased to be, and
the driver would hold two such tables for every step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tallyhouse.operators.joins import lookup
from tallyhouse.scratch import materialize


def _min_parents(links: DataFrame, name: str) -> DataFrame:
    smallest = links.groupBy(col("node").alias(name)).agg(
        F.min("parent").alias("smallest")
    )
    return smallest.hint("merge")


def _large_star(links: DataFrame) -> DataFrame:
    """Point each link past its parent, at that parent's smallest parent."""
    hopped = lookup(links, _min_parents(links, "parent"), ["parent"])
    return hopped.select("node", coalesce("smallest", "parent").alias("parent"))


def _small_star(links: DataFrame) -> DataFrame:
    """Leave each node its smallest parent, and hang its other parents below that one."""
    known = lookup(links, _min_parents(links, "node"), ["node"])
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    return known.select(child.alias("node"), col("smallest").alias("parent")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Whether every node that has a parent has no other link."""
    ends = links.select(posexplode(array("parent", "node")).alias("is_child", "end"))
    tangled = (F.max("is_child") == 1) & (count("*") > 1)
    return ends.groupBy("end").agg(tangled.alias("tangled")).filter("tangled").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of a two-column table of links with the smallest node they can reach.

    Returns ``node`` and ``component`` for every node but those smallest ones themselves. Repeated
    links, loops and links with a null end change nothing.
    """
    ends = [
        greatest(*links.columns).alias("node"),
        least(*links.columns).alias("parent"),
    ]
    links = materialize(
        links.select(*ends).filter(col("node") > col("parent")).distinct()
    )
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)))
    return links.withColumnRenamed("parent", "component")
