"""Connected groups, and client names grouped by shared policy numbers.

Groups are found with the large-star and small-star steps of Kiveris et al.
("Connected Components in MapReduce and Beyond", 2014). Each step links nodes
to the least node they can see; the links shrink to one star per group, whose
centre is the group's least node. The number of rounds grows with the logarithm
of the longest chain, however its nodes are named.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyflow.session import remove_stage, write_stage


def _centres(edges: DataFrame) -> DataFrame:
    """Link every neighbour ``b`` of a node ``a`` to the least of them and ``a``."""
    least = edges.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
    return edges.join(least, F.col("a") == F.col("of")).select("a", "b", F.least("a", "least").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _centres(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    seen = _centres(edges)
    return (seen.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(seen.select("a", F.col("least").alias("b"))).where("a > b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of an undirected graph: ``node`` and ``component``, its least node.

    ``edges`` has two columns of one ordered type; NULLs and loops are left
    out, as are nodes without any other edge. Every round is written to the
    checkpoint folder, and the round before it is removed.
    """
    spark = edges.sparkSession
    a, b = (F.col(f"`{x}`") for x in edges.columns)
    current, path = write_stage(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                                .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "edges")
    before = None
    while True:
        mark = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if mark == before or mark[0] == 0:
            centres = current.select(F.col("b").alias("node")).distinct()
            return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(centres.withColumn("component", F.col("node"))))
        following, written = write_stage(_small_star(_large_star(current)), "edges")
        remove_stage(spark, path)
        current, path, before = following, written, mark


def name_groups(pairs: DataFrame, names: DataFrame) -> DataFrame:
    """Group label of every name.

    ``pairs`` holds (policy, name) links, ``names`` every node (name).
    Returns (name, label) where label is the least name of the group.
    """
    least = pairs.groupBy(F.col("policy").alias("of")).agg(F.min("name").alias("least"))
    groups = connected_components(pairs.join(least, F.col("policy") == F.col("of")).select("name", "least"))
    return (names.join(groups, F.col("name") == F.col("node"), "left")
            .select("name", F.coalesce("component", "name").alias("label")))


def client_identity_clusters(cleaned: DataFrame) -> DataFrame:
    """Each distinct client name with its group (least name) and group size."""
    named = cleaned.filter(F.col("Nombre_Cliente").isNotNull())
    names = named.select(F.col("Nombre_Cliente").alias("name")).distinct()
    pairs = (named.filter(F.col("Numero_Poliza").isNotNull())
             .select(F.col("Numero_Poliza").alias("policy"), F.col("Nombre_Cliente").alias("name"))
             .distinct())
    labels = name_groups(pairs, names)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("Tamano"))
    return (labels.join(sizes, "label")
            .select(F.col("name").alias("Nombre_Cliente"), F.col("label").alias("Grupo"), "Tamano"))
