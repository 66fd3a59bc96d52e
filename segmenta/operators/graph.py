"""Company groups: connected components of the root graph formed by corporate partners.

Components are found by distributed min-label hooking with pointer jumping:
every round each root and its current label take the smallest label seen
across its edges, then every root jumps to its label's label. Rounds repeat
until no label changes; hooking trees and jumping keep the number of rounds
small even on long chains. Each round is a few joins and combinable
aggregations, and the labels are written to the shared work folder each
round so lineage stays short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.session import materialize

# Labels of more vertices are joined by shuffles: every broadcast goes through the driver, three times a round.
BROADCAST_VERTICES = 100_000


def partner_links(socios: DataFrame) -> DataFrame:
    """(src, dst): company roots and the roots of their partner companies, rows repeated as stored."""
    return (socios.where((F.col("tipo_socio") == "1") & F.col("cnpj_cpf_socio").rlike(r"^[0-9]{14}\z"))
            .select(F.col("cnpj_basico").alias("src"), F.substring("cnpj_cpf_socio", 1, 8).alias("dst"))
            .where(F.col("src") != F.col("dst")))


def partner_edges(socios: DataFrame) -> DataFrame:
    """Undirected (src, dst) root pairs linked by a corporate partner, both directions, distinct."""
    linked = partner_links(socios)
    both = linked.unionByName(linked.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, label) where label is the smallest vertex of the vertex's component.

    `edges` must hold both directions of every edge. Only vertices with an
    edge appear. Each round, for every edge (u, v), both u and u's current
    label take v's label as a candidate (hooking whole label trees onto
    smaller ones, as in Shiloach-Vishkin), every vertex keeps its smallest
    candidate, and then jumps to its label's label. Labels stay vertices of
    the same component and only decrease, so at the fixed point every vertex
    holds its component's smallest vertex.
    """
    edges = materialize(edges.select("src", "dst"), "edges")
    labels = (edges.groupBy("src")
              .agg(F.least(F.min("dst"), F.col("src")).alias("label"))
              .withColumnRenamed("src", "vertex"))
    labels = materialize(labels, "components")
    # The vertices stay the same in all rounds.
    many = labels.count() > BROADCAST_VERTICES
    joined = lambda rows: rows.hint("merge") if many else rows
    while True:
        ends = (edges.join(joined(labels.select(F.col("vertex").alias("src"), F.col("label").alias("ls"))), "src")
                .join(joined(labels.select(F.col("vertex").alias("dst"), F.col("label").alias("ld"))), "dst"))
        candidates = (ends.select(F.col("src").alias("vertex"), F.col("ld").alias("label"))
                      .unionByName(ends.select(F.col("ls").alias("vertex"), F.col("ld").alias("label")))
                      .unionByName(labels))
        merged = candidates.groupBy("vertex").agg(F.min("label").alias("label"))
        # Pointer jumping: take the label of the label.
        jumped = (merged.alias("v")
                  .join(joined(merged.alias("p")), F.col("v.label") == F.col("p.vertex"), "left")
                  .select(F.col("v.vertex").alias("vertex"),
                          F.least(F.col("v.label"), F.coalesce(F.col("p.label"), F.col("v.label")))
                          .alias("label")))
        jumped = materialize(jumped, "components")
        changed = (jumped.join(joined(labels.withColumnRenamed("label", "old")), "vertex")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels


def partner_company_groups(socios: DataFrame) -> DataFrame:
    """Roots in components of two or more roots: cnpj_basico, grupo (smallest root), tamanho."""
    labels = connected_components(partner_edges(socios))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("tamanho"))
    return (labels.join(sizes.hint("merge") if labels.count() > BROADCAST_VERTICES else sizes, "label")
            .where(F.col("tamanho") >= 2)
            .select(F.col("vertex").alias("cnpj_basico"), F.col("label").alias("grupo"),
                    F.col("tamanho").cast("bigint")))
