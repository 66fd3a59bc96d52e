"""Who stands behind a company: linked companies as one employer, and the people at the end of partner chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.operators.graph import partner_company_groups, partner_links
from segmenta.operators.headcount import attach_headcount
from segmenta.session import materialize


def employer_groups(scope: DataFrame, estabelecimentos: DataFrame, socios: DataFrame, rais: DataFrame) -> DataFrame:
    """Size of each plan's employers, inside the plan and in the whole registry.

    An employer is a group of companies linked through partner companies, or a
    company without such links. `scope` has a row per plan and establishment.
    Establishments are first added up per company and only then per group, so
    no large group is ever gathered.
    """
    groups = materialize(partner_company_groups(socios).select("cnpj_basico", "grupo"), "groups")
    group = F.coalesce("grupo", "cnpj_basico").alias("grupo")
    staff = F.coalesce(F.sum("empregados"), F.lit(0)).alias("empregados")

    inside = (attach_headcount(scope.select("nome_plano", "cnpj", "cnpj_basico"), rais, "empregados")
              .groupBy("nome_plano", "cnpj_basico").agg(F.count(F.lit(1)).alias("estabelecimentos"), staff)
              .join(groups, "cnpj_basico", "left")
              .groupBy("nome_plano", group)
              .agg(F.count(F.lit(1)).alias("empresas_plano"),
                   F.sum("estabelecimentos").alias("estabelecimentos_plano"),
                   F.sum("empregados").alias("empregados_plano")))
    registered = estabelecimentos.select("cnpj", "cnpj_basico").dropDuplicates(["cnpj"])
    total = (attach_headcount(registered, rais, "empregados", narrow=False)
             .groupBy("cnpj_basico").agg(F.count(F.lit(1)).alias("estabelecimentos"), staff)
             .join(groups, "cnpj_basico", "left")
             .groupBy(group)
             .agg(F.sum("estabelecimentos").alias("estabelecimentos_total"),
                  F.sum("empregados").alias("empregados_total")))
    return (inside.join(total, "grupo")
            .select("nome_plano", "grupo", "empresas_plano", "estabelecimentos_plano", "empregados_plano",
                    "estabelecimentos_total", "empregados_total"))


def partner_chains(socios: DataFrame) -> DataFrame:
    """(src, dst, steps): every company that `src` leads to through partner companies, by the shortest chain.

    Each round doubles the length of the chains known. A chain longer than
    those is one of exactly the longest known length followed by a known one, so
    only these are joined, and the rounds grow with the logarithm of the longest chain.
    """
    chains = materialize(partner_links(socios).distinct().withColumn("steps", F.lit(1)), "chains")
    known = 1
    while True:
        longest = chains.where(F.col("steps") == known)
        if longest.isEmpty():
            return chains
        further = (longest.select("src", F.col("dst").alias("via"))
                   .join(chains.select(F.col("src").alias("via"), "dst", "steps"), "via")
                   .where(F.col("src") != F.col("dst"))
                   .select("src", "dst", (F.col("steps") + known).alias("steps")))
        chains = materialize(chains.unionByName(further).groupBy("src", "dst").agg(F.min("steps").alias("steps")),
                             "chains")
        known *= 2


def ultimate_partners(socios: DataFrame) -> DataFrame:
    """The persons who are partners of each company or of a company it leads to, with the nearest level.

    Level 1 are the company's own partners. Persons are told apart by name and document as stored.
    """
    persons = (socios.where(F.col("tipo_socio").isin("2", "3"))
               .select("cnpj_basico", "nome_socio", "cnpj_cpf_socio").distinct())
    reached = (partner_chains(socios).withColumnRenamed("dst", "cnpj_basico").join(persons, "cnpj_basico")
               .select(F.col("src").alias("cnpj_basico"), "nome_socio", "cnpj_cpf_socio",
                       (F.col("steps") + 1).alias("nivel")))
    return (persons.withColumn("nivel", F.lit(1)).unionByName(reached)
            .groupBy("cnpj_basico", "nome_socio", "cnpj_cpf_socio").agg(F.min("nivel").alias("nivel")))
