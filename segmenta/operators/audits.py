"""Data-quality audits: unmatched codes, repeated rows and CNPJ id validation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.functions.cnpj import check_digits_valid, well_formed
from segmenta.functions.codes import reason_code
from segmenta.sources.registry import Registry


def _unmatched(table: str, rows: DataFrame, row_id: list[str], lookups: dict[str, DataFrame],
               keys: dict[str, F.Column]) -> DataFrame:
    """Codes of the `lookups` columns that their lookup's `id` lacks, with the distinct rows using each.

    All columns are tested in one scan. The anti-join with the lookups runs
    first, so only unmatched rows are shuffled for counting.
    """
    items = F.explode(F.array(*[
        F.struct(F.lit(f"{table}.{c}").alias("fonte"), F.col(c).alias("codigo"),
                 keys.get(c, F.col(c)).cast("string").alias("key")) for c in lookups]))
    known = reduce(DataFrame.unionByName, [
        ids.select(F.lit(f"{table}.{c}").alias("fonte"), F.col("id").cast("string").alias("key"))
        for c, ids in lookups.items()])
    used = rows.select(*row_id, items.alias("item")).select(
        F.struct(*row_id).alias("row"), "item.fonte", "item.codigo", "item.key").where("codigo != ''")
    return (used.join(known, ["fonte", "key"], "left_anti").select("fonte", "codigo", "row").distinct()
            .groupBy("fonte", "codigo").agg(F.count(F.lit(1)).alias("linhas")))


def unmatched_codes(reg: Registry) -> DataFrame:
    """Codes used by registry rows that their lookup table lacks, per source column.

    Establishment rows are identified by cnpj (rows sharing it are copies);
    company rows by cnpj_basico; partner rows by all their columns.
    """
    reasons = reg.motivos.select(F.col("motivo_situacao").alias("id"))
    return (_unmatched("estabelecimentos", reg.estabelecimentos, ["cnpj"],
                       {"cnae_fiscal": reg.cnaes, "cod_municipio": reg.municipios, "motivo_situacao": reasons},
                       {"motivo_situacao": reason_code("motivo_situacao")})
            .unionByName(_unmatched("empresas", reg.empresas, ["cnpj_basico"],
                                    {"natureza_juridica": reg.naturezas_juridicas, "qualif_resp": reg.qualificacoes}, {}))
            .unionByName(_unmatched("socios", reg.socios, reg.socios.columns,
                                    {"qualificacao_socio": reg.qualificacoes}, {})))


def duplicate_rows_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Total, distinct (all columns, nulls equal) and repeated row counts per table."""
    parts = []
    for name, df in tables.items():
        counts = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n")) \
            .agg(F.sum("n").alias("linhas"), F.count(F.lit(1)).alias("distintas"))
        parts.append(counts.select(
            F.lit(name).alias("tabela"),
            F.coalesce(F.col("linhas"), F.lit(0)).cast("bigint").alias("linhas"),
            F.col("distintas").cast("bigint").alias("distintas")))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("repetidas", F.col("linhas") - F.col("distintas"))


def cnpj_failures(estabelecimentos: DataFrame, rais: DataFrame) -> DataFrame:
    """(tabela, cnpj, motivo) for every distinct id failing a check.

    Checks in order: 'length' (not 14 ASCII digits), 'parts' (establishments
    only: the id is not root + branch + check digits), 'check_digits'.
    """
    def first_failure(parts_ok: F.Column) -> F.Column:
        return (F.when(~well_formed("cnpj"), F.lit("length"))
                .when(~parts_ok, F.lit("parts"))
                .when(~check_digits_valid("cnpj"), F.lit("check_digits")))

    parts_ok = F.col("cnpj").eqNullSafe(F.concat("cnpj_basico", "cnpj_ordem", "cnpj_dv"))
    estab = (estabelecimentos.select("cnpj", first_failure(parts_ok).alias("motivo"))
             .where(F.col("motivo").isNotNull()).distinct()
             .select(F.lit("estabelecimentos").alias("tabela"), "cnpj", "motivo"))
    headcount = (rais.select("cnpj").distinct()
                 .select("cnpj", first_failure(F.lit(True)).alias("motivo"))
                 .where(F.col("motivo").isNotNull())
                 .select(F.lit("rais").alias("tabela"), "cnpj", "motivo"))
    return estab.unionByName(headcount)


def quarantine_ids(estabelecimentos: DataFrame, rais: DataFrame, out_dir: str) -> DataFrame:
    """Write failing ids to ``out_dir/quarantine`` and the passing rows apart; return the failures.

    The valid establishments and headcount rows go to ``out_dir/valid/<table>``.
    """
    failures = cnpj_failures(estabelecimentos, rais)
    failures.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    quarantined = failures.sparkSession.read.parquet(f"{out_dir}/quarantine")
    for name, df in [("estabelecimentos", estabelecimentos), ("rais", rais)]:
        bad = quarantined.where(F.col("tabela") == name).select("cnpj")
        df.join(bad, "cnpj", "left_anti").write.mode("overwrite").parquet(f"{out_dir}/valid/{name}")
    return quarantined
