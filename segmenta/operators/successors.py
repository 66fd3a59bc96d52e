"""Where closed establishments went on: others with the same contact details that opened around the closing date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmenta.functions.dates import parse_compact_date, parse_opening_date
from segmenta.functions.labels import is_active_text
from segmenta.session import materialize


def _phone(area: str, number: str) -> Column:
    return F.when((F.trim(area) != "") & (F.trim(number) != ""), F.concat_ws("\n", area, number))


def _contacts(estabelecimentos: DataFrame) -> DataFrame:
    """Distinct establishments with their e-mail, telephones, opening date and closing date, null where they have none."""
    email = F.lower(F.trim("email"))
    closed = F.col("situacao").isNotNull() & ~is_active_text("situacao")
    return estabelecimentos.dropDuplicates(["cnpj"]).select(
        "cnpj", "cnpj_basico", "cnae_fiscal",
        F.when(email != "", email).alias("email"),
        F.array_distinct(F.array_compact(F.array(_phone("ddd_1", "telefone_1"), _phone("ddd_2", "telefone_2"))))
        .alias("phones"),
        parse_opening_date("data_inicio_ativ").alias("opened"),
        F.when(closed, parse_compact_date("data_situacao")).alias("closed"))


def _by_contact(rows: DataFrame, day: str) -> DataFrame:
    """(contact, day, cnpj, cnpj_basico, activity): each contact once for any activity ('') and once for the own one."""
    contacts = F.array_compact(F.concat(F.array(F.concat(F.lit("@"), F.col("email"))), F.col("phones")))
    return (rows.where(F.col(day).isNotNull())
            .select("cnpj", "cnpj_basico", "cnae_fiscal", F.col(day).alias("day"), F.explode(contacts).alias("contact"))
            .select("contact", "day", "cnpj", "cnpj_basico",
                    F.explode(F.array_compact(F.array(F.lit(""), F.concat(F.lit("="), "cnae_fiscal")))).alias("activity")))


def _first_two_companies(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per `keys`, the first row in `order` and the first one of another company."""
    best = F.min(F.struct(*order)).alias("best")
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("best"))
    return (rows.groupBy(*keys, "cnpj_basico").agg(best).withColumn("place", place)
            .where(F.col("place") <= 2).select(*keys, "cnpj_basico", "best.*"))


def successor_establishments(estabelecimentos: DataFrame, dias: int = 180) -> DataFrame:
    """The best successor of each closed establishment, if it has any.

    A successor belongs to another company, has the same e-mail or a telephone in
    common, and opened at most `dias` days before or after the closing date. The same main
    activity comes first, then the fewest days apart, then the smallest cnpj.

    A contact such as an accountant's may stand at a large share of all establishments, so
    these are never paired. Days are: for each contact and day, the first openings of two companies
    are all that any closing needs, as at most one of them is its own company.
    """
    rows = materialize(_contacts(estabelecimentos), "contacts")
    key = ["contact", "activity"]
    closings = _by_contact(rows, "closed")
    openings = _first_two_companies(_by_contact(rows, "opened"), [*key, "day"], ["cnpj"])

    # A closing day meets the openings of its own span of days and of the two beside it.
    span = lambda c: F.floor(F.unix_date(c) / F.lit(dias + 1))
    days = (closings.select(*key, F.col("day").alias("closing")).distinct()
            .withColumn("span", F.explode(F.array(*[span("closing") + i for i in (-1, 0, 1)]))))
    near = (days.join(openings.withColumn("span", span("day")), [*key, "span"])
            .withColumn("apart", F.abs(F.datediff("day", "closing"))).where(F.col("apart") <= dias))
    nearest = _first_two_companies(near, [*key, "closing"], ["apart", "cnpj"])

    best = (closings.withColumnRenamed("day", "closing")
            .join(nearest.select(*key, "closing", "apart", F.col("cnpj").alias("cnpj_sucessor"),
                                 F.col("cnpj_basico").alias("other")), [*key, "closing"])
            .where(F.col("cnpj_basico") != F.col("other"))
            .groupBy("cnpj").agg(F.min(F.struct(F.col("activity") == "", "apart", "cnpj_sucessor")).alias("best"))
            .select("cnpj", "best.cnpj_sucessor"))
    other = rows.select(*[F.col(c).alias(f"other_{c}") for c in rows.columns])
    same = lambda c: F.coalesce(F.col(c) == F.col(f"other_{c}"), F.lit(False))
    return (best.join(rows, "cnpj").join(other, F.col("cnpj_sucessor") == F.col("other_cnpj"))
            .select("cnpj", "cnpj_sucessor", F.datediff("other_opened", "closed").alias("diferenca_dias"),
                    same("cnae_fiscal").alias("mesma_atividade"), same("email").alias("mesmo_email"),
                    F.arrays_overlap("phones", "other_phones").alias("mesmo_telefone")))
