"""Named jobs over a registry folder: each takes (spark, folder) and returns a DataFrame.

The folder holds one Parquet dataset per registry table
(``{folder}/estabelecimentos.parquet`` and so on). Jobs that write results
write under the session's shared work folder (``spark.checkpoint.dir``) in a
fresh subfolder per call, and return what they read back. Runs are dated
``AS_OF`` (2024-10-20), so the new-companies window is 2024-08-15 to
2024-09-15 and the previous snapshot month is 2024-09.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.functions.capital import capital_band, capital_band_rank, truncate_capital
from segmenta.functions.codes import reason_code
from segmenta.functions.dates import month_label, parse_opening_date
from segmenta.functions.headcount import best_headcount as best_headcount_col
from segmenta.functions.headcount import headcount_band as headcount_band_col
from segmenta.functions.labels import decode_yes_no, is_active_text, title_case
from segmenta.functions.mei import mei_flag as mei_flag_col
from segmenta.operators import audits, graph, ownership, partners, scope, secondary, successors
from segmenta.operators import headcount as hc
from segmenta.operators.enrich import company_table, decode_countries, describe, establishment_enrichment as enrich_raw
from segmenta.plans import dashboards as dash
from segmenta.plans import enriched as enr
from segmenta.plans import reports as rep
from segmenta.plans import segment_review
from segmenta.plans import snapshots as snap
from segmenta.plans.monthly_run import MONTHLY_PARTITIONS, run_plan_reports
from segmenta.plans.sinks import read_report, replace_plan_partitions
from segmenta.session import materialize, new_output_dir
from segmenta.sources.headcount import read_headcount, read_reasons
from segmenta.sources.registry import Registry, load_registry
from segmenta.sources.staging import read_staged_establishments, stage_registry

AS_OF = rep.DEFAULT_AS_OF
DEFAULT_PLAN = "0415"


def registry(spark: SparkSession, folder: str) -> Registry:
    return load_registry(spark, folder)


def _enriched(spark: SparkSession, folder: str) -> tuple[Registry, DataFrame]:
    reg = registry(spark, folder)
    return reg, enr.enriched_establishments(reg)


def _scope(reg: Registry, columns: list[str] | None = None) -> DataFrame:
    """The plans' scope with nome_plano and the stored `columns`, written once for jobs that read it several times."""
    return materialize(scope.select_scope(reg.estabelecimentos, reg.planos, reg.municipios, columns), "scope")


# --- The four plan reports ------------------------------------------------------------

def enriched_establishments(spark: SparkSession, folder: str) -> DataFrame:
    """Every plan's in-scope establishments with all report columns."""
    return _enriched(spark, folder)[1]


def full_report(spark: SparkSession, folder: str) -> DataFrame:
    """The full report of every plan: nome_plano and the 55 report columns."""
    return rep.full_report(_enriched(spark, folder)[1])


def bi_report(spark: SparkSession, folder: str) -> DataFrame:
    """The active-only BI report of every plan: nome_plano and the 38 BI columns."""
    return rep.bi_report(_enriched(spark, folder)[1])


def new_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Establishments opened in the window ending on the 15th of last month."""
    return rep.new_companies(rep.full_report(_enriched(spark, folder)[1]), AS_OF)


def newly_inactive(spark: SparkSession, folder: str) -> DataFrame:
    """Establishments active in last month's report and not active now."""
    reg, e = _enriched(spark, folder)
    return rep.newly_inactive(rep.full_report(e), reg.snapshot, AS_OF)


# --- Runs and sinks -------------------------------------------------------------------

def plan_reports_run(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly run over all plans; rows written per report kind and plan."""
    reg = registry(spark, folder)
    return run_plan_reports(reg, new_output_dir(spark, "plan_reports"), AS_OF)


def _write_monthly_twice(report: DataFrame, planos: DataFrame, name: str) -> DataFrame:
    """Write a monthly report twice to one folder (a rerun of the month) and read it back."""
    spark = report.sparkSession
    month = month_label(AS_OF)
    keyed = report.withColumn("uf_plano", F.lower("uf")).withColumn("run_month", F.lit(month))
    covered = planos.select("nome_plano", F.lower("uf").alias("uf_plano")) \
        .withColumn("run_month", F.lit(month))
    path = new_output_dir(spark, name)
    keyed = materialize(keyed, name)
    counts = keyed.groupBy(*MONTHLY_PARTITIONS).agg(F.count(F.lit(1)).alias("rows"))
    for _ in range(2):
        replace_plan_partitions(keyed, path, MONTHLY_PARTITIONS, covered, counts)
    return read_report(spark, path, keyed.schema).select(*keyed.columns)


def full_report_write(spark: SparkSession, folder: str) -> DataFrame:
    """The full report written by plan state, plan and month, twice, then read back."""
    reg, e = _enriched(spark, folder)
    return _write_monthly_twice(rep.full_report(e), reg.planos, "full_report")


def new_companies_write(spark: SparkSession, folder: str) -> DataFrame:
    """The new-companies report written by plan state, plan and month, twice, then read back."""
    reg, e = _enriched(spark, folder)
    return _write_monthly_twice(rep.new_companies(rep.full_report(e), AS_OF), reg.planos,
                                "new_companies")


def newly_inactive_write(spark: SparkSession, folder: str) -> DataFrame:
    """The newly-inactive report written by plan state, plan and month, twice, then read back."""
    reg, e = _enriched(spark, folder)
    return _write_monthly_twice(rep.newly_inactive(rep.full_report(e), reg.snapshot, AS_OF),
                                reg.planos, "newly_inactive")


def snapshot_publish(spark: SparkSession, folder: str) -> DataFrame:
    """This month's statuses published twice into a copy of the snapshot store; the month read back."""
    reg = registry(spark, folder)
    store = new_output_dir(spark, "snapshot_store")
    snap.init_store(reg.snapshot, store)
    month = month_label(AS_OF)
    report = materialize(enr.plan_establishments(reg).select(*snap.STATUS_COLUMNS), "statuses")
    snap.publish(report, store, month)
    snap.publish(report, store, month)
    return snap.read_store(spark, store).where(F.col("run_month") == month)


def snapshot_merge_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest known status of every plan establishment across all snapshot months."""
    return snap.merge_latest(registry(spark, folder).snapshot)


def registry_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the registry as typed Parquet and read back the de-duplicated establishments."""
    reg = load_registry(spark, folder, verify=True)
    paths = stage_registry(reg, new_output_dir(spark, "staged_registry"))
    return read_staged_establishments(spark, paths["estabelecimentos"])


# --- Sources --------------------------------------------------------------------------

def plan_source(spark: SparkSession, folder: str) -> DataFrame:
    """One row per plan, city name and activity code."""
    return scope.plan_items(registry(spark, folder).planos)


def headcount_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly headcount file, every row, ids as text."""
    return read_headcount(spark, f"{folder}/rais.parquet")


def reason_lookup_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The status-reason lookup."""
    return read_reasons(spark, f"{folder}/motivos.parquet")


def previous_snapshot_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (plan, cnpj, status) of last month's snapshot."""
    return rep.previous_statuses(registry(spark, folder).snapshot, month_label(AS_OF, -1))


# --- Scope ----------------------------------------------------------------------------

def plan_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Plan items that cannot select anything."""
    reg = registry(spark, folder)
    return scope.plan_validation(reg.planos, reg.municipios, reg.cnaes)


def city_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Plan city names resolved to city ids by exact name."""
    reg = registry(spark, folder)
    return scope.resolve_cities(reg.planos, reg.municipios)


def plan_scope(spark: SparkSession, folder: str) -> DataFrame:
    """The scope of plan 0415."""
    reg = registry(spark, folder)
    return scope.plan_scope(reg.estabelecimentos, reg.planos, reg.municipios, DEFAULT_PLAN)


def multi_plan_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Every plan's scope at once."""
    reg = registry(spark, folder)
    return scope.multi_plan_scope(reg.estabelecimentos, reg.planos, reg.municipios)


def secondary_activity_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Plan scope widened to secondary activities."""
    reg = registry(spark, folder)
    return scope.secondary_activity_scope(reg.estabelecimentos, reg.planos, reg.municipios)


def plan_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Establishments in two or more plans."""
    reg = registry(spark, folder)
    return scope.plan_overlap(scope.multi_plan_scope(reg.estabelecimentos, reg.planos, reg.municipios))


# --- Enrichment pieces ----------------------------------------------------------------

def establishment_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """In-scope establishments joined to company, tax-regime and lookup data, undecoded."""
    reg = registry(spark, folder)
    rows = _scope(reg)
    return enrich_raw(rows, reg, company_table(reg, rows.select("cnpj_basico").distinct()))


def partner_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per plan, in-scope establishment and partner of its company."""
    reg = registry(spark, folder)
    return partners.partner_rows(_scope(reg, ["cnpj", "cnpj_basico"]), reg.socios, reg.qualificacoes)


def partner_count(spark: SparkSession, folder: str) -> DataFrame:
    """The reports' qtd_socios per plan and root."""
    reg = registry(spark, folder)
    return partners.partner_count(_scope(reg, ["cnpj", "cnpj_basico"]), reg.socios)


def partner_count_exact(spark: SparkSession, folder: str) -> DataFrame:
    """The true number of partners of every company."""
    reg = registry(spark, folder)
    return partners.partner_count_exact(reg.empresas, reg.socios)


def representative_partner(spark: SparkSession, folder: str) -> DataFrame:
    """The first partner row of every company."""
    return partners.representative_partner(registry(spark, folder).socios)


def roots_without_partner(spark: SparkSession, folder: str) -> DataFrame:
    """In-scope roots with no partner on record."""
    reg = registry(spark, folder)
    return partners.roots_without_partner(_scope(reg, ["cnpj", "cnpj_basico"]), reg.socios)


def multi_branch_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Roots with two or more in-scope establishments in one plan."""
    reg = registry(spark, folder)
    return partners.multi_branch_roots(_scope(reg, ["cnpj", "cnpj_basico"]), reg.socios)


def status_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Every establishment's status-reason code decoded."""
    reg = registry(spark, folder)
    codes = reg.estabelecimentos.select("cnpj", F.col("motivo_situacao").alias("motivo_codigo")) \
        .dropDuplicates(["cnpj"])
    reasons = reg.motivos.select(F.col("motivo_situacao").alias("code"),
                                 F.col("descricao").alias("motivo_situacao"))
    return (codes.withColumn("code", reason_code("motivo_codigo"))
            .join(reasons, "code", "left")
            .select("cnpj", "motivo_codigo", "motivo_situacao"))


def headcount_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One headcount per establishment: the largest of its rows."""
    return hc.dedup_headcount(registry(spark, folder).rais)


def headcount_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly headcount of each plan's in-scope establishments."""
    reg = registry(spark, folder)
    rows = _scope(reg, ["cnpj"])
    return hc.attach_headcount(rows, reg.rais).select("nome_plano", "cnpj",
                                                      "numero_empregados_rais_2021")


def best_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """The BI headcount column for each plan's in-scope establishments."""
    reg = registry(spark, folder)
    rows = _scope(reg, ["cnpj", "cnpj_basico"])
    companies = reg.empresas.select(
        "cnpj_basico",
        headcount_band_col(mei_flag_col("razao_social"), title_case("porte")).alias("empregados_porte_BI"))
    out = hc.attach_headcount(rows.join(companies, "cnpj_basico", "left"), reg.rais)
    return out.select("nome_plano", "cnpj", "empregados_porte_BI", "numero_empregados_rais_2021",
                      best_headcount_col("numero_empregados_rais_2021", "empregados_porte_BI")
                      .alias("empregados_both_BI"))


# --- Column decoding over whole tables ------------------------------------------------

def label_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Title-cased status, head-office flag, size and city of every establishment."""
    reg = registry(spark, folder)
    estab = reg.estabelecimentos.select("cnpj", "cnpj_basico", "situacao", "matriz_filial",
                                        "cod_municipio").dropDuplicates(["cnpj"])
    companies = reg.empresas.select("cnpj_basico", title_case("porte").alias("porte"))
    cities = reg.municipios.select(F.col("id").alias("cod_municipio"),
                                   title_case("descricao").alias("municipio"))
    return (estab.join(companies, "cnpj_basico", "left").join(cities, "cod_municipio", "left")
            .select("cnpj", title_case("situacao").alias("situacao"),
                    title_case("matriz_filial").alias("matriz_filial"), "porte", "municipio"))


def simples_flag_decode(spark: SparkSession, folder: str) -> DataFrame:
    """The simplified-tax-regime flag decoded to Sim / Não."""
    s = registry(spark, folder).simples
    return s.select("cnpj_basico", decode_yes_no("opcao_simples").alias("opcao_simples"), "opcao_mei")


def mei_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Every company's micro-entrepreneur flag from its legal name."""
    return registry(spark, folder).empresas.select("cnpj_basico", mei_flag_col("razao_social").alias("mei"))


def opening_date_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every establishment's opening date parsed from its text."""
    estab = registry(spark, folder).estabelecimentos
    return (estab.select("cnpj", F.col("data_inicio_ativ").alias("data_inicio_ativ_texto"))
            .dropDuplicates(["cnpj"])
            .withColumn("data_inicio_ativ", parse_opening_date("data_inicio_ativ_texto")))


def capital_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Every company's truncated capital and capital band."""
    emp = registry(spark, folder).empresas.select(
        "cnpj_basico", truncate_capital("capital_social").alias("capital_social"))
    return emp.select("cnpj_basico", "capital_social",
                      capital_band("capital_social").alias("faixa_capital_social"),
                      capital_band_rank("capital_social").alias("ordenando_capital_social"))


def headcount_band(spark: SparkSession, folder: str) -> DataFrame:
    """Every company's size-based headcount band."""
    emp = registry(spark, folder).empresas.select(
        "cnpj_basico", mei_flag_col("razao_social").alias("mei"), title_case("porte").alias("porte"))
    return emp.withColumn("empregados_porte_BI", headcount_band_col("mei", "porte"))


def country_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Foreign establishments with their country code and, when a country lookup exists, its name."""
    reg = load_registry(spark, folder, tables=["paises"])
    foreign = reg.estabelecimentos.where(F.col("cod_pais").isNotNull()) \
        .select("cnpj", "cod_pais", "nm_cidade_exterior").dropDuplicates(["cnpj"])
    return decode_countries(foreign, reg.paises)


def secondary_activity_explode(spark: SparkSession, folder: str) -> DataFrame:
    """One row per establishment and secondary activity code."""
    return secondary.secondary_activity_explode(registry(spark, folder).estabelecimentos)


def registry_wide_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """The whole registry in the full report's layout."""
    return enr.registry_wide_enrichment(registry(spark, folder))


# --- Month-over-month comparisons and summaries ---------------------------------------

def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Per plan, establishments by previous and current status."""
    reg = registry(spark, folder)
    return rep.status_transitions(enr.plan_establishments(reg), reg.snapshot, AS_OF)


def reactivated_establishments(spark: SparkSession, folder: str) -> DataFrame:
    """Active now, not active in last month's report."""
    reg = registry(spark, folder)
    return rep.reactivated_establishments(enr.plan_establishments(reg), reg.snapshot, AS_OF)


def vanished_establishments(spark: SparkSession, folder: str) -> DataFrame:
    """In last month's report, missing from this month's."""
    reg = registry(spark, folder)
    return rep.vanished_establishments(enr.plan_establishments(reg), reg.snapshot, AS_OF)


def plan_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per plan, the sizes of the four reports and the number of roots."""
    reg = registry(spark, folder)
    return rep.plan_summary(reg.planos, enr.plan_establishments(reg), reg.snapshot, AS_OF)


# --- Dashboards, rankings and approximations ------------------------------------------

def _active_with_company(reg: Registry) -> DataFrame:
    return enr.with_company(enr.plan_establishments(reg).where(rep.is_active()), reg)


def bi_capital_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    return dash.bi_capital_band_counts(_active_with_company(registry(spark, folder)))


def bi_headcount_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    reg = registry(spark, folder)
    rows = hc.attach_headcount(_active_with_company(reg), reg.rais, narrow=False)
    return dash.bi_headcount_band_counts(rows)


def bi_city_activity_counts(spark: SparkSession, folder: str) -> DataFrame:
    reg = registry(spark, folder)
    cities = reg.municipios.withColumn("descricao", title_case("descricao"))
    return dash.bi_city_activity_counts(describe(_active_with_company(reg), cities, "cod_municipio", "municipio"))


def monthly_openings(spark: SparkSession, folder: str) -> DataFrame:
    return dash.monthly_openings(enr.plan_establishments(registry(spark, folder)))


def top_activities_per_plan(spark: SparkSession, folder: str) -> DataFrame:
    reg = registry(spark, folder)
    active = enr.plan_establishments(reg).where(rep.is_active())
    return dash.top_activities_per_plan(describe(active, reg.cnaes, "cnae_fiscal", "cnae"))


def largest_companies_per_plan(spark: SparkSession, folder: str) -> DataFrame:
    reg = registry(spark, folder)
    return dash.largest_companies_per_plan(enr.with_company(enr.plan_establishments(reg), reg))


def state_capital_band_distribution(spark: SparkSession, folder: str) -> DataFrame:
    reg = registry(spark, folder)
    return dash.state_capital_band_distribution(reg.estabelecimentos, reg.empresas)


def mei_status_consistency(spark: SparkSession, folder: str) -> DataFrame:
    reg = registry(spark, folder)
    return dash.mei_status_consistency(reg.empresas, reg.simples)


def approx_plan_counts(spark: SparkSession, folder: str) -> DataFrame:
    reg = registry(spark, folder)
    return dash.approx_plan_counts(reg.planos, enr.plan_establishments(reg))


def approx_capital_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return dash.approx_capital_quantiles(_active_with_company(registry(spark, folder)))


def approx_city_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    return dash.approx_city_heavy_hitters(registry(spark, folder).estabelecimentos)


# --- Per-root summaries and audits ----------------------------------------------------

def root_headcount_sum(spark: SparkSession, folder: str) -> DataFrame:
    return hc.root_headcount_sum(registry(spark, folder).rais)


def headcount_change(spark: SparkSession, folder: str) -> DataFrame:
    """Employees of each plan's activities in two yearly files, and the change between them."""
    reg = registry(spark, folder)
    later = read_headcount(spark, f"{folder}/rais_2022.parquet")
    return hc.headcount_change(_scope(reg, ["cnpj", "cnae_fiscal"]), reg.rais, later)


def headcount_id_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The establishment behind each headcount id, mistyped check digits mended."""
    reg = registry(spark, folder)
    return hc.repair_headcount_ids(reg.rais, reg.estabelecimentos)


def cohort_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Survival of establishments by state and opening year."""
    return dash.cohort_survival(registry(spark, folder).estabelecimentos, AS_OF)


def headcount_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return hc.headcount_conflicts(registry(spark, folder).rais)


def root_branch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per root: establishments, active ones, states, and whether a head office exists."""
    estab = registry(spark, folder).estabelecimentos \
        .select("cnpj_basico", "cnpj", "cnpj_ordem", "situacao", "uf").dropDuplicates(["cnpj"])
    return estab.groupBy("cnpj_basico").agg(
        F.count(F.lit(1)).alias("filiais_total"),
        F.count(F.when(is_active_text("situacao"), 1)).alias("ativas"),
        F.countDistinct("uf").alias("ufs"),
        F.max(F.coalesce(F.col("cnpj_ordem") == "0001", F.lit(False))).alias("tem_matriz"))


def unmatched_codes(spark: SparkSession, folder: str) -> DataFrame:
    return audits.unmatched_codes(registry(spark, folder))


def duplicate_rows_audit(spark: SparkSession, folder: str) -> DataFrame:
    reg = registry(spark, folder)
    names = ["estabelecimentos", "empresas", "simples", "socios", "rais", "snapshot"]
    return audits.duplicate_rows_audit({n: getattr(reg, n) for n in names if getattr(reg, n) is not None})


def cnpj_check_digit_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Ids failing the layout, parts or check-digit test, written to a quarantine table."""
    reg = registry(spark, folder)
    return audits.quarantine_ids(reg.estabelecimentos, reg.rais, new_output_dir(spark, "cnpj_quarantine"))


def partner_company_groups(spark: SparkSession, folder: str) -> DataFrame:
    return graph.partner_company_groups(registry(spark, folder).socios)


def ultimate_partners(spark: SparkSession, folder: str) -> DataFrame:
    """The people behind every company, through partner companies of any number."""
    return ownership.ultimate_partners(registry(spark, folder).socios)


def employer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Linked companies as one employer, with their employees inside each plan and in all."""
    reg = registry(spark, folder)
    return ownership.employer_groups(_scope(reg, ["cnpj", "cnpj_basico"]), reg.estabelecimentos, reg.socios, reg.rais)


def successor_establishments(spark: SparkSession, folder: str) -> DataFrame:
    """Where closed establishments went on under another company."""
    return successors.successor_establishments(registry(spark, folder).estabelecimentos)


# --- Reviewing plans ------------------------------------------------------------------

def plan_activity_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Activities that each plan may lack, with the establishments it would gain."""
    reg = registry(spark, folder)
    return segment_review.plan_activity_suggestions(
        _scope(reg, ["cnpj", "cnae_fiscal_secundaria"]), reg.estabelecimentos, reg.planos, reg.municipios, reg.cnaes)


def plan_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Everything on record that happened at each plan's establishments, by date."""
    reg = registry(spark, folder)
    columns = ["cnpj", "cnpj_basico", "data_inicio_ativ", "situacao", "data_situacao", "sit_especial",
               "data_sit_especial"]
    return segment_review.plan_timeline(_scope(reg, columns), reg.simples, reg.socios)
