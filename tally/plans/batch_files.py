"""Queries over a folder of CSV exports and the batch job that reconciles one batch folder.

``root`` is the folder that holds ``reports/``. Everything here reads the files with
:mod:`tally.sources.exports`; the reconciliation itself is the same code as for the line tables.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions import money_sum, parse_br_money
from tally.operators.erp import ERP_ORDER_COLUMNS, erp_orders
from tally.operators.rejects import parse_rejects
from tally.plans.profiles import PROFILES, profile
from tally.sinks import buckets
from tally.sinks.spreadsheets import read_files, write_files
from tally.sources import exports
from tally.workspace import run_dir, stored

log = logging.getLogger(__name__)

# Export header names and the line-table fields they feed.
ERP_HEADERS = {
    "Cod Pedido Comprador": "cod_pedido_comprador",
    "Nota Fiscal": "nota_fiscal",
    "Dt Abertura": "dt_abertura",
    "Total com IPI": "total_com_ipi",
    "Frete": "frete",
}
SETTLEMENT_HEADERS = {
    "b2w": {
        "Nome Fantasia": "nome_fantasia", "Data pedido": "data_pedido", "Ref. Pedido": "ref_pedido",
        "Entrega": "entrega", "Lançamento": "lancamento", "Valor": "valor",
    },
    "carrefour": {
        "N° do pedido": "numero_pedido", "Tipo": "tipo", "Quantidade.1": "quantidade_paga",
    },
    "colombo": {
        "Número do pedido": "numero_pedido", "Número da Entrega": "numero_entrega",
        "Data do Pedido": "data_pedido", "Parcelas total": "parcelas_total",
        "Tipo Lançamento": "tipo_lancamento", "Valor": "valor",
    },
    "viavarejo": {
        "Número do Pedido": "numero_pedido", "Tipo da Transação": "tipo_transacao",
        "Valor da Transação": "valor_transacao",
        "Valor da Comissão Aplicado Via Varejo": "valor_comissao_aplicado",
        "Valor da Comissão original": "valor_comissao_original", "Valor do Repasse": "valor_repasse",
    },
    "zoom": {
        "Número do Pedido": "numero_pedido", "Valor do Ciclo": "valor_ciclo",
        "Valor Comissão": "valor_comissao", "Valor de Repasse": "valor_repasse",
    },
}
# Fields a settlement export must carry; 'Tipo da Transação' is optional for Via Varejo.
OPTIONAL_SETTLEMENT_HEADERS = {"Tipo da Transação"}

STRICT = "strict"
TOLERANT = "tolerant"


# ------------------------------------------------------------------------- listings


def latest_batch(spark: SparkSession, root: str) -> DataFrame:
    """Each marketplace's latest batch folder: the greatest folder name (plain string order)
    among batch folders holding at least one file at any depth."""
    return spark.createDataFrame(
        exports.batch_folders(spark, root, latest=True), "marketplace string, latest_report_date string"
    )


def batch_scan(spark: SparkSession, root: str) -> DataFrame:
    """The CSV files a batch scan takes, with their data record counts."""
    recs = exports.records(exports.taken_files(spark, root))
    return recs.groupBy("marketplace", "report_date", "side", "file_path").agg(
        F.count(F.when(F.col("kind") == "record", 1)).alias("data_records")
    )


def trim_headers(spark: SparkSession, root: str) -> DataFrame:
    """Raw header names of every taken file beside their trimmed form."""
    return exports.header_names(exports.headers(exports.taken_files(spark, root)))


def union_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Per batch folder and side, the columns of the union by name and how many files have each."""
    headers = exports.headers(exports.taken_files(spark, root)).where(F.col("kind") == "header")
    folder = ["marketplace", "report_date", "side"]
    per_file = headers.select(*folder, "file_path", F.explode(F.array_distinct("names")).alias("column_name"))
    files = headers.groupBy(*folder).agg(F.count(F.lit(1)).alias("files_in_folder"))
    cols = per_file.groupBy(*folder, "column_name").agg(F.count(F.lit(1)).alias("files_with_column"))
    return cols.join(files, folder).select(*folder, "column_name", "files_with_column", "files_in_folder")


def misencoded_files(spark: SparkSession, root: str) -> DataFrame:
    """Settlement files of UTF-8 marketplaces whose bytes are not valid UTF-8."""
    utf8 = [m for m, (enc, _) in exports.SETTLEMENT_DIALECTS.items() if enc == exports.UTF8]
    files = exports.taken_files(spark, root, side="marketplace", marketplaces=utf8)
    recs = exports.records(files).where(F.col("invalid_utf8"))
    return recs.select("file_path", "marketplace", "report_date").distinct()


def bad_line_policy(spark: SparkSession, root: str) -> DataFrame:
    """ERP records longer than their header (strict runs fail on them, tolerant runs skip them)."""
    recs = exports.records(exports.taken_files(spark, root, side="fup"))
    return exports.long_records(recs).select(
        "file_path", "record_no", F.col("n_fields").alias("fields"), "header_fields"
    )


def bad_file_policy(spark: SparkSession, root: str) -> DataFrame:
    """ERP files without a header record (empty or blank), which strict runs refuse."""
    heads = exports.headers(exports.taken_files(spark, root, side="fup"))
    return heads.where(F.col("kind") == "unreadable").select("file_path", "marketplace", "report_date")


# -------------------------------------------------------------------------- scans


def scan_erp(spark: SparkSession, root: str, *, policy: str = STRICT,
             marketplace: str | None = None, report_date: str | None = None) -> DataFrame:
    """ERP records bound by trimmed header name: file, record number and the five ERP fields.

    Tolerant policy leaves out records longer than their header and files without a header;
    strict policy fails the job on them.
    """
    files = exports.taken_files(
        spark, root, side="fup", marketplaces=[marketplace] if marketplace else None,
        report_date=report_date,
    )
    recs = exports.records(files, bind=list(ERP_HEADERS))
    if policy == STRICT:
        bad = (F.col("kind") == "unreadable") | (
            (F.col("kind") == "record") & (F.col("n_fields") > F.col("header_fields"))
        )
        recs = exports.fail_if(recs, bad, F.concat(F.lit("bad ERP export record in "), F.col("file_path")))
    kept = recs.where((F.col("kind") == "record") & (F.col("n_fields") <= F.col("header_fields")))
    return kept.select(
        "marketplace", "report_date", "file_path", "record_no",
        *[exports.bound_field(i).alias(c) for i, c in enumerate(ERP_HEADERS.values())],
    )


def scan_settlement(spark: SparkSession, root: str, marketplaces: list[str], *,
                    policy: str = STRICT, report_date: str | None = None) -> DataFrame:
    """Settlement records as (file, record, column, value) cells.

    Strict policy fails the job on a record longer than its header and, for UTF-8 exports, on
    bytes that are not valid UTF-8; tolerant policy leaves such records out and decodes bad
    bytes as U+FFFD.
    """
    files = exports.taken_files(spark, root, side="marketplace", marketplaces=marketplaces,
                                report_date=report_date)
    recs = exports.records(files)
    if policy == STRICT:
        bad = ((F.col("kind") == "record") & (F.col("n_fields") > F.col("header_fields"))) | F.col(
            "invalid_utf8"
        )
        recs = exports.fail_if(recs, bad, F.concat(F.lit("bad settlement export in "), F.col("file_path")))
    return exports.cells(recs)


# ---------------------------------------------------------------------- batch job

#: Why a batch fails, in the order in which reasons are looked for.
REASONS = ["no_input", "unreadable_file", "long_record", "bad_encoding", "missing_column", "bad_value"]
ERP_SIDE, SETTLEMENT_SIDE = "fup", "marketplace"
BUCKET_SCHEMA = ("report_date string, marketplace string, year int, month_name string, verdict string, "
                 "output_name string, rows bigint")


@dataclass
class BatchRun:
    """What a run of one marketplace's batches produced."""

    buckets: DataFrame  # one row per written bucket, with its output name and row count
    outcomes: DataFrame  # one row per batch: outcome, reason, rows, matched_rows
    failures: DataFrame  # failed batches: side, reason and the file, line or column at fault
    statistics: DataFrame  # ERP totals per channel, duplicated keys, entry types, matched rows
    result_folders: dict[str, str]  # report_date -> result folder
    skipped_records: DataFrame  # long ERP records left out (tolerant mode)
    skipped_files: DataFrame  # ERP files without a header (tolerant mode)
    rejected_lines: DataFrame  # fields whose money, date or id text does not parse (tolerant mode)


def _lines(recs: DataFrame, headers: dict[str, str]) -> DataFrame:
    """Line-table rows from records bound to ``headers`` (in their order)."""
    kept = recs.where((F.col("kind") == "record") & (F.col("n_fields") <= F.col("header_fields")))
    return kept.select(
        "report_date",
        F.regexp_extract("file_path", r"([^/]+)$", 1).alias("source_file"),
        (F.col("record_no") + 1).cast("int").alias("line_no"),
        *[exports.bound_field(i).alias(c) for i, c in enumerate(headers.values())],
    )


def side_failures(recs: DataFrame, side: str, marketplace: str, report_dates: list[str], *,
                  bad_files: bool, bad_values: bool) -> DataFrame:
    """The first reason for which each batch fails on one side, with a file, line or column at fault.

    Missing input and missing columns always count; unreadable or badly encoded files and overlong
    records do with ``bad_files``, and text that does not parse with ``bad_values``. A side without any
    readable file lacks no column.
    """
    headers = ERP_HEADERS if side == ERP_SIDE else SETTLEMENT_HEADERS[marketplace]
    source = "erp" if side == ERP_SIDE else marketplace
    batches = recs.sparkSession.createDataFrame([(d,) for d in report_dates], "report_date string")
    without = batches.join(recs.select("report_date").distinct(), "report_date", "left_anti")
    found = [without.select("report_date", F.lit(0).alias("place"), F.lit(f"no file in {side}").alias("detail"))]
    if bad_files:
        place = (
            F.when(F.col("kind") == "unreadable", 1)
            .when((F.col("kind") == "record") & (F.col("n_fields") > F.col("header_fields")), 2)
            .when(F.col("invalid_utf8"), 3)
        )
        detail = F.when(F.col("record_no") > 0, F.format_string("%s, record %d", "file_path", "record_no")).otherwise(F.col("file_path"))
        found.append(recs.select("report_date", place.alias("place"), detail.alias("detail")).where("place is not null"))
    present = recs.where("kind = 'header'").groupBy("report_date").agg(F.flatten(F.collect_set("names")).alias("names"))
    required = F.array(*[F.lit(h) for h in headers if h not in OPTIONAL_SETTLEMENT_HEADERS])
    lacking = present.select("report_date", F.lit(4).alias("place"), F.array_join(F.array_except(required, "names"), ", ").alias("detail"))
    found.append(lacking.where("detail <> ''"))
    if bad_values:
        value = F.format_string("%s, line %d: %s", "source_file", "line_no", "column_name")
        found.append(parse_rejects(_lines(recs, headers), source).select("report_date", F.lit(5).alias("place"), value.alias("detail")))
    first = reduce(DataFrame.unionByName, found).groupBy("report_date").agg(F.min(F.struct("place", "detail")).alias("first"))
    reason = F.get(F.array(*[F.lit(r) for r in REASONS]), F.col("first.place"))
    return first.select(
        F.lit(marketplace).alias("marketplace"), "report_date", F.lit(side).alias("side"), reason.alias("reason"), "first.detail"
    )


def batch_statistics(marketplace: str, orders: DataFrame, ledger_lines: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Statistics of each batch: marketplace, report_date, statistic, item, rows, total_com_ipi, frete.

    ``channel_total`` and ``duplicate_key`` (order keys on several ERP rows) come from the ERP order
    table. B2W batches also have their entry types with their records, and the number of matched rows.
    """
    def totals(statistic: str, item: str) -> DataFrame:
        return orders.groupBy("report_date", F.col(item).alias("item")).agg(
            F.lit(statistic).alias("statistic"), F.count(F.lit(1)).alias("rows"),
            money_sum(F.col("total_com_ipi")).alias("total_com_ipi"), money_sum(F.col("frete")).alias("frete"),
        )

    found = totals("channel_total", "marketplace").unionByName(
        totals("duplicate_key", "cod_pedido_comprador_num").where(F.col("rows") > 1)
    )
    if marketplace == "b2w":
        types = ledger_lines.where("lancamento is not null").groupBy("report_date", F.col("lancamento").alias("item")).agg(
            F.lit("entry_type").alias("statistic"), F.count(F.lit(1)).alias("rows")
        )
        matched = outcomes.where("outcome = 'written'").select(
            "report_date", F.lit("").alias("item"), F.lit("matched_rows").alias("statistic"), F.col("matched_rows").alias("rows")
        )
        found = found.unionByName(types.unionByName(matched), allowMissingColumns=True)
    return found.select(
        F.lit(marketplace).alias("marketplace"), "report_date", "statistic", "item", "rows", "total_com_ipi", "frete"
    )


def output_name(marketplace: str) -> Column:
    """Name of the output that holds a row, from its batch, month and verdict."""
    return F.concat_ws("-", "report_date", F.lit(marketplace), "month_name", F.lit("consolidado"), "verdict")


def run_batches(spark: SparkSession, root: str, marketplace: str, report_dates: list[str], *,
                erp_policy: str = STRICT, output_root: str | None = None, parallel_writes: int = 8,
                skip_failing_batches: bool = False, spreadsheets: bool = False) -> BatchRun:
    """Reconcile several batch folders of one marketplace and replace each one's results.

    All batches are scanned, prepared and reconciled together (the batch is part of every key).
    Results are Parquet buckets, or with ``spreadsheets`` one text file per month and verdict.

    Settlement exports must be readable, in the right encoding and without overlong records; with the
    strict policy all of it holds for both sides, and every money, number, date and id text must
    parse. A batch that fails stops the job before anything is written, or with
    ``skip_failing_batches`` only itself. Its earlier results stay as they are.
    """
    p = profile(marketplace)
    m, strict = p.name, erp_policy == STRICT
    in_batches = F.col("report_date").isin(*report_dates)
    erp_recs = stored(exports.records(
        exports.taken_files(spark, root, side=ERP_SIDE, marketplaces=[m]).where(in_batches), bind=list(ERP_HEADERS)
    ), "erp-records")
    mp_recs = stored(exports.records(
        exports.taken_files(spark, root, side=SETTLEMENT_SIDE, marketplaces=[m]).where(in_batches), bind=list(SETTLEMENT_HEADERS[m])
    ), "settlement-records")

    failures = stored(
        side_failures(erp_recs, ERP_SIDE, m, report_dates, bad_files=strict, bad_values=strict).unionByName(
            side_failures(mp_recs, SETTLEMENT_SIDE, m, report_dates, bad_files=True, bad_values=strict)
        ), "failed-batches")
    failed = failures.collect()  # at most one row per batch and side
    for r in failed:
        log.warning("batch %s of %s fails: %s (%s)", r.report_date, m, r.reason, r.detail)
    if failed and not skip_failing_batches:
        r = min(failed, key=lambda r: REASONS.index(r.reason))
        raise ValueError(f"batch {r.report_date} of {m} fails: {r.reason} ({r.detail})")
    bad_erp = [r.report_date for r in failed if r.side == ERP_SIDE]
    good = sorted(set(report_dates) - {r.report_date for r in failed})

    erp_lines = _lines(erp_recs, ERP_HEADERS).where(~F.col("report_date").isin(*bad_erp))
    ledger_lines = _lines(mp_recs, SETTLEMENT_HEADERS[m]).where(F.col("report_date").isin(*good))
    orders = stored(erp_orders(erp_lines), "orders")
    rows = p.reconcile(orders.where(F.col("report_date").isin(*good)), stored(p.prepare(ledger_lines), p.ledger))
    staged_path = run_dir(spark, f"reconciled-{m}")
    rows.write.partitionBy("report_date").parquet(staged_path)
    staged = spark.read.schema(rows.schema).parquet(staged_path)

    out = (output_root or root).rstrip("/")
    folders = {d: f"{out}/reports/{m}/{d}/resultado" for d in good}
    bucketed = buckets.with_buckets(staged)
    if spreadsheets:
        folder = F.concat(F.lit(f"reports/{m}/"), F.col("report_date"), F.lit("/resultado"))
        write_files(bucketed, out, folder, F.concat(output_name(m), F.lit(".csv")), rows.columns)
    else:
        # Each batch folder is its own write; they share the cluster as separate jobs.
        with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
            list(pool.map(
                lambda d: buckets.replace_batch_results(staged.where(F.col("report_date") == d), folders[d]), good
            ))

    keys = ["report_date", "year", "month_name", "verdict"]
    counted = bucketed.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).withColumn("marketplace", F.lit(m))
    written = counted.withColumn("output_name", output_name(m)).select(
        "report_date", "marketplace", "year", "month_name", "verdict", "output_name", "rows"
    )
    outcomes = stored(_outcomes(spark, m, report_dates, failures, staged), "batch-outcomes")
    statistics = stored(batch_statistics(m, orders, ledger_lines, outcomes), "batch-statistics")
    for r in statistics.where("statistic <> 'duplicate_key'").toLocalIterator():  # channels and entry types
        log.info("%s %s %s %s: %s rows, goods %s, freight %s", *r)
    for r in statistics.where("statistic = 'duplicate_key'").groupBy("report_date").count().collect():
        log.info("duplicated ERP order keys in %s: %d", r.report_date, r["count"])
    skipped = exports.long_records(erp_recs).select("report_date", "file_path", "record_no", "n_fields", "header_fields")
    rejected = parse_rejects(erp_lines, "erp").unionByName(parse_rejects(ledger_lines, m))
    return BatchRun(
        written, outcomes, failures, statistics, folders, skipped,
        erp_recs.where(F.col("kind") == "unreadable").select("report_date", "file_path"), rejected,
    )


def _outcomes(spark: SparkSession, marketplace: str, report_dates: list[str], failures: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per batch: whether it was written, else the first reason, and its rows."""
    place = F.array_position(F.array(*[F.lit(r) for r in REASONS]), F.col("reason"))
    first = failures.groupBy("report_date").agg(F.min_by("reason", place).alias("reason"))
    counts = rows.groupBy("report_date").agg(F.count(F.lit(1)).alias("rows"), F.count_if("total_igual").alias("matched_rows"))
    batches = spark.createDataFrame([(d,) for d in report_dates], "report_date string")
    return batches.join(first, "report_date", "left").join(counts, "report_date", "left").select(
        F.lit(marketplace).alias("marketplace"), "report_date",
        F.when(F.col("reason").isNull(), "written").otherwise("failed").alias("outcome"), "reason",
        F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("matched_rows", F.lit(0)).alias("matched_rows"),
    )


def run_batch(spark: SparkSession, root: str, marketplace: str, report_date: str | None = None,
              **options) -> BatchRun:
    """Reconcile one batch folder; without a date the marketplace's latest batch is taken.

    The marketplace is checked before anything is read. Results go to
    ``<output_root or root>/reports/<m>/<date>/resultado`` and replace what that folder held. A batch
    that fails raises an error with the reason and the file at fault.
    """
    m = profile(marketplace).name
    if not report_date:
        report_date = dict(exports.batch_folders(spark, root, latest=True)).get(m)
        if not report_date:
            raise ValueError(f"no batch folder for {m} under {root}/reports")
    return run_batches(spark, root, m, [report_date], **options)


def run_all_batches(spark: SparkSession, root: str, *, policy: str = TOLERANT, output_root: str | None = None,
                    spreadsheets: bool = False) -> dict[str, BatchRun]:
    """Run the batch job on every batch folder that holds a file, per marketplace.

    A batch that fails stops no other and is listed with its reason in ``failures``.
    """
    per_marketplace: dict[str, list[str]] = {}
    for m, d in exports.batch_folders(spark, root):
        if m in PROFILES:
            per_marketplace.setdefault(m, []).append(d)

    def run(item):
        m, dates = item
        return m, run_batches(spark, root, m, dates, erp_policy=policy, output_root=output_root,
                              skip_failing_batches=True, spreadsheets=spreadsheets)

    # Marketplaces are independent; their jobs share the cluster concurrently.
    with ThreadPoolExecutor(max_workers=len(per_marketplace) or 1) as pool:
        return dict(pool.map(run, sorted(per_marketplace.items())))


def _of_all(spark: SparkSession, runs: dict[str, BatchRun], table: str, schema: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [getattr(run, table) for run in runs.values()], spark.createDataFrame([], schema))


def reconcile_batches(spark: SparkSession, root: str, *, output_root: str | None = None) -> DataFrame:
    """The buckets that a tolerant run of all batch folders writes."""
    return _of_all(spark, run_all_batches(spark, root, output_root=output_root), "buckets", BUCKET_SCHEMA)


def strict_outcomes(spark: SparkSession, root: str, *, output_root: str | None = None) -> DataFrame:
    """How a strict run of every batch folder ends: written or failed, why, and with how many rows."""
    schema = "marketplace string, report_date string, outcome string, reason string, rows bigint, matched_rows bigint"
    return _of_all(spark, run_all_batches(spark, root, policy=STRICT, output_root=output_root), "outcomes", schema)


def job_statistics(spark: SparkSession, root: str, *, output_root: str | None = None) -> DataFrame:
    """The statistics of a tolerant run of all batch folders."""
    schema = ("marketplace string, report_date string, statistic string, item string, rows bigint, "
              "total_com_ipi decimal(18,2), frete decimal(18,2)")
    return _of_all(spark, run_all_batches(spark, root, output_root=output_root), "statistics", schema)


def result_spreadsheets(spark: SparkSession, root: str, *, output_root: str | None = None) -> DataFrame:
    """Results of a tolerant run as text files for spreadsheets: one row per file, read back from it."""
    run_all_batches(spark, root, output_root=output_root, spreadsheets=True)
    out = (output_root or root).rstrip("/")
    schema = ("marketplace string, report_date string, month_name string, verdict string, output_name string, "
              "rows bigint, erp_total decimal(18,2)")
    found = spark.createDataFrame([], schema)
    for m in PROFILES:
        files = f"{out}/reports/{m}/*/resultado/*.csv"
        if not exports._glob(spark, files):
            continue
        records = read_files(spark, files, [*ERP_ORDER_COLUMNS])
        name = r"^(.*)-" + m + r"-([^-]+)-consolidado-([^-]+)$"
        found = found.unionByName(
            records.groupBy(F.col("file").alias("output_name")).agg(
                F.count(F.lit(1)).alias("rows"), money_sum(parse_br_money(F.col("total_filial_fup"))).alias("erp_total")
            ).select(
                F.lit(m).alias("marketplace"),
                *[F.regexp_extract("output_name", name, i).alias(c) for i, c in enumerate(("report_date", "month_name", "verdict"), start=1)],
                "output_name", "rows", "erp_total",
            )
        )
    return found
