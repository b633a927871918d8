"""The declared checks of the Silver and Gold tables, the check suite and the quality gate.

Thirty-one checks guard the six built tables: fifteen not-null, five unique, seven
accepted-values, three relationships and the reconciliation of source transaction ids
against both quarantine sides. ``quality_gate`` builds the tables into staging, runs the
suite there and publishes a table only when its own checks and those of every table it is
built from pass; a blocked table keeps its last published version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import checks
from strata.operators.checks import ACCEPTED_VALUES, NOT_NULL, RELATIONSHIPS, UNIQUE, Check
from strata.plans import banking, layers
from strata.session import new_run_dir
from strata.sources.catalog import Catalog, new_version

# The declared checks, table by table.
NOT_NULL_CHECKS = [
    ("stg_clientes", "id_cliente"), ("stg_clientes", "segmento"),
    ("stg_clientes", "score_credito"),
    ("stg_cartao", "id_cliente"), ("stg_cartao", "dias_atraso"),
    ("stg_transacoes", "id_transacao"), ("stg_transacoes", "id_cliente"),
    ("stg_transacoes", "valor"), ("stg_transacoes", "tipo"),
    ("stg_transacoes_rejeitadas", "motivo_rejeicao"),
    ("fct_transacoes", "id_transacao"), ("fct_transacoes", "id_cliente"),
    ("fct_transacoes", "valor"),
    ("dim_clientes", "id_cliente"), ("dim_clientes", "segmento"),
]
UNIQUE_CHECKS = [
    ("stg_clientes", "id_cliente"), ("stg_cartao", "id_cliente"),
    ("stg_transacoes", "id_transacao"), ("fct_transacoes", "id_transacao"),
    ("dim_clientes", "id_cliente"),
]
REASONS = [banking.NULL_AMOUNT, banking.SENTINEL_PREFIX + "999999"]
ACCEPTED_CHECKS = [
    ("stg_clientes", "segmento", banking.SEGMENTS),
    ("dim_clientes", "segmento", banking.SEGMENTS),
    ("fct_transacoes", "segmento", banking.SEGMENTS),
    ("stg_cartao", "dias_atraso", banking.DAYS_OVERDUE),
    ("stg_transacoes", "tipo", banking.TRANSACTION_TYPES),
    ("fct_transacoes", "tipo", banking.TRANSACTION_TYPES),
    ("stg_transacoes_rejeitadas", "motivo_rejeicao", REASONS),
]
RELATIONSHIP_CHECKS = [
    ("stg_cartao", "id_cliente", "stg_clientes", "id_cliente"),
    ("stg_transacoes", "id_cliente", "stg_clientes", "id_cliente"),
    ("fct_transacoes", "id_cliente", "dim_clientes", "id_cliente"),
]

CHECKS: list[Check] = (
    [Check(NOT_NULL, t, c) for t, c in NOT_NULL_CHECKS]
    + [Check(UNIQUE, t, c) for t, c in UNIQUE_CHECKS]
    + [Check(ACCEPTED_VALUES, t, c, tuple(v)) for t, c, v in ACCEPTED_CHECKS]
    + [Check(RELATIONSHIPS, t, c, (), p, pc) for t, c, p, pc in RELATIONSHIP_CHECKS]
)

# The reconciliation is reported on this table and column, and counts as a check on
# both quarantine sides.
RECONCILED = ("stg_transacoes", "id_transacao")
RECONCILED_TABLES = ["stg_transacoes", "stg_transacoes_rejeitadas"]

# Tables each built table is made from.
UPSTREAM = {
    "stg_clientes": [], "stg_cartao": [], "stg_transacoes": [],
    "stg_transacoes_rejeitadas": [],
    "fct_transacoes": ["stg_transacoes", "stg_clientes"],
    "dim_clientes": ["stg_clientes", "stg_cartao"],
}

PUBLISHED = "published"
BLOCKED = "blocked"


def _table_passes(tables: dict[str, DataFrame], table: str,
                  kinds: tuple[str, ...]) -> list[DataFrame]:
    """The not-null and accepted-values checks of ``table`` in one pass.

    Rows are first grouped by the columns with accepted values, which leaves one row per combination
    of labels. Counting distinct labels in the rows themselves would multiply them per column.
    """
    df = tables[table]
    own = [c for c in CHECKS if c.table == table and c.kind in kinds]
    if not own:
        return []
    nulls, failures = [F.count("*")], []
    for i, c in enumerate(own):
        col = F.col(c.column)
        if c.kind == NOT_NULL:
            nulls.append(F.count_if(col.isNull()).alias(f"n{i}"))
            failures.append(F.coalesce(F.sum(f"n{i}"), F.lit(0)).alias(f"f{i}"))
        else:
            outside = F.when(col.isNotNull() & ~col.isin(list(c.values)), col)
            failures.append(F.count_distinct(outside).alias(f"f{i}"))
    labels = sorted({c.column for c in own if c.kind == ACCEPTED_VALUES})
    counts = df.groupBy(*labels).agg(*nulls).agg(*failures)
    rows = [F.struct(F.lit(c.table).alias("table_name"), F.lit(c.column).alias("column_name"),
                     F.lit(c.kind).alias("check_name"),
                     F.col(f"f{i}").cast("bigint").alias("failures"))
            for i, c in enumerate(own)]
    return [counts.select(F.inline(F.array(*rows)))]


def _one(table: str, column: str, kind: str, failures) -> DataFrame:
    return failures.select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.lit(kind).alias("check_name"), F.col("failures").cast("bigint").alias("failures"))


def _with_status(results: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, results).withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))


def run_checks(tables: dict[str, DataFrame], raw_transactions: DataFrame) -> DataFrame:
    """All 31 checks on the six built tables: one row per check with its failures and
    status (``pass`` when failures is 0, else ``fail``)."""
    recon = checks.reconcile(raw_transactions, "id_transacao",
                             [tables[t] for t in RECONCILED_TABLES])
    return _with_status([*_declared_checks(tables),
                         _one(*RECONCILED, checks.RECONCILIATION,
                              recon.agg(F.count("*").alias("failures")))])


def run_table_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """The checks declared on the given tables alone, in the form of ``run_checks``; parents of
    relationships must be among the tables."""
    return _with_status(_declared_checks(tables))


def _declared_checks(tables: dict[str, DataFrame]) -> list[DataFrame]:
    parts: list[DataFrame] = []
    for table in tables:
        parts += _table_passes(tables, table, (NOT_NULL, ACCEPTED_VALUES))
    for c in CHECKS:
        if c.table not in tables:
            continue
        if c.kind == UNIQUE:
            found = checks.unique(tables[c.table], c.column).agg(
                F.count("*").alias("failures"))
            parts.append(_one(c.table, c.column, UNIQUE, found))
        elif c.kind == RELATIONSHIPS:
            found = checks.relationships(tables[c.table], c.column, tables[c.parent],
                                         c.parent_column).agg(
                F.coalesce(F.sum("n_records"), F.lit(0)).alias("failures"))
            parts.append(_one(c.table, c.column, RELATIONSHIPS, found))
    return parts


def failing_tables(results: list) -> set[str]:
    """Tables with a failing check of their own; the reconciliation fails both sides."""
    failed = set()
    for row in results:
        if row["status"] != "pass":
            if row["check_name"] == checks.RECONCILIATION:
                failed.update(RECONCILED_TABLES)
            else:
                failed.add(row["table_name"])
    return failed


def gate(failed: set[str]) -> dict[str, str]:
    """``published`` when a table and every table it is built from pass, else ``blocked``."""
    def ok(table: str) -> bool:
        return table not in failed and all(ok(up) for up in UPSTREAM[table])
    return {t: PUBLISHED if ok(t) else BLOCKED for t in layers.BUILT_TABLES}


def stage_check_publish(spark: SparkSession, bronze: dict[str, DataFrame], root: str,
                        run_id: str | None = None
                        ) -> tuple[dict[str, str], DataFrame, dict[str, DataFrame]]:
    """Stage, check and publish the six tables under ``root``.

    Returns the status of every table, the check results (31 rows, collected once to
    decide publication) and the staged tables. The staged tables stay in
    ``{root}/staging/{run_id}``; publication only records them in the catalog.
    """
    run_id = run_id or new_version()
    staging = layers.warehouse(spark, f"{root.rstrip('/')}/staging/{run_id}")
    built = layers.build_layers(bronze, staging, for_lookups=True)
    results = run_checks(built, bronze["transacoes"])
    rows = results.collect()
    status = gate(failing_tables(rows))
    to_publish = {t: (staging.path(layers.LAYER_OF[t], t), layers.SCHEMAS[t])
                  for t, s in status.items() if s == PUBLISHED}
    Catalog(spark, root).publish(to_publish, run_id)
    return status, spark.createDataFrame(rows, results.schema), built


def quality_gate(spark: SparkSession, bronze: dict[str, DataFrame], root: str,
                 run_id: str | None = None) -> tuple[dict[str, str], DataFrame]:
    """Stage, check and publish; returns the status of every table and the check results."""
    status, results, _ = stage_check_publish(spark, bronze, root, run_id)
    return status, results


def status_frame(spark: SparkSession, status: dict[str, str]) -> DataFrame:
    return spark.createDataFrame(sorted(status.items()), "table_name string, status string")


# Jobs over a folder of delivered tables, used as stored Bronze.

def _built(spark: SparkSession, source_dir: str, name: str):
    bronze = layers.read_bronze(spark, source_dir)
    wh = layers.warehouse(spark, new_run_dir(spark, name))
    return bronze, layers.build_layers(bronze, wh)


def check_not_null_job(spark: SparkSession, source_dir: str) -> DataFrame:
    _, built = _built(spark, source_dir, "check-not-null")
    parts = []
    for table in layers.BUILT_TABLES:
        columns = [c for t, c in NOT_NULL_CHECKS if t == table]
        parts.append(checks.not_null(built[table], table, columns))
    return reduce(DataFrame.unionByName, parts)


def check_unique_job(spark: SparkSession, source_dir: str) -> DataFrame:
    _, built = _built(spark, source_dir, "check-unique")
    parts = [checks.unique(built[t], c).select(
        F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
        F.col("value").cast("int").alias("value"), "n_records") for t, c in UNIQUE_CHECKS]
    return reduce(DataFrame.unionByName, parts)


def check_accepted_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    _, built = _built(spark, source_dir, "check-accepted-values")
    parts = [checks.accepted_values(built[t], c, v).select(
        F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "n_records")
        for t, c, v in ACCEPTED_CHECKS]
    return reduce(DataFrame.unionByName, parts)


def check_relationships_job(spark: SparkSession, source_dir: str) -> DataFrame:
    _, built = _built(spark, source_dir, "check-relationships")
    parts = [checks.relationships(built[ct], cc, built[pt], pc).select(
        F.lit(ct).alias("child_table"), F.lit(pt).alias("parent_table"),
        F.col("value").cast("int").alias("value"), "n_records")
        for ct, cc, pt, pc in RELATIONSHIP_CHECKS]
    return reduce(DataFrame.unionByName, parts)


def check_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    bronze = layers.read_bronze(spark, source_dir)
    wh = layers.warehouse(spark, new_run_dir(spark, "check-reconciliation"))
    split = layers.write_transaction_split(bronze["transacoes"], wh)
    return checks.reconcile(bronze["transacoes"], "id_transacao",
                            [split[t] for t in RECONCILED_TABLES])


def check_suite_job(spark: SparkSession, source_dir: str) -> DataFrame:
    bronze, built = _built(spark, source_dir, "check-suite")
    return run_checks(built, bronze["transacoes"])


def check_range_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed customer scores outside the documented range 0 to 1000."""
    customers = layers.silver_customers_job(spark, source_dir)
    return checks.out_of_range(customers, "score_credito", 0, 1000, ["id_cliente"]).select(
        "id_cliente", "score_credito", "n_records")


def quality_gate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_run_dir(spark, "quality-gate")
    status, _ = quality_gate(spark, layers.read_bronze(spark, source_dir), root)
    return status_frame(spark, status)
