"""Declared schemas and readers for the intake, lookup and ledger tables.

Every table is read with an explicit ``StructType``. Before reading, the
file's own schema (taken from the Parquet footers, no data scan) is compared
with the declared one, so a table whose columns drifted is rejected instead
of silently producing nulls downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
S = T.StringType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Column names of the flat ledger export, in file order.
LEDGER_COLUMNS = [
    "trace_id", "notice_id", "case_no", "notice_type", "requests", "notice_no",
    "name", "tax_id", "party_count", "court", "organ", "requested_amount",
    "is_customer", "received_at", "shard", "customer_id", "account", "balance",
    "pockets", "credit", "assets", "freezes", "bank_details", "code_name", "code",
    "text", "notes", "raw_response", "letter_url", "status", "finished_at",
    "started_at", "duration_secs", "error_category", "rule_code", "rule_code_name",
    "rule_text", "rule_source", "code_match", "text_similarity", "rule_confidence",
    "rule_reason",
]

# Columns the agreement report cannot do without.
LEDGER_REPORT_COLUMNS = [
    "trace_id", "notice_id", "case_no", "notice_type", "code", "code_name", "text",
    "rule_code", "rule_code_name", "rule_text", "rule_source", "code_match",
    "text_similarity", "rule_confidence",
]

SCHEMAS: dict[str, T.StructType] = {
    "submissions": _schema(("submission_id", S), ("channel", S), ("submitted_at", TS)),
    "notices": _schema(
        ("notice_id", S), ("submission_id", S), ("type", S), ("status", S),
        ("party_ids", T.ArrayType(S)), ("origin", S), ("deadline", T.DateType()),
    ),
    "extractions": _schema(
        ("extraction_id", S), ("submission_id", S), ("status", S), ("received_at", TS),
        ("notice_no", S), ("case_no", S), ("court", S), ("organ", S),
        ("is_repeat", T.BooleanType()), ("triaged_at", TS), ("triaged_by", S),
        ("requests", S), ("reply_email", S), ("final_deadline", T.DateType()),
        ("ingested_at", TS), ("notes", S),
    ),
    "parties": _schema(
        ("party_id", S), ("name_hash", S), ("tax_id_hash", S), ("requested_amount", MONEY),
        ("customer_id", S), ("is_customer", T.BooleanType()),
    ),
    "name_vault": _schema(("hash", S), ("name", S)),
    "tax_id_vault": _schema(("hash", S), ("tax_id", S)),
    "directory": _schema(
        ("tax_id", S), ("entity_kind", S), ("shard", S), ("error", S), ("fetched_at", TS),
    ),
    "registry": _schema(
        ("shard", S), ("entity_kind", S), ("tax_id", S), ("customer_id", S), ("error", S),
    ),
    "accounts": _schema(
        ("customer_id", S), ("account_id", S), ("status", S), ("branch", S), ("number", S),
        ("digit", S), ("error", S),
    ),
    "balances": _schema(
        ("account_id", S), ("balance_date", T.DateType()), ("available", MONEY),
        ("blocked", MONEY), ("total", MONEY), ("error", S), ("loaded_at", TS),
    ),
    "product_replies": _schema(
        ("reply_id", T.LongType()), ("customer_id", S), ("product", S), ("fetched_at", TS),
        ("http_status", T.IntegerType()), ("payload", S), ("error", S),
    ),
    "source_files": _schema(("url", S), ("name", S), ("folder", S)),
    "model_replies": _schema(
        ("call_id", T.LongType()), ("party_id", S), ("called_at", TS), ("reply", S), ("error", S),
    ),
    "ledger": _schema(*[(c, S) for c in LEDGER_COLUMNS]),
}

INTAKE_TABLES = ["extractions", "submissions", "notices", "parties", "name_vault", "tax_id_vault"]
LOOKUP_TABLES = ["directory", "registry", "accounts", "balances", "product_replies"]


class SchemaMismatch(ValueError):
    """Raised when a stored table does not carry the declared columns."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Reject a table whose column names or types differ from the declaration."""
    got = {f.name: f.dataType for f in found.fields}
    want = {f.name: f.dataType for f in declared.fields}
    missing = sorted(set(want) - set(got))
    extra = sorted(set(got) - set(want))
    wrong = sorted(
        n for n in set(want) & set(got)
        if got[n].simpleString() != want[n].simpleString()
    )
    if missing or extra or wrong:
        raise SchemaMismatch(
            f"table {name}: missing {missing}, unexpected {extra}, wrong type {wrong}"
        )


def read_table(spark: SparkSession, base: str, name: str, validate: bool = True) -> DataFrame:
    """Read one table with its declared schema.

    ``base`` is a folder with a Parquet file or directory per table, or the
    name of a catalog database that holds the tables.
    """
    declared = SCHEMAS[name]
    if "/" not in base and spark.catalog.databaseExists(base):
        found = spark.table(f"{base}.{name}")
        if validate:
            check_schema(found.schema, declared, name)
        return found.select(*[f.name for f in declared.fields])
    path = table_path(base, name)
    if not validate:
        return spark.read.schema(declared).parquet(path)
    # The footers are read once: the validated frame is the one returned, its
    # columns in declared order.
    found = spark.read.parquet(path)
    check_schema(found.schema, declared, name)
    return found.select(*[f.name for f in declared.fields])


def read_tables(spark: SparkSession, base: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Read several tables; by default the six intake tables and five lookup snapshots."""
    names = names or INTAKE_TABLES + LOOKUP_TABLES
    return {n: read_table(spark, base, n) for n in names}


def ingest_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows read, distinct rows kept and replayed duplicates per table.

    Each table is grouped on all of its columns once; the per-group counts are
    then summed, so rows read and rows kept come from the same single shuffle
    (map-side partial aggregation collapses replays before they move).
    """
    parts = []
    for name, df in tables.items():
        counted = df.groupBy(*df.columns).count()
        parts.append(
            counted.agg(
                F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("rows_read"),
                F.count(F.lit(1)).cast("bigint").alias("rows_kept"),
            ).select(F.lit(name).alias("table_name"), "rows_read", "rows_kept")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("duplicates", F.col("rows_read") - F.col("rows_kept"))


def drop_replays(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Distinct rows of every table (replayed rows are exact copies)."""
    return {n: df.dropDuplicates() for n, df in tables.items()}


def ledger_as_text(ledger: DataFrame) -> DataFrame:
    """The 42 ledger columns as text, a null cell (or a missing column) as ''."""
    cols = []
    for c in LEDGER_COLUMNS:
        value = F.col(c).cast("string") if c in ledger.columns else F.lit(None).cast("string")
        cols.append(F.coalesce(value, F.lit("")).alias(c))
    extra = [c for c in ledger.columns if c not in LEDGER_COLUMNS]
    return ledger.select(*cols, *extra)


def read_ledger_export(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Read a flat ledger export (CSV with a header row) as the 42 text columns.

    Cells may span lines and quote with '"'. Missing cells and missing
    columns read as ''. Returns the rows and the report columns the file lacks.
    """
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .option("inferSchema", False).option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).csv(path))
    missing = [c for c in LEDGER_REPORT_COLUMNS if c not in raw.columns]
    return ledger_as_text(raw), missing
