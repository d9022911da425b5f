"""Data-quality rules: declared once, evaluated in one pass per table.

A rule names the rows it applies to and the condition under which a row
fails. A failing condition that evaluates to NULL passes, as in SQL tests;
only not-null rules catch NULLs. ``run_checks`` evaluates every rule of a table
in a single aggregate and returns one row per rule; ``failing_rows`` explodes
the failing rule names of each row into a ledger.
"""

from __future__ import annotations

from decimal import Decimal
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from holdwise.functions.columns import CNPJ_PATTERN, ISIN_PATTERN, YEAR_ONE, EPOCH
from holdwise.operators.staging import BANK, CREDIT, FUNDS, TREASURY, VARIABLE

ERROR = "error"
WARN = "warn"

ENVELOPE_NOT_NULL = (
    "snapshot_id",
    "investment_id",
    "snapshot_created_at",
    "institution_id",
    "institution_name",
    "party_id",
    "account_id",
    "connection_id",
    "ingested_at",
)


@dataclass(frozen=True)
class Rule:
    name: str
    severity: str
    fails: Column
    applies: Column | None = None


class QualityGateError(RuntimeError):
    """Raised when a table breaks an error rule and so is not published."""


def _applies(rule: Rule) -> Column:
    return F.lit(True) if rule.applies is None else F.coalesce(rule.applies, F.lit(False))


def failed(rule: Rule) -> Column:
    """Whether the rule applies to a row and the row breaks it; never NULL."""
    return _applies(rule) & F.coalesce(rule.fails, F.lit(False))


def run_checks(df: DataFrame, rules: Sequence[Rule], table: str) -> DataFrame:
    """One row per rule: rows it applies to, failing rows, severity, failed. One pass over ``df``."""
    aggs = []
    for i, r in enumerate(rules):
        aggs.append(F.count_if(_applies(r)).alias(f"_n{i}"))
        aggs.append(F.count_if(failed(r)).alias(f"_f{i}"))
    counted = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(table).alias("table"),
                F.lit(r.name).alias("rule"),
                F.lit(r.severity).alias("severity"),
                F.col(f"_n{i}").alias("n_rows"),
                F.col(f"_f{i}").alias("n_fail"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return counted.select(F.inline(rows)).withColumn("failed", F.col("n_fail") > 0)


def failing_rows(df: DataFrame, rules: Sequence[Rule], keep: Sequence[str]) -> DataFrame:
    """Ledger: one row per (row, failing rule) with the ``keep`` columns."""
    names = F.filter(
        F.array(*[F.when(failed(r), F.lit(r.name)) for r in rules]), lambda x: x.isNotNull()
    )
    return df.select(*keep, F.explode(names).alias("rule"))


def _family(*families: str) -> Column:
    return F.col("product_family").isin(*families)


# Accepted enum values, per column and families.
INDEXERS = ("CDI", "DI", "TR", "IPCA", "IGP_M", "IGP_DI", "INPC", "BCP", "TLC", "SELIC", "PRE_FIXADO", "OUTROS")
DETAIL_ENUMS = [
    ("investment_type", (BANK,), ("CDB", "RDB", "LCI", "LCA")),
    ("investment_type", (CREDIT,), ("CRA", "CRI", "DEBENTURES")),
    ("rate_type", (BANK, CREDIT), ("EXPONENCIAL", "LINEAR")),
    ("rate_periodicity", (BANK, CREDIT, TREASURY), ("MENSAL", "ANUAL", "DIARIO", "SEMESTRAL")),
    ("calculation", (BANK, CREDIT, TREASURY), ("DIAS_UTEIS", "DIAS_CORRIDOS")),
    ("indexer", (BANK, CREDIT, TREASURY), INDEXERS),
    ("tax_exempt", (CREDIT,), ("SIM", "NAO")),
    ("voucher_payment_indicator", (CREDIT, TREASURY), ("SIM", "NAO")),
    (
        "voucher_payment_periodicity",
        (CREDIT, TREASURY),
        ("MENSAL", "TRIMESTRAL", "SEMESTRAL", "ANUAL", "IRREGULAR", "OUTROS"),
    ),
    ("anbima_category", (FUNDS,), ("ACOES", "RENDA_FIXA", "MULTIMERCADO", "CAMBIAL")),
]
TRANSACTION_TYPES = {
    BANK: (
        "APLICACAO", "RESGATE", "CANCELAMENTO", "PAGAMENTO_JUROS", "AMORTIZACAO", "VENCIMENTO",
        "TRANSFERENCIA_TITULARIDADE", "TRANSFERENCIA_CUSTODIA", "OUTROS",
    ),
    CREDIT: (
        "COMPRA", "VENDA", "CANCELAMENTO", "PAGAMENTO_JUROS", "AMORTIZACAO", "VENCIMENTO",
        "TRANSFERENCIA_TITULARIDADE", "TRANSFERENCIA_CUSTODIA", "MORA", "MULTA", "PREMIO", "OUTROS",
    ),
    FUNDS: ("APLICACAO", "RESGATE", "AMORTIZACAO", "COME_COTAS", "TRANSFERENCIA_COTAS", "OUTROS"),
    TREASURY: (
        "COMPRA", "VENDA", "CANCELAMENTO", "PAGAMENTO_JUROS", "AMORTIZACAO", "VENCIMENTO",
        "TRANSFERENCIA_TITULARIDADE", "TRANSFERENCIA_CUSTODIA", "OUTROS",
    ),
    VARIABLE: (
        "COMPRA", "VENDA", "TRANSFERENCIA_CUSTODIA", "TRANSFERENCIA_TITULARIDADE", "DIVIDENDOS", "JCP",
        "ALUGUEIS", "OUTROS",
    ),
}
MOVEMENT_TYPES = ("ENTRADA", "SAIDA")
TRANSACTION_ENUMS = [("movement_type", tuple(TRANSACTION_TYPES), MOVEMENT_TYPES)] + [
    ("transaction_type", (family,), values) for family, values in TRANSACTION_TYPES.items()
]

# Required detail fields per family (warn when NULL).
REQUIRED_DETAIL = {
    BANK: (
        "issuer_cnpj", "investment_type", "indexer", "issue_unit_price", "issue_unit_price_currency",
        "due_date", "issue_date", "purchase_date", "grace_period_date",
    ),
    CREDIT: (
        "investment_type", "tax_exempt", "indexer", "issue_unit_price", "issue_unit_price_currency",
        "issue_date", "due_date", "voucher_payment_indicator", "purchase_date",
    ),
    FUNDS: ("fund_name", "fund_cnpj"),
    TREASURY: (
        "isin_code", "product_name", "indexer", "rate_periodicity", "calculation", "due_date",
        "purchase_date", "voucher_payment_indicator",
    ),
    VARIABLE: ("isin_code", "ticker"),
}

CNPJ_COLUMNS = {"issuer_cnpj": (BANK, CREDIT, VARIABLE), "debtor_cnpj": (CREDIT,), "fund_cnpj": (FUNDS,)}


def enum_rules(enums) -> list[Rule]:
    return [
        Rule(f"{col}_accepted[{'/'.join(fams)}]", WARN, ~F.col(col).isin(*values), _family(*fams))
        for col, fams, values in enums
    ]


def enum_counts(staged: DataFrame, enums) -> DataFrame:
    """Rows of each family and how many lie outside each of its enum columns, in one pass; NULLs are not outside."""
    counted = staged.groupBy("product_family").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(_family(*families) & ~F.col(c).isin(*values)).alias(f"_n{i}") for i, (c, families, values) in enumerate(enums)],
    )
    columns = F.array(
        *[
            F.when(_family(*families), F.struct(F.lit(c).alias("column"), "n_rows", F.col(f"_n{i}").alias("n_outside")))
            for i, (c, families, _) in enumerate(enums)
        ]
    )
    return counted.select("product_family", F.inline(F.filter(columns, lambda x: x.isNotNull())))


def values_outside(staged: DataFrame, enums) -> DataFrame:
    """Each value outside its enum column per family, with its number of rows, in one pass."""
    outside = F.array(
        *[
            F.when(_family(*families) & ~F.col(c).isin(*values), F.struct(F.lit(c).alias("column"), F.col(c).alias("value")))
            for c, families, values in enums
        ]
    )
    found = staged.select("product_family", F.inline(F.filter(outside, lambda x: x.isNotNull())))
    return found.groupBy("product_family", "column", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def date_order_rules() -> list[Rule]:
    """The seven date-order rules; placeholder purchase dates are exempt."""
    real_purchase = F.col("purchase_date") != F.lit(YEAR_ONE).cast("date")
    p, i, d = F.col("purchase_date"), F.col("issue_date"), F.col("due_date")
    rules = []
    for fam in (BANK, CREDIT):
        rules += [
            Rule("purchased before issued", WARN, real_purchase & (p < i), _family(fam)),
            Rule("issued after maturity", WARN, i > d, _family(fam)),
            Rule("purchased after maturity", WARN, real_purchase & (p > d), _family(fam)),
        ]
    rules.append(Rule("purchased after maturity", WARN, real_purchase & (p > d), _family(TREASURY)))
    return rules


def detail_rules() -> list[Rule]:
    rules = [Rule(f"{c}_not_null", ERROR, F.col(c).isNull()) for c in ENVELOPE_NOT_NULL]
    for fam, cols in REQUIRED_DETAIL.items():
        rules += [
            Rule(f"{c}_not_null[{fam}]", WARN, F.col(c).isNull(), _family(fam) & F.col("payload_valid"))
            for c in cols
        ]
    rules += enum_rules(DETAIL_ENUMS)
    for c, fams in CNPJ_COLUMNS.items():
        rules.append(Rule(f"{c}_format", WARN, ~F.col(c).rlike(CNPJ_PATTERN), _family(*fams)))
    rules.append(Rule("isin_code_format", WARN, ~F.col("isin_code").rlike(ISIN_PATTERN)))
    rules.append(
        Rule(
            "purchase_date_year_one",
            WARN,
            F.col("purchase_date") == F.lit(YEAR_ONE).cast("date"),
            _family(BANK, CREDIT, TREASURY),
        )
    )
    rules += [Rule(f"{r.name}[{fam}]", r.severity, r.fails, r.applies) for r, fam in zip(date_order_rules(), [BANK] * 3 + [CREDIT] * 3 + [TREASURY])]
    return rules


def valuation_rules() -> list[Rule]:
    gross = F.col("gross_amount")
    gd = gross.cast("double")
    expected = F.col("quantity").cast("double") * F.col("unit_price")
    return [
        Rule("net_above_gross", WARN, F.col("net_amount") > gross + F.lit(Decimal("0.01")), ~_family(VARIABLE)),
        Rule(
            "gross_not_quantity_times_price",
            WARN,
            F.abs(gd - expected) > F.greatest(F.abs(gd) * F.lit(0.005), F.lit(0.02)),
        ),
    ]


def balances_rules() -> list[Rule]:
    return [Rule(f"{c}_not_null", ERROR, F.col(c).isNull()) for c in ENVELOPE_NOT_NULL] + valuation_rules()


def transaction_rules() -> list[Rule]:
    rules = [Rule(f"{c}_not_null", ERROR, F.col(c).isNull()) for c in ENVELOPE_NOT_NULL]
    rules.append(Rule("transaction_id_not_null", ERROR, F.col("transaction_id").isNull(), F.col("payload_valid")))
    rules.append(Rule("movement_type_accepted", WARN, ~F.col("movement_type").isin(*MOVEMENT_TYPES)))
    rules += [
        Rule(f"transaction_type_accepted[{fam}]", WARN, ~F.col("transaction_type").isin(*values), _family(fam))
        for fam, values in TRANSACTION_TYPES.items()
    ]
    rules.append(
        Rule("movement_date_epoch", WARN, F.col("transaction_date") == F.lit(EPOCH).cast("date"))
    )
    return rules


def filter_by_flag(df: DataFrame, pattern: str, flags: str = "flags") -> DataFrame:
    """Rows with at least one flag matching a SQL LIKE ``pattern`` (case-sensitive), and those flags as ``matched``.

    A pattern without wildcards selects one exact flag; ``%:missing`` selects
    the whole class of missing-value flags. Flags keep their stored order.
    """
    matched = F.filter(flags, lambda f: f.like(pattern))
    return df.withColumn("matched", matched).where(F.size("matched") > 0)


def grain_duplicates(df: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Grain values that occur more than once, with their count (an error-level rule)."""
    return df.groupBy(*grain).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def canonical_lot_rules() -> list[Rule]:
    """After repair, tax ids, indexers, purchase dates and verdicts must be valid (error)."""
    rules = [
        Rule(f"{c}_repaired", ERROR, ~F.col(c).rlike(CNPJ_PATTERN)) for c in ("issuer_cnpj", "debtor_cnpj", "fund_cnpj")
    ]
    rules.append(Rule("indexer_accepted", ERROR, ~F.col("indexer").isin(*INDEXERS), _family(BANK, CREDIT, TREASURY)))
    rules.append(
        Rule(
            "purchase_date_not_placeholder",
            ERROR,
            F.col("purchase_date").isin(F.lit(YEAR_ONE).cast("date"), F.lit(EPOCH).cast("date")),
        )
    )
    rules.append(
        Rule(
            "admission_known",
            ERROR,
            ~F.coalesce(
                F.col("admission").isin("admit", "reject_duplicate", "reject_zero_duplicate", "quarantine"),
                F.lit(False),
            ),
        )
    )
    rules.append(Rule("snapshot_id_not_null", ERROR, F.col("snapshot_id").isNull()))
    rules.append(Rule("investment_id_not_null", ERROR, F.col("investment_id").isNull()))
    return rules


# ------------------------------------------------------------------ contracts

ACCEPTED_FAMILIES = (BANK, CREDIT, FUNDS, TREASURY, VARIABLE)


@dataclass(frozen=True)
class Contract:
    name: str
    schema: T.StructType
    grain: tuple[str, ...]
    accepted: tuple[tuple[str, tuple[str, ...]], ...] = ()
    expected: tuple[tuple[str, tuple[str, ...]], ...] = ()  # other values, NULL included, are only counted


def contract_checks(df: DataFrame, contract: Contract) -> DataFrame:
    """Check one table against its contract: schema, grain, not-null and accepted values.

    Returns one row per check (table, rule, severity, n_rows, n_fail, failed).
    The schema check compares names, order and types; the data checks run in
    one pass plus one grouping for the grain.
    """
    spark = df.sparkSession
    actual = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    declared = [(f.name, f.dataType.simpleString()) for f in contract.schema.fields]
    schema_ok = actual == declared
    rules = [
        Rule(f"{f.name}_not_null", ERROR, F.col(f.name).isNull())
        for f in contract.schema.fields
        if not f.nullable and f.name in df.columns
    ]
    rules += [
        Rule(f"{c}_accepted", ERROR, ~F.col(c).isin(*vals)) for c, vals in contract.accepted if c in df.columns
    ]
    rules += [
        Rule(f"{c}_expected", WARN, ~F.coalesce(F.col(c).isin(*vals), F.lit(False)))
        for c, vals in contract.expected
        if c in df.columns
    ]
    data = run_checks(df, rules, contract.name) if rules else None
    grain_ok = all(c in df.columns for c in contract.grain)
    n_dup = (
        grain_duplicates(df, contract.grain).agg(F.coalesce(F.sum(F.col("n_rows") - 1), F.lit(0)).alias("n"))
        if grain_ok
        else None
    )
    schema_row = spark.createDataFrame(
        [(contract.name, "schema_matches", ERROR, 1, 0 if schema_ok else 1)],
        "table string, rule string, severity string, n_rows bigint, n_fail bigint",
    ).withColumn("failed", F.col("n_fail") > 0)
    parts = [schema_row]
    if n_dup is not None:
        parts.append(
            n_dup.select(
                F.lit(contract.name).alias("table"),
                F.lit("grain_unique").alias("rule"),
                F.lit(ERROR).alias("severity"),
                F.lit(None).cast("bigint").alias("n_rows"),
                F.col("n").cast("bigint").alias("n_fail"),
            ).withColumn("failed", F.col("n_fail") > 0)
        )
    if data is not None:
        parts.append(data)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
