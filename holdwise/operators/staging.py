"""Staging: a 1:1 typed flatten of each delivered row; nothing repaired or dropped.

Each payload is parsed once into a variant and cast once into a struct of the
fields staging reads, so the JSON text is scanned once and no field costs a
separate path lookup. All five product families share
one conformed shape: a field a family does not deliver is simply NULL, and the
family-specific choices (funds' quota columns, equities' price factor) are
``when`` expressions on ``product_family``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdwise.functions.columns import (
    RATE,
    as_double,
    json_object,
    lower_family,
    parse_json,
    required_wall_clock,
    strict_date,
    text_decimal,
)

BANK = "bank_fixed_incomes"
CREDIT = "credit_fixed_incomes"
FUNDS = "funds"
TREASURY = "treasure_titles"
VARIABLE = "variable_incomes"
FAMILIES = (BANK, CREDIT, FUNDS, TREASURY, VARIABLE)

ENVELOPE = [
    "snapshot_id",
    "investment_id",
    "account_id",
    "party_id",
    "institution_id",
    "institution_name",
    "connection_id",
    "product_family",
    "snapshot_created_at",
    "ingested_at",
]


def _envelope(df: DataFrame) -> list[Column]:
    return [
        F.col("snapshot_id"),
        F.col("investment_id"),
        F.col("account_id"),
        F.col("party_id"),
        F.col("institution_id"),
        F.col("institution_name"),
        F.col("connection_id"),
        lower_family("investment_type").alias("product_family"),
        required_wall_clock("snapshot_created_at", "snapshot_created_at").alias("snapshot_created_at"),
        required_wall_clock("ingested_at", "ingested_at").alias("ingested_at"),
    ]


def _family(name: str) -> Column:
    return F.col("product_family") == name


_MONEY = "struct<amount:string,currency:string>"
_REMUNERATION = (
    "struct<indexer:string,preFixedRate:string,postFixedIndexerPercentage:string,"
    "rateType:string,ratePeriodicity:string,calculation:string>"
)

# Fields read from a detail payload's ``data`` object, all as text.
DETAIL_FIELDS = (
    "isinCode:string,issuerInstitutionCnpjNumber:string,debtorCnpjNumber:string,cnpjNumber:string,"
    "productName:string,ticker:string,issueDate:string,dueDate:string,purchaseDate:string,"
    "investmentType:string,debtorName:string,name:string,taxExemptProduct:string,"
    "voucherPaymentIndicator:string,voucherPaymentPeriodicity:string,anbimaCategory:string,"
    f"gracePeriodDate:string,remuneration:{_REMUNERATION},issueUnitPrice:{_MONEY}"
)

# Fields read from a balances payload's ``data`` object.
BALANCES_FIELDS = (
    "quantity:string,quotaQuantity:string,priceFactor:string,referenceDate:string,referenceDateTime:string,"
    "preFixedRate:string,postFixedIndexerPercentage:string,"
    f"closingPrice:{_MONEY},quotaGrossPriceValue:{_MONEY},updatedUnitPrice:{_MONEY},grossAmount:{_MONEY},"
    f"netAmount:{_MONEY},incomeTax:{_MONEY},incomeTaxProvision:{_MONEY},financialTransactionTax:{_MONEY},"
    f"financialTransactionTaxProvision:{_MONEY},purchaseUnitPrice:{_MONEY},blockedBalance:{_MONEY},blockedAmount:{_MONEY}"
)

# Fields read from a movement, at the JSON root.
TRANSACTION_FIELDS = (
    "transactionId:string,type:string,transactionType:string,transactionTypeAdditionalInfo:string,"
    "transactionDate:string,transactionConversionDate:string,transactionQuantity:string,"
    f"transactionQuotaQuantity:string,transactionValue:{_MONEY},transactionGrossValue:{_MONEY},"
    f"transactionNetValue:{_MONEY},incomeTax:{_MONEY},financialTransactionTax:{_MONEY}"
)


def stage_detail(raw_positions: DataFrame) -> DataFrame:
    """Every ``detail`` delivery typed and flattened: instrument identity and terms.

    ``investment_type`` here is the security's own type (CDB, LCA, ...), not the
    raw envelope column, which becomes ``product_family``.
    """
    d = raw_positions.where(F.col("payload_kind") == "detail")
    v = parse_json("payload_json")
    d = d.select(*_envelope(d), v.isNotNull().alias("payload_valid"), json_object(v, "$.data", DETAIL_FIELDS).alias("_d"))
    f = lambda name: F.col(f"_d.{name}")
    r = lambda name: F.col(f"_d.remuneration.{name}")
    return d.select(
        *ENVELOPE,
        "payload_valid",
        f("isinCode").alias("isin_code"),
        f("issuerInstitutionCnpjNumber").alias("issuer_cnpj"),
        f("debtorCnpjNumber").alias("debtor_cnpj"),
        f("cnpjNumber").alias("fund_cnpj"),
        f("productName").alias("product_name"),
        f("ticker").alias("ticker"),
        r("indexer").alias("indexer"),
        strict_date(f("issueDate")).alias("issue_date"),
        strict_date(f("dueDate")).alias("due_date"),
        strict_date(f("purchaseDate")).alias("purchase_date"),
        f("investmentType").alias("investment_type"),
        f("debtorName").alias("debtor_name"),
        f("name").alias("fund_name"),
        text_decimal(r("preFixedRate"), RATE).alias("pre_fixed_rate"),
        text_decimal(r("postFixedIndexerPercentage"), RATE).alias("post_fixed_indexer_percentage"),
        r("rateType").alias("rate_type"),
        r("ratePeriodicity").alias("rate_periodicity"),
        r("calculation").alias("calculation"),
        f("taxExemptProduct").alias("tax_exempt"),
        f("voucherPaymentIndicator").alias("voucher_payment_indicator"),
        f("voucherPaymentPeriodicity").alias("voucher_payment_periodicity"),
        f("anbimaCategory").alias("anbima_category"),
        text_decimal(f("issueUnitPrice.amount")).alias("issue_unit_price"),
        f("issueUnitPrice.currency").alias("issue_unit_price_currency"),
        strict_date(f("gracePeriodDate")).alias("grace_period_date"),
    )




def stage_balances(raw_positions: DataFrame) -> DataFrame:
    """Every ``balances`` delivery conformed to shared valuation columns.

    quantity is funds' quota quantity or the plain quantity; unit_price is a
    double (equities: closing price over the price factor, a NULL factor read as
    1 and a zero factor giving NULL); reference_date is the valuation day.
    """
    b = raw_positions.where(F.col("payload_kind") == "balances")
    v = parse_json("payload_json")
    b = b.select(*_envelope(b), v.isNotNull().alias("payload_valid"), json_object(v, "$.data", BALANCES_FIELDS).alias("_b"))
    f = lambda name: F.col(f"_b.{name}")
    funds = _family(FUNDS)
    variable = _family(VARIABLE)
    factor = as_double(text_decimal(f("priceFactor")))
    closing = as_double(text_decimal(f("closingPrice.amount")))
    equity_price = F.when(factor.isNull(), closing).when(factor != 0, closing / factor)
    return b.select(
        *ENVELOPE,
        "payload_valid",
        text_decimal(F.when(funds, f("quotaQuantity")).otherwise(f("quantity"))).alias("quantity"),
        F.when(funds, as_double(text_decimal(f("quotaGrossPriceValue.amount"))))
        .when(variable, equity_price)
        .otherwise(as_double(text_decimal(f("updatedUnitPrice.amount"))))
        .alias("unit_price"),
        text_decimal(f("grossAmount.amount")).alias("gross_amount"),
        text_decimal(f("netAmount.amount")).alias("net_amount"),
        text_decimal(F.when(funds, f("incomeTaxProvision.amount")).otherwise(f("incomeTax.amount"))).alias(
            "income_tax"
        ),
        text_decimal(
            F.when(funds, f("financialTransactionTaxProvision.amount")).otherwise(f("financialTransactionTax.amount"))
        ).alias("transaction_tax"),
        f("grossAmount.currency").alias("currency"),
        strict_date(
            F.when(funds | variable, f("referenceDate")).otherwise(F.substring(f("referenceDateTime"), 1, 10))
        ).alias("reference_date"),
        text_decimal(f("preFixedRate"), RATE).alias("pre_fixed_rate"),
        text_decimal(f("postFixedIndexerPercentage"), RATE).alias("post_fixed_indexer_percentage"),
        F.when(~funds & ~variable, text_decimal(f("purchaseUnitPrice.amount"))).alias("purchase_unit_price"),
        text_decimal(F.when(funds, f("blockedAmount.amount")).otherwise(f("blockedBalance.amount"))).alias("blocked_amount"),
    )


BALANCES_CONTRACT_COLUMNS = [
    "snapshot_id",
    "investment_id",
    "account_id",
    "party_id",
    "institution_id",
    "product_family",
    "snapshot_created_at",
    "ingested_at",
    "payload_valid",
    "quantity",
    "unit_price",
    "gross_amount",
    "net_amount",
    "income_tax",
    "transaction_tax",
    "currency",
    "reference_date",
]


def stage_transactions(raw_transactions: DataFrame, keep_json: bool = False) -> DataFrame:
    """Every delivered movement conformed: direction, type, date, quantity, amounts and taxes.

    Funds date and count their movements by conversion date and quota
    quantity; equities carry their gross as ``transactionValue`` and no net.
    ``keep_json`` carries the verbatim JSON text along for audits.
    """
    extra = ["transaction_json"] if keep_json else []
    v = parse_json("transaction_json")
    t = raw_transactions.select(
        *_envelope(raw_transactions),
        "payload_source",
        "page",
        "query_window",
        *extra,
        v.isNotNull().alias("payload_valid"),
        json_object(v, "$", TRANSACTION_FIELDS).alias("_t"),
    )
    f = lambda name: F.col(f"_t.{name}")
    funds = _family(FUNDS)
    variable = _family(VARIABLE)
    return t.select(
        *ENVELOPE,
        "payload_source",
        "page",
        "query_window",
        *extra,
        "payload_valid",
        f("transactionId").alias("transaction_id"),
        f("type").alias("movement_type"),
        f("transactionType").alias("transaction_type"),
        f("transactionTypeAdditionalInfo").alias("transaction_type_additional_info"),
        strict_date(F.when(funds, f("transactionConversionDate")).otherwise(f("transactionDate"))).alias(
            "transaction_date"
        ),
        text_decimal(F.when(funds, f("transactionQuotaQuantity")).otherwise(f("transactionQuantity"))).alias(
            "quantity"
        ),
        text_decimal(F.when(variable, f("transactionValue.amount")).otherwise(f("transactionGrossValue.amount"))).alias(
            "gross_amount"
        ),
        F.when(~variable | F.col("product_family").isNull(), text_decimal(f("transactionNetValue.amount"))).alias(
            "net_amount"
        ),
        *[
            F.when(~variable | F.col("product_family").isNull(), text_decimal(f(f"{field}.amount"))).alias(name)
            for name, field in (("income_tax", "incomeTax"), ("transaction_tax", "financialTransactionTax"))
        ],
        F.when(variable, f("transactionValue.currency")).otherwise(f("transactionGrossValue.currency")).alias(
            "currency"
        ),
    )


TRANSACTIONS_CONTRACT_COLUMNS = [
    "snapshot_id",
    "investment_id",
    "account_id",
    "party_id",
    "institution_id",
    "product_family",
    "snapshot_created_at",
    "ingested_at",
    "payload_source",
    "page",
    "query_window",
    "payload_valid",
    "transaction_id",
    "movement_type",
    "transaction_type",
    "transaction_type_additional_info",
    "transaction_date",
    "quantity",
    "gross_amount",
    "net_amount",
    "currency",
]

DETAIL_PAYLOAD_COLUMNS = [
    "isin_code",
    "issuer_cnpj",
    "debtor_cnpj",
    "fund_cnpj",
    "product_name",
    "ticker",
    "indexer",
    "issue_date",
    "due_date",
    "purchase_date",
]


def detail_contract_view(staged: DataFrame) -> DataFrame:
    """The published shape of staged detail rows."""
    return staged.select(
        "snapshot_id",
        "investment_id",
        "account_id",
        "party_id",
        "institution_id",
        "product_family",
        "snapshot_created_at",
        "ingested_at",
        "payload_valid",
        *DETAIL_PAYLOAD_COLUMNS,
    )
