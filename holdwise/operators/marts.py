"""Published tables and the wealth reports built on them.

The three published tables have declared schemas (``FCT_HOLDINGS``,
``DIM_HOLDING``, ``FCT_MOVEMENTS``); every builder ends in an explicit
projection with casts, so a changed expression cannot change a column type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from holdwise.functions.columns import MEASURE, RATE, flag_list
from holdwise.operators.staging import BANK, CREDIT, FUNDS, TREASURY, VARIABLE


_TYPES = {
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "decimal(38,10)": T.DecimalType(38, 10),
    "decimal(25,10)": T.DecimalType(25, 10),
    "decimal(12,6)": T.DecimalType(12, 6),
    "array<string>": T.ArrayType(T.StringType(), True),
}


def _schema(spec: str) -> T.StructType:
    """A StructType from 'name type [not null]; ...' text, parsed without a Spark session."""
    fields = []
    for part in spec.split(";"):
        bits = part.split()
        nullable = "not" not in bits[2:]
        fields.append(T.StructField(bits[0], _TYPES[bits[1]], nullable))
    return T.StructType(fields)


FCT_HOLDINGS = _schema(
    "reference_date date; snapshot_created_at timestamp_ntz not null; snapshot_id string not null;"
    " party_id string not null; account_id string not null; institution_id string;"
    " institution_name string; product_family string not null; holding_key string not null;"
    " unit_price decimal(38,10); quantity decimal(38,10); gross_amount decimal(38,10);"
    " quantity_derived decimal(38,10); quantity_reported decimal(38,10); gross_amount_reported decimal(38,10);"
    " net_amount_reported decimal(38,10); currency string; n_investment_ids bigint;"
    " investment_ids array<string>; data_quality_flags array<string> not null"
)

DIM_HOLDING = _schema(
    "product_family string not null; holding_key string not null; holding_name string;"
    " isin_code string; issuer_cnpj string; debtor_cnpj string;"
    " debtor_name string; fund_cnpj string; ticker string;"
    " investment_type string; indexer string; pre_fixed_rate decimal(12,6);"
    " post_fixed_indexer_percentage decimal(12,6); issue_date date; due_date date;"
    " purchase_date date"
)

FCT_MOVEMENTS = _schema(
    "transaction_date date; ingested_at timestamp_ntz; party_id string not null;"
    " account_id string not null; institution_id string; institution_name string;"
    " product_family string not null; transaction_id string not null; holding_key string;"
    " investment_id string; movement_type string; transaction_type string;"
    " transaction_type_additional_info string; quantity decimal(38,10); gross_amount decimal(38,10);"
    " net_amount decimal(38,10); currency string; data_quality_flags array<string> not null"
)


# Facts are stored by customer, then time.
CLUSTERED_BY = {
    "fct_holdings": ("party_id", "snapshot_created_at", "snapshot_id"),
    "fct_movements": ("party_id", "transaction_date"),
}

# Column descriptions attached to the published tables in the catalog.
COLUMN_COMMENTS = {
    "fct_holdings": {
        "reference_date": "provider valuation date (least over the lots of the holding)",
        "snapshot_created_at": "start of the sync that delivered these figures",
        "holding_key": "natural key of the security, else the investment id",
        "unit_price": "quantity-weighted unit price of the admitted lots",
        "quantity": "resolved quantity: replayed, implied by gross and price, or reported",
        "gross_amount": "resolved quantity times unit price",
        "quantity_derived": "quantity replayed from de-duplicated movements over all time",
        "quantity_reported": "sum of the quantities the provider reported",
        "gross_amount_reported": "sum of the gross amounts the provider reported",
        "net_amount_reported": "sum of the net amounts the provider reported",
        "investment_ids": "admitted lot ids of the holding, sorted",
        "data_quality_flags": "subject:verdict flags, sorted and distinct; empty when clean",
    },
    "dim_holding": {
        "holding_key": "natural key of the security, else the investment id",
        "holding_name": "display name chosen per product family",
        "indexer": "latest indexer, with IPC-A written as IPCA",
        "purchase_date": "latest purchase date over all accounts; placeholders removed",
    },
    "fct_movements": {
        "holding_key": "greatest natural key the investment id of the movement ever had, else the id",
        "quantity": "units moved (quota quantity for funds)",
        "gross_amount": "gross value of the movement",
        "data_quality_flags": "transaction_date:missing, transaction_id:reissued",
    },
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project to exactly the declared columns and types, in order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def fct_holdings(holdings: DataFrame) -> DataFrame:
    """One row per sync, account, family and holding key; provider figures keep a ``_reported`` suffix."""
    h = holdings.select(
        "reference_date",
        "snapshot_created_at",
        "snapshot_id",
        "party_id",
        "account_id",
        "institution_id",
        "institution_name",
        "product_family",
        "holding_key",
        F.col("unit_price").cast(MEASURE).alias("unit_price"),
        F.col("quantity_resolved").cast(MEASURE).alias("quantity"),
        F.col("gross_resolved").cast(MEASURE).alias("gross_amount"),
        F.col("quantity_derived").cast(MEASURE).alias("quantity_derived"),
        F.col("quantity").cast(MEASURE).alias("quantity_reported"),
        F.col("gross_amount").cast(MEASURE).alias("gross_amount_reported"),
        F.col("net_amount").cast(MEASURE).alias("net_amount_reported"),
        "currency",
        "n_investment_ids",
        "investment_ids",
        F.col("flags").alias("data_quality_flags"),
    )
    return conform(h, FCT_HOLDINGS)


def _latest_present(value: Column) -> Column:
    """Latest non-NULL value by (snapshot_created_at, snapshot_id, investment_id)."""
    order = F.struct("snapshot_created_at", "snapshot_id", "investment_id")
    return F.max_by(value, F.when(value.isNotNull(), order))


def _only(families: tuple[str, ...], value: Column) -> Column:
    return F.when(F.col("product_family").isin(*families), value)


def dim_holding(lots: DataFrame) -> DataFrame:
    """Latest known descriptive attributes of each (product_family, holding_key) over admitted lots.

    No history is kept: across all accounts and syncs, the latest non-NULL
    value of each attribute wins. Values are the repaired ones. A widely held
    security is one hot key here; the aggregate combines map-side, so each
    task ships one partial row per key.
    """
    a = lots.where(F.col("admission") == "admit")
    fam = F.col("product_family")
    bct = (BANK, CREDIT, TREASURY)
    bc = (BANK, CREDIT)
    name = (
        F.when(fam == BANK, F.col("investment_type"))
        .when(fam == CREDIT, F.coalesce("debtor_name", "investment_type"))
        .when(fam == FUNDS, F.col("fund_name"))
        .when(fam == TREASURY, F.col("product_name"))
        .when(fam == VARIABLE, F.col("ticker"))
    )
    rate = lambda c: F.when(fam.isin(*bc), F.coalesce(f"detail_{c}", f"balances_{c}")).when(
        fam == TREASURY, F.col(f"detail_{c}")
    )
    attrs = {
        "holding_name": name,
        "isin_code": F.col("isin_code"),
        "issuer_cnpj": _only((BANK, CREDIT, VARIABLE), F.col("issuer_cnpj")),
        "debtor_cnpj": _only((CREDIT,), F.col("debtor_cnpj")),
        "debtor_name": _only((CREDIT,), F.col("debtor_name")),
        "fund_cnpj": _only((FUNDS,), F.col("fund_cnpj")),
        "ticker": _only((VARIABLE,), F.col("ticker")),
        "investment_type": _only(bc, F.col("investment_type")),
        "indexer": _only(bct, F.col("indexer")),
        "pre_fixed_rate": rate("pre_fixed_rate").cast(RATE),
        "post_fixed_indexer_percentage": rate("post_fixed_indexer_percentage").cast(RATE),
        "issue_date": _only(bc, F.col("issue_date")),
        "due_date": _only(bct, F.col("due_date")),
        "purchase_date": _only(bct, F.col("purchase_date")),
    }
    projected = a.select(
        "product_family",
        "holding_key",
        "snapshot_created_at",
        "snapshot_id",
        "investment_id",
        *[v.alias(k) for k, v in attrs.items()],
    )
    out = projected.groupBy("product_family", "holding_key").agg(
        *[_latest_present(F.col(k)).alias(k) for k in attrs]
    )
    return conform(out, DIM_HOLDING)


def fct_movements(survivors: DataFrame) -> DataFrame:
    """De-duplicated movements of all families, flagged for a missing date and for re-issue."""
    flags = flag_list(
        (F.col("transaction_date").isNull(), "transaction_date:missing"),
        (F.col("reissued"), "transaction_id:reissued"),
    )
    return conform(survivors.withColumn("data_quality_flags", flags), FCT_MOVEMENTS)


def latest_sync_rows(rows: DataFrame) -> DataFrame:
    """Rows of each account's latest sync per family (a family missing from the newest sync keeps its last one).

    The latest syncs come from an aggregate, so history is neither sorted nor kept by account.
    """
    series, sync = ["account_id", "product_family"], F.struct("snapshot_created_at", "snapshot_id")
    latest = rows.groupBy(*series).agg(F.max(sync).alias("_latest"))
    return rows.join(latest, series).where(sync == F.col("_latest")).drop("_latest")


def _scoped(df: DataFrame, parties: DataFrame | None) -> DataFrame:
    if parties is None:
        return df
    return df.join(parties.select("party_id").distinct(), "party_id", "left_semi")


def wealth_holdings(
    fct: DataFrame, dim: DataFrame, parties: DataFrame | None = None, ordered: bool = True
) -> DataFrame:
    """What each customer holds now, named and rounded for reading.

    ``parties`` (a DataFrame with ``party_id``) scopes the report before the
    latest-sync rank, so a customer export never ranks other customers' rows.
    Ordered by unrounded gross descending (NULLs last), then holding key.
    """
    cur = latest_sync_rows(_scoped(fct, parties))
    d = dim.select("product_family", "holding_key", "holding_name")
    j = cur.join(d, ["product_family", "holding_key"], "left")
    out = j.select(
        "party_id",
        "institution_name",
        "institution_id",
        "account_id",
        "product_family",
        "holding_name",
        "holding_key",
        F.round(F.col("unit_price").cast("double"), 4).alias("unit_price"),
        F.round(F.col("quantity").cast("double"), 6).alias("quantity"),
        F.round(F.col("gross_amount").cast("double"), 2).alias("gross_amount"),
        F.round(F.col("quantity_reported").cast("double"), 6).alias("quantity_reported"),
        F.round(F.col("gross_amount_reported").cast("double"), 2).alias("gross_amount_reported"),
        "currency",
        "reference_date",
        F.col("snapshot_created_at").alias("synced_at"),
        "data_quality_flags",
        F.col("gross_amount").alias("_gross"),
    )
    if ordered:
        out = out.orderBy(F.col("_gross").desc_nulls_last(), F.col("holding_key").asc_nulls_last())
    return out.drop("_gross")


def wealth_movements(
    movements: DataFrame, fct: DataFrame, dim: DataFrame, parties: DataFrame | None = None, ordered: bool = True
) -> DataFrame:
    """The movements behind each account's current holdings, named and rounded, by date then id."""
    cur = latest_sync_rows(_scoped(fct, parties)).select(
        "account_id", "product_family", "holding_key"
    ).distinct()
    mov = _scoped(movements, parties)
    j = mov.join(cur, ["account_id", "product_family", "holding_key"]).join(
        dim.select("product_family", "holding_key", "holding_name"), ["product_family", "holding_key"]
    )
    out = j.select(
        "party_id",
        "transaction_date",
        "institution_name",
        "institution_id",
        "account_id",
        "product_family",
        "holding_name",
        "holding_key",
        "movement_type",
        "transaction_type",
        "transaction_type_additional_info",
        F.round(F.col("quantity").cast("double"), 6).alias("quantity"),
        F.round(F.col("gross_amount").cast("double"), 2).alias("gross_amount"),
        F.round(F.col("net_amount").cast("double"), 2).alias("net_amount"),
        "currency",
        "transaction_id",
        "data_quality_flags",
    )
    if ordered:
        out = out.orderBy(F.col("transaction_date").asc_nulls_last(), F.col("transaction_id").asc_nulls_last())
    return out
