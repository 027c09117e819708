"""Cleaning the raw 15-column transaction export and refilling its missing revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.functions.dates import with_resolved_date
from saleslake.functions.numbers import decimal_text, integer_text, money
from saleslake.functions.text import na_to_null, settle, strip_or_null
from saleslake.session import saved

TXN_COLUMNS = (
    "transaction_id", "transaction_timestamp", "order_id", "customer_full_name",
    "customer_country", "product_name", "sales_channel", "payment_method", "currency_code",
    "unit_price", "quantity", "discount_amount", "tax_amount", "shipping_amount", "revenue",
)
TEXT_COLUMNS = ("transaction_id", "order_id", "customer_full_name", "customer_country",
                "product_name", "sales_channel", "payment_method", "currency_code")
MONEY_COLUMNS = {"unit_price": 12, "discount_amount": 12, "tax_amount": 12,
                 "shipping_amount": 12, "revenue": 14}
NUMERIC_COLUMNS = ("unit_price", "quantity", "discount_amount", "tax_amount", "shipping_amount", "revenue")
POSITION = ("src_file", "src_line")
REVENUE_SCHEMA = ("transaction_id string, transaction_timestamp timestamp_ntz, order_id string, "
                  "customer_full_name string, customer_country string, product_name string, sales_channel string, "
                  "payment_method string, currency_code string, unit_price decimal(12,2), quantity int, "
                  "discount_amount decimal(12,2), tax_amount decimal(12,2), shipping_amount decimal(12,2), "
                  "revenue decimal(14,2)")


def drop_repeated_lines(txn: DataFrame) -> DataFrame:
    """One row per distinct line over all columns (a null equals a null).

    A hash aggregate on the whole row, with map-side combining, so a line delivered
    many times collapses before the shuffle.
    """
    return txn.distinct()


def _clean_text(c: str) -> F.Column:
    return strip_or_null(na_to_null(c))


def restore_spelling(df: DataFrame, column: str = "product_name", names: DataFrame | None = None) -> DataFrame:
    """Replace each name by the most frequent spelling sharing its lower-cased form.

    Ties go to the smallest spelling by code point. Spellings are counted over
    ``names`` (one trimmed name per row; ``df`` itself by default) with partial
    aggregation, so a hot name never gathers its rows in one task. The spelling table is
    written first: the join back is planned from its measured size, and the rows of ``df``
    move only if it is too large for every executor.
    """
    key = F.lower(F.col(column))
    source = names if names is not None else df.select(column)
    counts = (source.filter(F.col(column).isNotNull())
              .groupBy(F.lower(F.col(column)).alias("_key"), F.col(column).alias("_spelling")).count())
    best = saved(counts.groupBy("_key").agg(
        F.min_by(F.col("_spelling"), F.struct(-F.col("count"), F.col("_spelling"))).alias("_best")), "spellings")
    return (df.withColumn("_key", key).join(best, "_key", "left")
            .withColumn(column, F.col("_best")).drop("_key", "_best"))


def clean_transactions_frame(txn: DataFrame, restore_names: bool = True,
                             columns: tuple[str, ...] | None = None, repeats: bool = False) -> DataFrame:
    """Typed rows of the export: trimmed text, day-first timestamps, strict numbers.

    Repeated identical lines count once; NA tokens and empty text are null; countries
    are title-cased; product names take their most frequent spelling; money is rounded
    half to even at 2 places and kept only when the whole text is a decimal number.
    With ``restore_names=False`` product names keep their trimmed spelling (for jobs
    that count spellings incrementally). With ``columns`` only those are read, parsed and
    returned, after dropping lines that repeat a file position; such lines are copies. With
    ``repeats`` the copies stay, which saves moving every line for callers that keep one line
    of many anyway; product spellings still count them once.
    """
    if columns:
        return _clean_columns(txn, columns, restore_names)
    lines = (txn if repeats else drop_repeated_lines(txn)).withColumn("src_line", F.col("src_line").cast("long"))
    return clean_lines(lines, POSITION, restore_names, txn.select("product_name", *POSITION).distinct())


def clean_lines(lines: DataFrame, kept: tuple[str, ...], restore_names: bool = True,
                named: DataFrame | None = None) -> DataFrame:
    """Every one of ``lines`` cleaned, repeated ones included, with its ``kept`` columns unchanged.

    Product spellings are counted over ``named``, by default ``lines``.
    """
    rows = with_resolved_date(lines, na_to_null("transaction_timestamp"), "_ts", dayfirst=True, keep_time=True)
    cleaned = rows.select(
        *[_clean_text(c).alias(c) for c in TEXT_COLUMNS],
        F.col("_ts").alias("transaction_timestamp"),
        *[money(decimal_text(na_to_null(c)), p).alias(c) for c, p in MONEY_COLUMNS.items()],
        integer_text(na_to_null("quantity")).try_cast("int").alias("quantity"),
        *kept,
    )
    cleaned = settle(cleaned, [c for c in cleaned.columns if c not in kept])
    cleaned = cleaned.withColumn("customer_country", F.initcap(F.col("customer_country")))
    if restore_names:
        names = (lines if named is None else named).select(_clean_text("product_name").alias("product_name"))
        cleaned = restore_spelling(cleaned, names=names)
    return cleaned.select(*TXN_COLUMNS, F.col("transaction_id").isNull().alias("id_missing"), *kept)


def _clean_columns(txn: DataFrame, columns: tuple[str, ...], restore_names: bool) -> DataFrame:
    """The named columns of the cleaned export."""
    lines = drop_repeated_lines(txn.select(*columns, *POSITION))
    rows = lines
    if "transaction_timestamp" in columns:
        rows = with_resolved_date(lines, na_to_null("transaction_timestamp"), "_ts", dayfirst=True, keep_time=True)

    def parsed(c: str) -> F.Column:
        if c == "transaction_timestamp":
            return F.col("_ts")
        if c in MONEY_COLUMNS:
            return money(decimal_text(na_to_null(c)), MONEY_COLUMNS[c])
        if c == "quantity":
            return integer_text(na_to_null(c)).try_cast("int")
        return F.initcap(_clean_text(c)) if c == "customer_country" else _clean_text(c)

    cleaned = settle(rows.select(*[parsed(c).alias(c) for c in columns]), list(columns))
    if restore_names and "product_name" in columns:
        names = txn.select("product_name", *POSITION).distinct()
        cleaned = restore_spelling(cleaned, names=names.select(_clean_text("product_name").alias("product_name")))
    return cleaned.select(*columns)


def formula_revenue() -> F.Column:
    """unit_price x quantity - discount + tax + shipping, exact in decimals."""
    return (F.col("unit_price") * F.col("quantity") - F.col("discount_amount")
            + F.col("tax_amount") + F.col("shipping_amount"))


def with_recovery(clean: DataFrame) -> DataFrame:
    """Adds ``_missing``, ``_recoverable`` and ``_recovered`` (null unless recovered)."""
    parts = [F.col(c).isNotNull() for c in ("unit_price", "quantity", "discount_amount",
                                            "tax_amount", "shipping_amount")]
    all_parts = parts[0]
    for p in parts[1:]:
        all_parts = all_parts & p
    missing = F.col("revenue").isNull()
    return clean.withColumns({
        "_missing": missing,
        "_recoverable": missing & all_parts,
        "_recovered": F.when(missing & all_parts, formula_revenue()),
    })


def loadable_rows(clean: DataFrame) -> DataFrame:
    """Cleaned rows with missing revenue refilled from its parts where it fits the revenue table,
    and ``valid``: whether id, time and revenue are all there."""
    refilled = F.coalesce("revenue", F.col("_recovered").try_cast(f"decimal({MONEY_COLUMNS['revenue']},2)"))
    needed = [F.col(c).isNotNull() for c in ("transaction_id", "transaction_timestamp", "revenue")]
    return (with_recovery(clean).withColumn("revenue", refilled)
            .select(*TXN_COLUMNS, *POSITION, (needed[0] & needed[1] & needed[2]).alias("valid")))


def latest_versions(clean: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Per id, the row at the greatest file position; rows without an id are left out."""
    cols = [c for c in clean.columns if c not in (key, "id_missing")]
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in POSITION]))
    out = clean.filter(F.col(key).isNotNull()).groupBy(key).agg(latest.alias("_v"))
    return out.select(key, *[F.col(f"_v.{c}").alias(c) for c in cols])
