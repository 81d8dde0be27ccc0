"""Cleaning of the raw inventory and sales sheets.

Cleaning is one projection per table plus one deduplication.  Deduplication
is written as an aggregation (`min_by` / `dropDuplicates`), which Spark
combines map-side, so a code typed many times, or a load batch delivered
twice, does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockplan.functions.parsing import coerce_long, coerce_money, parse_timestamp, strip_text

INVENTORY_REQUIRED = ("sku", "product", "current_stock", "minimum_stock", "last_update_date")
SALES_REQUIRED = ("product_code", "units_sold", "sale_date", "invoice_id")
SALES_MONEY = ("gross_value", "discount", "subtotal", "tax_charge", "total")

# Spreadsheet headers and the column names used throughout the package.
HEADER_ALIASES = {
    "SKU": "sku",
    "Product": "product",
    "Current Stock": "current_stock",
    "Minimum Stock": "minimum_stock",
    "Last Update Date": "last_update_date",
    "Product Code (SKU)": "product_code",
    "Units Sold": "units_sold",
    "Date": "sale_date",
    "Invoice ID": "invoice_id",
    "Gross Value": "gross_value",
    "Discount": "discount",
    "Subtotal": "subtotal",
    "Tax Charge": "tax_charge",
    "Tax Retention": "tax_retention",
    "Total": "total",
    "Product Name": "product_name",
    "Customer ID": "customer_id",
    "Customer Name": "customer_name",
}


def require_columns(df: DataFrame, names) -> None:
    """Raise ValueError naming every required column that is missing.  Starts no job."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim header names and map spreadsheet headers to package names."""
    renamed = {}
    for name in df.columns:
        trimmed = name.strip()
        target = HEADER_ALIASES.get(trimmed, trimmed)
        if target != name:
            renamed[name] = target
    return df.withColumnsRenamed(renamed) if renamed else df


def _row_id(df: DataFrame) -> Column:
    # Sheets exported with a row number keep it; otherwise the scan order stands in.
    if "row_no" in df.columns:
        return F.col("row_no").cast("bigint")
    return F.monotonically_increasing_id()


def clean_inventory(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed inventory, first row per SKU.

    Counts are truncated toward zero and unreadable counts become 0; dates
    take the first format that fits.  SKUs compare as exact text; NULL SKUs
    count as one value.  Extra sheet columns pass through.
    """
    df = normalize_headers(raw)
    require_columns(df, INVENTORY_REQUIRED)
    extra = [c for c in df.columns if c not in INVENTORY_REQUIRED and c not in ("row_no", "row_id")]
    # Trim each typed cell once in its own projection; the parsers read the trimmed text.
    trimmed = df.select(
        _row_id(df).alias("row_id"), "sku", "product", *[F.col(c) for c in extra],
        *[strip_text(F.col(c).cast("string")).alias("_t_" + c)
          for c in ("current_stock", "minimum_stock", "last_update_date")])
    typed = trimmed.select(
        "row_id",
        F.col("sku").cast("string").alias("sku"),
        F.col("product").cast("string").alias("product"),
        coerce_long("_t_current_stock", trimmed=True).alias("current_stock"),
        coerce_long("_t_minimum_stock", trimmed=True).alias("minimum_stock"),
        parse_timestamp("_t_last_update_date", trimmed=True).alias("last_update"),
        *[F.col(c) for c in extra],
    )
    return dedupe_inventory(typed) if dedupe else typed


def dedupe_inventory(inventory: DataFrame, order_by: str = "row_id") -> DataFrame:
    """Keep the first row of each SKU by `order_by`.

    Written as a grouped `min_by` rather than a window so a SKU typed
    thousands of times is reduced map-side before the shuffle.
    """
    cols = inventory.columns
    first = inventory.groupBy("sku").agg(F.min_by(F.struct(*cols), F.col(order_by)).alias("r"))
    return first.select(*[F.col("r." + c).alias(c) for c in cols])


def clean_sales(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed invoice lines with calendar fields.

    Units and tax retention are whole numbers truncated toward zero, money is
    decimal(18,2) to the cent; unreadable values become 0, an unreadable
    invoice id becomes NULL.  Re-delivered copies of a line (same row number)
    count once when `dedupe` is set.  Lines are never merged otherwise.
    """
    df = normalize_headers(raw)
    require_columns(df, SALES_REQUIRED)

    def opt(name: str) -> Column:
        return F.col(name) if name in df.columns else F.lit(None).cast("string")

    texts = ("units_sold", "sale_date", "invoice_id", *SALES_MONEY, "tax_retention")
    # Trim each typed cell once in its own projection; the parsers read the trimmed text.
    trimmed = df.select(
        _row_id(df).alias("row_id"), F.col("product_code").cast("string").alias("sku"),
        opt("product_name").alias("product_name"), opt("customer_id").alias("customer_id"),
        opt("customer_name").alias("customer_name"),
        (F.col("loaded_at").cast("timestamp_ntz") if "loaded_at" in df.columns
         else F.lit(None).cast("timestamp_ntz")).alias("loaded_at"),
        *[strip_text(opt(c).cast("string")).alias("_t_" + c) for c in texts])
    typed = trimmed.select(
        "row_id", "sku",
        coerce_long("_t_units_sold", trimmed=True).alias("units_sold"),
        parse_timestamp("_t_sale_date", trimmed=True).alias("sale_ts"),
        coerce_long("_t_invoice_id", default=None, trimmed=True).alias("invoice_id"),
        *[coerce_money("_t_" + c, trimmed=True).alias(c) for c in SALES_MONEY[:4]],
        coerce_long("_t_tax_retention", trimmed=True).alias("tax_retention"),
        coerce_money("_t_total", trimmed=True).alias("total"),
        "product_name", "customer_id", "customer_name", "loaded_at",
    )
    typed = add_calendar(typed)
    return dedupe_lines(typed) if dedupe else typed


def with_faults(raw: DataFrame) -> DataFrame:
    """Raw invoice lines with `reasons`: what cleaning could not read as meant (empty when nothing).

    'code' (no product code), 'units', 'date', 'invoice' and 'total' (missing
    or unreadable), and 'future date' (sold after it was loaded, as when day
    and month are swapped).  Returns, fractions and unlisted codes are no faults.
    """
    raw = normalize_headers(raw)
    require_columns(raw, (*SALES_REQUIRED, "total", "loaded_at"))
    sold = parse_timestamp("sale_date")
    faults = {
        "code": F.coalesce(strip_text("product_code"), F.lit("")) == "",
        "units": coerce_long("units_sold", default=None).isNull(),
        "date": sold.isNull(),
        "future date": sold > F.col("loaded_at").cast("timestamp_ntz"),
        "invoice": coerce_long("invoice_id", default=None).isNull(),
        "total": coerce_money("total", default=None).isNull(),
    }
    return raw.withColumn("reasons", F.array_compact(F.array(*[F.when(fault, name) for name, fault in faults.items()])))


def dedupe_lines(sales: DataFrame, whole: bool = False) -> DataFrame:
    """One row per row_id.  Copies are exact, so any copy may stand for the line.

    `whole` suits jobs that store every column.  Spark sorts such wide rows to
    find copies; they are dealt out first, so that they are sorted only once.
    """
    return (sales.repartition("row_id") if whole else sales).dropDuplicates(["row_id"])


def dedupe_by_month(sales: DataFrame, shares: int = 16) -> DataFrame:
    """One row per row_id, dealt out by month of sale and then by share of the month.

    Copies are exact and so lie in the same month.  A table split by year and month
    can be written from this as it is, without another shuffle or sort.
    """
    by = ["year", "month", "_share"]
    dealt = sales.withColumn("_share", F.pmod("row_id", F.lit(shares))).repartition(*by)
    return dealt.dropDuplicates([*by, "row_id"]).drop("_share")


def add_calendar(sales: DataFrame) -> DataFrame:
    """Calendar year and month of the sale and its ISO week (2023-01-01 is week 52)."""
    return sales.withColumns({
        "year": F.year("sale_ts"),
        "month": F.month("sale_ts"),
        "week": F.weekofyear("sale_ts"),
    })


def dates_once(typed: DataFrame) -> DataFrame:
    """The same lines, for a filter on `sale_ts`: each date text is then read once.

    Spark moves a filter below the typing and repeats the whole reading of the text in each of its
    conditions.  It doesn't move one below an explode.
    """
    return typed.withColumn("sale_ts", F.explode(F.array("sale_ts")))


def history(sales: DataFrame, as_of: str | None = None, start: str | None = None) -> DataFrame:
    """Lines usable for demand: known SKU and sale time, before `as_of` and from `start`."""
    cond = F.col("sku").isNotNull() & F.col("sale_ts").isNotNull()
    if as_of is not None:
        cond = cond & (F.col("sale_ts") < F.lit(as_of).cast("timestamp_ntz"))
    if start is not None:
        cond = cond & (F.col("sale_ts") >= F.lit(start).cast("timestamp_ntz"))
    return sales.where(cond)


def filter_sales(sales: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Lines with start <= sale_ts <= end; either bound may be open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("sale_ts") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (F.col("sale_ts") <= F.lit(end).cast("timestamp_ntz"))
    return sales.where(cond)


def _quality_counts(grouped: DataFrame, source: str) -> DataFrame:
    return (grouped.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("raw_rows"),
                        F.count(F.lit(1)).alias("rows_kept"),
                        F.count_if(F.col("bad_date")).alias("unparsed_dates"))
            .select(F.lit(source).alias("source"), "raw_rows", "rows_kept",
                    (F.col("raw_rows") - F.col("rows_kept")).alias("duplicate_rows"), "unparsed_dates"))


def inventory_counts(raw_inventory: DataFrame) -> DataFrame:
    """Rows read, kept (first per SKU), surplus duplicates and kept rows without a date."""
    grouped = (clean_inventory(raw_inventory, dedupe=False)
               .groupBy("sku")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.min_by(F.col("last_update").isNull(), F.col("row_id")).alias("bad_date")))
    return _quality_counts(grouped, "inventory")


def sales_counts(raw_sales: DataFrame) -> DataFrame:
    """Lines read, kept (one per row number), re-delivered copies and kept lines without a date."""
    grouped = (clean_sales(raw_sales, dedupe=False)
               .groupBy("row_id")
               .agg(F.count(F.lit(1)).alias("n"), F.first(F.col("sale_ts").isNull()).alias("bad_date")))
    return _quality_counts(grouped, "sales")


def cleaning_counts(raw_inventory: DataFrame, raw_sales: DataFrame) -> DataFrame:
    """Data-quality counts of both sheets, one row per source.

    Each source is grouped once by its deduplication key and then summed, so
    the counts follow the same rule the loaders apply.
    """
    return inventory_counts(raw_inventory).unionByName(sales_counts(raw_sales))
