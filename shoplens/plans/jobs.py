"""End-to-end jobs that read the stored tables and write result tables or files.

Each job writes new versions of its targets under an output folder (see
``sources.storage``), so a rerun replaces what readers see atomically and a
stop half-way leaves the previous results visible.  Intermediate results that
several outputs share are written once and read back, which cuts the lineage
and avoids recomputing them per output.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import affinity as A
from shoplens.operators import cleaning, clickstream, customers, documents, reports, revenue, sales
from shoplens.session import new_run_dir
from shoplens.sources import files, storage
from shoplens.sources import tables as T
from shoplens.sources.schemas import KEYS, schema


def read_declared(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table read with its declared schema (no inference, stable types)."""
    return spark.read.schema(schema(name)).parquet(T.table_path(root, name))


# ---------------------------------------------------------------- batch analysis


@dataclass
class AnalysisOutputs:
    top_pairs: str
    baseline: str
    state_revenue: str


def spark_analysis_job(spark: SparkSession, root: str, out_dir: str, k_pairs: int = A.TOP_PAIRS,
                       k_states: int = revenue.TOP_STATES) -> DataFrame:
    """Raw sessions, users and orders to three headed CSV results: top co-viewed
    pairs, the affinity baseline and completed revenue by state (top states).

    Returns the state revenue file read back with its declared schema.
    """
    out = out_dir.rstrip("/")
    raw_sessions = read_declared(spark, root, T.SESSIONS).withColumn(
        "referrer", F.coalesce(F.col("referrer"), F.lit("direct")))
    # Orders lacking a transaction or user id are dropped, and repeats removed,
    # inside the revenue operator's single de-duplication of completed orders.
    orders = read_declared(spark, root, T.TRANSACTIONS)
    users = read_declared(spark, root, T.USERS)

    # Distinct multi-product sessions and their pair counts are written once and
    # shared by the pair file and the baseline file.
    sp = spark.read.parquet(storage.write_version(A.session_products(raw_sessions), f"{out}/_session_products"))
    cooc = spark.read.parquet(storage.write_version(A.cooccurrence_of(sp), f"{out}/product_cooccurrence"))
    files.write_result_csv(A.top_product_pairs(cooc, k_pairs), f"{out}/product_affinity")
    files.write_result_csv(A.baseline_of(sp, cooc), f"{out}/affinity_baseline")
    states = revenue.top_states(revenue.state_revenue(orders, users), k_states)
    files.write_result_csv(states, f"{out}/state_revenue")
    return files.read_result_csv(spark, f"{out}/state_revenue", files.STATE_REVENUE_CSV_SCHEMA)


# ---------------------------------------------------------------- document store


def document_store_load(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Build and write product, transaction and user documents and the daily
    category sales table; return the user documents' summaries."""
    out = out_dir.rstrip("/")
    products = read_declared(spark, root, T.PRODUCTS)
    cats = read_declared(spark, root, T.CATEGORIES)
    txns = read_declared(spark, root, T.TRANSACTIONS)
    users = read_declared(spark, root, T.USERS)

    prod_path = storage.write_version(documents.product_documents(products, cats), f"{out}/products")
    prod_docs = spark.read.parquet(prod_path)
    # Orders are de-duplicated once, stored, and shared by every output below.
    orders = spark.read.parquet(storage.write_version(cleaning.distinct_orders(txns), f"{out}/_orders"))
    storage.write_version(documents.transaction_documents(orders, prod_docs, already_distinct=True),
                          f"{out}/transactions")

    summary_path = storage.write_version(customers.user_lifetime_summary(orders, already_distinct=True),
                                         f"{out}/_user_summary")
    summary = spark.read.parquet(summary_path)
    tags = customers.segmentation_tags(summary, customers.segmentation_thresholds(summary))
    user_path = storage.write_version(customers.user_documents(users, summary, tags), f"{out}/users")
    storage.write_version(sales.daily_sales_by_category(orders, products, cats, already_distinct=True),
                          f"{out}/daily_sales_by_category")
    return spark.read.parquet(user_path)


# ---------------------------------------------------------------- clickstream store


def _place(uri: str) -> tuple[str, str]:
    """Host and path of a file; Spark writes the same local file with one slash or three."""
    parts = urlsplit(uri)
    return parts.netloc, unquote(parts.path)


# How Spark and Parquet word it when a file's own bytes are at fault.
DAMAGE = ("is not a Parquet file", "corrupt", "could not read footer", "could not read page", "can not read value",
          "expected magic number", "decodingexception", "invalid page header", "unexpected end", "eofexception",
          "could not skip", "snappy", "uncompress")


def _is_damaged(spark: SparkSession, path: str) -> bool:
    """Whether a file can't be read to its end because of what it holds; any other failure to read it stops the load."""
    rows = spark.read.schema(schema(T.SESSIONS)).option("ignoreCorruptFiles", "false").parquet(path)
    try:
        rows.agg(*(F.count(c) for c in rows.columns)).collect()
    except Exception as error:
        if any(sign.lower() in str(error).lower() for sign in DAMAGE):
            return True
        raise
    return False


def read_session_files(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, DataFrame]:
    """Stored session files read with the declared schema, and the rows read per file.

    Absent files are skipped.  A damaged file counts 0 rows, and none of its rows are
    used.  To find these, every file is read once in full and its rows are compared
    with the number that its footer states.  A file that falls short is read again on
    its own: a passing failure to read it leaves no sound file out.
    """
    present = [p for p in paths if storage.exists(spark, p)]
    counts_schema = "file_name string, rows_read bigint"
    if not present:
        return spark.createDataFrame([], schema(T.SESSIONS)), spark.createDataFrame([], counts_schema)
    lenient = spark.read.schema(schema(T.SESSIONS)).option("ignoreCorruptFiles", "true").parquet(*present)
    path = F.col("_metadata.file_path").alias("path")
    stated = {_place(r["path"]): r["count"] for r in lenient.groupBy(path).count().collect()}
    in_full = lenient.groupBy(path).agg(F.count("*").alias("rows"), *(F.count(c).alias(c) for c in lenient.columns))
    read = {_place(r["path"]): r["rows"] for r in in_full.collect()}
    found = [unquote(f) for f in lenient.inputFiles()]
    good = [f for f in found if read.get(_place(f), -1) == stated.get(_place(f), -2) or not _is_damaged(spark, f)]
    sessions = spark.read.schema(schema(T.SESSIONS)).parquet(*(present if len(good) == len(found) else good))
    # A file that was only read the second time has no count yet.
    late = [f for f in good if _place(f) not in stated]
    stated |= {_place(f): spark.read.schema(schema(T.SESSIONS)).parquet(f).count() for f in late}
    counts = [(f.rsplit("/", 1)[-1], stated[_place(f)] if f in set(good) else 0) for f in found]
    return sessions if good else lenient.limit(0), spark.createDataFrame(counts, counts_schema)


def clickstream_store_load(spark: SparkSession, session_paths: list[str], out_dir: str) -> DataFrame:
    """Store sessions for recent-first lookups by user and write per product and
    day metrics; return the metric rows."""
    out = out_dir.rstrip("/")
    sessions, counts = read_session_files(spark, session_paths)
    storage.write_version(counts, f"{out}/_load_counts")
    distinct = cleaning.distinct_sessions(sessions)
    files.write_clustered(distinct, f"{out}/user_sessions", "user_id", "start_time")
    stored = files.read_table(spark, f"{out}/user_sessions")
    metrics = clickstream.product_daily_metrics(stored, already_distinct=True)
    laid = metrics.repartitionByRange("product_id").sortWithinPartitions("product_id", "date")
    storage.write_version(laid, f"{out}/product_metrics")
    return files.read_table(spark, f"{out}/product_metrics")


# ---------------------------------------------------------------- report data


def visual_report_data(spark: SparkSession, root: str) -> DataFrame:
    """The data behind the four report charts, as tidy (chart, key, series, value) rows:
    state revenue in millions, labelled top pairs with the baseline expectation,
    the top-category revenue trend and the user segments."""
    txns, users = T.transactions(spark, root), T.users(spark, root)
    states = revenue.top_states(revenue.state_revenue(txns, users))
    region = reports.label_regions(states, reports.region_names(spark))
    state_rows = region.select(F.lit("state_revenue").alias("chart"), F.col("state").alias("key"),
                               F.col("region").alias("series"), F.col("revenue_m").alias("value"))

    # Charts share their sources: each is worked out once.
    run = new_run_dir(spark, "report_data")
    products = storage.computed_once(A.session_products(T.sessions(spark, root)), f"{run}/session_products")
    cooc = storage.computed_once(A.cooccurrence_of(products), f"{run}/pairs")
    pairs = reports.label_product_pairs(A.top_product_pairs(cooc), T.products(spark, root))
    pair_rows = pairs.select(F.lit("product_affinity"), F.col("pair_label"), F.lit("co_occurrence_count"),
                             F.col("co_occurrence_count").cast("double"))
    base_rows = A.baseline_of(products, cooc).select(
        F.lit("product_affinity"), F.lit("baseline"), F.lit("expected_count_per_pair"),
        F.col("expected_count_per_pair"))

    daily = storage.computed_once(
        sales.daily_sales_by_category(txns, T.products(spark, root), T.categories(spark, root)), f"{run}/daily_sales")
    trend = sales.category_revenue_trend(daily, sales.top_categories(daily))
    trend_rows = trend.select(F.lit("category_trend"), F.col("date").cast("string"), F.col("category_name"),
                              F.col("rolling_mean"))

    summary = storage.computed_once(customers.user_lifetime_summary(txns), f"{run}/summary")
    seg = reports.report_labels(customers.segment_summary(
        customers.segmentation_tags(summary, customers.segmentation_thresholds(summary))))
    seg_rows = seg.select(F.lit("user_segments"), F.col("segment_title"), F.lit("user_count"),
                          F.col("user_count").cast("double"))
    seg_spend = seg.select(F.lit("user_segments"), F.col("segment_title"), F.lit("avg_spend"), F.col("avg_spend"))

    parts = [state_rows, pair_rows, base_rows, trend_rows, seg_rows, seg_spend]
    cols = ["chart", "key", "series", "value"]
    out = parts[0].toDF(*cols)
    for p in parts[1:]:
        out = out.unionByName(p.toDF(*cols))
    return out


# ---------------------------------------------------------------- reconciliation


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows and distinct non-null keys per table, to reconcile a load."""
    parts = []
    for name in T.ALL:
        key = KEYS[name]
        df = T.read(spark, root, name).select(key)
        parts.append(df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"),
                            F.count_distinct(key).alias("distinct_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_COUNTS_SQL = """
SELECT 'shop_categories' AS table_name, count(*) AS row_count, count(DISTINCT category_id) AS distinct_keys
  FROM shop_categories
UNION ALL SELECT 'shop_products', count(*), count(DISTINCT product_id) FROM shop_products
UNION ALL SELECT 'shop_users', count(*), count(DISTINCT user_id) FROM shop_users
UNION ALL SELECT 'web_sessions', count(*), count(DISTINCT session_id) FROM web_sessions
UNION ALL SELECT 'shop_transactions', count(*), count(DISTINCT transaction_id) FROM shop_transactions
UNION ALL SELECT 'page_events', count(*), count(DISTINCT event_id) FROM page_events
"""
