"""Wide-column cell tables: sessions and product metrics as (row_key, family,
qualifier, value) cells, their merge rule and the way back to typed rows.

The long cell layout is an interchange format for key-value stores that sort
by row key; typed analysis stays on the nested session table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import MAX_LONG, iso_seconds, reversed_millis
from shoplens.operators.cleaning import distinct_sessions

CELL = "struct<family:string,qualifier:string,value:string>"
VIEW_PAYLOAD = "duration int, product_id string, category_id string"
CART_PAYLOAD = "quantity int, price decimal(18,2)"
_JSON_KEEP_NULLS = {"ignoreNullFields": "false"}


def session_row_key(user_col: str = "user_id", start_col: str = "start_time"):
    """user_id (empty if null) + '|' + reversed start milliseconds: newest first per user."""
    return F.concat(F.coalesce(F.col(user_col), F.lit("")), F.lit("|"), reversed_millis(start_col).cast("string"))


def _cell(family: str, qualifier, value):
    q = F.lit(qualifier) if isinstance(qualifier, str) else qualifier
    return F.struct(F.lit(family).alias("family"), q.alias("qualifier"), value.alias("value"))


def _text(c):
    return F.coalesce(c.cast("string"), F.lit(""))


def sessions_to_cells(sessions: DataFrame) -> DataFrame:
    """Flatten each session into session, geo, device and activity cells.

    Sessions are dealt out by row key while they are still compact, so that merging the
    many cells of a key afterwards moves no cell.
    """
    s = distinct_sessions(sessions.withColumn("row_key", session_row_key()).repartition("row_key"))
    fixed = [
        _cell("session", "session_id", _text(F.col("session_id"))),
        _cell("session", "duration_seconds", _text(F.col("duration_seconds"))),
        _cell("session", "conversion_status", _text(F.col("conversion_status"))),
        _cell("session", "referrer", F.coalesce(F.col("referrer"), F.lit("direct"))),
        _cell("session", "start_time", _text(iso_seconds("start_time"))),
        _cell("session", "end_time", _text(iso_seconds("end_time"))),
        *[_cell("geo", f, _text(F.col(f"geo_data.{f}"))) for f in ("city", "state", "country", "ip_address")],
        *[_cell("device", f, _text(F.col(f"device_profile.{f}"))) for f in ("type", "os", "browser")],
    ]
    views = F.transform(
        F.coalesce(F.col("page_views"), F.array().cast("array<struct<timestamp:timestamp,page_type:string,"
                                                       "product_id:string,category_id:string,view_duration:int>>")),
        lambda v, i: _cell(
            "activity",
            F.concat(F.lit("pv_"), reversed_millis(v["timestamp"]).cast("string"), F.lit("_"), v["page_type"],
                     F.lit("_"), F.format_string("%03d", i)),
            F.to_json(F.struct(v["view_duration"].alias("duration"), v["product_id"].alias("product_id"),
                               v["category_id"].alias("category_id")), _JSON_KEEP_NULLS),
        ),
    )
    carts = F.transform(
        F.map_entries(F.coalesce(F.col("cart_contents"),
                                 F.create_map().cast("map<string,struct<quantity:int,price:decimal(18,2)>>"))),
        lambda e: _cell(
            "activity", F.concat(F.lit("cart_"), e["key"]),
            F.to_json(F.struct(e["value"]["quantity"].alias("quantity"), e["value"]["price"].alias("price")),
                      _JSON_KEEP_NULLS),
        ),
    )
    cells = F.concat(F.array(*fixed), views, carts)
    return s.select("session_id", "row_key", F.inline(cells)).select(
        "session_id", "row_key", "family", "qualifier", "value"
    )


def upsert_cells(cells: DataFrame, order_col: str = "session_id") -> DataFrame:
    """Merge writes sharing (row_key, family, qualifier): the last write in
    ``order_col`` order wins.  Re-applying the same writes gives the same cells.
    """
    return cells.groupBy("row_key", "family", "qualifier").agg(
        F.max_by("value", F.col(order_col)).alias("value")
    )


def cells_to_sessions(cells: DataFrame) -> DataFrame:
    """Rebuild page views and cart per row key from activity cells.

    Qualifiers 'pv_<reversed ms>_<page type>_<seq>' are parsed leniently: under
    four parts gives type 'unknown' with time and seq 0, a non-integer part
    gives 0, an empty type gives 'unknown'.  A payload that is not JSON gives
    null fields.  Views are ordered by view time, then seq; views with no
    valid time sort last.
    """
    # Other cells only tell that their row key exists, so they go along without their contents.
    activity = F.col("family") == "activity"
    act = cells.select(*[c for c in cells.columns if c in ("session_id", "row_key")],
                       *[F.when(activity, F.col(c)).alias(c) for c in ("family", "qualifier", "value")])
    if "session_id" in cells.columns:
        act = upsert_cells(act)
    q = F.col("qualifier")
    parts = F.split(q, "_")
    n = F.size(parts)
    ok = n >= 4
    ms = F.when(ok, F.coalesce(F.get(parts, 1).try_cast("long"), F.lit(0))).otherwise(F.lit(0)).cast("long")
    seq = F.when(ok, F.coalesce(F.get(parts, n - 1).try_cast("int"), F.lit(0))).otherwise(F.lit(0)).cast("int")
    middle = F.array_join(F.slice(parts, 3, F.greatest(n - 3, F.lit(0))), "_")
    ptype = F.when(ok & (F.coalesce(middle, F.lit("")) != ""), middle).otherwise(F.lit("unknown"))
    # A millisecond value outside the timestamp range (for example the 0 of a
    # malformed qualifier) has no view time.
    millis = F.lit(MAX_LONG).cast("long") - ms
    in_range = (ms > 0) & (millis <= F.lit(253402300799999)) & (millis >= F.lit(-62135596800000))
    view_time = F.when(in_range, F.timestamp_millis(F.when(in_range, millis).otherwise(F.lit(0))))
    payload = F.from_json(F.col("value"), VIEW_PAYLOAD)
    view = F.struct(
        view_time.isNull().alias("_late"), view_time.alias("view_time"), seq.alias("seq"),
        ptype.alias("page_type"), payload["product_id"].alias("product_id"),
        payload["category_id"].alias("category_id"), payload["duration"].alias("duration"),
    )
    cart_payload = F.from_json(F.col("value"), CART_PAYLOAD)
    entry = F.struct(F.substring(q, 6, 1 << 30).alias("k"),
                     F.struct(cart_payload["quantity"].alias("quantity"), cart_payload["price"].alias("price")).alias("v"))
    keyed = F.col("row_key").isNotNull()
    rows = act.select("row_key", F.when(keyed & q.startswith("pv_"), view).alias("view"),
                      F.when(keyed & q.startswith("cart_"), entry).alias("entry"))
    # collect_list passes over nulls, so a key without views or cart cells gets empty ones.
    rows = rows.groupBy("row_key").agg(F.array_sort(F.collect_list("view")).alias("views"), F.collect_list("entry").alias("cart"))
    return rows.select(
        "row_key",
        F.transform("views", lambda e: F.struct(e["view_time"].alias("view_time"), e["page_type"].alias("page_type"),
                                                e["seq"].alias("seq"), e["product_id"].alias("product_id"),
                                                e["category_id"].alias("category_id"),
                                                e["duration"].alias("duration"))).alias("page_views"),
        F.map_from_entries("cart").alias("cart"),
    )


def product_metrics_to_cells(metrics: DataFrame) -> DataFrame:
    """Four 'daily' cells (views, carts, purchases, conversion_rate) per product and day."""
    keyed = metrics.select(
        F.concat(F.col("product_id"), F.lit("|"), F.date_format("date", "yyyyMMdd")).alias("row_key"),
        *[F.col(c).cast("string").alias(c) for c in ("views", "carts", "purchases", "conversion_rate")],
    )
    return keyed.unpivot("row_key", ["views", "carts", "purchases", "conversion_rate"], "qualifier", "value").select(
        "row_key", F.lit("daily").alias("family"), "qualifier", "value"
    )
