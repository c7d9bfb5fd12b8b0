"""Display labels for the report charts (state names, short product names,
pair labels, segment titles)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import short_name

# US state, district and territory codes with their names, as shown on the
# state revenue chart; any other code is shown as stored.
STATE_NAMES = {
    "AL": "Alabama", "AK": "Alaska", "AZ": "Arizona", "AR": "Arkansas",
    "CA": "California", "CO": "Colorado", "CT": "Connecticut", "DE": "Delaware",
    "FL": "Florida", "GA": "Georgia", "HI": "Hawaii", "ID": "Idaho",
    "IL": "Illinois", "IN": "Indiana", "IA": "Iowa", "KS": "Kansas",
    "KY": "Kentucky", "LA": "Louisiana", "ME": "Maine", "MD": "Maryland",
    "MA": "Massachusetts", "MI": "Michigan", "MN": "Minnesota",
    "MS": "Mississippi", "MO": "Missouri", "MT": "Montana", "NE": "Nebraska",
    "NV": "Nevada", "NH": "New Hampshire", "NJ": "New Jersey",
    "NM": "New Mexico", "NY": "New York", "NC": "North Carolina",
    "ND": "North Dakota", "OH": "Ohio", "OK": "Oklahoma", "OR": "Oregon",
    "PA": "Pennsylvania", "RI": "Rhode Island", "SC": "South Carolina",
    "SD": "South Dakota", "TN": "Tennessee", "TX": "Texas", "UT": "Utah",
    "VT": "Vermont", "VA": "Virginia", "WA": "Washington",
    "WV": "West Virginia", "WI": "Wisconsin", "WY": "Wyoming",
    "DC": "District of Columbia", "PR": "Puerto Rico", "GU": "Guam",
    "AS": "American Samoa", "VI": "U.S. Virgin Islands",
    "MP": "Northern Mariana Islands",
}


def region_names(spark: SparkSession, mapping: dict[str, str] | None = None) -> DataFrame:
    """The code -> name mapping as a small two-column frame."""
    m = STATE_NAMES if mapping is None else mapping
    return spark.createDataFrame(sorted(m.items()), "code string, name string")


def label_regions(states: DataFrame, regions: DataFrame) -> DataFrame:
    """State rows with a region name (the code itself when unmapped) and revenue in millions."""
    r = regions.select(F.col("code").alias("_code"), F.col("name").alias("_name"))
    j = states.join(F.broadcast(r), states["state"] == r["_code"], "left")
    return j.select(
        "state",
        F.when(F.col("state").isNull(), F.lit(None).cast("string")).otherwise(F.coalesce("_name", "state")).alias("region"),
        "total_revenue",
        (F.col("total_revenue").cast("double") / 1000000.0).alias("revenue_m"),
    )


def label_product_pairs(top_pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Top pairs with short display names for both products and a stacked label.

    ``top_pairs`` holds at most k rows, so the product names are joined to it
    (product table streamed, the small top list broadcast).
    """
    names = products.select(
        "product_id", short_name(F.coalesce(F.col("name"), F.lit("Unknown"))).alias("_short")
    )
    ids = top_pairs.select(F.explode(F.array("product_a", "product_b")).alias("product_id")).distinct()
    wanted = names.join(F.broadcast(ids), "product_id", "left_semi")
    a = wanted.select(F.col("product_id").alias("product_a"), F.col("_short").alias("_na"))
    b = wanted.select(F.col("product_id").alias("product_b"), F.col("_short").alias("_nb"))
    j = top_pairs.join(a, "product_a", "left").join(b, "product_b", "left")
    name_a = F.coalesce("_na", "product_a")
    name_b = F.coalesce("_nb", "product_b")
    return j.select(
        "rank", "product_a", "product_b", "co_occurrence_count", name_a.alias("name_a"), name_b.alias("name_b"),
        F.concat(name_a, F.lit("\n+\n"), name_b).alias("pair_label"),
    )


def report_labels(summary: DataFrame) -> DataFrame:
    """Segment rows with a display title: 'high_value' -> 'High Value'."""
    return summary.select(
        "tag", F.initcap(F.regexp_replace("tag", "_", " ")).alias("segment_title"), "user_count", "avg_spend"
    )
