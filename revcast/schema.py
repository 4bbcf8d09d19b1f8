"""Column layouts of the daily channel extracts and of the tables built from them."""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 columns of a headed daily extract, in delivery order, with their types.
EXTRACT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("channel_id", T.StringType()),
    ("datestamp", T.StringType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("day", T.IntegerType()),
    ("views", T.LongType()),
    ("likes", T.LongType()),
    ("dislikes", T.LongType()),
    ("comments", T.LongType()),
    ("monetized_playbacks", T.LongType()),
    ("impressions", T.LongType()),
    ("shares", T.LongType()),
    ("estimated_minutes_watched", T.LongType()),
    ("average_view_duration", T.DoubleType()),
    ("average_view_percentage", T.DoubleType()),
    ("annotation_click_through_rate", T.DoubleType()),
    ("annotation_close_rate", T.DoubleType()),
    ("annotation_clicks", T.LongType()),
    ("annotation_impressions", T.LongType()),
    ("subscribers_gained", T.LongType()),
    ("subscribers_lost", T.LongType()),
    ("favorites_added", T.LongType()),
    ("favorites_removed", T.LongType()),
    ("uniques", T.LongType()),
    ("gross_revenue", T.DoubleType()),
    ("impression_based_cpm", T.DoubleType()),
    ("owner_id", T.LongType()),
    ("received_at", T.TimestampType()),
]

EXTRACT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EXTRACT_COLUMNS])
EXTRACT_NAMES = [n for n, _ in EXTRACT_COLUMNS]

# A headerless extract carries the same columns, named by position.
POSITIONAL_NAMES = [f"V{i}" for i in range(1, len(EXTRACT_COLUMNS) + 1)]
POSITIONAL_SCHEMA = T.StructType(
    [T.StructField(p, t, True) for p, (_, t) in zip(POSITIONAL_NAMES, EXTRACT_COLUMNS)]
)

CONTENT_OWNER_SCHEMA = T.StructType(
    [
        T.StructField("owner_id", T.LongType(), True),
        T.StructField("owner_name", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("revenue_share", T.DoubleType(), True),
        T.StructField("contract_start", T.DateType(), True),
        T.StructField("status", T.StringType(), True),
    ]
)

# Predictors of every horizon table: 13 summed and 2 averaged over the observed days.
SUM_FEATURES = [
    "views",
    "likes",
    "dislikes",
    "comments",
    "monetized_playbacks",
    "impressions",
    "shares",
    "estimated_minutes_watched",
]
MEAN_FEATURES = ["average_view_duration", "average_view_percentage"]
RATE_FEATURES = ["annotation_click_through_rate", "annotation_close_rate"]
TAIL_SUM_FEATURES = ["annotation_clicks", "annotation_impressions", "net_sub_gain"]

# The 15 predictors in model order.
FEATURES = SUM_FEATURES + MEAN_FEATURES + RATE_FEATURES + TAIL_SUM_FEATURES
# Integer-valued predictors (bigint) and double-valued ones.
LONG_FEATURES = SUM_FEATURES + TAIL_SUM_FEATURES
DOUBLE_FEATURES = MEAN_FEATURES + RATE_FEATURES

LABEL = "gross_revenue"
ENTITY = "channel_id"
DATE = "datestamp"

# Columns of the clean daily panel, in output order.
PANEL_METRICS = [
    "views",
    "likes",
    "dislikes",
    "comments",
    "monetized_playbacks",
    "impressions",
    "shares",
    "estimated_minutes_watched",
    "average_view_duration",
    "average_view_percentage",
    "annotation_click_through_rate",
    "annotation_close_rate",
    "annotation_clicks",
    "annotation_impressions",
    "gross_revenue",
]
PANEL_COLUMNS = (
    ["channel_id", "datestamp", "year", "month"]
    + PANEL_METRICS
    + ["num_days_in_month", "net_sub_gain", "y_m", "month_order"]
)

# Columns of every horizon table, in output order.
HORIZON_KEYS = ["channel_id", "window_start", "year", "month"]
HORIZON_FEATURE_ORDER = [
    "views",
    "likes",
    "dislikes",
    "comments",
    "monetized_playbacks",
    "impressions",
    "shares",
    "estimated_minutes_watched",
    "average_view_duration",
    "average_view_percentage",
    "annotation_click_through_rate",
    "annotation_close_rate",
    "annotation_clicks",
    "annotation_impressions",
    "net_sub_gain",
]
HORIZON_COLUMNS = HORIZON_KEYS + HORIZON_FEATURE_ORDER + [LABEL]
