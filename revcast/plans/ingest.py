"""Reading and stacking the delivered extracts, and raw-row profiles.

The extracts are read against the declared 28-column layout; the headerless early extract takes
the headed extract's names by position. Nothing here parses, trims or deduplicates, except
:func:`load_holdout_extract`, which applies the training rules for ids and dates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.functions.dates import normalize_date, strip_text, playback_cpm
from revcast.plans import sql_fragments as S
from revcast.schema import EXTRACT_NAMES
from revcast.sources.extracts import Extracts
from revcast.session import work_dir
from revcast.sources.tables import replace_table, write_table


def scan_csv(spark: SparkSession, tables: str) -> DataFrame:
    """The headed extracts (training and holdout) as typed rows tagged ``main`` or ``holdout``."""
    ex = Extracts(spark, tables)
    return ex.main().withColumn("extract", F.lit("main")).unionByName(
        ex.holdout().withColumn("extract", F.lit("holdout"))
    )


SCAN_CSV_SQL = (
    "SELECT *, 'main' AS extract FROM channel_report "
    "UNION ALL SELECT *, 'holdout' AS extract FROM holdout_report"
)


def scan_csv_headerless(spark: SparkSession, tables: str) -> DataFrame:
    """The headerless early extract with the headed extract's names, position for position."""
    return Extracts(spark, tables).early()


SCAN_CSV_HEADERLESS_SQL = S.EARLY_NAMED_SQL


def union_by_name(spark: SparkSession, tables: str) -> DataFrame:
    """Training and holdout extracts stacked by column name (a missing column would be null)."""
    ex = Extracts(spark, tables)
    parts = [ex.main(), ex.holdout(), ex.early()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select(*EXTRACT_NAMES)


UNION_BY_NAME_SQL = (
    "SELECT * FROM channel_report UNION ALL BY NAME SELECT * FROM holdout_report "
    f"UNION ALL BY NAME {S.EARLY_NAMED_SQL}"
)


def union_by_position(spark: SparkSession, tables: str) -> DataFrame:
    """The early extract and the headed extract stacked column by column."""
    ex = Extracts(spark, tables)
    main = ex.main()
    return ex.early_positional().toDF(*main.columns).union(main)


UNION_BY_POSITION_SQL = S.TRAINING_RAW_SQL


def ingest_daily_extracts(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write every delivered training row (tagged ``early`` or ``main``) to one raw table.

    The table lies at ``output`` (default: a new folder); a rerun replaces it.
    """
    return replace_table(Extracts(spark, tables).training(tag=True), output or work_dir(spark, "raw_training"))


INGEST_DAILY_EXTRACTS_SQL = (
    f"SELECT *, 'early' AS extract FROM ({S.EARLY_NAMED_SQL}) "
    "UNION ALL SELECT *, 'main' AS extract FROM channel_report"
)


def load_holdout_extract(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return the holdout extract with trimmed ids and parsed dates, repeats kept."""
    hold = Extracts(spark, tables).holdout()
    parsed = hold.withColumn("channel_id", strip_text("channel_id")).withColumn(
        "datestamp", normalize_date("datestamp")
    )
    return write_table(parsed, "holdout")


LOAD_HOLDOUT_EXTRACT_SQL = f"""SELECT * REPLACE ({S.strip_sql("channel_id")} AS channel_id, {S.date_sql("datestamp")} AS datestamp)
FROM holdout_report"""


def playback_cpm_report(spark: SparkSession, tables: str) -> DataFrame:
    """Each raw training row's price per thousand monetized playbacks."""
    rows = Extracts(spark, tables).training()
    return rows.select(
        "channel_id",
        "datestamp",
        "received_at",
        playback_cpm("impression_based_cpm", "impressions", "monetized_playbacks").alias(
            "playback_based_cpm"
        ),
    )


PLAYBACK_CPM_SQL = f"""SELECT channel_id, datestamp, received_at,
  CASE WHEN monetized_playbacks <> 0
       THEN impression_based_cpm * CAST(impressions AS DOUBLE) / CAST(monetized_playbacks AS DOUBLE) END
  AS playback_based_cpm
FROM ({S.TRAINING_RAW_SQL})"""


def missing_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Null count of every extract column over all delivered training rows."""
    rows = Extracts(spark, tables).training()
    counts = rows.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in EXTRACT_NAMES],
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column"), F.lit(i).alias("position"), F.col(c).alias("nulls"))
                for i, c in enumerate(EXTRACT_NAMES, start=1)
            ]
        )
    )
    return counts.select(stacked.alias("m"), "_rows").select(
        F.col("m.column").alias("column"),
        F.col("m.position").cast("int").alias("position"),
        F.col("m.nulls").cast("bigint").alias("nulls"),
        F.col("_rows").cast("bigint").alias("rows"),
    )


MISSING_PROFILE_SQL = f"WITH raw AS ({S.TRAINING_RAW_SQL})\n" + (
    "SELECT \"column\", CAST(position AS INTEGER) AS position, nulls, rows FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", {i} AS position, CAST(count_if({c} IS NULL) AS BIGINT) AS nulls, "
        f"CAST(count(*) AS BIGINT) AS rows FROM raw"
        for i, c in enumerate(EXTRACT_NAMES, start=1)
    )
    + ")"
)


def missing_patterns(spark: SparkSession, tables: str) -> DataFrame:
    """How often each combination of null columns occurs in the delivered training rows; the
    pattern's i-th character is '1' when the i-th extract column is null."""
    rows = Extracts(spark, tables).training()
    pattern = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in EXTRACT_NAMES])
    return rows.groupBy(pattern.alias("pattern")).agg(F.count(F.lit(1)).alias("rows"))


MISSING_PATTERNS_SQL = (
    f"WITH raw AS ({S.TRAINING_RAW_SQL})\nSELECT "
    + " || ".join(f"(CASE WHEN {c} IS NULL THEN '1' ELSE '0' END)" for c in EXTRACT_NAMES)
    + " AS pattern, count(*) AS rows FROM raw GROUP BY 1"
)
