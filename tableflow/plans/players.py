"""Football players extract: profile missing values, clean, band ages and count squads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableflow.functions.numbers import decimal_text_to_double, decimal_text_to_int
from tableflow.functions.text import band
from tableflow.operators.clean import dedup_casefold
from tableflow.operators.profile import missing_counts
from tableflow.sources.sinks import write_table
from tableflow.sources.tables import read_table, run_dir

PLAYER_COLUMNS = ["name", "nationality", "club", "preferred_foot", "position", "age"]
TEXT_COLUMNS = ["name", "nationality", "club", "preferred_foot", "position"]

# Age bands (inclusive bounds) and their labels: under 20, 20 to 30, 31 to 36; anything else,
# an unreadable age included, is "over 36".
AGE_BANDS = [
    (None, 19, "до 20"),
    (20, 30, "от 20 до 30"),
    (31, 36, "от 30 до 36"),
]
AGE_DEFAULT = "старше 36"


def clean_players(raw: DataFrame) -> DataFrame:
    """Drop rows with any null, lower-case the text fields, de-duplicate and add ``age_group``.

    ``''`` and ``'NaN'`` are values, not nulls, so such rows stay. The age band reads the age as a
    decimal number truncated toward zero.
    """
    kept = raw.select(*PLAYER_COLUMNS).na.drop(how="any")
    clean = dedup_casefold(kept, TEXT_COLUMNS)
    return clean.withColumn("age_group", band(decimal_text_to_int("age"), AGE_BANDS, AGE_DEFAULT))


def _players(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "players")


def cleanse_players_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: keep a raw copy apart from the cleaned table and profile its missing values."""
    out = run_dir(spark, "cleanse_players_profile")
    raw = write_table(_players(spark, data_dir), f"{out}/players_raw")
    return missing_counts(raw, PLAYER_COLUMNS)


def cleanse_players_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: write the cleaned player table."""
    out = run_dir(spark, "cleanse_players_clean")
    return write_table(clean_players(_players(spark, data_dir)), f"{out}/players_clean")


def cleanse_players_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of cleaned players per age band."""
    return (clean_players(_players(spark, data_dir)).groupBy("age_group")
            .agg(F.count(F.lit(1)).alias("players")))


def players_band_by_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age-band mix of each club: players per (club, band) and their share of the club's rows.

    The share's denominator is a window over the already aggregated (club, band) rows, at most one
    row per band for each club, so no club's players are ever gathered in one task.
    """
    per = clean_players(_players(spark, data_dir)).groupBy("club", "age_group").agg(
        F.count(F.lit(1)).alias("players"))
    club_total = F.sum("players").over(Window.partitionBy("club"))
    return per.withColumn("share", F.col("players") / club_total)


def players_by_nationality_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squad size and mean readable age per (nationality, position)."""
    return (clean_players(_players(spark, data_dir)).groupBy("nationality", "position")
            .agg(F.count(F.lit(1)).alias("players"), F.avg(decimal_text_to_double("age")).alias("mean_age")))
