"""Bulk screening of exported resident rows against key sets, and key-set upkeep.

Residents are exported as JSON messages whose values are all strings; the
screen reads each message's ``entity_id`` field and keeps the message, unchanged,
when that id is a key of the set.  The planner chooses the join by the size of
the key set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.json_codec import decode_object, strings_message
from keyflow.operators.joins import keep_keys, non_blank_keys
from keyflow.sources.keysets import as_watchlist, upsert
from keyflow.sources.tables import load, load_spread

SAMPLE_SIZE = 999
SAMPLE_SEED = 42


def export_messages(residents: DataFrame) -> DataFrame:
    """One message per resident: entity_id and value, a JSON object of strings."""
    return residents.select("entity_id", strings_message(residents).alias("value"))


def screen(messages: DataFrame, keys: DataFrame) -> DataFrame:
    """Messages whose ``entity_id`` field is a key of ``keys``: entity_id, payload."""
    found = messages.select(decode_object("value", ("entity_id",))["entity_id"].alias("entity_id"),
                            F.col("value").alias("payload"))
    return keep_keys(found, F.col("entity_id"), keys, "key")


def sample_ids(residents: DataFrame, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """``n`` distinct resident ids drawn at random, repeatably for a seed.

    Each id gets a pseudo-random rank from a seeded hash; the ``n`` smallest
    ranks are kept.  ``orderBy(..).limit(n)`` runs as a top-n in every task,
    so no more than ``n`` rows per task are shuffled.
    """
    # Resident ids are the table's key, so no de-duplication (and no shuffle) is needed.
    ids = residents.select("entity_id").where(F.col("entity_id").isNotNull())
    rank = F.xxhash64(F.lit(seed), F.col("entity_id"))
    return ids.orderBy(rank, F.col("entity_id")).limit(n)


def exported(spark: SparkSession, folder: str) -> DataFrame:
    return export_messages(load_spread(spark, folder, "residents"))


def table_export_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Every resident row as a JSON message of strings."""
    return exported(spark, folder)


def bulk_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Exported residents kept when their id is a key of the set loaded once."""
    return screen(exported(spark, folder), load(spark, folder, "keyset"))


def bulk_screening_live(spark: SparkSession, folder: str) -> DataFrame:
    """Exported residents kept when their id's key has a non-blank value."""
    return screen(exported(spark, folder), non_blank_keys(load(spark, folder, "keyset")))


def keyset_load(spark: SparkSession, folder: str) -> DataFrame:
    """The key set's keys as watchlist entries with no name."""
    return as_watchlist(load(spark, folder, "keyset"))


def sample_keys(spark: SparkSession, folder: str) -> DataFrame:
    """999 resident ids drawn at random with a fixed seed."""
    return sample_ids(load(spark, folder, "residents"))


def keyset_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """New key-set snapshot: 999 sampled resident ids upserted with value '1'."""
    sample = sample_ids(load(spark, folder, "residents")).select(F.col("entity_id").alias("key"))
    return upsert(load(spark, folder, "keyset"), sample)


def watchlist_to_keyset(spark: SparkSession, folder: str) -> DataFrame:
    """New key-set snapshot: every watchlisted id upserted with value '1'."""
    ids = load(spark, folder, "watchlist").select(F.col("entity_id").alias("key"))
    return upsert(load(spark, folder, "keyset"), ids)


def watchlist_db_read(spark: SparkSession, folder: str, ids: list[str] | None = None) -> DataFrame:
    """Id and name of chosen watchlist persons.

    With ``ids`` the choice is an ``IN`` list pushed into the scan; without,
    the chosen persons are the keys of the key set.
    """
    watchlist = load(spark, folder, "watchlist").select("entity_id", "name")
    if ids is not None:
        return watchlist.where(F.col("entity_id").isin(list(ids)))
    return keep_keys(watchlist, F.col("entity_id"), load(spark, folder, "keyset"), "key")


# ------------------------------------------------------- reference SQL (DuckDB)

SCREEN_SQL = """
SELECT r.entity_id FROM residents r WHERE r.entity_id IN (SELECT key FROM keyset)
"""

SCREEN_LIVE_SQL = """
SELECT r.entity_id FROM residents r
WHERE r.entity_id IN (SELECT key FROM keyset WHERE regexp_matches(value, '\\S'))
"""

KEYSET_LOAD_SQL = "SELECT key AS entity_id, NULL::VARCHAR AS name FROM keyset"

WATCHLIST_TO_KEYSET_SQL = """
SELECT key, value FROM keyset WHERE key NOT IN (SELECT entity_id FROM watchlist)
UNION ALL
SELECT DISTINCT entity_id AS key, '1' AS value FROM watchlist
"""

WATCHLIST_DB_READ_SQL = """
SELECT entity_id, name FROM watchlist WHERE entity_id IN (SELECT key FROM keyset)
"""
