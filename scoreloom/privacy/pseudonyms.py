"""Pseudonymised feed extract for analysts, without names, contact details or source IDs."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, sha2, unhex

from scoreloom.functions.text import trimmed
from scoreloom.schema import ADDRESS_FIELDS, FEED_COLUMNS, sources
from scoreloom.sources.delimited import CSV_OPTIONS
from scoreloom.sources.tables import read_table
from scoreloom.sources.workspace import resolve_output_folder

IDENTIFYING_COLUMNS = frozenset(
    {
        "cb_id",
        "secondary_id",
        "latest_registration_num",
        "name_last",
        "name_first",
        "name_mi",
        "phone",
        "email",
        *sources(ADDRESS_FIELDS),
    }
    - {"address_country"}
)


def pseudonym(student_id: Column, secret: str) -> Column:
    """Return the hex-encoded HMAC-SHA256 (RFC 2104) of an ID, or null if the ID is null.

    The key is the secret's SHA-256 digest, which keeps the secret itself out of the query plan. The
    key does appear there, so an export's plans and event logs are as sensitive as the secret.
    """
    if not secret:
        raise ValueError(
            "pseudonyms need a secret, or else ids can be found by trying them all"
        )
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    inner_pad, outer_pad = (
        lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    inner_digest = unhex(sha2(concat(inner_pad, student_id.cast("binary")), 256))
    return sha2(concat(outer_pad, inner_digest), 256)


def pseudonymise(staged: DataFrame, secret: str) -> DataFrame:
    """Replace the identifying columns of staged rows with a single pseudonym."""
    columns = [column for column in FEED_COLUMNS if column not in IDENTIFYING_COLUMNS]
    return staged.select(
        "row_id", pseudonym(trimmed("cb_id"), secret).alias("pseudonym"), *columns
    )


def pseudonymised_feed_export(
    spark: SparkSession, data_dir: str, output: str | None = None, *, secret: str
) -> DataFrame:
    """Write the staged file as CSV with pseudonyms, which are deterministic for a given secret."""
    extract = pseudonymise(read_table(spark, data_dir, "feed_staged"), secret)
    output_dir = resolve_output_folder(spark, "pseudonymised_feed_export", output)
    extract.write.options(**CSV_OPTIONS).csv(f"{output_dir}/extract")
    return extract
