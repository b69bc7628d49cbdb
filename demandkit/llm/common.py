"""Steps shared by the corpus operators: document identity, scratch tables and word counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.session import job_dir

SPACED_WORD = r"[^\x20\x09-\x0D]+"


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """What tells documents apart: their id and a hash of their text.

    Rows that repeat both are one document, so they always share a result.
    The struct compares nulls as equal, so rows without an id can be joined.
    """
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("text_hash"))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written under the shared checkpoint folder and read back.

    This cuts the lineage: a lost executor reads the table again instead of
    running every earlier step.
    """
    path = job_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)), F.lit(0)).cast("bigint")
