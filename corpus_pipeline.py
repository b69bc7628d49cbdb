"""Builds a training corpus from raw documents in five stages.

Each stage takes the session, the documents that the one before it kept and
the folder of tables. Its result is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandkit.llm import decontamination, language, mixing, repeated_lines, simhash
from demandkit.llm.common import document_key, stored
from demandkit.sources import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no known language: texts without letters, and those that no language leads."""
    model = language.fit_languages(docs)
    rows = language.identify_languages(docs.select(F.struct("*").alias("__row"), "text"), model)
    return rows.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= language.MAIN_SHARE)).select("__row.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts later copies of repeated passages from the texts. Documents of which nothing is left go."""
    cut = repeated_lines.drop_repeated_lines(docs)
    emptied = (F.col("n_removed_lines") > 0) & (F.trim(F.col("text"), F.lit(" \n\r\t")) == "")
    return _with_length(cut.where(~F.coalesce(emptied, F.lit(False))), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each near-duplicate group: that with the smallest id, or else the smallest text hash.

    Rows without an id come last. All null and empty texts are one group, and so are rows that repeat each other.
    """
    keyed = docs.withColumn("__doc", document_key())
    groups = stored(simhash.near_duplicates(keyed, keep=["__doc"]), "near_duplicates")
    order = F.struct(F.col("__doc.id").isNull().alias("no_id"), F.col("__doc"))
    first = groups.groupBy("component").agg(F.min(order)["__doc"].alias("__doc"))
    copies = Window.partitionBy("__doc").orderBy("__doc")
    kept = keyed.join(first, "__doc", "left_semi").withColumn("__copy", F.row_number().over(copies))
    return kept.where("__copy = 1").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark of ``decontamination.WINDOW`` words.

    Shorter benchmark items, such as a plain "yes", say nothing about a document. Null and empty texts stay.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    long_enough = benchmark.where(F.size(decontamination.words_of(F.col("text"))) >= decontamination.WINDOW)
    matches = decontamination.benchmark_matches(docs, long_enough)
    tainted = stored(matches.select(F.col("doc").alias("__doc")).distinct(), "tainted_documents")
    return docs.withColumn("__doc", document_key()).join(tainted, "__doc", "left_anti").select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents to the target weights of their sources; one taken twice has two rows.

    Null and empty texts have no words, and are taken as often as all of their source are.
    """
    mixed = mixing.mix_sources(docs)
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))


def _with_length(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` (where there is one) brought up to date."""
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(docs.columns)


STAGES = [
    ("language", keep_known_languages),
    ("repeated_lines", cut_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages over the documents table and returns the training mix.

    Null texts and texts without letters go in the first stage. An empty table gives an empty mix.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
