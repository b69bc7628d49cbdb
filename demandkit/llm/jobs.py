"""The corpus jobs: each applies one operator to whole tables with production settings.

Every job takes a session and the folder of tables and returns one row per
document (or page).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm import decontamination, language, licences, main_text, mixing, packing, personal_data, quality, ranked_search, repeated_lines, simhash, toxicity
from demandkit.sources import read_table


def _id_fold(folds: int):
    """A fold of the documents by their id alone; null for rows without an id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _sha256(text):
    return F.sha2(text, 256)


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without later copies of repeated passages: doc_id, text, n_removed_lines."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_lines.drop_repeated_lines(docs)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in each document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated."""
    report = decontamination.contamination_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return report.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"), _sha256(F.array_join("item_ids", ",")).alias("items_sha256"), "contaminated"
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document: doc_id, held_out, score, predicted. A quarter of the labels is held out from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(_id_fold(4) == 2, F.lit(False))
    labels = toxicity.sample_labels(read_table(spark, tables_dir, "labels").where(_id_fold(4) != 2))
    lexicon = toxicity.fit_lexicon(docs.join(F.broadcast(labels), "doc_id"))
    return toxicity.score_toxicity(docs.withColumn("held_out", held_out), lexicon).drop("text")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page: page_id, url, text, n_chars."""
    return main_text.extract_main_text(read_table(spark, tables_dir, "pages"))


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of each document: doc_id, held_out, lang_pred, score. A fifth of the documents is held out from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(docs.where(_id_fold(5) != 0))
    held_out = F.coalesce(_id_fold(5) == 0, F.lit(False))
    return language.identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in each document: doc_id, licences, n_sentences."""
    return licences.scan_licences(read_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups: doc_id, fingerprint (16 hex digits), component_id."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition figures and the verdict of the quality rules for each document."""
    return quality.quality_rules(read_table(spark, tables_dir, "documents"))


def personal_data_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts per kind, and the spans (kind:start:end) as text and as a digest."""
    report = personal_data.personal_data_report(read_table(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(list(personal_data.BASE)))
    counts = [f"n_{kind}" for kind in personal_data.BASE]
    n_spans = F.size("spans").cast("bigint").alias("n_spans")
    return report.select("doc_id", *counts, _sha256(listed(base)).alias("base_sha256"), listed(F.col("spans")).alias("spans"), n_spans)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix: doc_id, size, source_size, target, taken (words) and copies of each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "copies")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best: item_id, rank, doc_id, score."""
    index = ranked_search.build_index(read_table(spark, tables_dir, "documents"))
    return ranked_search.search(index, read_table(spark, tables_dir, "benchmark"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents packed into training sequences: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    The vocabulary is read from the folder that ``TOKENIZER_DIR`` names.
    """
    ranks = packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pieces = packing.token_pieces(read_table(spark, tables_dir, "documents"), ranks)
    return packing.pack_pieces(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))
