"""Every operator gives one defined row per input row on odd and on empty tables."""

import pytest
from pyspark.sql import functions as F

from demandkit.llm import decontamination, language, licences, main_text, mixing, personal_data, quality, repeated_lines, simhash, toxicity


def _benchmark(docs):
    return docs.select(F.col("doc_id").alias("item_id"), "text")


OPERATORS = {
    "repeated lines": repeated_lines.drop_repeated_lines,
    "decontamination": lambda docs: decontamination.contamination_report(docs, _benchmark(docs)),
    "toxicity": lambda docs: toxicity.score_toxicity(docs, toxicity.fit_lexicon(docs.withColumn("toxic", F.col("doc_id") % 2))),
    "main text": lambda docs: main_text.extract_main_text(docs.select(F.col("doc_id").alias("page_id"), F.lit("u").alias("url"), F.col("text").alias("html"), "score")),
    "language": lambda docs: language.identify_languages(docs, language.fit_languages(docs)),
    "licences": licences.scan_licences,
    "near duplicates": simhash.near_duplicates,
    "quality": quality.quality_rules,
    "personal data": personal_data.personal_data_report,
    "mixing": mixing.mix_sources,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_give_one_row_each(name, documents, odd_rows):
    docs = documents(odd_rows)
    got = OPERATORS[name](docs).collect()
    assert len(got) == len(odd_rows)
    key = "page_id" if name == "main text" else "doc_id"
    twins = [r for r in got if r[key] == 7]
    assert len(twins) == 2 and twins[0] == twins[1]


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_no_rows(name, documents):
    assert OPERATORS[name](documents([])).collect() == []


def test_defined_results_of_null_and_empty_texts(documents, odd_rows):
    docs = documents(odd_rows)
    prints = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert prints[1].fingerprint == prints[3].fingerprint == 0 and prints[3].component_id == 1
    found = {r.doc_id: r for r in language.identify_languages(docs, language.fit_languages(docs)).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 8)] == ["und"] * 4
    assert {r.doc_id: r.kept for r in quality.quality_rules(docs).collect()}[3] is False
    assert {r.doc_id: r.n_words for r in decontamination.contamination_report(docs, _benchmark(docs)).collect()}[3] == 0
