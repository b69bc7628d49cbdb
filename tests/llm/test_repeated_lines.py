"""Cutting repeated passages, against a brute-force search of word-minimal blocks."""

import random
import re

import pytest

from demandkit.llm.repeated_lines import BREAK, drop_repeated_lines

from tests.llm.conftest import rows_of


def brute_force(texts, min_words):
    """Texts without the lines of blocks that occur earlier; every block of at least ``min_words`` words counts."""
    lines = [re.sub(r"[\n ]" + BREAK, lambda m: m[0] + "\x00", t).split("\x00") if t else [] for t in texts]
    words = [[line.strip(" \n\r\t").count(" ") + 1 for line in doc] for doc in lines]
    seen, gone = set(), set()
    for d, doc in enumerate(lines):
        for i in range(len(doc)):
            for j in range(i + 1, len(doc) + 1):
                if sum(words[d][i:j]) >= min_words:
                    block = tuple(line.strip(" \n\r\t") for line in doc[i:j])
                    if block in seen:
                        gone |= {(d, k) for k in range(i, j)}
                    seen.add(block)
    return ["".join(line for i, line in enumerate(doc) if (d, i) not in gone) for d, doc in enumerate(lines)]


def test_equals_brute_force_on_random_texts(documents):
    rng = random.Random(3)
    pool = [f"{' '.join(rng.choices('abcdefgh', k=rng.randint(13, 16)))} end{i}." for i in range(7)] + ["tiny", "two words", "Short one.", "So. It. Is."]
    pool.append(f"A sentence of {'many words ' * 8}then, after a comma, goes on for {'some more words ' * 5}and ends.")
    texts = [rng.choice(("\n", " ")).join(rng.choices(pool, k=rng.randint(1, 14))) for _ in range(40)]
    got = drop_repeated_lines(documents(rows_of(texts)).coalesce(1), min_words=40).orderBy("doc_id").collect()
    assert [r.text for r in got] == brute_force(texts, 40)


def test_a_passage_pasted_into_a_line_is_cut_from_the_second_text(documents):
    passage = " ".join(f"Sentence number {i} of a passage that two texts share word by word." for i in range(6))
    texts = [f"The first text starts here and then {passage} it goes on.", f"Another beginning of some length. {passage} Another end.", "A clean text. It stays."]
    first, second, clean = (r.text for r in drop_repeated_lines(documents(rows_of(texts)).coalesce(1)).orderBy("doc_id").collect())
    assert first == texts[0] and clean == texts[2]
    assert "number 3" not in second and second.startswith("Another beginning") and second.endswith("Another end.")


@pytest.mark.parametrize("passage", [
    # Sentences of four words, decimals and abbreviations, and one long sentence with commas; all invented.
    " ".join(f"Number {i} is short." for i in range(12)),
    " ".join(f"Sample {i} weighs approx. {i}.5 kg at 3.7 bar, i.e. no. {i} of 24." for i in range(18)),
    "It begins " + ", ".join(f"with part {i} of a sentence that is very long" for i in range(12)) + ".",
])
def test_later_copies_keep_at_most_their_first_lines(documents, passage):
    texts = [f"One text starts like this {passage} and ends.", f"Another one starts in its own way {passage} before it ends."]
    first, second = (r.text for r in drop_repeated_lines(documents(rows_of(texts)).coalesce(1)).orderBy("doc_id").collect())
    assert first == texts[0]
    # Ten words are the text's own, and commas end lines only from 200 characters into a sentence.
    assert len(second.split()) <= 10 + 42 and second.startswith("Another one") and second.endswith("before it ends.")


def test_one_copy_stays_in_a_table_of_many_partitions(spark):
    passage = " ".join(f"Sentence number {i} of a passage that every text holds." for i in range(4))
    docs = spark.range(0, 1100, 1, numPartitions=1100).where("id IN (5, 1099)").selectExpr("id AS doc_id", f"'{passage}' AS text")
    kept = drop_repeated_lines(docs).where("text != ''").collect()
    assert [(r.doc_id, r.text) for r in kept] == [(5, passage)]
