"""Mixing, quality, personal data, licences, pages, languages and toxicity on invented texts."""

import random
import textwrap

import pytest

from demandkit.llm.language import fit_languages, identify_languages, language_shares
from demandkit.llm.licences import ANCHORS, NOTICES, RULES, known_sentences, scan_licences
from demandkit.llm.main_text import default_model, labelled_blocks, leaf_blocks, main_text
from demandkit.llm.mixing import inclusion_levels, mix_sources
from demandkit.llm.page_examples import example_pages
from demandkit.llm.personal_data import personal_data_report
from demandkit.llm.quality import repetition
from demandkit.llm.toxicity import fit_lexicon, score_toxicity

from tests.llm.conftest import rows_of


def test_mix_reaches_the_targets_and_repeats(documents):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(1, 30), "en", source, 1, 1, "x") for i, source in enumerate([None, "a", "b", "c", "c", "c", "d"] * 60)]
    docs = documents(rows)
    got = mix_sources(docs).collect()
    # Sizes are shared 1.5 times by weights 5, 2, 1, 5 and 2 (null last), and no source is taken over twice.
    size = {r.source: r.source_size for r in got}
    target = {r.source: r.target for r in got}
    weight = {"a": 5, "b": 2, "c": 1, "d": 5, None: 2}
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    open_ = [s for s in size if target[s] < 2 * size[s] - 1e-6]
    level = {round(target[s] / weight[s], 6) for s in open_}
    assert len(level) == 1 and all(2 * size[s] <= weight[s] * max(level) + 1e-6 for s in size if s not in open_)
    for source in size:
        taken = sum(r.taken for r in got if r.source == source)
        assert abs(taken - target[source]) <= 30
    assert all(r.taken <= 2 * r.size for r in got)
    again = {r.doc_id: r.taken for r in mix_sources(docs.repartition(5)).collect()}
    assert again == {r.doc_id: r.taken for r in got}


def test_longer_documents_are_likelier_and_certain_ones_are_taken(spark, documents):
    """Target 1.5 times one source: each document once, and again with a chance that grows with its words."""
    sizes = [4] * 900 + [40] * 2000 + [20_000]
    rows = [(i, " ".join(["w"] * n), "en", "a", 1, 1, "x") for i, n in enumerate(sizes)]
    got = mix_sources(documents(rows)).collect()
    again = {n: [r.copies - 1 for r in got if r["size"] == n] for n in set(sizes)}
    # Half of all words are needed again. The long document is certain, and the others share the rest by their words.
    assert again[20_000] == [1]
    level = (sum(sizes) / 2 - 20_000) / sum(n * n for n in sizes if n < 20_000)
    assert sum(again[40]) / 2000 == pytest.approx(40 * level, abs=0.05) and sum(again[4]) / 900 == pytest.approx(4 * level, abs=0.03)
    assert 0 <= 1.5 * sum(sizes) - sum(r.taken for r in got) < 4


def test_inclusion_chances_meet_the_words_needed(spark):
    sizes = [(1, 50), (10, 20), (100, 3), (1000, 1)]
    source = 'named_struct("name", "a") AS source'
    for need in (1.0, 300.0, 900.0, 1500.0):
        table = spark.createDataFrame([(need, s, n) for s, n in sizes], "need double, size bigint, n bigint").selectExpr(source, "*")
        level = inclusion_levels(table).first().level
        assert sum(min(1.0, level * s) * s * n for s, n in sizes) == pytest.approx(need)


def test_repetition_counts():
    text = "a b c x\na b c x\n\n \na b c # y"
    n, chars, symbols, dup_lines, repeats, *_ = repetition(text)
    # Words: a b c x a b c x a b c # y. All but the last two lie in a repeated window of three.
    assert (n, chars, symbols, dup_lines, repeats) == (13, 13, 1, 1, 11)
    varied = " ".join(f"w{i}" for i in range(200))
    assert repetition(varied)[-1] and not repetition("same words again " * 60)[-1] and not repetition("few words")[-1]


def test_personal_data_is_validated(documents):
    # Made-up addresses and numbers; the card and account numbers are public test values.
    texts = [
        "é😀 a@b.com_x@c.de +1 (988) 555-2485", "4111 1111 1111 1111 and 4111111111111112", "1.2.3.4.5.6.7.8 and 300.1.1.1",
        "GB82 WEST 1234 5698 7654 32 or GB83 WEST 1234 5698 7654 32", "ssn 123-45-6789", "part 123-45-6789",
        'token = "0ab398dc11d1a2a11dc6" password=fcc7a30512abc99001', "token and 0ab398dc11d1a2a11dc6 or key: averylongwordwithoutdigits",
    ]
    got = [[(s.kind, s.start, s.end) for s in r.spans] for r in personal_data_report(documents(rows_of(texts))).orderBy("doc_id").collect()]
    assert got == [
        [("email", 3, 10), ("email", 10, 17), ("phone", 18, 35)], [("card", 0, 19)], [("ip", 0, 7), ("ip", 8, 15)], [("iban", 0, 27)], [("ssn", 4, 15)], [],
        [("secret", 9, 29), ("secret", 40, 58)], [],
    ]


def test_licence_rules_follow_their_order(spark, documents):
    texts = [
        "Some code.\n# Licensed under the Apache License, Version 2.0.\n# You may not use this file except in compliance with the License.",
        "Released under the MIT License. Then text. Licensed under CC BY-NC 4.0.", "A permission to talk about any licence.",
    ]
    got = [(r.licences, r.n_sentences) for r in scan_licences(documents(rows_of(texts))).orderBy("doc_id").collect()]
    assert got == [(["Apache-2.0"], 2), (["MIT", "CC-BY-NC-4.0"], 2), ([], 0)]
    assert all(any(a in r.sentence for a in ANCHORS) for r in known_sentences(spark).collect())


def test_short_forms_and_headers_name_their_licence(documents):
    gnu = "it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; {} of the License"
    forms = {
        "SPDX-License-Identifier: MIT": "MIT", "// SPDX-License-Identifier: Apache-2.0\nint main;": "Apache-2.0", "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0-or-later",
        f"This program is free software; you can redistribute {gnu.format('General', 'either version 2')}, or (at your option) any later version.": "GPL-2.0-or-later",
        f"This library is free software; you can redistribute {gnu.format('Lesser General', 'either version 2.1')}, or (at your option) any later version.": "LGPL-2.1-or-later",
        f"This program is free software; you can redistribute {gnu.format('General', 'version 2')}.": "GPL-2.0-only",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one.": "MPL-2.0",
        "This project is under the MIT license.": "MIT", "The MIT License (MIT)\n\nCopyright (c) Someone": "MIT",
    }
    texts = [form for text in forms for form in (text, "\n".join(textwrap.wrap(text, 50)) if len(text) > 90 else text)]
    got = [r.licences for r in scan_licences(documents(rows_of(texts))).orderBy("doc_id").collect()]
    assert got == [[name] for name in forms.values() for _ in range(2)]


def test_full_notices_are_found_however_they_are_wrapped(documents):
    apache = 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
    for_ids = {name: [apache] if name == "Apache-2.0" else [NOTICES[i] for i in ids] for ids, name in RULES if set(ids) & set(NOTICES)}
    texts = []
    for parts in for_ids.values():
        for mark in ("", "# ", " * ", ";; "):
            lines = [mark + line for part in parts for line in textwrap.wrap(part, 68)]
            texts.append("\n".join([f"{mark}Copyright (c) Someone", *lines, f"{mark}More text"]))
    got = [r.licences for r in scan_licences(documents(rows_of(texts))).orderBy("doc_id").collect()]
    assert got == [[name] for name in for_ids for _ in range(4)]
    # Numbered conditions, and the name of an invented holder.
    bsd = [NOTICES[i] for i in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    named = bsd[3].replace("the copyright holder", "Some Firm Inc.")
    listed = [f"{bsd[0]}\n\n" + "\n".join(f"{mark(i)} {p}" for i, p in enumerate([*bsd[1:3], named], 1)) for mark in ("{}.".format, "({})".format)]
    assert [r.licences for r in scan_licences(documents(rows_of(listed))).collect()] == [["BSD-3-Clause"]] * 2
    loose = ["Never released under the MIT License.", "Released under the MIT License of old", "Released under the MIT License\nof old"]
    assert [r.licences for r in scan_licences(documents(rows_of(loose))).orderBy("doc_id").collect()] == [[], [], ["MIT"]]


def test_pages_lose_everything_around_the_article():
    model = default_model()
    pages = [labelled_blocks(p) for p in example_pages(150, seed=21)]
    wrong = sum(a != b for blocks, labels in pages for a, b in zip(labels, model.decode(blocks)))
    assert wrong < 0.03 * sum(len(labels) for _, labels in pages)
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=/a>Home</a></nav><article><h1>A  title</h1>
        <p>Fish &amp; chips are a dish that many people like.<p>A second
        paragraph follows.</article><div class=comments><p>I like it too!</p></div><footer>&copy; Someone</footer>"""
    assert main_text(page, model) == "A title\n\nFish & chips are a dish that many people like.\n\nA second paragraph follows."


@pytest.mark.parametrize(
    "markup",
    [
        "<svg/>", "<svg class=a />", "<button>", "<button><svg></button>", "<select-menu>", "<svg><title/><path/></svg>", "<template>", "<!-->",
        "<object><svg><svg>x</svg>y</svg></object>", "<script>'</p>'</script >", "<button/><button>x</button>", "</svg>",
    ],
)
def test_hidden_elements_hide_no_text_after_them(markup):
    page = f"<p>First text.</p>{markup}<p>Second text.</p><button>Press</button><svg><text>Label</text></svg><select><option>One</select><p>Last text.</p>"
    assert [b.text for b in leaf_blocks(page)] == ["First text.", "Second text.", "Last text."]


def _say(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n))


def test_languages_are_told_apart_and_mixtures_found(documents):
    rng = random.Random(4)
    tongues = {"p": ["ka", "lo", "mi"], "q": ["sch", "ung", "er"]}
    rows = [(i, _say(rng, tongues[lang], 60), lang, "s", 1, 1, "x") for i, lang in enumerate("pq" * 40)]
    docs = documents(rows)
    model = fit_languages(docs.where("doc_id < 50"))
    assert all(r.lang_pred == r.lang for r in identify_languages(docs.where("doc_id >= 50"), model).collect())
    shares = language_shares(_say(rng, tongues["p"], 75) + " " + _say(rng, tongues["q"], 25), model)
    assert shares == {"p": pytest.approx(0.75, abs=0.03), "q": pytest.approx(0.25, abs=0.03)}


def test_toxicity_learns_stems_and_sees_through_disguise(spark, documents):
    # Invented insults: the stem "grobl" with changing endings.
    rng = random.Random(6)
    insult = lambda: "grobl" + "".join(rng.choices("aeiou", k=2))
    rows = [(f"{_say(rng, ['ka', 'lo', 'mi', 'ta'], 40)} {insult() if i % 4 == 0 else 'groan'} {_say(rng, ['ka', 'lo'], 9)}", int(i % 4 == 0)) for i in range(400)]
    lexicon = fit_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    texts = ["you are a groblyy", "you are a GR0BLYY", "you аre a grоbl", "a groan and a groove"]
    got = [r.predicted for r in score_toxicity(documents(rows_of(texts)), lexicon).orderBy("doc_id").collect()]
    assert got == [1, 1, 1, 0]


def test_toxicity_learns_words_of_few_texts(spark, documents):
    # Invented insults: one in 90 toxic texts, the other in 10.
    rng = random.Random(8)
    words = ["grobling"] * 90 + ["zwirpal"] * 10 + ["groan"] * 800
    around = lambda: _say(rng, ["ka", "lo", "mi", "ta"], 20)
    rows = [(f"{around()} {word} {around()}", int(word != "groan")) for word in words]
    lexicon = fit_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    texts = ["a grobling and a grobling", "a zwirpal and a zwirpal", "a groan and a groan", around()]
    assert [r.predicted for r in score_toxicity(documents(rows_of(texts)), lexicon).orderBy("doc_id").collect()] == [1, 1, 0, 0]
