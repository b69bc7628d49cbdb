"""Recognises licence notices by their sentences.

A text is searched for known licence sentences. Each must start and end where a
sentence or a line does, and may be wrapped over lines, also inside a comment.
What is left of a document is a short sequence of sentence ids. Ordered rules
name the licence for a sequence: longer and more specific ones come first, and
the sentences that a rule uses are not matched again.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.llm.common import document_key, stored

# A sentence or line ends here. The mark of a list item, such as "(a)", is no part of the next one.
SENTENCE_END = r"(?:[.;:!?]\s+|\n)(?:[^\p{L}\p{N}\n]*+\w\)\s)?"
# Every known sentence holds one of these, so texts without them need no search.
ANCHORS = ("licen", "permi", "redistribut", "copyright", "public domain", "cc by")
# Stands for any name in a known sentence.
HOLDER = "the copyright holder"

# Sentences of the common notices, by id, as their licences word them.
NOTICES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "apache-use": "You may not use this file except in compliance with the License.",
    "public-domain": "This is free and unencumbered software released into the public domain.",
    "mpl-subject": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
# Notices of the GNU licences: which licence, its oldest version, and whether only that one holds.
GNU = {"GPL": ("General", (2, 3)), "LGPL": ("Lesser General", (2.1, 3)), "AGPL": ("Affero General", (3,))}
GNU_GRANT = (
    "This {what} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU {name} Public License "
    "as published by the Free Software Foundation{either} version {version} of the License{later}."
)
for _short, (_name, _versions) in GNU.items():
    for _version in _versions:
        _id = f"{_short}-{float(_version)}"
        for _what in ("program", "library"):
            NOTICES[f"{_id}-or-later {_what}"] = GNU_GRANT.format(what=_what, mark=";", name=_name, either="; either", version=_version, later=", or (at your option) any later version")
            NOTICES[f"{_id}-only {_what}"] = GNU_GRANT.format(what=_what, mark=";", name=_name, either=";", version=_version, later="")
# Licences that are named in one sentence: SPDX id to the ways of writing it.
NAMES = {
    "MIT": ("MIT License", "MIT Licence", "MIT License (MIT)"),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License, Version 2.0 (the \"License\")", "Apache License 2.0", "Apache-2.0 License"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU General Public License v2.0"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU General Public License v3.0"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0"),
} | {
    f"CC-{kind}-{version}": (f"CC {kind} {version}", f"CC-{kind}-{version}")
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
    for version in ("3.0", "4.0")
}
PHRASES = (
    "Licensed under the {}", "Licensed under {}", "Released under the {}", "Released under {}", "This work is licensed under the {}",
    "This work is licensed under {}", "This file is licensed under the {}", "This project is licensed under the {}",
    "Distributed under the {}", "Available under the {}", "This project is under the {}", "This software is under the {}", "The {}", "License: {}",
)
# What ``SPDX-License-Identifier`` may name, apart from the ids in NAMES.
SPDX_IDS = ("Unlicense", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-or-later", "AGPL-3.0-only", "AGPL-3.0-or-later")
# Rules in order: the sentence ids that must follow each other, and the licence they mean.
RULES = [
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("mit-grant", "mit-notice"), "MIT"),
    (("Apache-2.0", "apache-use"), "Apache-2.0"),
    (("isc-grant",), "ISC"),
    (("public-domain",), "Unlicense"),
    (("mpl-subject",), "MPL-2.0"),
    *(((notice,), notice.split()[0]) for notice in NOTICES if notice.startswith(tuple(GNU))),
    *(((name,), name) for name in (*NAMES, *SPDX_IDS)),
]


def _known() -> dict[str, str]:
    """Known sentences (letters and digits in lower case, everything between them one space) to their ids."""
    rows = [(text, name) for name, text in NOTICES.items()]
    rows += [(phrase.format(way), name) for name, ways in NAMES.items() for way in ways for phrase in PHRASES]
    rows += [(f"SPDX-License-Identifier: {name}", name) for name in (*NAMES, *SPDX_IDS)]
    return {re.sub(r"[\W_]+", " ", text.lower()).strip(): name for text, name in rows}


def known_sentences(spark) -> DataFrame:
    """The fixed table of known sentences: sentence (normalised) and its id."""
    return spark.createDataFrame(list(_known().items()), "sentence string, sentence_id string")


def find_sentences(lowered: Column) -> Column:
    """The known sentences in a lower-case text, in order and normalised."""
    # Only sentence and line ends are line breaks after this.
    marked = F.regexp_replace(F.regexp_replace(lowered, SENTENCE_END, "\n"), r"[^\p{L}\p{N}\n]+", " ")
    any_name = r"[\p{L}\p{N}\s]{1,200}?"
    known = "|".join(sorted(_known(), key=len, reverse=True)).replace(HOLDER, any_name).replace(" ", r"[ \n]+")
    found = F.regexp_extract_all(marked, F.lit(rf"(?<![^\n]) ?(?:{known})(?= ?(?![^\n]))"), F.lit(0))
    one_line = lambda s: F.trim(F.regexp_replace(s, r"[ \n]+", " "))
    return F.transform(found, lambda s: F.regexp_replace(one_line(s), "(?<=^neither the name of ).*(?= nor the names of )", HOLDER))


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, licences (in text order, repeats included) and n_sentences (known ones).

    A document without a known sentence, or with a null or empty text, has an
    empty list. Known sentences that no rule uses count, but name nothing.
    Rows that repeat both id and text get equal results. Extra columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    lowered = F.lower("text")
    likely = docs.where(F.rlike(lowered, F.lit("|".join(ANCHORS).replace(" ", r"[^\p{L}\p{N}]+")))).distinct()
    sentences = likely.select(document_key().alias("doc"), F.posexplode(find_sentences(lowered)).alias("at", "sentence"))
    found = sentences.join(known_sentences(docs.sparkSession), "sentence")
    # A document has no more known sentences than sentences, so its sequence stays within its size.
    per_doc = found.groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("at", "sentence_id"))).alias("ids"))
    sequence = F.concat(F.lit(";"), F.array_join(F.transform("ids", lambda i: F.concat(i["sentence_id"], F.lit(";;"))), ""))
    rule = lambda ids: "".join(f";{i};" for i in ids)
    names = F.create_map(*[F.lit(x) for ids, name in RULES for x in (rule(ids), name)])
    pattern = "|".join(rule(ids).replace(".", "[.]") for ids, _ in RULES)
    matched = F.transform(F.regexp_extract_all(sequence, F.lit(pattern), F.lit(0)), lambda m: names[m])
    results = stored(per_doc.select("doc", F.size("ids").alias("n"), matched.alias("licences")), "licence_sentences")
    rows = docs.select("doc_id", document_key().alias("doc")).join(results, "doc", "left")
    return rows.select(
        "doc_id", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n_sentences")
    )
