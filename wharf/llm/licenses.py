"""License scans: recognise licences by the known sentences they are made of.

Each sentence of a text is normalised and looked up in ``SENTENCES``; a licence
rule is an ordered list of sentence identifiers, met when a text holds them in
that order, whatever stands between.  Texts with known sentences are judged in
one pass, by column expressions only.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.llm.text import let

#: Known licence sentences by identifier, in lower case with single spaces between words.
SENTENCES = {
    "apache-compliance": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "mit-permission": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit-warranty": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "isc-permission": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-warranty": "the software is provided as is and the author disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness",
    "gpl2-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "gpl3-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "agpl3-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "lgpl21-free": "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version",
    "gpl-hope": "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose",
    "lgpl-hope": "this library is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose",
    "mpl2-form": "this source code form is subject to the terms of the mozilla public license v",
    "mpl2-copy": "if a copy of the mpl was not distributed with this file you can obtain one at https mozilla org mpl 2 0",
    "bsd-permitted": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-endorse": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
}

#: Names by which notices call a licence, besides its identifier; without the word license at the end.
NAMES = {
    "Apache-2.0": ["apache license version 2 0", "apache license 2 0", "apache version 2 0"],
    "MIT": ["expat"],
    "ISC": [],
    "GPL-2.0": ["gnu general public license version 2", "gnu general public license v2", "gnu gpl version 2", "gnu gpl v2", "gpl version 2", "gpl v2", "gplv2"],
    "GPL-3.0": ["gnu general public license version 3", "gnu general public license v3", "gnu gpl version 3", "gnu gpl v3", "gpl version 3", "gpl v3", "gplv3"],
    "LGPL-2.1": ["gnu lesser general public license version 2 1", "gnu lesser general public license v2 1", "gnu lgpl version 2 1", "lgpl version 2 1", "lgpl v2 1", "lgplv2 1"],
    "LGPL-3.0": ["gnu lesser general public license version 3", "gnu lesser general public license v3", "gnu lgpl version 3", "lgpl version 3", "lgpl v3", "lgplv3"],
    "AGPL-3.0": ["gnu affero general public license version 3", "gnu affero general public license v3", "gnu agpl version 3", "agpl version 3", "agpl v3", "agplv3"],
    "MPL-2.0": ["mozilla public license version 2 0", "mozilla public license v 2 0", "mozilla public license 2 0", "mpl version 2 0"],
    "BSD-3-Clause": ["3 clause bsd", "new bsd", "modified bsd"],
    "BSD-2-Clause": ["2 clause bsd", "simplified bsd"],
    "CC0-1.0": ["cc0", "creative commons zero"],
    "CC-BY-4.0": ["creative commons attribution 4 0 international", "creative commons attribution 4 0"],
    "CC-BY-SA-4.0": ["creative commons attribution sharealike 4 0 international", "creative commons attribution sharealike 4 0"],
    "CC-BY-NC-4.0": ["creative commons attribution noncommercial 4 0 international", "creative commons attribution noncommercial 4 0"],
}
#: Licences that forbid commercial reuse.
NON_COMMERCIAL = {"CC-BY-NC-4.0"}

#: Licence rules: name and sentences in order.  A notice that names the licence is enough by itself.
RULES = [(name, [f"notice {name}"]) for name in NAMES] + [
    ("Apache-2.0", ["apache-compliance", "apache-copy"]),
    ("MIT", ["mit-permission", "mit-warranty"]),
    ("ISC", ["isc-permission", "isc-warranty"]),
    ("GPL-2.0", ["gpl2-free", "gpl-hope"]),
    ("GPL-3.0", ["gpl3-free", "gpl-hope"]),
    ("LGPL-2.1", ["lgpl21-free", "lgpl-hope"]),
    ("AGPL-3.0", ["agpl3-free", "gpl-hope"]),
    ("MPL-2.0", ["mpl2-form", "mpl2-copy"]),
    ("BSD-3-Clause", ["bsd-permitted", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-permitted", "bsd-source", "bsd-binary"]),
]
#: What a notice says around the licence's name.
NOTICE = (
    r"^(?:(?:this|the|all|our) (?:[a-z0-9]+ ){1,4}(?:is|are) )?(?:it is )?"
    r"(?:(?:licensed|released|distributed|published|available|made available) under (?:the )?(?:terms of the )?(?:conditions of the )?"
    r"|spdx license identifier )"
    r"(.+?)(?: or later| only)?(?: public domain dedication)?(?: licen[cs]e)?(?: the license)?(?: see .*)?$"
)
#: A sentence ends at . ! ? : or ; before a space, at a list mark, or at an empty line.
SENTENCE_END = r"[.!?:;][^A-Za-z0-9\x20\x09-\x0D]*[\x20\x09-\x0D]+|\n[\x20\x09]*\n"
#: Words of which every known sentence has one; other sentences need no look-up.
TELLTALE = r"(?i)licen[cs]e|copyright|warrant|redistribut|gpl|mpl|cc0"


def _plain(sentence: str) -> str:
    return re.sub("[^a-z0-9]+", " ", sentence.lower()).strip()


def _identifiers(sentences: Column) -> Column:
    """Identifiers of the known sentences and of notices that name a licence, in order of the text."""
    known = {words: name for name, words in SENTENCES.items()}
    notices = {_plain(called): f"notice {name}" for name, others in NAMES.items() for called in (name, *others)}
    texts, names = (F.create_map(*(F.lit(x) for pair in table.items() for x in pair)) for table in (known, notices))
    telling = F.filter(sentences, lambda s: s.rlike(TELLTALE))
    plain = F.transform(telling, lambda s: F.btrim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " ")))
    found = F.transform(
        plain, lambda s: F.coalesce(F.try_element_at(texts, s), F.try_element_at(names, F.regexp_extract(s, NOTICE, 1)))
    )
    return F.filter(found, lambda x: x.isNotNull())


def _met(found: Column, wanted: list[str]) -> Column:
    """Whether the wanted identifiers occur in this order; other ones may stand between."""
    order = F.array(*(F.lit(x) for x in wanted))
    reached = F.aggregate(found, F.lit(0), lambda k, x: k + F.when(F.get(order, k) == x, 1).otherwise(0))
    return reached == len(wanted)


def find_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``license_sentences``, ``licenses`` and ``reusable`` to every document.

    ``license_sentences`` lists the known sentences in order of the text, read
    once line by line and once with wrapped lines joined.  ``licenses`` lists
    the names of the rules met, in the order of ``RULES``.  ``reusable`` is
    false if any of them forbids commercial reuse, and NULL without a licence;
    licences that ask for changes to be shared alike do not forbid it.
    A BSD text that has all four sentences counts as its longer form only.

    NULL and empty texts have no licence.  Input columns of these names are
    replaced; repeated rows are judged alike.
    """
    # The colon after this mark ends no sentence.
    body = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), "(?i)(SPDX-License-Identifier):", "$1")
    by_line = F.flatten(F.transform(F.split(body, "\n", -1), lambda x: F.split(x, SENTENCE_END, -1)))
    wrapped = F.split(F.regexp_replace(body, r"(?<!\n)\n(?![\x20\x09]*\n)", " "), SENTENCE_END, -1)
    none = F.array().cast("array<string>")

    def named(lines: Column, joined: Column) -> Column:
        met = [
            F.when(
                _met(lines, ids) | _met(joined, ids),
                F.struct(F.lit(name).alias("name"), F.lit(name not in NON_COMMERCIAL).alias("reusable")),
            )
            for name, ids in RULES
        ]
        found = F.array_distinct(F.filter(F.array(*met), lambda x: x.isNotNull()))
        full_bsd = F.exists(found, lambda x: x["name"] == "BSD-3-Clause")
        return F.struct(
            F.when(F.size(lines) >= F.size(joined), lines).otherwise(joined).alias("sentences"),
            F.filter(found, lambda x: ~(full_bsd & (x["name"] == "BSD-2-Clause"))).alias("found"),
        )

    telling = let(_identifiers(by_line), lambda a: let(_identifiers(wrapped), lambda b: named(a, b)))
    judged = docs.drop("license_sentences", "licenses", "reusable").withColumn(
        "license_sentences", F.when(body.rlike(TELLTALE), telling)
    )
    found = F.col("license_sentences.found")
    return judged.select(
        *(F.col(f"`{c}`") for c in judged.columns if c != "license_sentences"),
        F.coalesce("license_sentences.sentences", none).alias("license_sentences"),
        F.coalesce(F.transform(found, lambda x: x["name"]), none).alias("licenses"),
        F.when(F.size(found) > 0, F.forall(found, lambda x: x["reusable"])).alias("reusable"),
    )
