"""Licence notices by sentence rules.

Known licence sentences are found in a text whatever their case, signs,
spacing, line breaks and comment signs; their identifiers, in text order, are
matched against rules, each an ordered run of identifiers that stands for a
licence. Full licence texts, notices in files and SPDX lines are thus told by
the same rules. A notice within a longer match is part of it: the text of the
GPL, which ends with a sample notice, is one match.

Rules: NULL or empty texts match nothing; repeated notices are reported at
each place; repeated documents are kept; extra columns are dropped.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known licence sentences by identifier, as the licences print them.
SENTENCES = {
    "mit-released": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "apache2-licensed": "Licensed under the Apache License, Version 2.0.",
    "apache2-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "apache2-copy": "You may obtain a copy of the License at",
    "gpl3-licensed": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-redistribute": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl2-redistribute": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "cc-by-nc4-licensed": "Licensed under CC BY-NC 4.0.",
    "cc-by4-licensed": "Licensed under CC BY 4.0.",
    "cc-by-sa4-licensed": "Licensed under CC BY-SA 4.0.",
    "cc-by4-work": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-nc4-work": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "cc-by-sa4-work": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by4-title": "Creative Commons Attribution 4.0 International Public License",
    "cc-by-sa4-title": "Creative Commons Attribution-ShareAlike 4.0 International Public License",
    "cc-by-nc4-title": "Creative Commons Attribution-NonCommercial 4.0 International Public License",
    "apache2-title": "Apache License Version 2.0, January 2004",
    "gpl3-title": "GNU General Public License Version 3, 29 June 2007",
    "gpl2-title": "GNU General Public License Version 2, June 1991",
    "lgpl3-title": "GNU Lesser General Public License Version 3, 29 June 2007",
    "lgpl21-title": "GNU Lesser General Public License Version 2.1, February 1999",
    "lgpl21-redistribute": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "agpl3-title": "GNU Affero General Public License Version 3, 19 November 2007",
    "agpl3-redistribute": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "mpl2-title": "Mozilla Public License Version 2.0",
    "mpl2-subject": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "epl2-title": "Eclipse Public License - v 2.0",
    "epl2-available": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at",
    "boost-title": "Boost Software License - Version 1.0 - August 17th, 2003",
    "boost-distributed": "Distributed under the Boost Software License, Version 1.0.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "unlicense-released": "This is free and unencumbered software released into the public domain.",
    "cc0-work": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
}

#: Licences by rule: sentence identifiers that follow each other in this order.
RULES = [
    ("MIT", ["mit-released"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["apache2-licensed"]),
    ("Apache-2.0", ["apache2-header", "apache2-copy"]),
    ("GPL-3.0-only", ["gpl3-licensed"]),
    ("GPL-3.0-or-later", ["gpl-redistribute"]),
    ("GPL-2.0-or-later", ["gpl2-redistribute"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("CC-BY-NC-4.0", ["cc-by-nc4-licensed"]),
    ("CC-BY-NC-4.0", ["cc-by-nc4-work"]),
    ("CC-BY-4.0", ["cc-by4-licensed"]),
    ("CC-BY-4.0", ["cc-by4-work"]),
    ("CC-BY-SA-4.0", ["cc-by-sa4-licensed"]),
    ("CC0-1.0", ["cc0-work"]),
    ("CC-BY-SA-4.0", ["cc-by-sa4-work"]),
    ("CC-BY-4.0", ["cc-by4-title"]),
    ("CC-BY-SA-4.0", ["cc-by-sa4-title"]),
    ("CC-BY-NC-4.0", ["cc-by-nc4-title"]),
    ("Apache-2.0", ["apache2-title"]),
    ("GPL-3.0-only", ["gpl3-title"]),
    ("GPL-3.0-only", ["gpl3-title", "gpl-redistribute"]),
    ("GPL-2.0-only", ["gpl2-title"]),
    ("GPL-2.0-only", ["gpl2-title", "gpl2-redistribute"]),
    ("LGPL-3.0-only", ["lgpl3-title"]),
    ("LGPL-2.1-only", ["lgpl21-title"]),
    ("LGPL-2.1-only", ["lgpl21-title", "lgpl21-redistribute"]),
    ("LGPL-2.1-or-later", ["lgpl21-redistribute"]),
    ("AGPL-3.0-only", ["agpl3-title"]),
    ("AGPL-3.0-only", ["agpl3-title", "agpl3-redistribute"]),
    ("AGPL-3.0-or-later", ["agpl3-redistribute"]),
    ("MPL-2.0", ["mpl2-title"]),
    ("MPL-2.0", ["mpl2-subject"]),
    ("EPL-2.0", ["epl2-title"]),
    ("EPL-2.0", ["epl2-available"]),
    ("BSL-1.0", ["boost-title"]),
    ("BSL-1.0", ["boost-distributed"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-and"]),
    ("0BSD", ["0bsd-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("Unlicense", ["unlicense-released"]),
]

#: Further licences that are told by their SPDX line. Signs don't count, so the older GPL-2.0+ is reported as GPL-2.0.
SPDX_ONLY = ["Artistic-2.0", "BSD-3-Clause-Clear", "BSD-4-Clause", "CC-BY-3.0", "CC-BY-SA-3.0", "CDDL-1.0", "EPL-1.0", "EUPL-1.2", "GPL-2.0",
             "GPL-3.0", "LGPL-2.1", "LGPL-3.0-or-later", "MIT-0", "MPL-1.1", "OFL-1.1", "PostgreSQL", "Python-2.0", "WTFPL"]
for _licence in sorted({name for name, _ in RULES} | set(SPDX_ONLY)):
    SENTENCES[f"spdx-{_licence}"] = f"SPDX-License-Identifier: {_licence}"
    RULES.append((_licence, [f"spdx-{_licence}"]))

#: A character between words, and one that does not end the line.
SIGN, SIGN_IN_LINE = r"[^\p{L}\p{N}]", r"[^\p{L}\p{N}\n]"
#: What ends a sentence, besides a line end at either border of a known one.
STOP = r"[.!?:]\s"


def normal_sentence(sentence: Column) -> Column:
    """Letters and digits in lower case, everything between them as one blank."""
    return F.trim(F.regexp_replace(F.lower(sentence), f"{SIGN}+", " "))


def sentence_pattern(sentence: str) -> str:
    """Expression for a sentence wherever its lines break.

    Between two words there may be one line end with comment signs around it,
    but neither a blank line nor a stop that the sentence itself does not have.
    A sentence given without a stop at its end may go on.
    """
    *words, rest = re.findall(r"[^\W_]+|[\W_]+", sentence.strip() + " ")
    gap = f"(?={SIGN}){SIGN_IN_LINE}*+(?:\\n{SIGN_IN_LINE}*+)?+"
    unstopped = f"(?!{SIGN_IN_LINE}*?{STOP})"
    pattern = "".join(w if w.isalnum() else gap if re.search(STOP, w) else unstopped + gap for w in words)
    return pattern + (f"(?={SIGN_IN_LINE}*(?:\\n|\\z|(?<=[.!?:])\\s))" if re.search(STOP, rest) else f"(?={SIGN}|\\z)")


def scan_licences(documents: DataFrame, sentences: dict[str, str] = SENTENCES,
                  rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """One row per document of (doc_id, text).

    ``sentence_ids`` lists the known sentences found in text order,
    ``matches`` the licence and first sentence number of every rule matched at
    every place, where the longest rule wins over rules that begin it, and
    ``licences`` the distinct licences by name.
    """
    spark = documents.sparkSession
    known = spark.range(1).select(F.map_from_arrays(
        F.array(*[normal_sentence(F.lit(s)) for s in sentences.values()]), F.array(*[F.lit(i) for i in sentences])).alias("m")).first()["m"]
    by_text = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    # A sentence begins the text or follows signs that hold a stop or line end; each run of signs is tried once, from its first.
    begin = f"(?:^|(?<=[\\p{{L}}\\p{{N}}])(?={SIGN}*?(?:\\n|{STOP}))){SIGN}*+"
    any_known = "|".join(sentence_pattern(s) for s in sorted(sentences.values(), key=len, reverse=True))
    said = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(f"(?iu){begin}({any_known})"), F.lit(1))
    found = documents.select("doc_id", F.transform(said, lambda s: by_text[normal_sentence(s)]).alias("sentence_ids"))
    places = F.when(F.size("sentence_ids") > 0, F.sequence(F.lit(1), F.size("sentence_ids"))).otherwise(F.array().cast("array<int>"))

    def rule_at(place: Column) -> Column:
        longest_first = sorted(rules, key=lambda r: -len(r[1]))
        return F.coalesce(*[F.when(F.slice("sentence_ids", place, len(ids)) == F.array(*[F.lit(i) for i in ids]),
                                   F.struct(F.lit(name).alias("licence"), F.lit(len(ids)).alias("length"))) for name, ids in longest_first])

    def covered(i: Column) -> Column:
        """Whether a match that began up to a rule's length before reaches over place ``i``."""
        longest = max((len(ids) for _, ids in rules), default=1)
        return reduce(or_, (F.coalesce((i >= k) & (F.get("rules", i - k)["length"] > k), F.lit(False)) for k in range(1, longest)), F.lit(False))

    found = found.select("*", F.transform(places, rule_at).alias("rules"))
    numbered = F.transform("rules", lambda r, i: F.struct(r["licence"].alias("licence"), (i + 1).alias("sentence"), covered(i).alias("covered")))
    matches = F.transform(F.filter(numbered, lambda m: m["licence"].isNotNull() & ~m["covered"]), lambda m: F.struct(m["licence"].alias("licence"), m["sentence"].alias("sentence")))
    return found.select("doc_id", "sentence_ids", matches.alias("matches")).withColumn(
        "licences", F.array_sort(F.array_distinct("matches.licence")))
