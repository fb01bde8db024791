"""Licences told from their published texts, file notices and SPDX lines."""

from __future__ import annotations

from snapmart.llm import licences
from tests.llm.test_corpus_operators import frame

GPL3 = """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>

            How to Apply These Terms to Your New Programs

    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.
"""
APACHE2 = """
                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/
"""
MPL2 = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""


def test_licences_are_told_from_their_texts(spark):
    texts = {GPL3: ["GPL-3.0-only"], GPL3[GPL3.index("    This program"):]: ["GPL-3.0-or-later"], APACHE2: ["Apache-2.0"], MPL2: ["MPL-2.0"], ISC: ["ISC"],
             ISC.replace(", provided that the above\ncopyright notice and this permission notice appear in all copies", ""): ["0BSD"],
             "# SPDX-License-Identifier: MIT\nimport x": ["MIT"], "// SPDX-License-Identifier: MIT-0": ["MIT-0"],
             "x = 1\n# SPDX-License-Identifier: GPL-2.0-or-later\n\n" + MPL2: ["GPL-2.0-or-later", "MPL-2.0"],
             "The Apache License is older than its version 2.0, of January 2004.": [], GPL3 + "\n\n" + GPL3: ["GPL-3.0-only"]}
    found = {r.doc_id: r for r in licences.scan_licences(frame(spark, list(texts))).collect()}
    assert [found[i].licences for i in range(len(texts))] == list(texts.values())
    assert [m.sentence for m in found[len(texts) - 1].matches] == [1, 3]


def test_every_known_sentence_is_found_and_stands_in_a_rule(spark):
    known = licences.SENTENCES
    found = {r.doc_id: r.sentence_ids for r in licences.scan_licences(frame(spark, list(known.values()))).collect()}
    assert [found[i] for i in range(len(known))] == [[k] for k in known]
    assert {i for _, ids in licences.RULES for i in ids} == set(known)
