"""Finds licence notices and texts by the Dice coefficient of word bigrams.

Templates are one-sentence notices, file headers and whole licence texts. They are compared with
windows of words, so that line ends and white space do not matter. A Dice coefficient of at least t
is only possible between sets whose sizes differ by a factor of (2 - t) / t at most, so other windows
are not compared, nor templates of which the text lacks too many bigrams. Where matches overlap, the
one that shares the most bigrams wins, then the most similar, then the first template.

Similar notices can name different licences, so a passage must also have the names, qualifiers and
versions of its template and no others ("Lesser", "NonCommercial", "version 2"), and no negation.

The GPL and the Apache License are found by their title and opening, and by the header that they
tell authors to use. Null and empty texts hold no notice.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

AS_IS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE
USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
BSD_3 = BSD_2 + """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN
NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear in
all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE
FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION,
ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""
MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""


def gnu_header(version: str, kind: str = "") -> str:
    name = f"GNU {kind}General Public License"
    return f"""This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more
details.
You should have received a copy of the {name} along with this program. If not, see
<https://www.gnu.org/licenses/>."""


def gnu_opening(title: str, years: str) -> str:
    return f"""{title} Copyright (C) {years} Free Software Foundation, Inc. Everyone is permitted to copy
and distribute verbatim copies of this license document, but changing it is not allowed."""


def gnu_notice(kind: str, version: str) -> str:
    return f"This work is licensed under the GNU {kind}General Public License, version {version}."


# The terms that Creative Commons licences add to attribution.
CC_TERMS = {"NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
CC_LICENSES = [(), ("NC",), ("SA",), ("ND",), ("NC", "SA"), ("NC", "ND")]


def cc_notices() -> Iterator[tuple[str, str]]:
    for terms in CC_LICENSES:
        short = "-".join(("BY", *terms))
        name = "-".join(("Attribution", *(CC_TERMS[term] for term in terms)))
        yield f"CC-{short}-4.0", f"Licensed under CC {short} 4.0."
        yield f"CC-{short}-4.0", (f"This work is licensed under a Creative Commons {name} 4.0 "
                                  "International License.")


# Notices and texts by SPDX identifier, as authors put them into files and pages.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the Software), to deal in the Software "
            "without restriction."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use "
                   "this file except in compliance with the License."),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1."),
    ("GPL-2.0", gnu_notice("", "2")),
    ("GPL-3.0", gnu_notice("", "3")),
    ("LGPL-2.1", gnu_notice("Lesser ", "2.1")),
    ("LGPL-3.0", gnu_notice("Lesser ", "3")),
    ("AGPL-3.0", gnu_notice("Affero ", "3")),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under "
                "the terms of the GNU General Public License as published by the Free Software "
                "Foundation, either version 3 of the License, or any later version."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without "
                     "modification, are permitted provided that the following conditions are "
                     "met."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose "
            "with or without fee is hereby granted."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License."),
    *cc_notices(),
    ("MIT", MIT),
    ("ISC", ISC),
    ("BSD-2-Clause", f"{BSD_2}\n{AS_IS}"),
    ("BSD-3-Clause", f"{BSD_3}\n{AS_IS}"),
    ("Apache-2.0", APACHE_HEADER),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND "
                   "CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("MPL-2.0", MPL_HEADER),
    ("GPL-2.0", gnu_header("2")),
    ("GPL-3.0", gnu_header("3")),
    ("AGPL-3.0", gnu_header("3", "Affero ")),
    ("LGPL-3.0", gnu_header("3", "Lesser ")),
    ("LGPL-2.1", gnu_header("2.1", "Lesser ").replace("program", "library")),
    ("GPL-2.0", gnu_opening("GNU GENERAL PUBLIC LICENSE Version 2, June 1991", "1989, 1991")),
    ("GPL-3.0", gnu_opening("GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", "2007")),
    ("AGPL-3.0", gnu_opening("GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007", "2007")),
    ("LGPL-2.1", gnu_opening("GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
                             "1991, 1999")),
    ("LGPL-3.0", gnu_opening("GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007", "2007")),
    ("GFDL-1.3", gnu_opening("GNU Free Documentation License Version 1.3, 3 November 2008",
                             "2000, 2001, 2002, 2007, 2008")),
]
WORD = re.compile(r"\w+")
# What tells licences with similar notices apart, in lower-cased words joined by spaces.
SIGN = re.compile(r"\b(mit|apache|gnu|bsd|isc|mozilla|eclipse|lesser|library general|affero"
                  r"|non ?commercial|no ?deriv\w*|share ?alike|nc|nd|sa|not|never|no longer)\b")
VERSION = re.compile(r"\b(?:version|v|by|nc|nd|sa|attribution|\w*commercial|\w*alike|\w*derivatives) ?"
                     r"(\d+)\b(?: ([1-9])\b)?")
NEGATION = re.compile(r"(?:\b(?:not|never|no longer)|n['’]t)\b[^.!?;:]*$", re.IGNORECASE)


Bigram = tuple[str, str]


class Match(NamedTuple):
    shared: int
    score: float
    start: int
    end: int


def word_bigrams(text: str) -> list[Bigram]:
    words = WORD.findall(text.lower())
    return list(zip(words, words[1:]))


def signs(words: list[str]) -> set[str | tuple[str, str]]:
    """Names, qualifiers, negations and (major, minor) versions in lower-cased words."""
    text = " ".join(words)
    return {sign.replace(" ", "") for sign in SIGN.findall(text)} | set(VERSION.findall(text))


@cache
def template_signs(place: int) -> set[str | tuple[str, str]]:
    return signs(WORD.findall(NOTICES[place][1].lower()))


@cache
def template_index() -> tuple[list[frozenset[Bigram]], dict[Bigram, list[int]]]:
    templates, holders = [], {}
    for place, (_, notice) in enumerate(NOTICES):
        templates.append(frozenset(word_bigrams(notice)))
        for bigram in templates[-1]:
            holders.setdefault(bigram, []).append(place)
    return templates, holders


def widest_window(size: int, least: float) -> int:
    return math.floor(size * (2 - least) / least + 1e-9)


def best_from(bigrams: list[Bigram], start: int, template: frozenset[Bigram],
              least: float) -> Match | None:
    """The most similar window that starts at a place."""
    size, seen, shared, best = len(template), set(), 0, None
    for end in range(start, min(len(bigrams), start + widest_window(size, least))):
        bigram = bigrams[end]
        if bigram in seen:
            continue
        seen.add(bigram)
        if bigram in template:
            shared += 1
            score = 2 * shared / (len(seen) + size)
            if score >= least and (best is None or score > best.score):
                best = Match(shared, score, start, end + 1)
    return best


def template_matches(bigrams: list[Bigram], template: frozenset[Bigram],
                     least: float) -> Iterator[Match]:
    """The best windows that do not overlap, from left to right."""
    needed = math.ceil(len(template) * least / (2 - least) - 1e-9)
    widest = widest_window(len(template), least)
    hits = [i for i, bigram in enumerate(bigrams) if bigram in template]
    best = None
    for start, far in zip(hits, hits[needed - 1:]):
        if best and start >= best.end:
            yield best
            best = None
        if far < start + widest:
            found = best_from(bigrams, start, template, least)
            if found and (best is None or found.score > best.score):
                best = found
    if best:
        yield best


def find_notices(text: str | None, least: float) -> Iterator[tuple[str, float, str]]:
    """(licence, similarity, passage) for each passage that matches a template."""
    templates, holders = template_index()
    held: Counter[int] = Counter()
    for bigram in holders.keys() & set(word_bigrams(text or "")):
        held.update(holders[bigram])
    likely = [place for place, shared in held.items()
              if shared * (2 - least) >= least * len(templates[place]) - 1e-9]
    if not likely:
        return
    words = list(WORD.finditer(text))
    lowered = [word.group().lower() for word in words]
    bigrams = list(zip(lowered, lowered[1:]))

    def names_it(match: Match, place: int) -> bool:
        before = text[words[max(match.start - 3, 0)].start():words[match.start].start()]
        return (signs(lowered[match.start:match.end + 1]) == template_signs(place)
                and not NEGATION.search(before))

    matches = [(match, -place) for place in likely
               for match in template_matches(bigrams, templates[place], least)
               if names_it(match, place)]
    taken, kept = bytearray(len(words)), []
    for match, place in sorted(matches, key=lambda m: (m[0].shared, m[0].score, m[1]), reverse=True):
        if not any(taken[match.start:match.end + 1]):
            taken[match.start:match.end + 1] = b"\1" * (match.end + 1 - match.start)
            kept.append((match.start, match.end, match.score, -place))
    for start, end, score, place in sorted(kept):
        yield NOTICES[place][0], score, text[words[start].start():words[end].end()]


def scan_licenses(text: Column, least: float = 0.8) -> Column:
    """array<struct<license, similarity, notice>> in the order of the text."""

    @F.arrow_udf("array<struct<license: string, similarity: double, notice: string>>")
    def scan_batch(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("license", pa.string()), ("similarity", pa.float64()),
                          ("notice", pa.string())])
        rows = [[dict(zip(("license", "similarity", "notice"), found))
                 for found in find_notices(text.as_py(), least)] for text in texts]
        return pa.array(rows, pa.list_(kind))

    return scan_batch(text)
