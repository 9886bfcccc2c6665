"""Licence scan: passages of documents compared with licence templates.

The score is the Dice coefficient over distinct word bigrams.  A passage can only
reach the threshold if it holds enough bigrams of the template within the template's
length, so other places are not compared.  All of it is one pass of Spark functions,
without a shuffle.  Of the long licence texts a characteristic paragraph stands for
the whole.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LICENCES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3",
    "MPL-2.0": "This work is subject to the terms of the Mozilla Public License, version 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "MIT text": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions
        of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
        BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN
        NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN
        AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
        OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC text": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE
        SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
        IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
        DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
        PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
        WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "Apache-2.0 header": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License.""",
    "Apache-2.0 text": """Grant of Copyright License. Subject to the terms and conditions of this License, each Contributor
        hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license
        to reproduce, prepare Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work
        and such Derivative Works in Source or Object form.""",
    "GPL-3.0 header": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.""",
    "GPL-2.0 header": """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your
        option) any later version.""",
    "GPL-3.0 text": """The GNU General Public License is a free, copyleft license for software and other kinds of works. The
        licenses for most software and other practical works are designed to take away your freedom to share and change
        the works. By contrast, the GNU General Public License is intended to guarantee your freedom to share and change
        all versions of a program--to make sure it remains free software for all its users.""",
    "GPL-2.0 text": """The licenses for most software are designed to take away your freedom to share and change it. By
        contrast, the GNU General Public License is intended to guarantee your freedom to share and change free
        software--to make sure the software is free for all its users.""",
    "BSD-2-Clause text": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
        above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS
        IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
        MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.""",
    "BSD-3-Clause text": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
        above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without specific prior written
        permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
        WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
        PURPOSE ARE DISCLAIMED.""",
}


def _words(text: str) -> list[str]:
    return re.sub(r"[\W_]+", " ", text.lower()).split()


def _pairs(text: str) -> list[str]:
    words = _words(text)
    return list(map(" ".join, zip(words, words[1:], strict=False)))


def _template(name: str, text: str) -> Column:
    pairs = _pairs(text)
    return F.struct(F.lit(name).alias("name"), F.lit(len(pairs)).alias("length"), F.array(*map(F.lit, sorted(set(pairs)))).alias("pairs"))


def bigrams(words: Column) -> Column:
    """The pairs of neighbouring words, in order."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n), lambda a, b: F.concat(a, F.lit(" "), b))


def _apart(windows: Column) -> Column:
    """Of windows that share half or more of the earlier one, in order of their starts, the best.

    That is the one with the highest score, then the longest, then the last by name.
    """

    def worth(w: Column) -> Column:
        return F.struct(w["score"], w["stop"] - w["start"], w["name"])

    def add(done: Column, window: Column) -> Column:
        last, one = F.get(done, F.size(done) - 1), F.array(window)
        new = (F.size(done) == 0) | (2 * window["start"] > last["start"] + last["stop"])
        better = F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), one)
        return F.when(new, F.concat(done, one)).when(worth(window) > worth(last), better).otherwise(done)

    none = F.array().cast("array<struct<start:int,stop:int,score:double,name:string>>")
    return F.aggregate(F.sort_array(windows), none, add)


def find_licences(docs: DataFrame, templates: Mapping[str, str] = LICENCES, least: float = 0.8) -> DataFrame:
    """A row for each passage that matches: ``doc_id``, ``licence`` (the best), ``score``, ``start`` and ``passage``.

    A passage has as many words as the template and may start at any word of the
    text, so lines and paragraphs don't matter, nor do upper case, punctuation and
    white space.  ``start`` is its first word, from 0, and ``passage`` its words.
    Null and empty texts match nothing; a repeated row gives its matches again.
    """
    known = {name: _pairs(text) for name, text in templates.items() if _pairs(text)}
    if not known:
        raise ValueError("no template has two words")
    every = sorted({pair for pairs in known.values() for pair in pairs})
    # a passage with fewer template pairs than this share can't reach the score at any size
    share = least / (2 - least)
    plain = F.btrim(F.lower(F.regexp_replace("text", r"[^\p{L}\p{N}]+", " ")))
    # explode over one-element arrays keeps each step from being computed again for every use
    words = docs.where("text is not null").select("doc_id", F.explode(F.array(F.split(plain, " "))).alias("words"))
    paired = words.select("doc_id", "words", F.explode(F.array(bigrams(F.col("words")))).alias("pairs"))
    places = F.filter(F.sequence(F.lit(0), F.size("pairs") - 1), lambda i: F.get("pairs", i).isin(every))
    placed = paired.where(F.size("pairs") > 0).select("*", F.explode(F.array(places)).alias("places"))
    placed = placed.where(F.size("places") >= min(len(set(pairs)) for pairs in known.values()) * share)
    present = F.array_distinct(F.transform("places", lambda i: F.get("pairs", i)))
    placed = placed.select("*", F.explode(F.array(present)).alias("present"))

    def possible(template: Column) -> Column:
        return F.size(F.array_intersect("present", template["pairs"])) >= F.size(template["pairs"]) * F.lit(share)

    def windows(template: Column) -> Column:
        m = F.size(template["pairs"])
        needed = F.ceil(m * F.lit(share)).cast("int")

        def scored(i: Column) -> Column:
            pairs = F.array_distinct(F.slice("pairs", i + 1, template["length"]))
            dice = F.lit(2.0) * F.size(F.array_intersect(pairs, template["pairs"])) / (F.size(pairs) + m)
            stop = F.least(i + template["length"], F.size("pairs"))
            return F.struct(i.alias("start"), stop.alias("stop"), dice.alias("score"), template["name"].alias("name"))

        def dense(own: Column) -> Column:
            starts = F.filter(own, lambda i, k: F.get(own, k + needed - 1) - i < template["length"])
            return F.filter(F.transform(starts, scored), lambda w: w["score"] >= least)

        own = F.filter("places", lambda i: F.array_contains(template["pairs"], F.get("pairs", i)))
        return F.flatten(F.transform(F.array(own), dense))

    likely = placed.select("*", F.explode(F.array(F.filter(F.array(*(_template(n, templates[n]) for n in known)), possible))).alias("likely"))
    found = likely.where(F.size("likely") > 0).select("*", F.explode(F.array(F.flatten(F.transform("likely", windows)))).alias("windows"))
    best = found.where(F.size("windows") > 0).select("doc_id", "words", F.explode(_apart(F.col("windows"))).alias("best"))
    passage = F.array_join(F.slice("words", F.col("best.start") + 1, F.col("best.stop") - F.col("best.start") + 1), " ")
    return best.select("doc_id", F.col("best.name").alias("licence"), "best.score", "best.start", passage.alias("passage"))
