"""Licence scan of a tree of files.

What a file says about its licence is compared with the wordings of known licences by
the cosine of their TF-IDF vectors: the words around each mention of a licence with the
licences' names (as in notices, SPDX tags and titles of licence files), and the file as a whole,
and what follows the opening words of a licence text, with the licences that are usually given as a
text without a name. A
file without a notice of its own gets the licence of the nearest directory above it that
holds a licence file (LICENSE, COPYING, ...).
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names by SPDX identifier; the identifier itself is always one. Words of _COMMON don't count.
NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU AGPL version 3", "AGPLv3", "AGPL-3.0-only", "AGPL-3.0-or-later"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License", "BSD-style 2-Clause License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License", "BSD-style 3-Clause License"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0", "CC BY 4.0", "Attribution 4.0 International"),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0", "CC BY-NC 4.0", "Attribution-NonCommercial 4.0 International"),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0", "CC BY-SA 4.0", "Attribution-ShareAlike 4.0 International"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU General Public License, version 2.0", "GNU GPL version 2", "GPLv2", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-2.0+"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU General Public License, version 3.0", "GNU GPL version 3", "GPLv3", "GPL-3.0-only", "GPL-3.0-or-later", "GPL-3.0+"),
    "ISC": ("ISC License",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "GNU LGPL version 2.1", "LGPLv2.1", "LGPL-2.1-only", "LGPL-2.1-or-later"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU LGPL version 3", "LGPLv3", "LGPL-3.0-only", "LGPL-3.0-or-later"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, version 2.0",),
}
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_BSD_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS ``AS IS'' AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software. THE
SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""
#: Licences that files hold as a text without a name.
TEXTS = {"BSD-2-Clause": _BSD_CONDITIONS + _BSD_WARRANTY, "BSD-3-Clause": _BSD_CONDITIONS + _BSD_NAMES + _BSD_WARRANTY, "ISC": _ISC, "MIT": _MIT}

_COMMON = frozenset("""a an and any are as at available be code covered distributed either file for form free foundation governed if in is it its
    later licence licences license licensed licenses of on or option project published released software source spdx-license-identifier
    subject terms that the this to under use used v version work your""".split())
_MENTION = r"licen[cs]|spdx"
_SPEAKS = r"(?i)licen[cs]|spdx|copyright|permission|redistribution"
_AROUND = ((1, 0), (3, 0), (5, 0), (0, 1), (0, 3), (0, 6), (1, 3), (3, 3), (5, 4), (5, 16))  # words before and after a mention
_LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-][^/]*)?$"
_BREAK = r"[^a-z0-9.+-]+|[.-]+(?![a-z0-9])|(?<![a-z0-9])[.+-]+"


def _words(text: str) -> list[str]:
    return [w for w in re.split(_BREAK, text.lower()) if w]


def _weights(wordings: list[tuple[str, str]]) -> tuple[dict[str, float], list[tuple[int, str, int, str, float]]]:
    """Inverse document frequency of each word, and unit TF-IDF vectors as (wording, licence, its words, word, weight)."""
    counts = [Counter(w for w in _words(text) if w not in _COMMON) for _, text in wordings]
    df = Counter(w for own in counts for w in own)
    idf = {w: math.log((1 + len(counts)) / (1 + n)) + 1 for w, n in df.items()}
    rows = []
    for i, ((licence, _), own) in enumerate(zip(wordings, counts, strict=True)):
        norm = math.sqrt(sum((n * idf[w]) ** 2 for w, n in own.items()))
        rows += [(i, licence, len(own), w, n * idf[w] / norm) for w, n in own.items()]
    return idf, rows


def _closest(parts: DataFrame, wordings: list[tuple[str, str]], least: float, whole: bool) -> DataFrame:
    """path, at, licence and score of each wording at `least` that close to a part (path, at, part, words).

    With `whole`, all words of the wording must occur: a name without its version is no name.
    """
    spark = parts.sparkSession
    idf, vectors = _weights(wordings)
    templates = F.broadcast(spark.createDataFrame(vectors, "wording int, licence string, size int, word string, weight double"))
    known = F.broadcast(spark.createDataFrame(list(idf.items()), "word string, idf double"))
    key = ["path", "at", "part"]
    counted = parts.select(*key, F.explode("words").alias("word")).where(~F.col("word").isin(*_COMMON)).groupBy(*key, "word").agg(F.count("*").alias("n"))
    weighed = counted.join(known, "word", "left").withColumn("w", F.col("n") * F.coalesce("idf", F.lit(math.log(1 + len(wordings)) + 1)))
    norms = weighed.groupBy(*key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    dots = weighed.join(templates, "word").groupBy(*key, "wording", "licence", "size").agg(F.sum(F.col("w") * F.col("weight")).alias("dot"), F.count("*").alias("met"))
    dots = dots.where(F.col("met") == F.col("size")) if whole else dots
    return dots.join(norms, key).select("path", "at", "licence", (F.col("dot") / F.col("norm")).alias("score")).where(F.col("score") >= least)


def _places(words: DataFrame, wanted: Callable[[Column], Column]) -> DataFrame:
    """path, words, and each place `at` of a word that is wanted."""
    places = F.transform("words", lambda word, at: F.when(wanted(word), at))
    return words.select("path", "words", F.explode(F.filter(places, lambda at: at.isNotNull())).alias("at"))


def notices_of(files: DataFrame, names: dict[str, tuple[str, ...]] = NAMES, texts: dict[str, str] = TEXTS, least: float = 0.6, least_text: float = 0.8) -> DataFrame:
    """The licence that each `path` states first: path, licence, score.

    A name counts from a similarity of `least`, a licence text from `least_text`. Licence
    texts name other licences further down, so the first statement counts, and of several at one place the closest.
    """
    speaking = files.where(F.col("path").isNotNull() & F.col("text").rlike(_SPEAKS)).distinct()
    words = speaking.select("path", F.filter(F.split(F.lower("text"), _BREAK), lambda w: w != "").alias("words"))
    mentions = _places(words, lambda word: word.rlike(_MENTION))
    around = [F.slice("words", F.greatest(F.col("at") - a, F.lit(0)) + 1, F.least("at", F.lit(a)) + b + 1) for a, b in _AROUND]
    near = mentions.select("path", "at", F.posexplode(F.array(*around)).alias("part", "words"))
    raw = [_words(text) for text in texts.values()]
    openings = sorted({" ".join(own[:3]) for own in raw})
    first_words = sorted({own[0] for own in raw})
    begun = _places(words, lambda word: word.isin(first_words)).where(F.array_join(F.slice("words", F.col("at") + 1, 3), " ").isin(openings))
    bodies = [F.slice("words", F.col("at") + 1, n) for n in sorted({len(own) for own in raw})]
    wholes = words.where(F.arrays_overlap("words", F.array(*map(F.lit, first_words)))).select("path", F.lit(0).alias("at"), F.lit(-1).alias("part"), "words")
    wholes = wholes.union(begun.select("path", "at", F.posexplode(F.array(*bodies)).alias("part", "words")))
    named = _closest(near, [(k, n) for k, own in names.items() for n in (k, *own)], least, whole=True)
    found = named.union(_closest(wholes, list(texts.items()), least_text, whole=False))
    first = F.min(F.struct("at", (-F.col("score")).alias("far"), "licence")).alias("first")
    return found.groupBy("path").agg(first).select("path", "first.licence", (-F.col("first.far")).alias("score"))


def _folder(path: str | Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licences(files: DataFrame, names: dict[str, tuple[str, ...]] = NAMES, texts: dict[str, str] = TEXTS) -> DataFrame:
    """`files` (with `path` and `text`) without their text, with licence, licence_origin, licence_score and licence_folder.

    Origin is `notice` (of the file's own) or `folder` (of the nearest folder above with
    a licence file); all four are null where neither exists. Of several licence files in a
    folder the one closest to a notice counts. Files with a null path or text can
    only inherit, or get nothing. Columns of the same names are replaced.
    """
    own = notices_of(files.select("path", "text"), names, texts)
    best = F.max(F.struct("score", "licence")).alias("best")
    licensed = own.where(F.regexp_extract("path", r"[^/]*$", 0).rlike(_LICENCE_FILE)).groupBy(_folder("path").alias("above")).agg(best)
    folders = files.select(_folder("path").alias("_folder")).where("_folder IS NOT NULL").distinct()
    parts = F.split("_folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    nearest = F.max_by(F.struct("above", "best"), F.length("above")).alias("near")
    inherited = folders.select("_folder", F.explode(F.array_distinct(above)).alias("above")).join(licensed, "above").groupBy("_folder").agg(nearest)
    result = files.drop("text", "licence", "licence_origin", "licence_score", "licence_folder").withColumn("_folder", _folder("path"))
    result = result.join(own.select("path", F.struct("licence", "score").alias("_own")), "path", "left").join(inherited, "_folder", "left")
    noticed, passed = F.col("_own").isNotNull(), F.col("near").isNotNull()
    return result.withColumns({
        "licence": F.coalesce("_own.licence", "near.best.licence"),
        "licence_origin": F.when(noticed, "notice").when(passed, "folder"),
        "licence_score": F.coalesce("_own.score", "near.best.score"),
        "licence_folder": F.when(~noticed, F.col("near.above")),
    }).drop("_folder", "_own", "near")
