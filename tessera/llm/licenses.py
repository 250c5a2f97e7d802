"""Find licence notices in documents and name the licence family.

Notices are judged as paragraphs, however their lines are wrapped. A logistic regression over one- and
two-word n-grams, trained on notices of the known families, on other notices and on all ordinary
paragraphs of the corpus itself, gives each paragraph a family or none. A prediction counts only above a probability that
hardly any ordinary paragraph reaches, and a family only if the paragraph has most words of one of its
notices; otherwise the licence is called unknown.

Few paragraphs are ever scored: from the weights follows a short list of n-grams without which no
paragraph can reach the threshold, and only paragraphs with one of them go to the model. To the model a
paragraph is the set of n-grams that it shares with the notices. Few such sets differ, so all ordinary
paragraphs are trained on as a short table of sets and how often each occurs.
"""

from __future__ import annotations

import math
import re

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.patterns import NO_WORD, WORD
from tessera.llm.tables import saved

#: Usual notices by licence family, one text for each paragraph.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "cc": [
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-SA 4.0",
        "Published under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU General Public License along with this program.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "mit": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "SPDX-License-Identifier: MIT",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
        "SPDX-License-Identifier: MPL-2.0",
    ],
}
#: Notices outside these families, which are reported as unknown.
OTHER_NOTICES = [
    "All rights reserved",
    "Copyright 2020 by the authors. All rights reserved",
    "Copyright (c) the contributors",
    "Licensed under the Eclipse Public License 2.0",
    "Released under the ISC License",
    "Reproduced with permission of the copyright holder",
    "Released into the public domain",
    "Unauthorized copying of this file is strictly prohibited",
]
FAMILIES = ["none", *NOTICES, "unknown"]
#: Words and pairs of words that speak of licences. A paragraph with none of them is ordinary.
LICENCE_TERMS = [
    *("license", "licenses", "licensed", "licensee", "sublicense", "licence", "licences", "licenced", "copyright", "copyrights", "copyrighted"),
    *("redistribute", "redistributed", "redistribution", "redistributions", "cc by", "rights reserved", "public domain", "free software"),
    *("unauthorized copying", "unauthorised copying", "permission is", "permission notice", "as is"),
]
#: Weight of all ordinary paragraphs together in the training, or their number if that is lower.
ORDINARY_WEIGHT = 4000.0
#: N-grams that more than this share of ordinary paragraphs have tell nothing and are left out.
MAX_ORDINARY_SHARE = 0.002
#: Weight of a notice in the training.
NOTICE_WEIGHT = 10.0
#: Share of ordinary paragraphs that must stay below the threshold.
ORDINARY_SHARE = 0.999
MIN_TEMPLATE_SHARE = 0.7
MIN_PROBABILITY = 0.9
#: A line of more characters isn't wrapped, so the next line starts a paragraph.
WRAPPED_LINE = 120

#: Line feeds between paragraphs: after the end of a sentence, after a long line, and next to an empty line.
_BREAK = rf"\n(?:(?<=[.!?:;。！？][\"')\]]?[ \t\r]?\n)|(?<=[^\n]{{{WRAPPED_LINE}}}\n)|(?=[\s#*/;-]*(?:\n|\z))|(?<=\n[ \t\r#*/;-]{{0,8}}\n))"


def _words(text: Column) -> Column:
    return F.split(F.lower(text), NO_WORD)


def _with_grams(paragraphs: DataFrame, known: list[str]) -> DataFrame:
    """Add ``grams``: those of the known one- and two-word n-grams that ``notice`` has, in order."""
    parts = sorted({word for gram in known for word in gram.split(" ")})
    worded = paragraphs.withColumn("_words", _words(F.col("notice")))
    # A pair is put together only where both its words can be part of a known one.
    kept = worded.withColumn("_kept", F.transform("_words", lambda w: F.when(w.isin(parts), w)))
    pairs = F.expr("zip_with(_kept, slice(_kept, 2, 1 << 30), (a, b) -> if(a is null or b is null, null, concat(a, ' ', b)))")
    grams = F.filter(F.concat("_kept", pairs), lambda g: F.coalesce(g.isin(known), F.lit(False)))
    return kept.withColumn("grams", F.array_sort(F.array_distinct(grams))).drop("_words", "_kept")


def _python_words(text: str) -> list[str]:
    return re.findall(WORD, text.lower())


def _training_notices() -> list[tuple[float, str]]:
    """Every notice whole, without its first or last words, and long ones in parts, as notices are often cut or varied."""
    rows = []
    for family, notices in [*NOTICES.items(), ("unknown", OTHER_NOTICES)]:
        for notice in notices:
            words = notice.split()
            parts = [words, words] if family == "unknown" else [words, words[1:], words[:-1], words[2:]]
            parts += [words[at : at + 16] for at in range(8, len(words) - 8, 8)]
            rows += [(float(FAMILIES.index(family)), " ".join(part)) for part in parts]
    return rows


def _template_share(words: Column, family: str) -> Column:
    """The largest share of a notice's words that a paragraph has, over the family's notices."""
    texts = [F.array(*map(F.lit, dict.fromkeys(_python_words(n)))) for n in NOTICES[family]]
    return F.greatest(F.lit(0.0), *(F.size(F.array_intersect(words, n)) / F.size(n) for n in texts))


def _paragraphs(documents: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, ``place`` and ``notice``, the text, of every paragraph."""
    texts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string").alias("text"))
    return texts.select("row", "doc_id", F.posexplode(F.split("text", _BREAK)).alias("place", "notice"))


def ordinary_grams(documents: DataFrame, known: list[str]) -> DataFrame:
    """The sets of known n-grams (``grams``) in all different paragraphs that don't speak of licences, and the number ``n`` of paragraphs with each."""
    worded = _with_grams(_paragraphs(documents).select("notice").where(F.col("notice").rlike(WORD)), sorted({*known, *LICENCE_TERMS}))
    plain = worded.where(~F.arrays_overlap("grams", F.array(*map(F.lit, LICENCE_TERMS))))
    return plain.select(F.xxhash64("notice").alias("hash"), "grams").distinct().groupBy("grams").agg(F.count("*").alias("n"))


def telling_grams(model: LogisticRegressionModel, vocabulary: list[str], threshold: float) -> list[str]:
    """The n-grams without which no text can be a notice with a probability above ``threshold``.

    A text passes only if some class beats "none" by a margin. Per class, n-grams are left out from the
    smallest advantage upwards, as long as all of them together stay below that margin.
    """
    weights, bias = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    margin = math.log(threshold / (1 - threshold) / (len(bias) - 1))
    telling: set[str] = set()
    for k in range(1, len(bias)):
        gained, reached = weights[k] - weights[0], bias[k] - bias[0]
        for at in gained.argsort():
            reached += max(0.0, gained[at])
            if reached >= margin and gained[at] > 0:
                telling.add(vocabulary[at])
    return sorted(telling)


def find_licenses(documents: DataFrame) -> DataFrame:
    """A row for each paragraph that is a licence notice.

    Columns: ``doc_id``, ``line_no`` (its first line, from 0), ``n_lines``, ``notice``, ``family`` and
    ``probability``. ``family`` is ``unknown`` where a paragraph speaks of a licence but fits no family's
    notice. Null and empty texts have no notices; repeated rows are each reported; texts are read whole,
    and other columns are ignored.
    """
    notices = documents.sparkSession.createDataFrame(_training_notices(), "label double, notice string").coalesce(1)
    known = sorted({g for _, n in _training_notices() for w in [_python_words(n)] for g in [*w, *map(" ".join, zip(w, w[1:]))]})
    sets = saved(ordinary_grams(documents, known), "ordinary-paragraphs")
    total = sets.agg(F.sum("n")).first()[0] or 0
    counts = sets.select(F.explode("grams").alias("gram"), "n").groupBy("gram").agg(F.sum("n").alias("n"))
    usual = {r.gram for r in counts.where(F.col("n") > MAX_ORDINARY_SHARE * total).collect()}
    vocabulary = [g for g in known if g not in usual]
    counter = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="grams", outputCol="features")
    counter.setBinary(True)
    telling_sets = sets.groupBy(F.filter("grams", lambda g: g.isin(vocabulary)).alias("grams")).agg(F.sum("n").alias("n"))
    ordinary = counter.transform(saved(telling_sets, "ordinary-features"))
    weight = F.col("n") * min(1.0, ORDINARY_WEIGHT / max(total, 1))
    training = ordinary.select(F.lit(0.0).alias("label"), "features", weight.alias("weight"))
    training = training.union(counter.transform(_with_grams(notices, known)).select("label", "features", F.lit(NOTICE_WEIGHT).alias("weight")))
    model = LogisticRegression(regParam=1e-4, maxIter=60, weightCol="weight", standardization=False, family="multinomial").fit(training)

    def judged(paragraphs: DataFrame) -> DataFrame:
        return model.transform(paragraphs).withColumn("chances", vector_to_array("probability")).withColumn("probability", 1 - F.col("chances")[0])

    highest = judged(ordinary).agg(F.percentile(F.round("probability", 4), F.lit(ORDINARY_SHARE), F.col("n"))).first()[0]
    threshold = min(max(highest or 0.0, MIN_PROBABILITY), 0.999)
    telling = F.array(*map(F.lit, telling_grams(model, vocabulary, threshold)))

    paragraphs = _with_grams(_paragraphs(documents), known)
    paragraphs = paragraphs.withColumn("n_lines", F.length("notice") - F.length(F.replace("notice", F.lit("\n"), F.lit(""))) + 1)
    # Paragraphs that can't be notices lose their text here; only their lines still count.
    tells = F.arrays_overlap("grams", telling)
    paragraphs = paragraphs.select("row", "doc_id", "place", "n_lines", F.when(tells, F.struct("notice", "grams")).alias("found"))
    above = Window.partitionBy("row").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = paragraphs.withColumn("line_no", F.coalesce(F.sum("n_lines").over(above), F.lit(0)).cast("int")).where("found is not null")
    found = judged(counter.transform(placed.select("doc_id", "line_no", "n_lines", "found.*"))).where(F.col("probability") > threshold)
    fit = F.array(F.lit(0.0), *(_template_share(_words(F.col("notice")), f) for f in NOTICES), F.lit(0.0))
    best = F.array_position("chances", F.array_max(F.slice("chances", 2, len(FAMILIES) - 1))).cast("int")
    named = F.when(F.element_at(fit, best) >= MIN_TEMPLATE_SHARE, F.element_at(F.array(*map(F.lit, FAMILIES)), best)).otherwise(F.lit("unknown"))
    return found.select("doc_id", "line_no", "n_lines", "notice", named.alias("family"), "probability")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All licence notices in the documents."""
    return find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
