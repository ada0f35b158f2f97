"""Licence notices in text, by a trained paragraph classifier.

A paragraph is a line of text. A logistic regression over hashed words and
word pairs assigns it to a licence family or to none. The model learns from
customary notices, whole, in halves and inside other text, and from half of the
corpus's own paragraphs that resemble no notice. The other half, which the model
has not seen, calibrates it: a family needs a higher probability than any of
them reached, else the licence is ``unknown``. A predicted family is confirmed
by comparing the paragraph with the family's notices word by word.

Texts are scanned once, where they are read, without a shuffle. Every paragraph
that has a word of any notice, everyday words aside, or one of some word parts
is learned from and classified.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelens.llm.storage import stored

NONE = "none"
UNKNOWN = "unknown"
LEAST_PROBABILITY = 0.5
CONFIRMED = 0.8
RESEMBLES = 0.5
SENTENCE_WORDS = 5
FEATURES = 1 << 12
PLAIN_WEIGHT = 5_000.0  # of all paragraphs without a notice, an example of a notice having 1
WORDS = r"[\p{L}\p{N}]+(?:[.+-][\p{L}\p{N}]+)*"

# Each notice has one of these word parts.
SIGNS = [
    "licen", "copyright", "copyleft", "warrant", "public domain", "redistribut", "permission", "spdx",
    "rights reserved", "gpl", "cc by", "apache", "mpl",
]
EVERYDAY = "a all and any as at be by for in is it may no not of or part the this to under use with without you".split()

# Customary notices of licence families.
NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Distributed under Apache 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "mit": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "Available under the MIT licence",
        "SPDX-License-Identifier: MIT",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Distributed under GPLv3",
        "Distributed under GPLv2",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "lgpl": [
        "Licensed under the GNU Lesser General Public License",
        "Distributed under LGPLv3",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Distributed under MPL 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "cc-by": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "Available under CC BY 4.0",
        "Licensed under CC BY 4.0",
    ],
    "cc-by-sa": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "Available under CC BY-SA 4.0",
        "Licensed under CC BY-SA 4.0",
    ],
    "cc-by-nc": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "Available under CC BY-NC 4.0",
        "Licensed under CC BY-NC 4.0",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "To the extent possible under law, the author has waived all copyright and related rights to this work",
    ],
    "proprietary": [
        "Copyright. All rights reserved. Unauthorized copying of this file is strictly prohibited",
        "All rights reserved",
        "Proprietary and confidential. No part of this document may be reproduced without written permission",
    ],
}

# Everyday sentences with words that notices have.
ORDINARY = [
    "She renewed her driving licence at the office before the holidays",
    "The doctor lost his license to practise medicine after the trial",
    "The museum gave the visitors permission to take photographs",
    "The new law changes the copyright rules for libraries and schools",
    "The washing machine came with a two year warranty and free delivery",
    "The council plans to redistribute the land among small farmers",
    "Police issued an arrest warrant for the owner of the car",
    "The band will license its songs to a film studio next year",
    "Students need written permission from a parent to join the trip",
]


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORDS), F.lit(0))


def notice_words() -> Column:
    """All words of notices, everyday ones aside."""
    known = {w for notices in NOTICES.values() for n in notices for w in re.findall(r"\w+(?:[.+-]\w+)*", n.lower())}
    return F.array(*map(F.lit, sorted(known.difference(EVERYDAY))))


def is_plain(found: Column) -> Column:
    """Whether a text of the words ``found`` resembles no notice. In a sentence,
    a single word of notices is chance, like the German "mit"."""
    alike = F.greatest(*[coverage(found, f) for f in NOTICES])
    chance = (F.size(found) >= SENTENCE_WORDS) & (F.size(F.array_intersect(found, notice_words())) <= 1)
    return (F.size(found) > 0) & (chance | (alike < RESEMBLES))


def has_sign(text: Column, found: Column) -> Column:
    """Whether a text, with the words ``found``, can be a notice: it has a
    word part or a word that notices have."""
    small = F.lower(text)
    parts = reduce(Column.__or__, [F.contains(small, F.lit(s)) for s in SIGNS])
    return parts | F.arrays_overlap(found, notice_words())


def coverage(found: Column, family: str) -> Column:
    """The largest share of a notice's distinct words that the words ``found``
    hold, over the notices of a family."""
    shares = []
    for notice in NOTICES[family]:
        own = F.array_distinct(words(F.lit(notice)))
        shares.append(F.size(F.array_intersect(found, own)) / F.size(own))
    return F.greatest(*shares) if len(shares) > 1 else shares[0]


def examples() -> list[tuple[str, str]]:
    """Labelled paragraphs made of the notices and the everyday sentences."""
    found = [(NONE, text) for text in ORDINARY]
    for family, notices in NOTICES.items():
        for i, notice in enumerate(notices):
            tokens = notice.split()
            half = len(tokens) // 2
            found += [(family, notice)] * 2
            found += [(family, f"{ORDINARY[(i + k) % len(ORDINARY)]}. {notice}") for k in range(2)]
            if half >= 7:
                found += [(family, " ".join(tokens[:half])), (family, " ".join(tokens[half:]))]
    return found


def paragraphs(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key, paragraph, text`` of every line, numbered from 0."""
    lines = docs.select(F.col(key).alias("key"), F.posexplode(F.split(F.col(text), "\n")).alias("paragraph", "text"))
    return lines


def fit(rows: DataFrame) -> tuple[PipelineModel, list[str]]:
    """The model and its classes, learned from the examples and from all ``words``
    of ``rows`` that are ``plain`` and ``seen``.

    Those weigh the same together in a corpus of any size.
    """
    classes = [NONE, *NOTICES]
    plain = rows.where("plain and seen")
    made = rows.sparkSession.createDataFrame([(float(classes.index(c)), t) for c, t in examples()], "label double, text string")
    training = made.select("label", F.lit(1.0).alias("weight"), words(F.col("text")).alias("words")).coalesce(1).unionByName(
        plain.select(F.lit(0.0).alias("label"), F.lit(PLAIN_WEIGHT / max(1, plain.count())).alias("weight"), "words")
    )
    return Pipeline(stages=[
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="words", outputCol="word_features"),
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="pairs", outputCol="pair_features"),
        VectorAssembler(inputCols=["word_features", "pair_features"], outputCol="features"),
        LogisticRegression(family="multinomial", regParam=1e-4, maxIter=40, standardization=False, weightCol="weight"),
    ]).fit(training), classes


def find_licences(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """A row for each paragraph with a licence notice.

    Returns ``key``, ``paragraph`` (its line number, from 0), ``family`` or
    ``unknown``, ``probability`` of the likeliest family, ``coverage`` of the
    closest notice of that family, ``confirmed`` and ``text``. Null and empty
    texts have none; null keys stay; repeated rows give repeated results.
    """
    rows = paragraphs(docs, key, text).withColumn("words", words(F.col("text")))
    rows = rows.where(has_sign(F.col("text"), F.col("words")))
    rows = rows.withColumns({"plain": is_plain(F.col("words")), "seen": F.xxhash64("words") % 2 == 0})
    rows = stored(rows, "paragraphs")
    model, classes = fit(rows)
    scored = model.transform(rows).withColumn("p", vector_to_array("probability"))
    families = F.slice("p", 2, len(classes) - 1)
    best = F.array_max(families)
    name = F.element_at(F.array(*map(F.lit, classes[1:])), F.array_position(families, best).cast("int"))
    found = scored.where(F.col("p")[0] < 0.5).select("key", "paragraph", "text", "words", "plain", "seen", name.alias("likeliest"), best.alias("probability"))
    found = stored(found, "notices")
    # A paragraph that isn't found has no family above the least probability.
    reached = found.where("plain and not seen").agg(F.max("probability")).first()[0]
    near = reduce(lambda rest, f: rest.when(F.col("likeliest") == f, coverage(F.col("words"), f)), NOTICES, F)
    sure = F.col("probability") >= max(LEAST_PROBABILITY, reached or 0.0)
    # One that resembles no notice is not an unknown licence either.
    return found.where(sure | ~F.col("plain")).withColumn("coverage", near).select(
        F.col("key").alias(key),
        "paragraph",
        F.when(sure, F.col("likeliest")).otherwise(UNKNOWN).alias("family"),
        "probability",
        "coverage",
        (sure & (F.col("coverage") >= CONFIRMED)).alias("confirmed"),
        "text",
    )
