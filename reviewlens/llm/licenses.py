"""Licence notices in documents: a trained paragraph classifier, confirmed against templates.

Titles of licences and SPDX tags name their licence exactly, so they are read without the classifier.

A multinomial logistic regression on word 1- and 2-grams tells licence families and an unknown
class apart. It is trained on the notices below, each in several surroundings, and on all lines
of the corpus that it has to judge. Its few hundred weights then run as SQL expressions inside each document's row:
documents are neither exploded nor shuffled.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.session import store

#: The standard header of the GNU licences.
GNU_HEADER = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
              "the Free Software Foundation, either version {} of the License, or (at your option) any later version")
#: Notices by which licence families are known.
NOTICES = {
    "AGPL-3.0": [GNU_HEADER.format("program", "Affero General Public License", "3"), "Licensed under the AGPL v3 license",
                 "This work is licensed under the GNU Affero General Public License, version 3", "Licensed under AGPLv3"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "This project is released under the Apache 2.0 license", "License: Apache 2.0"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Distributed under the BSD 3-Clause License", "Licensed under the BSD License",
            "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0",
                "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
                "documentation covered by this license"],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License", "Licensed under CC BY 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright under CC0 1.0", "Released under the CC0 license",
                "The person who associated CC0 with this work has waived all copyright and related or neighboring rights to this work"],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
                "Licensed under the Eclipse Public License, version 2.0"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2", "Licensed under the GPL v2 license", "Licensed under GPLv2",
                GNU_HEADER.format("program", "General Public License", "2"),
                "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3", "Licensed under the GPL v3 license", "Licensed under GPLv3",
                GNU_HEADER.format("program", "General Public License", "3")],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
            "Released under the ISC License"],
    "LGPL": ["This library is licensed under the GNU Lesser General Public License", "Licensed under the LGPL license",
             GNU_HEADER.format("library", "Lesser General Public License", "2.1"), GNU_HEADER.format("program", "Lesser General Public License", "3")],
    "MIT": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}
#: Titles, as lower-case words that fill a line (a version may stand on the next), and SPDX identifiers.
NAMES = {
    "AGPL-3.0": (r"gnu affero general public license( version 3.*)?", r"agpl-3\.0.*"),
    "Apache-2.0": (r"apache (software )?license( v?(ersion )?2( 0)?( january 2004)?)?|apache 2( 0)? license", r"apache-2\.0"),
    "BSD": (r"((new|modified|revised|simplified) )?bsd( [1-4] clause)?( \w+ or \w+)? license", r"bsd-[1-4]-clause.*"),
    "BSL-1.0": (r"boost software license( version 1 0.*)?", r"bsl-1\.0"),
    "CC-BY-4.0": (r"creative commons attribution 4 0 international( public)? license", r"cc-by-4\.0"),
    "CC-BY-NC-4.0": (r"creative commons attribution non ?commercial 4 0 international( public)? license", r"cc-by-nc-4\.0"),
    "CC-BY-SA-4.0": (r"creative commons attribution share ?alike 4 0 international( public)? license", r"cc-by-sa-4\.0"),
    "CC0-1.0": (r"(creative commons )?cc0( 1 0)?( universal)?( public domain)? license", r"cc0-1\.0"),
    "EPL-2.0": (r"eclipse public license v(ersion )? ?2 0", r"epl-2\.0"),
    "GPL": (r"gnu general public license|gnu gpl license", r"gpl"),
    "GPL-2.0": (r"gnu general public license v(ersion )?2.*", r"gpl-2\.0.*"),
    "GPL-3.0": (r"gnu general public license v(ersion )?3.*", r"gpl-3\.0.*"),
    "ISC": (r"isc license( isc)?", r"isc"),
    "LGPL": (r"gnu (lesser|library) general public license( v(ersion )?[23].*)?", r"lgpl-.*"),
    "MIT": (r"mit license( mit)?", r"mit"),
    "MPL-2.0": (r"mozilla public license( v?(ersion )?2( 0)?)?", r"mpl-2\.0.*"),
    "Unlicense": (r"unlicense", r"unlicense"),
}
UNKNOWN = "unknown"
#: Paragraphs that speak of licences without granting one; made up to train the unknown class.
OTHER = ["You need a license to drive this car", "Copyright 2020, all rights reserved", "No permission was given for the event",
         "The public license office opens at nine", "Ask for permission before you enter", "Their license was revoked in version 3 of the story",
         "The software license server is down", "General terms apply to this work", "A commercial license is sold separately"]
#: What may stand before and after a notice in its paragraph.
SURROUNDINGS = [("", ""), ("All files here: ", "."), ("(c) the authors. ", ". See the file for details."), ("", " and its terms")]
#: Every notice has one of these words, so paragraphs without them are not scored.
SIGNS = r"(?i)licen[sc]|copyright|permission|redistribut|unencumbered"
#: Words before and after a line's end in which a notice wrapped there is looked for: as many as the longest notice has.
WRAPPED = max(len(re.findall(r"\w+", text)) for texts in NOTICES.values() for text in texts)
#: How many times as much as the notices the lines of a large corpus weigh in training.
CORPUS_WEIGHT = 20
#: Share of a notice's 2-grams that a paragraph must hold to confirm the family.
CONFIRMED = 0.7
#: Share of unknown paragraphs that may pass the calibrated threshold.
FALSE_ALARMS = 0.001


def terms(paragraph: Column) -> Column:
    """Lower-case words of a paragraph, then its pairs of neighbouring words."""
    words = F.regexp_extract_all(F.lower(paragraph), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    pairs = F.when(F.size(words) > 1, F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)),
                                                 lambda a, b: F.concat(a, F.lit(" "), b))).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(words, pairs))


def pairs(found: Column) -> Column:
    """The pairs of words among terms."""
    return F.filter(found, lambda term: F.contains(term, F.lit(" ")))


def notice_pairs() -> dict[str, list[list[str]]]:
    """The pairs of words of every notice, worked out once instead of in each row."""
    split = lambda text: re.findall(r"[a-z0-9]+", text.lower())
    return {family: [sorted({f"{a} {b}" for a, b in zip(split(text), split(text)[1:])}) for text in texts] for family, texts in NOTICES.items()}


def signed_lines(docs: DataFrame, vocabulary: CountVectorizerModel) -> DataFrame:
    """What the classifier sees of the corpus: ``features`` of all lines with a sign that are no part of a known notice.

    Lines with the same terms of the ``vocabulary`` look the same to it, so each such set of terms is kept once.
    """
    signed = F.col("text").rlike(SIGNS)
    lines = docs.where(signed).select(F.explode(F.split("text", "\n")).alias("text")).where(signed).distinct()
    notices = F.lit(sorted({pair for some in notice_pairs().values() for notice in some for pair in notice}))
    own = pairs(F.col("terms"))
    others = lines.select(terms(F.col("text")).alias("terms")).where(2 * F.size(F.array_intersect(own, notices)) <= F.size(own))
    return vocabulary.transform(others).select("features").distinct()


def train(docs: DataFrame) -> tuple[list[str], dict[str, list[float]], list[float], float]:
    """Fit the classifier: classes, weights of each term, intercepts and the calibrated threshold.

    Only lines with a sign are ever scored, so the unknown class is learned from all of those, but for a
    quarter, drawn by hash, on which the threshold is set.
    """
    spark = docs.sparkSession
    classes = [UNKNOWN, *NOTICES]
    notices = [(family, text) for family, texts in NOTICES.items() for text in texts] + [(UNKNOWN, text) for text in OTHER]
    rows = [(float(classes.index(family)), before + text + after) for family, text in notices for before, after in SURROUNDINGS]
    known = spark.createDataFrame(rows, "label double, text string").coalesce(1).select("label", terms(F.col("text")).alias("terms"))
    vocabulary = CountVectorizer(inputCol="terms", outputCol="features", binary=True, minDF=4.0, vocabSize=5000).fit(known.where("label > 0"))
    corpus = store(signed_lines(docs, vocabulary).withColumn("held_out", F.pmod(F.xxhash64("features"), F.lit(4)) == 0), "licence-training")
    learned = corpus.where("not held_out")
    # However many lines there are, they must not drown the notices.
    weight = min(1.0, CORPUS_WEIGHT * len(rows) / max(1, learned.count()))
    examples = vocabulary.transform(known).select("label", "features", F.lit(1.0).alias("weight")).unionByName(
        learned.select(F.lit(0.0).alias("label"), "features", F.lit(weight).alias("weight")))
    model = LogisticRegression(family="multinomial", regParam=0.001, maxIter=60, weightCol="weight").fit(examples)
    matrix = model.coefficientMatrix.toArray()
    weights = {term: [float(w) for w in matrix[:, i]] for i, term in enumerate(vocabulary.vocabulary)}
    intercepts = [float(b) for b in model.interceptVector]
    # The threshold is where the held-out unknown lines end, and never under one half. Rounding bounds the values to sort.
    made_up = spark.createDataFrame([(text,) for text in OTHER], "text string").coalesce(1).select(terms(F.col("text")).alias("terms"))
    held = corpus.where("held_out").select("features").unionByName(vocabulary.transform(made_up).select("features"))
    edge = model.transform(held).select(F.round(1 - vector_to_array("probability")[0], 6).alias("p")).agg(
        F.percentile("p", F.lit(1 - FALSE_ALARMS))).first()[0]
    return classes, weights, intercepts, max(0.5, edge)


def probabilities(found: Column, weights: dict[str, list[float]], intercepts: list[float]) -> Column:
    """Probability of each class for an array of terms."""
    table = F.map_from_arrays(F.lit(list(weights)), F.array(*[F.lit(w) for w in weights.values()]))
    known = F.filter(F.transform(found, lambda term: F.element_at(table, term)), lambda w: w.isNotNull())
    scores = F.aggregate(known, F.lit(intercepts), lambda total, w: F.zip_with(total, w, lambda a, b: a + b))
    powers = F.transform(scores, lambda s: F.exp(F.least(s, F.lit(500.0))))
    return F.transform(powers, lambda p: p / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))


def named(before: Column, line: Column, after: Column) -> Column:
    """Families that a line names by a licence's title or in an SPDX tag.

    A line that goes on from the one before it, as wrapped text does, is no title.
    """
    def words(text: Column) -> Column:
        return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))

    below = words(F.coalesce(after, F.lit("")))
    title = F.concat(words(line), F.when(below.rlike(r"^version \d"), F.concat(F.lit(" "), below)).otherwise(""))
    tags = F.split(F.regexp_extract(F.lower(line), r"spdx-license-identifier:\s*(.*)", 1), r"[^a-z0-9.+-]+")
    tagged = lambda known: F.exists(tags, lambda tag: tag.rlike(f"^({known})$"))
    goes_on = line.rlike(r"^\W*the ") | F.coalesce(before, F.lit("")).rlike(r"\b(the|an?|of|under|and|or)\W*$")
    found = [F.when((title.rlike(f"^(the )?({name})$") & ~goes_on) | tagged(known), family)
             for family, (name, known) in NAMES.items()]
    return F.array_compact(F.array(*found))


def classify(docs: DataFrame, texts: str, model: tuple[list[str], dict[str, list[float]], list[float], float]) -> DataFrame:
    """Replace the array ``texts`` of ``line, text`` by those with a licence: ``line, family, probability, share``.

    ``share`` is how much of the family's best fitting notice the text holds.
    """
    classes, weights, intercepts, threshold = model
    known = F.map_from_arrays(F.lit(list(NOTICES)), F.array(*[F.array(*map(F.lit, some)) for some in notice_pairs().values()]))
    split = F.transform(texts, lambda t: F.struct(t["line"].alias("line"), terms(t["text"]).alias("terms")))
    scored = F.transform("_split", lambda s: F.struct(s["line"].alias("line"), s["terms"].alias("terms"), probabilities(s["terms"], weights, intercepts).alias("p")))
    best = F.transform("_scored", lambda s: F.struct(
        s["line"].alias("line"), F.element_at(F.lit(classes), F.array_position(s["p"], F.array_max(s["p"])).cast("int")).alias("family"),
        F.array_max(s["p"]).alias("probability"), pairs(s["terms"]).alias("pairs")))
    likely = F.filter("_best", lambda b: (b["family"] != UNKNOWN) & (b["probability"] > threshold))
    shared = F.transform(likely, lambda b: F.struct(b["line"], b["family"], b["probability"], F.array_max(F.transform(
        F.element_at(known, b["family"]), lambda notice: F.size(F.array_intersect(notice, b["pairs"])) / F.size(notice))).alias("share")))
    return (docs.withColumn("_split", split).withColumn("_scored", scored).withColumn("_best", best)
            .withColumn(texts, F.filter(shared, lambda c: c["share"] >= CONFIRMED))
            .drop("_split", "_scored", "_best"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` to ``doc_id, n_paragraphs, notices, families``.

    Paragraphs are lines with text. ``notices`` lists those with a licence: the paragraph's
    number, its family and the probability; ``families`` the distinct families in order. A
    paragraph counts if the classifier gives a family more than the calibrated threshold and one
    of the family's notices confirms it, or if it is a licence's title or an SPDX tag (probability
    1; a tag may name several). A notice wrapped over lines counts at the line where it starts;
    it ends at a blank line at the latest. Null and empty texts have no paragraphs.
    """
    model = train(docs)
    filled = lambda line: F.trim(line) != ""
    item = lambda line, family: F.struct(line.alias("line"), family.alias("family"), F.lit(1.0).alias("probability"), F.lit(1.0).alias("share"))
    numbered = F.transform("lines", lambda line, i: F.struct(i.alias("line"), line.alias("text")))
    found = (docs.select("doc_id", "text", F.size(F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), filled)).alias("n_paragraphs"))
             .withColumn("lines", F.when(F.col("text").rlike(SIGNS), F.split("text", "\n"))).drop("text")
             .withColumn("alone", F.filter(numbered, lambda p: p["text"].rlike(SIGNS)))
             .withColumn("exact", F.flatten(F.transform("alone", lambda p: F.transform(
                 named(F.get(F.col("lines"), p["line"] - 1), p["text"], F.get(F.col("lines"), p["line"] + 1)), lambda family: item(p["line"], family)))))
             .withColumn("alone", F.filter("alone", lambda p: ~F.array_contains(F.col("exact")["line"], p["line"]))))
    found = classify(found, "alone", model).withColumn("alone", F.concat("exact", "alone"))
    # Line breaks stand for lines where no wrapped notice goes on: those without words and those settled above.
    # The others are kept as words, of which each line has one at least: so many lines hold as many words.
    words = F.transform("lines", lambda line: F.trim(F.regexp_replace(line, r"[^\p{L}\p{N}]+", " ")))
    found = (found.withColumn("open", words)
             .withColumn("open", F.transform("open", lambda line, i: F.when(
                 F.array_contains(F.col("alone")["line"], i) | (line == ""), "\n").otherwise(line)))
             .withColumn("heads", F.transform("open", lambda line: F.substring_index(line, " ", WRAPPED))))
    after = lambda i: F.substring_index(F.trim(F.substring_index(F.array_join(F.slice("heads", i + 2, WRAPPED), " "), "\n", 1)), " ", WRAPPED)
    wrapped = F.transform("open", lambda line, i: F.struct(i.alias("line"), F.when(
        (line != "\n") & (after(i) != ""), F.concat(F.substring_index(line, " ", -WRAPPED), F.lit(" "), after(i))).alias("text")))
    found = classify(found.withColumn("wrapped", F.filter(wrapped, lambda p: p["text"].rlike(SIGNS))), "wrapped", model)
    # Lines above a notice see it too, and those within it see a part: it starts at the last line that sees most of it.
    starts = F.filter("wrapped", lambda w: ~F.exists("wrapped", lambda v: (v["family"] == w["family"]) & (
        ((v["line"] == w["line"] + 1) & (v["share"] >= w["share"])) | ((v["line"] == w["line"] - 1) & (v["share"] > w["share"])))))
    found = found.withColumn("all", F.array_sort(F.concat("alone", starts)))
    notices = F.coalesce(F.transform("all", lambda c: F.struct(
        F.size(F.filter(F.slice("lines", 1, c["line"]), filled)).alias("paragraph"), c["family"], c["probability"])),
        F.array().cast("array<struct<paragraph:int,family:string,probability:double>>"))
    return found.select("doc_id", "n_paragraphs", notices.alias("notices"), F.array_sort(F.array_distinct(notices["family"])).alias("families"))


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in the whole ``documents`` table."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
