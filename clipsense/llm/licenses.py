"""Licence notices in documents: a trained paragraph classifier, confirmed by templates."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clipsense.llm.lineage import saved

#: Short notices and opening sentences of licences, by family.
TEMPLATES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License.",
               "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "mit": ["Released under the MIT License.", "This project is licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction."],
    "bsd": ["Released under the BSD 3-Clause License.", "Use of this source code is governed by a BSD-style license.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation.",
            "Released under the GNU Lesser General Public License."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "Released under the Mozilla Public License 2.0."],
    "creative commons": ["Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.", "Licensed under CC BY-NC 4.0.",
                         "This work is licensed under a Creative Commons Attribution 4.0 International License.",
                         "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike license."],
    "proprietary": ["All rights reserved.", "Copyright. All rights reserved.",
                    "No part of this publication may be reproduced without prior written permission of the publisher."],
}
FAMILIES = ["unknown", *TEMPLATES]
#: Words so common that they are the last choice for telling which paragraphs could be notices.
COMMON = "a all and any are as at be by for from in is it may not of or that the this to with without you".split()
#: A line that ends a sentence, or has no words.
RUN_END = r"(?:^|(?<=[\p{L}\p{N}])[^\p{L}\p{N}.!?]*+[.!?])[^\p{L}\p{N}]*+$"
#: A line's number, and what marks the line as a comment.
COMMENT_MARK = r"(?im)^\d+\t\s*+(?:(?:[#*;%!/-]++|<!--|(?:dnl|rem)\b)\s*+)?"
#: The notice's place among other words; each template is also learned with these around it.
AROUND = [("", ""), ("copyright 2020 ", ""), ("", " see the license file for details"), ("this document is ", "")]


def anchor_words(overlap: float) -> list[str]:
    """Words of which a paragraph holds at least one if it shares ``overlap`` of any template.

    For each template, words are added until the words and pairs without any of
    them are less than that share.
    """
    chosen: set[str] = set()
    for text in (t for texts in TEMPLATES.values() for t in texts):
        words = re.findall(r"[a-z0-9]+", text.lower())
        parts = {(w,) for w in words} | set(zip(words, words[1:]))
        for word in sorted(set(words), key=lambda w: (w in COMMON, w not in chosen, -len(w), w)):
            if len([p for p in parts if not chosen & set(p)]) < overlap * len(parts):
                break
            chosen.add(word)
    return sorted(chosen)


def plain_words(text: Column) -> Column:
    """Lower-cased words of a text, without punctuation."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def pairs_of(words: Column) -> Column:
    """Each word with the next one; null where either is missing."""
    return F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))


def grams(text: Column) -> Column:
    """Distinct words and word pairs of a paragraph, lower-cased, without punctuation."""
    words = plain_words(text)
    return F.array_distinct(F.array_compact(F.concat(words, pairs_of(words))))


def template_grams(spark: SparkSession) -> DataFrame:
    """The words and word pairs of each family's templates."""
    rows = spark.createDataFrame([(family, text) for family, texts in TEMPLATES.items() for text in texts],
                                 "family string, template string")
    return rows.groupBy("family").agg(F.collect_list(grams(F.col("template"))).alias("templates"))


def nearest_share(held: Column) -> Column:
    """The largest share of one of ``templates`` that a paragraph's words and word pairs hold."""
    return F.array_max(F.transform("templates", lambda t: F.size(F.array_intersect(t, held)) / F.size(t)))


def paragraphs(docs: DataFrame, possible: str) -> DataFrame:
    """Lines that match ``possible``, and with them the runs of lines that a wrapped sentence could fill.

    A run ends with a line that ends a sentence or has no words, such as an empty
    comment line. ``paragraph`` is the (first) line's number from 0. The lines of
    a run share ``row`` and ``run``; ``wrapped`` marks the run itself, whose text
    has no comment marks.
    """
    numbered = F.transform(F.split("text", "\n"), lambda line, i: F.concat(
        i.cast("string"), F.lit("\t"), line, F.when(line.rlike(RUN_END), "\n").otherwise("")))
    runs = (docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                        F.explode(F.split(F.array_join(numbered, "\n"), "\n\n")).alias("lines"))
            .where(F.col("lines").rlike(possible)).withColumn("lines", F.split("lines", "\n")))
    single = F.transform(F.filter("lines", lambda line: line.rlike(possible)),
                         lambda line: F.struct(F.lit(False).alias("wrapped"), line.alias("text")))
    whole = F.array(F.struct(F.lit(True).alias("wrapped"), F.array_join("lines", "\n").alias("text")))
    number = F.substring_index("part.text", "\t", 1).cast("int")
    return (runs.select("doc_id", "row", F.substring_index(F.col("lines")[0], "\t", 1).cast("int").alias("run"),
                        F.explode(F.when(F.size("lines") > 1, F.concat(single, whole)).otherwise(single)).alias("part"))
            .select("doc_id", "row", "run", "part.wrapped", number.alias("paragraph"),
                    F.when(F.col("part.wrapped"), F.regexp_replace("part.text", COMMENT_MARK, ""))
                    .otherwise(F.regexp_replace("part.text", r"^\d+\t", "")).alias("text")))


@dataclass
class LicenseModel:
    """A classifier of paragraphs, the words that it knows and the least probability at which it is believed."""

    known: list[str]
    hashing: HashingTF
    classifier: LogisticRegressionModel
    least: float


def marked(rows: DataFrame, known: list[str]) -> DataFrame:
    """Add ``grams``: the words and pairs of ``known`` that a text holds, and a mark for each doubling of its other words."""
    def marks(words: Column) -> Column:
        other = F.size(F.filter(words, lambda w: w.isNull()))
        doublings = F.transform(F.sequence(F.lit(0), F.floor(F.log2(other + 1)).cast("int")), lambda n: F.concat(F.lit("+"), n.cast("string")))
        return F.array_distinct(F.concat(F.array_compact(words), F.filter(pairs_of(words), lambda pair: pair.isin(known)), doublings))

    # Bound to a variable, as each mention of the words would compute them again.
    familiar = F.transform(plain_words(F.col("text")), lambda w: F.when(w.isin(known), w))
    return rows.withColumn("grams", F.transform(F.array(familiar), marks)[0])


def fit_licenses(docs: DataFrame, features: int = 1 << 14, accepted: float = 0.001, alike: float = 0.4) -> LicenseModel:
    """Learn licence families from templates, and the unknown class from ordinary paragraphs.

    Every line of every document counts as an ordinary paragraph, unless it has a word
    typical of licences or at least the share ``alike`` of any template. Lines that look the same to
    the classifier are counted together and weigh by their number; all of them weigh as much as all notices,
    whatever the size of the corpus. The least probability is such that at most the share ``accepted`` of
    the ordinary paragraphs would pass for a licence.
    """
    spark = docs.sparkSession
    notices = [(float(FAMILIES.index(family)), before + text + after)
               for family, texts in TEMPLATES.items() for text in texts for before, after in AROUND]
    notice_rows = spark.createDataFrame(notices, "label double, text string")
    typical = ["license", "licensed", "licence", "copyright", "rights", "permission"]
    known = sorted({row.gram for row in notice_rows.select(F.explode(grams(F.col("text"))).alias("gram")).collect()} | set(typical))
    lines = docs.where("text IS NOT NULL").select(F.explode(F.split("text", "\n")).alias("text"))
    # Saved before the filters, which would otherwise run on every line instead of once for equal ones.
    looks = saved(marked(lines, known).groupBy(F.sort_array("grams").alias("grams")).agg(F.count("*").alias("lines")))
    plain = saved(looks.where(~F.arrays_overlap("grams", F.array(*[F.lit(w) for w in typical])))
                  .crossJoin(F.broadcast(template_grams(spark).agg(F.flatten(F.collect_list("templates")).alias("templates"))))
                  .where(nearest_share(F.col("grams")) < alike).select("grams", "lines"))
    every = plain.agg(F.sum("lines")).first()[0] or 1
    train = (plain.select(F.lit(0.0).alias("label"), "grams", (F.col("lines") * F.lit(len(notices) / every)).alias("weight"))
             .unionByName(marked(notice_rows, known).select("label", "grams", F.lit(1.0).alias("weight"))))
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=features, binary=True)
    fitted = LogisticRegression(regParam=1e-3, maxIter=30, family="multinomial", weightCol="weight").fit(
        hashing.transform(train).select("label", "features", "weight"))
    model = LicenseModel(known, hashing, fitted, 0.0)
    # Rounded up, so that few different values are kept however many lines there are.
    level = classified(plain, model).agg(F.percentile(F.ceil(F.col("probability") * 10_000), 1 - accepted, F.col("lines"))).first()[0]
    return LicenseModel(known, hashing, fitted, max(0.5, (level or 0.0) / 10_000))


def classified(rows: DataFrame, model: LicenseModel) -> DataFrame:
    """Add the most probable licence family of each paragraph's ``grams`` and its probability."""
    scored = model.classifier.transform(model.hashing.transform(rows))
    chances = F.slice(vector_to_array("probability"), 2, len(TEMPLATES))
    names = F.array(*[F.lit(f) for f in TEMPLATES])
    return (scored.select(*rows.columns, chances.alias("chances"))
            .withColumn("probability", F.array_max("chances"))
            .withColumn("family", names[(F.array_position("chances", F.col("probability")) - 1).cast("int")]).drop("chances"))


def find_licenses(docs: DataFrame, model: LicenseModel, overlap: float = 0.6) -> DataFrame:
    """Find licence notices in whole texts.

    Reads ``doc_id`` and ``text``. Returns one row for each paragraph that is a
    notice: ``doc_id``, ``paragraph`` (its first line, from 0), ``family``,
    ``probability``, ``overlap`` (share of the nearest template's words and word
    pairs that the paragraph holds) and ``text``. A paragraph is a line, or a run
    of lines where none of them is a notice of that family alone, as in wrapped
    file headers. It counts if the classifier is sure enough and a template of
    the same family confirms it.
    Only paragraphs with a word that such a template needs are classified.
    Documents without notices, and null or empty texts, give no rows. Repeated
    rows give repeated results.
    """
    possible = r"(?iu)(?<![\p{L}\p{N}])(?:" + "|".join(anchor_words(overlap)) + ")"
    parts = paragraphs(docs.where(F.col("text").rlike(possible)), possible)
    likely = classified(marked(parts, model.known), model).where(F.col("probability") >= model.least)
    alone = ~F.min("wrapped").over(Window.partitionBy("doc_id", "row", "run", "family"))
    return (likely.join(F.broadcast(template_grams(docs.sparkSession)), "family")
            .withColumn("overlap", nearest_share(F.col("grams")))
            .where(F.col("overlap") >= overlap).withColumn("alone", alone).where(~(F.col("wrapped") & F.col("alone")))
            .select("doc_id", "paragraph", "family", "probability", "overlap", "text"))
