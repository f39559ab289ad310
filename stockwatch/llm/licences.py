"""Licence notices in texts: a trained paragraph classifier whose findings are compared with known wordings.

Logistic regression on hashed word pairs and triples tells the families apart. It learns from the usual
notices, each as a whole and in parts, against ordinary paragraphs of the corpus. Its probabilities hold for
paragraphs like these, so a paragraph is only called by a family's name if the probability reaches a level
set on parts that the model hasn't seen, and if enough of a known notice really stands in it. Other
paragraphs that speak of a licence are reported as unknown.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwatch.llm.columns import bound
from stockwatch.sources.store import checkpoint_root

# Usual licence notices, by SPDX family.
NOTICES = {
    "MIT": ["Released under the MIT License.",
            "Licensed under the MIT license. See LICENSE file in the project root for full license information.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"],
    "Apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License."],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"],
    "LGPL": ["This library is licensed under the GNU Lesser General Public License.",
             "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
             "General Public License as published by the Free Software Foundation"],
    "BSD": ["Released under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC0": ["This work is dedicated to the public domain under CC0 1.0 Universal.",
            "To the extent possible under law, the author has waived all copyright and related rights to this work."],
    "Proprietary": ["Copyright. All rights reserved.", "No part of this publication may be reproduced without prior written permission."],
}
FAMILIES = ["none", *NOTICES]
#: A paragraph without any of these words is no licence notice; every notice above has one.
CUE = r"(?i)licen[cs]e|copyright|rights reserved|redistribut|permission|public domain"
#: Ordinary paragraphs to learn from, at most.
MAX_ORDINARY = 5_000
#: Share of a known notice's word runs that must stand in a paragraph.
LEAST_CONTAINED = 0.6
FEATURES = 1 << 14


def _runs(text: str | Column) -> Column:
    """All runs of two and three words, in lower case, without punctuation at their ends."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.-]+|[.-]+(?!\S)"), lambda w: w != "")
    run = lambda all_words, n: F.transform(F.sequence(F.lit(1), F.greatest(F.size(all_words) - n + 1, F.lit(1))),
                                           lambda i: F.array_join(F.slice(all_words, i, F.lit(n)), " "))
    return bound(words, lambda all_words: F.array_distinct(F.concat(run(all_words, 2), run(all_words, 3))))


def _notices(docs: DataFrame) -> DataFrame:
    """A row for each notice: family number, notice, and its runs."""
    rows = [F.struct(F.lit(FAMILIES.index(family)).alias("family"), F.lit(notice).alias("notice"))
            for family, notices in NOTICES.items() for notice in notices]
    return docs.sparkSession.range(1).select(F.explode(F.array(*rows)).alias("x")).select("x.*").withColumn("runs", _runs("notice"))


def paragraphs(docs: DataFrame) -> DataFrame:
    """doc_id, place (number of the line, from 0) and paragraph, for every line of a text."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "paragraph"))


def train_classifier(docs: DataFrame) -> tuple[PipelineModel, float]:
    """The fitted model, and the least probability for a family to be named.

    Ordinary paragraphs come from the documents with the lowest hashes, one each, MAX_ORDINARY at most.
    The level is the one that 95% of the notices' parts kept back for it reach.
    """
    words = F.split("notice", " ")
    part = lambda first, n: F.array_join(F.slice(words, first, n), " ")
    parts = (_notices(docs).select("family", "notice", F.explode(F.sequence(F.lit(1), F.greatest(F.size(words) - 3, F.lit(1)))).alias("first"))
             .select("family", "notice", "first", F.explode(F.array(*(F.lit(n) for n in (4, 6, 9, 14, 40)))).alias("n"))
             .select(F.col("family").alias("label"), part(F.col("first"), F.col("n")).alias("text")).distinct())
    ordinary = (docs.where(~F.col("text").rlike(CUE)).select(F.substring_index("text", "\n", 1).alias("text"), F.xxhash64("doc_id").alias("order"))
                .orderBy("order", "text").limit(MAX_ORDINARY).select(F.lit(0).alias("label"), "text"))
    known = parts.where(F.size(F.split("text", " ")) >= 4).withColumn("kept_back", F.pmod(F.xxhash64("text"), F.lit(5)) == 0)
    rows = known.union(ordinary.withColumn("kept_back", F.lit(False))).withColumn("runs", _runs("text")).coalesce(1).checkpoint()
    model = Pipeline(stages=[
        HashingTF(inputCol="runs", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(regParam=1e-3, maxIter=30, family="multinomial")]).fit(rows.where("not kept_back"))
    sure = (model.transform(rows.where("kept_back")).where("prediction = label")
            .agg(F.percentile(F.array_max(vector_to_array("probability")), F.lit(0.05))).first()[0])
    return model, sure or 0.5


def licence_notices(docs: DataFrame) -> DataFrame:
    """Every paragraph of the documents (doc_id, text) that speaks of a licence, and whose it is.

    Returns doc_id, place (line number), family (or unknown), probability, contained (the share of the
    best matching known notice of that family that stands in the paragraph) and paragraph. Texts without
    such paragraphs, null and empty ones give no rows. Repeated rows give repeated rows.
    """
    checkpoint_root(docs.sparkSession)
    model, level = train_classifier(docs)
    found = (paragraphs(docs.where(F.col("text").rlike(CUE))).where(F.col("paragraph").rlike(CUE))
             .withColumn("runs", _runs("paragraph")))
    probabilities = vector_to_array("probability")
    named = (model.transform(found).withColumn("probability", F.array_max(probabilities))
             .select("doc_id", "place", "paragraph", "runs", F.col("prediction").cast("int").alias("family"), "probability"))
    known = _notices(docs).groupBy("family").agg(F.collect_list("runs").alias("known"))
    contained = F.array_max(F.transform("known", lambda runs: F.size(F.array_intersect(runs, "runs")) / F.size(runs)))
    checked = named.join(F.broadcast(known), "family", "left").withColumn("contained", F.coalesce(contained, F.lit(0.0)))
    sure = (F.col("family") > 0) & (F.col("probability") >= level) & (F.col("contained") >= LEAST_CONTAINED)
    name = F.get(F.array(*map(F.lit, FAMILIES)), F.col("family"))
    return checked.select("doc_id", "place", F.when(sure, name).otherwise("unknown").alias("family"), "probability", "contained", "paragraph")
