"""Find licence notices by voting on diagonals.

Every run of three words of every document is joined to the places where
known notices have it.  A place in the document less the place in the
notice is a diagonal; a notice that stands in a text gives many hits on
one diagonal.  Neighbouring diagonals are merged, so that a few added or
missing words don't break a notice, and the merged span counts when
enough of the notice is found in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citelink.llm.frames import small_join, written
from citelink.llm.phrases import run_hashes, run_places, word_array

RUN = 3

#: Phrases that count wherever all their words stand in a row.
PHRASES = {
    "mit": ["under the mit license"],
    "apache-2": ["apache license version 2"],
    "cc-by-nc": ["cc by nc"],
}
#: Sentences of licence notices, found also with small changes.
NOTICES = {
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"],
    "apache-2": ["You may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"],
    "gpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"],
    "mpl-2": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "cc-by-sa": ["licensed under a Creative Commons Attribution-ShareAlike"],
    "cc-by": ["licensed under a Creative Commons Attribution 4.0 International License"],
}


def _templates(spark, phrases: dict[str, list[str]], notices: dict[str, list[str]]) -> DataFrame:
    rows = [(label, text, whole) for whole, some in ((True, phrases), (False, notices)) for label, texts in some.items()
            for text in texts]
    known = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "template int, label string, text string, whole boolean")
    words = word_array(F.col("text"))
    return known.select("template", "label", "whole", (F.size(words) - RUN + 1).alias("runs"),
                        F.posexplode(run_hashes(words, RUN)).alias("at", "hash"))


def scan(docs: DataFrame, phrases: dict[str, list[str]] = PHRASES, notices: dict[str, list[str]] = NOTICES,
         shift: int = 3, least: float = 0.8) -> DataFrame:
    """Licence labels of each row of ``docs(doc_id, text)``.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score``: the number of places of ``phrases``, the first and last
    word where one starts, their labels, all labels, and the largest share of
    a notice or phrase found.  ``shift``: how far apart merged diagonals may
    lie; ``least``: the share of a notice that must be found.  Phrases and
    notices need three words at least.  Empty and null texts have no labels.
    """
    templates = F.broadcast(_templates(docs.sparkSession, phrases, notices))  # the words of the notices above
    hits = run_places(docs, RUN).join(templates, "hash").withColumn("diagonal", F.col("place") - F.col("at"))
    key = ["doc_id", "text_key", "template"]
    lines = hits.groupBy(*key, "diagonal", "label", "whole", "runs").agg(
        F.collect_set("at").alias("found"))  # at most the notice's own length
    by = Window.partitionBy(*key).orderBy("diagonal")
    new = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by) > F.when(F.col("whole"), 0).otherwise(shift), F.lit(True))
    spans = lines.withColumn("new", new.cast("int")).withColumn("span", F.sum("new").over(by))
    spans = spans.groupBy(*key, "span", "label", "whole", "runs").agg(
        F.min("diagonal").alias("start"), F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("n"))
    share = F.col("n") / F.col("runs")
    spans = spans.withColumn("share", share).where(F.when(F.col("whole"), share == 1).otherwise(share >= least))
    base = F.when(F.col("whole"), F.col("start"))
    found = spans.groupBy("doc_id", "text_key").agg(
        F.count(base).alias("n_base"), F.min(base).cast("long").alias("first_word"), F.max(base).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("whole"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"), F.max("share").alias("score"))
    found = written(found, "license-spans")
    # A null doc_id is a value like any other here.
    everything = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.size(word_array(F.col("text"))).cast("long").alias("n_words"))
    other = found.withColumnsRenamed({"doc_id": "found_id", "text_key": "found_key"})
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key"))
    return small_join(everything, other, same, "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
