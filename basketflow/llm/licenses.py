"""License notices in texts, found by diagonal voting.

Every run of three words of a document is joined with the places where license
templates have the same three words. Matches of one passage share the offset
between document and template: they lie on one diagonal. Votes are counted by
diagonal, neighbouring diagonals (a word added or left out) are merged, and a
merged span counts if it covers enough of the template within a fitting length.
Some licenses are worded alike but for a word; where notices of several fit one
passage, the one it covers best counts.

Words are numbered by the templates' vocabulary, so a run's key stands for
exactly these words, and a run with a word that no template has can be left out
before the join. Each document also sends one row of its own, so documents
without notices stay in the result.

Defined results: null and empty texts have no words and no labels; repeated
rows each have their own row in the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.llm.words import split_words
from basketflow.sources.tables import read_table

RUN = 3
# Words of a template that may be added or missing between two of its parts.
SLACK = 4
COVERAGE = 0.7

# Phrases that count wherever their words stand consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Usual notices, which may be quoted with small changes.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "licensed under the apache license version 2 0 you may not use this file except in compliance with the license"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("gpl-3", "redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3"),
    ("lgpl-3", "licensed under the gnu lesser general public license version 3"),
    ("lgpl-3", "redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3"),
    ("agpl-3", "licensed under the gnu affero general public license version 3"),
    ("agpl-3", "redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]


def _runs(codes: np.ndarray) -> np.ndarray:
    """Key of each run of ``RUN`` words; 0 where a word has no number."""
    n = max(0, len(codes) - RUN + 1)
    key, known = np.zeros(n, np.int64), np.ones(n, bool)
    for j in range(RUN):
        part = codes[j : n + j]
        key, known = (key << 20) | part, known & (part > 0)
    return np.where(known, key, 0)


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """License labels of every document.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of phrases),
    ``first_word`` and ``last_word`` (first words of the first and last
    place), ``base_labels``, ``labels`` and ``score``, the largest share of a
    template that was found.
    """
    spark = docs.sparkSession
    numbers: dict[bytes, int] = {}
    places = []
    texts = [(label, text, True) for text, label in phrases.items()] + [(label, text, False) for label, text in notices]
    for template, (label, text, exact) in enumerate(texts):
        codes = np.array([numbers.setdefault(w, len(numbers) + 1) for w in split_words(text)], dtype=np.int64)
        keys = _runs(codes).tolist()
        places += [(key, template, at, len(keys), label, exact) for at, key in enumerate(keys)]
    templates = spark.createDataFrame(places, "run long, template int, place int, runs int, label string, exact boolean")

    @F.pandas_udf("n_words long, runs array<struct<at:long,run:long>>")
    def runs_of(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        get = numbers.get
        for part in parts:
            rows = []
            for text in part.tolist():
                words = split_words(text)
                keys = _runs(np.array([get(w, 0) for w in words], dtype=np.int64))
                at = np.flatnonzero(keys)
                rows.append((len(words), [{"at": a, "run": r} for a, r in zip(at.tolist(), keys[at].tolist())]))
            yield pd.DataFrame(rows, columns=["n_words", "runs"])

    words = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", runs_of("text").alias("found"))
    runs = words.select("row", "doc_id", "found.n_words", F.posexplode_outer("found.runs").alias("number", "at_run")).select(
        "row", "doc_id", "n_words", "at_run.*", (F.coalesce("number", F.lit(0)) == 0).alias("first")
    )
    # The templates are a fixed list of a few hundred places. A document's first
    # row stays whether it matches or not.
    matches = runs.join(F.broadcast(templates), "run", "left").where(F.col("first") | F.col("template").isNotNull())

    by_row = Window.partitionBy("row", "template").orderBy("diagonal")
    diagonals = (
        matches.withColumn("diagonal", F.col("at") - F.col("place"))
        .groupBy("row", "doc_id", "n_words", "template", "label", "exact", "runs", "diagonal")
        .agg(F.count("place").alias("votes"), F.min("at").alias("start"), F.max("at").alias("end"))
        # A phrase stands only where all its runs do; its diagonals never merge.
        .withColumn("new", (F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(by_row) > SLACK)).cast("int"))
        .withColumn("span", F.sum(F.coalesce("new", F.lit(0))).over(by_row.rowsBetween(Window.unboundedPreceding, 0)))
    )
    # Notices that begin this close to each other are readings of one passage.
    passage = Window.partitionBy("row").orderBy("start").rangeBetween(-2 * SLACK, 2 * SLACK)
    spans = (
        diagonals.groupBy("row", "doc_id", "n_words", "template", "label", "exact", "runs", "span")
        .agg(F.sum("votes").alias("votes"), F.min("start").alias("start"), F.max("end").alias("end"))
        .withColumn("share", F.least(F.lit(1.0), F.col("votes") / F.col("runs")))
        .withColumn("best", F.max(F.when(~F.col("exact"), F.col("share"))).over(passage))
        .withColumn(
            "verified",
            F.when(F.col("exact"), F.col("votes") == F.col("runs"))
            .otherwise((F.col("share") >= COVERAGE) & (F.col("share") == F.col("best")) & (F.col("end") - F.col("start") < F.col("runs") + 2 * SLACK)),
        )
    )
    base = F.col("verified") & F.col("exact")
    joined = lambda condition: F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")
    return spans.groupBy("row", "doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.col("verified")).alias("labels"),
        F.coalesce(F.max(F.when(F.col("verified"), F.col("share"))), F.lit(0.0)).alias("score"),
    ).drop("row")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document."""
    return find_licenses(read_table(spark, folder, "documents"))
