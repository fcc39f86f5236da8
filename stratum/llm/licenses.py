"""Licence notices in documents, found with DataFrame functions alone.

Documents and notice templates are sets of three-word shingles.  Overlapping
windows of a document that share any shingle with a template are retrieved by
MinHash: 48 bands of one row each, so that even the shortest template, a fifth
of a window, collides with a probability above 0.9999.  A match is confirmed
when the document holds three quarters of the template's shingles around that
window, and among them those with the licence's version.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from stratum.session import read_source

SHINGLE = 3
WINDOW, STRIDE = 16, 8
BANDS = 48
CONTAINMENT = 0.75

# Customary notices of common licences, by SPDX identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
            "fee is hereby granted"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("LGPL-2.1", "licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
)


def with_shingles(texts: DataFrame, text: str, name: str) -> DataFrame:
    """Replace a text column by the hashes of its three-word shingles, in order.

    Words are runs of letters and digits.  Texts with fewer than three go.
    Exploding an array of one element keeps the optimizer from copying the
    split into every place, and into every shingle, that uses its result.
    """
    others = [column for column in texts.columns if column != text]
    words = F.array_remove(F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+"), "")
    split = texts.select(*others, F.explode(F.array(words)).alias("_words")).where(F.size("_words") >= SHINGLE)
    hashes = F.transform(F.sequence(F.lit(0), F.size("_words") - SHINGLE),
                         lambda i: F.xxhash64(*[F.get(F.col("_words"), i + k) for k in range(SHINGLE)]))
    return split.select(*others, F.explode(F.array(hashes)).alias(name))


def _bands(hashes: Column) -> Column:
    """One MinHash per band, with the band's number mixed in."""
    return F.array(*[F.xxhash64(F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, F.lit(band)))), F.lit(band))
                     for band in range(BANDS)])


def _version_places(notice: str) -> list[int]:
    """Places of the shingles that end in a version number; a closing zero may be left out."""
    words = re.findall(r"[^\W_]+", notice)
    return [i - SHINGLE + 1 for i, word in enumerate(words) if word.isdecimal() and int(word) and i >= SHINGLE - 1]


def license_notices(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """Licences that documents declare: (doc_id, license, containment, n_places).

    One row per document and licence; ``containment`` is the best share of the
    notice's shingles and ``n_places`` counts the windows with the notice.
    Where notices of several licences overlap, only the best match of a window
    counts; a notice with another version than the template's is no match.
    Null and empty texts declare nothing, repeated rows count as one document,
    and columns other than doc_id and text are ignored.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame([(i, *notice, _version_places(notice[1])) for i, notice in enumerate(notices)],
                                  "notice int, license string, words string, versions array<int>")
    wanted = (with_shingles(table, "words", "wanted")
              .withColumn("versions", F.transform("versions", lambda i: F.get("wanted", i)))
              .withColumn("wanted", F.array_distinct("wanted")))
    rows = wanted.collect()
    templates = spark.createDataFrame(rows, wanted.schema)
    known = F.lit(sorted({h for row in rows for h in row["wanted"]}))

    hashed = with_shingles(docs.select("doc_id", "text"), "text", "hashes").where(F.arrays_overlap("hashes", known))
    windows = (hashed.withColumn("at", F.explode(F.sequence(F.lit(1), F.size("hashes"), F.lit(STRIDE))))
               .withColumn("window", F.slice("hashes", F.col("at"), F.lit(WINDOW)))
               .where(F.arrays_overlap("window", known)))
    # all around a window that a notice of the longest template can reach
    reach = max(len(notice.split()) for _, notice in notices)
    low = F.greatest(F.col("at") - reach, F.lit(1))
    around = F.slice("hashes", low, F.col("at") - low + WINDOW + reach)
    banded = windows.select("doc_id", "at", around.alias("around"), F.explode(_bands(F.col("window"))).alias("band"))
    retrieved = (banded.join(F.broadcast(templates.select(*templates.columns, F.explode(_bands(F.col("wanted"))).alias("band"))), "band")
                 .dropDuplicates(["doc_id", "at", "notice"]))
    matched = (retrieved.withColumn("containment", F.size(F.array_intersect("wanted", "around")) / F.size("wanted"))
               .where((F.col("containment") >= CONTAINMENT) & (F.size(F.array_except("versions", "around")) == 0))
               .withColumn("best", F.max("containment").over(Window.partitionBy("doc_id", "at")))
               .where("containment = best"))
    return matched.groupBy("doc_id", "license").agg(F.max("containment").alias("containment"),
                                                    F.countDistinct("at").alias("n_places"))


def declared_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_notices(read_source(spark, folder, "documents"))
