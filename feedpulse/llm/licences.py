"""Finding licence notices in documents.

A paragraph is a line of text, or the part of several lines over which a notice is
wrapped.  A logistic regression on pairs of neighbouring
words gives each paragraph a probability for every licence family and for
``unknown``.  It is trained when the scan is built, on the notices below with
words left out, and its scores are scaled on held-out variants, so that the
probabilities are calibrated.  A family counts only if the paragraph also holds
most of the word pairs of one of its notices; other paragraphs that the model
takes for a licence are reported as ``unknown``.

The weights of a few hundred word pairs are broadcast and joined to the pairs of
all texts; nothing but DataFrame operations runs on the texts.  Wrapped notices are
sought among the pairs that are left, in stretches of a notice's length.

Null and empty texts have no paragraph.  Repeated documents are reported once for
each paragraph.
"""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.session import materialize

#: Short notices of common licences, by family.
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Distributed under the GNU GPL version 2 or later.",
    ),
    "LGPL": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "Distributed under the GNU LGPL version 2.1 or later.",
    ),
    "AGPL": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        "Distributed under the GNU AGPL version 3 or later.",
    ),
    "EPL-2.0": (
        "Licensed under the Eclipse Public License 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ),
    "ISC": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ),
    "BSD": (
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "CC-BY-NC-SA": (
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC-ND": (
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ),
}
#: Notices of no known family, and sentences that only share words with notices.
LICENCE_LIKE = (
    "Licensed under the terms of the customer agreement.",
    "This work is licensed under a proprietary license.",
    "Use of this software is subject to the license agreement of the vendor.",
    "Licensed under the Artistic License 2.0.",
    "Licensed under the terms of the European Union Public License 1.2.",
    "This work is licensed under the Open Software License 3.0.",
)
ORDINARY = (
    "The driver must show a license at the border.",
    "The general public is free to visit the source of the river.",
    "This version of the story was released in the spring.",
    "The terms of the contract were met by the following week.",
    "A person obtaining a permit may use the park without charge.",
    "The apache tribe and the mozilla team are not the same.",
)
UNKNOWN = "unknown"
NONE = "none"
CLASSES = (*NOTICES, UNKNOWN, NONE)
#: The share of a notice's word pairs that confirms its family.
CONFIRMED = 0.6
LEAST = 0.5
#: The words over which a notice may extend, as a multiple of its own.
ROOM = 1.25


#: Pairs of short words that tell Creative Commons licences apart.
CODES = {"by nc", "by nd", "by sa", "nc nd", "nc sa"}


def word_pairs(text: str) -> set[str]:
    """Pairs of neighbouring words; other pairs of short words alone are left out, as they are everywhere."""
    words = [w for w in re.split("[^a-z0-9]+", text.lower()) if w]
    return {f"{a} {b}" for a, b in zip(words, words[1:], strict=False) if len(a) > 4 or len(b) > 4 or re.search("[0-9]", a + b) or a == "cc" or f"{a} {b}" in CODES}


def _variants(rng: random.Random, text: str, count: int) -> list[set[str]]:
    words = text.split()
    return [word_pairs(text), *(word_pairs(" ".join(w for w in words if rng.random() > 0.08)) for _ in range(count))]


def train(seed: int = 5, variants: int = 12, rounds: int = 600) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The word pairs, a weight for each of them and class, and the bias of each class."""
    rng = random.Random(seed)
    texts = [(k, t) for k, c in enumerate(NOTICES) for t in NOTICES[c]]
    texts += [(CLASSES.index(UNKNOWN), t) for t in LICENCE_LIKE] + [(CLASSES.index(NONE), t) for t in ORDINARY]
    rows = [(k, pairs) for k, t in texts for pairs in _variants(rng, t, variants)] + [(CLASSES.index(NONE), set())] * 20
    pairs = sorted(set().union(*(p for _, p in rows)))
    place = {p: i for i, p in enumerate(pairs)}
    x, y = np.zeros((len(rows), len(pairs))), np.zeros((len(rows), len(CLASSES)))
    for i, (k, found) in enumerate(rows):
        x[i, [place[p] for p in found]] = 1
        y[i, k] = 1
    held = np.arange(len(rows)) % 4 == 3

    def chances(scores):
        e = np.exp(scores - scores.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    weights, bias = np.zeros((len(pairs), len(CLASSES))), np.zeros(len(CLASSES))
    for _ in range(rounds):
        error = (chances(x[~held] @ weights + bias) - y[~held]) / (~held).sum()
        weights -= 2.0 * (x[~held].T @ error + 1e-4 * weights)
        bias -= 2.0 * error.sum(axis=0)
    scores = x[held] @ weights + bias
    loss = {t: -np.log((chances(scores * t) * y[held]).sum(axis=1) + 1e-12).mean() for t in (0.5, 0.7, 1.0, 1.4, 2.0, 3.0)}
    scale = min(loss, key=loss.get)
    return pairs, weights * scale, bias * scale


def _wrapped(hits: DataFrame, notices: list[tuple[str, set[str], int]]) -> DataFrame:
    """Stretches over several lines with most word pairs of a notice: doc_id, line, last line, and the first and last pair's place."""
    room = F.get(F.array(*[F.lit(int(ROOM * words) + 1) for _, _, words in notices]), F.col("notice"))
    need = F.get(F.array(*[F.lit(CONFIRMED * len(pairs)) for _, pairs, _ in notices]), F.col("notice"))
    parts = hits.select("doc_id", "at", "line", "last", "pair", F.posexplode("parts").alias("notice", "part")).where("part > 0")
    # Bins are twice as long as a notice and overlap by half, so one holds all of it.
    binned = parts.withColumn("room", room).withColumn("bin", F.explode(F.expr("array(at div room, at div room - 1)")))
    near = binned.groupBy("doc_id", "notice", "room", "bin").agg(F.collect_set(F.struct("at", "line", "last", "pair")).alias("h"))
    near = near.where(F.size(F.array_distinct("h.pair")) >= need)
    # Of the stretches with most pairs the last one begins where the notice does.
    stretches = F.expr("transform(h, x -> struct(x.at AS at, x.line AS line, filter(h, y -> y.at >= x.at AND y.at < x.at + room) AS own))")
    best = near.select("notice", "doc_id", stretches.alias("s")).select(
        "notice", "doc_id",
        F.expr("array_max(transform(s, x -> struct(size(array_distinct(x.own.pair)) AS n, x.at AS at, x.line AS line, array_max(x.own.last) AS last, array_max(x.own.at) AS to)))").alias("b"),
    )
    return best.where((F.col("b.n") >= need) & F.expr("b.last > b.line")).select("doc_id", "b.line", "b.last", F.col("b.at").alias("from"), "b.to").distinct()


def find_licences(documents: DataFrame) -> DataFrame:
    """One row for each licence paragraph: doc_id, its first line (from 0), family, probability and similarity to a notice."""
    spark = documents.sparkSession
    pairs, weights, bias = train()
    notices = [(family, word_pairs(t), len(re.findall("[a-z0-9]+", t.lower()))) for family, texts in NOTICES.items() for t in texts]
    known = [(p, [float(w) for w in ws], [1.0 / len(n) if p in n else 0.0 for _, n, _ in notices]) for p, ws in zip(pairs, weights, strict=True)]
    table = F.broadcast(spark.createDataFrame(known, "pair string, weights array<double>, parts array<double>"))
    words = documents.select("doc_id", F.expr(
        "flatten(transform(split(lower(text), '\\n'), (l, i) -> transform(array_remove(split(l, '[^a-z0-9]+'), ''), w -> struct(w AS word, i AS line))))"
    ).alias("words"))
    found = words.where("size(words) > 1").select("doc_id", F.posexplode(F.expr(
        "transform(sequence(0, size(words) - 2), i -> struct(concat(words[i].word, ' ', words[i + 1].word) AS pair, words[i].line AS line, words[i + 1].line AS last))"
    )).alias("at", "p")).select("doc_id", "at", "p.*")
    hits = materialize(found.join(table.select("pair"), "pair"), "licence_pairs").join(table, "pair")
    spans = _wrapped(hits, notices).withColumnRenamed("doc_id", "_doc")
    inside = hits.drop("line", "last").join(spans, F.col("doc_id").eqNullSafe(F.col("_doc")) & F.expr("at BETWEEN from AND to"))
    single = hits.where("line = last").withColumns({"from": F.lit(-1), "to": F.lit(-1)})
    place = ["doc_id", "line", "last", "from", "to"]
    columns = [*place, "pair", "weights", "parts"]
    sums = [F.sum(F.col("weights")[k]).alias(f"w{k}") for k in range(len(CLASSES))]
    sums += [F.sum(F.col("parts")[k]).alias(f"p{k}") for k in range(len(notices))]
    scored = single.select(columns).union(inside.select(columns)).dropDuplicates([*place, "pair"]).groupBy(place).agg(*sums)
    scores = F.array(*[F.col(f"w{k}") + float(bias[k]) for k in range(len(CLASSES))])
    like = {f: F.greatest(F.lit(0.0), *[F.col(f"p{k}") for k, (g, _, _) in enumerate(notices) if g == f]) for f in NOTICES}
    judged = scored.select(*place, scores.alias("scores"), F.array(*like.values(), F.lit(0.0), F.lit(0.0)).alias("like"))
    best = judged.select(
        *place, "like",
        F.expr("array_position(scores, array_max(scores)) - 1").cast("int").alias("best"),
        F.expr("1 / aggregate(scores, 0D, (s, x) -> s + exp(x - array_max(scores)))").alias("probability"),
    )
    sure = (F.col("probability") >= LEAST) & (F.get("like", F.col("best")) >= CONFIRMED)
    family = F.when(sure, F.get(F.array(*map(F.lit, CLASSES)), F.col("best"))).otherwise(UNKNOWN)
    rows = best.where(F.col("best") != CLASSES.index(NONE)).select(
        *place, family.alias("family"), "probability", F.least(F.get("like", F.col("best")), F.lit(1.0)).alias("similarity")
    ).where(f"line = last OR family <> '{UNKNOWN}'")
    # A notice is reported once, where it is most similar and if possible on one line; its lines are not unknown then.
    rank = F.struct(F.round("similarity", 6).alias("similarity"), F.expr("line = last").alias("whole"), "from", "to")
    ranked = rows.groupBy("doc_id").agg(F.collect_list(F.struct("line", "last", "family", "probability", "similarity", rank.alias("rank"))).alias("r"))
    kept = F.expr(
        f"filter(r, a -> NOT exists(r, b -> b.line <= a.last AND b.last >= a.line AND b.family <> '{UNKNOWN}'"
        f" AND (a.family = '{UNKNOWN}' OR a.family = b.family AND b.rank > a.rank)))"
    )
    return ranked.select("doc_id", F.explode(kept).alias("a")).select("doc_id", "a.line", "a.family", "a.probability", "a.similarity")
