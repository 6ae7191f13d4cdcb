"""Licences named or quoted in documents.

Names such as "MIT License" are counted where their words stand. Notices are
found even if reworded a little: a block of text quotes a notice if it holds
most of its neighbouring word pairs. Blocks and notices are joined on rare
pairs only. With all pairs in order of their frequency over the corpus, rarest
first, a block that holds enough of a notice must hold one of its first few;
how many pairs the block has, and how many are left after the first one shared,
rule out most of the rest before the pairs are compared one by one.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.corpus import stored, table

# Words are runs of digits, letters A to Z of either case, and all characters beyond ASCII.
OTHER = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD = f"[^{OTHER}]+"
BLANK_LINE = r"\n[ \t\r]*\n"

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Usual wordings of licence notices.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]
CONTAINED = 0.8


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def phrase_pattern(phrases: list[str]) -> str:
    """Where any of the phrases stands, as whole words in either case with anything but words between them."""
    spelled = "|".join(f"[{OTHER}]+".join(map(re.escape, phrase.split())) for phrase in phrases)
    return f"(?i)(?<![^{OTHER}])(?:{spelled})(?![^{OTHER}])"


def word_pairs(text: str) -> list[str]:
    words = re.findall(WORD, text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _pairs_within(block: Column, wanted: Column) -> Column:
    """Those of the ``wanted`` word pairs that the block holds."""
    paired = lambda words: F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))
    # A list of one binds the words, so that they are split once.
    return F.transform(F.array(F.split(F.lower(block), f"[{OTHER}]+")), lambda words: F.array_intersect(wanted, paired(words)))[0]


@dataclass(frozen=True)
class Notice:
    """A notice's word pairs, rarest in the corpus first."""

    label: str
    pairs: list[str]
    contained: float

    @property
    def needed(self) -> int:
        """Pairs that a block must share."""
        return math.ceil(self.contained * len(self.pairs) - 1e-9)

    def entries(self) -> list[Column]:
        """A row for each pair that a matching block may have as its first: all but the last ``needed`` - 1."""
        pairs = F.array(*map(F.lit, self.pairs))
        return [F.struct(F.lit(pair).alias("pair"), F.lit(len(self.pairs) - at).alias("left"), F.lit(self.needed).alias("needed"),
                         F.lit(self.label).alias("label"), pairs.alias("notice"))
                for at, pair in enumerate(self.pairs[:len(self.pairs) - self.needed + 1])]


def quoted_notices(blocks: DataFrame, notices: list[tuple[str, str]] = NOTICES, contained: float = CONTAINED) -> DataFrame:
    """(row, block, label, containment) for every block that holds at least ``contained`` of a notice's word pairs.

    ``blocks`` has row, block and pairs, the word pairs that it shares with
    any notice. Memory on the driver and in the broadcast follows the notices,
    never the corpus.
    """
    counts = dict(blocks.select(F.explode("pairs").alias("pair")).groupBy("pair").count().collect())
    rarity = lambda pair: (counts.get(pair, 0), pair)
    known = [Notice(label, sorted(word_pairs(text), key=rarity), contained) for label, text in notices if word_pairs(text)]
    order = sorted({pair for notice in known for pair in notice.pairs}, key=rarity)
    least = min(notice.needed for notice in known)
    ordered = blocks.where(F.size("pairs") >= least).withColumn("pairs", F.array_intersect(F.array(*map(F.lit, order)), "pairs"))
    firsts = blocks.sparkSession.range(1).select(F.inline(F.array(*(entry for notice in known for entry in notice.entries()))))
    met = (ordered.select("row", "block", "pairs", F.posexplode("pairs").alias("at", "pair")).join(F.broadcast(firsts), "pair")
           .where((F.size("pairs") - F.col("at") >= F.col("needed")) & (F.col("left") >= F.col("needed"))))
    shared = F.size(F.array_intersect("notice", "pairs"))
    return (met.withColumn("shared", shared).where("shared >= needed")
            .groupBy("row", "block", "label").agg(F.max(F.col("shared") / F.size("notice")).alias("containment")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence names and notices in every document; null texts count as empty, repeated rows stay repeated.

    Returns doc_id, n_words, n_base (places of licence names), first_word and
    last_word (words before the first and the last of them), base_labels,
    labels (with those of quoted notices) and score, the largest part of a
    notice that one block quotes, 0 if below the threshold.
    """
    text, found = F.coalesce("text", F.lit("")), phrase_pattern(list(PHRASES))
    wanted = F.array(*map(F.lit, sorted({pair for _, notice in NOTICES for pair in word_pairs(notice)})))
    # Cut before every name; the space in front keeps a name at the very start from being lost.
    parts = F.when(text.rlike(found), F.split(F.concat(F.lit(" "), text), f"(?={found})"))
    named = F.array(*(F.when(text.rlike(phrase_pattern([phrase])), F.lit(label)) for phrase, label in PHRASES.items()))
    docs = table(spark, tables_dir, "documents").select(
        F.col("doc_id").cast("long"), word_count(text).alias("n_words"), parts.alias("parts"),
        F.when(text.rlike(found), F.array_compact(named)).otherwise(F.array().cast("array<string>")).alias("named"),
        F.transform(F.split(text, BLANK_LINE), lambda block: _pairs_within(block, wanted)).alias("pairs"))
    scanned = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_words", F.coalesce(F.size("parts") - 1, F.lit(0)).cast("long").alias("n_base"),
        word_count(F.col("parts")[0]).alias("first_word"),
        (F.col("n_words") - word_count(F.element_at("parts", -1))).alias("last_word"), "named", "pairs"), "licenses")
    blocks = scanned.select("row", F.posexplode("pairs").alias("block", "pairs")).where(F.size("pairs") > 0)
    quoted = quoted_notices(blocks).groupBy("row").agg(F.collect_set("label").alias("quoted"), F.max("containment").alias("score"))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return scanned.join(quoted, "row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", listed(F.col("named")).alias("base_labels"),
        listed(F.concat("named", F.coalesce("quoted", F.array().cast("array<string>")))).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
