"""Licence notices in documents, by known sentences and ordered rules.

Texts are cut into sentences at line ends and punctuation, each is normalised
and mapped to the identifier of a known licence sentence, and the resulting
sequence is matched against rules. Lines that together make up a known sentence
are joined, so a notice is found however it is wrapped: a licence is found where the identifiers of one of its rules stand next
to each other in order. Longer rules win over shorter ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satflow.llm.tables import table, texts_of

# Known licence sentences by identifier, each whole as sentences() cuts it.
SENTENCES = {
    "apache-short": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-comply": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
                   "Unless required by applicable law or agreed to in writing, software distributed under the License "
                   'is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    "mit-short": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-title": "MIT License",
    "mit-opening": "Permission is hereby granted, free of charge, to any person obtaining a copy",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 'associated documentation files (the "Software"), to deal in the Software without restriction, including '
                 "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
                 "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
                 "following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial "
                  "portions of the Software.",
    "gpl3-short": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software:",
    "gpl3-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
                  "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "cc-by-nc-short": "Licensed under CC BY-NC 4.0.",
    "cc-by-short": "Licensed under CC BY 4.0.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                 "that the following conditions are met:",
}
# Licence and the sentence identifiers that declare it, in order.
RULES = [
    ("Apache-2.0", ("apache-short",)),
    ("Apache-2.0", ("apache-grant", "apache-comply")),
    ("Apache-2.0", ("apache-grant", "apache-comply", "apache-copy")),
    ("Apache-2.0", ("apache-comply", "apache-copy")),
    ("MIT", ("mit-short",)),
    ("MIT", ("mit-licensed",)),
    ("MIT", ("mit-title", "mit-opening")),
    ("MIT", ("mit-opening",)),
    ("MIT", ("mit-title", "mit-grant", "mit-notice")),
    ("MIT", ("mit-title", "mit-grant")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-grant",)),
    ("MIT", ("mit-notice",)),
    ("GPL-3.0", ("gpl3-short",)),
    ("GPL-3.0-or-later", ("gpl-free", "gpl3-later")),
    ("GPL-3.0-or-later", ("gpl3-later",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-short",)),
    ("CC-BY-4.0", ("cc-by-short",)),
    ("BSD", ("bsd-grant",)),
]
_BREAK = re.compile(r"\n|(?<=[.!?;:])\s+(?=[^\d\s])")
_OTHER = re.compile(r"[\W_]+")


def normalise(sentence: str) -> str:
    """Lower-case words and digits, joined by single spaces."""
    return _OTHER.sub(" ", sentence.lower()).strip()


def sentences(text: str) -> list[str]:
    """The text's normalised sentences; a line end also ends one."""
    return [normalise(s) for s in _BREAK.split(text) if s.strip()]


class LicenceRules:
    def __init__(self, known: dict[str, str], rules: list[tuple[str, tuple[str, ...]]]):
        self.names = {normalise(s): name for name, s in known.items()}
        self.openings = {s[:k] for s in self.names for k, c in enumerate(s) if c == " "}
        self.rules = sorted(rules, key=lambda r: -len(r[1]))

    def _known(self, cut: list[str], k: int) -> tuple[str | None, int]:
        """The longest known sentence that starts with the k-th of ``cut``, and
        the index after it."""
        joined, end = cut[k], k + 1
        found = self.names.get(joined), end
        while joined in self.openings and end < len(cut):
            joined, end = f"{joined} {cut[end]}".rstrip(), end + 1
            if joined in self.names:
                found = self.names[joined], end
        return found

    def find(self, text: str) -> list[tuple[str, int]]:
        """(licence, index of its first sentence), in order of the text."""
        cut, known, starts, k = sentences(text), [], [], 0
        while k < len(cut):
            if not cut[k]:  # a line of mere punctuation separates nothing
                k += 1
                continue
            starts.append(k)
            name, k = self._known(cut, k)
            known.append(name)
        found, k = [], 0
        while k < len(known):
            rule = known[k] and next((r for r in self.rules if tuple(known[k:k + len(r[1])]) == r[1]), None)
            if rule:
                found.append((rule[0], starts[k]))
            k += len(rule[1]) if rule else 1
        return found


def find_licences(docs: DataFrame, sentences: dict[str, str] | None = None,
                  rules: list[tuple[str, tuple[str, ...]]] | None = None) -> DataFrame:
    """``docs`` with ``notices``: each licence notice and the index of its
    first sentence. Null and empty texts have none."""
    known = SENTENCES if sentences is None else sentences
    ordered = RULES if rules is None else rules

    @F.pandas_udf("array<struct<licence: string, sentence: int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = LicenceRules(known, ordered)
        for b in batches:
            yield pd.Series([[{"licence": n, "sentence": k} for n, k in matcher.find(t)] for t in texts_of(b)],
                            dtype=object)

    return docs.drop("notices").withColumn("notices", scan("text"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences and the number of notices per document, all documents."""
    found = find_licences(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.licence")).alias("licences"),
                        F.size("notices").cast("long").alias("n_notices"))
