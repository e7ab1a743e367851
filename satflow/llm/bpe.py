"""Byte-pair encoding by a deterministic automaton over tokens.

The automaton starts with one state that reads every symbol. Each merge
(a, b) adds a gadget: the state after ``a`` is copied without its arc ``b``,
and an arc for the merged token is added wherever ``a`` could be read, so the
automaton accepts exactly the token sequences that byte-pair encoding
produces (Berglund et al., 2024). A state is stored as the arcs it lost, with
the merge that took them. A word is encoded by walking from state to state, and
decoded by writing the labels of its arcs.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from satflow.llm.tables import table, text_runs, texts_of

VOCABULARY = "word_bpe_49k.json"
# Both tables start afresh when full; together they take some 150 MB of a task.
CACHE_WORDS = 400_000
TABLE_ENTRIES = 500_000
# Texts encoded before their results leave the task.
RUN_CHARACTERS = 1_000_000
END = "</w>"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: itself where it is printable, else the next from U+0100."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class MergeAutomaton:
    """Transitions over token ids, built from merges in order of rank."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.lost: dict[tuple[int, int], int] = {}
        self.born: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.known: dict[int, bool] = {}
        for rank, (a, b) in enumerate(merges, 1):
            first, second, merged = vocabulary[a], vocabulary[b], vocabulary[a + b]
            if self._arc(first, second):
                self.lost[first, second] = rank
                if merged not in self.born:
                    self.born[merged], self.parts[merged] = rank, (first, second)
        self.root: dict = {}
        for token, i in vocabulary.items():
            symbols = token.removesuffix(END) or token
            if i in self.born or len(symbols) == 1:
                node = self.root
                for symbol in symbols:
                    node = node.setdefault(symbol, {})
                node[END if symbols != token else ""] = i

    def _arc(self, token: int, following: int) -> bool:
        """Whether the state after ``token`` has an arc for ``following``.

        That state was copied from the state of the token's right part when
        the token was made, and has lost arcs since. An arc was added to the
        states that then had an arc for its left part.
        """
        state, copied = token, len(self.lost) + (1 << 40)
        while True:
            arc, added = following, copied
            while True:
                rank = self.lost.get((state, arc))
                if rank is not None and rank < copied and rank <= added:
                    return False
                if arc not in self.parts:
                    break
                added, arc = self.born[arc], self.parts[arc][0]
            if state not in self.parts:
                return True
            copied, state = self.born[state], self.parts[state][1]

    def reads(self, token: int, following: int) -> bool:
        """The transition table's entry, worked out on first use."""
        key = token << 32 | following
        answer = self.known.get(key)
        if answer is None:
            if len(self.known) >= TABLE_ENTRIES:
                self.known.clear()
            answer = self.known[key] = self._arc(token, following)
        return answer

    def encode(self, symbols: str) -> list[int]:
        """The tokens of one word, given as byte symbols; its last symbol
        carries the end-of-word mark.

        From each state the longest arc is tried first. A place from which no
        arc leads on is left by the way it was reached and not entered again,
        since only one path leads to it.
        """
        n, reads = len(symbols), self.reads
        path: list[int] = []
        dead: set[int] = set()
        waiting = [self._tokens_from(symbols, 0)]
        places = [0]
        while places[-1] < n:
            options = waiting[-1]
            while options:
                end, token = options.pop()
                if end not in dead and (not path or reads(path[-1], token)):
                    path.append(token)
                    places.append(end)
                    waiting.append(self._tokens_from(symbols, end) if end < n else [])
                    break
            else:
                dead.add(places.pop())
                waiting.pop()
                path.pop()
        return path

    def _tokens_from(self, symbols: str, start: int) -> list[tuple[int, int]]:
        """(end, token) of all tokens that begin at ``start``, shortest first."""
        node, n, found = self.root, len(symbols), []
        for end in range(start + 1, n + 1):
            node = node.get(symbols[end - 1])
            if node is None:
                break
            token = node.get("" if end < n else END)
            if token is not None:
                found.append((end, token))
        return found


class WordEncoder:
    """Whole texts to token ids and back, for a vocabulary file's content."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        self.automaton = MergeAutomaton(model["vocab"], [tuple(m) for m in model["merges"]])
        self.normalizer = Tokenizer.from_str(content).normalizer
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.labels = {i: t for t, i in (model["vocab"] | self.special).items()}
        self.symbols = byte_symbols()
        self.cache: dict[str, list[int]] = {}

    def word(self, word: str) -> list[int]:
        ids = self.cache.get(word)
        if ids is None:
            if len(self.cache) >= CACHE_WORDS:
                self.cache.clear()
            ids = self.automaton.encode("".join([self.symbols[b] for b in word.encode("utf-8")]))
            self.cache[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        out: list[int] = []
        cached = self.cache.get
        for k, piece in enumerate(self.marks.split(text)):
            if k % 2:
                out.append(self.special[piece])
            elif piece:
                for word in self.split.findall(self.normalizer.normalize_str(piece)):
                    out += cached(word) or self.word(word)
        return out

    def decode(self, ids: list[int]) -> str:
        """The arcs' labels, joined by spaces as the vocabulary has no
        decoder of its own."""
        return " ".join([self.labels[i] for i in ids])


@lru_cache(maxsize=1)
def word_encoder(content: str) -> WordEncoder:
    """The encoder of a vocabulary, built once per Python worker."""
    return WordEncoder(content)


def vocabulary_text(folder: str | None = None, name: str = VOCABULARY) -> str:
    """Content of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded``; a null text is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("token_ids array<int>, decoded string")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(shared.value)
        for b in batches:
            texts = texts_of(b)
            # A batch may hold very much text; its results are handed on in runs.
            for begin, end in text_runs(texts, RUN_CHARACTERS):
                ids, decoded = [], []
                for text in texts[begin:end]:
                    found = encoder.encode(text)
                    ids.append(np.array(found, np.int32))
                    decoded.append(encoder.decode(found))
                yield pd.DataFrame({"token_ids": ids, "decoded": decoded})

    return (docs.drop("token_ids", "decoded").withColumn("_coded", coded("text"))
            .select("*", "_coded.token_ids", "_coded.decoded").drop("_coded"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text per document."""
    return tokenize(spark, table(spark, folder, "documents").select("doc_id", "text"), folder).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with their token ids and decoded texts."""
    return encode_documents(docs, vocabulary_text())
