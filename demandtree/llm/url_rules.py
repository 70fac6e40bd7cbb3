"""URL rules by a bit-parallel wildcard automaton.

Every rule becomes a glob over the canonical URL.  The positions of all globs
are bits of a few machine words; one Shift-And step per character moves all of
them at once, for a whole batch of URLs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandtree.llm.texts import lower_ascii
from demandtree.session import ship_package

WORD_BITS = 64
BATCH = 8192


class UrlRule(NamedTuple):
    """``verdict`` for the host, its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


class GlobAutomaton:
    """All globs at once; ``*`` stands for any text without a slash, ``**`` for any text."""

    def __init__(self, globs: list[str]):
        steps: list[tuple[int, int]] = []  # per bit: the byte that leads to it (or -1 for a start), its loop
        self.accepts = []
        for glob in globs:
            steps.append((-1, 0))
            data = glob.encode()
            at = 0
            while at < len(data):
                if data[at:at + 1] == b"*":
                    wide = data[at:at + 2] == b"**"
                    steps[-1] = (steps[-1][0], 2 if wide else max(1, steps[-1][1]))
                    at += 1 + wide
                else:
                    steps.append((data[at], 0))
                    at += 1
            self.accepts.append(divmod(len(steps) - 1, WORD_BITS))
        n_words = -(-len(steps) // WORD_BITS)
        self.starts = np.zeros(n_words, np.uint64)
        self.moves, self.loops = np.zeros((256, n_words), np.uint64), np.zeros((256, n_words), np.uint64)
        for i, (byte, loop) in enumerate(steps):
            word, bit = i // WORD_BITS, np.uint64(1 << i % WORD_BITS)
            if byte < 0:
                self.starts[word] |= bit
            else:
                self.moves[byte, word] |= bit
            if loop:
                self.loops[:, word] |= bit
                if loop == 1:
                    self.loops[ord("/"), word] &= ~bit

    def first_match(self, texts: list[str]) -> np.ndarray:
        """The first glob that matches each whole text, or -1."""
        data = [text.encode("utf-8", "replace") for text in texts]
        sizes = np.array([len(x) for x in data])
        order = np.argsort(-sizes, kind="stable")  # the longest first, so that those still running are a prefix
        flat = np.frombuffer(b"".join(data), np.uint8)
        begins = (np.cumsum(sizes) - sizes)[order]
        running = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
        state = np.tile(self.starts, (len(data), 1))
        for at, n in enumerate(running.tolist()):
            now, char = state[:n], flat[begins[:n] + at]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(WORD_BITS - 1)
            state[:n] = moved & self.moves[char] | now & self.loops[char]
        found = np.full(len(data), -1)
        for i, (word, bit) in reversed(list(enumerate(self.accepts))):
            found[order[(state[:, word] >> np.uint64(bit)) & np.uint64(1) == 1]] = i
        return found


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path; both empty for a null or a text without ``://``."""
    whole = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda group: F.coalesce(F.regexp_extract(url, whole, group), F.lit(""))
    return lower_ascii(part(1)), part(2)


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...], key: str = "page_id", url: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """Per row of ``pages``: its key, ``host, path, rule, verdict``.

    The longest fitting rule decides; of equally long ones, a blocking rule.
    Without a fitting rule, ``rule`` is null and the verdict ``otherwise``.
    """
    ship_package(pages.sparkSession)
    ranked = sorted(rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name))
    # A dot before the host makes the host itself a case of its subdomains.
    globs = [f"*.{rule.host}{rule.path}**" for rule in ranked]

    @F.pandas_udf("int")
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = GlobAutomaton(globs)
        for batch in batches:
            texts = batch.tolist()
            found = [automaton.first_match(texts[i:i + BATCH]) for i in range(0, len(texts), BATCH)]
            yield pd.Series(np.concatenate([np.empty(0, np.int64), *found]))

    host, path = url_parts(pages[url])
    parts = pages.select(pages[key].alias(key), host.alias("host"), path.alias("path"))
    matched = parts.withColumn("match", match(F.concat(F.lit("."), "host", "path")))
    pick = lambda values: F.get(F.array(*[F.lit(value) for value in values]).cast("array<string>"), F.col("match"))
    hit = F.col("match") >= 0
    return matched.select(key, "host", "path", F.when(hit, pick([rule.name for rule in ranked])).alias("rule"),
                          F.when(hit, pick([rule.verdict for rule in ranked])).otherwise(otherwise).alias("verdict"))
