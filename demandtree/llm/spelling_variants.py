"""Groups spelling variants of words by a search through a trie held as an edge table.

A search state is a word, the position reached in it, a node of the trie and the
edits made.  Up to its edit a word walks its own path, so its node there is its
own beginning.  One join with the edge table makes the edit, and each further
join takes all states one level down by their next letter.  States that reach an
end mark have spelled a neighbour, one edit away.

Near its root a trie branches too much to prune anything.  Words are therefore
also stored backwards, and each direction makes only the edits in its second half.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandtree.llm.tables import stored
from demandtree.llm.texts import lower_ascii

#: Longer words are compared by halves, as the levels of the trie grow with the longest word.
TRIE_LETTERS = 64
RUN = r"[A-Za-zÀ-ÿ]"


def letter_runs(text: Column, min_letters: int) -> Column:
    """The unbroken runs of at least ``min_letters`` Latin letters in a text, with A-Z in lower case; null has none."""
    return F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(f"{RUN}{{{min_letters},}}"), F.lit(0))


def _letter(text: str, at: Column) -> Column:
    """The letter at a position from 0; empty after the last."""
    return F.substring(F.col(text), at + 1, F.lit(1))


def _both_ways(words: DataFrame) -> DataFrame:
    """Each word forwards and backwards: side, text, length and the first position that this side edits."""
    length = F.char_length("word")
    half = F.floor(length / 2).cast("int")
    sides = F.array(F.struct(F.lit(">").alias("side"), F.col("word").alias("text"), length.alias("length"), half.alias("start")),
                    F.struct(F.lit("<").alias("side"), F.reverse("word").alias("text"), length.alias("length"), (length - half).alias("start")))
    return words.select(F.inline(sides))


def _trie_neighbours(words: DataFrame, shortest: int) -> DataFrame:
    """(word, near) for near words of the same length, and for those one letter longer."""
    texts = stored(_both_ways(words), "texts")
    node = lambda at: F.concat("side", F.substring(F.col("text"), F.lit(1), at))
    # An edge leads from a node by a letter, or by an end mark; the letter after it is known too.
    place = F.explode(F.sequence(F.lit(shortest // 2), F.col("length"))).alias("depth")
    edges = stored(texts.select("side", "text", place)
                   .select(node(F.col("depth")).alias("node"), "depth", _letter("text", F.col("depth")).alias("letter"),
                           _letter("text", F.col("depth") + 1).alias("then")).distinct(), "trie-edges")
    at = F.col("at")
    here = _letter("text", at)
    edits = F.array(F.struct(_letter("text", at + 1).alias("then"), (at + 1).alias("to")),  # another letter in place of this one
                    F.struct(here.alias("then"), at.alias("to")))                            # another letter before this one
    asked = (texts.select("side", "text", "length", F.explode(F.sequence("start", "length")).alias("at"))
             .select("side", "text", "length", node(at).alias("node"), here.alias("here"), F.inline(edits)).filter("to <= length"))
    branches = edges.filter("letter <> ''").select("node", "then", "letter")
    states = (asked.join(branches, ["node", "then"]).filter("letter <> here")
              .select("side", "text", "to", F.concat("node", "letter").alias("node")))
    steps, found, level = edges.select("node", "letter", "depth"), [], shortest // 2
    while True:
        states, level = stored(states.withColumn("letter", _letter("text", F.col("to"))), "frontier"), level + 1
        if states.isEmpty():
            break
        moved = states.join(steps.filter(F.col("depth") >= level).drop("depth").distinct(), ["node", "letter"])
        found.append(moved.filter("letter = ''").select("side", "text", "node"))
        states = moved.filter("letter <> ''").select("side", "text", (F.col("to") + 1).alias("to"), F.concat("node", "letter").alias("node"))
    forward = lambda text: F.when(F.col("side") == ">", text).otherwise(F.reverse(text))
    ends = found[0] if found else states.select("side", "text", "node")
    for more in found[1:]:
        ends = ends.union(more)
    return ends.select(forward(F.col("text")).alias("word"), forward(F.expr("substring(node, 2)")).alias("near"))


def _long_neighbours(words: DataFrame) -> DataFrame:
    """(word, near) for long words: one edit leaves the first or the last half of the shorter word as it is."""
    length = F.char_length("word")
    def halves(common: Column) -> list[Column]:
        half = F.floor(common / 2).cast("int")
        return [F.struct(common.alias("common"), F.lit(side).alias("side"), F.xxhash64(part).alias("half"))
                for side, part in ((">", F.substring(F.col("word"), F.lit(1), half)), ("<", F.expr("reverse(word)").substr(F.lit(1), common - half)))]
    keys = words.select("word", F.inline(F.array(*halves(length), *halves(length - 1))))
    other = keys.withColumnRenamed("word", "near")
    return keys.join(other, ["common", "side", "half"]).filter("word < near").select("word", "near").distinct().filter(
        F.levenshtein("word", "near", 1) == 1)


def near_words(words: DataFrame) -> DataFrame:
    """Distinct (word, near), both ways, of the distinct ``word`` that differ by one inserted, deleted or replaced letter."""
    shortest = words.agg(F.min(F.char_length("word"))).first()[0] or 0
    length = F.char_length("word")
    found = _trie_neighbours(words.filter(length <= TRIE_LETTERS + 1), shortest).union(_long_neighbours(words.filter(length > TRIE_LETTERS)))
    return found.union(found.select("near", "word")).distinct()


def spelling_variants(occurrences: DataFrame, word: str = "word", min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Per distinct word: word, form, root, n, n_near, form_n.

    ``occurrences`` has a row for each time that a word is used.  Words of fewer
    than ``min_letters`` letters or ``min_count`` uses are left out, and so are
    nulls.  A word's ``form`` is the most frequent word one letter away (the
    smallest of equals), if that is at least ``ratio`` times as frequent.
    ``root`` is where following the forms ends, the word itself if it has none.
    """
    counts = stored(occurrences.select(occurrences[word].alias("word")).groupBy("word").agg(F.count("*").alias("n"))
                    .filter((F.col("n") >= min_count) & (F.char_length("word") >= min_letters)), "words")
    near = stored(near_words(counts.select("word")), "near-words")
    best = (near.join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form"))).alias("best")))
    follows = -F.col("best.n") >= ratio * F.col("n")
    formed = stored(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(follows, F.col("best.form")).alias("form"), F.when(follows, -F.col("best.n")).alias("form_n")), "forms")
    # Forms grow more frequent at every step, so the chains are short and end.
    jumps = formed.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = jumps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(jumps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        jumps = longer.drop("moved")
        if longer.filter("moved").isEmpty():
            break
    return (formed.join(jumps, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
