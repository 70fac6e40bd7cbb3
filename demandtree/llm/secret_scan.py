"""Secrets in texts, judged by how many owners share them.

Three fixed kinds are always reported.  Other key-like tokens are candidates
only.  The hashes of both are counted together over the whole corpus by
distinct repository and owner.  A secret that several owners hold is a copied
example; one that a single owner holds looks like a live credential.  Only such
candidates are reported, as ``owned``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandtree.llm.tables import stored
from demandtree.llm.texts import let

#: Kind, pattern, the group that must be long enough, and its least length; in the order that breaks ties.
KINDS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
)
#: Tokens with capitals, small letters and digits, as key generators make them: plain, base64 or in dotted parts.
#: A name before "=" is none.  A web address isn't one either, but each part of its path may be.
CANDIDATE = (r"(?:(?<![A-Za-z0-9+/_.-])(?!(?<=:)//)|(?<=/)(?=[A-Za-z0-9_-]{20,}+(?![+/]|\.[A-Za-z0-9+/_-])))"
             r"(?=(?:[A-Za-z+/_-]++|\.(?!\.))*+[0-9])(?=(?:[A-Z0-9+/_-]++|\.(?!\.))*+[a-z])(?=(?:[a-z0-9+/_-]++|\.(?!\.))*+[A-Z])"
             r"[A-Za-z0-9+/_-]++(?:\.[A-Za-z0-9+/_-]++)*+(?:={1,2}(?!=|[\"']?[A-Za-z0-9+/_-]))?+(?!=[\"']?[A-Za-z0-9+/_-])")
CANDIDATE_LENGTH = 20
FOUND = "struct<start:int,kind:int,end:int,hash:string>"
JUDGED = "struct<start:int,kind:int,end:int,owners:bigint,repositories:bigint,verdict:string>"


def _spans(text: Column, number: int, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Start, kind, end and hash of the leftmost non-overlapping matches, counted in code points.

    The hash is that of the secret itself, the match's ``group``, without the
    full stops and equals signs around it: they belong to the sentence or pad it.

    Positions follow from the pieces between the matches, so each text is cut
    once and only if it has a match.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    def placed(found: Column) -> Column:
        between = F.transform(F.split(text, pattern), lambda piece: F.char_length(piece))
        steps = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda gap, match: F.struct(
            gap.alias("gap"), F.char_length(match).alias("size"),
            (F.regexp_extract(match, pattern, group) if group else match).alias("secret")))
        empty = F.array().cast(f"array<{FOUND}>")
        walked = F.aggregate(
            steps, F.struct(F.lit(0).alias("at"), empty.alias("spans")),
            lambda seen, step: F.struct(
                (seen["at"] + step["gap"] + step["size"]).alias("at"),
                F.when(F.char_length(step["secret"]) >= least, F.concat(seen["spans"], F.array(F.struct(
                    (seen["at"] + step["gap"]).alias("start"), F.lit(number).alias("kind"),
                    (seen["at"] + step["gap"] + step["size"]).alias("end"),
                    F.sha2(F.btrim(step["secret"], F.lit(".=")), 256).alias("hash"))))).otherwise(seen["spans"]).alias("spans")),
            lambda seen: seen["spans"])
        return F.when(F.size(found) == 0, empty).otherwise(walked)
    return let(matches, placed)


def _named(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    names = F.array(*[F.lit(kind) for kind, *_ in KINDS], F.lit("owned"))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", repository: str = "doc_id",
                 owner: str = "source", example_owners: int = 2) -> DataFrame:
    """Per row of ``docs``: doc_id and secrets (start, kind, end, owners, repositories, verdict), by start, then kind.

    ``owners`` and ``repositories`` count who holds the same secret anywhere in
    ``docs``.  The verdict is ``example`` from ``example_owners`` owners on,
    else ``owned``.  Candidates are left out if they are examples or overlap a
    match of a fixed kind.  Rows with a null owner belong to one unnamed owner.
    Null texts have no secrets; rows sharing an id and a text get equal ones.
    """
    whole = F.coalesce(docs[text], F.lit(""))
    fixed = F.concat(*[_spans(F.col("text"), i, pattern, group, least) for i, (_, pattern, group, least) in enumerate(KINDS)])
    scanned = (docs.select(docs[doc_id].alias("doc_id"), docs[repository].alias("repository"), docs[owner].alias("owner"), whole.alias("text"))
               .select("doc_id", "repository", "owner", F.xxhash64("text").alias("text_key"), fixed.alias("fixed"),
                       _spans(F.col("text"), len(KINDS), CANDIDATE, least=CANDIDATE_LENGTH).alias("tokens")))
    found = stored(scanned, "secret-spans")
    covered = lambda token: F.exists("fixed", lambda s: (s["start"] < token["end"]) & (token["start"] < s["end"]))
    reportable = F.concat("fixed", F.filter("tokens", lambda token: ~covered(token)))
    held = found.select("repository", "owner", F.explode(F.concat("fixed", "tokens")["hash"]).alias("hash"))
    holders = (held.groupBy("hash", "owner", "repository").agg(F.lit(1).alias("one"))
               .groupBy("hash", "owner").agg(F.sum("one").alias("repositories"))
               .groupBy("hash").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners")))
    # Written first: a join that shares its shuffle with an aggregation can't be split at a hot secret.
    counts = stored(holders, "secret-holders")
    verdict = F.when(F.col("owners") >= example_owners, "example").otherwise("owned")
    judged = (found.select("doc_id", "text_key", F.explode(reportable).alias("s")).select("doc_id", "text_key", "s.*")
              .join(counts, "hash").withColumn("verdict", verdict)
              .filter((F.col("kind") < len(KINDS)) | (F.col("verdict") == "owned"))
              .groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set(
                  F.struct("start", "kind", "end", "owners", "repositories", "verdict"))).alias("secrets")))
    joined = found.alias("f").join(judged.alias("j"), F.col("f.doc_id").eqNullSafe(F.col("j.doc_id"))
                                   & (F.col("f.text_key") == F.col("j.text_key")), "left")
    return joined.select("f.doc_id", F.coalesce("secrets", F.array().cast(f"array<{JUDGED}>")).alias("secrets"))


def secret_report(found: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the fixed kinds' spans, and all spans as text.

    ``owners``, ``repositories`` and ``verdicts`` have one entry for each span, in the same order.
    """
    count = lambda number: F.size(F.filter("secrets", lambda s: s["kind"] == number)).cast("long")
    fixed = F.filter("secrets", lambda s: s["kind"] < len(KINDS))
    return found.select("doc_id", *[count(i).alias(f"n_{kind}") for i, (kind, *_) in enumerate(KINDS)],
                        F.sha2(_named(fixed), 256).alias("base_sha256"), _named(F.col("secrets")).alias("spans"),
                        F.col("secrets.owners").alias("owners"), F.col("secrets.repositories").alias("repositories"),
                        F.col("secrets.verdict").alias("verdicts"))
