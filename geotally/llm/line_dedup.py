"""Remove lines that repeat earlier lines, by an exact set-similarity join.

A line's tokens are its five-word shingles. Two lines match at a Jaccard
similarity of 75 % or more. Tokens are ordered by rarity in the whole corpus;
then two matching lines must share a token among the first quarter of each, at
positions and with lengths that still allow the similarity, and share enough of
those tokens. Only such pairs are compared in full. Lines and shingles are compared by 64-bit hashes. Everything
is built from DataFrame functions.

A line goes as soon as one earlier line matches it, so a first pass compares each
line only with the earliest line it shares most tokens with. That settles nearly
all members of a group of near copies. The second pass compares the lines left
over with every earlier line they share a token with, so no match is missed and
no group is expanded into all of its pairs.

Texts are cut and tokenized where they are read. What is shuffled are tokens
among the first quarter, and token sets of lines that share one of those.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotally.session import job_folder
from geotally.sources.tables import discard, read_table, saved

PERCENT = 75
SHINGLE_WORDS = 5
#: Token counts are kept in this many slots by hash, so the order needs a table of fixed size.
RARITY_SLOTS = 1 << 18
#: Up to this many line hashes are sent to every executor in place of shuffling the texts.
BROADCAST_KEYS = 2_000_000

#: Tokens are hashes of this many bits; the bits above them hold how frequent a token is.
_TOKEN_BITS = 58
#: A line is named by its document id and a number: its place in the document above this many bits of its hash.
_HASH_BITS = 32


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with a word of ``(id, text)`` rows: ``id, at, words``, the words one space apart, and two hashes of them."""
    cut = docs.select("id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    line = F.col("line")
    uneven = line.startswith(" ") | line.endswith(" ")
    for gap in ("  ", "\t", "\x0b", "\f", "\r"):
        uneven = uneven | line.contains(gap)
    even = F.when(uneven, F.btrim(F.regexp_replace(line, "[ \t\x0b\f\r]+", " "))).otherwise(line)
    hashed = (cut.where(F.length(F.btrim(line, F.lit(" \t\x0b\f\r"))) > 0).select("id", "line_no", even.alias("words"))
              .select("id", "line_no", "words", F.xxhash64("words").alias("key"), F.xxhash64(F.lit(1), "words").alias("check")))
    at = F.shiftleft(F.col("line_no").cast("long"), _HASH_BITS).bitwiseOR(F.col("key").bitwiseAND(F.lit((1 << _HASH_BITS) - 1)))
    return hashed.select("id", at.alias("at"), "words", "key", "check")


def _once(lines: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """``lines`` without repeats of a row, which only documents with a repeated id can have."""
    repeated = saved(docs.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id"), f"{folder}/repeated")
    if repeated.isEmpty():
        return lines
    repeated = _near(repeated)
    return lines.join(repeated, "id", "left_anti").union(lines.join(repeated, "id", "left_semi").dropDuplicates(["id", "at"]))


def _line_no(at: str) -> Column:
    return F.shiftright(at, _HASH_BITS).cast("int")


def _earlier(a_id: str, a: str, b_id: str, b: str) -> Column:
    """Whether line a stands before line b."""
    return (F.col(a_id) < F.col(b_id)) | ((F.col(a_id) == F.col(b_id)) & (_line_no(a) < _line_no(b)))


def _near(lines: DataFrame) -> DataFrame:
    """A saved table of line hashes, sent to every executor if it is small enough."""
    return F.broadcast(lines) if lines.count() <= BROADCAST_KEYS else lines


def _with_tokens(lines: DataFrame) -> DataFrame:
    """The distinct tokens of lines that have any: ``id, at, tokens``."""
    w = F.col("w")
    rest = range(1, SHINGLE_WORDS)
    low = F.lit((1 << _TOKEN_BITS) - 1)
    tokens = F.transform(F.slice(w, 1, F.size(w) - (SHINGLE_WORDS - 1)), lambda first, i: F.xxhash64(first, *(F.get(w, i + k) for k in rest)).bitwiseAND(low))
    return (lines.select("id", "at", F.split("words", " ").alias("w")).where(F.size("w") >= SHINGLE_WORDS)
            .select("id", "at", F.array_distinct(tokens).alias("tokens")))


def _frequency(lines: DataFrame) -> list[int]:
    """For each slot how much more frequent its tokens are than usual, as a power of two; 0 for all but frequent ones."""
    w = lines.select(F.split("words", " ").alias("w")).where(F.size("w") >= SHINGLE_WORDS)
    runs = w.select("w", F.posexplode(F.slice("w", 1, F.size("w") - (SHINGLE_WORDS - 1))).alias("i", "first"))
    token = F.xxhash64("first", *(F.get("w", F.col("i") + k) for k in range(1, SHINGLE_WORDS)))
    counts = runs.groupBy(_slot(token).alias("slot")).agg(F.count("*").alias("n")).toArrow()  # two numbers a slot
    n = counts["n"].to_numpy()
    out = np.zeros(RARITY_SLOTS, np.int64)
    out[counts["slot"].to_numpy()] = np.clip(np.log2(n * (RARITY_SLOTS / max(1, n.sum()))), 0, 15)
    return out.tolist()


def _slot(token: Column) -> Column:
    return token.bitwiseAND(F.lit(RARITY_SLOTS - 1)).cast("int")


def _later_tokens(n: Column) -> Column:
    """How many of a line's n tokens, the most frequent ones, can be left out of the search."""
    return F.floor((PERCENT * n + 99) / 100).cast("int") - 1


def _first_tokens(lines: DataFrame) -> DataFrame:
    """The tokens by which lines can meet: ``(t, id, at, n, rank)`` with the number of tokens and the token's rank among them."""
    frequency = _frequency(lines)
    n = F.size("tokens")
    needed = n - _later_tokens(n)
    sets = _with_tokens(lines).withColumn("tokens", F.sort_array("tokens"))
    if any(frequency):
        levels = F.from_json(F.lit(str(frequency)), "array<int>")

        def ranked(t: Column) -> Column:
            return t.bitwiseOR(F.shiftleft(F.get(levels, _slot(t)).cast("long"), _TOKEN_BITS))

        # Most lines have no frequent token among their first ones, and then the order stays as it is.
        moved = F.exists(F.slice("tokens", 1, needed), lambda t: F.get(levels, _slot(t)) > 0)
        sets = sets.withColumn("tokens", F.when(moved, F.sort_array(F.transform("tokens", ranked))).otherwise(F.col("tokens")))
    return sets.select("id", "at", n.alias("n"), F.posexplode(F.slice("tokens", 1, needed)).alias("rank", "t")).select("t", "id", "at", "n", "rank")


def _may_match(n: Column, rank: Column, m: Column, place: Column) -> Column:
    """Whether lines of n and m tokens that share the tokens of these ranks can be similar enough."""
    reach = F.least(rank, place) + F.least(n - rank, m - place)
    return (100 * m >= PERCENT * n) & (100 * n >= PERCENT * m) & ((100 + PERCENT) * reach >= PERCENT * (n + m))


def _enough(common: Column, n: Column, m: Column) -> Column:
    """Whether lines of n and m tokens can be similar enough with so many common ones among their first tokens.

    Of the line whose first tokens end earlier in the order, only the later tokens can meet others.
    """
    return (100 + PERCENT) * (common + F.greatest(_later_tokens(n), _later_tokens(m))) >= PERCENT * (n + m)


def _confirmed(pairs: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """The later line of each pair ``(id, at, to_id, to_at)`` that matches, with its earliest partner.

    ``parity`` says of each of 64 bits whether an odd number of tokens falls on
    it. Two lines differ in at least as many tokens as their parities do in
    bits, which rules out pairs before their token sets meet.
    """
    spark = lines.sparkSession
    pairs = saved(pairs, f"{folder}/pairs")
    named = saved(pairs.select("id", "at").union(pairs.select("to_id", "to_at")).distinct(), f"{folder}/named")
    bit = F.aggregate("tokens", F.lit(0).cast("long"), lambda bits, t: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), t.bitwiseAND(F.lit(63)).cast("int"))))
    sets = saved(_with_tokens(lines.join(_near(named), ["id", "at"], "left_semi")).withColumns({"n": F.size("tokens"), "parity": bit}), f"{folder}/tokens")
    partners = sets.select(*(F.col(c).alias(f"to_{c}") for c in sets.columns))
    unlike = F.bit_count(F.col("parity").bitwiseXOR(F.col("to_parity")))
    likely = saved(pairs.join(sets.drop("tokens"), ["id", "at"]).join(partners.drop("to_tokens"), ["to_id", "to_at"])
                   .where((100 + PERCENT) * unlike <= (100 - PERCENT) * (F.col("n") + F.col("to_n"))).select("id", "at", "to_id", "to_at"), f"{folder}/likely")
    both = likely.join(sets.select("id", "at", "tokens"), ["id", "at"]).join(partners.select("to_id", "to_at", "to_tokens"), ["to_id", "to_at"])
    shared = F.size(F.array_intersect("tokens", "to_tokens"))
    matches = both.where(100 * shared >= PERCENT * (F.size("tokens") + F.size("to_tokens") - shared)).select("id", "at", "to_id", "to_at")
    one, other = F.struct("id", "at"), F.struct(F.col("to_id").alias("id"), F.col("to_at").alias("at"))
    back = _earlier("to_id", "to_at", "id", "at")
    later = matches.where(back | _earlier("id", "at", "to_id", "to_at")).select(F.when(back, one).otherwise(other).alias("x"), F.when(back, other).otherwise(one).alias("match"))
    found = saved(later.groupBy("x").agg(F.min("match").alias("match")).select("x.id", "x.at", "match"), f"{folder}/matches")
    for name in ("pairs", "named", "tokens", "likely"):
        discard(f"{folder}/{name}", spark)
    return found


def matching_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Lines ``(id, at, match)`` that match an earlier line, and that line.

    ``lines`` holds every different line once.
    """
    own = Window.partitionBy("t")
    rows = _first_tokens(lines).withColumns({"hub": F.min(F.struct("id", "at", "n", "rank")).over(own), "lines": F.count("*").over(own)})
    shared = saved(rows.where("lines > 1").drop("lines"), f"{folder}/shared")

    near = shared.where(((F.col("id") != F.col("hub.id")) | (F.col("at") != F.col("hub.at"))) & _may_match(F.col("n"), F.col("rank"), F.col("hub.n"), F.col("hub.rank")))
    common = (near.groupBy("id", "at", "n", F.col("hub.id").alias("to_id"), F.col("hub.at").alias("to_at"), F.col("hub.n").alias("to_n"))
              .agg(F.count("*").alias("common")).where(_enough(F.col("common"), F.col("n"), F.col("to_n"))))
    best = common.groupBy("id", "at").agg(F.max_by(F.struct("to_id", "to_at"), F.struct("common", "to_id", "to_at")).alias("to"))
    first = _confirmed(best.select("id", "at", "to.to_id", "to.to_at"), lines, f"{folder}/pass=1")

    rest = shared.drop("hub")
    x, y = rest.join(first, ["id", "at"], "left_anti").alias("x"), rest.select(*(F.col(c).alias(c if c == "t" else f"to_{c}") for c in rest.columns))
    left = x.join(y, "t").where(_earlier("to_id", "to_at", "id", "at") & _may_match(F.col("n"), F.col("rank"), F.col("to_n"), F.col("to_rank")))
    likely = left.groupBy("id", "at", "n", "to_id", "to_at", "to_n").agg(F.count("*").alias("common")).where(_enough(F.col("common"), F.col("n"), F.col("to_n")))
    second = _confirmed(likely.select("id", "at", "to_id", "to_at"), lines, f"{folder}/pass=2")
    discard(f"{folder}/shared", lines.sparkSession)
    return first.union(second)


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Lines to remove, each with an earlier line it matches: ``doc_id, line_no, first_doc_id, first_line_no``.

    Lines are ordered by document id and line number (from 0), and a line goes
    when it has the same words as an earlier one or matches it. A line of fewer
    than five words only matches its equals; blank lines match nothing. Null
    texts and rows without an id have no lines. Repeated rows of a document
    count as the same lines and stay. Texts and lines of any length count whole. No rows
    give no lines. Other columns are ignored. ``doc_id`` must
    be an integer column.
    """
    folder = job_folder(docs.sparkSession, "repeated-lines")
    own = docs.select(docs[doc_id].cast("long").alias("id"), docs[text].alias("text")).where("id is not null")
    lines = _lines(own)
    copied = saved(lines.groupBy("key", "check").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), f"{folder}/copied")
    placed = lines.join(_near(copied), ["key", "check"], "left").withColumn("first", F.coalesce("first", F.struct("id", "at")))
    different = placed.where((F.col("first.id") == F.col("id")) & (F.col("first.at") == F.col("at"))).select("id", "at", "words")
    matches = matching_lines(_once(different, own, folder), folder)
    matches = saved(matches.select(F.struct("id", "at").alias("first"), "match"), f"{folder}/matches")
    found = (placed.select("id", "at", "first").join(_near(matches), "first", "left").withColumn("first", F.coalesce("match", "first"))
             .select("id", "at", F.col("first.id").alias("first_id"), F.col("first.at").alias("first_at")).where(_earlier("first_id", "first_at", "id", "at")))
    return found.select(F.col("id").alias("doc_id"), _line_no("at").alias("line_no"), F.col("first_id").alias("first_doc_id"), _line_no("first_at").alias("first_line_no"))


def without_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the lines that :func:`repeated_lines` names, in the same columns.

    A document that loses all of its lines is dropped.
    """
    gone = repeated_lines(docs, doc_id, text).groupBy(F.col("doc_id").alias("__id")).agg(F.collect_set("line_no").alias("__gone"))
    joined = docs.join(gone, docs[doc_id] == F.col("__id"), "left")
    kept = F.filter(F.split(F.col(text), "\n"), lambda line, i: ~F.array_contains("__gone", i))
    cleaned = joined.withColumn(text, F.when(F.col("__gone").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")))
    return cleaned.where(F.col("__gone").isNull() | (F.length(F.btrim(text, F.lit(" \t\n\x0b\f\r"))) > 0)).select(*docs.columns)


def repeated_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated lines of the whole ``documents`` table."""
    return repeated_lines(read_table(spark, tables_dir, "documents"))
