"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one integer whose bits say which rules failed.  A policy is a version of
the rule set, a mask of bits: a document stays if none of its bits is in the
mask.  Trying another policy, or leaving a rule out, only needs bitwise
operations on the ledger, never the texts.

A null text counts as empty, so it has no words and fails the length rule.
Every row is judged by itself; repeated rows get equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneflow.llm.words import WORD, whole_text, without_blanks

SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Rules in the order of their bits: name and the condition that fails it.
RULES = (
    ("too_short", "n_words < 20"),
    ("repeats_itself", "100 * n_repeat_words > 30 * n_words"),
    ("symbol_heavy", "10 * n_symbols > 3 * n_words"),
    ("repeats_lines", "10 * n_dup_lines > 3 * n_lines"),
    ("shouting", "2 * n_exclaims > n_words"),
    ("no_real_words", "word_chars < 2 * n_words or word_chars > 25 * n_words"),
)
#: Policies by version: the rules that count.
POLICIES = {
    "base": ("too_short", "repeats_itself"),
    "standard": tuple(name for name, _ in RULES),
}


def _count_of(text: str, characters: str) -> Column:
    rest = F.col(text)
    for character in characters:
        rest = F.replace(rest, F.lit(character), F.lit(""))
    return (F.length(text) - F.length(rest)).cast("long")


def _placed_windows() -> Column:
    """The keys of ``windows`` with their places, sorted; empty unless some key repeats."""
    placed = F.sort_array(F.transform("windows", lambda key, at: F.struct(key.alias("key"), at.alias("at"))))
    return F.when(F.size("windows") > F.size(F.array_distinct("windows")), placed).otherwise(F.array())


def _repeat_words() -> Column:
    """Words in windows that occur twice or more; each covers its words up to the next such window."""
    repeated = F.filter("placed", lambda w, i: w["key"].eqNullSafe(F.get("placed", i - 1)["key"])
                        | w["key"].eqNullSafe(F.get("placed", i + 1)["key"]))
    return F.aggregate(
        F.sort_array(F.transform(repeated, lambda w: w["at"])),
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(-WINDOW).alias("last")),
        lambda sum_, at: F.struct((sum_["words"] + F.least(F.lit(WINDOW), at - sum_["last"])).alias("words"),
                                  at.alias("last")),
        lambda sum_: sum_["words"])


def measured(docs: DataFrame) -> DataFrame:
    """Per document: its id and everything the rules compare."""
    text = docs.select("doc_id", whole_text("text").alias("text"))
    keys = F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), lambda word: F.xxhash64(word))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    cut = text.select(
        "doc_id", keys.alias("keys"), lines.alias("lines"), F.length(without_blanks("text")).alias("word_chars"),
        _count_of("text", SYMBOLS).alias("n_symbols"), _count_of("text", "!").alias("n_exclaims"))
    window = F.transform(F.sequence(F.lit(0), F.size("keys") - WINDOW),
                         lambda at: F.xxhash64(*(F.get("keys", at + i) for i in range(WINDOW))))
    windows = F.when(F.size("keys") >= WINDOW, window).otherwise(F.array().cast("array<bigint>"))
    return (cut.withColumn("windows", windows).withColumn("placed", _placed_windows())
            .select("doc_id", F.size("keys").cast("long").alias("n_words"),
                    F.col("word_chars").cast("long"), "n_symbols",
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    _repeat_words().alias("n_repeat_words"), "n_exclaims",
                    F.size("lines").cast("long").alias("n_lines")))


def mask(policy: str) -> int:
    """The bits of the rules that count in a policy."""
    return sum(1 << bit for bit, (name, _) in enumerate(RULES) if name in POLICIES[policy])


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements of every document and ``failed``, a bit for each rule that it fails."""
    bits = [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(0) for bit, (_, condition) in enumerate(RULES)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured(docs).withColumn("failed", failed.cast("long"))


def passes(policy: str) -> Column:
    """Whether a row of the ledger stays under a policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that it alone removes.

    Documents are first counted by their bits, at most one group for every
    combination of rules.
    """
    counted = rows.groupBy("failed").count()
    rules = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
                                for bit, (name, _) in enumerate(RULES) if name in POLICIES[policy])))
    hit = F.col("failed").bitwiseAND(F.lit(mask(policy)))
    return (counted.select("count", hit.alias("hit"), rules.alias("rule")).select("count", "hit", "rule.*")
            .groupBy("rule").agg(
                F.sum(F.when(F.col("hit").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("failing"),
                F.sum(F.when(F.col("hit") == F.col("bit"), F.col("count")).otherwise(0)).alias("removed_alone")))
