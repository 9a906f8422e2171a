"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit per failed rule, so policies (sets of enforced rules) can be changed,
compared and ablated later without reading the texts again.

A null text counts as an empty one; it has no words and fails ``few_words``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.expressions import SPACE_CLASS, count_in_class, let, text_or_empty, words

#: Length in words of the windows whose repetition counts as repeated text.
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A named condition on the measurements under which a document fails."""

    name: str
    fails: Callable[[Column], Column]


#: A rule's position is its bit in the ledger: append new rules, never reorder.
RULES = (
    Rule("few_words", lambda m: m["n_words"] < 20),
    Rule("repeated_words", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]),
    Rule("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("capitals", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
)

#: The rules that each version of the policy enforces.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "capitals", "repeated_lines"),
}


def policy_mask(policy: str) -> int:
    """The ledger bits that ``policy`` enforces."""
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule.name in POLICIES[policy])


def _covered_words(windows: Column) -> Column:
    """Words inside the windows (hashes, by start) that occur more than once."""

    def repeated_starts(placed: Column) -> Column:
        def has_twin(window: Column, i: Column) -> Column:
            before = F.when(i > 0, F.get(placed, i - 1)["hash"] == window["hash"])
            after = F.get(placed, i + 1)["hash"] == window["hash"]
            return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

        return F.sort_array(F.transform(F.filter(placed, has_twin), lambda w: w["start"]))

    by_hash = F.sort_array(
        F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start")))
    )
    return F.aggregate(
        let(by_hash, repeated_starts),
        F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
        lambda seen, start: F.struct(
            (seen["total"] + start + WINDOW - F.greatest(start, seen["end"])).alias("total"),
            (start + WINDOW).alias("end"),
        ),
        lambda seen: seen["total"].cast("long"),
    )


def repeated_window_words(word_list: Column) -> Column:
    """Number of words inside 8-word windows that occur twice or more in the text.

    Windows are compared by 64-bit hashes, each of two hashes of four words. Near
    the end of the text they cover fewer words; those never equal a whole window.
    Only texts that do repeat a window sort their windows.
    """

    def count(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _covered_words(windows)).otherwise(
            F.lit(0).cast("long")
        )

    half = WINDOW // 2
    halves = F.transform(
        word_list, lambda w, i: F.xxhash64(w, *[F.get(word_list, i + k) for k in range(1, half)])
    )
    return let(
        halves,
        lambda h: let(F.transform(h, lambda first, i: F.xxhash64(first, F.get(h, i + half))), count),
    )


def measurements(text: Column) -> Column:
    """Struct of the counts that the rules use, each computed once."""

    def measure(t: Column, w: Column, lines: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            count_in_class(t, "#*$%&|<>").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_window_words(w).alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            count_in_class(t, r"\p{Lu}").alias("n_capitals"),
        )

    def worded_lines(t: Column) -> Column:
        return F.filter(F.split(t, "\n"), lambda line: line.rlike(f"[^{SPACE_CLASS}]"))

    return let(
        text_or_empty(text),
        lambda t: let(words(t), lambda w: let(worded_lines(t), lambda lines: measure(t, w, lines))),
    )


def quality_ledger(text: Column) -> Column:
    """Struct of ``measured`` (the counts) and ``failed`` (one bit per failed rule)."""

    def entry(measured: Column) -> Column:
        failed = F.lit(0).cast("long")
        for bit, rule in enumerate(RULES):
            failed = failed.bitwiseOR(F.when(rule.fails(measured), F.lit(1 << bit)).otherwise(F.lit(0)))
        return F.struct(measured.alias("measured"), failed.alias("failed"))

    return let(measurements(text), entry)


def passes(failed: Column, policy: str) -> Column:
    """Whether a document with these ledger bits passes ``policy``."""
    return failed.bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str, failed: str = "failed") -> DataFrame:
    """For each rule of ``policy``: how many documents fail it, and how many only it rejects.

    Works on the ledger's bits alone: equal bit patterns are counted first, so at
    most ``2 ** len(RULES)`` rows are expanded by rule.
    """
    mask = policy_mask(policy)
    enforced = [(bit, rule.name) for bit, rule in enumerate(RULES) if mask >> bit & 1]
    patterns = ledger.groupBy(F.col(failed).bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(1 << b).alias("bit"), F.lit(n).alias("rule")) for b, n in enforced]))
    return (
        patterns.select("bits", "n", rules.alias("r"))
        .where(F.col("bits").bitwiseAND(F.col("r.bit")) != 0)
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum("n").alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only_this_rule"),
        )
    )


def keeps(text: Column, policy: str) -> Column:
    """Whether a document with this text passes ``policy``."""
    return let(quality_ledger(text), lambda entry: passes(entry["failed"], policy))
