"""Quality rules with a ledger of failures.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule, so a policy (a named set of rules) is a bit mask:
new policies and ablations are computed from the ledger without reading texts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemart.llm.columns import SPACES, free_name, let, word_array

WINDOW = 8  # words in a window whose repetition counts
MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """``fails`` maps the measurements to the condition of a failure."""

    name: str
    fails: Callable[[Column], Column]


# A rule's bit is its place here; new rules go to the end, so that stored
# ledgers keep their meaning.
RULES: tuple[Rule, ...] = (
    Rule("too_few_words", lambda m: m.n_words < 20),
    Rule("repeated_passages", lambda m: 100 * m.n_repeat_words > 30 * m.n_words),
    Rule("symbol_heavy", lambda m: 100 * m.n_symbols > 30 * m.n_words),
    Rule("odd_word_length", lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 20 * m.n_words)),
    Rule("repeated_lines", lambda m: 100 * m.n_dup_lines > 50 * m.n_lines),
)

# Policies are never changed, only added to.
POLICIES: Mapping[str, tuple[str, ...]] = {
    "base-1": ("too_few_words", "repeated_passages"),
    "standard-1": ("too_few_words", "repeated_passages", "symbol_heavy", "odd_word_length", "repeated_lines"),
}


def policy_mask(policy: str, rules: Sequence[Rule] = RULES, policies: Mapping[str, tuple[str, ...]] = POLICIES) -> int:
    """Bits of the policy's rules."""
    bits = {r.name: 1 << k for k, r in enumerate(rules)}
    return sum(bits[name] for name in policies[policy])


def repeated_word_count(hashes: Column, window: int = WINDOW) -> Column:
    """Words covered by windows that occur more than once, given the hash of
    the window at every word.

    Windows are sorted by hash; those next to an equal one are repeated.  In
    order of position, each adds the words up to the next one, at most
    ``window``.
    """

    def either(s: Column, field: int) -> Column:
        pairs = F.zip_with(
            F.slice(s, 1, F.greatest(F.size(s) - 1, F.lit(0))),
            F.slice(s, 2, F.size(s)),
            lambda a, b: F.when(a.hash == b.hash, (a, b)[field].place),
        )
        return F.filter(pairs, lambda p: p.isNotNull())

    def covered(places: Column) -> Column:
        steps = F.zip_with(
            places, F.slice(places, 2, F.size(places)), lambda a, b: F.least(F.coalesce(b - a, F.lit(window)), F.lit(window))
        )
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    # Most texts repeat nothing and need no sorting.
    hashes = F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), hashes).otherwise(F.array().cast("array<bigint>"))
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    repeated = let(ordered, lambda s: F.sort_array(F.array_union(either(s, 0), either(s, 1))))
    return let(repeated, covered)


def _window_hashes(words: Column) -> Column:
    """Hash of the window at every word that begins one."""
    starts = F.when(F.size(words) > WINDOW, F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, F.lit(WINDOW))))


def quality(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Ledger entry of a text: a struct of ``failed`` (one bit per failed rule)
    and the measurements ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``
    (lines with a word), ``n_dup_lines`` (equal to an earlier one) and
    ``n_repeat_words`` (words in windows of eight words that occur more than
    once in the text).  A NULL text counts as empty: all measurements are 0.

    It is a single expression in which each part is computed once, also when
    the optimizer moves a filter on it below other steps.
    """
    content = F.coalesce(text, F.lit(""))
    with_word = F.filter(F.split(content, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")

    def measure(words: Column) -> Column:
        lines = let(with_word, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct")))
        return let(
            lines,
            lambda x: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                (F.length(content) - F.length(F.regexp_replace(content, "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
                x["all"].cast("long").alias("n_lines"),
                (x["all"] - x["distinct"]).cast("long").alias("n_dup_lines"),
                let(_window_hashes(words), lambda h: repeated_word_count(h)).cast("long").alias("n_repeat_words"),
            ),
        )

    def judge(measured: Column) -> Column:
        bits = F.lit(0).cast("long")
        for k, rule in enumerate(rules):
            bits = bits + F.when(rule.fails(measured), F.lit(1 << k)).otherwise(F.lit(0)).cast("long")
        return F.struct(bits.alias("failed"), *[measured[c].alias(c) for c in MEASUREMENTS])

    return let(let(word_array(text), measure), judge)


def quality_ledger(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> tuple[DataFrame, str]:
    """``docs`` with the ledger entry of :func:`quality` as one more column,
    whose name is returned too.

    Rows are neither added nor dropped, and no row affects another, so repeated
    rows and NULL or repeated ids need no care.
    """
    name = free_name(docs, "quality")
    return docs.withColumn(name, quality(F.col(text), rules)), name


def passes(failed: Column, policy: str) -> Column:
    """Whether a document with these failure bits is kept by the policy."""
    return failed.bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def rule_ablations(ledger: DataFrame, policy: str, failed: str = "failed", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per rule of the policy: documents that fail it, and documents that only
    it rejects, which dropping the rule would bring back.

    Documents are first counted per distinct set of failures, of which there
    are few, so the cost does not depend on the number of rules.
    """
    mask = policy_mask(policy, rules)
    sets = ledger.groupBy(F.col(failed).bitwiseAND(F.lit(mask).cast("long")).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    chosen = [(k, r.name) for k, r in enumerate(rules) if mask >> k & 1]
    sums = []
    for k, rule in chosen:
        bit = F.lit(1 << k).cast("long")
        hit = F.sum(F.when(F.col("bits").bitwiseAND(bit) != 0, F.col("n")).otherwise(0))
        alone = F.sum(F.when(F.col("bits") == bit, F.col("n")).otherwise(0))
        sums.append(F.struct(F.lit(rule).alias("rule"), F.coalesce(hit, F.lit(0)).alias("failing"), F.coalesce(alone, F.lit(0)).alias("only_this")))
    return sets.agg(F.array(*sums).alias("rules")).select(F.inline("rules"))


def keep_good_documents(docs: DataFrame, policy: str = "standard-1") -> DataFrame:
    """Documents that pass the policy, with their own columns."""
    ledger, name = quality_ledger(docs)
    return ledger.where(passes(F.col(name).failed, policy)).drop(name)
