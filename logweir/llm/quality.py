"""Quality filters with cutoffs calibrated to bound the false rejection rate.

Each rule sets a cutoff on one text ratio. The cutoffs are scaled together over a grid of leniency
levels (the `rung` column), and each level is tested per stratum against the null hypothesis that
it rejects more than the allowed fraction of good documents, using an exact binomial test on
labelled documents. The significance level is divided among the strata (Bonferroni correction).
Within a stratum the levels are nested, so fixed-sequence testing from the most lenient level to
the first failure needs no further correction. This follows Angelopoulos et al., "Learn then Test"
(2021).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.text import let, quote
from logweir.llm.corpus import stage
from logweir.operators.frames import derive, derive_once, summarize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A SQL `ratio` over `text_signals` columns (higher is worse) and its baseline `limit`."""

    name: str
    ratio: str
    limit: float


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.1),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.2),
    Rule("repeated_passages", "try_divide(n_repeat_words, n_words)", 0.2),
    Rule("stutter", "try_divide(n_stutters, n_words)", 0.1),
    Rule("capitals", "try_divide(n_capitals, n_letters)", 0.2),
    Rule("few_letters", "1 - try_divide(n_letters, word_chars)", 0.2),
    Rule("long_words", "try_divide(word_chars, n_words)", 10),
)

# At level r, a rule's cutoff is limit * 2^(r / 8), ranging from 0.25x to 32x the baseline.
_RUNGS_PER_DOUBLING = 8
_STRICTEST = -16
_MOST_LENIENT = 40


def text_signals(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return `doc_id`, `stratum`, `text_hash`, quality signals and `base_failed` for each row.

    Words are split on ASCII whitespace, and null text has no words. `word_chars` counts characters
    in words, `n_letters` letters, `n_capitals` uppercase letters, and `n_symbols` any of
    `#*$%&|<>`. `n_lines` counts non-blank lines, and `n_dup_lines` duplicates of an earlier line.
    `n_repeat_words` counts words covered by 8-grams that occur more than once, and `n_stutters`
    words equal to the previous word.
    """
    text = F.expr("coalesce(text, '') AS text")
    tokenized_df = derive_once(
        docs.select("doc_id", F.col(stratum).alias("stratum"), text),
        words=r"regexp_extract_all(text, r'[^ \t-\r]+', 0)",
        lines=r"filter(split(text, '\n'), line -> line RLIKE r'[^ \t-\r]')",
    )
    counts_df = derive_once(
        tokenized_df,
        text_hash="xxhash64(text)",
        n_words="bigint(size(words))",
        word_chars="bigint(length(array_join(words, '')))",
        n_symbols="bigint(regexp_count(text, '[#*$%&|<>]'))",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        n_repeat_words=_count_repeated_words("words"),
        n_stutters="bigint(size(filter(words, (word, i) -> word = get(words, i - 1))))",
        n_lines="bigint(size(lines))",
        n_letters=r"bigint(length(regexp_replace(text, r'\P{L}+', '')))",
        n_capitals=r"bigint(regexp_count(text, r'\p{Lu}'))",
    ).drop("text", "words", "lines")
    fails_base = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return derive(counts_df, base_failed=fails_base)


def _count_repeated_words(words: str) -> str:
    """Build SQL that counts the words covered by repeated n-grams.

    A hash check rules out repeats in most texts, so only the rest need their n-grams sorted.
    """
    num_ngrams = f"(size({words}) - {REPEAT_WINDOW - 1})"
    ngram = f"array_join(slice({words}, start, {REPEAT_WINDOW}), ' ')"
    starts = f"sequence(1, {num_ngrams})"
    hashes = f"transform({starts}, start -> xxhash64({ngram}))"
    sorted_ngrams = (
        f"sort_array(transform({starts}, start -> struct({ngram} AS w, start)))"
    )
    repeats = "filter(sorted, (s, i) -> s.w = get(sorted, i - 1).w OR s.w = get(sorted, i + 1).w)"
    num_covered = f"""aggregate(
        sort_array({let("sorted", sorted_ngrams, repeats)}.start),
        struct(0L AS words, {-REPEAT_WINDOW} AS previous),
        (sofar, start) -> struct(
            sofar.words + least({REPEAT_WINDOW}, start - sofar.previous) AS words,
            start AS previous),
        sofar -> sofar.words)"""
    return f"""CASE WHEN {num_ngrams} < 2 THEN 0L
        WHEN size(array_distinct({hashes})) = {num_ngrams} THEN 0L ELSE {num_covered} END"""


def _strictest_passing_level(rule: Rule) -> str:
    """Build SQL for the strictest level at which a row passes the rule."""
    level = f"ceil({_RUNGS_PER_DOUBLING} * log2(({rule.ratio}) / {rule.limit}D))"
    return f"int(least(greatest({level}, {_STRICTEST}), {_MOST_LENIENT + 1}))"


def binomial_cdf(successes: str, trials: str, rate: float) -> str:
    """Build SQL for the exact binomial CDF, P(X <= successes), computing terms in log space."""
    log_term = (
        f"sofar.log_term + ln(({trials} - k) / (k + 1) * {rate}D / (1 - {rate}D))"
    )
    return f"""aggregate(
        sequence(0, {successes}),
        struct({trials} * log1p(-{rate}D) AS log_term, 0D AS total),
        (sofar, k) -> struct({log_term} AS log_term, sofar.total + exp(sofar.log_term) AS total),
        sofar -> sofar.total)"""


def calibrate(
    signals: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Calibrate per-stratum cutoffs on documents labelled with `quality` 1 (good) or 0 (bad).

    With the given `confidence`, jointly across all strata, the rules reject at most
    `max_false_rejection` of the good documents that pass the base checks. Among the levels that
    pass the binomial test, the one with the fewest misclassifications is selected, with ties going
    to the most lenient. Returns `stratum`, `rung`, the `cutoffs` by rule, `n_good`,
    `good_rejected`, `bad_kept` and `p_value`. Strata with too few good labels for any level to
    pass are omitted.

    Duplicate texts are not independent samples, so they count once, as good if any copy is
    labelled good. Null labels and null ids are ignored.
    """
    if not (0 < max_false_rejection < 1 and 0.5 <= confidence < 1):
        raise ValueError(
            "the false rejection lies between 0 and 1, the confidence from 0.5 to 1"
        )
    required_level = (
        f"array_max(array({', '.join(map(_strictest_passing_level, rules))}))"
    )
    labels_df = labels.where("quality IS NOT NULL").selectExpr(
        "doc_id", "int(quality) = 1 AS good"
    )
    holdout_df = summarize(
        signals.where("NOT base_failed").join(labels_df, "doc_id"),
        ["stratum", "text_hash"],
        needed=f"max({required_level})",
        good="max(good)",
    )
    histogram_df = summarize(
        holdout_df,
        ["stratum", "needed"],
        good="count_if(good)",
        bad="count_if(NOT good)",
    )
    level_grid = f"explode(sequence({_STRICTEST}, {_MOST_LENIENT})) AS rung"
    level_stats_df = stage(
        summarize(
            histogram_df.selectExpr("*", level_grid),
            ["stratum", "rung"],
            n_good="sum(good)",
            good_rejected="sum(if(needed > rung, good, 0))",
            bad_kept="sum(if(needed > rung, 0, bad))",
        )
    )
    num_strata = max(1, level_stats_df.where(f"rung = {_STRICTEST}").count())
    # P-values never decrease from lenient to strict, so the passing levels form a prefix.
    significant_df = derive_once(
        level_stats_df.where(f"good_rejected < {max_false_rejection}D * n_good"),
        p_value=binomial_cdf("good_rejected", "n_good", max_false_rejection),
    ).where(f"p_value <= {(1 - confidence) / num_strata!r}D")
    best_level = """min_by(struct(rung, n_good, good_rejected, bad_kept, p_value),
        struct(good_rejected + bad_kept, -rung))"""
    scale_factor = f"pow(2, best.rung / {_RUNGS_PER_DOUBLING})"
    cutoffs = ", ".join(
        f"{quote(rule.name)}, {rule.limit}D * {scale_factor}" for rule in rules
    )
    selected_df = summarize(significant_df, ["stratum"], best=best_level)
    return selected_df.selectExpr("stratum", "best.*", f"map({cutoffs}) AS cutoffs")


def apply_cutoffs(
    signals: DataFrame, calibration: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add `broken_rules` and a `kept` flag for rows that pass every rule and the base checks."""
    levels_df = stage(calibration.selectExpr("stratum AS calibrated", "rung"))
    violations = ", ".join(
        f"if({_strictest_passing_level(r)} > rung, {quote(r.name)}, NULL)"
        for r in rules
    )
    evaluated_df = derive(
        signals.join(levels_df, F.expr("stratum <=> calibrated"), "left"),
        broken_rules=f"array_compact(array({violations}))",
    )
    return derive(evaluated_df, kept="NOT base_failed AND size(broken_rules) = 0").drop(
        "calibrated"
    )


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute quality signals, calibrate the cutoffs and apply them.

    Returns one row per input row, with the columns of `text_signals` and `apply_cutoffs`.

    Null or empty text fails the base checks. Null is treated as its own stratum. A stratum without
    calibrated cutoffs gets a null `rung` and only the base checks. Rows with null or duplicate ids
    are evaluated like any other. Other columns are ignored.
    """
    signals = stage(text_signals(docs, stratum))
    return apply_cutoffs(
        signals, calibrate(signals, labels, max_false_rejection, confidence)
    )
