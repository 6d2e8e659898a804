"""Quality filtering with thresholds derived from the corpus, using only built-in DataFrame functions.

Typical values vary by language and source: German words are long, and forums use more symbols than books do.
The quartiles of each signal are therefore computed per language and source, and documents far outside them are
rejected (Tukey's fences). Unlike a fixed percentile cutoff, this removes nothing from a group without outliers.

Quartiles are estimated from mergeable sketches. The per-source sketches are rolled up to language and corpus level,
which serve as fallbacks for groups that are too small.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    lit,
    posexplode,
    struct,
    to_json,
    when,
)

from deedbook.functions.sql import quoted
from deedbook.llm import quantile_sketch
from deedbook.llm.corpus import text_key, without
from deedbook.llm.words import WORD_PATTERN
from deedbook.operators.lineage import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "[#*$%&|<>]"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


class Signal(NamedTuple):
    """A quality metric defined as a ratio of document counts, and the directions in which to check for outliers.

    ``least_spread`` is a lower bound on the interquartile range (IQR), applied to very uniform groups.
    Without it, a single symbol would be an outlier in a source that rarely has any.
    """

    name: str
    ratio: str
    least_spread: float
    bad_if_low: bool = False
    bad_if_high: bool = False


SIGNALS = (
    Signal(
        "mean_word_length",
        "word_chars / n_words",
        0.6,
        bad_if_low=True,
        bad_if_high=True,
    ),
    Signal("symbols_per_word", "n_symbols / n_words", 0.04, bad_if_high=True),
    Signal("letter_share", "1 - n_non_letters / word_chars", 0.1, bad_if_low=True),
    Signal("duplicate_line_share", "n_dup_lines / n_lines", 0.15, bad_if_high=True),
    # Herdan's C. Unlike the plain type-token ratio, it is nearly independent of text length.
    Signal("word_variety", "ln(n_distinct_words) / ln(n_words)", 0.06, bad_if_low=True),
)


def evaluate_quality(
    docs: DataFrame,
    groups: Sequence[str] = ("lang", "source"),
    fence: float = 3.0,
    min_group_size: int = 50,
) -> DataFrame:
    """Compute quality signals for each document and check them against its group's outlier bounds.

    Returns one row per input row: ``doc_id``, the ``COUNTS`` columns, ``base_failed``, ``kept``, ``failed_signals``
    (signal names) and ``row_key``. A document fails the base rules, and is excluded from the quartiles, if it has
    fewer than 20 words or over 30% of its words are in 8-word windows repeated within the document. Any other
    document is kept unless a signal is more than ``fence`` IQRs beyond a quartile.

    A group with fewer than ``min_group_size`` documents falls back to its parent group (dropping the last grouping
    column), and ultimately to the whole corpus. Null is a regular grouping value. Null and empty texts have no words
    and therefore fail. Duplicate rows are each counted and get the same result. Other columns are ignored, and empty
    input returns no rows.
    """
    scopes = [f"scope_{level}" for level in reversed(range(len(groups) + 1))]
    keyed = docs.select(
        "doc_id",
        "text",
        text_key(*groups).alias("row_key"),
        *(
            to_json(struct(lit(level), *groups[:level])).alias(f"scope_{level}")
            for level in range(len(scopes))
        ),
    )
    metrics = materialize(_with_signals(_with_counts(keyed)))
    bounds = materialize(
        _compute_outlier_bounds(metrics, scopes, fence, min_group_size)
    )
    for level, scope in enumerate(scopes):
        level_bounds = bounds.filter(f"level = {level}").selectExpr(
            f"scope AS {scope}", f"limits AS limits_of_{scope}"
        )
        metrics = metrics.join(level_bounds, scope, "left")
    evaluated = metrics.selectExpr(
        "*",
        f"coalesce({', '.join(f'limits_of_{scope}' for scope in scopes)}) AS limits",
        f"array_compact(array({', '.join(map(_outlier_flag_sql, SIGNALS))})) AS failed_signals",
    )
    kept_sql = "NOT base_failed AND size(failed_signals) = 0 AS kept"
    return evaluated.selectExpr(
        "doc_id", *COUNTS, "base_failed", kept_sql, "failed_signals", "row_key"
    )


def filter_quality(
    docs: DataFrame, groups: Sequence[str] = ("lang", "source"), **options
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, preserving all columns regardless of their names."""
    rejected_keys = (
        evaluate_quality(docs, groups, **options).filter("NOT kept").select("row_key")
    )
    return without(docs, text_key(*groups), rejected_keys)


def _with_counts(docs: DataFrame) -> DataFrame:
    tokenized = docs.selectExpr(
        "* EXCEPT (text)",
        f"regexp_extract_all(coalesce(text, ''), {quoted(WORD_PATTERN)}, 0) AS words",
        rf"filter(split(coalesce(text, ''), '\n'), line -> line RLIKE {quoted(WORD_PATTERN)}) AS lines",
        "array_join(words, '') AS characters",
    )
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "char_length(characters)",
        "n_symbols": f"regexp_count(characters, {quoted(SYMBOLS)})",
        "n_non_letters": r"regexp_count(characters, r'[^\p{L}\p{M}]')",
        "n_distinct_words": "size(array_distinct(words))",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_word_count_sql(),
    }
    aliased_exprs = (f"bigint({expr}) AS {name}" for name, expr in count_exprs.items())
    return tokenized.selectExpr("* EXCEPT (words, lines, characters)", *aliased_exprs)


def _repeated_word_count_sql() -> str:
    """Build SQL counting the ``words`` in repeated windows. A hash check lets most texts skip the sort and compare."""
    window = ", ".join(f"words[start + {offset}]" for offset in range(REPEAT_WINDOW))
    starts = f"sequence(0, size(words) - {REPEAT_WINDOW})"
    distinct_hash_count = (
        f"size(array_distinct(transform({starts}, start -> xxhash64({window}))))"
    )
    sorted_windows = f"sort_array(transform({starts}, start -> struct(concat_ws(' ', {window}) AS phrase, start AS at)))"
    repeated_windows = "filter(sorted, (w, i) -> w.phrase IN (get(sorted, i - 1).phrase, get(sorted, i + 1).phrase))"
    covered_word_count = f"""aggregate(
        sort_array({repeated_windows}.at),
        struct(0 AS total, 0 AS reach),
        (so_far, at) -> struct(
            so_far.total + least({REPEAT_WINDOW}, at + {REPEAT_WINDOW} - so_far.reach) AS total,
            at + {REPEAT_WINDOW} AS reach),
        so_far -> so_far.total)"""
    # A single-element transform binds the sorted windows to a variable so they are computed only once.
    return f"""CASE WHEN size(words) <= {REPEAT_WINDOW} THEN 0
        WHEN {distinct_hash_count} > size(words) - {REPEAT_WINDOW} THEN 0
        ELSE transform(array({sorted_windows}), sorted -> {covered_word_count})[0] END"""


def _with_signals(counts: DataFrame) -> DataFrame:
    return counts.selectExpr(
        "*",
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words AS base_failed",
        *(
            f"IF(base_failed, NULL, {signal.ratio}) AS {signal.name}"
            for signal in SIGNALS
        ),
    )


def _compute_outlier_bounds(
    metrics: DataFrame, scopes: Sequence[str], fence: float, min_group_size: int
) -> DataFrame:
    """Compute per-signal ``limits`` for each sufficiently large ``scope``. ``level`` is its index in ``scopes``."""
    values = metrics.filter("NOT base_failed").unpivot(
        scopes, [signal.name for signal in SIGNALS], "signal", "value"
    )
    leaf_sketches = quantile_sketch.sketch(values, [*scopes, "signal"], "value")
    group_cols = ["level", "scope", "signal"]
    merged = quantile_sketch.merge(
        leaf_sketches.select("*", posexplode(array(*scopes)).alias("level", "scope")),
        group_cols,
    )
    quartiles = quantile_sketch.estimate_quantiles(
        merged, group_cols, lower=0.25, upper=0.75
    )
    bound_cols = []
    for signal in SIGNALS:
        margin = fence * greatest(col("upper") - col("lower"), lit(signal.least_spread))
        bounds = struct(
            (col("lower") - margin).alias("low"), (col("upper") + margin).alias("high")
        )
        bound_cols.append(
            F.max(when(col("signal") == signal.name, bounds)).alias(signal.name)
        )
    eligible = quartiles.filter(
        f"count >= {min_group_size} OR level = {len(scopes) - 1}"
    )
    return eligible.groupBy("level", "scope").agg(struct(bound_cols).alias("limits"))


def _outlier_flag_sql(signal: Signal) -> str:
    too_low = f"{signal.bad_if_low} AND {signal.name} < limits.{signal.name}.low"
    too_high = f"{signal.bad_if_high} AND {signal.name} > limits.{signal.name}.high"
    return f"IF({too_low} OR {too_high}, {quoted(signal.name)}, NULL)"
