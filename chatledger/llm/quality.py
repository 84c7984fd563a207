"""Quality rules with adaptive thresholds per language and source. No Python runs on executors.

Typical word lengths and symbol ratios differ between German news and English code forums. Each
signal therefore gets a quantile sketch per language and source, and a document fails a rule if it
lies far outside its group's interquartile range (IQR). Unlike a fixed percentile cutoff, these
thresholds drop nothing from a group that has no outliers.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    map_from_entries,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
)

from chatledger.llm import sketches
from chatledger.llm.staging import (
    join_lookup,
    content_hash,
    materialize_lookup,
    sanitize_text,
    workspace,
)
from chatledger.operators.columns import with_columns_no_inline
from chatledger.runtime import Scratch

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class QualitySignal(NamedTuple):
    """A ratio of two counts, and the directions in which outliers are flagged.

    `least_spread` is the minimum IQR. It applies when the quartiles are very close together, for
    example when almost no documents contain symbols.
    """

    part: str
    whole: str
    least_spread: float
    too_low: bool = False
    too_high: bool = True


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.6, too_low=True),
    "symbol_share": QualitySignal("n_symbols", "word_chars", 0.01),
    "letter_share": QualitySignal(
        "n_letters", "word_chars", 0.05, too_low=True, too_high=False
    ),
    "capital_share": QualitySignal("n_capitals", "word_chars", 0.06),
    "duplicate_line_share": QualitySignal("dup_line_chars", "line_chars", 0.08),
    "repeat_share": QualitySignal("n_repeat_words", "n_words", 0.08),
}
_LENGTH_COLUMN = "n_words"


@dataclass(frozen=True)
class Fences:
    """Settings for deriving outlier thresholds from a group's quartiles.

    Each threshold lies `reach` IQRs beyond its quartile. Ratios are noisier for short texts, so
    below the group's median length the margin is scaled by sqrt(median length / length), capped at
    `most_widening`. A group with fewer than `min_documents` falls back to its language's sketches,
    merged across sources, and then to the corpus-wide sketches if the language is also too small.
    """

    reach: float = 3.0
    most_widening: float = 2.5
    min_documents: int = 50


def assess_quality(docs: DataFrame, config: Fences = Fences()) -> DataFrame:
    """Evaluate the quality rules for each row. Requires `doc_id`, `text`, `lang` and `source`.

    Returns `doc_id`, `lang`, `source` and:

    - `n_words`, `word_chars`: the number of words and their total length in code points;
    - `n_symbols`: the number of characters from `#*$%&|<>`;
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: the number of words covered by an 8-gram that repeats within the text;
    - `base_failed`: fewer than 20 words, or over 30% of them repeated, regardless of group;
    - `failed_rules`: the `SIGNALS` outside thresholds derived from rows that pass the base rules;
    - `kept`: true if `base_failed` is false and `failed_rules` is empty.

    Null or empty text has no words and fails. A null language or source forms its own group.
    Duplicate rows are each counted and get identical results. A value exactly on a threshold passes.
    The cost for a very long text is that of sorting its words. Other columns are ignored.
    """
    return _evaluate_quality_rules(Scratch(docs.sparkSession), docs, config).drop("key")


def filter_quality(docs: DataFrame, config: Fences = Fences()) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all their columns."""
    spark = docs.sparkSession
    with workspace(spark) as scratch:
        rejected_keys = (
            _evaluate_quality_rules(scratch, docs, config)
            .filter(~col("kept"))
            .select("key")
            .distinct()
        )
        rejected_keys = materialize_lookup(Scratch(spark), rejected_keys, 64)
    docs, match_col = join_lookup(docs, _assessment_key(), rejected_keys)
    return docs.filter(col(match_col).isNull()).drop(match_col)


def _evaluate_quality_rules(
    scratch: Scratch, docs: DataFrame, config: Fences
) -> DataFrame:
    metrics_df = scratch.keep(_compute_text_metrics(docs))
    quartiles_df = _compute_group_quartiles(
        scratch, metrics_df.filter(~col("base_failed")), config
    )
    joined_df, match_col = join_lookup(
        metrics_df, _group_key(), materialize_lookup(scratch, quartiles_df, 640)
    )
    group_quartiles = col(match_col).norms
    length_ratio = group_quartiles[_LENGTH_COLUMN].median / greatest("n_words", lit(1))
    margin_scale = least(
        greatest(sqrt(length_ratio), lit(1)), lit(config.most_widening)
    )

    def flag_outlier(name: str, signal: QualitySignal) -> Column:
        value = _ratio(signal)
        quartiles = group_quartiles[name]
        iqr = greatest(quartiles.upper - quartiles.lower, lit(signal.least_spread))
        margin = config.reach * iqr * margin_scale
        is_low = value < quartiles.lower - margin
        is_high = value > quartiles.upper + margin
        return when(is_low & signal.too_low | is_high & signal.too_high, name)

    failed_rules = array_compact(
        array(*(flag_outlier(*item) for item in SIGNALS.items()))
    )
    return joined_df.select(
        "key",
        "doc_id",
        "lang",
        "source",
        *COUNT_COLUMNS,
        "base_failed",
        failed_rules.alias("failed_rules"),
    ).withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))


def _compute_group_quartiles(
    scratch: Scratch, metrics_df: DataFrame, config: Fences
) -> DataFrame:
    """Build a map from signal to baseline quartiles for each language and source."""
    values = {name: _ratio(signal) for name, signal in SIGNALS.items()}
    values[_LENGTH_COLUMN] = col(_LENGTH_COLUMN).cast("double")
    signal_map = create_map(
        *(expr for name in values for expr in (lit(name), values[name]))
    )
    keys = ["signal", "lang", "source"]
    signals_df = metrics_df.select(
        "lang", "source", explode(signal_map).alias("signal", "value")
    )
    sketches_df = scratch.keep(sketches.build_sketches(signals_df, keys, col("value")))

    def estimate_quartiles(n_keys: int, name: str, min_count: int) -> DataFrame:
        quartiles_df = sketches.estimate_quantiles(
            sketches_df, keys[:n_keys], lower=0.25, median=0.5, upper=0.75
        )
        quartiles = when(col("count") >= min_count, struct("lower", "median", "upper"))
        return quartiles_df.select(*keys[:n_keys], quartiles.alias(name))

    group_df = estimate_quartiles(3, "own", config.min_documents).withColumn(
        "language", array("lang")
    )
    language_df = estimate_quartiles(2, "wider", config.min_documents).withColumn(
        "language", array("lang")
    )
    entry = struct("signal", coalesce("own", "wider", "widest"))
    return (
        group_df.join(language_df.drop("lang"), ["signal", "language"])
        .join(broadcast(estimate_quartiles(1, "widest", 0)), "signal")
        .groupBy(_group_key().alias("key"))
        .agg(map_from_entries(collect_list(entry)).alias("norms"))
    )


def _compute_text_metrics(docs: DataFrame) -> DataFrame:
    text = col("text")
    words = col("words")
    lines = col("lines")
    df = docs.select(
        "doc_id",
        "lang",
        "source",
        _assessment_key().alias("key"),
        sanitize_text("text").alias("text"),
    )
    df = with_columns_no_inline(
        df,
        words=regexp_extract_all(text, lit(r"\S+"), 0),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")),
        # Strip whitespace and lowercase letters so rarer classes are counted on a shorter string.
        marks=regexp_replace(text, r"[\p{Ll}\s]+", ""),
    )

    def count_chars(char_class: str) -> Column:
        return length("marks") - length(regexp_replace("marks", f"[{char_class}]+", ""))

    def sum_lengths(strings: Column) -> Column:
        return length(array_join(strings, ""))

    counts = {
        "n_words": size(words),
        "word_chars": sum_lengths(words),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_letters": sum_lengths(words) - count_chars(r"^\p{L}\p{M}"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "line_chars": sum_lengths(lines),
        "dup_line_chars": sum_lengths(lines) - sum_lengths(array_distinct(lines)),
    }
    df = df.withColumns({name: count.cast("long") for name, count in counts.items()})
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | is_repetitive
    return df.select(
        "key", "doc_id", "lang", "source", *counts, base_failed.alias("base_failed")
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to make duplicates adjacent."""

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.window.isin(
                get(sorted_ngrams, i - 1).window, get(sorted_ngrams, i + 1).window
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_repeats(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
        )
        all_distinct = size(array_distinct(ngrams)) == size(ngrams)
        return when(all_distinct, 0).otherwise(
            _evaluate_once(
                _evaluate_once(sort_array(indexed_ngrams), find_duplicate_starts),
                count_covered_words,
            )
        )

    ngrams = transform(
        sequence(lit(1), size(words) - REPEAT_WINDOW + 1),
        lambda start: concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)),
    )
    return when(
        size(words) > REPEAT_WINDOW, _evaluate_once(ngrams, count_repeats)
    ).otherwise(0)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once rather than at each reference."""
    return transform(array(value), func)[0]


def _ratio(signal: QualitySignal) -> Column:
    return try_divide(signal.part, signal.whole)


def _group_key() -> Column:
    return array(col("lang").cast("string"), col("source").cast("string"))


def _assessment_key() -> Column:
    """Hash language, source and text into a join key; rows that share it get the same result."""
    return content_hash(concat(to_json(_group_key()), sanitize_text("text")))
