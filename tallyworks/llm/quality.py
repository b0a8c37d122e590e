"""Quality filters that flag documents that are short, repetitive or atypical for their language.

A document's character class and common word histograms are compared with its language's reference distributions by
Jensen-Shannon distance. Scoring uses only row-level Spark SQL expressions. The references are a materialized
table, which Spark broadcasts unless its measured size is too large, so no text is shuffled.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyworks.functions.expressions import (
    with_columns,
    literal,
    aliased_columns,
    summarize,
)
from tallyworks.llm.corpus import TEXT_EXPR, WORD_PATTERN, WORDS_EXPR
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ranking import get_top_n_per_group
from tallyworks.sources.folders import materialize

# Each character belongs to the first matching class; unmatched characters fall into a final symbol class.
CHARACTER_CLASSES = {
    "lower_case_or_caseless": r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}",
    "space": r"\x20\x09-\x0D\p{Z}",
    "punctuation": r""".,;:'"()\p{Pd}\p{Pi}\p{Pf}""",
    "upper_case": r"\p{Lu}\p{Lt}",
    "digit": r"\p{N}",
    "emphasis": "!?",
}
COUNTED_SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

# Maximum length in characters of a language's common words, to select function words rather than topic words.
SHORT_WORD = 4

# The low bits of an n-gram's sort key hold its word position, and are wide enough for the longest possible text.
_POSITION_MASK = f"{(1 << 30) - 1}L"

# Reference distributions over character classes and over common words, with a last bin for all other words.
REFERENCE_SCHEMA = "lang string, class_shares array<double>, common_words array<string>, word_shares array<double>"

# Fixed-point scale for per-document word frequencies, so that sums do not depend on row order.
_PARTS = 10**8


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    A distance check is skipped below `judged_characters` or `judged_words`. Otherwise its threshold is relaxed by
    `noise_allowance` times the divergence expected from sampling noise. The sample size is always the word count,
    because characters within a word are not independent.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_class_distance: float = 0.16
    max_word_distance: float = 0.25
    judged_characters: int = 100
    judged_words: int = 50
    noise_allowance: float = 3.0


def fit_references(
    docs: DataFrame, num_common_words: int = 20, min_documents: int = 10
) -> DataFrame:
    """Fit one `REFERENCE_SCHEMA` row per language, using all `docs` (text, lang) that contain at least one word.

    Documents are weighted equally and class shares are medians, so references are robust to a minority of outliers.
    Any number of languages is supported. Those with fewer than `min_documents` are omitted as unrepresentative.
    """
    texts = docs.select("lang", "text").where(
        f"lang IS NOT NULL AND text RLIKE {WORD_PATTERN}"
    )
    class_indices = range(len(CHARACTER_CLASSES) + 1)
    medians = ", ".join(
        f"median(int(round(1000 * (class_counts[{i}] / n_chars))))"
        for i in class_indices
    )
    lang_stats = summarize(
        _with_class_counts(texts),
        ["lang"],
        documents="count(*)",
        usual=f"array({medians})",
    )

    words = with_columns(texts, words=WORDS_EXPR, part=f"{_PARTS} div size(words)")
    occurrences = words.selectExpr(
        "lang", "part", "explode_outer(words) AS word"
    ).where(f"length(word) <= {SHORT_WORD}")
    word_totals = summarize(occurrences, ["lang", "word"], parts="sum(part)")
    top_words = get_top_n_per_group(
        word_totals, ["lang"], "parts", "word", num_common_words
    )
    word_lists = summarize(
        top_words,
        ["lang"],
        common="sort_array(collect_list(struct(place, word, parts)))",
    )
    profiles = lang_stats.where(f"documents >= {min_documents}").join(
        word_lists, "lang", "left"
    )
    profiles = with_columns(
        profiles,
        shares=f"coalesce(transform(common.parts, parts -> parts / {_PARTS} / documents), array())",
    )
    references = profiles.selectExpr(
        "lang",
        f"transform(usual, share -> share / greatest({_array_sum('usual')}, 1)) AS class_shares",
        "coalesce(common.word, array()) AS common_words",
        f"array_append(shares, greatest(1 - {_array_sum('shares')}, 0)) AS word_shares",
    )
    return materialize(references.hint("rebalance"))


def score_documents(
    docs: DataFrame, references: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute the counts, both distances and the `kept` flag for every row of `docs` (doc_id, text, lang).

    `word_chars` counts code points in words, `n_symbols` occurrences of `COUNTED_SYMBOLS`, `n_dup_lines` lines that
    contain a word and duplicate an earlier line, and `n_repeat_words` words covered by a repeated 5-gram. `base_failed`
    means too few words or too many repeated words. Null text is treated as empty and fails; texts are never truncated.
    A document is compared only with its own language. If the language is null or has no reference, or the text is too
    short, the distance is null and is ignored. Null and duplicate ids pass through, other columns are ignored, and
    empty input gives an empty result.
    """
    return _apply_quality_rules(
        docs.select(*aliased_columns(doc_id="doc_id", lang="lang", text=TEXT_EXPR)),
        "doc_id",
        references,
        rules,
    )


def filter_by_quality(
    docs: DataFrame, references: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `score_documents` marks as `kept`, with all their original columns."""
    df = docs.select(
        *aliased_columns(text=TEXT_EXPR, lang="lang", document="struct(*)")
    )
    return (
        _apply_quality_rules(df, "document", references, rules)
        .where("kept")
        .select("document.*")
    )


def _apply_quality_rules(
    df: DataFrame, passthrough_col: str, references: DataFrame, rules: QualityRules
) -> DataFrame:
    def exceeds_threshold(
        distance_col: str, threshold: float, degrees_of_freedom: str
    ) -> str:
        sampling_noise = (
            f"try_divide({degrees_of_freedom} / {literal(8 * math.log(2))}, n_words)"
        )
        return f"({distance_col} > sqrt({literal(threshold**2)} + {literal(rules.noise_allowance)} * {sampling_noise})) IS TRUE"

    is_class_outlier = exceeds_threshold(
        "class_distance", rules.max_class_distance, str(len(CHARACTER_CLASSES))
    )
    is_word_outlier = exceeds_threshold(
        "word_distance", rules.max_word_distance, "size(common_words)"
    )
    scored = with_columns(
        _with_distances(
            _with_base_counts(_with_class_counts(lookup_join(df, references, "lang"))),
            rules,
        ),
        base_failed=f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words",
        kept=f"NOT (base_failed OR {is_class_outlier} OR {is_word_outlier})",
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    output_cols = ", ".join(
        [*count_cols, "base_failed", "kept", "class_distance", "word_distance"]
    )
    # The generator stops the optimizer from inlining every intermediate array into a downstream filter at each use.
    return scored.selectExpr(passthrough_col, f"inline(array(struct({output_cols})))")


def _with_class_counts(df: DataFrame) -> DataFrame:
    """Count the characters in each class by removing the class and taking the difference in length.

    Runs of lowercase ASCII letters and spaces are stripped first in one pass, so the class regexes scan little text.
    """
    remainder_cols = ["rest", *(f"without_{name}" for name in CHARACTER_CLASSES)]
    df = with_columns(
        df, rest="regexp_replace(text, '[a-z ]+', '')", n_chars="length(text)"
    )
    for before, after, pattern in zip(
        remainder_cols, remainder_cols[1:], CHARACTER_CLASSES.values()
    ):
        df = with_columns(
            df, **{after: f"regexp_replace({before}, {literal(f'[{pattern}]+')}, '')"}
        )
    df = with_columns(
        df,
        symbols=remainder_cols[-1],
        spaces="octet_length(text) - octet_length(replace(text, ' ', ''))",
    )
    letters, spaces, *others = (
        f"length({before}) - length({after})"
        for before, after in zip(remainder_cols, remainder_cols[1:])
    )
    counts = (
        f"n_chars - length(rest) - spaces + {letters}",
        f"spaces + {spaces}",
        *others,
        "length(symbols)",
    )
    return with_columns(df, class_counts=f"array({', '.join(counts)})")


def _with_base_counts(df: DataFrame) -> DataFrame:
    df = with_columns(
        df,
        words=WORDS_EXPR,
        lines=f"filter(split(text, '\\n'), line -> line RLIKE {WORD_PATTERN})",
    )
    return with_columns(
        _with_repeat_words(df),
        n_words="bigint(size(words))",
        word_chars="bigint(length(array_join(words, '')))",
        n_symbols=f"bigint(length(regexp_replace(symbols, {literal(f'[^{COUNTED_SYMBOLS}]+')}, '')))",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
    )


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Count words in repeated n-grams by sorting packed (hash, position) keys and comparing text only on hash matches.

    The hash covers every other word of an n-gram: duplicates still match, and false positives are rare.
    """
    hash_args = ", ".join(
        ["word", *(f"words[at + {offset}]" for offset in range(2, REPEAT_WINDOW, 2))]
    )
    ngram_words = ", ".join(f"words[at + {offset}]" for offset in range(REPEAT_WINDOW))
    start_words = f"slice(words, 1, greatest(size(words) - {REPEAT_WINDOW - 1}, 0))"
    has_hash_match = f"get(keys, i + 1) <= (key | {_POSITION_MASK}) OR key <= (get(keys, i - 1) | {_POSITION_MASK})"
    candidates = f"transform(filter(keys, (key, i) -> {has_hash_match}), key -> int(key & {_POSITION_MASK}))"
    ngram_struct = f"struct(concat_ws(' ', {ngram_words}) AS text, at)"
    is_duplicate = "w.text IN (get(windows, i - 1).text, get(windows, i + 1).text)"
    covered_counts = f"transform(repeats, (at, i) -> least({REPEAT_WINDOW}, get(repeats, i + 1) - at))"
    df = with_columns(
        df,
        keys=f"sort_array(transform({start_words}, (word, at) -> xxhash64({hash_args}) & ~{_POSITION_MASK} | at))",
    )
    df = with_columns(
        df, windows=f"sort_array(transform({candidates}, at -> {ngram_struct}))"
    )
    df = with_columns(
        df, repeats=f"sort_array(filter(windows, (w, i) -> {is_duplicate}).at)"
    )
    return with_columns(
        df,
        n_repeat_words=f"aggregate({covered_counts}, 0L, (total, more) -> total + more)",
    )


def _with_distances(df: DataFrame, rules: QualityRules) -> DataFrame:
    # Concatenate the short words, each padded with its own spaces, so that counting a word takes one string scan.
    df = with_columns(
        df, longest="array_max(transform(common_words, word -> octet_length(word)))"
    )
    short_words = (
        "array_join(filter(words, word -> octet_length(word) <= longest), '  ')"
    )
    df = with_columns(df, short=f"IF(longest IS NULL, '', ' ' || {short_words} || ' ')")
    word_counts = "transform(common_words, w -> octet_length(short) - octet_length(replace(short, ' ' || w || ' ', ' ' || w)))"
    df = with_columns(df, uses=word_counts)
    word_distance = _jensen_shannon_distance(
        f"array_append(uses, int(n_words - {_array_sum('uses')}))",
        "n_words",
        "word_shares",
    )
    class_distance = _jensen_shannon_distance("class_counts", "n_chars", "class_shares")
    has_reference = "class_shares IS NOT NULL"
    return with_columns(
        df,
        class_distance=f"IF({has_reference} AND n_chars >= {max(1, rules.judged_characters)}, {class_distance}, NULL)",
        word_distance=f"IF({has_reference} AND n_words >= {max(1, rules.judged_words)}, {word_distance}, NULL)",
    )


def _jensen_shannon_distance(counts: str, total: str, shares: str) -> str:
    """Build SQL for the base-2 Jensen-Shannon distance (0 to 1) between arrays of counts and of probabilities."""
    p = f"(n / {total})"
    term = f"IF(n > 0, {p} * log2(2 * {p} / ({p} + q)), 0) + IF(q > 0, q * log2(2 * q / ({p} + q)), 0)"
    return f"sqrt(greatest({_array_sum(f'zip_with({counts}, {shares}, (n, q) -> {term})')} / 2, 0))"


def _array_sum(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0D, (total, more) -> total + more)"
