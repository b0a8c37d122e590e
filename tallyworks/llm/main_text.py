"""Extract the main text of web pages as the maximum-scoring token subsequence (Pasternack and Roth, 2009).

Words raise a region's score and tags lower it. The weights are learned from labelled pages, based on how often each
token kind occurs in the main text and on cues from the enclosing tags, roles and class names. These cues are weights
rather than hard filters.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyworks.functions.expressions import summarize
from tallyworks.llm.corpus import bounded_sample
from tallyworks.llm.html_tokens import (
    INLINE_TAG,
    LINK_WORDS,
    MARKED,
    Token,
    extract_block_texts,
    tokenize_html,
)
from tallyworks.llm.workers import map_rows, slice_batches

# The maximum penalty for a tag without cues, measured in words, and the minimum score for a region.
TAG_COST, LEAST_SCORE = 3.25, 0.2

# Text in the region is an inset (e.g. an advert) if its negative cue weights sum to at least this far below the body's.
INSET_MARGIN = 4.5

# The prior probability that each token kind is main text.
PRIOR_SHARES = {
    LINK_WORDS: 0.2,
    **dict.fromkeys(
        (INLINE_TAG, "<p>", "<br>", "<h1>", "<h2>", "<h3>", "<blockquote>", "<pre>"),
        0.9,
    ),
    **dict.fromkeys(("<a>", "<li>", "<ul>", "<ol>", "<td>", "<th>", "<tr>"), 0.5),
}
_PRIOR_WORD_SHARE = 0.9
_PRIOR_TAG_SHARE = 0.1
_PRIOR_TOKENS = 20

# Class name keywords that suggest boilerplate. The first list nearly always does, but layout words are also used for
# page wrappers, and topic words can also describe the content.
BOILERPLATE_WORDS = """ad ads adsbygoogle advert advertisement adverts breadcrumb breadcrumbs comment comments footer gdpr
    masthead navbar newsletter pager pagination popup promo replies signup toolbar topbar""".split()
LAYOUT_WORDS = (
    "banner consent cookie login menu modal nav navigation sidebar widget".split()
)
TOPIC_WORDS = "alert cookies copyright header notice related reply share sharing social sponsor sponsored".split()

# Each cue's prior contribution to the log odds of main text.
PRIOR_CUES = {
    MARKED: 4.0,
    **dict.fromkeys(("<aside>", "<dialog>", "<footer>", "<menu>", "<nav>"), -8.0),
    **dict.fromkeys(("<form>", "<header>", "role=form"), -5.0),
    **{
        f"role={role}": -8.0
        for role in "alert alertdialog banner complementary contentinfo dialog".split()
    },
    **{f"role={role}": -8.0 for role in "menu navigation search".split()},
    **{f".{word}": -8.0 for word in BOILERPLATE_WORDS},
    **{f".{word}": -5.0 for word in LAYOUT_WORDS},
    **{prefix + word: -3.0 for word in TOPIC_WORDS for prefix in ".="},
    **{
        f".{word}": -2.0
        for word in "articles bar box buttons icons links posts stories tools".split()
    },
}
_PRIOR_VARIANCE, _FITTING_STEPS = 4.0, 500


@dataclass(frozen=True)
class ExtractionWeights:
    """Main-text probabilities per token kind (strictly between 0 and 1) and log odds per cue, overriding the priors."""

    shares: Mapping[str, float] = field(default_factory=dict)
    cues: Mapping[str, float] = field(default_factory=dict)

    def share(self, kind: str) -> float:
        """Return the probability that a token of this kind is main text."""
        default_share = _PRIOR_TAG_SHARE if kind[0] == "<" else _PRIOR_WORD_SHARE
        return self.shares.get(kind) or PRIOR_SHARES.get(kind, default_share)

    def log_odds(self, cue: str) -> float:
        """Return a cue's log odds: positive suggests main text, and negative suggests boilerplate."""
        return self.cues.get(cue, PRIOR_CUES.get(cue, 0.0))

    def score(self, tokens: Sequence[Token]) -> tuple[list[float], list[bool]]:
        """Return each token's score (positive for words, negative for tags) and whether it is in an inset.

        The page body is the cue set with the highest total word score. Its negative cues come from a page wrapper,
        such as a form, so they set the baseline instead of acting as a penalty. An entire inset is penalized as a
        single tag at its position.
        """
        word_scores = [
            len(token.text.split()) * self.share(token.kind) for token in tokens
        ]
        score_by_cues = Counter()
        for token, word_score in zip(tokens, word_scores):
            score_by_cues[token.cues] += word_score
        logits = {cues: math.fsum(map(self.log_odds, cues)) for cues in score_by_cues}
        negative_logits = {
            cues: math.fsum(min(self.log_odds(cue), 0) for cue in cues)
            for cues in score_by_cues
        }
        body_cues = max(
            score_by_cues,
            key=lambda cues: score_by_cues[cues] * _sigmoid(logits[cues]),
            default=None,
        )
        probs = {
            cues: _sigmoid(logits[cues] - max(min(logits[body_cues], 0), -INSET_MARGIN))
            for cues in score_by_cues
        }
        inset_mask = [
            negative_logits[token.cues] <= negative_logits[body_cues] - INSET_MARGIN
            for token in tokens
        ]
        scores = []
        for i, token in enumerate(tokens):
            if token.text:
                scores.append(2 * probs[token.cues] * word_scores[i])
            elif i and inset_mask[i - 1] and inset_mask[i]:
                scores.append(0.0)
            else:
                context_token = tokens[i - 1] if i and inset_mask[i] else token
                scores.append(
                    -2
                    * (1 - probs[context_token.cues])
                    * (1 - self.share(token.kind))
                    * TAG_COST
                )
        return scores, inset_mask


def extract_main_text(pages: DataFrame, weights: ExtractionWeights) -> DataFrame:
    """Return page_id, url and the main `text`, one line per block, for each row of `pages` (page_id, url, html).

    The text is empty if the html is null or contains only a little boilerplate. Pages are processed in full, in linear
    time. Null and duplicate ids and URLs are preserved, other columns are ignored, and empty input produces empty
    output.
    """
    return _with_extracted_text(
        pages, lambda html: extract_page_text(html, weights), "page_id", "url"
    )


def label_by_markup(pages: DataFrame, sample_size: int = 1_000) -> DataFrame:
    """Bootstrap training labels: from a bounded sample, return the pages with article markup and the article `text`."""

    def extract_marked_text(html: str) -> str:
        tokens = tokenize_html(html)
        score_by_mark = Counter()
        scores, inset_mask = ExtractionWeights().score(tokens)
        marked_tokens = [
            token
            for token, is_inset in zip(tokens, inset_mask)
            if token.mark and not is_inset
        ]
        for token, score in zip(tokens, scores):
            score_by_mark[token.mark] += max(score, 0)
        best_mark = max(
            (token.mark for token in marked_tokens), key=score_by_mark.get, default=None
        )
        return "\n".join(
            extract_block_texts(
                token for token in marked_tokens if token.mark == best_mark
            ).values()
        )

    sample = bounded_sample(
        pages.select("page_id", "html"), sample_size, "page_id", "html"
    )
    return _with_extracted_text(sample, extract_marked_text, "html").where("text != ''")


def learn_weights(labelled_pages: DataFrame) -> ExtractionWeights:
    """Learn weights from a bounded set of pages (html) labelled with their main `text`, one line per block.

    Empty input leaves the priors unchanged. Article markup is excluded from the fit to avoid label leakage, since the
    labels may be derived from it. The other weights must therefore identify the main text on their own, as they have
    to on pages without that markup.
    """

    def count_partition_features(pages: Iterable[tuple]) -> Iterator[tuple]:
        counts = Counter()
        for html, text in pages:
            counts.update(_count_features(html or "", text or ""))
        return ((*feature, count) for feature, count in counts.items())

    schema = "kind string, cues array<string>, is_inside boolean, n long"
    counts = map_rows(
        labelled_pages.select("html", "text"), count_partition_features, schema
    )
    totals = summarize(
        counts, ["kind", "cues"], inside="sum(IF(is_inside, n, 0))", seen="sum(n)"
    ).collect()
    shares = {
        kind: (positive_count + _PRIOR_TOKENS * ExtractionWeights().share(kind))
        / (total_count + _PRIOR_TOKENS)
        for kind, _, positive_count, total_count in totals
        if kind
    }
    return ExtractionWeights(
        shares, _fit_cue_weights(sorted(row[1:] for row in totals if row.cues))
    )


def extract_page_text(html: str, weights: ExtractionWeights) -> str:
    """Return the full text of the blocks that overlap the page's highest-scoring region, excluding insets."""
    tokens = tokenize_html(html)
    scores, inset_mask = weights.score(tokens)
    start, stop = find_max_subarray(scores)
    if sum(scores[start:stop]) < LEAST_SCORE:
        return ""
    blocks = range(tokens[start].block, tokens[stop - 1].block + 1)
    content_tokens = (
        token
        for token, is_inset in zip(tokens, inset_mask)
        if token.block in blocks and not is_inset
    )
    return "\n".join(extract_block_texts(content_tokens).values())


def find_max_subarray(scores: Sequence[float]) -> tuple[int, int]:
    """Return (start, stop) of the first maximum subarray (Kadane's algorithm), or (0, 0) if no score is positive."""
    best_span = (0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span, best_sum = (start, i + 1), running_sum
    return best_span


def _sigmoid(log_odds: float) -> float:
    return (1 + math.tanh(log_odds / 2)) / 2


def _count_features(html: str, text: str) -> Counter:
    """Count tokens by kind inside and outside the labelled region, and count each distinct cue set once per label."""
    tokens = tokenize_html(html)
    lines = {" ".join(line.split()) for line in text.split("\n")}
    matched_blocks = [
        block for block, line in extract_block_texts(tokens).items() if line in lines
    ]
    content_blocks = set(matched_blocks)
    region = range(matched_blocks[0], matched_blocks[-1] + 1) if matched_blocks else ()
    counts = Counter()
    for token in tokens:
        counts[token.kind, None, token.block in region] += (
            len(token.text.split()) if token.text else 1
        )
        if token.text.strip():
            counts[
                None,
                tuple(sorted(token.cues - {MARKED})),
                token.block in content_blocks,
            ] = 1
    return counts


def _fit_cue_weights(totals: Sequence[tuple[list[str], int, int]]) -> dict[str, float]:
    """Fit a logistic regression on (cues, positive count, total count), regularized towards the priors."""
    if not totals:
        return {}
    cue_sets, positive_counts, total_counts = zip(*totals)
    cue_names, cue_ids = np.unique(np.concatenate(cue_sets), return_inverse=True)
    set_sizes = np.array([len(cue_set) for cue_set in cue_sets])
    set_ids = np.repeat(np.arange(len(cue_sets)), set_sizes)
    priors = np.array([ExtractionWeights().log_odds(name) for name in cue_names])
    # Use an upper bound on the curvature so that all weights can be updated at once without overshooting.
    curvature = (
        np.bincount(cue_ids, (set_sizes * total_counts / 4)[set_ids])
        + 1 / _PRIOR_VARIANCE
    )
    weights = priors
    for _ in range(_FITTING_STEPS):
        residuals = (
            positive_counts
            - total_counts
            * (1 + np.tanh(np.bincount(set_ids, weights[cue_ids]) / 2))
            / 2
        )
        weights = (
            weights
            + (
                np.bincount(cue_ids, residuals[set_ids])
                - (weights - priors) / _PRIOR_VARIANCE
            )
            / curvature
        )
    return dict(zip(cue_names.tolist(), weights.tolist()))


def _with_extracted_text(
    pages: DataFrame, extract_text: Callable[[str], str], *passthrough_cols: str
) -> DataFrame:
    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            texts = [extract_text(html or "") for html in batch["html"].to_pylist()]
            yield batch.select(passthrough_cols).append_column(
                "text", pa.array(texts, pa.string())
            )

    input_df = pages.select(*dict.fromkeys([*passthrough_cols, "html"]))
    return input_df.mapInArrow(
        extract_batches, pages.select(*passthrough_cols).schema.add("text", "string")
    )
