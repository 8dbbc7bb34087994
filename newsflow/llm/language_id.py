"""Language identification for web pages, by Bayesian fusion of four signals.

    P(language | page) ∝ P(text | language) · P(declared language | language) · P(language | URL)

The text likelihood is naive Bayes over character n-grams. The reliability of language declarations is estimated from
the crawl, as is the URL prior, which uses hierarchical smoothing: global, domain suffix, domain, then host. Each page
contributes a soft vote based only on its text, and its own vote is excluded from its prior (leave-one-out).

The text therefore dominates for long pages, while short or empty pages fall back on their markup and URL prior.
"""

import html
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    exp,
    from_json,
    get,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    rtrim,
    transform,
    trim,
    when,
    zip_with,
)

from newsflow.llm.subwords import NgramHasher
from newsflow.llm.tasks import map_text, iter_strings
from newsflow.operators.joins import join_lookup
from newsflow.scratch import materialize

UNDETERMINED = "und"

_NGRAM_SIZE = 3
_BUCKET_BITS = 16
_NGRAM_SMOOTHING = 0.1

# Store votes as integer millionths so their sums don't depend on row order.
_VOTE_SCALE = 1_000_000

# The primary subtag of a language tag, such as the "en" of "en-GB".
_LANGUAGE_CODE_PATTERN = r"([a-z]{2,3})(?![a-z])"
_DECLARATION_PATTERNS = (
    rf"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*{_LANGUAGE_CODE_PATTERN}""",
    rf"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*{_LANGUAGE_CODE_PATTERN}""",
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
# The suffix is the last label, or the last two in cases like "co.uk". The domain is the suffix plus one label.
_DOMAIN_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)$"

# Matches tags, comments and boilerplate elements. An unclosed element extends to the end of the page.
_BOILERPLATE_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|nav|footer|aside|template)\b.*?(?:</\1\s*>|\Z)|<[a-z/!?][^<>]*>",
    re.IGNORECASE | re.DOTALL,
)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Naive Bayes model holding the log probability of each n-gram bucket for each of the ``languages``."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def page_scorer(self) -> Callable[[str], np.ndarray]:
        """Return a function that computes a page's text log-likelihood per language, shifted so the maximum is 0."""
        hasher = _build_ngram_hasher()

        def score_page(page: str) -> np.ndarray:
            scores = np.zeros(len(self.languages))
            for ngrams in hasher.blocks(
                html.unescape(_BOILERPLATE_PATTERN.sub(" ", page))
            ):
                buckets, counts = np.unique(ngrams, return_counts=True)
                # N-grams overlap, so divide by their size to count each character only once.
                scores += self.log_probabilities[:, buckets] @ counts / _NGRAM_SIZE
            return scores - scores.max()

        return score_page


def train_language_model(documents_df: DataFrame) -> LanguageModel:
    """Train a model from the n-gram counts of ``text`` per ``lang``. The model takes 256 KiB per language.

    Labels are normalized to their lowercase primary subtag. Rows without one, or whose text has no letters, are
    ignored. If no rows remain, the model's only language is ``UNDETERMINED``.
    """
    language = regexp_extract(lower(trim("lang")), f"^{_LANGUAGE_CODE_PATTERN}", 1)
    labelled_df = documents_df.select(language.alias("language"), "text").filter(
        col("language") != ""
    )
    partial_counts_df = labelled_df.mapInArrow(
        _count_ngrams, "language string, bucket bigint, uses bigint"
    )
    totals = (
        partial_counts_df.groupBy("language", "bucket")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    languages, language_indices = np.unique(
        totals["language"].to_numpy(), return_inverse=True
    )
    counts = np.full((max(len(languages), 1), 2**_BUCKET_BITS), _NGRAM_SMOOTHING)
    counts[language_indices, totals["bucket"].to_numpy()] += totals["uses"].to_numpy()
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    return LanguageModel(tuple(languages) or (UNDETERMINED,), log_probabilities)


def identify_languages(
    pages_df: DataFrame,
    model: LanguageModel,
    smoothing: float = 10.0,
    prior_accuracy: float = 0.9,
) -> DataFrame:
    """Predict the most probable language for each row of ``pages_df``, which has ``page_id``, ``url`` and ``html``.

    ``smoothing`` is the pseudocount, in pages, given to the parent level's prior. ``prior_accuracy`` is the fraction
    of language declarations assumed to be correct before observing the crawl.

    Returns ``page_id``, ``language``, its probability as ``confidence``, ``host``, and the per-signal predictions
    ``text_language``, ``declared_language`` and ``host_language``. Ties are broken alphabetically. A page that is null
    or has no letters has a null ``text_language`` and contributes no vote. A declared language unknown to the model
    is reported but doesn't affect the prediction. Pages without a URL are grouped under the empty host. Null ids pass
    through, duplicate rows each vote and get the same result, and other columns are ignored.
    """
    if smoothing <= 0 or not 0 < prior_accuracy < 1:
        raise ValueError(
            "The smoothing must be positive, and the trust must lie between 0 and 1."
        )
    languages = lit(list(model.languages))
    n_languages = len(model.languages)
    signals_df = materialize(_extract_page_signals(pages_df, model))
    declaration_votes = np.zeros((n_languages + 1, n_languages))
    for declared_index, votes in (
        signals_df.groupBy("claim")
        .agg(_elementwise_sum("votes", n_languages))
        .collect()
    ):
        declaration_votes[declared_index] = votes
    host_priors_df = materialize(
        _compute_host_priors(signals_df, declaration_votes.sum(axis=0), smoothing)
    )
    likelihoods = from_json(
        lit(
            str(
                _estimate_declaration_likelihoods(
                    declaration_votes, smoothing, prior_accuracy
                ).tolist()
            )
        ),
        "array<array<double>>",
    )

    def get_top_language(scores_col: str) -> Column:
        return get(
            languages, array_position(scores_col, array_max(scores_col)).cast("int") - 1
        )

    return (
        join_lookup(signals_df, host_priors_df, ["host"], uses=col("pages"))
        .withColumn(
            "prior",
            _smooth_vote_shares(
                col("host_votes"), col("votes"), col("prior"), smoothing
            ),
        )
        .withColumn(
            "fused",
            zip_with(
                "prior",
                get(likelihoods, "claim"),
                lambda prior, likelihood: log(prior * likelihood),
            ),
        )
        .withColumn(
            "fused",
            zip_with(
                "fused",
                "scores",
                lambda metadata_score, text_score: metadata_score + text_score,
            ),
        )
        .withColumn("peak", array_max("fused"))
        .select(
            "page_id",
            get_top_language("fused").alias("language"),
            (
                1
                / _array_total(
                    transform("fused", lambda score: exp(score - col("peak")))
                )
            ).alias("confidence"),
            "host",
            when(array_max("votes") > 0, get_top_language("scores")).alias(
                "text_language"
            ),
            "declared_language",
            get_top_language("prior").alias("host_language"),
        )
    )


def _extract_page_signals(pages_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Extract a compact row of signals per page. ``claim`` is the declared language's 1-based model index, or 0."""
    declared_language = coalesce(
        *(
            nullif(lower(regexp_extract("html", pattern, 1)), lit(""))
            for pattern in _DECLARATION_PATTERNS
        )
    )
    host = rtrim(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit("."))
    declared_index = array_position(
        lit(list(model.languages)), col("declared_language")
    )
    has_signal = array_min("scores") < 0
    softmax_sum = _array_total(transform("scores", lambda score: exp(score)))
    return (
        pages_df.select(
            "page_id",
            coalesce(host, lit("")).alias("host"),
            declared_language.alias("declared_language"),
            map_text(col("html"), model.page_scorer, pa.list_(pa.float64())).alias(
                "scores"
            ),
        )
        .withColumn("claim", coalesce(declared_index, lit(0)).cast("int"))
        .withColumn("worth", when(has_signal, _VOTE_SCALE / softmax_sum).otherwise(0))
        .withColumn(
            "votes",
            transform(
                "scores",
                lambda score: F.round(exp(score) * col("worth")).cast("bigint"),
            ),
        )
        .drop("worth")
    )


def _compute_host_priors(
    signals_df: DataFrame, global_votes: np.ndarray, smoothing: float
) -> DataFrame:
    """Compute each host's vote totals, and its ``prior`` from the pages of all other hosts.

    Each level of the hierarchy excludes the votes of its child level, so no page is counted twice.
    """
    n_languages = len(global_votes)
    hosts_df = materialize(
        signals_df.groupBy("host")
        .agg(
            _elementwise_sum("votes", n_languages).alias("host_votes"),
            F.count("*").alias("pages"),
        )
        .withColumn(
            "domain",
            regexp_extract("host", rf"(?:^|\.)([^.]+\.{_DOMAIN_SUFFIX_PATTERN})", 1),
        )
        .withColumn(
            "suffix", regexp_extract("domain", rf"\.({_DOMAIN_SUFFIX_PATTERN})", 1)
        )
    )
    priors_df = hosts_df
    for level in ("domain", "suffix"):
        totals_df = hosts_df.groupBy(level).agg(
            _elementwise_sum("host_votes", n_languages).alias(f"{level}_votes"),
            F.count("*").alias("n"),
        )
        priors_df = join_lookup(
            priors_df, materialize(totals_df), [level], uses=col("n")
        ).drop("n")
    level_votes = [
        lit(global_votes.tolist()),
        col("suffix_votes"),
        col("domain_votes"),
        col("host_votes"),
    ]
    priors_df = priors_df.withColumn("prior", lit([1 / n_languages] * n_languages))
    for votes, child_votes in zip(level_votes, level_votes[1:]):
        priors_df = priors_df.withColumn(
            "prior", _smooth_vote_shares(votes, child_votes, col("prior"), smoothing)
        )
    return priors_df.select("host", "host_votes", "prior", "pages")


def _estimate_declaration_likelihoods(
    declaration_votes: np.ndarray, smoothing: float, prior_accuracy: float
) -> np.ndarray:
    """Estimate P(declared language | language) among pages with a declaration. Row 0, for the rest, is all ones."""
    n_languages = declaration_votes.shape[1]
    prior = np.where(
        np.eye(n_languages, dtype=bool),
        prior_accuracy,
        (1 - prior_accuracy) / max(n_languages - 1, 1),
    )
    counts = declaration_votes[1:] / _VOTE_SCALE + smoothing * prior
    return np.vstack([np.ones(n_languages), counts / counts.sum(axis=0)])


def _smooth_vote_shares(
    votes: Column, excluded_votes: Column, prior: Column, smoothing: float
) -> Column:
    """Normalize ``votes`` minus ``excluded_votes``, after adding ``smoothing`` pseudocounts weighted by ``prior``."""
    total = (
        _array_total(votes) - _array_total(excluded_votes)
    ) / _VOTE_SCALE + smoothing
    counts = zip_with(
        votes, excluded_votes, lambda vote, excluded: (vote - excluded) / _VOTE_SCALE
    )
    weights = zip_with(
        counts, prior, lambda count, probability: count + smoothing * probability
    )
    return zip_with(
        weights,
        array_repeat(total, F.size(votes)),
        lambda weight, total_weight: weight / total_weight,
    )


def _elementwise_sum(array_col: str, size: int) -> Column:
    return array(*(F.sum(col(array_col)[i]) for i in range(size)))


def _array_total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _build_ngram_hasher() -> NgramHasher:
    return NgramHasher(
        range(_NGRAM_SIZE, _NGRAM_SIZE + 1), _BUCKET_BITS, categories="LM"
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = _build_ngram_hasher()
    counts_by_language = defaultdict(lambda: np.zeros(2**_BUCKET_BITS, np.int64))
    for batch in batches:
        for language, text in zip(
            batch["language"].to_pylist(), iter_strings(batch["text"])
        ):
            for ngrams in hasher.blocks(text):
                np.add.at(counts_by_language[language], ngrams, 1)
    for language, counts in counts_by_language.items():
        buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "language": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "uses": counts[buckets],
            }
        )
