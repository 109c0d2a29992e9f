"""Toxicity scoring with a weighted lexicon and Aho-Corasick matching."""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    desc,
    explode,
    inline,
    isnull,
    left,
    lit,
    log,
    when,
)

from daybook.llm.batches import add_columns
from daybook.llm.folding import fold_texts, folding_table
from daybook.llm.frames import pack, clean_text_column, unpack
from daybook.llm.training import Calibration, sample_per_class
from daybook.sources.workspace import freeze

_EXTRA_WORDS = 50

_WEIGHT_CHOICES = (0.0, 10.0, 20.0, 30.0, 45.0, 60.0, 90.0, 135.0, 200.0)
_INTERCEPT_CHOICES = np.arange(-10, -0.9, 0.25)
_STEM_LENGTHS = (3, 10)
_MIN_TOXIC_DOCUMENTS = 2
_MIN_RATE_RATIO = 4.0
_ENTRY_PENALTY = 6.0

# A phrase becomes an exception if it appears in at least this many documents, none of them toxic,
# and that result is significant at this level given the entry's toxicity rate in other phrases.
_MIN_CLEAN_DOCUMENTS = 3
_EXCEPTION_SIGNIFICANCE_LEVEL = 0.001


class Lexicon(NamedTuple):
    """Weighted words and phrases, plus exception phrases in which matches are ignored.

    Entries match whole words, and a trailing ``*`` enables prefix matching. ``intercept`` is the
    log-odds of a text with no matches. With an intercept of -5, a weight of 60 gives even odds for
    one match in about 100 words, or two in 500.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    intercept: float = -5.0


# Common English insults used to seed training. Words with a benign meaning have lower weights.
STARTER_LEXICON = Lexicon(
    weights={
        "clown": 30.0,
        "cretin*": 60.0,
        "disgusting": 30.0,
        "go to hell": 60.0,
        "idiot*": 60.0,
        "imbecile*": 60.0,
        "kill yourself": 90.0,
        "loser": 45.0,
        "losers": 45.0,
        "moron": 60.0,
        "morons": 60.0,
        "pathetic": 30.0,
        "scum": 60.0,
        "scumbag*": 60.0,
        "shut up": 30.0,
        "stupid": 45.0,
        "trash": 30.0,
        "worthless": 30.0,
    },
    exceptions=(
        "circus clown",
        "clown fish",
        "idiot proof",
        "pathetic fallacy",
        "pond scum",
        "soap scum",
        "take out the trash",
        "trash bag*",
        "trash can",
        "trash cans",
        "winners and losers",
    ),
)


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = STARTER_LEXICON, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the full text is toxic, and ``n_matches``.

    The text and lexicon are normalised the same way, so matching is robust to case, homoglyphs,
    invisible characters and leetspeak. The weights of all matches outside exception phrases are
    summed and divided by the square root of the word count. No shuffle is required.

    Null or empty text has no matches and gets the lowest score. A very long text needs about 20
    times its size in task memory. Duplicate rows are each scored. Empty input gives empty output.
    """
    matched = _with_matches(pack(docs, text=clean_text_column(text)), lexicon)
    score = Calibration(1.0, lexicon.intercept).of_column(col("total") * col("scale"))
    return unpack(matched, score=score, n_matches=col("n_matches"))


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon = STARTER_LEXICON,
    text: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, unchanged.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. Empty input
    gives empty output.
    """
    scored = score_toxicity(pack(docs, text=clean_text_column(text)), lexicon)
    return unpack(scored.filter(col("score") < threshold))


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    start: Lexicon = STARTER_LEXICON,
    id_column: str = "doc_id",
    text: str = "text",
    per_class: int = 5000,
) -> Lexicon:
    """Learn a lexicon's entries, weights, exception phrases and intercept from labelled documents.

    Training uses at most ``per_class`` full documents per label. Every word and stem that is
    overrepresented in class 1 is a candidate, and is selected if it improves the fit given the
    other entries. An entry plus an adjacent word becomes an exception if the phrase appears only in
    clean documents, after which the weights are refitted. Returns ``start`` unchanged if either
    class is missing.
    """
    sample = sample_per_class(docs, labels, label, per_class, id_column, text)
    if (candidates := _find_candidate_terms(sample)) is None:
        return start
    known_patterns = set(_build_patterns(list(start.weights)))
    new_terms = [
        term
        for term, pattern in zip(candidates, _build_patterns(candidates))
        if pattern not in known_patterns
    ]
    expanded = start._replace(
        weights={**start.weights, **dict.fromkeys(new_terms, 0.0)}
    )

    fitted = _refit_lexicon(sample, expanded)
    merged = fitted._replace(weights={**start.weights, **fitted.weights})
    if new_exceptions := _find_exception_phrases(sample, merged):
        fitted = _refit_lexicon(
            sample, expanded._replace(exceptions=(*start.exceptions, *new_exceptions))
        )
    return fitted


def _build_patterns(entries: Sequence[str]) -> list[str]:
    """Build search patterns for normalised text, where spaces mark word boundaries."""
    normalised = fold_texts(list(entries), folding_table())
    return [
        p.rstrip() if entry.endswith("*") else p
        for entry, p in zip(entries, normalised)
    ]


def _build_automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    """Build an automaton mapping each pattern to its length and entry index (None for exceptions)."""
    patterns = [
        (p, entry) for entry, p in enumerate(_build_patterns(list(lexicon.weights)))
    ]
    patterns += [(p, None) for p in _build_patterns(lexicon.exceptions)]
    automaton = ahocorasick.Automaton()
    # Placeholder to keep the automaton non-empty. Normalised text has no newlines to match it.
    automaton.add_word("\n", (1, None))
    for pattern, entry in patterns:
        if pattern.strip():
            automaton.add_word(pattern, (len(pattern), entry))
    automaton.make_automaton()
    return automaton


def _with_matches(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add the ``entries`` that match each ``text``, their ``counts`` and their ``total`` weight."""
    model = (_build_automaton(lexicon), folding_table(), list(lexicon.weights.values()))
    broadcast_model = texts.sparkSession.sparkContext.broadcast(model)

    def match_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        automaton, table, weights = broadcast_model.value
        for batch in batches:
            normalised = fold_texts(batch.to_pylist(), table)
            match_counts = [
                Counter(entry for entry, *_ in _find_matches(automaton, text))
                for text in normalised
            ]
            yield [
                [list(counts) for counts in match_counts],
                [list(counts.values()) for counts in match_counts],
                [counts.total() for counts in match_counts],
                [
                    sum(weights[entry] * n for entry, n in counts.items())
                    for counts in match_counts
                ],
                [
                    1 / math.sqrt(text.count(" ") - 1 + _EXTRA_WORDS)
                    for text in normalised
                ],
            ]

    schema = "entries array<int>, counts array<int>, n_matches long, total double, scale double"
    return add_columns(texts, col("text"), schema, match_batches)


def _find_matches(
    automaton: ahocorasick.Automaton, normalised: str
) -> Iterator[tuple[int, int, int]]:
    """Yield the entry index and enclosing space offsets of each match outside exception phrases."""
    matches = [
        (end + 1 - length, normalised.index(" ", end), entry)
        for end, (length, entry) in automaton.iter(normalised)
    ]
    exception_end = -1
    for start, end, entry in sorted(matches, key=lambda match: (match[0], -match[1])):
        if entry is None:
            exception_end = max(exception_end, end)
        elif end > exception_end:
            yield entry, start, end


def _find_exception_phrases(sample: DataFrame, lexicon: Lexicon) -> list[str]:
    """Find phrases (a match plus the previous or next word) that indicate benign usage."""
    broadcast_model = sample.sparkSession.sparkContext.broadcast(
        (_build_automaton(lexicon), folding_table())
    )

    def iter_match_contexts(
        automaton: ahocorasick.Automaton, normalised: str
    ) -> Iterator[tuple]:
        for entry, match_start, match_end in _find_matches(automaton, normalised):
            prev_space = normalised.rfind(" ", 0, match_start)
            next_space = normalised.find(" ", match_end + 1)
            yield entry, None
            for start, stop in ((prev_space, match_end), (match_start, next_space)):
                if min(start, stop) >= 0:
                    yield entry, normalised[start + 1 : stop]

    def extract_contexts(batches: Iterator[pa.Array]) -> Iterator[list]:
        automaton, table = broadcast_model.value
        for batch in batches:
            yield [
                [
                    list(set(iter_match_contexts(automaton, text)))
                    for text in fold_texts(batch.to_pylist(), table)
                ]
            ]

    phrase_counts = freeze(
        add_columns(
            sample,
            col("text"),
            "uses array<struct<entry: int, phrase: string>>",
            extract_contexts,
        )
        .select(inline("uses"), "label")
        .groupBy("entry", "phrase")
        .agg(F.sum("label").alias("toxic"), count("*").alias("n"))
    )
    entry_totals = (
        phrase_counts.filter(isnull("phrase"))
        .drop("phrase")
        .toDF("entry", "all_toxic", "all")
    )
    baseline_clean_rate = 1 - col("all_toxic") / (col("all") - col("n") + 1)
    exceptions = (
        phrase_counts.filter((col("toxic") == 0) & (col("n") >= _MIN_CLEAN_DOCUMENTS))
        .join(entry_totals, "entry")
        .filter(baseline_clean_rate ** col("n") <= _EXCEPTION_SIGNIFICANCE_LEVEL)
    )
    return sorted({row.phrase for row in exceptions.collect()})


def _find_candidate_terms(sample: DataFrame) -> list[str] | None:
    """Return all words and stems that are much more frequent in toxic documents, strongest first.

    Returns None if either class has no words to compare.
    """
    broadcast_table = sample.sparkSession.sparkContext.broadcast(folding_table())

    def extract_distinct_words(batches: Iterator[pa.Array]) -> Iterator[list]:
        for batch in batches:
            yield [
                [
                    list(set(text.split()))
                    for text in fold_texts(batch.to_pylist(), broadcast_table.value)
                ]
            ]

    sum_exprs = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    word_counts = freeze(
        add_columns(sample, col("text"), "words array<string>", extract_distinct_words)
        .select(explode("words"), "label", 1 - col("label"))
        .toDF("word", "toxic", "clean")
        .groupBy("word")
        .agg(*sum_exprs)
    )
    total_toxic, total_clean = word_counts.agg(*sum_exprs).first()
    if not total_toxic or not total_clean:
        return None

    word = col("word")
    stems = [
        when(F.length(word) >= size, concat(left(word, lit(size)), lit("*")))
        for size in range(_STEM_LENGTHS[0], _STEM_LENGTHS[1] + 1)
    ]
    ratio = (col("toxic") / total_toxic) / ((col("clean") + 0.5) / total_clean)
    candidates = (
        word_counts.withColumn("term", explode(array(word, *stems)))
        .dropna()
        .groupBy("term")
        .agg(*sum_exprs)
        .filter((col("toxic") >= _MIN_TOXIC_DOCUMENTS) & (ratio >= _MIN_RATE_RATIO))
        .orderBy(-col("toxic") * log(ratio), col("term").endswith("*"), desc("term"))
    )
    return [row.term for row in candidates.collect()]


def _refit_lexicon(sample: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Refit the weights and intercept on the sample, dropping zero-weight entries."""
    matches = _with_matches(sample, lexicon).drop("text").toArrow().sort_by("draw")
    weights, intercept = _fit_weights(matches, lexicon)
    nonzero_weights = {
        term: float(weight) for term, weight in zip(lexicon.weights, weights) if weight
    }
    return lexicon._replace(weights=nonzero_weights, intercept=intercept)


def _fit_weights(matches: pa.Table, lexicon: Lexicon) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept by greedy coordinate descent on the logistic loss.

    When no weight update reduces the loss, the intercept is updated, and the search continues until
    both converge. A new entry must reduce the loss by more than ``_ENTRY_PENALTY``. This excludes
    words that only co-occur with toxic terms, such as those in a heavily duplicated toxic text.
    """
    initial_weights = np.array(list(lexicon.weights.values()), float)
    intercept = lexicon.intercept
    doc_idx = pc.list_parent_indices(matches["entries"]).to_numpy()
    entry_idx = pc.list_flatten(matches["entries"]).to_numpy()
    scaled_counts = (
        pc.list_flatten(matches["counts"]).to_numpy()
        * matches["scale"].to_numpy()[doc_idx]
    )
    if not len(entry_idx):
        return initial_weights, intercept
    labels, sample_weights = (matches[name].to_numpy() for name in ("label", "weight"))
    sample_weights, weights = (
        sample_weights / sample_weights.min(),
        initial_weights.copy(),
    )
    n_toxic = np.bincount(entry_idx, labels[doc_idx], len(initial_weights))
    is_trainable = (initial_weights > 0) | (n_toxic >= _MIN_TOXIC_DOCUMENTS)

    def compute_loss(
        log_odds: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        return sample_weights[rows] * (
            np.logaddexp(0, log_odds) - labels[rows] * log_odds
        )

    def compute_entry_losses(log_odds: np.ndarray, candidate: np.ndarray) -> np.ndarray:
        """Return each entry's loss over its documents if only its candidate weight is applied."""
        updated_loss = compute_loss(
            log_odds[doc_idx] + scaled_counts * (candidate - weights)[entry_idx],
            doc_idx,
        )
        return np.bincount(entry_idx, updated_loss, len(weights)) + _ENTRY_PENALTY * (
            candidate != initial_weights
        )

    candidates = np.array(
        [
            initial_weights,
            *[np.full(len(initial_weights), choice) for choice in _WEIGHT_CHOICES],
        ]
    )
    while True:
        raw_scores = np.bincount(
            doc_idx, scaled_counts * weights[entry_idx], len(labels)
        )
        log_odds = raw_scores + intercept
        gains = (
            compute_entry_losses(log_odds, weights)
            - [compute_entry_losses(log_odds, c) for c in candidates]
        ) * is_trainable
        best_candidate, best_entry = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best_candidate, best_entry] >= 1e-3:
            weights[best_entry] = candidates[best_candidate, best_entry]
            continue
        intercept_losses = compute_loss(raw_scores + _INTERCEPT_CHOICES[:, None]).sum(
            axis=1
        )
        if intercept_losses.min() > compute_loss(log_odds).sum() - 1:
            return weights, intercept
        intercept = float(_INTERCEPT_CHOICES[intercept_losses.argmin()])
