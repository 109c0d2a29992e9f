"""Test quality and toxicity scoring. The insults and obfuscated spellings are synthetic."""

import math
import random
import zlib

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from daybook.llm import queries
from daybook.llm.folding import fold_texts, folding_table
from daybook.llm.quality import fit_quality, score_quality
from daybook.llm.toxicity import (
    STARTER_LEXICON,
    Lexicon,
    drop_toxic,
    fit_lexicon,
    score_toxicity,
)
from daybook.llm.training import fit_calibration, fit_isotonic, sample_per_class
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_conflicting_columns,
    documents,
    collect_ordered_column,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset, create_df, get_sample_data_dir

SCORING_QUERIES = [queries.quality_scores, queries.toxicity_scores]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def create_labels_df(spark, values):
    return create_df(spark, "doc_id bigint, mark int", enumerate(values))


@pytest.mark.parametrize(
    "query, label", list(zip(SCORING_QUERIES, ["quality", "toxic"]))
)
def test_predicts_held_out_labels(spark, query, label):
    data_dir = get_sample_data_dir("sf0.1")
    labelled = query(spark, data_dir).join(
        queries.read_corpus(spark, data_dir, "labels"), "doc_id"
    )
    rows = labelled.filter("held_out").collect()
    for true_label in (0, 1):
        predictions = [row.predicted for row in rows if row[label] == true_label]
        assert predictions.count(true_label) >= 0.85 * len(predictions)
    assert sum((row.score - row[label]) ** 2 for row in rows) < 0.025 * len(rows)


@pytest.mark.parametrize("query", SCORING_QUERIES)
def test_scores_edge_cases_without_leaking_held_out_labels(
    spark, query, tmp_path_factory
):
    rng = random.Random(0)
    texts = [
        generate_text(rng, 60) + " zork|zork" * (i % 3 == 0) * 9 for i in range(90)
    ]
    docs = [(i, text, None) for i, text in enumerate(texts + EDGE_CASE_TEXTS)]
    docs += [docs[1], (None, "no id", "s"), (500, generate_text(rng, 300_000), "s")]

    def collect_scores(flip_held_out):
        label_values = [
            int(i % 3 == 0) ^ (flip_held_out and is_held_out(i)) for i in range(100)
        ]
        labels = [(i, label, label) for i, label in enumerate(label_values)]
        labels += [labels[1], (None, 1, 1), (500, None, None), (999, 1, 1)]
        return query(
            spark, write_corpus(tmp_path_factory.mktemp("corpus"), docs, labels)
        ).collect()

    rows = collect_scores(flip_held_out=False)
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (i, i is not None and is_held_out(i)) for i, *_ in docs
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert to_multiset(collect_scores(flip_held_out=True)) == to_multiset(rows)


def test_quality_handles_single_class_or_no_labels(spark):
    docs = with_conflicting_columns(
        documents(spark, ["some text", "other text", "third", None])
    )
    for labels, expected in [([], 0.5), ([1, 1, 1], 1), ([0, 0, 0], 0)]:
        model = fit_quality(docs, create_labels_df(spark, labels), "mark")
        scores = collect_ordered_column(score_quality(docs, model), "score")
        assert scores == pytest.approx([expected] * 4, abs=0.05)
    assert_preserves_conflicting_columns(score_quality(docs, model), "score")


@pytest.mark.parametrize("query", SCORING_QUERIES)
def test_empty_corpus_returns_no_scores(spark, query, tmp_path):
    assert query(spark, write_corpus(tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    "disguised, plain",
    [
        ("ID10T!!", "idiot"),
        ("іdіοt", "idiot"),
        ("ｉｄ\u200bi\u0301\U0001d428t", "idiot"),
        ("1o53r, $cum$$$ tr@sh", "loser scum trash"),
        ("@name a|b  |\n", "name aib"),
    ],
)
def test_folding_normalizes_obfuscated_spellings(disguised, plain):
    assert fold_texts(["", disguised], folding_table()) == fold_texts(
        ["...", plain], folding_table()
    )


def test_folding_preserves_numbers_and_accented_letters():
    assert fold_texts(["455 in 2017", "Réê"], folding_table()) == [
        " 455 in 2017 ",
        " réê ",
    ]


def test_lexicon_matches_words_stems_and_phrases_with_exceptions(spark):
    lexicon = Lexicon(
        {"trash": 60, "idiot*": 60, "shut up": 60, "!": 60}, ["trash can"]
    )
    expected_counts = {
        "trash trash, TR4SH": 3,
        "trashy ashtrash": 0,
        "idiotic antiidiot": 1,
        "Shut\n  up!": 1,
        "a trash-can, a trash cannon": 1,
        "": 0,
        None: 0,
        "word " * 300_000 + "idiot": 1,
    }
    scored = score_toxicity(documents(spark, expected_counts), lexicon)
    assert collect_ordered_column(scored, "n_matches") == list(expected_counts.values())
    assert set(
        collect_ordered_column(score_toxicity(scored, Lexicon({})), "n_matches")
    ) == {0}


def test_toxicity_score_decreases_with_text_length(spark):
    texts = ["you idiot, you moron" + " word" * length for length in (0, 200, 5000)] + [
        None
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    scores = collect_ordered_column(score_toxicity(docs), "score")
    assert scores == sorted(scores, reverse=True) and scores[1] > 0.5 > scores[2]
    assert collect_ordered_column(drop_toxic(docs), "text") == texts[2:]
    assert_preserves_conflicting_columns(drop_toxic(docs))
    assert_preserves_conflicting_columns(score_toxicity(docs), "score")


def test_fit_lexicon_learns_stem_without_overfitting_to_duplicates(spark):
    rng = random.Random(0)

    def generate_insult():
        return " ".join(f"grum{generate_text(rng, 1)}" for _ in range(3))

    duplicate_text = generate_text(rng, 80)
    base_texts = [generate_text(rng, 80) for _ in range(30)] + [duplicate_text] * 60
    toxic_texts = [f"{text} {generate_insult()}" for text in base_texts]
    docs = documents(spark, toxic_texts + [generate_text(rng, 80) for _ in range(200)])
    lexicon = fit_lexicon(docs, create_labels_df(spark, [1] * 90 + [0] * 200), "mark")
    unseen = documents(
        spark, [f"grumzz grumyy {generate_text(rng, 60)}", duplicate_text]
    )
    assert [
        score > 0.5
        for score in collect_ordered_column(score_toxicity(unseen, lexicon), "score")
    ] == [1, 0]
    assert fit_lexicon(docs, create_labels_df(spark, []), "mark") == STARTER_LEXICON


def test_training_sample_is_capped_and_weighted_per_class(spark):
    docs = documents(spark, ["text"] * 100)
    labels = create_labels_df(spark, [0] * 90 + [1] * 5 + [2] * 5)
    sample = sample_per_class(docs.union(docs), labels, "mark", 10, "doc_id", "text")
    totals = sample.groupBy("label").agg(count("*"), F.sum("weight"))
    assert to_multiset(totals) == to_multiset([(0, 10, 90.0), (1, 5, 5.0)])


def test_calibration_reproduces_observed_rates():
    curve = fit_calibration(
        [(1, 0, 900), (1, 1, 100), (3, 0, 200), (3, 1, 800), (2, 1, 1)]
    )
    assert [curve.of_array(1), curve.of_array(3)] == pytest.approx([0.1, 0.8], abs=0.01)


def test_isotonic_calibration_is_robust_to_outliers():
    rows = [
        (-1000, 0, 50),
        (-1, 0, 50),
        (0, 0, 3),
        (0, 1, 1),
        (1, 1, 50),
        (2, 1, 4),
        (900, 0, 1),
    ]
    probabilities = fit_isotonic(rows).of_array(np.array([-1000, 0, 20]))
    assert probabilities == pytest.approx([0, 0.25, 54 / 55], abs=0.02)


def test_quality_matches_reference_and_ranks_spam_below_empty_text(spark):
    rng = random.Random(1)

    def generate_spam():
        return " | ".join(rng.choices(["CLICK HERE", "Buy now!!!", "$$$", "404"], k=60))

    texts = [generate_text(rng, 90) if i % 2 else generate_spam() for i in range(200)]
    model = fit_quality(
        documents(spark, texts), create_labels_df(spark, [0, 1] * 100), "mark"
    )
    eval_texts = [generate_spam(), "", generate_text(rng, 2000), *EDGE_CASE_TEXTS]
    scored = score_quality(documents(spark, eval_texts), model)
    assert collect_ordered_column(scored, "score")[:3] == sorted(
        set(collect_ordered_column(scored, "score")[:3])
    )

    def compressed_size(data, dictionary):
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compress = zstandard.ZstdCompressor(
            3, dict_data=zstd_dict, write_dict_id=False
        ).compress
        return sum(
            len(compress(data[start : start + 256]))
            for start in range(0, len(data), 256)
        )

    assert collect_ordered_column(scored, "saving") == [
        (
            compressed_size(data, model.bad_dictionary)
            - compressed_size(data, model.good_dictionary)
        )
        / max(len(data), 1)
        for data in [(text or "").encode() for text in eval_texts]
    ]


def test_toxicity_matches_brute_force(spark):
    weights = {"ab": 10, "ab cd": 20, "cd*": 5, "ef ef": 7}
    lexicon = Lexicon(weights, ["ef ab", "cdx ab*", "ab cd gh"], -3.0)
    rng = random.Random(2)
    vocabulary = ["ab", "abx", "cd", "cdx", "ef", "gh", "xab"]
    word_lists = [rng.choices(vocabulary, k=rng.randrange(30)) for _ in range(500)]

    def find_spans(phrase, words):
        n = len(phrase.split())
        ngrams = [
            (i, i + n, " ".join(words[i : i + n])) for i in range(len(words) - n + 1)
        ]
        is_match = str.startswith if phrase.endswith("*") else str.__eq__
        return [
            (start, end)
            for start, end, ngram in ngrams
            if is_match(ngram, phrase.rstrip("*"))
        ]

    def compute_expected_score(words):
        exception_spans = [
            span for phrase in lexicon.exceptions for span in find_spans(phrase, words)
        ]
        total_weight = sum(
            weight
            for entry, weight in weights.items()
            for start, end in find_spans(entry, words)
            if not any(lo <= start and end <= hi for lo, hi in exception_spans)
        )
        return 1 / (1 + math.exp(3 - total_weight / math.sqrt(len(words) + 50)))

    obfuscated = [", ".join(words).replace("a", "4").upper() for words in word_lists]
    actual = collect_ordered_column(
        score_toxicity(documents(spark, obfuscated), lexicon), "score"
    )
    assert actual == pytest.approx(list(map(compute_expected_score, word_lists)))


def test_fit_lexicon_learns_exception_phrases_and_intercept(spark):
    rng = random.Random(4)
    examples = (
        [("blorp", 1)] * 60
        + [("blorp fish", 0)] * 30
        + [("", 1)] * 40
        + [("", 0)] * 470
    )
    docs = documents(
        spark, [f"{generate_text(rng, 20)} {phrase} the end" for phrase, _ in examples]
    )
    lexicon = fit_lexicon(
        docs, create_labels_df(spark, [label for _, label in examples]), "mark"
    )
    assert lexicon.exceptions[len(STARTER_LEXICON.exceptions) :] == ("biorp fish",)
    scored = score_toxicity(
        documents(spark, ["you blorp", "a blorp fish", "nothing"]), lexicon
    )
    assert collect_ordered_column(scored, "score") == pytest.approx(
        [1, 40 / 540, 40 / 540], abs=0.04
    )
