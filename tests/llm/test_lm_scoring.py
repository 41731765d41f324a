"""Tests for language model scoring, using a synthetic language in which each word determines its neighbors."""

import math
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from hallwatch.llm.frames import read_corpus
from hallwatch.llm.jobs import language_model_scores
from hallwatch.llm.lm_scoring import count_tokens, score_documents, train_language_model
from hallwatch.llm.window_network import NetworkShape, WindowNetwork, init_weights
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus_dir, documents, read_corpus_table


def generate_sentences(seed, count):
    return " ".join(
        f"left{variant} mid{variant} right{variant}"
        for variant in Random(seed).choices(range(8), k=count)
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [(doc_id, generate_sentences(doc_id, 100)) for doc_id in range(200)]
    )
    return train_language_model(docs.coalesce(3), batch_tokens=128)


def compute_probabilities(model, text):
    tokens = model.tokens(pa.array([text.encode()], pa.large_binary()))
    contexts = tokens.contexts(slice(None), model.shape.reach)
    network = WindowNetwork(model.shape, model.weights)
    return np.exp(
        network.log_probabilities(contexts, tokens.classes) + tokens.log_shares
    )


def compute_likelihoods(spark, model, texts):
    rows = score_documents(documents(spark, enumerate(texts)), model).collect()
    return [row.pseudo_log_likelihood for row in sorted(rows)]


def test_gradient_matches_finite_differences():
    shape = NetworkShape(inputs=6, reach=1, width=2, hidden=3, classes=4)
    rng = np.random.default_rng(0)
    weights = rng.normal(size=len(init_weights(shape, np.ones(4), 0)))
    contexts = rng.integers(0, 6, (9, 2))
    classes = rng.integers(0, 4, 9)

    def compute_loss(params):
        return -WindowNetwork(shape, params).log_probabilities(contexts, classes).mean()

    numerical_gradient = [
        (compute_loss(weights + delta) - compute_loss(weights - delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(weights))
    ]
    assert WindowNetwork(shape, weights).gradient(contexts, classes) == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_counts_cover_every_token(spark):
    texts = [*EDGE_CASE_TEXTS, generate_sentences(1, 200_000), "one one"]
    counts = count_tokens(documents(spark, enumerate(texts)).select("text")).collect()
    assert dict(counts) == Counter(
        word + b" " for text in texts for word in (text or "").encode().split()
    )


def test_token_is_predicted_from_left_or_right_context(model):
    probs = compute_probabilities(
        model, "left1 mid1 right1 left5 mid5 right5 left2 mid2 right2"
    )
    assert min(probs[3], probs[5]) > 0.8


def test_masked_token_does_not_leak_into_its_context(model):
    words = [word.decode() for word in model.words.to_pylist()]
    probs = [
        compute_probabilities(model, f"mid1 right1 {word}mid5 right5")[2]
        for word in words
    ]
    assert 0.99 < sum(probs) <= 1 + 1e-6


def test_unseen_text_has_lower_perplexity_than_shuffled_text(spark, model):
    words = generate_sentences(999, 100).split()
    texts = [" ".join(words), " ".join(Random(0).sample(words, len(words)))]
    fluent, shuffled = sorted(
        score_documents(documents(spark, enumerate(texts)), model).collect()
    )
    assert fluent.pseudo_perplexity < 1.5 and shuffled.pseudo_perplexity > 24


def test_score_sums_all_tokens_independently_of_adjacent_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_sentences(5, 50_000), "mid1", "mid1"]
    rows = score_documents(
        documents(spark, [(None, text) for text in texts]).coalesce(1), model
    ).collect()
    assert rows[:4] == [(None, 0, 0, None)] * 4
    for text, row in zip(texts[4:], rows[4:], strict=True):
        assert row.n_tokens == len(text.encode().split()) and math.isfinite(
            row.pseudo_perplexity
        )
        if probs := [prob for prob in compute_probabilities(model, text) if prob]:
            assert row.pseudo_log_likelihood == pytest.approx(
                np.log(probs).sum(), rel=1e-4
            )
    assert score_documents(documents(spark, []), model).collect() == []


def test_rare_tokens_share_a_class_and_ties_break_by_byte_order(spark):
    small_model = train_language_model(
        documents(spark, [(1, "c c c b a d")]),
        2,
        replace(NetworkShape(), classes=2),
        epochs=0,
    )
    assert small_model.words.to_pylist() == [b"c ", b"a "]
    assert np.exp(compute_likelihoods(spark, small_model, "cabd")) == pytest.approx(
        [3 / 7, 1 / 7, 1 / 7, 1 / 7]
    )


@pytest.mark.parametrize("broadcast_words", [1, 5, 100])
def test_seen_words_use_counts_and_unseen_words_use_byte_fallback(
    spark, broadcast_words
):
    counts = Counter({f"w{i}": 1 + i // 3 for i in range(30)})
    corpus = " ".join(counts.elements())
    total = counts.total() + 1
    unigram_model = train_language_model(
        documents(spark, [(1, corpus)]), broadcast_words, epochs=0
    )
    char_counts = Counter("".join(f"{word} " for word in counts))

    def expected_probability(word):
        return (
            counts[word]
            or math.prod(
                (char_counts[char] + 1) / (char_counts.total() + 256)
                for char in f"{word} "
            )
        ) / total

    texts = [corpus, corpus, *counts, "w0 w77 w0 w29 w77 zz"]
    actual = compute_likelihoods(spark, unigram_model, texts)
    assert actual == pytest.approx(
        [
            sum(math.log(expected_probability(word)) for word in text.split())
            for text in texts
        ]
    )
    assert actual[0] == actual[1]


def test_empty_corpus_gives_uniform_byte_distribution(spark):
    assert compute_probabilities(
        train_language_model(documents(spark, [])), "ab"
    ) == pytest.approx([256.0**-3])


def test_context_improves_likelihood_on_held_out_documents(spark):
    docs = read_corpus(spark, corpus_dir())
    trained_model, unigram_model = (
        train_language_model(docs.filter("doc_id % 5 > 0"), epochs=epochs)
        for epochs in (1, 0)
    )
    texts = [
        row["text"] for row in read_corpus_table("documents") if row["doc_id"] % 5 == 0
    ]
    log_likelihood_gains = [
        np.log(
            compute_probabilities(trained_model, text)
            / compute_probabilities(unigram_model, text)
        ).sum()
        for text in texts
    ]
    assert np.mean(np.array(log_likelihood_gains) > 0) > 0.8


def test_job_scores_every_token_of_every_document(spark):
    rows = language_model_scores(spark, corpus_dir()).collect()
    token_counts = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_corpus_table("documents")
    }
    assert {row.doc_id: row.n_tokens for row in rows} == token_counts
    assert all(-math.inf < row.pseudo_log_likelihood < 0 for row in rows)
