import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from barloom.llm.additive_model import BINS, fit_additive_model
from barloom.llm.quality import filter_by_quality, quality_score, train_quality_model
from barloom.llm.text_features import FEATURES, extract_text_features
from tests.llm.support import DOCS_SCHEMA, prose, collect_rows

LABELS_SCHEMA = "doc_id long, quality int"


def train_and_evaluate(label_fn, **options):
    features = np.random.default_rng(0).normal(size=(6000, 4))
    labels = label_fn(*features.T).astype(float)
    model = fit_additive_model(features[:4000], labels[:4000], **options)
    return (
        (model.probabilities(features[4000:]) >= 0.5) == labels[4000:]
    ).mean(), model


def test_single_feature_term_learns_non_monotonic_effect():
    assert train_and_evaluate(lambda a, b, c, d: abs(b) < 0.7, pairs=0)[0] > 0.97


def test_scores_match_row_by_row_table_lookups():
    _, model = train_and_evaluate(lambda a, b, c, d: a * b > c)
    rows = np.random.default_rng(1).normal(scale=2, size=(200, 4))
    expected = []
    for row in rows:
        bins, log_odds = [
            sum(edge < value for edge in edges)
            for edges, value in zip(model.edges, row)
        ], model.intercept
        for term, table in model.tables.items():
            log_odds += table[
                tuple(bins[feature] * len(table) // BINS for feature in term)
            ]
        expected.append(1 / (1 + math.exp(-log_odds)))
    assert (
        model.probabilities(rows) == pytest.approx(expected, abs=1e-12)
        and max(map(len, model.tables)) == 2
    )


def test_learning_an_interaction_requires_a_pairwise_term():
    def xor_label(a, b, c, d):
        return (b > 0) != (d > 0)

    accuracy, model = train_and_evaluate(xor_label, pairs=1)
    assert accuracy > 0.9 and list(model.tables)[-1] == (1, 3)
    assert train_and_evaluate(xor_label, pairs=0)[0] < 0.6


def test_features_match_hand_computed_values():
    features = dict(
        zip(
            FEATURES,
            extract_text_features(pa.array(["Go go go.\nSTOP!! 12 # #\nGo go go."]))[0],
        )
    )
    expected = {
        "log_words": np.log(11),
        "distinct_words": 0.6,
        "distinct_lines": 2 / 3,
        "finished_lines": 2 / 3,
        "digit_words": 0.1,
        "symbol_words": 0.2,
        "capitals_words": 0.1,
        "stutter_words": 0.1,
        "worst_symbol_stretch": 2,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def test_features_are_independent_of_other_texts_in_batch():
    texts = [
        "same same",
        "same",
        None,
        "",
        "\n",
        "A!! B!!",
        "汉字",
        "x" * 5000,
        prose(random.Random(0), 300),
        "",
    ]
    batch_features = extract_text_features(pa.array(texts))
    assert np.array_equal(
        batch_features,
        np.concatenate(
            [extract_text_features(pa.array([text], pa.string())) for text in texts]
        ),
    )
    assert np.isfinite(batch_features).all() and not batch_features[2:4].any()


def test_filters_out_noisy_documents_regardless_of_noise_position(spark):
    rng = random.Random(1)

    def make_text(doc_id):
        # Synthetic prose, deliberately corrupted for this test.
        words = prose(rng, rng.randint(40, 200)).split()
        noise = {
            0: "### ".join(words),
            1: " ".join(words).upper(),
            2: " ".join(words[:1] * 60),
        }
        return f"{prose(rng, rng.choice([20, 300, 3000]))} {noise.get(doc_id % 10, '')}"

    rows = [(doc_id, make_text(doc_id)) for doc_id in range(700)]
    edge_cases = [
        (700, None),
        (701, ""),
        (None, rows[5][1]),
        rows[5],
        (702, prose(rng, 150_000)),
    ]
    docs = spark.createDataFrame(rows + edge_cases, DOCS_SCHEMA).withColumns(
        {"target": lit("x"), "quality": lit("y")}
    )
    labels = [(n, int(n % 10 > 2)) for n in range(500)] + [
        (5, 1),
        (6, None),
        (None, 0),
        (7, 9),
        (9999, 0),
        (700, 0),
    ]
    model = train_quality_model(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), training_rows=450
    )

    filtered_df = filter_by_quality(docs, model, 0.7)
    ids = [row.doc_id for row in filtered_df.collect()]
    assert (
        filtered_df.columns == docs.columns
        and ids.count(5) == 2
        and None in ids
        and 702 in ids
    )
    assert sum((n in ids) == (n % 10 > 2) for n in range(500, 700)) >= 196
    (null_score,), (empty_score,) = collect_rows(
        docs.where("doc_id IN (700, 701)").select(quality_score("text", model))
    )
    assert 0 <= null_score == empty_score <= 1


def test_score_defaults_to_one_half_without_training_data(spark):
    docs = spark.createDataFrame([(1, "text")], DOCS_SCHEMA)
    labels = spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
    for model in (
        train_quality_model(docs, labels.limit(0)),
        train_quality_model(docs.limit(0), labels),
    ):
        assert collect_rows(docs.select(quality_score("text", model))) == [(0.5,)]
    assert filter_by_quality(docs.limit(0), model, 0.5).isEmpty()
