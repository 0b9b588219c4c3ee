"""The language classifier trains only on the training fold and predicts from the full text."""

import zlib
from dataclasses import replace

import numpy as np
import pytest

from crowdsift.llm.jobs import predicted_languages
from crowdsift.llm.language_id import (
    WINDOW_BYTES,
    identify_languages,
    train_language_model,
)
from tests.llm.support import make_doc, documents, generate_prose, table
from tests.support import add_files, assert_rows_equal, values

# Labels are skewed towards one language, as in a real corpus.
LABELS = ["en"] * 7 + ["de", "es", "ru"]
ROWS = [
    make_doc(i, generate_prose(i, 10 + i % 90, lang), lang=lang)
    for i, lang in enumerate(LABELS * 50)
]


@pytest.fixture(scope="module")
def network(spark):
    return train_language_model(documents(spark, ROWS), sample_size=120, steps=300)


def test_held_out_rows_are_predicted_without_label_leakage(spark, tmp_path):
    held_out = [zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2 for row in ROWS]
    mislabelled_rows = [
        row | {"lang": "xx"} if held_out[row["doc_id"]] else row for row in ROWS
    ]
    predictions, mislabelled_predictions = (
        predicted_languages(
            spark, add_files(tmp_path / name, documents=table(rows))
        ).toArrow()
        for name, rows in (("true", ROWS), ("misleading", mislabelled_rows[::-1]))
    )
    assert_rows_equal(predictions, mislabelled_predictions)
    predictions = predictions.sort_by("doc_id").to_pandas()
    assert (
        predictions.held_out.tolist() == held_out
        and predictions.score.between(0.25, 1).all()
    )
    assert (predictions.lang_pred == LABELS * 50)[predictions.held_out].mean() >= 0.98


def test_scores_full_text_and_marks_non_alphabetic_text_undetermined(spark, network):
    mostly_spanish = f"{generate_prose(1, 2_000)} {generate_prose(2, 6_000, 'es')}"
    texts = [
        mostly_spanish,
        generate_prose(3, 20, "de").upper(),
        None,
        "",
        "12 + 3 = 15 😀",
    ]
    predictions_df = identify_languages(documents(spark, texts), network)
    actual = values(predictions_df, "doc_id", "lang_pred", "score")
    assert [lang for _, lang, _ in actual] == ["es", "de", "und", "und", "und"]
    assert [score for *_, score in actual] == pytest.approx(
        [0.75, 1, 0, 0, 0], abs=0.08
    )


def test_language_is_undetermined_without_training_labels(spark):
    docs = documents(spark, [make_doc(1, generate_prose(1), lang=None)])
    assert values(
        identify_languages(docs, train_language_model(docs)), "lang_pred"
    ) == ["und"]


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(0)
    windows = rng.integers(256, size=(6, WINDOW_BYTES))
    labels = rng.integers(4, size=6)
    param_names = network.gradients(windows, labels)
    network_f64 = replace(
        network, **{name: getattr(network, name).astype(float) for name in param_names}
    )

    def compute_loss(name, delta):
        perturbed = replace(network_f64, **{name: getattr(network_f64, name) + delta})
        return -np.log(perturbed.probabilities(windows)[np.arange(6), labels]).mean()

    for name, gradient in network_f64.gradients(windows, labels).items():
        step = (
            1e-7 * rng.normal(size=gradient.shape) * (getattr(network_f64, name) != 0)
        )
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert central_difference == pytest.approx(np.sum(gradient * step), rel=1e-4)
