import zlib
from collections import Counter

import numpy as np

from carefold.llm import language_id
from carefold.llm.byte_convnet import ByteConvNet
from carefold.llm.queries import predicted_languages, read_table
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, generate_prose


def generate_greek_prose(seed, n_words):
    return generate_prose(seed, n_words).translate(
        str.maketrans("saebocidumn", "σαεβοκιδυμν")
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteConvNet(3, (1, 3), 4, rng)
    network.filters = [kernel.astype(np.float64) for kernel in network.filters]
    network.dense, network.bias = network.dense.astype(np.float64), np.zeros(3)
    windows = rng.integers(5, size=(9, 6))
    labels = rng.integers(3, size=6)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for weights, gradient in zip(
        network.parameters(), network.gradients(windows, labels)
    ):
        delta = rng.normal(size=weights.shape) * 1e-7
        base_loss = compute_loss()
        weights += delta
        assert np.isclose(
            compute_loss() - base_loss, (gradient * delta).sum(), rtol=1e-3, atol=1e-14
        )


def test_held_out_accuracy(spark, sample):
    predictions_df = predicted_languages(spark, sample).join(
        read_table(spark, sample), "doc_id"
    )
    rows = predictions_df.select(
        "doc_id", "held_out", "lang", "lang_pred", "score"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) >= 0.98


def test_held_out_labels_do_not_leak_into_training(spark, folder_of):
    def collect_predictions(held_out_label):
        rows = [
            (
                (n, generate_prose(n, 20), "la")
                if n % 2
                else (n, generate_greek_prose(n, 20), "el")
            )
            for n in range(60)
        ]
        held_out_ids = {n for n in range(60) if zlib.crc32(b"%d" % n) % 4 == 2}
        rows = [
            (n, text, held_out_label if n in held_out_ids else lang)
            for n, text, lang in rows
        ]
        return collect_multiset(predicted_languages(spark, folder_of(rows)))

    assert collect_predictions("xx") == collect_predictions(None)


def test_uses_full_text_and_marks_texts_without_letters_undetermined(docs_of):
    training_rows = [(0, generate_prose(n, 30), "la") for n in range(30)] + [
        (0, generate_greek_prose(1, 99), "el")
    ] * 50
    model = language_id.train(
        docs_of([*training_rows, (1, "123", "xx"), (2, "abc", None)]), steps=60
    )
    assert model.languages == ("el", "la")

    rows = [
        (1, f"{generate_prose(1, 2000)} {generate_greek_prose(2, 200_000)}"),
        (2, "12 + 3 😀"),
        (3, "α"),
        *EDGE_CASE_ROWS,
    ]
    result_df = language_id.identify(docs_of(rows), model)
    assert collect_multiset(
        result_df.filter("doc_id < 9"), "doc_id", "lang_pred"
    ) == Counter([(1, "el"), (2, "und"), (3, "el")])
    undetermined = Counter((doc_id, 0.0) for doc_id in (2, 9001, 9002, 9003, None))
    assert (
        collect_multiset(result_df.filter("lang_pred = 'und'"), "doc_id", "score")
        == undetermined
    )
    assert result_df.count() == len(rows)


def test_predicts_undetermined_without_training_labels(spark, folder_of):
    result_df = predicted_languages(spark, folder_of([(1, "some text", None)]))
    assert collect_multiset(result_df, "lang_pred", "score") == {("und", 0.0): 1}
