import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import random_prose, table, words
from tractmark.llm import queries
from tractmark.llm.language import identify_languages, page_evidence, train_text_model
from tractmark.llm.quality import CoTrainingConfig, score_quality, view_accuracies
from tractmark.llm.quality_features import (
    VIEW_DIMENSIONS,
    extract_features,
    feature_matrix,
)


def reference_language_probabilities(
    samples: dict[str, str], pages: list[tuple]
) -> np.ndarray:
    """Compute language probabilities for (text, declared language, three-label hostname) tuples."""

    def trigrams(text: str) -> list[str]:
        return [text[i : i + 3] for i in range(len(text) - 2)]

    def normalize(weights: np.ndarray) -> np.ndarray:
        return weights / (weights.sum() or 1)

    def text_vote(text: str) -> np.ndarray:
        trigram_counts = [Counter(trigrams(sample)) for sample in samples.values()]
        probs = np.array(
            [
                [c[t] / c.total() + 0.01 / 2**16 for c in trigram_counts]
                for t in trigrams(text)
            ]
        )
        return (
            normalize(np.exp(np.log(probs).sum(axis=0) / len(probs) ** 0.5))
            if text
            else np.zeros(3)
        )

    votes = [text_vote(text) for text, _, _ in pages]
    paths = [
        (*reversed(host.split(".")), page_id)
        for page_id, (_, _, host) in enumerate(pages)
    ]

    def sum_child_votes(node: tuple, exclude: tuple = ()) -> np.ndarray:
        children = {
            path[: len(node) + 1] for path in paths if path[: len(node)] == node
        } - {exclude}
        return sum(
            (
                votes[c[-1]] if c in paths else normalize(sum_child_votes(c))
                for c in children
            ),
            np.zeros(3),
        )

    def prior(node: tuple) -> np.ndarray:
        if len(node) == 1:
            return normalize(
                np.array([8.0 if language == node[0] else 1 for language in samples])
            )
        return normalize(
            sum_child_votes(node[:-1], exclude=node) + 2 * prior(node[:-1])
        )

    counts = np.where(np.eye(3), 9, 0.5)
    for (_, declared, _), vote in zip(pages, votes):
        counts[[declared == language for language in samples]] += vote
    markup = dict(zip(samples, counts / counts.sum(axis=0)))
    likelihoods = (
        (vote if text else 1) * markup.get(declared, 1)
        for (text, declared, _), vote in zip(pages, votes)
    )
    return np.array(
        [
            normalize(likelihood * prior(path))
            for likelihood, path in zip(likelihoods, paths)
        ]
    )


def reference_co_training(
    features: dict, labels: np.ndarray, exchanges: int
) -> np.ndarray:
    """Compute quality scores by co-training on all rows in memory. A label of -1 means unlabelled."""

    def fit(x, y, penalty_x, penalty_y, strength) -> np.ndarray:
        weights = np.zeros(x.shape[1])
        for _ in range(60):
            probs = 1 / (1 + np.exp(-x @ weights))
            gradient = (probs - y) @ x + strength * (
                penalty_x @ weights - penalty_y
            ) @ penalty_x
            hessian = (
                x.T * (probs * (1 - probs)) @ x + strength * penalty_x.T @ penalty_x
            )
            weights -= (
                np.linalg.solve(
                    hessian + 0.01 * np.eye(len(hessian)), gradient + 0.01 * weights
                )
                / 2
            )
        return weights

    labelled = np.flatnonzero(labels >= 0)
    folds = np.array([np.sum(labels[:row] == labels[row]) % 4 for row in labelled])

    def calibrate(held_out_logits: list, all_logits: list) -> tuple:
        x_held_out, x_all = (
            np.column_stack([*cols, np.ones(len(cols[0]))])
            for cols in (held_out_logits, all_logits)
        )
        targets = (labels[labelled] * len(labelled) + 1) / (len(labelled) + 2)
        coefs = fit(x_held_out, targets, np.eye(x_held_out.shape[1])[:-1], 1, 16)
        return x_held_out @ coefs, x_all @ coefs, coefs

    pseudo_labels = {view: (x[:0], 0, 0) for view, x in features.items()}
    for _ in range(exchanges + 1):
        margins, calibrated = {}, {}
        for view, x in features.items():
            train_splits = (labelled[folds != fold] for fold in range(4))
            fold_margins = np.array(
                [
                    x @ fit(x[train], labels[train], *pseudo_labels[view])
                    for train in train_splits
                ]
            )
            margins[view] = fold_margins.mean(axis=0)
            calibrated[view] = calibrate(
                [fold_margins[folds, labelled]], [margins[view]]
            )
        for view, teacher in zip(features, reversed(features)):
            confidence = abs(calibrated[teacher][1])
            signs = np.sign(calibrated[teacher][1])
            is_confident = (
                (labels < 0)
                & (confidence >= np.log(19))
                & (confidence >= -signs * calibrated[view][1])
            )
            slope, intercept = calibrated[view][2]
            target_margins = (signs * np.log(19) - intercept) / np.clip(slope, 0.5, 1)
            below_margin = is_confident & (
                signs * margins[view] < signs * target_margins
            )
            pseudo_labels[view] = (
                features[view][below_margin],
                target_margins[below_margin],
                min(1, len(labelled) / 2 / is_confident.sum()) / 4,
            )
    held_out_logits, all_logits, _ = zip(*calibrated.values())
    return 1 / (1 + np.exp(-calibrate(held_out_logits, all_logits)[1]))


@pytest.fixture(scope="module")
def mostly_good(spark):
    """Synthetic documents. Every tenth is low quality and usually comes from the ``spam`` source."""
    rng, rows = random.Random(7), []
    for doc_id in range(600):
        text = (
            random_prose(rng, 3)
            if doc_id % 10
            else " ".join(word.upper() + "!!" for word in words(rng, 40))
        )
        source = (
            "spam"
            if (doc_id % 10 == 0) != (rng.random() < 0.02)
            else rng.choice(["books", "news"])
        )
        rows.append((doc_id, text, "en", source, len(text)))
    return table(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        rows,
    )


def make_true_labels(spark, n_labelled: int):
    return spark.range(n_labelled).selectExpr(
        "id AS doc_id", "int(id % 10 != 0) AS quality"
    )


def test_identifies_language_of_held_out_documents(spark, data_dir):
    documents = queries.read_table(spark, data_dir, "documents")
    model = train_text_model(documents.where("doc_id % 2 = 0"))
    evidence = documents.where("doc_id % 2 = 1")
    evidence = evidence.selectExpr(
        "lang AS truth", "text", "source AS host", "string(NULL) AS declared"
    )
    predictions = identify_languages(evidence, model, ["truth"])
    assert predictions.selectExpr("avg(int(lang = truth))").first()[0] >= 0.98


def test_falls_back_to_markup_host_and_tld_when_text_is_inconclusive(spark):
    # Synthetic pages and URLs.
    german = "der schnelle fuchs und die katze schlafen"
    english = "the quick fox and the cat are sleeping"
    samples = [
        ("de", german),
        ("en", english),
        ("fr", "le renard et le chat"),
        (None, "x"),
        ("it", None),
    ]
    model = train_text_model(table(spark, "lang string, text string", samples))
    cases = {
        "text beats markup": (
            "https://a.example.com/",
            f'<html lang="fr"><p>{english * 9}',
            "en",
        ),
        "scripts are no text": (None, f"<script>{english * 50}</script>{german}", "de"),
        "the end of a long text counts": (
            None,
            english * 20_000 + german * 40_000,
            "de",
        ),
        "markup": ("https://b.example.com/", "<HTML class=x LANG='FR-ca'>", "fr"),
        "header": (
            "https://c.example.com/",
            '<meta http-equiv="Content-Language" content="fr">',
            "fr",
        ),
        "host": ("http://user@WWW.example.org:80/new", "", "en"),
        "domain": ("https://shop.example.org/", '<html lang="xx">', "en"),
        "suffix": ("https://example.fr/", None, "fr"),
        "tie": ("https://example.test/", None, "de"),
    }
    rows = [(name, url, html) for name, (url, html, _) in cases.items()]
    rows += [(None, "https://www.example.org/", f'<html lang="en">{english}')] * 5
    pages = page_evidence(table(spark, "page_id string, url string, html string", rows))
    actual = identify_languages(pages, model, ["page_id"]).collect()
    assert len(actual) == len(rows)
    assert {row.page_id: row.lang for row in actual} == {None: "en"} | {
        name: cases[name][2] for name in cases
    }
    assert all(
        row.text_lang is None for row in actual if row.page_id in ("host", "suffix")
    )


def test_language_probabilities_match_reference(spark):
    rng = random.Random(5)
    samples = {
        "de": "der hund und die katze",
        "en": "the hound and the cat",
        "fr": "le chien et le chat",
    }
    vocab = " ".join(samples.values()).split()
    hosts = [
        f"{name}.{domain}"
        for name in "ab"
        for domain in ("one.de", "two.de", "one.org", "two.org")
    ]
    texts = (
        " ".join(rng.choices([*vocab[:2], *vocab[5:8], "chat"], k=rng.randint(0, 2)))
        for _ in range(60)
    )
    pages = [
        (text, rng.choice([*samples, "xx", None]), rng.choice(hosts)) for text in texts
    ]
    model = train_text_model(
        table(spark, "lang string, text string", list(samples.items()))
    )
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    evidence = table(
        spark, "page_id long, text string, declared string, host string", rows
    )
    actual = (
        identify_languages(evidence, model, ["page_id"]).orderBy("page_id").toPandas()
    )
    expected = reference_language_probabilities(samples, pages)
    assert actual.probability.to_numpy() == pytest.approx(
        expected.max(axis=1), rel=1e-4
    )
    assert actual.lang.tolist() == [
        list(samples)[index] for index in expected.argmax(axis=1)
    ]


def test_page_evidence_overwrites_existing_columns_and_preserves_nulls(spark):
    rows = [
        (None, None, "x", "x", "x"),
        ("no address", "<html lang=de>Hund", "x", "x", "x"),
    ]
    pages = table(
        spark,
        "url string, html string, text string, declared string, host string",
        rows,
    )
    actual = page_evidence(pages).orderBy("url")
    assert actual.columns == pages.columns
    assert actual.select("text", "declared", "host").collect() == [
        (None, None, None),
        (" Hund", "de", ""),
    ]


def test_preserves_text_after_custom_and_unclosed_elements(spark):
    # Synthetic pages, some with deliberately malformed markup.
    cases = [
        ("a<nav-bar>b</nav-bar>c", "a b c"),
        ("a<style-guide>b</style-guide><script-box>c", "a b c"),
        ("a<nav>b<aside id=x>c<footer/>d", "a b c d"),
        ("a<nav>b<nav>menu</nav>c", "a b c"),
        (
            "a<NAV\nid=x><nav-item>menu</nav-item></nav >b<footer>imprint</footer>c",
            "a b c",
        ),
        ("a<aside>links<aside>more</aside>links</aside>b", "a b"),
        ("a<style>rules</style>b<script src=x>code", "a b"),
        ("<nav>" + "<p>menu" * 50_000 + "</nav>a", "a"),
        ("<nav>a" * 50_000, "a " * 50_000),
    ]
    rows = [(page_id, None, html) for page_id, (html, _) in enumerate(cases)]
    pages = page_evidence(
        table(spark, "page_id long, url string, html string", rows)
    ).orderBy("page_id")
    assert [row.text.split() for row in pages.collect()] == [
        text.split() for _, text in cases
    ]


def test_assigns_language_to_every_page_and_document(spark, data_dir, duck):
    predictions = queries.page_and_document_languages(spark, data_dir)
    expected_counts = duck.sql(
        "SELECT count(*), (SELECT count(*) FROM pages) FROM documents"
    ).fetchall()
    assert (
        predictions.selectExpr("count(doc_id)", "count(page_id)").collect()
        == expected_counts
    )
    assert predictions.selectExpr("avg(int(lang = declared))").first()[0] >= 0.97


def test_predicts_held_out_quality_labels(spark, data_dir):
    documents, labels = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores = score_quality(documents, labels.where("doc_id % 2 = 0"))
    held_out = scores.join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    assert held_out.kept[held_out.quality == 1].mean() >= 0.99
    assert held_out.kept[held_out.quality == 0].mean() <= 0.1
    assert ((held_out.quality_score - held_out.quality) ** 2).mean() < 0.02


def test_co_training_detects_unlabelled_spam_type(spark):
    rng = random.Random(8)

    # Synthetic spam. Both types share a source and layout, but only the first is labelled.
    def make_spam(suffix: str) -> str:
        return " ".join(word + suffix for word in words(rng, 60))

    texts = [(random_prose(rng, 4), "books") for _ in range(200)] + [
        (make_spam("!!"), "spam") for _ in range(80)
    ]
    texts += [(make_spam(".") + " $", "spam") for _ in range(60)]
    texts += [
        (None, None),
        ("", "books"),
        (random_prose(rng, 8_000), "books"),
        (texts[0][0], None),
    ]
    rows = [
        (doc_id, text, None, source, None)
        for doc_id, (text, source) in enumerate(texts)
    ]
    rows += [rows[50], (None, *rows[51][1:])]
    documents = table(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        rows,
    )
    label_rows = [(doc_id, 1) for doc_id in range(100, 200)] + [
        (doc_id, 0) for doc_id in range(200, 280)
    ]
    labels = table(
        spark,
        "doc_id long, quality int",
        [*label_rows, (60, None), (61, 0), (61, 1), (None, 0)],
    )

    baseline = score_quality(
        documents, labels, settings=CoTrainingConfig(exchanges=0)
    ).toPandas()
    co_trained = score_quality(documents, labels).toPandas()
    before, after = (
        pdf.content_score[pdf.doc_id.between(280, 339)].mean()
        for pdf in (baseline, co_trained)
    )
    assert before > 0.5 > 0.1 > after
    assert len(co_trained) == len(rows)
    assert set(co_trained.doc_id[~co_trained.kept]) == set(range(200, 342))


def test_quality_scores_match_reference_co_training(spark, workspace, mostly_good):
    feature_table = (
        extract_features(mostly_good, workspace)
        .orderBy(F.pmod(F.xxhash64("doc"), 2**62))
        .toArrow()
    )
    ids = feature_table.flatten()["doc.doc_id"].to_numpy()
    features = {view: feature_matrix(feature_table, view) for view in VIEW_DIMENSIONS}
    expected = reference_co_training(
        features, np.where(ids < 200, ids % 10 != 0, -1), exchanges=2
    )
    actual = score_quality(
        mostly_good,
        make_true_labels(spark, 200),
        settings=CoTrainingConfig(exchanges=2),
    )
    scores = actual.toArrow().sort_by("doc_id")["quality_score"].to_numpy()
    assert scores[ids] == pytest.approx(expected, rel=0.01)


def test_label_limit_preserves_minority_class(spark, mostly_good):
    labels = make_true_labels(spark, 600).where("quality = 1 OR doc_id < 30")
    typical_docs = mostly_good.where("(doc_id % 10 = 0) = (source = 'spam')")
    scores = score_quality(
        typical_docs, labels, settings=CoTrainingConfig(exchanges=1, max_labelled=20)
    )
    assert {(row.doc_id % 10 == 0, row.kept) for row in scores.collect()} == {
        (True, False),
        (False, True),
    }


def test_single_class_raises_and_empty_labels_score_at_threshold(spark, mostly_good):
    with pytest.raises(ValueError, match="has the quality 0"):
        score_quality(mostly_good, make_true_labels(spark, 600).where("quality = 0"))
    untrained_scores = score_quality(
        mostly_good, make_true_labels(spark, 0), settings=CoTrainingConfig(exchanges=1)
    )
    assert untrained_scores.select("quality_score", "kept").distinct().collect() == [
        (0.5, True)
    ]


def test_metadata_view_learns_independently_of_text(spark, workspace, mostly_good):
    def collect_metadata(df) -> dict:
        return dict(
            extract_features(df, workspace).select("doc.doc_id", "metadata").collect()
        )

    assert collect_metadata(mostly_good) == collect_metadata(
        mostly_good.withColumn("text", F.lit("other"))
    )
    before, after = view_accuracies(
        mostly_good, make_true_labels(spark, 300), CoTrainingConfig(exchanges=1)
    )
    assert before["content"] == after["content"] == 1 > after["metadata"] > 0.95
