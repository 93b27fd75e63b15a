"""Languages of words and texts, from invented vocabularies."""

import random

import numpy as np
import pytest

from salesfact.llm import languages
from salesfact.llm.languages import Labeller, fit, label_languages, train

STEMS = {"aa": "kat lopi mura sato neki", "bb": "grüns tschorf wälb krenst ploch",
         "cc": "étoile çavoir méandre août élèvent"}


def invented(chance: random.Random, language: str, words: int) -> str:
    """Words of an invented language: two of its stems, joined."""
    stems = STEMS[language].split()
    return " ".join(chance.choice(stems) + chance.choice(stems) for _ in range(words))


@pytest.fixture(scope="module")
def model():
    chance = random.Random(3)
    return fit([(language, invented(chance, language, 12)) for language in STEMS for _ in range(60)])


def test_switches_inside_a_text_are_found(model):
    chance = random.Random(5)
    text = " ".join([invented(chance, "aa", 20), "... 12 ,", invented(chance, "cc", 30)])
    expected, passages = Labeller(model).label([None, text])[1]
    assert [(model.languages[n], words) for n, _, words in passages] in (
        [("aa", 20 + k), ("cc", 33 - k)] for k in range(4))
    assert expected.round(1).tolist() == [20, 0, 30]


def test_marginals_equal_one_long_forward_backward(model, monkeypatch):
    monkeypatch.setattr(languages, "CHUNK_WORDS", 128)
    chance = random.Random(7)
    texts = [" ".join(invented(chance, chance.choice(list(STEMS)), 9) for _ in range(n)) for n in (40, 0, 1, 17)]
    for text, (expected, passages) in zip(texts, Labeller(model).label(texts)):
        words = text.split()
        if not words:
            assert not expected.any() and not passages
            continue
        likely = languages._likely(model.word_scores(words))
        ahead = [model.first * likely[0]]
        for now in likely[1:]:
            ahead.append(ahead[-1] / ahead[-1].sum() @ model.move * now)
        back = [np.ones(3)]
        for now in likely[:0:-1]:
            back.append(model.move @ (now * back[-1] / back[-1].sum()))
        share = np.array(ahead) * np.array(back[::-1])
        share /= share.sum(1, keepdims=True)
        assert np.allclose(share.sum(0), expected, atol=1e-4)
        assert sum(n for _, _, n in passages) == len(words)


def test_language_of_documents(spark, odd_documents, no_documents):
    chance = random.Random(9)
    rows = [(n, invented(chance, language, chance.randint(3, 80)), language)
            for n in range(600) for language in [chance.choice(list(STEMS))]]
    documents = spark.createDataFrame(rows + [(600, None, "aa"), (601, "", None), (None, "kat", "aa")],
                                      "doc_id long, text string, lang string")
    learned = train(documents)
    found = {row.doc_id: row for row in label_languages(documents, learned).collect()}
    kept = {row.doc_id for row in documents.where(languages.held_out()).collect()}
    assert 100 < len(kept) < 200
    assert all(found[n].lang_pred == language for n, _, language in rows if n in kept)
    assert (found[600].lang_pred, found[600].score, found[601].passages) == ("und", 0.0, [])
    assert len(found) == 603
    odd = label_languages(odd_documents, learned).collect()
    assert len(odd) == odd_documents.count() and all(0 <= row.score <= 1 for row in odd)
    assert train(documents.where("doc_id > 600")) is None
    assert {r.lang_pred for r in label_languages(odd_documents, None).collect()} == {"und"}
    assert label_languages(no_documents, learned).count() == 0
