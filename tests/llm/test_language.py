"""Language identification on held-out texts of made up languages."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from brewlake.llm import language

SYLLABLES = {"aa": "ba ke lo mi nu ra si", "bb": "tsch grü pfel eiß dro mik", "cc": "да ви не по ру ски"}


def test_held_out_accuracy_and_odd_texts(documents, prose):
    rows = [(i, prose(i, 30 + i % 50, s), lang, None) for k, (lang, s) in enumerate(SYLLABLES.items())
            for i in range(k * 100, k * 100 + 60)]
    model = language.train(documents(rows).where("doc_id % 2 = 0"), per_language=20)
    odd = [(900, None, None, None), (901, "", "aa", None), (902, "12 !?", "aa", None),
           (903, prose(5, 30000, SYLLABLES["bb"]), "bb", None), (None, prose(6, 9, SYLLABLES["cc"]), "cc", None)]
    found = language.identify(documents(rows + odd), model)
    assert found.where("doc_id < 900 and lang != lang_pred").count() == 0
    assert found.where(~F.col("score").between(0, 1)).count() == 0
    assert [r.lang_pred for r in found.where("doc_id >= 900 or doc_id is null").collect()] == \
        ["und", "und", "und", "bb", "cc"]
    nothing = language.train(documents([]))
    assert {r.lang_pred for r in language.identify(documents(rows[:3]), nothing).collect()} == {"und"}


def test_scores_equal_the_kernel_expansion():
    """The folded matrix gives what ridge regression on the kernel itself gives."""
    texts = ["abc abd", "abx aby", "xyz xyy", "zzy xyx", "abc xyz"]
    labels = ["a", "a", "x", "x", "a"]
    model = language.fit(texts, labels, landmarks=5, ridge=0.1)
    grams = [{t[i:i + n] for n in (1, 2, 3) for i in range(len(t) - n + 1)} for t in texts]
    kernel = np.array([[len(a & b) / np.sqrt(len(a) * len(b)) for b in grams] for a in grams])
    weigh = np.diag([5 / 2 / labels.count(x) for x in labels])
    target = np.array([[x == "a", x == "x"] for x in labels], float)
    dual = np.linalg.solve(weigh @ kernel + 0.1 * np.eye(5), weigh @ target)
    for i, t in enumerate(texts):
        present, _ = model.rows(t)
        assert np.allclose(present @ model.weights / np.sqrt(present.sum()), kernel[i] @ dual, atol=1e-4)


def test_scripts_are_told_apart_and_number_signs_are_no_letters():
    """Texts of random characters of each script."""
    rng = random.Random(3)
    ranges = {"zh": [(0x4E00, 0x5E00)], "ja": [(0x3041, 0x3096), (0x30A1, 0x30F0), (0x4E00, 0x4F00)], "ko": [(0xAC00, 0xB400)]}
    letters = {lang: [chr(c) for a, b in parts for c in range(a, b)] for lang, parts in ranges.items()}
    labelled = [("".join(rng.choices(letters[lang], k=200)), lang) for lang in letters for _ in range(30)]
    model = language.fit([t for t, _ in labelled], [lang for _, lang in labelled])
    assert all(model.predict("".join(rng.choices(letters[lang], k=60)))[0] == lang for lang in letters for _ in range(10))
    assert model.predict("½ ² 12") == ("und", 0.0)
