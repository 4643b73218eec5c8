"""Labels of lines within one text, and training on texts of very different length."""

from __future__ import annotations

import random

import numpy as np

from feedpulse.llm import line_quality

WORDS = [a + b for a in "ba do ki lu ne po ra su ti vo".split() for b in "n r s t la mi".split()]


def article(lines: int) -> str:
    return "\n".join(". ".join(" ".join(random.choices(WORDS, k=9)) for _ in range(2)) + "."
                     for _ in range(lines))


def menu(lines: int) -> str:
    return "\n".join(" | ".join(random.choices(WORDS, k=6)) for _ in range(lines))


def trained(texts: list[str], good: int) -> line_quality.LineModel:
    return line_quality.train([line_quality.describe(t) for t in texts],
                              np.arange(len(texts)) < good)


def test_articles_between_menus_get_both_labels():
    random.seed(5)
    model = trained([article(8) for _ in range(60)] + [menu(8) for _ in range(60)], 60)
    for _ in range(20):
        lines = line_quality.describe("\n".join([menu(5), article(9), menu(4)]))
        assert model.content(lines.features).tolist() == [False] * 5 + [True] * 9 + [False] * 4


def test_long_texts_are_trained_in_pieces():
    random.seed(6)
    model = trained([article(5) for _ in range(30)] + [menu(5000)] + [menu(5) for _ in range(30)], 30)
    assert model.content(line_quality.describe(article(6)).features).all()
    assert not model.content(line_quality.describe(menu(6)).features).any()


def test_training_with_one_kind_of_document_only():
    assert trained([article(3)], 1).content(line_quality.describe(article(3)).features).all()
    assert line_quality.spliced([], [np.zeros((2, line_quality.WIDTH))]) == []
