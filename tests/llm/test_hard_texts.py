"""Pages, texts and words that once came out wrong: every input is made up for the test."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from stocktrail.llm import bpe, jobs, language, main_text, quality

TEXT = ("<h1>The headline</h1><p>This paragraph is the text that readers came for, and it goes on for a while.</p>"
        "<p>A second one.</p>")
WANTED = "The headline This paragraph is the text that readers came for, and it goes on for a while. A second one."
MENU = "<div class='nav-bar'><a href='/'>Home</a> <a href='/n'>News</a> <a href=/x>More</a></div>"
LIST = "<ul class='qx'><li><a href='/'>Home</a></li><li><a href='/n'>All the news</a></li></ul>"
BELOW = ("<div class='comments'><p>I liked this a lot</p><p>Me too, thank you for this text</p></div>"
         "<div class='copyright'>&copy; 2024 Example</div>")
CLASSES = ["", "has-sidebar", "single comments-open", "cookie-consent", "site-header-fixed", "footer-widgets sidebar",
           "unknown", "no-comments ad"]
UNCLOSED = ["<svg viewBox='0'><path>", "<select><option>One", "<noscript>", "<template>",
            "<svg><svg><text>in</text></svg><text>out</text></svg>"]


def texts_of(spark, pages: list[str]) -> list[str]:
    df = spark.createDataFrame(list(enumerate(pages)), "page_id int, html string")
    return [r.text for r in main_text.extract_texts(df, ["page_id"]).orderBy("page_id").collect()]


def test_outer_classes_do_not_hide_an_article(spark, none):
    pages = []
    for name in CLASSES:
        pages += [f"<html><body class='{name}'>{MENU}<div><article>{TEXT}</article></div>{BELOW}</body></html>",
                  f"<html><body><div class='{name}'>{MENU}<article>{TEXT}</article>{BELOW}</div></body></html>",
                  f"<html><body><div class='{name}'>{LIST}<div class='inner'>{TEXT}</div>{BELOW}</div></body></html>",
                  f"<html><body>{MENU}<article class='{name}'>{TEXT}</article>{BELOW}</body></html>"]
    assert dict(zip(pages, texts_of(spark, pages))) == dict.fromkeys(pages, WANTED)
    assert main_text.extract_texts(none, ["doc_id"], "text").collect() == []


def test_unclosed_elements_do_not_swallow_an_article(spark):
    pages = [f"<html><body>{MENU}{top}<article>{TEXT}</article>{BELOW}</body></html>" for top in UNCLOSED]
    assert dict(zip(pages, texts_of(spark, pages))) == dict.fromkeys(pages, WANTED)


def test_remembered_words_equal_the_tokenizers_library():
    path, rng = jobs.word_tokenizer(), random.Random(4)
    library, encode = Tokenizer.from_file(path), bpe.PieceIds(bpe.Encoder(path))
    pieces = bpe.remembering(encode)
    letters = "aZ!.,?'İıßΣς́̇éקשׁक़ \t1<|>"
    texts = ["GAZİ!", "İ.", "क़!", "a<|endoftext|>!"] + [
        "".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(4000)]
    for text in texts:
        assert encode.add(pieces(text)) == library.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("n", [30, 99, 100, 400])
def test_stop_words_are_judged_alike_at_every_length(spark, n):
    greek = " ".join(f"λέξη{chr(945 + i % 20)}{chr(945 + i // 20)}" for i in range(n))
    words = [f"x{chr(97 + i % 26)}{chr(97 + i // 26)}q" for i in range(n)]
    shouted = " ".join(words[:-6] + ["the", "end", "of", "the", "of", "and"]).upper()
    df = spark.createDataFrame([(1, greek), (2, shouted), (3, " ".join(words))], "doc_id int, text string")
    assert {r.doc_id: r.kept for r in quality.quality_report(df).collect()} == {1: True, 2: True, 3: False}


def test_every_letter_of_a_long_row_counts():
    rows = ["".join(chr(0x4E00 + (i * k) % 900) for i in range(200)) for k in (7, 11)]
    same_ends = [rows[0][:60] + middle + rows[0][-60:] for middle in (rows[0][60:140], rows[1][60:140])]
    assert "".join(language.letter_words(same_ends[0])) == same_ends[0]
    found = [[language.features(w) for w in language.letter_words(text)] for text in same_ends]
    assert found[0] != found[1]


def test_expected_transitions_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(1)
    emission, transition, starts = rng.normal(size=(6, 3)), rng.normal(size=(3, 3)), np.zeros(6, bool)
    starts[[0, 4]] = True
    want, total = np.zeros((3, 3)), 0.0
    for labels in itertools.product(range(3), repeat=6):
        moves = [(a, b) for n, (a, b) in enumerate(zip(labels, labels[1:]), 1) if not starts[n]]
        weight = np.exp(sum(emission[n, k] for n, k in enumerate(labels)) + sum(transition[m] for m in moves))
        total += weight
        for move in moves:
            want[move] += weight
    got = language.expected_transitions(*language.passes(emission, starts, transition), starts)
    assert np.allclose(got, want / total)
