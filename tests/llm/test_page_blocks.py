"""Blocks of pages with careless markup. All pages are made up for the test."""

import itertools
import time

import numpy as np
import pytest

from sendwave.llm import extraction


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p title=it's>Hello world</p><p>More text isn't lost</p><p>End</p>", ["Hello world", "More text isn't lost", "End"]),
        ('<p title="abc>Hello world</p>', ["Hello world"]),
        ('<p title="a > b" class = \'c\'>Hello</p>', ["Hello"]),
        ("<p>One<p>Two<div>Three</div>", ["One", "Two", "Three"]),
        ("<p>One<table><tr><td>Two<p>Three</table>Four", ["One", "Two", "Three", "Four"]),
    ],
)
def test_blocks_of_careless_markup(page, texts):
    assert [b.text for b in extraction.blocks(page)] == texts


def test_a_new_block_ends_the_paragraph():
    first, second = extraction.blocks('<p class="note">One<p>Two')
    assert ".note" in first.above and ".note" not in second.above


@pytest.mark.parametrize("piece", ["<p>word ", "<div><p>word "])
def test_time_grows_with_the_page(piece):
    def seconds(n):
        begun = time.process_time()
        assert len(extraction.blocks(piece * n)) == n
        return time.process_time() - begun

    seconds(1000)
    assert seconds(20_000) < 40 * max(seconds(2_000), 0.005)


def test_viterbi_finds_the_best_of_all_labellings():
    rng = np.random.default_rng(6)
    for n in range(1, 8):
        weights, moves = rng.normal(size=extraction.N_FEATURES), rng.normal(size=(2, 2))
        rows = [rng.integers(0, extraction.N_FEATURES, 5).tolist() for _ in range(n)]

        def worth(labels):
            own = sum(weights[row].sum() * label for row, label in zip(rows, labels))
            return own + sum(moves[a, b] for a, b in zip(labels, labels[1:]))

        best = max(itertools.product((0, 1), repeat=n), key=worth)
        assert tuple(int(x) for x in extraction.decode(rows, weights.tolist(), moves.tolist())) == best
