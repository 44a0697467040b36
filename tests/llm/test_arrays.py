import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm import arrays, words
from candlemill.llm.corpus import slice_by_size
from tests.llm import brute_force

BATCHES = st.lists(st.text("ab \n\té\x00", max_size=30), max_size=6)
hypothesis_settings = settings(deadline=None, database=None)


def make_text_batch(strings):
    """A batch as tasks get it: a slice of a longer array."""
    return arrays.from_binary_array(
        pa.array([b"before", *map(str.encode, strings), b"after"])[1:-1]
    )


@hypothesis_settings
@given(BATCHES)
def test_words_never_cross_texts(strings):
    texts = make_text_batch(strings)
    starts, ends, bounds = words.split_on_whitespace(texts)
    found = [texts.units[a:b].tobytes().decode() for a, b in zip(starts, ends)]
    assert [found[a:b] for a, b in zip(bounds, bounds[1:])] == list(
        map(brute_force.split, strings)
    )


@hypothesis_settings
@given(BATCHES)
def test_shingles_get_one_number_exactly_if_they_are_equal(strings):
    texts = make_text_batch(strings)
    rows, numbers = words.build_shingle_sets(texts, words.split_on_whitespace(texts), 3)
    found = [set(numbers[rows == row]) for row in range(len(strings))]
    expected = [
        brute_force.shingle_set(brute_force.split(string), 3) for string in strings
    ]
    assert [len(a & b) for a in found for b in found] == [
        len(a & b) for a in expected for b in expected
    ]


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(-5, 20)), max_size=6))
def test_cover_of_overlapping_and_empty_ranges(spans):
    starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
    expected = [any(a <= place < b for a, b in spans) for place in range(20)]
    assert arrays.covered(20, starts, ends).tolist() == expected


@hypothesis_settings
@given(
    st.lists(st.lists(st.integers(0, 3), max_size=15), max_size=4), st.integers(1, 5)
)
def test_every_window_chooses_its_leftmost_lowest_anchor(texts, anchor):
    window = 5
    bounds = arrays.lengths_to_bounds([len(text) for text in texts])
    values = np.array([value for text in texts for value in text], np.uint64)
    positions, (starts, ends, _) = arrays.winnow(values << 32, bounds, window, anchor)
    assert {
        start: at for at, a, b in zip(positions, starts, ends) for start in range(a, b)
    } == {
        start: start + values[start : start + window - anchor + 1].argmin()
        for first, end in zip(bounds, bounds[1:])
        for start in range(first, end - window + 1)
    }


def test_a_hash_depends_on_the_content_and_not_on_the_place():
    units = np.tile(np.array([7, 0, 0, 9], np.uint8), 1000)
    hashes = arrays.SpanHasher(units)(
        np.array([0, 3000, 0, 1, 1]), np.array([3, 3003, 2, 2, 3])
    )
    assert hashes[0] == hashes[1] and len(set(hashes)) == 4


def test_slices_hold_every_row_once_even_an_oversized_one():
    cuts = slice_by_size(np.array([4, 4, 4, 50, 0, 1]), 10)
    assert [(cut.start, cut.stop) for cut in cuts] == [(0, 3), (3, 4), (4, 6)]
    assert not list(slice_by_size(np.array([], np.int64), 10))
