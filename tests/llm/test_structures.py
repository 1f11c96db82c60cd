"""The structures that run inside tasks, against brute force."""

from bisect import bisect_left
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from raincheck.llm import parcels
from raincheck.llm.arrays import (
    rebatch_by_size,
    flatten,
    lengths_to_offsets,
    sort_order,
)
from raincheck.llm.structures.alignment import GAP, MATCH, MISMATCH, align
from raincheck.llm.structures.bk_tree import BKTree
from raincheck.llm.structures.elias_fano import EliasFano
from raincheck.llm.structures.rans import RansCodec, normalize_frequencies
from raincheck.llm.structures.string_merge import front_code, merge_runs
from raincheck.llm.words import (
    CachedEncoder,
    find_words,
    hash_words,
    is_space,
    unicode_words,
)

LONGS = st.integers(-(2**63), 2**63 - 1) | st.integers(-2, 2)
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(st.lists(st.tuples(LONGS, LONGS, LONGS)))
def test_sort_order_is_the_stable_order_of_any_longs(rows):
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    assert sort_order(*columns).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )


@no_deadline
@given(st.lists(st.lists(st.binary(max_size=40))), st.integers(1, 200))
def test_chunks_keep_every_row_in_order(batches, size):
    regrouped = rebatch_by_size(
        (pa.record_batch({"text": pa.array(rows, pa.binary())}) for rows in batches),
        size,
    )
    assert [text for chunk in regrouped for text in chunk["text"].to_pylist()] == sum(
        batches, []
    )


@no_deadline
@given(st.lists(st.text("ab\0 \n\x1cé", max_size=30)))
def test_words_are_found_per_text_and_hashed_by_all_their_bytes(texts):
    data, offsets = flatten(pa.array(texts, pa.string()))
    words, bounds = find_words(data, offsets, ~is_space(data))
    found = words.to_pylist()
    assert [found[a:b] for a, b in zip(bounds, bounds[1:])] == [
        text.encode().split() for text in texts
    ]
    hashes = hash_words(words).tolist()
    assert len(set(hashes)) == len(set(found)) == len(set(zip(found, hashes)))


@no_deadline
@given(st.lists(st.text("a7 _é\u0301«—я،東京の、。🙂𠀀", max_size=20)))
def test_words_of_any_script_are_those_that_a_pattern_finds(texts):
    words, bounds = unicode_words(pa.array(texts, pa.string()))
    found = [word.decode() for word in words.to_pylist()]
    pattern = regex.compile(r"[\pL\pM\pN](?:(?!\p{Ideographic})[\pL\pM\pN])*")
    assert [found[a:b] for a, b in zip(bounds, bounds[1:])] == list(
        map(pattern.findall, texts)
    )


def test_a_full_word_cache_forgets_its_newest_words_and_stays_right(monkeypatch):
    monkeypatch.setattr("raincheck.llm.words._CACHE_BYTES", 300)
    asked = []
    encoder = CachedEncoder(lambda word: asked.append(word) or [len(word)])
    for _ in range(2):
        assert encoder.encode(pa.array(["a bb ccc dddd bb"]))[0].tolist() == [
            1,
            3,
            4,
            5,
            3,
        ]
    assert asked == ["a", " bb", " ccc", " dddd", " ccc", " dddd"]


@no_deadline
@given(st.lists(LONGS) | st.lists(LONGS, min_size=100))
def test_parcels_deliver_each_value_to_its_destination(numbers):
    values = np.array(numbers, np.int64)
    for destination, parcel in zip(*parcels.scatter(values % 3, values)):
        assert parcels.unpack(parcel, np.int64).tolist() == [
            n for n in numbers if n % 3 == destination
        ]


@pytest.mark.parametrize("radius", [0, 3, 7])
def test_bk_tree_finds_exactly_the_pairs_within_the_radius(radius):
    chance = np.random.default_rng(radius)
    crowded = chance.integers(0, 2**14, 500)
    scattered = chance.integers(-(2**63), 2**63 - 1, 300)
    values = np.unique(np.concatenate([crowded, scattered, [0, -1]]))
    probes = chance.permutation(values)[:600] ^ 1
    found = [
        pair
        for batch in BKTree.build(values).search(probes, radius)
        for pair in zip(*batch)
    ]
    distances = np.bitwise_count((probes[:, None] ^ values).view(np.uint64))
    assert sorted(found) == list(zip(*np.nonzero(distances <= radius)))


def test_bk_tree_children_are_keyed_by_their_distance_to_the_parent():
    tree = BKTree.build(np.array([0b0000, 0b0001, 0b0011, 0b0010, 0b1100]))
    assert [divmod(edge, 65) for edge in tree.edges[1:].tolist()] == [
        (0, 1),
        (0, 2),
        (1, 2),
        (2, 4),
    ]


@no_deadline
@given(
    st.lists(
        st.lists(st.text("\0ab", min_size=5, max_size=5), min_size=1),
        min_size=1,
        max_size=9,
    )
)
def test_loser_tree_merges_front_coded_runs_and_their_common_prefixes(texts):
    runs = [sorted(text.encode() for text in run) for run in texts]
    strings = sum(runs, [])
    bounds = lengths_to_offsets(list(map(len, runs)))
    shared, tails = front_code(
        np.frombuffer(b"".join(strings), np.uint8).reshape(-1, 5), bounds
    )
    order, common = merge_runs(bounds, shared, tails.tobytes(), 5)
    merged = [strings[place] for place in order]
    assert sorted(order) == list(range(len(strings))) and merged == sorted(strings)
    assert common.tolist() == [
        len(commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]


@no_deadline
@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=20)
)
def test_alignment_scores_as_the_full_table_does(item, passage):
    table = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, word in enumerate(item):
        for j, other in enumerate(passage):
            diagonal = table[i, j] + (MATCH if word == other else MISMATCH)
            table[i + 1, j + 1] = max(
                0, diagonal, table[i, j + 1] + GAP, table[i + 1, j] + GAP
            )
    best = align(np.array(item), np.array(passage))
    assert (
        best.score
        == table.max()
        == align(np.array(item), np.array(passage[best.start : best.stop])).score
    )


@pytest.mark.parametrize(
    "count, largest_gap",
    [(1, 1), (5, 2**50), (8192, 3), (8193, 2), (30_000, 10**6), (20_000, 1)],
)
def test_elias_fano_gives_values_and_successors(count, largest_gap):
    chance = np.random.default_rng(count)
    values = np.cumsum(chance.integers(0, largest_gap, count))
    coded = EliasFano.encode(values)
    assert coded.take(np.arange(count)).tolist() == values.tolist()
    targets = np.sort(np.concatenate([values, chance.integers(0, values[-1] + 1, 500)]))
    places, found = coded.successors(targets)
    plain = values.tolist()
    assert places.tolist() == [
        bisect_left(plain, target) for target in targets.tolist()
    ]
    assert (found == values[places]).all()
    assert (
        8 * len(coded.low + coded.high)
        <= count * (3 + int(largest_gap).bit_length()) + 100
    )


@pytest.mark.parametrize(
    "count, spread", [(1, 5), (1023, 1), (1025, 5), (300_000, 40_000)]
)
def test_rans_decodes_any_stretch_and_comes_close_to_the_entropy(count, spread):
    symbols = np.random.default_rng(count).zipf(1.3, count) % spread
    counts = np.bincount(symbols)
    coder = RansCodec(normalize_frequencies(counts))
    coded = coder.encode(symbols)
    for start, stop in (0, count), (count // 3, count // 2 + 1), (count - 1, count):
        assert (coder.decode(coded, start, stop) == symbols[start:stop]).all()
    assert 32 * len(coded.words) <= 1.02 * -np.log2(counts[symbols] / count).sum() + 32


def test_rans_needs_no_word_before_a_checkpoint():
    symbols = np.random.default_rng(0).integers(0, 99, 50_000)
    coder = RansCodec(normalize_frequencies(np.bincount(symbols)))
    coded = coder.encode(symbols)
    coded.words[: coded.places[-1]] = 0
    assert (coder.decode(coded, 45_000, 50_000) == symbols[45_000:]).all()
