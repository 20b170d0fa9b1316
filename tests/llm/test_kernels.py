"""Tests comparing executor-side kernels with pure Python reference implementations."""

import os
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokewise.llm import (
    dac,
    encoding,
    minhash,
    patience,
    prefixes,
    tiling,
    verification,
)
from spokewise.llm.fingerprints import Texts, Words, mix64
from tests.llm.corpus import shingles, split_words

deterministic_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
TEXT_FRAGMENTS = [
    *"ab A1.'é語😀\0\t\n\r\x1c\x85\xa0 　",
    "  ",
    "'s",
    "abcdefgh",
    "<|endoftext|>",
]
texts = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
)
small_sequences = st.lists(st.integers(0, 3), max_size=50)


@deterministic_settings
@given(texts)
def test_fingerprints_match_iff_words_match(batch):
    words = Words(Texts(pa.array(["skipped", *batch], pa.string())[1:]))
    expected_words = [word for text in batch for word in split_words(text)]
    assert np.diff(words.offsets).tolist() == [len(split_words(text)) for text in batch]
    pairs = set(zip(expected_words, words.fingerprints))
    assert len(pairs) == len(set(expected_words)) == len(set(words.fingerprints))


@deterministic_settings
@given(texts)
def test_shingle_set_sizes_match_reference(batch):
    words = Words(Texts(pa.array(batch, pa.string()), lower_ascii=True))
    _, offsets = words.shingle_sets(words.offsets[:-1], words.offsets[1:], 2)
    assert np.diff(offsets).tolist() == [len(shingles(text, 2)) for text in batch]


@pytest.fixture(scope="module")
def encoder():
    tokenizer_path = Path(os.environ["TOKENIZER_DIR"], encoding.DEFAULT_TOKENIZER)
    return encoding.build_encoder(tokenizer_path.read_text("utf-8"))


@deterministic_settings
@given(texts)
def test_cached_word_encoder_matches_text_encoder(encoder, batch):
    column = pa.array(batch, pa.string())
    text_encoder = encoding.TextEncoder(encoder.tokenizer)
    assert isinstance(encoder, encoding.CachedWordEncoder)
    np.testing.assert_equal(
        tuple(encoder.tokens(column)), tuple(text_encoder.tokens(column))
    )
    np.testing.assert_equal(
        tuple(encoder.spans(column)), tuple(text_encoder.spans(column))
    )


def test_cache_eviction_preserves_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_REMEMBERED_IDS", 3)
    for text in ["one two three four", "four five one"]:
        assert (
            encoder.tokens(pa.array([text])).ids.tolist()
            == encoder.tokenizer.encode(text).ids
        )


@pytest.mark.parametrize("count", [0, 1, 63, 64, 512, 1025, 20_000])
@pytest.mark.parametrize("bits", [1, 16, 32])
def test_dac_round_trips_values_and_ranges(count, bits):
    rng = np.random.default_rng(count)
    values = (2.0 ** (bits * rng.random(count) ** 2) - 1).round().astype(np.uint32)
    encoded, read_sizes = dac.encode(values), []
    reader = dac.DacReader(
        lambda offset, length: read_sizes.append(length)
        or encoded[offset : offset + length]
    )
    assert reader.between(0, count).tolist() == values.tolist()
    for start, stop in np.sort(rng.integers(0, count + 1, (10, 2))).tolist():
        assert reader.between(start, stop).tolist() == values[start:stop].tolist()
    for index in range(0, count, 7):
        read_sizes.clear()
        assert reader[index] == values[index] and sum(read_sizes) <= 160
    with pytest.raises(IndexError):
        reader[count]


def test_dac_compresses_mostly_small_values():
    values = np.where(np.arange(100_000) % 50, 5, 50_000).astype(np.uint32)
    assert len(dac.optimal_widths(values)) > 1 and len(
        dac.encode(values)
    ) < 5 / 8 * len(values)


def brute_force_tiles(pattern, text, min_match):
    pattern = list(pattern)
    text = list(text)
    tiles = []
    while True:
        longest_match = (0, 0, 0)
        for i, j in np.ndindex(len(pattern), len(text)):
            length = len(os.path.commonprefix([pattern[i:], text[j:]]))
            longest_match = (
                (i, j, length) if length > longest_match[2] else longest_match
            )
        i, j, length = longest_match
        if length < min_match:
            return sorted(tiles)
        tiles.append(longest_match)
        pattern[i : i + length], text[j : j + length] = [-1] * length, [-2] * length


@deterministic_settings
@given(small_sequences, small_sequences, st.integers(1, 4))
def test_greedy_tiling_matches_brute_force(pattern, noise, min_match):
    text = noise[:20] + pattern[9:] + noise[20:] + pattern[:12]
    hashed = (mix64(np.array(tokens, np.uint64)) for tokens in (pattern, text))
    assert tiling.greedy_tiles(*hashed, min_match) == brute_force_tiles(
        pattern, text, min_match
    )


@deterministic_settings
@given(
    st.lists(st.integers(0, 12), max_size=30), st.lists(st.integers(0, 12), max_size=30)
)
def test_aligned_blocks_are_equal_and_in_order(old, new):
    blocks = patience.common_blocks(old, new)
    assert all(old[i : i + length] == new[j : j + length] for i, j, length in blocks)
    for (i, j, length), next_block in pairwise(blocks):
        assert i + length <= next_block.old_start and j + length <= next_block.new_start


@deterministic_settings
@given(st.permutations(range(12)))
def test_distinct_lines_align_as_longest_common_subsequence(permutation):
    lcs_lengths = {}
    for item in permutation:
        lcs_lengths[item] = 1 + max(
            (length for previous, length in lcs_lengths.items() if previous < item),
            default=0,
        )
    aligned_length = sum(
        block.length for block in patience.common_blocks(range(12), permutation)
    )
    assert aligned_length == max(lcs_lengths.values())


def test_patience_diff_anchors_on_unique_lines():
    assert patience.common_blocks("x}}}ab}y", "zab}w}}}") == [(4, 1, 3)]


@pytest.mark.parametrize("percent", [50, 75, 100])
@pytest.mark.parametrize(
    "levels", [(1, 16), (5, 12), (12, 16)], ids=["all", "twos", "threes"]
)
def test_similar_sets_share_signature_with_sufficient_overlap_bound(percent, levels):
    rng = np.random.default_rng(percent)
    for size in [*range(1, 70), *range(120, 140), 3000]:
        tokens = rng.integers(0, 2**63, size).astype(np.uint64)
        frequency_levels = np.sort(rng.integers(*levels, size)).astype(np.uint8)
        min_overlap = -(-percent * size // 100)
        # Worst case: minimum overlap, with all differing tokens near the start.
        membership = np.zeros(size, int)
        membership[rng.permutation(size - min_overlap // 2)[: size - min_overlap]] = 1
        membership *= rng.choice([1, 2], size, p=rng.dirichlet([0.5, 0.5]))
        left, right = (
            dict(
                zip(
                    *prefixes.signatures(
                        tokens[mask], frequency_levels[mask], int(mask.sum()), percent
                    )
                )
            )
            for mask in (membership != 1, membership != 2)
        )
        assert (
            max(min(left[key], right[key]) for key in left.keys() & right.keys())
            >= min_overlap
        )
        assert len(left) <= 30 * size


def test_frequent_tokens_are_indexed_only_in_combinations():
    tokens = mix64(np.arange(1, 201, dtype=np.uint64))
    rare_signatures, frequent_signatures = (
        prefixes.signatures(tokens, np.full(200, level), 200, 75)[0] for level in (1, 8)
    )
    assert set(rare_signatures) == set(tokens[:51]) and not set(
        frequent_signatures
    ) & set(tokens)


def test_tuned_lsh_banding_meets_target_recall_at_threshold():
    banding = minhash.tune_banding(0.75, 0.99)
    assert (
        banding.collision_chance(0.75) >= 0.99 and banding.collision_chance(0.2) < 0.03
    )
    union = mix64(np.arange(1, 160_001, dtype=np.uint64)).reshape(2000, 80)
    left_keys, right_keys = (
        minhash.band_keys(subset.flatten(), 70 * np.arange(2001), banding)
        for subset in (union[:, :70], union[:, 10:])
    )
    assert (left_keys == right_keys).any(axis=1).mean() >= 0.985


@deterministic_settings
@given(small_sequences, st.integers(1, 6))
def test_sliding_minima(values, width):
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert (
        minhash.sliding_minima(np.array(values, np.uint64), width).tolist() == expected
    )


def test_long_path_graph_collapses_to_single_star():
    path = random.Random(0).sample(range(500), 500)
    star_edges = verification.to_star_edges(
        np.array([*pairwise(path), (700, 600), (800, 800)])
    )
    assert star_edges.tolist() == [[node, 0] for node in range(1, 500)] + [[700, 600]]
