import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from batchwright.llm.arrays import unique_with_inverse
from batchwright.llm.elias_fano import EliasFano, PackedInts

NUMBERS = st.integers(0, 40) | st.integers(0, 10**5) | st.integers(0, 2**60)


@given(st.lists(st.integers(-(2**61), 2**61) | st.integers(-3, 3), max_size=200))
def test_packed_integers_round_trip(values):
    packed = PackedInts(PackedInts.encode(np.array(values, np.int64)))
    assert packed[np.arange(len(values))].tolist() == values


@given(st.lists(NUMBERS, min_size=1, max_size=300), st.lists(NUMBERS, max_size=30))
def test_access_and_successor_match_sorted_array(numbers, extra_targets):
    values = np.sort(numbers)
    targets = np.array([*numbers, *extra_targets])
    sequence = EliasFano(EliasFano.encode(values))
    indices, is_equal = sequence.successor(targets)
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_equal.tolist() == np.isin(targets, values).tolist()
    assert sequence.decode().tolist() == values.tolist()

    # A single lookup searches the high bits, whereas a batch of lookups scans them.
    assert sequence.successor(targets[-1:])[0] == indices[-1]
    assert sequence[np.array([len(values) // 2])] == values[len(values) // 2]


@given(st.lists(NUMBERS, max_size=50))
def test_unique_with_inverse_matches_numpy(numbers):
    values = np.array(numbers, np.int64)
    expected = np.unique(values, return_inverse=True)
    assert all(map(np.array_equal, unique_with_inverse(values), expected))


def test_bits_per_value_are_within_two_of_log_mean_gap():
    values = np.sort(np.random.default_rng(0).integers(0, 100_000 * 1024, 100_000))
    assert 64 * len(EliasFano.encode(values)) / len(values) < 10 + 2.01
