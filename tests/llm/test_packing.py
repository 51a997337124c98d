from itertools import chain

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.packing import (
    pack_deltas,
    pack_fixed_width,
    unpack_deltas,
    unpack_fixed_width,
)


def nested_lists_of(elements):
    return st.lists(st.lists(elements, min_size=1), min_size=1)


def flatten_with_offsets(lists, dtype):
    return np.array([*chain(*lists)], dtype), np.cumsum([0, *map(len, lists)])


@settings(deadline=None, database=None)
@given(nested_lists_of(st.integers(-(2**63), 2**63 - 1)))
def test_delta_encoding_round_trips_for_any_slice(lists):
    packed = pack_deltas(*flatten_with_offsets(lists, np.int64))
    for selection in slice(None), slice(1, None), slice(None, None, -2), slice(0):
        assert unpack_deltas(packed[selection]).tolist() == [*chain(*lists[selection])]


@settings(deadline=None, database=None)
@given(st.integers(1, 8), st.data())
def test_fixed_width_encoding_round_trips_for_any_slice(width, data):
    lists = data.draw(nested_lists_of(st.integers(0, 256**width - 1)))
    packed = pack_fixed_width(*flatten_with_offsets(lists, np.uint64), width)
    assert [len(blob) for blob in packed.to_pylist()] == [
        width * len(values) for values in lists
    ]
    for selection in slice(None), slice(1, None), slice(None, None, -2), slice(0):
        assert unpack_fixed_width(packed[selection], width).tolist() == [
            *chain(*lists[selection])
        ]


def test_small_deltas_use_one_byte_each_after_first_id():
    ids = [2**40 + 127 * step for step in range(100)]
    assert len(pack_deltas(*flatten_with_offsets([ids], np.int64))[0].as_py()) == 6 + 99
