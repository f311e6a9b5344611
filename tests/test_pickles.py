"""Tests for parsing a single batch file. All corrupt and malicious files here are synthetic."""

import codecs
import os
import pickle
import struct
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixelframe.sources.pickles import InvalidBatchError, load_batch
from tests.support import made_up

SAMPLES = np.arange(24, dtype=np.uint8).reshape(4, 6) * 11
LABELS = [3, None, -1, 2**63 - 1]


class PickledCall:
    """An object that is pickled as a call to an arbitrary function."""

    def __init__(self, func, *args):
        self.reduced = func, args

    def __reduce__(self):
        return self.reduced


def get_parse_status(content, row_length=3072):
    try:
        load_batch(content, row_length)
    except InvalidBatchError as error:
        return error.status
    return "ok"


@pytest.mark.parametrize("protocol", [2, 3, 4, 5])
@pytest.mark.parametrize("order", ["C", "F"])
@pytest.mark.parametrize("writable", [True, False])
def test_loads_batch_regardless_of_protocol_and_memory_order(protocol, order, writable):
    data = SAMPLES.copy(order)
    data.flags.writeable = writable
    samples, labels = load_batch(
        pickle.dumps({b"data": data, b"labels": LABELS}, protocol), 6
    )
    np.testing.assert_array_equal(samples, SAMPLES)
    assert labels == LABELS


def test_loads_python_2_pickle():
    content = (
        b"\x80\x02}(U\x06labels](K\x07NeU\x04data"
        b"cnumpy.core.multiarray\n_reconstruct\ncnumpy\nndarray\nK\x00\x85U\x01b\x87R"
        b"(K\x01K\x02K\x03\x86cnumpy\ndtype\nU\x02u1K\x00K\x01\x87R"
        b"(K\x03U\x01|NNNJ\xff\xff\xff\xffJ\xff\xff\xff\xffK\x00tb"
        b"\x89U\x06\x00\x01\x02\xfd\xfe\xfftbu."
    )
    samples, labels = load_batch(content, 3)
    assert (samples.tolist(), labels) == ([[0, 1, 2], [253, 254, 255]], [7, None])


@pytest.mark.parametrize(
    "content, status",
    made_up.make_invalid_batch_files(np.random.default_rng(0)),
    ids=lambda value: value if isinstance(value, str) else "file",
)
def test_status_reports_first_failed_validation(content, status):
    assert get_parse_status(content) == status


def test_does_not_execute_arbitrary_code(tmp_path):
    marker_dir = tmp_path / "trace"
    batch = {
        b"data": SAMPLES,
        b"labels": LABELS,
        b"unused": PickledCall(os.mkdir, str(marker_dir)),
    }
    assert get_parse_status(pickle.dumps(batch), 6) == "unreadable"
    assert not marker_dir.exists()


@pytest.mark.parametrize("rows", [1, 2**40])
def test_uninitialised_array_does_not_allocate_or_expose_memory(rows):
    batch = {b"data": PickledCall(np.ndarray, (rows, 3072), "u1"), b"labels": [1]}
    assert get_parse_status(pickle.dumps(batch)) == "bad_pixels"


@pytest.mark.parametrize(
    "content",
    [
        b"\x80\x02Nr" + struct.pack("<I", 2**31 - 1) + b".",
        b"\x80\x04\x8e" + struct.pack("<Q", 2**40) + b".",
        b"\x80\x02c_codecs\nencode\nX\x01\x00\x00\x00aX\x04\x00\x00\x00idna\x86R.",
        b"\x80\x02})" + b"\x85" * 10**6 + b"Ns.",
        b"\x80\x02})" + b"q\x00h\x00\x86" * 80 + b"Ns.",
        b"\x80\x04()" + b"\x85" * 10**5 + b"\x91.",
        b"\x80\x02c_codecs\nencode\n)" + b"q\x00h\x00\x86" * 80 + b"R.",
    ],
    ids=[
        "huge memo",
        "huge bytes",
        "other codec",
        "deep key",
        "exponential key",
        "deep member of a set",
        "exponential text",
    ],
)
def test_rejects_resource_exhaustion_payloads_and_unsupported_codecs(content):
    assert get_parse_status(content) == "unreadable"


def test_repeated_encoding_uses_bounded_memory():
    text = "x" * 10**6
    content = pickle.dumps(
        [PickledCall(codecs.encode, text, "latin1") for _ in range(500)]
    )
    tracemalloc.start()
    status = get_parse_status(content)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert status == "missing_key" and peak_bytes < 10 * len(content)


@pytest.mark.parametrize("protocol", [2, 4])
def test_accepts_extra_keys_with_builtin_values(protocol):
    boxes = tuple(((n, 0), (n, 1.5)) for n in range(5000))
    cyclic_tuple = ([], 1, 2, 3)
    cyclic_tuple[0].append(cyclic_tuple)
    batch = {
        b"data": SAMPLES,
        b"labels": LABELS,
        (1, 2): {"boxes": boxes},
        None: cyclic_tuple,
    }
    assert get_parse_status(pickle.dumps(batch, protocol), 6) == "ok"


@pytest.mark.parametrize("depth, width", [(18, 1), (300, 1), (80, 2)])
def test_accepts_valid_file_with_nested_tuples(depth, width):
    nested = ()
    for _ in range(depth):
        nested = (nested,) * width
    key = nested if width == 1 else b"unused"
    assert (
        get_parse_status(
            pickle.dumps({b"data": SAMPLES, b"labels": LABELS, key: nested}), 6
        )
        == "ok"
    )


def test_unpickler_state_does_not_leak_between_files():
    malicious_content = b"\x80\x02cnumpy\ndtype\nN}X\x08\x00\x00\x00__init__Ns\x86b."
    get_parse_status(malicious_content)
    assert (
        get_parse_status(pickle.dumps({b"data": SAMPLES, b"labels": LABELS}), 6) == "ok"
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.integers(2, 5),
    st.lists(st.tuples(st.integers(0), st.integers(0, 255)), max_size=3),
)
def test_corrupt_bytes_yield_known_status_without_unexpected_errors(
    protocol, mutations
):
    content = bytearray(pickle.dumps({b"data": SAMPLES, b"labels": LABELS}, protocol))
    for position, value in mutations:
        content[position % len(content)] = value
    statuses = {"ok", "unreadable", "missing_key", "bad_pixels", "bad_labels"}
    assert get_parse_status(bytes(content), 6) in statuses
