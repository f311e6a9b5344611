"""Deserialize an untrusted batch file without executing any code that it references.

Even NumPy's own constructors can be exploited to exhaust or expose memory, so allowlisted globals
resolve to stubs that only record their arguments. The array is built afterwards, once the buffer
length has been validated.
"""

from __future__ import annotations

import functools
import io
import pickle
import pickletools

import numpy as np

OK = "ok"
UNREADABLE = "unreadable"
MISSING_KEY = "missing_key"
BAD_PIXELS = "bad_pixels"
BAD_LABELS = "bad_labels"

_UINT8_NAMES = ("u1", "uint8", "B")
_MAX_FAULT_LENGTH = 300
# Hashing a key recurses on the C stack and cannot be interrupted.
_MAX_KEY_DEPTH = 10_000
_MAX_HASHED_ELEMENTS = 2**31
# Maps each opcode to the slice of its stack operands that it hashes.
_HASHED_OPERANDS = {
    "DICT": slice(0, None, 2),
    "SETITEM": slice(1, None, 2),
    "SETITEMS": slice(1, None, 2),
    "ADDITEMS": slice(1, None),
    "FROZENSET": slice(0, None),
}


class InvalidBatchError(ValueError):
    """Raised for an invalid file. ``status`` is the first failed check; the message has details."""

    def __init__(self, status: str, message: str) -> None:
        super().__init__(
            message[:_MAX_FAULT_LENGTH].encode("utf-8", "replace").decode()
        )
        self.status = status


def load_batch(
    content: bytes | None, row_length: int
) -> tuple[np.ndarray, list[int | None]]:
    """Return a file's samples (one row per image) and labels, or raise ``InvalidBatchError``."""
    batch = _unpickle(content)
    if not isinstance(batch, dict) or b"data" not in batch or b"labels" not in batch:
        raise InvalidBatchError(
            MISSING_KEY, "not a dict with the byte-string keys data and labels"
        )
    samples = _sample_rows(batch[b"data"], row_length)
    labels = batch[b"labels"]
    if not isinstance(labels, list) or not all(map(_is_label, labels)):
        raise InvalidBatchError(
            BAD_LABELS, "labels is not a list of 64-bit integers and nulls"
        )
    if len(labels) != len(samples):
        raise InvalidBatchError(
            BAD_LABELS, f"{len(labels)} labels for {len(samples)} images"
        )
    return samples, labels


class _DtypeStub:
    def __init__(self, name, *flags) -> None:
        self.name = name

    def __setstate__(self, state) -> None:
        """Ignore the state: byte order and field layout do not apply to single-byte dtypes."""


class _ArrayStub:
    def __init__(
        self, shape, dtype=None, buffer=None, offset=0, strides=None, order="C"
    ) -> None:
        self.shape = shape
        self.dtype = dtype
        self.order = order
        self.buffer = buffer if offset == 0 and strides is None else None

    def __setstate__(self, state) -> None:
        self.shape, self.dtype, column_major, self.buffer = state[-4:]
        self.order = "F" if column_major else "C"


def _text(value: object) -> str:
    if not isinstance(value, str):
        raise pickle.UnpicklingError("only text can be encoded")
    return value


def _text_to_bytes(text: str, encoding: str = "utf-8") -> bytes:
    if encoding not in ("latin1", "latin-1", "ascii", "utf-8"):
        raise pickle.UnpicklingError(f"the codec {encoding!r} is not allowed")
    return text.encode(encoding)


# Stubs for the globals referenced by pickled NumPy arrays (protocols 2 to 5).
_GLOBAL_STUBS = {
    "numpy.ndarray": _ArrayStub,
    "numpy.dtype": _DtypeStub,
    "numpy.core.multiarray._reconstruct": lambda _, shape, dtype: _ArrayStub(
        shape, dtype
    ),
    "numpy._core.multiarray._reconstruct": lambda _, shape, dtype: _ArrayStub(
        shape, dtype
    ),
    "numpy._core.numeric._frombuffer": lambda buffer, dtype, shape, order, *_: _ArrayStub(
        shape, dtype, buffer, order=order
    ),
    "_codecs.encode": _text_to_bytes,
}


class _RestrictedUnpickler(pickle.Unpickler):
    def __init__(self, content: bytes) -> None:
        super().__init__(io.BytesIO(content), encoding="bytes")
        # Cache results so that repeatedly encoding a long string cannot amplify memory usage.
        # The cache hashes its arguments, so only strings may be passed to it.
        encode = functools.cache(_text_to_bytes)
        self.stand_ins = _GLOBAL_STUBS | {
            "_codecs.encode": lambda *args: encode(*map(_text, args))
        }

    def find_class(self, module: str, name: str):
        stub = self.stand_ins.get(f"{module}.{name}")
        if stub is None:
            raise pickle.UnpicklingError(f"the global {module}.{name} is not allowed")
        # A pickle can set attributes on the returned object; a new wrapper isolates them per file.
        return lambda *args: stub(*args)


def _unpickle(content: bytes | None) -> object:
    if not content:
        raise InvalidBatchError(UNREADABLE, "the file is empty")
    try:
        _reject_pickle_bombs(content)
        return _RestrictedUnpickler(content).load()
    except Exception as error:
        raise InvalidBatchError(
            UNREADABLE, f"{type(error).__name__}: {error}"
        ) from None


def _reject_pickle_bombs(content: bytes) -> None:
    """Reject pickles that would crash or hang the worker without raising a catchable exception.

    The unpickler allocates as much memory as a length or memo index requests, and hashes tuple
    keys regardless of depth or size. This check simulates the pickle stack, tracking each value's
    nesting depth and element count.
    """
    stack, marks, memo, n_hashed = [], [], {}, 0
    for opcode, argument, _ in pickletools.genops(content):
        name = opcode.name
        operand_types = opcode.stack_before
        if name == "MARK":
            marks.append(len(stack))
        elif name.endswith("GET"):
            stack.append(memo[argument])
        elif name.endswith(("PUT", "MEMOIZE")):
            index = len(memo) if argument is None else argument
            if index > len(content):
                raise pickle.UnpicklingError("a memo index is larger than the file")
            memo[index] = stack[-1]
        elif name == "POP" and marks[-1:] == [len(stack)]:
            marks.pop()
        else:
            uses_mark = pickletools.markobject in operand_types
            start = (
                marks.pop() - (len(operand_types) - 2)
                if uses_mark
                else len(stack) - len(operand_types)
            )
            operands = stack[start:]
            for depth, size in operands[_HASHED_OPERANDS.get(name, slice(0))]:
                n_hashed += size
                if depth > _MAX_KEY_DEPTH or n_hashed > _MAX_HASHED_ELEMENTS:
                    raise pickle.UnpicklingError(
                        "its keys are too deep or too large to hash"
                    )
            value = operands[0] if operands else (0, 1)
            if name.startswith("TUPLE"):
                depths, sizes = zip((0, 1), *operands)
                value = 1 + max(depths), min(sum(sizes), _MAX_HASHED_ELEMENTS + 1)
            stack[start:] = [value] * len(opcode.stack_after)


def _sample_rows(array: object, row_length: int) -> np.ndarray:
    if not isinstance(array, _ArrayStub):
        raise InvalidBatchError(BAD_PIXELS, "data is not an array")
    if (
        _as_text(getattr(array.dtype, "name", array.dtype)).lstrip("|<>=")
        not in _UINT8_NAMES
    ):
        raise InvalidBatchError(
            BAD_PIXELS, "the samples are not unsigned 8-bit integers"
        )
    if not isinstance(array.buffer, (bytes, bytearray, memoryview)):
        raise InvalidBatchError(BAD_PIXELS, "the array has no plain block of samples")
    n_rows, remainder = divmod(len(array.buffer), row_length)
    if remainder or array.shape != (n_rows, row_length):
        raise InvalidBatchError(
            BAD_PIXELS, f"data is not a table with rows of {row_length} samples"
        )
    order = "F" if _as_text(array.order) == "F" else "C"
    return np.frombuffer(array.buffer, np.uint8).reshape(
        (n_rows, row_length), order=order
    )


def _as_text(value: object) -> str:
    if isinstance(value, bytes):
        return value.decode("latin1")
    return value if isinstance(value, str) else ""


def _is_label(value: object) -> bool:
    return value is None or (type(value) is int and -(1 << 63) <= value < 1 << 63)
