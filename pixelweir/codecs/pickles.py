"""Deserialize pickled NumPy arrays without executing arbitrary code."""

import io
import pickle
import pickletools
import re
from collections.abc import Iterator

import numpy as np

# Java serialization headers for a byte[][] and for each byte[]. Both end with the array length.
_JAVA_OUTER_ARRAY_HEADER = re.compile(
    rb"\xac\xed\x00\x05ur\x00\x03\[\[B.{8}\x02\x00\x00xp(.{4})", re.DOTALL
)
_JAVA_BYTE_ARRAY_HEADER = re.compile(
    rb"u(?:r\x00\x02\[B.{8}\x02\x00\x00xp|q.{4})(.{4})", re.DOTALL
)


class _DtypeStub:
    """Stub for ``numpy.dtype`` that only records the type name."""

    def __init__(self, name: str, *_flags):
        self.name = name

    def __setstate__(self, state: tuple):
        self.name = state[1] + self.name


class _ArrayStub:
    """Stub for NumPy's array constructors that only builds integer and float arrays."""

    values: np.ndarray | None = None

    def __init__(self, shape, element_type=None, content=None):
        if isinstance(element_type, _DtypeStub):
            self.__setstate__((shape, element_type, False, content))

    def __setstate__(self, state: tuple):
        shape, element_type, is_fortran_order, content = state[-4:]
        if re.fullmatch(r"[<>|=][iuf][0-9]+", element_type.name):
            content = content.encode("latin1") if isinstance(content, str) else content
            flat = np.frombuffer(content, element_type.name)
            self.values = flat.reshape(shape, order="F" if is_fortran_order else "C")


# Allowlist of the globals that a pickle may reference.
_ALLOWED_GLOBALS = {
    ("numpy.core.multiarray", "_reconstruct"): _ArrayStub,
    ("numpy", "ndarray"): _ArrayStub,
    ("numpy", "dtype"): _DtypeStub,
}


def _array_from_buffer(content, element_type, shape, order) -> _ArrayStub:
    array = _ArrayStub(shape)
    array.__setstate__((shape, element_type, order == "F", content))
    return array


# Additional globals that NumPy 2 uses to pickle arrays, under older and newer pickle protocols.
_NUMPY2_GLOBALS = {
    ("numpy._core.multiarray", "_reconstruct"): _ArrayStub,
    ("numpy._core.numeric", "_frombuffer"): _array_from_buffer,
}


class _RestrictedUnpickler(pickle.Unpickler):
    def __init__(self, content: bytes, allowed_globals: dict):
        super().__init__(io.BytesIO(content), encoding="latin1")
        self.allowed = allowed_globals

    def find_class(self, module, name):
        if (module, name) not in self.allowed:
            raise pickle.UnpicklingError(f"{module}.{name} is not allowed")
        return self.allowed[module, name]


def _validate_opcodes(content: bytes) -> None:
    """Validate opcodes before loading, since the unpickler allocates any size a pickle declares."""
    for opcode, argument, _ in pickletools.genops(content):
        if opcode.name.endswith("PUT") and argument > len(content):
            raise pickle.UnpicklingError("a memo index is larger than the pickle")


def load(content: bytes | None, numpy2: bool = False) -> object:
    """Unpickle ``content``, returning None if it is missing, corrupt or uses a disallowed global.

    Arrays in the result must be unwrapped with ``as_numeric_array``. Arrays pickled by NumPy 2
    are accepted only if ``numpy2`` is set.
    """
    try:
        _validate_opcodes(content or b"")
        return _RestrictedUnpickler(
            content, _ALLOWED_GLOBALS | _NUMPY2_GLOBALS if numpy2 else _ALLOWED_GLOBALS
        ).load()
    except Exception:
        # Corrupt pickles can raise almost any exception type.
        return None


def as_numeric_array(obj: object) -> np.ndarray | None:
    """Unwrap a numeric array produced by ``load``, or return None for any other object."""
    return obj.values if isinstance(obj, _ArrayStub) else None


def load_vectors(
    payload: bytes | None, numpy2: bool = False
) -> list[np.ndarray] | None:
    """Unpickle a list of 1-D numeric arrays, or return None for any other payload."""
    items = load(payload, numpy2)
    if not isinstance(items, list):
        return None
    vectors = [as_numeric_array(item) for item in items]
    return (
        vectors
        if all(vector is not None and vector.ndim == 1 for vector in vectors)
        else None
    )


class PortableArray:
    """Wrapper that pickles as its array, using only globals available in every NumPy version."""

    def __init__(self, values: np.ndarray):
        self.values = values

    def __reduce__(self):
        return np.ndarray, (self.values.shape, self.values.dtype, self.values.tobytes())


def iter_pickle_blocks(value: bytes) -> Iterator[bytes | None]:
    """Yield the pickles in one value of a Spark pickle file, then None if the value is corrupt.

    The value is a Java-serialized ``byte[][]``. Java deserialization would instantiate any class
    the file references, so this only parses the array lengths and slices out the bytes.
    """
    header = _JAVA_OUTER_ARRAY_HEADER.match(value)
    remaining, offset = (int.from_bytes(header[1]), header.end()) if header else (-1, 0)
    while remaining > 0 and (header := _JAVA_BYTE_ARRAY_HEADER.match(value, offset)):
        remaining = remaining - 1
        offset = header.end() + int.from_bytes(header[1])
        yield value[header.end() : offset]
    if remaining or offset != len(value):
        yield None
