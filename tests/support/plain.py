"""Naive reference implementations of the PNG codec, batch file parsing and forest inference.

These share no code with the library under test.
"""

import hashlib
import io
import pickle
import struct
import warnings
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
ALLOWED_GLOBALS = {
    "numpy.ndarray",
    "numpy.dtype",
    "numpy.core.multiarray._reconstruct",
    "numpy._core.multiarray._reconstruct",
    "numpy._core.numeric._frombuffer",
    "_codecs.encode",
}


def build_png_chunk(chunk_type, body):
    return (
        struct.pack(">I", len(body))
        + chunk_type
        + body
        + struct.pack(">I", zlib.crc32(chunk_type + body))
    )


def build_png_header(height, width, colour=2, depth=8, interlace=0):
    fields = struct.pack(">IIBBBBB", width, height, depth, colour, 0, 0, interlace)
    return PNG_SIGNATURE + build_png_chunk(b"IHDR", fields)


def predict_filter_byte(filter_type, scanline, prev_scanline, index, bytes_per_pixel):
    left = scanline[index - bytes_per_pixel] if index >= bytes_per_pixel else 0
    upper_left = (
        prev_scanline[index - bytes_per_pixel] if index >= bytes_per_pixel else 0
    )
    up = prev_scanline[index]
    if filter_type == 4:
        estimate = left + up - upper_left
        return min((left, up, upper_left), key=lambda value: abs(estimate - value))
    return (0, left, up, (left + up) // 2)[filter_type]


def write_png(picture, filters=(0,), chunk_size=1 << 20, extra=b""):
    """Encode a PNG, cycling through `filters` by row and capping IDAT chunks at `chunk_size`."""
    height, width, channels = picture.shape
    filtered = bytearray()
    prev_scanline = [0] * (width * channels)
    for y, scanline in enumerate(picture.reshape(height, -1).tolist()):
        filter_type = filters[y % len(filters)]
        filtered.append(filter_type)
        for index, value in enumerate(scanline):
            filtered.append(
                (
                    value
                    - predict_filter_byte(
                        filter_type, scanline, prev_scanline, index, channels
                    )
                )
                % 256
            )
        prev_scanline = scanline
    compressed = zlib.compress(bytes(filtered))
    payloads = [
        compressed[offset : offset + chunk_size]
        for offset in range(0, len(compressed), chunk_size)
    ]
    body = b"".join(build_png_chunk(b"IDAT", payload) for payload in payloads)
    return (
        build_png_header(height, width, 2 if channels == 3 else 0)
        + extra
        + body
        + build_png_chunk(b"IEND", b"")
    )


def read_png(data):
    """Decode a PNG and return (status, image), where image is None on failure."""
    if data is None:
        return "missing", None
    stream, chunks = io.BytesIO(data), []
    if stream.read(8) != PNG_SIGNATURE:
        return "corrupt", None
    while not chunks or chunks[-1][0] != b"IEND":
        length = stream.read(4)
        chunk_type, body = stream.read(4), stream.read(int.from_bytes(length, "big"))
        if length + chunk_type + body + stream.read(4) != build_png_chunk(
            chunk_type, body
        ):
            break
        chunks.append((chunk_type, body))
    if not chunks or chunks[0][0] != b"IHDR" or len(chunks[0][1]) != 13:
        return "corrupt", None
    width, height, depth, colour, _, _, interlace = struct.unpack(
        ">IIBBBBB", chunks[0][1]
    )
    if depth != 8 or colour not in (0, 2) or interlace:
        return "unsupported", None
    channels = 3 if colour else 1
    try:
        filtered = zlib.decompress(
            b"".join(body for chunk_type, body in chunks if chunk_type == b"IDAT")
        )
    except zlib.error:
        return "corrupt", None
    stride = width * channels + 1
    if (
        chunks[-1][0] != b"IEND"
        or not height * width
        or len(filtered) != height * stride
    ):
        return "corrupt", None
    scanlines = [[0] * (stride - 1)]
    for offset in range(0, len(filtered), stride):
        filter_type, *scanline = filtered[offset : offset + stride]
        if filter_type > 4:
            return "corrupt", None
        for index, value in enumerate(scanline):
            scanline[index] = (
                value
                + predict_filter_byte(
                    filter_type, scanline, scanlines[-1], index, channels
                )
            ) % 256
        scanlines.append(scanline)
    return "ok", np.array(scanlines[1:], np.uint8).reshape(height, width, channels)


class NumpyUnpickler(pickle.Unpickler):
    def find_class(self, module, name):
        if f"{module}.{name}" not in ALLOWED_GLOBALS:
            raise pickle.UnpicklingError(name)
        with warnings.catch_warnings():
            warnings.simplefilter("ignore", DeprecationWarning)
            return super().find_class(module, name)


def read_batch(data):
    """Parse a batch file and return its status and a list of (image, label) pairs."""
    try:
        batch = NumpyUnpickler(io.BytesIO(data), encoding="bytes").load()
    except Exception:
        return "unreadable", []
    if not isinstance(batch, dict) or not {b"data", b"labels"} <= batch.keys():
        return "missing_key", []
    rows, labels = batch[b"data"], batch[b"labels"]
    if (
        not isinstance(rows, np.ndarray)
        or rows.dtype != np.uint8
        or rows.shape[1:] != (3072,)
    ):
        return "bad_pixels", []
    if not isinstance(labels, list) or len(labels) != len(rows):
        return "bad_labels", []
    if not all(v is None or (type(v) is int and -(2**63) <= v < 2**63) for v in labels):
        return "bad_labels", []
    return "ok", [
        (decode_planar(row.tobytes(), 32, 32, 3), v) for row, v in zip(rows, labels)
    ]


def decode_planar(pixels, height, width, channels):
    """Decode planar bytes into a (height, width, channels) array, or return None if malformed."""
    if (
        None in (pixels, height, width)
        or channels not in (1, 3)
        or min(height, width) < 1
    ):
        return None
    if len(pixels) != height * width * channels:
        return None
    y, x, c = np.indices((height, width, channels))
    return np.frombuffer(pixels, np.uint8)[c * height * width + y * width + x]


def to_grayscale(picture):
    if picture is None or picture.shape[2] == 1:
        return picture
    red, green, blue = np.split(picture.astype(np.int64), 3, axis=2)
    return ((19595 * red + 38470 * green + 7471 * blue + 32768) // 65536).astype(
        np.uint8
    )


def compute_md5(picture):
    return None if picture is None else hashlib.md5(picture.tobytes()).hexdigest()


def shape(picture):
    return (None, None, None) if picture is None else picture.shape


def total(picture):
    return None if picture is None else int(picture.sum())


def features(picture):
    return picture.ravel() / 255


def compute_feature_digest(picture):
    if picture is None:
        return None, None, None
    values = features(picture)
    return (
        len(values),
        float(values.sum()),
        float(values @ np.arange(1, len(values) + 1)),
    )


def extract_model_features(picture, feature_kind):
    if picture is None or picture.shape[:2] != (32, 32):
        return None
    if feature_kind == "rgb":
        return features(picture) if picture.shape[2] == 3 else None
    return features(to_grayscale(picture))


class Forest:
    def __init__(self, nodes):
        self.kind = nodes[0]["feature_kind"]
        self.nodes = {(node["tree_no"], node["node_no"]): node for node in nodes}
        self.trees = sorted({node["tree_no"] for node in nodes})

    def paths(self, picture):
        """Return each tree's decision path, or None if the image is not a valid model input."""
        values = extract_model_features(picture, self.kind)
        if values is None:
            return None
        paths = {tree: [self.nodes[tree, 0]] for tree in self.trees}
        for tree, path in paths.items():
            while (node := path[-1])["feature_no"] >= 0:
                child_key = (
                    "left_no"
                    if values[node["feature_no"]] <= node["threshold"]
                    else "right_no"
                )
                path.append(self.nodes[tree, node[child_key]])
        return paths

    def probabilities(self, picture, num_trees=10**9, max_depth=10**9):
        paths = self.paths(picture)
        if paths is None:
            return None
        terminal_nodes = [
            path[: max_depth + 1][-1]
            for tree, path in paths.items()
            if tree < num_trees
        ]
        return np.mean([shares(node) for node in terminal_nodes], axis=0)


def shares(node):
    return np.array(node["class_counts"]) / sum(node["class_counts"])


def best_class(scores, tolerance=1e-9):
    return (
        None if scores is None else float(np.argmax(scores >= scores.max() - tolerance))
    )
