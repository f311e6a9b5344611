"""Small synthetic tables with edge-case rows and skewed keys.

All data is generated for the tests, including the deliberately corrupt and malicious files.
"""

import datetime as dt
import pickle
import zlib
from collections import OrderedDict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from pixelframe.sources.tables import SCHEMAS
from tests.support import plain

NAN, INF = float("nan"), float("inf")
LOWEST, HIGHEST = -(2**63), 2**63 - 1
START = dt.datetime(2025, 3, 3)
COLLECTIONS = ["yard", "yard", "yard", "Yard", "yard ", "café", "café", "", None]
EDGE_CASE_LABELS = [None, -1, 10, 255, LOWEST, HIGHEST]
EDGE_CASE_SHAPES = [
    (1, 1, 1),
    (1, 1, 3),
    (2, 3, 3),
    (1, 7, 3),
    (7, 1, 1),
    (16, 64, 3),
    (48, 64, 1),
]
CLASS_NAMES = "zero one two three four five six seven eight nine".split()

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
    "array<bigint>": pa.list_(pa.int64()),
}


def build_arrow_table(name, rows):
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(output_dir, tables):
    for name, rows in tables.items():
        pq.write_table(build_arrow_table(name, rows), f"{output_dir}/{name}.parquet")
    return str(output_dir)


def picture(rng, label=None, shape=(32, 32, 3)):
    """Generate a noise image with a bright band whose position encodes the class label."""
    samples = rng.integers(0, 160, shape, dtype=np.uint8)
    if label in range(10):
        samples[3 * label : 3 * label + 3] += 96
    return samples


def planes(image):
    return image.transpose(2, 0, 1).tobytes()


def make_batch_file(rng, labels, protocol=4, order="C", **overrides):
    pixels = np.frombuffer(
        b"".join(planes(picture(rng, label)) for label in labels), np.uint8
    )
    batch = {
        b"note": b"unused",
        b"data": pixels.reshape(-1, 3072).copy(order),
        b"labels": labels,
    }
    batch.update(
        {name.removesuffix("_").encode(): value for name, value in overrides.items()}
    )
    return pickle.dumps(batch, protocol)


def make_invalid_batch_files(rng):
    """Return (content, expected status) pairs for invalid batch files."""
    zeros = np.zeros((2, 3072), np.uint8)
    return [
        (None, "unreadable"),
        (b"", "unreadable"),
        (b"<html>notes</html>", "unreadable"),
        (make_batch_file(rng, [1, 2])[:-1], "unreadable"),
        (make_batch_file(rng, [1, 2])[:4000], "unreadable"),
        (make_batch_file(rng, [1, 2], note=OrderedDict()), "unreadable"),
        (pickle.dumps([b"data", b"labels"]), "missing_key"),
        (pickle.dumps({"data": zeros, "labels": [1, 2]}), "missing_key"),
        (pickle.dumps({b"data": zeros}), "missing_key"),
        (make_batch_file(rng, [1, 2], data=zeros.tolist()), "bad_pixels"),
        (make_batch_file(rng, [1, 2], data=zeros.ravel()), "bad_pixels"),
        (make_batch_file(rng, [1, 2], data=zeros.reshape(6, 1024)), "bad_pixels"),
        (make_batch_file(rng, [1, 2], data=zeros.reshape(2, 3072, 1)), "bad_pixels"),
        (make_batch_file(rng, [1, 2], data=zeros.astype(np.int8)), "bad_pixels"),
        (make_batch_file(rng, [1, 2], data=zeros.astype(bool)), "bad_pixels"),
        (make_batch_file(rng, [1, 2], data=zeros.astype(object)), "bad_pixels"),
        (make_batch_file(rng, [1], data=zeros.astype(np.uint16)), "bad_pixels"),
        (make_batch_file(rng, [1, 2], labels_=[1]), "bad_labels"),
        (make_batch_file(rng, [1, 2], labels_=[1, 2, 3]), "bad_labels"),
        (make_batch_file(rng, [1, 2], labels_=(1, 2)), "bad_labels"),
        (make_batch_file(rng, [1, 2], labels_=np.array([1, 2])), "bad_labels"),
        (make_batch_file(rng, [1, 2], labels_=[1, 2.0]), "bad_labels"),
        (make_batch_file(rng, [1, 2], labels_=[1, b"2"]), "bad_labels"),
        (make_batch_file(rng, [1, 2], labels_=[1, 2**63]), "bad_labels"),
    ]


def make_unreadable_pngs(rng):
    """Return (content, expected status) pairs for missing, corrupt and unsupported PNGs."""
    valid_png = plain.write_png(picture(rng, shape=(4, 4, 3)))
    iend = plain.build_png_chunk(b"IEND", b"")

    def build_png(scanlines, **overrides):
        header_fields = {"height": 4, "width": 4} | overrides
        return (
            plain.build_png_header(**header_fields)
            + plain.build_png_chunk(b"IDAT", zlib.compress(scanlines))
            + iend
        )

    return [
        (None, "missing"),
        (b"", "corrupt"),
        (b"GIF89a", "corrupt"),
        (valid_png[:8], "corrupt"),
        (valid_png[:60], "corrupt"),
        (valid_png[:-12], "corrupt"),
        (valid_png[:-1], "corrupt"),
        (valid_png[:50] + bytes([valid_png[50] ^ 1]) + valid_png[51:], "corrupt"),
        (
            valid_png[:33]
            + plain.build_png_chunk(b"tEXt", b"a\0b")[:-1]
            + b"?"
            + valid_png[33:],
            "corrupt",
        ),
        (plain.build_png_header(4, 4) + iend, "corrupt"),
        (
            plain.build_png_header(4, 4)
            + plain.build_png_chunk(b"IDAT", b"not deflate")
            + iend,
            "corrupt",
        ),
        (
            plain.build_png_header(4, 4)
            + plain.build_png_chunk(b"IDAT", zlib.compress(bytes(52))[:-4])
            + iend,
            "corrupt",
        ),
        (plain.build_png_header(4, 4, colour=3)[:-1] + b"?", "corrupt"),
        (build_png(bytes(51)), "corrupt"),
        (build_png(bytes(53)), "corrupt"),
        (build_png(b"\5" + bytes(51)), "corrupt"),
        (build_png(b"", height=0), "corrupt"),
        (build_png(bytes(4), width=0), "corrupt"),
        (build_png(bytes(52), height=2**32 - 1, width=2**32 - 1), "corrupt"),
        (build_png(bytes(20), colour=3), "unsupported"),
        (build_png(bytes(68), colour=6), "unsupported"),
        (build_png(bytes(100), depth=16), "unsupported"),
        (build_png(bytes(52), interlace=1), "unsupported"),
        (plain.build_png_header(4, 4, colour=4), "unsupported"),
    ]


def deliveries(rng):
    def random_labels(count):
        return rng.integers(0, 10, count).tolist()

    duplicate_content = make_batch_file(rng, random_labels(2))
    versions = [
        ("big/holds a third", 1, make_batch_file(rng, random_labels(40), protocol=2)),
        ("a/shortened", 1, make_batch_file(rng, random_labels(5), protocol=3)),
        ("a/emptied", 1, make_batch_file(rng, random_labels(3), protocol=5)),
        ("a/broken later", 1, make_batch_file(rng, random_labels(3), order="F")),
        (
            "a/stale later",
            5,
            make_batch_file(rng, random_labels(2), protocol=5, order="F"),
        ),
        ("a/tied", 2, make_batch_file(rng, random_labels(4))),
        ("a/same", 2, duplicate_content),
        ("A/tied", 9, make_batch_file(rng, EDGE_CASE_LABELS)),
        *(
            (f"../_bad:{n}/*", 3, content)
            for n, (content, _) in enumerate(make_invalid_batch_files(rng))
        ),
        ("a/shortened", 2, make_batch_file(rng, random_labels(2))),
        ("a/emptied", 2, make_batch_file(rng, [])),
        ("a/broken later", 2, b"\x80\x04"),
        ("a/stale later", 4, make_batch_file(rng, random_labels(6))),
        ("a/tied", 2, make_batch_file(rng, random_labels(7))),
        ("a/same", 2, duplicate_content),
        ("", 0, make_batch_file(rng, random_labels(1))),
    ]
    return [
        (7 * 2**33 * (n - 3), path, None, START + dt.timedelta(days=day), content)
        for n, (path, day, content) in enumerate(versions)
    ]


def make_raw_images(rng):
    # Class imbalance: class 2 has a third of the examples, class 9 has one, 0 and 5 have none.
    labels = [2] * 20 + [1, 3, 4, 6, 7, 8] * 6 + [9] + EDGE_CASE_LABELS
    images = [(picture(rng, label), label) for label in labels]
    images += [
        (picture(rng, shape=shape), 1) for shape in [*EDGE_CASE_SHAPES, (32, 32, 1)]
    ]
    images += [(np.full((32, 32, 3), intensity, np.uint8), 3) for intensity in (0, 255)]
    images += [(images[0][0], 2), (images[0][0], 7)]
    rows = [(*image.shape, planes(image), label) for image, label in images]
    rows += [
        (32, 32, 3, None, 1),
        (32, 32, 3, bytes(3071), 1),
        (32, 32, 3, bytes(3073), 1),
        (32, 32, 4, bytes(4096), 1),
        (32, 32, None, bytes(3072), 1),
        (None, 32, 3, bytes(3072), 1),
        (-32, -32, 3, bytes(3072), 1),
        (0, 0, 3, b"", 1),
        (65536, 65536, 1, b"", 1),
        (2**31 - 1, 2**31 - 1, 3, bytes(3), 1),
    ]
    keyed_rows = [
        (2**40 + 3 * n, COLLECTIONS[n % 9], *row) for n, row in enumerate(rows)
    ]
    return keyed_rows + [(LOWEST, "flat", 3, 3, 3, bytes([77]) * 27, 4)]


def uploads(rng):
    text_chunk = plain.build_png_chunk(b"tEXt", b"Comment\0" + bytes(5000))
    labels = list(range(10)) * 3 + EDGE_CASE_LABELS
    labelled_pngs = [
        (
            plain.write_png(
                picture(rng, label), rng.integers(0, 5, 1 + n % 7).tolist()
            ),
            label,
        )
        for n, label in enumerate(labels)
    ]
    labelled_pngs += [
        (plain.write_png(picture(rng, shape=s), (4, 3, 1, 2, 0)), 1)
        for s in EDGE_CASE_SHAPES
    ]
    labelled_pngs += [
        (plain.write_png(picture(rng, 3, (32, 32, 1)), (4,)), 3),
        (
            plain.write_png(picture(rng, 4), (3,), chunk_size=100, extra=text_chunk)
            + b"trailer",
            4,
        ),
        (labelled_pngs[0][0], 8),
    ]
    labelled_pngs += [(content, 5) for content, _ in make_unreadable_pngs(rng)]
    rows = [
        (
            5 * n - 10,
            COLLECTIONS[n % 9],
            START - dt.timedelta(days=n) if n % 8 else None,
            *labelled_png,
        )
        for n, labelled_png in enumerate(labelled_pngs)
    ]
    rows += [(HIGHEST, "unlabelled", START, b"?", 77)]
    rows += [rows[1]] * (len(rows) // 2) + [rows[-2], rows[-5], rows[7]]
    return [rows[n] for n in rng.permutation(len(rows))]


SCENARIOS = [
    (1, "baseline", "random_forest", "gray", 10, 5),
    (2, "Baseline ", "random_forest", "gray", 10, 5),
    (3, "hundred trees", "random_forest", "gray", 100, 5),
    (4, "twenty trees", "random_forest", "gray", 20, 5),
    (5, "twin of twenty", "random_forest", "gray", 20, 10),
    (6, "colour", "random_forest", "rgb", 10, 5),
    (7, "no count", "random_forest", "gray", None, 5),
    (8, "no count, deeper", "random_forest", "gray", None, 10),
    (9, "linear", "logistic_regression", "gray", None, None),
    (10, "linear colour", "logistic_regression", "rgb", None, None),
    (11, "never run", "neural_net", "rgb", None, None),
    (12, "only unlabelled", "neural_net", "gray", None, None),
]


def predictions(rng):
    uniform = [0.1] * 10
    edge_case_scores = [
        None,
        [],
        uniform[:9],
        [*uniform, 0.0],
        [10.0] * 10,
        uniform,
        [0.0] * 10,
    ]
    edge_case_scores += [
        [value, *uniform[1:]] for value in (None, NAN, -0.1, INF, 1.0, -0.0, 0.0)
    ]
    edge_case_predictions = [None, NAN, INF, -1.0, 10.0, 2.5, -0.0, 1e300]

    def maybe_replace(default, replacements, probability):
        return (
            replacements[rng.integers(len(replacements))]
            if rng.random() < probability
            else default
        )

    rows = []
    for n in range(900):
        scenario_id = maybe_replace(1, [2, 3, 4, 6, 7, 8, 9, 10, 12, 99], 0.67)
        image_id = maybe_replace(5 * int(rng.integers(90)) - 10, [-5], 0.2)
        label = int(rng.integers(3 if scenario_id == 9 else 10))
        scores = rng.dirichlet(np.full(10, 0.3) + 2 * (np.arange(10) == label)).round(
            1 + n % 3
        )
        rows.append(
            (
                2**53 + n,
                scenario_id,
                image_id,
                (
                    None
                    if scenario_id == 12
                    else maybe_replace(label, EDGE_CASE_LABELS, 0.1)
                ),
                maybe_replace(float(scores.argmax()), edge_case_predictions, 0.1),
                maybe_replace(scores.tolist(), edge_case_scores, 0.2),
                START
                + dt.timedelta(hours=12 * int(rng.integers(6)), microseconds=-(n % 2)),
            )
        )
    # Scenario 5 ties with scenario 4, and duplicates of one high-confidence misclassification
    # make up a third of all rows.
    rows += [(-row[0], 5, *row[2:]) for row in rows if row[1] == 4]
    rows += [
        (0, 6, 0, 1, 0.0, [1.0] + [0.0] * 9, dt.datetime(1999, 1, 1))
    ] * 480 + rows[:30]
    return [rows[n] for n in rng.permutation(len(rows))]


def forest_nodes(rng):
    rows = []

    def build_subtree(model, feature_kind, tree_no, node_no, depth):
        if not depth or (node_no and rng.random() < 0.2):
            counts = rng.integers(0, 3, 10) + (np.arange(10) == rng.integers(10))
            rows.append(
                (
                    model,
                    feature_kind,
                    tree_no,
                    node_no,
                    -1,
                    NAN,
                    -1,
                    -1,
                    counts.tolist(),
                )
            )
            return counts
        left, right = 3 * node_no + 2, 3 * node_no + 1
        counts = sum(
            build_subtree(model, feature_kind, tree_no, child, depth - 1)
            for child in (left, right)
        )
        feature_no = int(rng.integers(1024 if feature_kind == "gray" else 3072))
        # Thresholds equal actual sample values, so <= and < splits give different results.
        threshold = int(rng.integers(70, 90)) / 255
        rows.append(
            (
                model,
                feature_kind,
                tree_no,
                node_no,
                feature_no,
                threshold,
                left,
                right,
                counts.tolist(),
            )
        )
        return counts

    for model, feature_kind, num_trees, max_depth in [
        ("gray_small", "gray", 6, 6),
        ("colour", "rgb", 2, 4),
        ("stump", "gray", 1, 0),
    ]:
        for tree_no in range(num_trees):
            build_subtree(model, feature_kind, tree_no, 0, max_depth)
    return [rows[n] for n in rng.permutation(len(rows))]


def awkward_tables():
    rng = np.random.default_rng(7)
    embeddings = [
        [0.5, -0.25, 0.0],
        [0.0] * 40,
        [3e38],
        None,
        [],
        [1.0, None],
        [NAN],
        [2.0, -INF],
    ]
    return {
        "batch_files": deliveries(rng),
        "planar_images": make_raw_images(rng),
        "png_images": uploads(rng),
        "predictions": predictions(rng),
        "scenarios": SCENARIOS,
        "class_names": list(enumerate(CLASS_NAMES)),
        "forest_nodes": forest_nodes(rng),
        "embeddings": [(n, values, n or None) for n, values in enumerate(embeddings)],
    }


def empty_tables():
    static_tables = ("scenarios", "class_names", "forest_nodes")
    return {
        name: rows if name in static_tables else []
        for name, rows in awkward_tables().items()
    }
