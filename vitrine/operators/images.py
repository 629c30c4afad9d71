"""Image operators over a table of decoded images (``path, image`` struct).

Pixel work runs in ``mapInArrow`` with the NumPy kernels of
``vitrine.functions.images``: only the needed columns cross into Python, and
output batches are kept small (``batch_rows``) because resized images are far
larger than the thumbnails that come in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema

from vitrine.functions import images as K
from vitrine.functions.image_files import stored_channels
from vitrine.operators import catalogue as cat
from vitrine.session import ship_package


def image_columns() -> list[F.Column]:
    """``path, height, width, n_channels, data`` selected from the image struct."""
    return [
        F.col("path"),
        F.col("image.height").alias("height"),
        F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("n_channels"),
        F.col("image.data").alias("data"),
    ]


def flat_images(images: DataFrame) -> DataFrame:
    """``path, height, width, n_channels, data`` from the image struct."""
    return images.select(*image_columns())


def colour_images(images: DataFrame) -> DataFrame:
    """Decodable three-channel images, flattened."""
    return flat_images(images.where(F.col("image.nChannels") == 3))


def image_channels(content: str) -> F.Column:
    """Channels stored by the image files in a binary column; NULL if the bytes are no complete JPEG, PNG or BMP file."""
    ship_package()

    @arrow_udf("int")
    def channels(files: pa.Array) -> pa.Array:
        return pa.array([stored_channels(f or b"") for f in files.to_pylist()], pa.int32())

    return channels(content)


def arrow_column(values: list, dtype: pa.DataType) -> pa.Array:
    """An Arrow column; lists of NumPy arrays are packed without a Python loop over elements."""
    if pa.types.is_list(dtype) and values and all(isinstance(v, np.ndarray) for v in values):
        offsets = np.zeros(len(values) + 1, dtype=np.int32)
        np.cumsum([v.size for v in values], out=offsets[1:])
        flat = np.concatenate([v.reshape(-1) for v in values]).astype(dtype.value_type.to_pandas_dtype())
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type=dtype.value_type))
    return pa.array(values, type=dtype)


def spread(df: DataFrame) -> DataFrame:
    """Deal rows out evenly by their key: a file of a few megabytes may hold minutes of pixel work.

    The key is hashed, as Spark would otherwise keep the partitions of an earlier join, which it merges by their bytes.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.xxhash64(df.columns[0]))


def map_rows(
    df: DataFrame,
    fn: Callable[[dict], list[tuple] | tuple | None],
    schema: T.StructType,
    batch_rows: int = 256,
) -> DataFrame:
    """Apply ``fn`` to each input row (a dict of Python values) in ``mapInArrow``.

    ``fn`` returns one output tuple, a list of them, or None. Output record
    batches hold at most ``batch_rows`` rows.
    """
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(schema)
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[tuple] = []
        for batch in batches:
            for row in batch.to_pylist():
                out = fn(row)
                if out is None:
                    continue
                if isinstance(out, list):
                    buffer.extend(out)
                else:
                    buffer.append(out)
                if len(buffer) >= batch_rows:
                    yield pa.RecordBatch.from_arrays(
                        [arrow_column([r[i] for r in buffer], arrow_schema.field(i).type) for i in range(len(names))],
                        schema=arrow_schema,
                    )
                    buffer = []
        if buffer:
            yield pa.RecordBatch.from_arrays(
                [arrow_column([r[i] for r in buffer], arrow_schema.field(i).type) for i in range(len(names))],
                schema=arrow_schema,
            )

    return spread(df).mapInArrow(run, schema)


def _pixels(row: dict) -> np.ndarray:
    return K.as_array(row["data"], row["height"], row["width"], row["n_channels"])


def image_shapes(images: DataFrame) -> DataFrame:
    """Size, channel count, decodability and unsigned byte total of every file."""
    schema = T.StructType([
        T.StructField("path", T.StringType()), T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()), T.StructField("n_channels", T.IntegerType()),
        T.StructField("decodable", T.BooleanType()), T.StructField("byte_sum", T.LongType()),
        T.StructField("extension", T.StringType()),
    ])

    def fn(r: dict) -> tuple:
        data = r["data"] or b""
        total = int(np.frombuffer(data, dtype=np.uint8).sum(dtype=np.int64)) if data else 0
        ext = r["path"].rsplit(".", 1)[-1]
        return (r["path"], r["height"], r["width"], r["n_channels"], r["n_channels"] != -1, total, ext)

    return map_rows(flat_images(images), fn, schema)


def trim_white_borders(images: DataFrame) -> DataFrame:
    """Content box of each colour image and the byte total of the cropped pixels."""
    schema = T.StructType([
        T.StructField("path", T.StringType()), T.StructField("top", T.IntegerType()),
        T.StructField("left", T.IntegerType()), T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()), T.StructField("byte_sum", T.LongType()),
    ])

    def fn(r: dict) -> tuple:
        img = _pixels(r)
        top, left, h, w = K.content_box(img)
        total = int(img[top:top + h, left:left + w].sum(dtype=np.int64))
        return (r["path"], top, left, h, w, total)

    return map_rows(colour_images(images), fn, schema)


def pad_to_square(images: DataFrame) -> DataFrame:
    """Trimmed colour images padded with white towards a square."""
    schema = T.StructType([
        T.StructField("path", T.StringType()), T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()), T.StructField("byte_sum", T.LongType()),
    ])

    def fn(r: dict) -> tuple:
        img = K.pad_to_square(K.trim(_pixels(r)))
        return (r["path"], img.shape[0], img.shape[1], int(img.sum(dtype=np.int64)))

    return map_rows(colour_images(images), fn, schema)


def grayscale_images(images: DataFrame) -> DataFrame:
    """One luminance channel per colour image."""
    schema = T.StructType([
        T.StructField("path", T.StringType()), T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()), T.StructField("data", T.BinaryType()),
        T.StructField("byte_sum", T.LongType()),
    ])

    def fn(r: dict) -> tuple:
        g = K.grayscale(_pixels(r))
        return (r["path"], r["height"], r["width"], g.tobytes(), int(g.sum(dtype=np.int64)))

    return map_rows(colour_images(images), fn, schema)


def flatten_pixels(images: DataFrame) -> DataFrame:
    """Each colour image as one flat array of R, G, B values, row by row."""
    schema = T.StructType([
        T.StructField("path", T.StringType()), T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()), T.StructField("pixels", T.ArrayType(T.IntegerType())),
    ])

    def fn(r: dict) -> tuple:
        rgb = K.to_rgb(_pixels(r))
        return (r["path"], r["height"], r["width"], rgb.reshape(-1).astype(np.int32))

    return map_rows(colour_images(images), fn, schema, batch_rows=64)


RESIZED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()), T.StructField("n_channels", T.IntegerType()),
    T.StructField("data", T.BinaryType()), T.StructField("byte_sum", T.LongType()),
])


def resize_images(images: DataFrame, size: int = 224, prepare: bool = False) -> DataFrame:
    """Colour images resized to ``size`` x ``size`` (bicubic), stored B, G, R.

    With ``prepare`` the image is first trimmed and padded towards a square.
    """

    def fn(r: dict) -> tuple:
        img = _pixels(r)
        if prepare:
            img = K.pad_to_square(K.trim(img))
        out = K.resize(img, size, size)
        return (r["path"], size, size, 3, out.tobytes(), int(out.sum(dtype=np.int64)))

    return map_rows(colour_images(images), fn, RESIZED_SCHEMA, batch_rows=64)


PREPARED_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("split", T.StringType()),
    T.StructField("prdtypecode", T.IntegerType()), T.StructField("image_name", T.StringType()),
    T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()),
    T.StructField("n_channels", T.IntegerType()), T.StructField("data", T.BinaryType()),
    T.StructField("error", T.StringType()),
])


#: With packed pixels, and the SHA-256 of the pixels themselves.
PACKED_SCHEMA = T.StructType([*PREPARED_SCHEMA.fields, T.StructField("sha256", T.StringType())])


FLAT_SCHEMA = T.StructType([
    T.StructField("image_name", T.StringType()), T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()), T.StructField("n_channels", T.IntegerType()), T.StructField("data", T.BinaryType()),
])


def unpack_images(packed: DataFrame) -> DataFrame:
    """The same rows with their pixels in ``data``, which held them packed; rows without an image stay."""
    ship_package(packed.sparkSession)
    place = packed.columns.index("data")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                rows = part.select(["data", "height", "width", "n_channels"]).to_pylist()
                pixels = [r["data"] and K.unpack(*r.values()).tobytes() for r in rows]
                yield part.set_column(place, "data", pa.array(pixels, pa.binary()))

    return packed.mapInArrow(run, packed.schema)


def stretched_images(images: DataFrame, height: int, width: int, grey: bool) -> DataFrame:
    """Named colour images (image_name first), trimmed and stretched to one size, in colour or grey, with packed pixels."""

    def fn(r: dict) -> tuple:
        small = K.trim(_pixels(r))
        out = K.resize(small, height, width)
        if grey:
            small, out = (K.grayscale(x)[:, :, None] for x in (small, out))
        return (r["image_name"], height, width, out.shape[2], K.pack(out, small))

    return map_rows(images, fn, FLAT_SCHEMA)


def prepared_path(folder: str) -> F.Column:
    """Where a prepared image belongs in its folder."""
    return F.concat(F.lit(folder), F.concat_ws("/", "split", "prdtypecode", "image_name")).alias("path")


def as_image_structs(prepared: DataFrame, folder: str) -> DataFrame:
    """Prepared rows with ``path, image`` in place of their image columns: the image structs that Spark's image source gives."""
    path = prepared_path(folder)
    image = F.struct(path.alias("origin"), "height", "width", F.col("n_channels").alias("nChannels"), F.lit(16).alias("mode"), "data")
    return prepared.select("*", path, image.alias("image")).drop("height", "width", "n_channels", "data")


def prepare_images(
    split_rows: DataFrame,
    images: DataFrame,
    size: int = 224,
    image_dir: str = cat.DEFAULT_IMAGE_DIR,
    prepared_dir: str = cat.DEFAULT_PREPARED_DIR,
) -> DataFrame:
    """Trim, pad and resize each dataset row's original image, skipping files
    that already have a prepared copy; failures stay as rows with an ``error``.

    Names are compared before any pixel is decoded, so skipped rows never
    reach Python. Pixels come packed, as they are stored; see :func:`unpack_images`.
    """
    name = cat.image_name(F.col("imageid"), F.col("productid"))
    rows = split_rows.select("row_id", "split", "prdtypecode", name.alias("image_name"))
    done = cat.prepared_images(images.select("path"), prepared_dir).select(
        F.substring_index("path", "/", -1).alias("image_name")
    ).distinct()
    pending = rows.join(done, "image_name", "left_anti")
    originals = cat.original_images(images, image_dir).select(
        F.substring_index("path", "/", -1).alias("image_name"), *image_columns()[1:]
    )
    joined = pending.join(originals, "image_name", "left")

    def fn(r: dict) -> tuple:
        base = (r["row_id"], r["split"], r["prdtypecode"], r["image_name"])
        if r["n_channels"] is None:
            return base + (None, None, None, None, "missing", None)
        if r["n_channels"] == -1:
            return base + (None, None, None, None, "undecodable", None)
        if r["n_channels"] != 3:
            return base + (None, None, None, None, "channels", None)
        small = K.pad_to_square(K.trim(_pixels(r)))
        out = K.resize(small, size, size)
        return base + (size, size, 3, K.pack(out, small), None, hashlib.sha256(out.tobytes()).hexdigest())

    return map_rows(joined, fn, PACKED_SCHEMA, batch_rows=64)


TENSOR_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()), T.StructField("channels", T.IntegerType()),
    T.StructField("tensor", T.ArrayType(T.FloatType())),
])


def model_input_tensors(images: DataFrame, size: int = 224) -> DataFrame:
    """Decodable images forced to three RGB channels, stretched to ``size`` x ``size``
    (bilinear) and scaled to 0..1, flattened row-major."""

    def fn(r: dict) -> tuple:
        t = K.model_input(_pixels(r), size)
        return (r["path"], size, size, 3, t.reshape(-1))

    decodable = flat_images(images.where(F.col("image.nChannels").isin(1, 3, 4)))
    return map_rows(decodable, fn, TENSOR_SCHEMA, batch_rows=16)


AUGMENTED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("copy", T.IntegerType()),
    T.StructField("flip_horizontal", T.BooleanType()), T.StructField("flip_vertical", T.BooleanType()),
    T.StructField("angle", T.DoubleType()), T.StructField("shift_y", T.DoubleType()),
    T.StructField("shift_x", T.DoubleType()), T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()), T.StructField("data", T.BinaryType()),
    T.StructField("byte_sum", T.LongType()),
])


def augment_images(
    images: DataFrame,
    copies: int = 2,
    seed: int = 42,
    max_turn: float = 0.2,
    shift_range: tuple[float, float] = (-0.2, 0.3),
) -> DataFrame:
    """``copies`` randomly flipped, rotated and shifted versions of each colour image.

    The random draws come from a seeded hash of (path, copy), so a copy is the
    same whatever partition or retry produces it.
    """
    base = colour_images(images).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))

    def draw(i: int) -> F.Column:
        h = F.xxhash64(F.lit(seed), F.col("path"), F.col("copy"), F.lit(i))
        return (F.pmod(h, F.lit(1 << 30)) / float(1 << 30)).alias(f"_u{i}")

    drawn = base.select("*", *[draw(i) for i in range(5)])
    lo, hi = shift_range

    def fn(r: dict) -> tuple:
        flip_h, flip_v = r["_u0"] < 0.5, r["_u1"] < 0.5
        angle = (2 * r["_u2"] - 1) * max_turn * 2 * np.pi
        sy, sx = lo + (hi - lo) * r["_u3"], lo + (hi - lo) * r["_u4"]
        out = K.augment(_pixels(r), flip_h, flip_v, angle, sy, sx)
        return (r["path"], r["copy"], flip_h, flip_v, float(angle), float(sy), float(sx),
                out.shape[0], out.shape[1], np.ascontiguousarray(out).tobytes(), int(out.sum(dtype=np.int64)))

    return map_rows(drawn, fn, AUGMENTED_SCHEMA, batch_rows=64)


EMBEDDING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("embedding", T.ArrayType(T.FloatType())),
])


def embed_images(
    images: DataFrame,
    backbone: Callable[[], Callable[[np.ndarray], np.ndarray]] | None = None,
    size: int = 224,
    batch_size: int = 32,
) -> DataFrame:
    """One embedding per decodable image: model input tensors through a frozen
    backbone, then global average pooling.

    ``backbone`` follows the ``predict_batch_udf`` convention: a factory called
    once per Python worker returning a function from a float32 batch
    ``(n, size, size, 3)`` to ``(n, d)`` features (for example an ONNX session
    wrapped by the caller). Without one, pooled colour statistics are used.
    """
    ship_package(images.sparkSession)
    decodable = flat_images(images.where(F.col("image.nChannels").isin(1, 3, 4)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return embedded(batches, backbone() if backbone is not None else None, size, batch_size)

    return spread(decodable).mapInArrow(run, EMBEDDING_SCHEMA)


def embedded(batches: Iterator[pa.RecordBatch], model: Callable[[np.ndarray], np.ndarray] | None, size: int,
             batch_size: int) -> Iterator[pa.RecordBatch]:
    """``path, embedding`` of flat images.

    Colour statistics are taken image by image, while its tensor is in the processor's cache; only a model needs a whole batch.
    """
    paths: list[str] = []
    found: list[np.ndarray] = []

    def flush() -> pa.RecordBatch:
        feats = found if model is None else list(np.asarray(model(np.stack(found)), dtype=np.float32))
        return pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), arrow_column(feats, pa.list_(pa.float32()))], schema=to_arrow_schema(EMBEDDING_SCHEMA))

    for batch in batches:
        for r in batch.to_pylist():
            tensor = K.model_input(_pixels(r), size)
            paths.append(r["path"])
            found.append(K.colour_features(tensor) if model is None else tensor)
            if len(paths) >= batch_size:
                yield flush()
                paths, found = [], []
    if paths:
        yield flush()
