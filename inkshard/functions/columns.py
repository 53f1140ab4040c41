"""Column expressions used across the jobs. All of them are built-in Spark SQL
expressions, so they run inside the JVM under whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# IDX magic numbers: unsigned-byte images with three dimensions, and labels with one.
IMAGES_MAGIC = 0x00000803
LABELS_MAGIC = 0x00000801
IMAGES_HEADER = 16
LABELS_HEADER = 8

# Cross-entropy clipping bounds for reported losses.
EPSILON = 1e-7


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def be_u32(binary, offset: int) -> Column:
    """Big-endian unsigned 32-bit word starting at 0-based byte ``offset``; null
    when the value is too short to hold it."""
    b = col(binary)
    word = F.conv(F.hex(F.substring(b, offset + 1, 4)), 16, 10).cast("long")
    return F.when(F.octet_length(b) >= offset + 4, word)


def u32_bytes(n) -> Column:
    """Four big-endian bytes of a non-negative count below 2**32."""
    return F.unhex(F.lpad(F.hex(col(n).cast("long")), 8, "0"))


def portable_hash(*parts) -> Column:
    """Integer of the first 8 hex digits of the MD5 of the parts joined by ':'.

    The same value comes from ``hashlib`` and from DuckDB, so seeded choices
    (initial weights, epoch order) are repeatable on any engine.
    """
    text = F.concat_ws(":", *[p if isinstance(p, Column) else F.lit(str(p)) for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def vector_problem(vector, length: int) -> Column:
    """Why an array is not a vector of ``length`` finite numbers; null if it is one."""
    v = col(vector)
    return (F.when(v.isNull(), "null_vector").when(F.size(v) != length, "wrong_length")
            .when(F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), "not_finite"))


def normalized_split(c="split") -> Column:
    """Split name trimmed and lower-cased, as captured rows spell it many ways."""
    return F.lower(F.trim(col(c)))


def one_hot(label, num_classes: int = 10) -> Column:
    """``num_classes`` doubles with 1.0 at the label's index; every class kept."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(num_classes - 1)),
        lambda k: F.when(k == col(label), F.lit(1.0)).otherwise(F.lit(0.0)),
    )


def reshape(features, height, width) -> Column:
    """Row-major matrix of ``height`` rows cut from a flat feature array."""
    h, w = col(height), col(width)
    return F.transform(
        F.sequence(F.lit(0), h - 1),
        lambda r: F.slice(col(features), r * w + 1, w),
    )


def flatten_matrix(image) -> Column:
    return F.flatten(col(image))


def first_argmax(values) -> Column:
    """0-based index of the first largest element."""
    v = col(values)
    return (F.array_position(v, F.array_max(v)) - 1).cast("int")


def clipped_log_loss(probability, label) -> Column:
    """-ln(p[label]) with p clipped to [1e-7, 1 - 1e-7]."""
    p = F.element_at(col(probability), col(label) + 1)
    return -F.log(F.least(F.greatest(p, F.lit(EPSILON)), F.lit(1.0 - EPSILON)))


def file_name(path) -> Column:
    return F.regexp_extract(col(path), r"([^/]*)$", 1)


def folder_of(path) -> Column:
    return F.regexp_extract(col(path), r"^(.*)/[^/]*$", 1)
