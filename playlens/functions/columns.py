"""Column expressions shared by the jobs. All run inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: str | Column, b: str | Column, max_len: int | None = None) -> Column:
    """Dot product of two float arrays, each element widened to double first.

    Products of two floats are exact in double precision, and the sum runs left to
    right, so the value is bit-for-bit the one any sequential evaluator computes.
    Null when the lengths differ.

    With ``max_len`` (the longest vector, known from a size check) the sum is unrolled
    into plain arithmetic that whole-stage code generation compiles; missing trailing
    elements add an exact 0.0. Without it a higher-order function is used.
    """
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    if max_len is None:
        products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
        return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, v: acc + v)
    total = F.lit(0.0).cast("double")
    for i in range(1, max_len + 1):
        term = F.try_element_at(a, F.lit(i)).cast("double") * F.try_element_at(b, F.lit(i)).cast("double")
        total = total + F.coalesce(term, F.lit(0.0))
    return F.when(F.size(a) == F.size(b), total)


def md5_bucket(value: Column, modulo: int) -> Column:
    """First 8 hex digits of the lower-case hex MD5 of ``value``'s UTF-8 bytes, as an
    unsigned number, modulo ``modulo``. Stable across runs, engines and partitionings."""
    head = F.substring(F.md5(value), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("bigint"), F.lit(modulo))


def log_weight(count: Column, offset: float = 1.0) -> Column:
    """Log-compressed play weight ``ln(offset + count)``."""
    return F.log(F.lit(float(offset)) + count.cast("double"))


#: Model names look like ``[variant_]als_<regParam>_<alpha>_<rank>``.
MODEL_NAME_PATTERN = r"^(?:([a-z]+)_)?als_([0-9.]+)_([0-9.]+)_([0-9]+)$"


def variant_of(model_name: Column) -> Column:
    """``'log'`` or ``'filter'`` for names with that prefix, else ``'plain'``."""
    return (
        F.when(model_name.startswith("log_"), F.lit("log"))
        .when(model_name.startswith("filter_"), F.lit("filter"))
        .otherwise(F.lit("plain"))
    )


def rank_of(model_name: Column) -> Column:
    """The model's rank: the last number of its name."""
    return F.regexp_extract(model_name, r"_([0-9]+)$", 1).cast("int")


def reg_param_of(model_name: Column) -> Column:
    return F.regexp_extract(model_name, MODEL_NAME_PATTERN, 2).cast("double")


def alpha_of(model_name: Column) -> Column:
    return F.regexp_extract(model_name, MODEL_NAME_PATTERN, 3).cast("double")


def parse_model_name(name: str) -> dict:
    """Variant, regParam, alpha and rank encoded in a model name (None where absent)."""
    import re

    match = re.match(MODEL_NAME_PATTERN, name)
    variant = "log" if name.startswith("log_") else "filter" if name.startswith("filter_") else "plain"
    if not match:
        return {"model_name": name, "variant": variant, "reg_param": None, "alpha": None, "rank": None}
    return {"model_name": name, "variant": variant, "reg_param": float(match.group(2)),
            "alpha": float(match.group(3)), "rank": int(match.group(4))}


def model_name_for(variant: str, reg_param: float, alpha: float, rank: int) -> str:
    """``als_<regParam>_<alpha>_<rank>`` with integer-valued numbers written without a
    fraction, prefixed by the variant unless it is ``plain``."""

    def num(x: float) -> str:
        return str(int(x)) if float(x).is_integer() else repr(float(x))

    base = f"als_{num(reg_param)}_{num(alpha)}_{int(rank)}"
    return base if variant == "plain" else f"{variant}_{base}"
