"""Column functions: vector scoring, stable hashing, weights, model names, formatting."""

from playlens.functions.columns import (
    MODEL_NAME_PATTERN,
    alpha_of,
    dot,
    log_weight,
    md5_bucket,
    model_name_for,
    parse_model_name,
    rank_of,
    reg_param_of,
    variant_of,
)

__all__ = [
    "MODEL_NAME_PATTERN",
    "alpha_of",
    "dot",
    "log_weight",
    "md5_bucket",
    "model_name_for",
    "parse_model_name",
    "rank_of",
    "reg_param_of",
    "variant_of",
]
