"""PII detection and masking: regex patterns first, then a semi-Markov conditional random field."""

from tillhouse.llm.pii.scan import (
    default_recogniser,
    find_personal_data,
    fit_recogniser,
    mask_personal_data,
)

__all__ = [
    "default_recogniser",
    "find_personal_data",
    "fit_recogniser",
    "mask_personal_data",
]
