"""Weakly supervised detection of personal data (PII) using built-in Spark functions.

Patterns generate candidate spans (``kinds``, ``candidates``). Regex, gazetteer and context labelers vote on each.
Expectation-maximisation estimates each labeler's accuracy from their agreement, and the resulting soft labels
train the final classifier (``label_model``; Dawid and Skene, 1979; Ratner et al., 2016). No manual annotation
is required.
"""

from tracklight.llm.personal_data.detection import (
    find_personal_data,
    fit_span_model,
    redacted,
    with_personal_data,
)

__all__ = ["find_personal_data", "fit_span_model", "redacted", "with_personal_data"]
