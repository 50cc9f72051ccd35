"""Column expressions used by every job."""

from perpflow.functions.decode import (
    AMOUNT_PATTERN,
    LABEL_PATTERN,
    address,
    amount,
    amount_or_zero,
    is_valid_amount,
    is_valid_label,
    label,
)
from perpflow.functions.measures import (
    abs_notional,
    day_of,
    day_start,
    dec_add,
    pnl_return,
    tier,
)

__all__ = [
    "AMOUNT_PATTERN",
    "LABEL_PATTERN",
    "address",
    "amount",
    "amount_or_zero",
    "is_valid_amount",
    "is_valid_label",
    "label",
    "abs_notional",
    "day_of",
    "day_start",
    "dec_add",
    "pnl_return",
    "tier",
]
