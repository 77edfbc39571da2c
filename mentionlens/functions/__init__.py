"""Column-level helpers shared by every operator."""

from mentionlens.functions.columns import (
    DEC,
    brand_label,
    exact_mean,
    round_half_away,
    surrogate_key,
    trim_spaces,
    upper_keep_sharp_s,
)
from mentionlens.functions.unicode import nfc_columns
