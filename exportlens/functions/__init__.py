"""Column expressions over all-text cells."""

from exportlens.functions.buckets import (AGE_BUCKETS, bucket_label, bucket_labels,
                                          bucket_position)
from exportlens.functions.values import (NUMERAL_REGEX, VALUE_TYPE, blank_to_null, folded,
                                         int_or_null, is_numeral, number_or_default,
                                         numeral_or_null, order_month)

__all__ = [
    "AGE_BUCKETS", "NUMERAL_REGEX", "VALUE_TYPE", "blank_to_null", "bucket_label",
    "bucket_labels", "bucket_position", "folded", "int_or_null", "is_numeral",
    "number_or_default", "numeral_or_null", "order_month",
]
