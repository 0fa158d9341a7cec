"""Column expressions shared by the sources, operators and jobs."""

from bytefam.functions.csvline import fail_unless, first_csv_field, two_fields, unquote
from bytefam.functions.split import fold_of, is_train, split_u, train_share
from bytefam.functions.tokens import byte_value, is_byte_token, pieces, strip_cr, token_of
from bytefam.functions.vocab import N_BYTES, UNREADABLE, VOCAB

__all__ = [
    "N_BYTES", "UNREADABLE", "VOCAB", "byte_value", "fail_unless", "first_csv_field", "fold_of",
    "is_byte_token", "is_train", "pieces", "split_u", "strip_cr", "token_of", "train_share",
    "two_fields", "unquote",
]
