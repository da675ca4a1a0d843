"""Column expressions used by the keyed-log jobs; all run inside the JVM."""
from keyedlog.functions.text import lower_case, tokenize
from keyedlog.functions.times import epoch_millis, millis_to_text, parse_instant, truncate_to_millis
from keyedlog.functions.transactions import classify_transactions, lenient_long, wrap_int32
from keyedlog.functions.votes import COLOURS, classify_votes, invalid_reason, vote_stage

__all__ = [
    "COLOURS",
    "classify_transactions",
    "classify_votes",
    "epoch_millis",
    "invalid_reason",
    "lenient_long",
    "lower_case",
    "millis_to_text",
    "parse_instant",
    "tokenize",
    "truncate_to_millis",
    "vote_stage",
    "wrap_int32",
]
