"""Column expressions used by steps, lookups and file manifests."""

from feedyard.functions.text import (
    WHITE_SPACE,
    encode_text,
    format_and_truncate,
    is_blank,
    lenient_int,
    sha256_hex,
    strip_ws,
)
from feedyard.functions.times import (
    est_text,
    interval_end_of,
    interval_start_of,
    parse_compact_time,
    seconds_between,
    strftime_render,
    truncate_to_second,
)
