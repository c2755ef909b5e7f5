"""Column expressions, all native Spark functions so they run in codegen."""

from coedit.functions.scalar import (
    bell_weight, bin_edge_code, clamp_latitude, contributor_key, haversine_km,
    inverse_df, log_code, log_tf, mask_empty, pack_neighbor, parse_edit_time,
    to_radians, json_member_bigint,
)
from coedit.functions.coords import (coord_fields, coord_position, has_coord_missing,
                                     with_coord_position)
from coedit.functions.tokens import ascii_lower, title_tokens

__all__ = [
    "bell_weight", "bin_edge_code", "clamp_latitude", "contributor_key", "haversine_km",
    "inverse_df", "log_code", "log_tf", "mask_empty", "pack_neighbor", "parse_edit_time",
    "to_radians", "json_member_bigint", "coord_fields", "coord_position", "has_coord_missing",
    "with_coord_position", "ascii_lower", "title_tokens",
]
