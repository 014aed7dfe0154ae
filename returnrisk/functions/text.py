"""Text normalization, tokenization and hashing."""

from collections.abc import Sequence

from returnrisk.functions.columns import literal, quoted

_WHITE_SPACE = literal(r"[ \t\r\n]+")
_WORD = literal(r"[\p{L}\p{Nd}]+")


def normalize_text(text: str) -> str:
    """Lowercase text, collapse whitespace and trim; null if the result is empty."""
    return f"nullif(trim(regexp_replace(lower({text}), {_WHITE_SPACE}, ' ')), '')"


def words(text: str) -> str:
    """Tokenize text into lowercase runs of Unicode letters and digits."""
    return f"regexp_extract_all(lower({text}), {_WORD}, 0)"


def digest(text: str) -> str:
    """Hash text with SHA-256, giving a fixed 32-byte key for shuffles and streaming state."""
    return f"unhex(sha2({text}, 256))"


def row_digest(columns: Sequence[str]) -> str:
    """Hash ``columns`` into 32 bytes that match only for rows identical in all of them."""
    struct_expr = f"struct({', '.join(map(quoted, columns))})"
    json_options = "map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
    return digest(f"to_json({struct_expr}, {json_options})")
