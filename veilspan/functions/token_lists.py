"""Serialization of stored token lists: semicolon-delimited ``token,depth`` entries."""


def split_entries(token_list: str) -> str:
    """Split a token list into an array of entries. Return null if the list is null or empty."""
    return f"split(nullif({token_list}, ''), ';', -1)"


def extract_token(entry: str) -> str:
    """Extract an entry's token: the text before the first comma, if any."""
    return f"substring_index({entry}, ',', 1)"


def format_entry(token: str, depth: str) -> str:
    """Format a node as ``token,depth``. A null token is left empty so the entry is preserved."""
    return f"concat(coalesce({token}, ''), ',', string({depth}))"


def pack(entries: str) -> str:
    """Join entries in sorted order to hide their chronological order."""
    return f"array_join(sort_array({entries}), ';')"
