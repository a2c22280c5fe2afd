"""SQL expressions for parsing URLs."""

import string


def ascii_lower(text: str) -> str:
    """Lowercase A-Z and leave all other characters unchanged, regardless of locale."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def host(url: str) -> str:
    """Extract the lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    The result is empty if the URL has no host.
    """
    return ascii_lower(f"regexp_extract(coalesce({url}, ''), '://([^/?#]*)')")


def path(url: str) -> str:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return f"regexp_extract(coalesce({url}, ''), '://[^/?#]*+([^?#]*)')"


def sort_key(url: str) -> str:
    """Build a SURT-style key of reversed host labels, ``)``, path and query: ``org,example)/a?b``.

    The scheme and fragment are dropped, and each space or control character becomes ``%20``. Text
    without ``://`` is treated as a path with an empty host.
    """
    sanitized = (
        rf"regexp_replace(make_valid_utf8(coalesce({url}, '')), r'[\x00-\x20]', '%20')"
    )
    labels = rf"array_join(reverse(split({host(sanitized)}, r'\.')), ',')"
    return f"{labels} || ')' || regexp_extract({sanitized}, '(?s)^(?:.*?://[^/?#]*+)?([^#]*)')"
