"""Normalise error messages by removing the details that vary between occurrences."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get_json_object,
    lower,
    regexp_replace,
    trim,
    when,
)

# JSON paths that may contain the error message, in order of precedence.
_MESSAGE_PATHS = ("$.error.message", "$.error", "$.Error", "$.message")

# (pattern, replacement) pairs, applied in order to the lowercased message.
_NORMALISATION_RULES = (
    # Stack trace frames.
    (r"(?m)^[ \t]++(?:at |file \"|\.\.\. ).*+", ""),
    # Fragments of a truncated or malformed JSON wrapper.
    (r"""\A[\s{]*+(?:["'](?:message|error)["']\s*+:[\s{]*+)*+(?:\[?["'])?""", ""),
    (r"""(?s)(?:["']\s*+(?:,\s*+["']|[}\]]).*+|["}]\s*+)\z""", ""),
    (r"""(?<![^\s"'(\[])[^\s"'(\[/]*+/[^\s"',;)\]]*+""", "<path>"),
    (r"""(?U)(?<!\w)(?:'[^'\n]*+'|"[^"\n]*+")""", "<value>"),
    (r"(?U)(?<![\w.-])-?\d++(?:\.\d++)*+(?![\w-])", "<number>"),
    # Flow names, hostnames and config keys: tokens containing a digit or an underscore.
    (r"(?U)(?<![\w.-])[\p{L}.-]*+[\d_][\w.-]*+", "<name>"),
    # Worker or retry prefixes, such as "[worker 3]" or "attempt 2:".
    (r"\A(?:\s*+(?:\[\w++ <number>\]|\w++ <number>:))++", ""),
    (r"\s++", " "),
)


def normalise_error_message(error_text: Column) -> Column:
    """Return the lowercased error message with placeholders for paths, numbers, identifiers and quoted values."""
    json_message = coalesce(
        *(get_json_object(error_text, path) for path in _MESSAGE_PATHS)
    )
    message = lower(coalesce(when(error_text.contains("{"), json_message), error_text))
    for pattern, replacement in _NORMALISATION_RULES:
        message = regexp_replace(message, pattern, replacement)
    return trim(message)
