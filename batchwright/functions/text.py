"""Lenient string-cleaning expressions that never fail on invalid input."""

# Accepted values of a yes/no column, in upper case, mapped to their flag values.
FLAG_WORDS = {"YES": 1, "TRUE": 1, "NO": 0, "FALSE": 0}

# Matches a string that is all digits or ends with digits in parentheses.
_EMPLOYEE_ID = r"^\d+\z|\(\d+\)\z"


def clean(text: str) -> str:
    """Trim leading and trailing spaces (U+0020 only), returning null if the result is empty."""
    return f"IF(trim({text}) != '', trim({text}), NULL)"


def is_filled(text: str) -> str:
    """Test whether the text contains a non-space character; false for null."""
    return f"coalesce(trim({text}) != '', false)"


def fold(text: str) -> str:
    """Normalize text for matching: trim, convert to upper case and replace null with ''."""
    return f"coalesce(upper(trim({text})), '')"


def fit_width(text: str, width: int) -> str:
    """Clean the text and silently truncate it to ``width`` code points."""
    return f"substring({clean(text)}, 1, {width})"


def fixed_code(text: str, width: int) -> str:
    """Clean the text, then truncate or right-pad with spaces to exactly ``width`` code points."""
    return f"rpad({clean(text)}, {width}, ' ')"


def yes_no_flag(text: str) -> str:
    """Map Yes or True to 1, No or False to 0, and anything else to null."""
    map_entries = ", ".join(f"'{word}', {flag}S" for word, flag in FLAG_WORDS.items())
    return f"try_element_at(map({map_entries}), upper(trim({text})))"


def employee_id(text: str) -> str:
    """Extract the id from ``0042`` or ``Name (0042)``, keeping leading zeros; null if no match."""
    digits = f"replace(substring_index(trim({text}), '(', -1), ')', '')"
    return f"IF(trim({text}) RLIKE r'{_EMPLOYEE_ID}', {digits}, NULL)"
