"""Parse release names and ``v<major>.<minor>`` versions, which sort numerically (v4.10 > v4.9)."""

from __future__ import annotations

# One to nine digits with no leading zero, so the value fits in 32 bits and has one canonical form.
_NUMBER = "(?:0|[1-9][0-9]{0,8})"
_MAJOR_MINOR = rf"{_NUMBER}\.{_NUMBER}"

# Captures the feed name and the version from a release file name.
RELEASE_FILE_PATTERN = rf"(?s)^(.+)_(v{_MAJOR_MINOR})\.csv\.gz\z"


def release_feed_sql(file_name: str) -> str:
    """Extract the feed name from a release file name; null for other files."""
    return f"nullif(regexp_extract({file_name}, r'{RELEASE_FILE_PATTERN}', 1), '')"


def release_label_sql(file_name: str) -> str:
    """Extract the version, such as ``v4.10``, from a release file name; null for other files."""
    return f"nullif(regexp_extract({file_name}, r'{RELEASE_FILE_PATTERN}', 2), '')"


def parse_version_sql(label: str, *, optional_prefix: bool = False) -> str:
    """Parse a version label into a sortable ``struct<major, minor>``; null if malformed."""
    pattern = rf"^{'v?' if optional_prefix else 'v'}{_MAJOR_MINOR}\z"
    major = f"try_cast(substring_index(replace({label}, 'v', ''), '.', 1) AS INT)"
    minor = f"try_cast(substring_index({label}, '.', -1) AS INT)"
    return f"IF({label} RLIKE r'{pattern}', struct({major} AS major, {minor} AS minor), NULL)"


def version_label_sql(major: str, minor: str) -> str:
    """Format a version as its canonical ``v<major>.<minor>`` label."""
    return f"concat('v', {major}, '.', {minor})"
