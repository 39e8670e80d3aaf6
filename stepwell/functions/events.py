"""Expressions that extract fields from the JSON columns of an activity event."""

from __future__ import annotations

from stepwell.functions.json_values import as_integer, json_integer, json_text

COMMITS_FIELD = "distinct_size"

REPO_NAME = json_text("repo", "name")
ACTOR_LOGIN = json_text("actor", "login")
ORG_LOGIN = json_text("org", "login")
REF = json_text("payload", "ref")
FORK_NAME = json_text("payload", "forkee", "full_name")
COMMITS = json_integer("payload", COMMITS_FIELD)

_COMMITS_TEXT_OR_ZERO = f"coalesce({json_text('payload', COMMITS_FIELD)}, '0')"
HAS_INVALID_COMMITS = f"{as_integer(_COMMITS_TEXT_OR_ZERO)} IS NULL"


def extract_repo_owner(repo_name: str) -> str:
    """Return the part of ``owner/repository`` before the first slash, or the whole name if none."""
    return f"substring_index({repo_name}, '/', 1)"
