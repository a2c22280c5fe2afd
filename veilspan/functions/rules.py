"""Expressions that evaluate validation rules and report why a row is rejected."""

from collections.abc import Mapping


def first_violated_rule(rules: Mapping[str, str]) -> str:
    """Return the name of the first rule whose violation condition is true, or null if none is."""
    branches = " ".join(
        f"WHEN {violation} THEN '{reason}'" for reason, violation in rules.items()
    )
    return f"CASE {branches} END"


def all_rules_pass(rules: Mapping[str, str]) -> str:
    """Check that no rule is violated, using a conjunction to allow predicate pushdown."""
    return " AND ".join(f"NOT ({violation})" for violation in rules.values())
