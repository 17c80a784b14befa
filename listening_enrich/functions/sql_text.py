"""Reusable SQL fragments for building larger expressions."""


def is_finite(column: str) -> str:
    """Return a SQL predicate that is true unless the value is null, NaN or infinite."""
    return f"abs({column}) < double('infinity')"


def evaluate_once(expression: str) -> str:
    """Wrap a SQL expression so that it is evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter that references it, but
    does not do so for a generator's output.
    """
    return f"explode(array({expression}))"
