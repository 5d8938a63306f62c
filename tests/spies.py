"""Test spies that record input row counts."""


def spy_on_row_counts(monkeypatch, module, name: str, position: int = 0) -> list[int]:
    """Patch a function and return a list that records the row count of argument ``position`` on each call."""
    counts, original = [], getattr(module, name)

    def wrapper(*args, **kwargs):
        counts.append(args[position].count())
        return original(*args, **kwargs)

    monkeypatch.setattr(module, name, wrapper)
    return counts
