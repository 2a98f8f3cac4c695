"""Reference SQL (DuckDB dialect) stating what some queries return, used to test them.

Each file reads the feed tables as views named after them (``match_feed``,
``leagues``, ...) and returns the query's columns.
"""

from importlib import resources

# Shared building blocks, spliced into queries where ``{name}`` appears.
BLOCKS = ("cleaned_sides", "stat_sides", "current_matches", "feed_reasons")


def load(name: str) -> str:
    """Text of ``<name>.sql`` in this package, with ``{cleaned_sides}`` filled in."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    for block in BLOCKS:
        if "{" + block + "}" in text:
            text = text.replace("{" + block + "}", load(block))
    return text


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and p.name[:-4] not in BLOCKS
    )
