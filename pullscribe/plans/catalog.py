"""Registry of all named queries, keyed by function name."""

import inspect

from pullscribe.plans import (
    annotation,
    comments,
    estimates,
    exchange,
    replays,
    reports,
    snapshots,
)

NAMED_QUERIES = {
    name: function
    for module in (
        annotation,
        exchange,
        snapshots,
        comments,
        reports,
        replays,
        estimates,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
