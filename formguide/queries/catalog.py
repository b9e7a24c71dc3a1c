"""Registry of built-in queries, keyed by name."""

import inspect

from formguide.queries import (
    archive,
    features,
    history,
    models,
    pages,
    preparation,
    streams,
)

QUERIES = {
    name: query
    for module in (pages, archive, history, features, preparation, models, streams)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
