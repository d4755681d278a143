"""Registry of the query functions in `playledger.queries` and their reference SQL, keyed by function name."""

import importlib
import inspect
import pkgutil

from playledger import queries

_MODULES = [
    importlib.import_module(info.name)
    for info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
]

QUERIES = {
    name: function
    for module in _MODULES
    if not module.__name__.endswith(("_sql", "workspace"))
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if inspect.getmodule(function) is module and not name.startswith("_")
}

REFERENCE_SQL = {
    name: text
    for name in QUERIES
    for module in _MODULES
    if (text := getattr(module, f"{name.upper()}_SQL", None))
}
