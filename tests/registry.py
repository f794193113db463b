"""Query name -> job function, found by naming convention in the plans."""

from __future__ import annotations

from larder.plans import accounts, cards, console, cookbook, decks, farms

MODULES = (cookbook, console, decks, cards, farms, accounts,)


def query_functions() -> dict:
    found = {}
    for m in MODULES:
        for name in dir(m):
            if name.endswith("_query") and callable(getattr(m, name)):
                found[name[: -len("_query")]] = getattr(m, name)
    return found
