"""User-defined functions that the plans pass to the ingest and export jobs."""

import json
import sys

from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pipes_to_json(text: str | None) -> str:
    """Convert pipe-delimited ``id|name|description`` text to a JSON catalog entry. Empty fields become null."""
    values = [] if text is None else text.split("|")
    if len(values) != 3:
        raise ValueError(f"expected 3 pieces, found {len(values)}")
    return json.dumps(
        {
            key: value or None
            for key, value in zip(("id", "name", "description"), values)
        }
    )


def to_search_document(document: str) -> str:
    """Convert a catalog entry to a search index document. The entry must have a name to use as the title."""
    entry = json.loads(document)
    title = entry.get("name", "").strip(" ")
    if not title:
        raise ValueError("the entry has no name")
    return json.dumps(
        {
            "doc_id": entry.get("id"),
            "title": title,
            "body": entry.get("description", ""),
        }
    )
