"""Input table definitions for the built-in corpus queries."""

from musterline.sources.schemas import BIGINT, STRING, table

DOCUMENTS = table(
    "documents",
    "doc_id",
    doc_id=BIGINT,
    text=STRING,
    lang=STRING,
    source=STRING,
    n_chars=BIGINT,
)
LABELS = table("labels", "doc_id", doc_id=BIGINT, quality=BIGINT, toxic=BIGINT)
BENCHMARK = table("benchmark", "item_id", item_id=BIGINT, text=STRING)
PAGES = table("pages", "page_id", page_id=BIGINT, url=STRING, html=STRING)
