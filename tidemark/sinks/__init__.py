"""Writers: queue topics, the document store helpers and keyed streaming tables."""
