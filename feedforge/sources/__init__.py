"""File sources: raw text lines, whole documents, CSV feeds and document metadata."""
