"""DataFrame -> DataFrame operators: line filters, row rules, nested flattening, deduplication."""
