"""DataFrame-to-DataFrame operators: filters, windows, detection, normalization."""
