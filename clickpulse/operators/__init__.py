"""DataFrame -> DataFrame transforms: decoding, validation, metrics and reports."""
