"""Bronze layer: raw export documents with source file and load metadata."""
