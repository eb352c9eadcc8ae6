"""Preparing text for language-model training: filters, de-duplication and mixing at corpus scale."""
