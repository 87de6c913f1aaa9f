"""Text corpus preparation for language model training: filtering, deduplication, decontamination and output formats.

Documents are rows with ``doc_id`` and ``text``; web pages are rows with ``page_id``, ``url`` and ``html``. Unless an
operator documents otherwise, null text is treated as empty, duplicate rows are processed independently, empty input
produces empty output, and an output column overwrites any input column of the same name. No other part of the library
depends on this package.
"""
