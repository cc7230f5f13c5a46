"""Distributed DataFrame transformations.

The operators share these schemas:

* links ``(src, dst)``: one row per link, without nulls; duplicates and self-links count.
* counted links ``(src, dst, link_count)``: one row per linked pair.
* adjacency ``(src, dsts)``: one row per adjacency list; a source may have several. A long list
  may be split into several rows, each storing the total length in ``list_size``.
* transitions ``(src, dst, weight)``: the fraction of the source's rank passed along each link.
* titles ``(page_id, title)`` and ranks ``(page_id, rank)``: one row per page.
"""
