"""Extract the main text of web pages using wrappers inferred from each host's pages.

Each page is parsed into a stream of tags and text blocks (``tokens``). A host's streams are aligned incrementally and
generalised into a union-free regular expression: text mismatches become slots, and tag mismatches become optional or
repeated groups (``wrappers``; Crescenzi, Mecca and Merialdo, 2001). Per-slot statistics across all pages then separate
the article from the surrounding template (``content``). ``extraction`` runs these steps as Spark jobs.
"""

from tracklight.llm.pages.extraction import infer_wrappers, with_main_text

__all__ = ["infer_wrappers", "with_main_text"]
