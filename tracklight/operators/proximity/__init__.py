"""The spatiotemporal self-join used for scoring, computed without materializing report pairs.

A report's *neighbours* are the reports of other trains that arrived before it, lie within a radius of it, and
have an event time less than one lookback interval before its arrival. Locations are heavily skewed (a terminal
may account for a third of all reports), so enumerating the pairs would be quadratic. Instead:

- ``blocks`` shuffles each report into the spatiotemporal blocks it affects and splits oversized blocks;
- ``tree`` lets a task apply one report's contribution to whole ranges of a block's other reports at once;
- ``counts``, ``nearest``, ``contacts`` and ``spread`` are the operators built on these two modules.

All expect valid reports with ``seq``, ``arrived_at``, ``train_id``, ``event_timestamp``, ``lon`` and ``lat``.
"""
