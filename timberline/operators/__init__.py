"""DataFrame -> DataFrame building blocks.

``dedupe`` (latest version per key), ``quality`` (row rules and their counts),
``star`` (cleaned dimensions, lookups, the sales star), ``metrics`` (the
metric layer and its daily summary), ``dashboard`` (facets, rankings, box
plots, allow-listed values), ``analyses``, ``stock``, ``pricing``,
``integrity`` (referential checks), ``changes`` (type-1 merges and change
feeds), ``forecast`` (seasonal models and versions) and ``calendar``.
"""
