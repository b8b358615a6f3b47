"""Keys rebuilt from attributes, for matching across systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def padded_id(id_col: Column | str, width: int = 4) -> Column:
    """Decimal id zero-padded to at least ``width`` digits, never truncated.

    ``lpad`` would cut 12345 to ``1234``; ``format_string`` only pads.
    NULL stays NULL.
    """
    id_col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.when(id_col.isNotNull(), F.format_string(f"%0{width}d", id_col.cast("long")))


def sku_key(family: Column | str, id_col: Column | str, width: int = 4) -> Column:
    """``family-0042``: the ERP SKU spelled from a product's family and id.

    Family is used as stored (case and blanks kept); NULL if either part is NULL.
    """
    family = F.col(family) if isinstance(family, str) else family
    return F.concat(family, F.lit("-"), padded_id(id_col, width))
