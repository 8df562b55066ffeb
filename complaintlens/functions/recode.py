"""Recodes driven by the rule lists: category, outcome schemes and bureau names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

OTHER_RELIEF = "Other / in progress"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_code(value: Column | str, mapping: Mapping[str, str | None]) -> Column:
    """Exact-match dictionary lookup; values not in the mapping give null."""
    v = _col(value)
    if not mapping:
        return F.lit(None).cast("string")
    pairs = []
    for code, target in sorted(mapping.items()):
        pairs += [F.lit(code), F.lit(target).cast("string")]
    return F.try_element_at(F.create_map(*pairs), v)


def assign_category(
    product: Column | str,
    sub_product: Column | str,
    categories: Mapping[str, str],
    prepaid: Sequence[str],
    card_category: str = "Credit card",
) -> Column:
    """Category of a complaint from its exact product text.

    A card product whose sub-product is a prepaid code is out of scope; a null
    sub-product is not prepaid.
    """
    cat = map_code(product, categories)
    is_prepaid = F.coalesce(_col(sub_product).isin(list(prepaid)), F.lit(False)) if prepaid else F.lit(False)
    return F.when((cat == card_category) & is_prepaid, F.lit(None).cast("string")).otherwise(cat)


def relief_code(response: Column | str, mapping: Mapping[str, str | None]) -> Column:
    """Dashboard relief recode: listed responses map, other non-null responses are 'Other / in progress'."""
    r = _col(response)
    return F.when(r.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(map_code(r, mapping), F.lit(OTHER_RELIEF))
    )
