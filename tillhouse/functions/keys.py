"""SQL expressions for surrogate keys.

Each key is the MD5 hash of the row's natural key, so keys for a sale line can be computed in batch or streaming
jobs without joining to the dimensions.
"""

from __future__ import annotations


def customer_key(customer_id: str) -> str:
    """Return the surrogate key for a loyalty card ID, or null if the ID is null."""
    return f"md5(CAST({customer_id} AS STRING))"


def product_key(upper_category: str, unit_price: str) -> str:
    """Hash category and unit price (`TOYS|12.50`) into a product key; null if either is null."""
    return f"md5({upper_category} || '|' || CAST({unit_price} AS STRING))"


def store_key(location: str) -> str:
    """Hash the trimmed location into a store key; null if the location is null."""
    return f"md5(trim({location}))"


def sale_key(
    customer_id: str, title_category: str, sale_date: str, sale_time: str
) -> str:
    """Hash customer, category and sale timestamp into a sale key. The key is never null but is not unique."""
    parts = (
        f"string({customer_id})",
        title_category,
        f"concat(string({sale_date}), ' ', {sale_time}, '+00')",
    )
    coalesced_parts = ", ".join(f"coalesce({part}, '')" for part in parts)
    return f"md5(concat_ws('|', {coalesced_parts}))"


def packed_key(key: str) -> str:
    """Pack an MD5 key into 16 bytes to reduce shuffle size. Other keys (e.g. curated) get 17 leading zero bytes."""
    is_digest = f"octet_length({key}) = 32 AND lower(hex(unhex({key}))) = {key}"
    return f"IF({is_digest}, unhex({key}), concat(X'{bytes(17).hex()}', binary({key})))"


def unpacked_key(packed: str) -> str:
    """Restore the original string key from the output of `packed_key`."""
    return f"IF(length({packed}) = 16, lower(hex({packed})), string(substring({packed}, 18)))"
